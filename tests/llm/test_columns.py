"""Every corpus stage keeps callers' columns and looks at documents without an id; rows are made up for the test."""

from __future__ import annotations

import pytest

from linewise.llm import decontamination, mixing, near_duplicates, substrings, toxicity

ITEM = " ".join(f"item{i}" for i in range(20))
PASSAGE = " ".join(f"passage{i}" for i in range(60))
START = " ".join(f"start{i}" for i in range(40))
COLUMNS = ["n_words", "n_removed", "dropped", "leaked", "site", "branches", "texts", "bucket", "rest", "document", "size", "key",
           "copies", "score", "others"]


@pytest.fixture(scope="module")
def documents(spark):
    texts = {1: "a plain text of its own with some words in it", 2: f"before it {PASSAGE} after it", 3: None, 4: ""}
    nameless = [f"{texts[1]}", f"{START} {PASSAGE} and another end", f"it holds {ITEM} in full", None]
    rows = [(i, t) for i, t in texts.items()] + [(None, t) for t in nameless]
    return spark.createDataFrame([(i, t, "web", *[f"{c}{n}" for c in COLUMNS]) for n, (i, t) in enumerate(rows)],
                                 "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in COLUMNS))


def rows_of(df):
    return {int(r.n_words.removeprefix("n_words")): r for r in df.collect()}


def test_stages_keep_columns_and_filter_documents_without_an_id(spark, documents):
    before = rows_of(documents)
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    results = {
        "near": near_duplicates.without_near_duplicates(documents), "passages": substrings.without_repeated_passages(documents),
        "benchmark": decontamination.without_benchmark_items(documents, benchmark),
        "toxic": toxicity.without_toxic_documents(documents, labels), "mix": mixing.mixed_documents(documents)}
    found = {name: rows_of(df) for name, df in results.items()}
    for name, df in results.items():
        assert df.columns == documents.columns
        for n, row in found[name].items():
            assert row == before[n] or (name, n) == ("passages", 5)
    assert set(found["near"]) == set(before) - {4}
    assert set(found["benchmark"]) == set(before) - {6}
    assert found["passages"][5].text == f"{START} and another end" and set(found["passages"]) == set(before)


def test_short_documents_are_spread_over_buckets(spark, monkeypatch):
    monkeypatch.setattr(substrings, "BUCKET_WORDS", 1000)
    texts = spark.createDataFrame([(i * 64, f"word{i} " * 20) for i in range(500)], "doc_id long, text string")
    counts, n_words = substrings.count_prefixes(texts, 50)
    assert (counts.sum(), n_words) == (0, 10_000)
    sizes = {}
    for bucket in substrings.buckets(substrings.np.arange(0, 32_000, 64), 1 + n_words // 1000):
        sizes[bucket] = sizes.get(bucket, 0) + 1
    assert len(sizes) == 11 and max(sizes.values()) < 80
    assert substrings.without_repeats(texts, 50).where("n_removed > 0").count() == 0


def test_a_frequent_prefix_is_split_until_its_groups_fit(monkeypatch):
    import pyarrow as pa
    # Every suffix starts with the same words; a table of numbers looks like this.
    monkeypatch.setattr(substrings, "GROUP_SUFFIXES", 1000)
    found = substrings.words(pa.array(["0 0 0 0 0 " + " ".join(f"0 0 0 0 {i}" for i in range(4000))]))
    codes, whole = found.grams(13)
    counts = substrings.np.bincount(substrings.prefix_classes(found)[whole], minlength=1 << 16)
    groups = substrings.PrefixGroups(counts)(found, codes)[whole]
    assert substrings.np.bincount(groups).max() < 1200
