"""Document operators against plain Python versions of what they promise, on small rows made up for the test."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from linewise.llm import decontamination, language_model, mixing, near_duplicates, quality, substrings, toxicity

SCHEMA = "doc_id long, text string, source string, n_words long, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(n)]


def corpus() -> list[tuple]:
    base, passage = prose(1, 200), prose(2, 70)
    texts = [None, "", " \t\n", "one two", "One  TWO", " ".join(base), " ".join(base), " ".join(base[:-3] + ["x"] * 3),
             "  " + "\n".join(passage), " ".join(prose(3, 50) + passage + prose(4, 20)), " ".join(passage[:20] * 4),
             "é " * 30, " ".join(prose(5, 30_000)), " ".join(prose(6, 13)), " ".join(prose(6, 13))]
    rows = [(i, t, [None, "a", "b"][i % 3], i, "s") for i, t in enumerate(texts)]
    return rows + [rows[3]]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_repeated_passages_are_cut(documents):
    n, rows = 13, {r[0]: words(r[1]) for r in corpus()}
    first: dict[tuple, int] = {}
    for doc in sorted(rows):
        for i in range(len(rows[doc]) - n + 1):
            first.setdefault(tuple(rows[doc][i:i + n]), doc)
    expected = {}
    for doc, w in rows.items():
        gone = {i + j for i in range(len(w) - n + 1) if first[tuple(w[i:i + n])] < doc for j in range(n)}
        expected[doc] = [x for i, x in enumerate(w) if i not in gone]
    got = substrings.without_repeats(documents, n).collect()
    assert len(got) == len(corpus())
    assert {r.doc_id: words(r.text) for r in got} == expected
    assert all(r.n_words == len(rows[r.doc_id]) and r.n_removed == r.n_words - len(expected[r.doc_id]) for r in got)
    assert {r.source for r in got} == {None, "a", "b"}


def test_near_duplicates_match_a_comparison_of_all_pairs(documents):
    sets = {}
    for doc, text, *_ in corpus():
        w = words(lower(text))
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    component = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_duplicates.near_duplicates(documents).collect()
    assert len(got) == len(corpus())
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        d: (len(s), component[d], component[d] == d) for d, s in sets.items()}


def test_mix_reaches_its_targets(spark):
    sizes = {"a": [5] * 40, "b": [1, 2, 3] * 10, "c": [7, 0] * 60, None: [4] * 5}
    rows = [(i, " ".join(["w"] * n), source) for i, (source, n) in enumerate((s, n) for s, all_ in sizes.items() for n in all_)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mixed_documents(documents).collect()
    total, got = sum(map(sum, sizes.values())), collections.Counter()
    for r in taken:
        got[r.source] += len(words(r.text))
    # By weight 5 : 2 : 1 : 5. The source without a name and "b" are full at three times their size.
    caps = {None: 60, "b": 180}
    per_weight = (total - 60) / 8
    expected = {"a": per_weight * 5, "b": min(caps["b"], per_weight * 2), "c": per_weight, None: 60}
    assert all(abs(got[s] - expected[s]) <= 7 for s in sizes)
    assert max(collections.Counter(r.doc_id for r in taken).values()) <= 3
    assert sorted(taken, key=str) == sorted(mixing.mixed_documents(documents).collect(), key=str)


def test_benchmark_items_are_found_in_other_words(spark):
    item = [f"q{i}" if i % 4 == 0 else f"w{i % 9}" for i in range(40)]
    paraphrase = [w if i % 8 != 3 else "other" for i, w in enumerate(item)]
    texts = [" ".join(prose(1, 90) + item + prose(2, 90)), " ".join(prose(3, 55) + paraphrase), " ".join(prose(4, 300)), None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (None, "x"), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.in_order for r in decontamination.leaked_items(documents, benchmark).collect()}
    assert set(found) == {(0, 7), (1, 7)}
    assert found[0, 7] == 1 and 0.8 < found[1, 7] < 0.9


def test_short_benchmark_items_are_found_in_long_documents(spark):
    items = {n: prose(n + 50, 400)[-n:] for n in range(5, 16)}
    items = {n: [f"{w}.{n}" if i % 2 else w for i, w in enumerate(item)] for n, item in items.items()}
    texts = {n: " ".join(prose(n, 101 + n) + item + prose(n + 20, 90)) for n, item in items.items()}
    documents = spark.createDataFrame([*texts.items(), (99, " ".join(prose(70, 3000)))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.in_order for r in decontamination.leaked_items(documents, benchmark).collect()}
    assert found == {(n, n): 1 for n in items}


def test_longest_common_subsequence():
    assert decontamination.in_common_order([1, 2, 3, 4, 2], [2, 9, 3, 2, 1]) == 3
    assert decontamination.in_common_order([1], []) == 0


def test_text_likelihoods(documents):
    rows = corpus()
    tokens = {r[0]: words(lower(r[1])) + ["<end>"] for r in rows}
    counts = collections.Counter(w for r in rows for w in tokens[r[0]])
    total, distinct = sum(counts.values()), len(counts)
    got = language_model.score_texts(documents, documents).collect()
    assert len(got) == len(rows)
    for r in got:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]),) * 2 + (total,)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_language_model_is_normalised():
    import numpy as np
    pairs = np.random.default_rng(0).integers(0, 50, (language_model.CLASSES,) * 2).astype(float)
    table = language_model.train_model(pairs, steps=3)
    assert np.allclose((10 ** table).sum(1), 1)


def test_rare_words_are_predicted_from_the_word_before(spark, monkeypatch):
    # Too few words are sent to all tasks, so most are looked up in a join.
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 1500)
    common = [f"c{i}" for i in range(language_model.MODEL_WORDS - 2)]
    rng = random.Random(4)
    texts = [" ".join(common) for _ in range(30)]
    for _ in range(6):
        for first in ("red", "blue"):
            texts += [" ".join(f"{first} {first[0]}{i} {rng.choice(common)}" for i in range(j, j + 100)) for j in range(0, 1000, 100)]
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = [f"{first} {kind}{i}" for first in ("red", "blue") for kind in "rb" for i in range(1000)]
    got = {r.doc_id: r.score for r in language_model.score_texts(
        spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), training).collect()}
    score = {text: got[i] for i, text in enumerate(asked)}
    # Log10 of how much likelier the right colour makes both words than the wrong one.
    gains = [score[f"red r{i}"] + score[f"blue b{i}"] - score[f"blue r{i}"] - score[f"red b{i}"] for i in range(1000)]
    assert sum(gains) / len(gains) > 0.6 and sum(g > 0 for g in gains) > 950


def test_all_words_share_one_probability(spark, monkeypatch):
    import numpy as np
    table = np.random.default_rng(1).random((language_model.CLASSES,) * 2)
    table /= table.sum(1, keepdims=True)
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 1500)
    monkeypatch.setattr(language_model, "train_model", lambda pairs: np.log10(table))
    rng = random.Random(2)
    texts = [" ".join(f"w{int(rng.paretovariate(0.3)) % 4000}" for _ in range(1500)) for _ in range(20)]
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = sorted({w for t in texts for w in t.split()})
    got = language_model.score_texts(spark.createDataFrame(list(enumerate([*known, "new"])), "doc_id long, text string"), training)
    vocabulary = language_model.frequent_vocabulary(language_model.count_words(training), len(texts))
    used = np.union1d(vocabulary.model_class, language_model.RAREST)
    # Each text is one word and its end, so the words of a class add up to the class.
    expected = table[language_model.END, used] @ table[used, language_model.END]
    assert len(known) > 2000 and math.isclose(sum(10 ** r.score for r in got.collect()), expected, rel_tol=1e-3)


def test_classifiers_on_unseen_documents(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        toxic, good = rng.random() < 0.3, rng.random() < 0.6
        w = prose(i + 100, 60)
        if toxic:
            w[10] = w[40] = rng.choice(["vile", "vilest", "rotten"])
        rows.append((i, " ".join(w) if good else " ".join(x.upper() + "!!" for x in w)))
        labels.append((i, int(good), int(toxic)))
    documents = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (None, 1, 1), (900, None, None)], "doc_id long, quality int, toxic int")
    truth = {r.doc_id: r for r in labels.collect()}
    model = toxicity.learn_toxicity(documents, labels)
    from pyspark.sql import functions as F
    scores = documents.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert len(scores) == 902 and all(0 <= r.score <= 1 for r in scores)
    assert sum((r.score >= 0.5) == truth[r.doc_id].toxic for r in scores if r.doc_id < 900) > 870
    described = quality.with_statistics(documents)
    scores = quality.score_quality(described, quality.learn_quality(described, labels)).collect()
    assert len(scores) == 902 and all(0 <= r.score <= 1 for r in scores)
    assert sum((r.score >= 0.5) == truth[r.doc_id].quality for r in scores if r.doc_id < 900) > 890


def test_toxicity_is_learned_from_few_texts_at_a_time(spark, monkeypatch):
    features_of = toxicity.hashed_features

    def of_few(texts, known=None):
        assert texts.nbytes < 2 << 20
        return features_of(texts, known)

    monkeypatch.setattr(toxicity, "hashed_features", of_few)
    # 6 MB of text in one partition.
    documents = spark.range(60, numPartitions=1).selectExpr("id AS doc_id", "repeat(concat('w', id % 2, ' '), 33000) AS text")
    features, weights = toxicity.learn_toxicity(documents, documents.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    assert len(features) == len(weights) > 0


def test_empty_tables(spark):
    documents = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    described = quality.with_statistics(documents)
    for result in (substrings.without_repeated_passages(documents), near_duplicates.without_near_duplicates(documents),
                   mixing.mixed_documents(documents), decontamination.without_benchmark_items(documents, benchmark),
                   toxicity.without_toxic_documents(documents, labels)):
        assert result.columns == documents.columns and result.count() == 0
    assert quality.score_quality(described, quality.learn_quality(described, labels)).count() == 0
    assert language_model.score_texts(documents, documents).count() == 0


def test_benchmark_items_of_rare_words_are_found_in_a_large_corpus(spark):
    # Made-up items: the words of the first ten occur in one document each and nowhere else.
    items = [(i, " ".join(f"rare{i}x{j}" for j in range(18)) if i < 10 else " ".join(prose(100 + i, 20))) for i in range(20)]
    texts = [(i, " ".join(prose(1000 + i, 30))) for i in range(6000)]
    planted = {300 * i + 7: i for i in range(20)}
    texts = [(d, f"{t} {items[planted[d]][1]} {t}" if d in planted else t) for d, t in texts]
    found = decontamination.leaked_items(spark.createDataFrame(texts, "doc_id long, text string").repartition(4),
                                         spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.where("in_order = 1").collect()} == set(planted.items())
