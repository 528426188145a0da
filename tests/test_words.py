"""Text jobs: tokenization edge cases, laws between jobs and reference SQL."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest
from conftest import assert_same_rows, duck_rows, spark_rows

from linewise.plans import words
from linewise.sources.tables import read_line_table


def lines_df(spark, texts, source="corpus/a.txt"):
    rows = [(source, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_tokens_keep_case_and_punctuation(spark):
    lines = lines_df(spark, ["Go go go, go", "", "  \t \f ", "a b c\u000bd"])
    assert as_dict(words.word_count(lines)) == {"Go": 1, "go": 2, "go,": 1, "a b": 1, "c\u000bd": 1}


def test_utf16_lengths(spark):
    lines = lines_df(spark, ["a\U0001F600 été é"])
    assert as_dict(words.word_length_histogram(lines)) == {3: 2, 2: 1}


def test_positions_and_totals(spark):
    lines = lines_df(spark, ["b a b", "", "c", "   "])
    got = sorted((r.line_no, r.position, r.word) for r in words.word_tokens(lines).collect())
    assert got == [(1, 1, "b"), (1, 2, "a"), (1, 3, "b"), (3, 1, "c")]
    totals = words.corpus_token_totals(lines).collect()[0].asDict()
    assert totals == {"n_lines": 4, "n_blank_lines": 2, "n_tokens": 4, "n_distinct": 3}


def test_totals_of_empty_corpus(spark):
    totals = words.corpus_token_totals(lines_df(spark, [])).collect()[0].asDict()
    assert totals == {"n_lines": 0, "n_blank_lines": 0, "n_tokens": 0, "n_distinct": 0}


def test_normalized_words(spark):
    lines = lines_df(spark, ["(Life.) life; don't DON'T ... Ångström"])
    assert as_dict(words.normalized_word_count(lines)) == {"life": 2, "don't": 2, "ångström": 1}


def test_document_frequency_counts_lines_once(spark):
    lines = spark.createDataFrame(
        [("f1", 1, "x x y"), ("f1", 2, "x"), ("f2", 1, "x")],
        "source_file string, line_no bigint, line string",
    )
    got = {r.word: (r.n_files, r.n_lines) for r in words.word_document_frequency(lines).collect()}
    assert got == {"x": (2, 3), "y": (1, 1)}


def test_laws_between_jobs(spark, sf_small):
    lines = read_line_table(spark, sf_small, "text_lines")
    counts = as_dict(words.word_count(lines))
    hist = as_dict(words.word_length_histogram(lines))
    totals = words.corpus_token_totals(lines).collect()[0]
    assert sum(counts.values()) == sum(hist.values()) == totals.n_tokens
    assert len(counts) == totals.n_distinct
    assert words.word_tokens(lines).count() == totals.n_tokens


def test_approx_distinct_and_heavy_hitters(spark, sf_medium):
    lines = read_line_table(spark, sf_medium, "text_lines")
    counts = as_dict(words.word_count(lines))
    total = sum(counts.values())
    row = words.approx_distinct_words(lines).collect()[0]
    assert row.n_tokens == total
    assert abs(row.est_distinct - len(counts)) <= 0.05 * len(counts)
    heavy = as_dict(words.heavy_hitter_words(lines))
    for word, n in counts.items():
        if n >= 0.001 * total:
            assert heavy[word] == n
        if n < 0.0005 * total:
            assert word not in heavy


@pytest.mark.parametrize("name", [
    "word_count", "word_length_histogram", "word_tokens", "normalized_word_count",
    "word_document_frequency", "corpus_token_totals", "top_words", "heavy_hitter_words", "inverted_index",
])
def test_matches_reference_sql(spark, sf_medium, name):
    df = getattr(words, f"{name}_from_tables")(spark, sf_medium)
    sql = getattr(words, f"{name.upper()}_SQL")
    assert_same_rows(spark_rows(df), duck_rows(sf_medium, sql))


def test_long_runs_of_inner_punctuation(spark):
    lines = spark.createDataFrame([("(a" + "-" * 100_000 + "B)",), ("--",)], "line string")
    assert [(len(r.word), r.n) for r in words.normalized_word_count(lines).collect()] == [(100_002, 1)]


def test_index_lists_lines_per_word_and_file(spark):
    lines = lines_df(spark, ["b a a", "", "a", "A"]).union(lines_df(spark, ["a"], "corpus/b.txt"))
    index = words.inverted_index(lines.repartition(4))
    got = {(r.word, r.source_file): (r.n, r.line_nos) for r in index.collect()}
    assert got == {("a", "corpus/a.txt"): (3, [1, 3]), ("b", "corpus/a.txt"): (1, [1]), ("A", "corpus/a.txt"): (1, [4]),
                   ("a", "corpus/b.txt"): (1, [1])}
    assert {r.source_file for r in words.look_up(index, "a", "zz").collect()} == {"corpus/a.txt", "corpus/b.txt"}


def test_document_keywords(spark, sf_small):
    docs = spark.createDataFrame(
        [(1, "The (fox) fox the hen"), (2, "the hen"), (3, None), (4, " -- "), (5, "THE owl"), (6, "the owl")], "doc_id bigint, text string")
    got = [(r.doc_id, r.rank, r.word, r.n, r.score) for r in words.document_keywords(docs, k=2).orderBy("doc_id", "rank").collect()]
    fox, two = round(2 * math.log(4), 6), round(math.log(2), 6)
    assert got == [(1, 1, "fox", 2, fox), (1, 2, "hen", 1, two), (2, 1, "hen", 1, two), (2, 2, "the", 1, 0.0),
                   (5, 1, "owl", 1, two), (5, 2, "the", 1, 0.0), (6, 1, "owl", 1, two), (6, 2, "the", 1, 0.0)]
    assert_same_rows(spark_rows(words.document_keywords_from_tables(spark, sf_small)), duck_rows(sf_small, words.DOCUMENT_KEYWORDS_SQL))


def test_keywords_when_few_words_are_known_beforehand(spark, sf_small, monkeypatch):
    monkeypatch.setattr(words, "COMMON_WORDS", 50)
    assert_same_rows(spark_rows(words.document_keywords_from_tables(spark, sf_small)), duck_rows(sf_small, words.DOCUMENT_KEYWORDS_SQL))
    parts = spark.createDataFrame([(1, "fox the"), (1, "fox hen"), (2, "the hen"), (None, "owl"), (None, "owl the")], "doc_id bigint, text string")
    got = {(r.doc_id, r.word): (r["rank"], r.n, r.score) for r in words.document_keywords(parts, k=1).collect()}
    assert got == {(1, "fox"): (1, 2, round(2 * math.log(3), 6)), (2, "hen"): (1, 1, round(math.log(1.5), 6)),
                   (None, "owl"): (1, 2, round(2 * math.log(3), 6))}


def test_outscored_words_are_left_out_before_the_shuffle():
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([["the", "fox", "the", "rare", "hen"]])], ["doc_id", "words"])
    found = words._possible_keywords(1, 100, {"the": 100, "fox": 20, "hen": 10})(iter([batch]))
    assert [row["word"] for part in found for row in part.to_pylist()] == ["rare", "hen"]
