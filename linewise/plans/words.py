"""Word statistics over a corpus of text lines.

A token is a maximal run of characters other than space, tab, LF, CR and form
feed, exactly as written (see :mod:`linewise.functions.text`). Tokens are
generated per line with ``explode`` inside the scan stage; every count is a
``groupBy`` with a map-side partial aggregate, so the most frequent tokens
(``the``, ``of``) never pile up in one task.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.text import normalize_word, tokens, utf16_length
from linewise.operators.aggregates import HLL_LG_K, count_by, sketch_all, top_k, top_k_per_key
from linewise.sources.tables import TEXT_LINES, read_documents, read_line_table, written_table

TOP_WORDS = 100
HEAVY_HITTER_SUPPORT = 0.001
DOCUMENT_KEYWORDS = 10
# So many of the most widespread words are known to every task that looks for keywords.
COMMON_WORDS = 200_000


def _text(lines: DataFrame):
    return F.coalesce(lines["line"], F.lit(""))


def word_occurrences(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: ``word`` only."""
    return lines.select(F.explode(tokens(_text(lines))).alias("word"))


def word_tokens(lines: DataFrame) -> DataFrame:
    """One row per token occurrence with its 1-based ``position`` in the line."""
    return lines.select(
        "source_file",
        "line_no",
        F.posexplode(tokens(_text(lines))).alias("position", "word"),
    ).select("source_file", "line_no", (F.col("position") + 1).cast("int").alias("position"), "word")


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct token (case and punctuation kept)."""
    return count_by(word_occurrences(lines), "word", "n")


def word_length_histogram(lines: DataFrame) -> DataFrame:
    """Token occurrences per token length in UTF-16 code units.

    The length is computed per occurrence and aggregated straight away, so the
    shuffle carries one partial row per length and task instead of one per
    distinct word.
    """
    lengths = word_occurrences(lines).select(utf16_length(F.col("word")).cast("int").alias("word_length"))
    return count_by(lengths, "word_length", "n")


def normalized_word_count(lines: DataFrame) -> DataFrame:
    """Occurrences per lower-cased token with edge punctuation removed."""
    # Each distinct token is normalised once, not each occurrence.
    counted = count_by(word_occurrences(lines), "word", "n")
    return (counted.select(normalize_word(F.col("word")).alias("word"), "n").where(F.col("word") != "")
            .groupBy("word").agg(F.sum("n").alias("n")))


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """Per token, the number of distinct files and distinct lines containing it.

    Tokens repeated within a line are removed per row first; the distinct
    counts then run as Spark's two-stage distinct aggregate, which shuffles on
    (word, file, line) before collapsing to words, so a hot word in a hot file
    is spread over many tasks.
    """
    per_line = lines.select(
        "source_file",
        "line_no",
        F.explode(F.array_distinct(tokens(_text(lines)))).alias("word"),
    )
    per_file = per_line.groupBy("word", "source_file").agg(F.count_distinct("line_no").alias("n_lines"))
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
    )


def corpus_token_totals(lines: DataFrame) -> DataFrame:
    """One row: lines, blank lines, token occurrences and distinct tokens.

    A single shuffle by word serves everything: blank lines contribute one
    NULL word each, and the first token of every other line marks the line,
    so line totals survive the aggregation by word.
    """
    occurrences = lines.select(F.posexplode_outer(tokens(_text(lines))).alias("position", "word"))
    per_word = occurrences.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(F.col("position") == 0, F.lit(True))).alias("n_line_starts"),
    )
    is_word = F.col("word").isNotNull()
    return per_word.agg(
        F.coalesce(F.sum("n_line_starts"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum(F.when(~is_word, F.col("n"))), F.lit(0)).cast("bigint").alias("n_blank_lines"),
        F.coalesce(F.sum(F.when(is_word, F.col("n"))), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count("word").alias("n_distinct"),
    )


def top_words(lines: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent tokens; ties go to the bytewise smaller word."""
    return top_k(word_count(lines), k, [F.col("n").desc(), F.col("word").asc()])


def approx_distinct_words(lines: DataFrame) -> DataFrame:
    """Estimated distinct tokens (sketch, no shuffle of words) and exact token occurrences."""
    return sketch_all(
        word_occurrences(lines),
        [F.hll_sketch_agg("word", HLL_LG_K).alias("words"), F.count(F.lit(1)).alias("n")],
        [F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("words")), F.lit(0)).cast("bigint").alias("est_distinct"),
         F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tokens")],
    )


def heavy_hitter_words(lines: DataFrame, support: float = HEAVY_HITTER_SUPPORT) -> DataFrame:
    """Tokens making up at least ``support`` of all token occurrences.

    Counts are exact (``est_n`` equals the true count), taken from the
    partially aggregated word count. The total is a scalar subquery that
    counts token occurrences with a global partial count, so it needs no
    second shuffle of words and no per-word data reaches the driver.
    """
    counts = word_count(lines)
    total = word_occurrences(lines).agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n") >= F.lit(support) * total).select("word", F.col("n").alias("est_n"))


def inverted_index(lines: DataFrame) -> DataFrame:
    """Search index: per word and file, its occurrences ``n`` and the lines that hold it, in order.

    The shuffle is keyed by word and file and carries one partial list per
    task, so a frequent word is spread over as many groups as there are files.
    """
    found = lines.select("source_file", "line_no", F.explode(tokens(_text(lines))).alias("word"))
    return found.groupBy("word", "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("line_no")).alias("line_nos"))


def look_up(index: DataFrame, *words: str) -> DataFrame:
    """The rows of an inverted index for ``words``; on a written one, only row groups that may hold them are read."""
    return index.where(F.col("word").isin(*words))


def document_keywords(documents: DataFrame, k: int = DOCUMENT_KEYWORDS) -> DataFrame:
    """The ``k`` most telling words of every document: frequent in it and rare in others.

    Words are lower-cased and without punctuation around them. One that occurs
    ``n`` times here and in ``d`` of all ``N`` documents with words scores
    ``n * ln(N / d)``; ties go to the bytewise smaller word. Documents without
    words have no row. Rows with the same ``doc_id`` are one document.
    """
    words = F.filter(F.transform(tokens(F.col("text")), normalize_word), lambda word: word != "")
    repeated = written_table(documents.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                             .select(F.col("doc_id").alias("repeated_id")), "repeated-documents")
    same = documents["doc_id"].eqNullSafe(repeated["repeated_id"])
    whole = documents.join(repeated, same, "left_anti").select("doc_id", words.alias("words")).where(F.size("words") > 0)
    in_parts = count_by(documents.join(repeated, same, "left_semi").select("doc_id", F.explode(words).alias("word")),
                        ["doc_id", "word"])

    # A document with words also counts once under no word, which gives N.
    no_word = F.lit(None).cast("string")
    seen = (whole.select(F.explode(F.concat(F.array_distinct("words"), F.array(no_word))).alias("word"))
            .union(in_parts.select("word")).union(in_parts.select("doc_id").distinct().select(no_word)))
    spread = written_table(count_by(seen, "word", "n_documents"), "word-spread")
    n_documents = (spread.where("word is null").agg(F.max("n_documents")).first()[0]) or 0
    common = {r.word: r.n_documents for r in
              spread.where("word is not null").orderBy(F.col("n_documents").desc()).limit(COMMON_WORDS).toLocalIterator()}

    counts = (whole.mapInArrow(_possible_keywords(k, n_documents, common), "doc_id long, word string, n long")
              .union(in_parts))
    score = F.round(F.col("n") * F.log(F.lit(n_documents) / F.col("n_documents")), 6)
    scored = counts.join(spread, "word").select("doc_id", "word", "n", score.alias("score"))
    return top_k_per_key(scored, "doc_id", k, [F.col("score").desc(), F.col("word").asc()]).select(
        "doc_id", "rank", "word", "n", "score")


def _possible_keywords(k: int, n_documents: int, common: dict[str, int]):
    """Counts each document's words, without those that ``k`` others surely outscore.

    ``common`` has the most widespread words with their numbers of documents.
    Any other word is in one document at least and in no more than the rarest
    of these, which bounds its score from both sides.
    """
    exact = {word: math.log(n_documents / d) for word, d in common.items()}
    highest = math.log(n_documents) if n_documents else 0.0
    lowest = max(exact.values(), default=0.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, times = [], [], []
            for doc_id, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                counted = Counter(words.as_py())
                least = heapq.nlargest(k, (n * exact.get(word, lowest) for word, n in counted.items()))
                # Scores are ranked as rounded to 6 decimals.
                bar = least[-1] - 0.00001 if len(least) == k else -1.0
                for word, n in counted.items():
                    if n * exact.get(word, highest) >= bar:
                        ids.append(doc_id)
                        found.append(word)
                        times.append(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(found, pa.string()), pa.array(times, pa.int64())], ["doc_id", "word", "n"])

    return count


# --- readers over a folder of tables ----------------------------------------

def _text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, TEXT_LINES)


def word_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(_text_lines(spark, tables_dir))


def word_length_histogram_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_length_histogram(_text_lines(spark, tables_dir))


def word_tokens_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_tokens(_text_lines(spark, tables_dir))


def normalized_word_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_word_count(_text_lines(spark, tables_dir))


def word_document_frequency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_document_frequency(_text_lines(spark, tables_dir))


def corpus_token_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_token_totals(_text_lines(spark, tables_dir))


def top_words_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words(_text_lines(spark, tables_dir))


def approx_distinct_words_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_words(_text_lines(spark, tables_dir))


def inverted_index_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inverted_index(_text_lines(spark, tables_dir))


def heavy_hitter_words_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_words(_text_lines(spark, tables_dir))


def document_keywords_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_keywords(read_documents(spark, tables_dir))


# --- reference SQL (DuckDB) over a view named text_lines ---------------------

_TOKENS = r"""WITH toks AS (
  SELECT source_file, line_no, regexp_extract_all(coalesce(line, ''), '[^ \t\n\r\f]+') AS t FROM text_lines),
words AS (SELECT source_file, line_no, unnest(t) AS word FROM toks)"""

WORD_COUNT_SQL = f"{_TOKENS} SELECT word, count(*) AS n FROM words GROUP BY word"

INVERTED_INDEX_SQL = f"""{_TOKENS}
SELECT word, source_file, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos FROM words GROUP BY word, source_file"""

WORD_LENGTH_HISTOGRAM_SQL = rf"""{_TOKENS}
SELECT CAST(length(word) + length(regexp_replace(word, '[^\x{{10000}}-\x{{10FFFF}}]', '', 'g')) AS INTEGER) AS word_length,
       count(*) AS n
FROM words GROUP BY 1"""

WORD_TOKENS_SQL = f"""{_TOKENS.split(", words AS")[0]}
SELECT source_file, line_no, CAST(position AS INTEGER) AS position, t[position] AS word
FROM (SELECT source_file, line_no, t, unnest(generate_series(1, len(t))) AS position FROM toks)"""

NORMALIZED_WORD_COUNT_SQL = rf"""{_TOKENS}
SELECT w AS word, count(*) AS n
FROM (SELECT lower(regexp_replace(word, '^[^\p{{L}}\p{{Nd}}]+|[^\p{{L}}\p{{Nd}}]+$', '', 'g')) AS w FROM words)
WHERE w <> '' GROUP BY w"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""{_TOKENS}
SELECT word, count(DISTINCT source_file) AS n_files, count(DISTINCT (source_file, line_no)) AS n_lines
FROM words GROUP BY word"""

CORPUS_TOKEN_TOTALS_SQL = f"""{_TOKENS}
SELECT (SELECT count(*) FROM text_lines) AS n_lines,
       (SELECT count(*) FROM toks WHERE len(t) = 0) AS n_blank_lines,
       (SELECT count(*) FROM words) AS n_tokens,
       (SELECT count(DISTINCT word) FROM words) AS n_distinct"""

TOP_WORDS_SQL = f"""{_TOKENS}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM words GROUP BY word) ORDER BY rank LIMIT {TOP_WORDS}"""

HEAVY_HITTER_WORDS_SQL = f"""{_TOKENS}
SELECT word, n AS est_n FROM (SELECT word, count(*) AS n FROM words GROUP BY word)
WHERE n >= {HEAVY_HITTER_SUPPORT} * (SELECT count(*) FROM words)"""

# Over a view named documents.
DOCUMENT_KEYWORDS_SQL = rf"""
WITH words AS (SELECT doc_id, lower(regexp_replace(w, '^[^\p{{L}}\p{{Nd}}]+|[^\p{{L}}\p{{Nd}}]+$', '', 'g')) AS word
               FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS w FROM documents)),
counts AS (SELECT doc_id, word, count(*) AS n FROM words WHERE word <> '' GROUP BY doc_id, word),
spread AS (SELECT word, count(*) AS d FROM counts GROUP BY word),
scored AS (SELECT doc_id, word, n, round(n * ln((SELECT count(DISTINCT doc_id) FROM counts) / d), 6) AS score
           FROM counts JOIN spread USING (word))
SELECT doc_id, CAST(rank AS INTEGER) AS rank, word, n, score
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS rank FROM scored)
WHERE rank <= {DOCUMENT_KEYWORDS}"""
