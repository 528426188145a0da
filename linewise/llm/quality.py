"""Scores texts for quality with regularised quadratic discriminant analysis.

A text is described by a few transformed statistics: its length, how its bytes
spread over letters, capitals, digits, symbols and line breaks, the length of
its words and how often they repeat. Each class is a normal distribution over
them. Its covariance is shrunk towards the one both classes share and towards
a diagonal, so that small classes and constant statistics stay invertible. A
score is the difference of the two log densities, taken from Cholesky factors
that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.tables import read_table, remainder, stored
from linewise.llm.tokens import by_slices, words

GOOD_FROM = 0.3
HELD_OUT_FOLDS = 5

# Byte classes: 0 other, 1 space, 2 line break, 3 lower case, 4 upper case,
# 5 digit, 6 sentence mark, 7 symbol, 8 part of a non-ASCII character.
_CLASS = np.zeros(256, np.int64)
for _number, _bytes in enumerate([b" \t", b"\n\r\x0b\x0c", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789",
                                  b".,;:'\"?-()", b"!#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256))], 1):
    _CLASS[list(_bytes)] = _number
N_STATISTICS = 13


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`N_STATISTICS` numbers per text; a null text counts as empty."""
    found = words(texts)
    n, n_words = len(texts), found.count
    lengths = np.asarray(pa.compute.binary_length(texts).fill_null(0)).astype(np.int64)
    classes = np.bincount(np.repeat(np.arange(n), lengths) * 9 + _CLASS[found.data], minlength=9 * n).reshape(n, 9)
    word_bytes = found.end - found.start
    text_of = found.text_of
    first_seen = np.unique(found.code ^ (text_of.astype(np.uint64) << np.uint64(40)), return_index=True)[1]
    distinct = np.bincount(text_of[first_seen], minlength=n)
    mean = np.bincount(text_of, word_bytes, n) / np.maximum(n_words, 1)
    spread = np.sqrt(np.maximum(np.bincount(text_of, word_bytes.astype(float) ** 2, n) / np.maximum(n_words, 1) - mean ** 2, 0))
    shares = np.sqrt(classes[:, 1:] / np.maximum(lengths, 1)[:, None])
    return np.column_stack([np.log1p(n_words), mean ** 0.5, spread ** 0.5, np.log((distinct + 1) / (n_words + 1)),
                            np.log1p(lengths / np.maximum(classes[:, 2] + 1, 1)), shares])


def with_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of its text, for every document."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        rows = by_slices(texts, text_statistics)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * N_STATISTICS, rows.ravel())

    return documents.select("doc_id", statistics("text").alias("statistics"))


class Discriminant:
    """Two normal distributions with shrunk covariances, and their prior."""

    def __init__(self, moments: dict[int, np.ndarray], shrink: float = 0.1, ridge: float = 1e-3):
        """``moments[label]`` is the sum of outer products of (1, statistics) over the label's examples."""
        counts = {k: m[0, 0] for k, m in moments.items()}
        means = {k: m[0, 1:] / m[0, 0] for k, m in moments.items()}
        covariances = {k: m[1:, 1:] / m[0, 0] - np.outer(means[k], means[k]) for k, m in moments.items()}
        pooled = sum(counts[k] * covariances[k] for k in counts) / sum(counts.values())
        floor = np.diag(np.diag(pooled) + 1e-6) * ridge + np.eye(len(pooled)) * 1e-6
        self.prior = np.log(counts[1] / counts[0])
        self.means, self.whiten, self.log_det = means, {}, {}
        for k, own in covariances.items():
            factor = np.linalg.cholesky((1 - shrink) * own + shrink * pooled + floor)
            self.whiten[k] = np.linalg.inv(factor)
            self.log_det[k] = np.log(np.diag(factor)).sum()

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        density = {k: -0.5 * (((statistics - self.means[k]) @ self.whiten[k].T) ** 2).sum(1) - self.log_det[k] for k in (0, 1)}
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.prior, -35, 35)))


def learn_quality(described: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Fits the model to all labelled documents outside the held-out fold; None unless both labels occur.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null in either are
    left out. Tasks add up their examples' moments, so a few numbers per task
    are all that is moved.
    """
    chosen = labels.where(F.col("quality").isin(0, 1) & (remainder(F.col("doc_id"), HELD_OUT_FOLDS) != 0)).select(
        "doc_id", F.col("quality").cast("int").alias("quality"))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
        for batch in batches:
            x = np.asarray(batch.column("statistics").flatten()).reshape(-1, N_STATISTICS)
            x = np.column_stack([np.ones(len(x)), x])
            y = np.asarray(batch.column("quality"))
            for k in (0, 1):
                total[k] += x[y == k].T @ x[y == k]
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = (described.join(chosen, "doc_id").select("statistics", "quality").mapInArrow(moments, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect())
    total = np.zeros(2 * (N_STATISTICS + 1) ** 2)
    for cell, value in cells:
        total[cell] = value
    total = total.reshape(2, N_STATISTICS + 1, -1)
    return Discriminant(dict(enumerate(total))) if total[:, 0, 0].all() else None


def score_quality(described: DataFrame, model: Discriminant | None) -> DataFrame:
    """Adds ``score``, the probability of good quality; 0.5 for every text if there is no model."""

    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        x = np.asarray(statistics.flatten()).reshape(-1, N_STATISTICS)
        return pa.array(model.probability(x) if model else np.full(len(x), 0.5))

    return described.withColumn("score", score("statistics"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document of the corpus; texts are read once, to describe them."""
    described = stored(with_statistics(read_table(spark, tables_dir, "documents")), "quality")
    scored = score_quality(described, learn_quality(described, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", (remainder(F.col("doc_id"), HELD_OUT_FOLDS) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
