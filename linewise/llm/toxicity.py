"""Scores texts for toxicity with a sparse linear model learned online.

A text is the set of its hashed words, pairs of neighbouring words and pairs
with one word between them. Words also count by their first bytes alone, so
that forms of one word share a weight. Logistic regression is trained with FTRL-Proximal
(McMahan et al., 2013): every coordinate has its own learning rate, and the L1
term leaves most weights at exactly zero, so the model is a short list that
every task gets a copy of.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.tables import read_table, remainder
from linewise.llm.tokens import by_slices, mix, slices, words

BITS = 21
# At most this many labelled documents are learned from, those whose ids hash lowest.
MOST_EXAMPLES = 10_000
TOXIC_FROM = 0.7
HELD_OUT_FOLDS = 3
STEM_BYTES = 4

Model = tuple[np.ndarray, np.ndarray]


def hashed_features(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The text index and feature number of every distinct feature of every text, in order.

    ``known`` (one flag per feature number) keeps only some of them.
    """
    found = words(texts, lower=True)
    text_of = found.text_of
    at, features = [text_of, text_of], [found.code, found.heads(STEM_BYTES)]
    for gap, salt in ((1, 0x51ED27), (2, 0x2C1B3C6D)):
        together = text_of[gap:] == text_of[:-gap]
        pair = found.code[:-gap] * np.uint64(31) + found.code[gap:] + np.uint64(salt)
        at.append(text_of[gap:][together])
        features.append(mix(pair[together]))
    both = (np.concatenate(features) >> np.uint64(64 - BITS)).astype(np.int64)
    rows = np.concatenate(at)
    if known is not None:
        kept = known[both]
        both, rows = both[kept], rows[kept]
    both = np.unique(both + (rows << BITS))
    return both >> BITS, both & ((1 << BITS) - 1)


def train_ftrl(examples: list[tuple[np.ndarray, int]], alpha: float = 1.0, beta: float = 1.0, l1: float = 3.0,
               l2: float = 0.01, epochs: int = 10) -> Model:
    """Learns from (feature numbers, 0 or 1) in the given order; returns the features with weight and their weights.

    Feature ``2 ** BITS`` is the intercept, which every text has.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for features, label in examples:
            at = np.append(features, 1 << BITS)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += error - (np.sqrt(n[at] + error ** 2) - np.sqrt(n[at])) / alpha * w
            n[at] += error ** 2
    # All others have no weight.
    at = np.flatnonzero(np.abs(z) > l1)
    return at, weights(at)


def learn_toxicity(documents: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> Model:
    """Trains on labelled documents outside the held-out fold.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are
    left out. Texts become feature numbers on the executors; one task then
    learns from the bounded sample. Without examples no text is toxic.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
                           & (remainder(F.col("doc_id"), HELD_OUT_FOLDS) != 1))
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("turn"))
              .orderBy("turn", "doc_id").limit(most_examples))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows, features = hashed_features(part.column("text"))
            cuts = np.searchsorted(rows, np.arange(part.num_rows + 1))
            packed = [features[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([part.column("turn"), part.column("toxic"), pa.array(packed, pa.binary())],
                                             ["turn", "toxic", "features"])

    def learn(examples: pa.Table) -> pa.Table:
        order = pa.compute.sort_indices(examples, [("turn", "ascending"), ("features", "ascending")]).to_pylist()
        features, toxic = examples["features"], examples["toxic"].to_pylist()
        # The feature numbers stay where they are; only their order is new.
        at, weight = train_ftrl([(np.frombuffer(features[i].as_buffer(), np.int32), toxic[i]) for i in order])
        return pa.table({"at": at, "weight": weight})

    # The sample is bounded by most_examples, so its ids can go to every task.
    encoded = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "turn", "toxic")
               .mapInArrow(encode, "turn long, toxic int, features binary"))
    model = encoded.groupBy().applyInArrow(learn, "at long, weight double").toPandas()
    return model["at"].to_numpy(np.int64), model["weight"].to_numpy(np.float64)


def toxicity(text: Column, model: Model) -> Column:
    """The probability that a text is toxic; null and empty texts get the model's base rate."""
    at, weight = model

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense = np.zeros((1 << BITS) + 1)
        dense[at] = weight
        known = dense != 0

        def margin(texts: pa.Array) -> np.ndarray:
            rows, features = hashed_features(texts, known)
            return np.bincount(rows, dense[features], len(texts)) + dense[-1]

        for texts in batches:
            yield pa.array(1 / (1 + np.exp(-np.clip(by_slices(texts, margin), -35, 35))))

    return score(text)


def without_toxic_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose toxicity is below :data:`TOXIC_FROM`, columns unchanged."""
    return documents.where(toxicity(F.col("text"), learn_toxicity(documents, labels)) < TOXIC_FROM)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document of the corpus."""
    documents = read_table(spark, tables_dir, "documents")
    model = learn_toxicity(documents, read_table(spark, tables_dir, "labels"))
    return (documents.select("doc_id", (remainder(F.col("doc_id"), HELD_OUT_FOLDS) == 1).alias("held_out"),
                             toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))
