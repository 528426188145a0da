"""Finds benchmark items in documents by latent semantic retrieval, paraphrases included.

Passages are TF-IDF vectors over the benchmark's words. A randomised singular
value decomposition (Halko, Martinsson and Tropp, 2011), whose products are
summed up over all tasks, projects them into a latent space, in which every
passage of every document is compared with the items' passages. What is near
is checked word by word: enough of the item must follow in the same order, and
the rare words that carry its answer must be there.

Before the projection, passages are passed over whose weight lies mostly in
words that no item has: their cosine with any item can't reach the threshold.
Items shorter than a passage are also compared with passages of their own length,
one from every word on, as they would fill too little of a longer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.tables import read_table, row_id, stored
from linewise.llm.tokens import slices, words

PASSAGE_WORDS = 16
# Shorter items are not searched: such few words prove nothing.
FEWEST_WORDS = 4
STEP_WORDS = 4
DIMENSIONS, OVERSAMPLING = 40, 8
# Size of a word's own random vector, next to a leading vector's entries of about one.
OWN_SHARE = 1e-3
# Items compared in one pass over the documents.
PASS_ITEMS = 5_000
LEAST_COSINE = 0.75
LEAST_IN_ORDER = 0.7
# A passage that is part of an item has at least so many of its words.
LEAST_SHARED = 8
LEAST_ANSWER = 0.5
_COUNTERS = 1 << 16


def _counter(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(48)).astype(np.int64)


def word_weights(documents: DataFrame) -> np.ndarray:
    """Inverse frequency of words in the whole corpus, by counter; rare words share counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS, np.int64)
        for part in slices(batches, "text"):
            total += np.bincount(_counter(words(part.column("text"), lower=True).code), minlength=_COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_COUNTERS)), pa.array(total)], ["counter", "n"])

    found = (documents.select("text").mapInArrow(count, "counter long, n long").where("n > 0")
             .groupBy("counter").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(_COUNTERS)
    counts[found["counter"].to_numpy(np.int64)] = found["n"]
    return np.log((counts.sum() + 1) / (counts + 1)).astype(np.float32) + np.float32(1e-3)


@dataclass
class Items:
    """Benchmark items with their words, and the passages that stand for them in the latent space."""

    ids: list
    codes: list[np.ndarray]
    weights: np.ndarray
    vocabulary: np.ndarray
    projection: np.ndarray | None = None
    passages: np.ndarray | None = None
    item_of: np.ndarray | None = None

    @classmethod
    def of(cls, ids: list, texts: list[str | None], weights: np.ndarray) -> Items:
        found = words(pa.array(texts, pa.string()), lower=True)
        codes = np.split(found.code, found.first[1:-1])
        return cls(ids, codes, weights, np.unique(found.code))

    def terms(self, codes: np.ndarray) -> np.ndarray:
        """Each word's column of the term matrix; words that no item has share the last one."""
        at = np.minimum(np.searchsorted(self.vocabulary, codes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == codes, at, len(self.vocabulary))

    def term_weights(self) -> np.ndarray:
        return np.append(self.weights[_counter(self.vocabulary)], 0).astype(np.float32)

    def project(self, terms: np.ndarray, starts: np.ndarray, length: int = PASSAGE_WORDS) -> np.ndarray:
        """Latent unit vectors of the passages of ``length`` words of ``terms`` that start at ``starts``."""
        latent = np.zeros((len(starts), self.projection.shape[1]), np.float32)
        for j in range(length):
            at = starts + j
            latent += self.projection[np.where(at < len(terms), terms[np.minimum(at, len(terms) - 1)], len(self.vocabulary))]
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)


def fit(items: Items, documents: DataFrame) -> None:
    """Sets the projection: the leading right singular vectors of the TF-IDF passages of all documents.

    Every word also keeps a small random vector of its own. It decides about
    passages of words that the leading vectors don't describe, such as words
    that occur in one item and nowhere else.
    """
    n_terms, rank = len(items.vocabulary) + 1, DIMENSIONS + OVERSAMPLING
    term_weights = items.term_weights()
    terms_of = items.terms

    def gram_times(block: np.ndarray) -> np.ndarray:
        """A'A times ``block``, for the matrix A of TF-IDF passages."""

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, scaled = np.zeros_like(block), term_weights[:, None] * block
            for part in slices(batches, "text", 1 << 19):
                terms = terms_of(words(part.column("text"), lower=True).code)
                # Words that no item has weigh nothing.
                at = np.flatnonzero(terms < n_terms - 1)
                if not len(at):
                    continue
                terms, passage = terms[at], at // PASSAGE_WORDS
                starts = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
                product = np.add.reduceat(scaled[terms], starts)
                row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(terms))))
                order = np.argsort(terms, kind="stable")
                first = np.flatnonzero(np.append(True, np.diff(terms[order]) != 0))
                total[terms[order][first]] += np.add.reduceat(product[row[order]], first)
            total *= term_weights[:, None]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel().astype(np.float64))], ["cell", "value"])

        cells = documents.select("text").mapInArrow(multiply, "cell long, value double").where("value != 0").groupBy("cell").agg(
            F.sum("value").alias("value")).toPandas()
        out = np.zeros(block.size)
        out[cells["cell"].to_numpy(np.int64)] = cells["value"]
        return out.reshape(block.shape)

    random = np.random.default_rng(5)
    basis = random.normal(size=(n_terms, rank)).astype(np.float32)
    for _ in range(2):
        basis = np.linalg.qr(gram_times(basis))[0].astype(np.float32)
    basis = basis[:, :DIMENSIONS]
    basis = basis + OWN_SHARE * random.normal(size=basis.shape)
    items.projection = (term_weights[:, None] * basis).astype(np.float32)
    starts = [np.arange(0, max(len(c) - PASSAGE_WORDS, 0) + 4, 4) for c in items.codes]
    items.passages = np.concatenate([items.project(items.terms(c), s) if len(c) else np.zeros((len(s), items.projection.shape[1]), np.float32)
                                    for c, s in zip(items.codes, starts)])
    items.item_of = np.repeat(np.arange(len(items.codes)), [len(s) for s in starts])


def in_common_order(item: list[int], passage: list[int]) -> int:
    """Length of the longest common subsequence, with one bit per word of the item."""
    places: dict[int, int] = {}
    for i, code in enumerate(item):
        places[code] = places.get(code, 0) | 1 << i
    every = (1 << len(item)) - 1
    row = every
    for code in passage:
        match = row & places.get(code, 0)
        row = ((row + match) | (row - match)) & every
    return len(item) - row.bit_count()


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, in_order, at_word)``: every benchmark item that a document holds.

    ``in_order`` is the share of the item's words that the passage has in the
    same order, ``at_word`` where about it stands. Items of less than four
    words, null texts and null ids are passed over. Rows with the same ids are
    searched separately.
    """
    weights = word_weights(documents)
    waiting, found = [], None
    # The items go to every task, so a large benchmark takes several passes.
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        waiting.append(row)
        if len(waiting) == PASS_ITEMS:
            part = _search(documents, waiting, weights)
            found, waiting = part if found is None else found.unionByName(part), []
    if waiting or found is None:
        part = _search(documents, waiting, weights)
        found = part if found is None else found.unionByName(part)
    return found


def _search(documents: DataFrame, rows: list, weights: np.ndarray) -> DataFrame:
    schema = "doc_id long, item_id long, in_order double, at_word long"
    items = Items.of([r[0] for r in rows], [r[1] for r in rows], weights)
    if not len(items.vocabulary):
        return documents.sparkSession.createDataFrame([], schema)
    fit(items, documents)
    item_weights = items.term_weights()
    width = len(items.vocabulary) + 1
    item_lengths = np.array([len(c) for c in items.codes])
    item_words = np.unique(np.concatenate([i * width + items.terms(c) for i, c in enumerate(items.codes)]))
    answers = []
    for codes in items.codes:
        own = np.unique(codes)
        rarest = np.argsort(-weights[_counter(own)], kind="stable")[:max(1, len(own) // 4)]
        answers.append(set(own[rarest].tolist()))

    # Length of the passages, words from one to the next, words around them that may belong to the item,
    # the items' passages with the items they belong to, and the weights of the items' words.
    searches = [(PASSAGE_WORDS, STEP_WORDS, None, items.passages, items.item_of, item_weights)]
    for length in range(FEWEST_WORDS, PASSAGE_WORDS):
        chosen = item_lengths[items.item_of] == length
        if chosen.any():
            own = np.zeros_like(item_weights)
            terms = items.terms(np.concatenate([c for c in items.codes if len(c) == length]))
            own[terms] = item_weights[terms]
            # Their first passage is the whole item.
            searches.append((length, 1, length // 4, items.passages[chosen], items.item_of[chosen], own))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = words(part.column("text"), lower=True)
            terms = items.terms(texts.code)
            total = np.append(0, np.cumsum(weights[_counter(texts.code)] ** 2, dtype=np.float64))
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for length, step, around, passages, item_of, known_weights in searches:
                known = np.append(0, np.cumsum(known_weights[terms] ** 2, dtype=np.float64))
                starts = np.arange(0, len(texts.code), step)
                ends = np.minimum(starts + length, len(texts.code))
                shared = (known[ends] - known[starts]) / np.maximum(total[ends] - total[starts], 1e-9)
                starts = starts[shared >= LEAST_COSINE ** 2]
                for a in range(0, len(starts), 2048):
                    latent = items.project(terms, starts[a:a + 2048], length)
                    at, passage = np.nonzero(latent @ passages.T >= LEAST_COSINE)
                    pair = np.unique(starts[a + at] * len(items.ids) + item_of[passage])
                    near, item_at = pair // len(items.ids), pair % len(items.ids)
                    shared = np.zeros(len(pair), np.int64)
                    for j in range(length):
                        word = item_at * width + terms[np.minimum(near + j, len(terms) - 1)]
                        shared += item_words[np.minimum(np.searchsorted(item_words, word), len(item_words) - 1)] == word
                    likely = shared >= np.minimum(LEAST_SHARED, item_lengths[item_at] // 2)
                    for start, item in zip(near[likely].tolist(), item_at[likely].tolist()):
                        codes = items.codes[item]
                        beside = len(codes) if around is None else around
                        # The passage may lie anywhere in the item, but in one text.
                        for text in range(np.searchsorted(texts.first, start, "right") - 1,
                                          np.searchsorted(texts.first, min(start + length, len(texts.code)), "left")):
                            low = max(start - beside, texts.first[text])
                            region = texts.code[low:min(start + length + beside, texts.first[text + 1])].tolist()
                            if len(codes) < FEWEST_WORDS or best.get((text, item), (0,))[0] == 1:
                                continue
                            if len(answers[item].intersection(region)) < LEAST_ANSWER * len(answers[item]):
                                continue
                            share = in_common_order(codes.tolist(), region) / len(codes)
                            if share >= LEAST_IN_ORDER and share > best.get((text, item), (0,))[0]:
                                best[text, item] = share, int(start - texts.first[text])
            ids = part.column("doc_id").to_pylist()
            hits = [(ids[t], items.ids[i], share, max(at, 0)) for (t, i), (share, at) in best.items()]
            yield pa.RecordBatch.from_arrays([pa.array([h[j] for h in hits], kind) for j, kind in enumerate(
                (pa.int64(), pa.int64(), pa.float64(), pa.int64()))], ["doc_id", "item_id", "in_order", "at_word"])

    return documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(search, schema)


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no item of the benchmark, columns unchanged.

    Documents without an id are searched too. Null and empty texts hold nothing
    and stay, and rows with the same id stay or go together.
    """
    rows = documents.select(row_id().alias("doc_id"), F.struct("*").alias("document"))
    leaked = leaked_items(rows.select("doc_id", "document.text"), benchmark).select("doc_id").distinct()
    return rows.join(stored(leaked, "decontamination"), "doc_id", "left_anti").select("document.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches all documents of the corpus for all items of the benchmark."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
