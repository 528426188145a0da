"""Finds near-duplicate documents with circulant MinHash and confirms them on their full sets.

A document is the set of its word shingles. Circulant MinHash (Li and Li,
"C-MinHash", 2022) needs two permutations for a whole signature: one scatters
the shingles, and the other, shifted by one more place for each coordinate,
ranks them. Documents that agree on a band of coordinates are candidates.

Equal sets are one class from then on, however many copies there are. Classes
that share bands, directly or through others, form a neighbourhood; only there
are sets compared, exactly and whole. Classes that are linked already, through
others too, need no further comparison, so a large group of near copies costs
little more than one pass over it. A large neighbourhood is cut into blocks, and
each pair of blocks is compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.tables import read_table, row_id, stored
from linewise.llm.tokens import mix, slices, words
from linewise.operators.graph import connected_components

# 32 bands of 4: a pair at a similarity of 0.8 is missed once in 20 million.
BANDS, BAND_ROWS = 32, 4
UNIVERSE_BITS = 20
BLOCK_CLASSES = 2048
# Small neighbourhoods share tasks that compare about so many shingles each.
TASK_SHINGLES = 1 << 20
SHINGLE_WORDS = 5
LEAST_PERCENT = 80


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``n``-word shingles of every text, as fingerprints in order, and where each text's begin.

    A text with fewer words has its whole word sequence as only shingle.
    """
    found = words(texts, lower=True)
    codes, whole = found.grams(n)
    text_of = found.text_of
    codes, text_of = codes[whole], text_of[whole]
    short = np.flatnonzero((found.count > 0) & (found.count < n))
    if len(short):
        own = [found.code[found.first[i]:found.first[i + 1]] for i in short]
        whole_text = np.array([mix(np.array([sum(int(c) * 31 ** j for j, c in enumerate(o, 1)) % (1 << 64)], np.uint64))[0]
                               for o in own], np.uint64)
        codes, text_of = np.append(codes, whole_text), np.append(text_of, short)
    order = np.lexsort((codes, text_of))
    codes, text_of = codes[order], text_of[order]
    new = np.append(True, (codes[1:] != codes[:-1]) | (text_of[1:] != text_of[:-1]))[:len(codes)]
    return codes[new], np.searchsorted(text_of[new], np.arange(len(texts) + 1))


def circulant_bands(codes: np.ndarray, first: np.ndarray, scatter: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """One key per band for every non-empty set; ``ranks[i, k]`` is the rank of place ``i`` after ``k`` shifts."""
    places = scatter[(codes >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)]
    signature = np.zeros((len(first) - 1, BANDS * BAND_ROWS), np.uint64)
    for i, (a, b) in enumerate(zip(first, first[1:])):
        parts = [ranks[places[x:min(x + 4096, b)]].min(0) for x in range(a, b, 4096)]
        if parts:
            signature[i] = np.minimum.reduce(parts)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signature), BANDS)).copy()
    for j in range(BAND_ROWS):
        keys = mix(keys * np.uint64(31) + signature[:, j::BAND_ROWS])
    return keys


def describe_sets(documents: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit fingerprint of the set (``set_a``, ``set_b``) and its ``bands``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(11)
        scatter, ranks = (random.permutation(1 << UNIVERSE_BITS).astype(np.int32) for _ in range(2))
        shifts = BANDS * BAND_ROWS
        ranks = np.lib.stride_tricks.sliding_window_view(np.append(ranks, ranks[:shifts - 1]), shifts)
        for part in slices(batches, "text"):
            codes, first = shingle_sets(part.column("text"), n)
            totals = [np.append(np.uint64(0), np.cumsum(c)) for c in (mix(codes), mix(codes ^ np.uint64(0x5851F42D4C957F2D)))]
            keys = circulant_bands(codes, first, scatter, ranks)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(first)),
                 *[pa.array((t[first[1:]] - t[first[:-1]]).view(np.int64)) for t in totals],
                 pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * BANDS, keys.view(np.int64).ravel())],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _links(members: pa.Table, percent: int) -> pa.Table:
    """Links between classes of one neighbourhood that connect all that are similar enough."""
    near, size, doc = (np.asarray(members[c]) for c in ("near", "n_shingles", "doc_id"))
    order = np.lexsort((doc, size, near))
    near, size, doc = near[order], size[order], doc[order]
    codes = np.frombuffer(b"".join(members["codes"].take(pa.array(order)).to_pylist()), np.uint64)
    first = np.append(0, np.cumsum(size))
    known, codes = np.unique(codes, return_inverse=True)
    # Later classes that are not too large: their sizes are in order.
    last = np.array([np.searchsorted(near, x, "right") for x in near]) if len(near) else near
    mine, group, found = np.zeros(len(known), bool), np.arange(len(doc)), []
    for i in range(len(doc)):
        end = i + 1 + np.searchsorted(size[i + 1:last[i]], size[i] * 100 // percent, "right")
        others = i + 1 + np.flatnonzero(group[i + 1:end] != group[i])
        if not len(others):
            continue
        mine[codes[first[i]:first[i + 1]]] = True
        starts = np.cumsum(size[others]) - size[others]
        at = np.repeat(first[others] - starts, size[others]) + np.arange(size[others].sum())
        shared = np.add.reduceat(mine[codes[at]].astype(np.int32), starts)
        mine[codes[first[i]:first[i + 1]]] = False
        for j in others[100 * shared >= percent * (size[i] + size[others] - shared)]:
            if group[i] != group[j]:
                found.append((doc[i], doc[j]))
                group[group == group[j]] = group[i]
    return pa.table({"src": pa.array([a for a, _ in found], pa.int64()), "dst": pa.array([b for _, b in found], pa.int64())})


def near_duplicates(documents: DataFrame, n: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Two documents are linked if their sets of ``n``-word shingles, in lower
    case, share at least ``percent`` per cent of their union. The component is
    the smallest ``doc_id`` that links lead to, and that document is kept. An
    empty or null text is linked with nothing. Rows with the same id are one
    document; those without an id stay unlinked, without a component, and are
    kept.
    """
    described = stored(describe_sets(documents, n), "near-duplicates")
    same = ["set_a", "set_b", "n_shingles"]
    classes = stored(described.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                     .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "near-duplicates")
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("doc_id").alias("src"), F.count("*").alias("n")).where("n > 1")
                    .select("band", "src"), "near-duplicates")
    near = stored(connected_components(
        banded.join(shared, "band").where("src != doc_id").select("src", F.col("doc_id").alias("dst")).distinct())
        .select(F.col("vertex").alias("doc_id"), F.col("component").alias("near")), "near-duplicates")

    mean = classes.agg(F.avg("n_shingles")).first()[0] or 0
    small_tasks = 1 + int(near.count() * mean / TASK_SHINGLES)
    # How many blocks a neighbourhood has; nearly all have one.
    blocks = F.ceil(F.col("n") / BLOCK_CLASSES).cast("int")
    sizes = near.groupBy("near").agg(F.count("*").alias("n")).where(blocks > 1).select(
        F.col("near").alias("large"), blocks.alias("blocks"))
    near = near.join(stored(sizes, "near-duplicates"), F.col("near") == F.col("large"), "left")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != own)
    tasks = F.when(F.col("blocks").isNull(), F.array(F.struct(F.pmod(F.xxhash64("near"), F.lit(small_tasks)).alias("task"),
                                                              F.lit(-1).alias("low"), F.lit(-1).alias("high")))).otherwise(
        F.transform(others, lambda b: F.struct(F.col("near").alias("task"), F.least(b, own).alias("low"),
                                               F.greatest(b, own).alias("high"))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            codes, first = shingle_sets(part.column("text"), n)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("near"), part.column("tasks"), pa.array(np.diff(first)),
                 pa.array([codes[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                ["doc_id", "near", "tasks", "n_shingles", "codes"])

    links = (documents.select(F.col("doc_id").cast("long"), "text").join(near.select("doc_id", "near", tasks.alias("tasks")), "doc_id")
             .mapInArrow(sets, "doc_id long, near long, tasks array<struct<task:long,low:int,high:int>>, n_shingles long, codes binary")
             .select("doc_id", "near", "n_shingles", "codes", F.explode("tasks").alias("at"))
             .groupBy("at.task", "at.low", "at.high").applyInArrow(lambda t: _links(t, percent), "src long, dst long"))
    component = connected_components(stored(links, "near-duplicates"))

    # Copies and links lead to the component of their class.
    moved = stored(classes.select(*same, "doc_id").join(component, F.col("doc_id") == F.col("vertex"), "left")
                   .select(*same, F.coalesce("component", "doc_id").alias("component")), "near-duplicates")
    return (described.drop("bands").join(moved, same, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id; columns unchanged.

    Documents without an id take part behind all others. Null and empty texts
    are near to nothing and stay, and rows with the same id stay or go together.
    """
    rows = documents.select(row_id().alias("doc_id"), F.struct("*").alias("document"))
    dropped = near_duplicates(rows.select("doc_id", "document.text")).where("not kept").select("doc_id").distinct()
    return rows.join(stored(dropped, "near-duplicates"), "doc_id", "left_anti").select("document.*")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups all documents of the corpus by shingles of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), 4)
