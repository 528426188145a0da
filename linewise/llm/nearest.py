"""Exact top-k inner-product search with cover trees over queries and data together.

Vectors are dealt to cells around pivots and packed into blocks of bounded
size. A cover tree over a block holds, for every node, a centre and the radius
that covers all its points. Two nodes can't hold a pair that scores above

    q.r + R_q |r| + R_r |q| + R_q R_r

(Curtin and Ram, "Dual-tree fast exact max-kernel search", 2014), with centres
q and r and radii R_q and R_r. Where that is below the worst kth score of the
query node, the pair of nodes is left out with everything beneath it. The same
bound first decides which blocks need to meet at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm.tables import read_table, stored

BLOCK_ROWS = 4096
LEAF_ROWS = 256
CHILDREN = 16
# Pivots are chosen among at most this many vectors; every vector is indexed.
PIVOT_SAMPLE = 8192
MOST_PIVOTS = 512


def spread_out(points: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``n`` points far from one another, and for every point the nearest of them."""
    chosen, nearest = [0], np.zeros(len(points), np.int64)
    distance = ((points - points[0]) ** 2).sum(1)
    while len(chosen) < n and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        to_new = ((points - points[chosen[-1]]) ** 2).sum(1)
        nearest[to_new < distance] = len(chosen) - 1
        distance = np.minimum(distance, to_new)
    return np.array(chosen), nearest


class Node:
    """A node of a cover tree: its rows all lie within ``radius`` of ``centre``."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        own = points[rows]
        self.rows, self.centre = rows, own.mean(0)
        self.radius = float(np.sqrt(((own - self.centre) ** 2).sum(1).max())) * (1 + 1e-9)
        self.norm = float(np.sqrt(self.centre @ self.centre))
        self.children: list[Node] = []
        if len(rows) > LEAF_ROWS and self.radius > 0:
            _, nearest = spread_out(own, CHILDREN)
            self.children = [Node(points, rows[nearest == i]) for i in range(nearest.max() + 1)]

    def best_with(self, other: Node) -> float:
        """No pair of points of the two nodes scores higher."""
        return (float(self.centre @ other.centre) + self.radius * other.norm + other.radius * self.norm
                + self.radius * other.radius) * (1 + 1e-12) + 1e-6


class BestScores:
    """The k best (score, id) found so far for every query of a block."""

    def __init__(self, n: int, k: int, at_least: np.ndarray):
        self.scores = np.full((n, k), -np.inf)
        self.ids = np.full((n, k), np.iinfo(np.int64).max)
        self.at_least = at_least

    def worst(self, rows: np.ndarray) -> float:
        return float(np.maximum(self.scores[rows, -1], self.at_least[rows]).min())

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        scores = np.concatenate([self.scores[rows], scores], 1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], 1)
        order = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_together(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int,
                    at_least: np.ndarray) -> BestScores:
    """The ``k`` best rows of ``data`` for each query, leaving out scores below ``at_least`` and the query's own id."""
    best = BestScores(len(queries), k, at_least)
    waiting = [(Node(queries, np.arange(len(queries))), Node(data, np.arange(len(data))))]
    while waiting:
        q, r = waiting.pop()
        if q.best_with(r) < best.worst(q.rows):
            continue
        if not q.children and not r.children:
            scores = queries[q.rows] @ data[r.rows].T
            scores[query_ids[q.rows][:, None] == data_ids[r.rows]] = -np.inf
            best.offer(q.rows, scores, data_ids[r.rows])
        elif r.children and (not q.children or r.radius >= q.radius):
            # The most promising child comes last and so is searched first.
            waiting += [(q, c) for c in sorted(r.children, key=lambda c: q.best_with(c))]
        else:
            waiting += [(c, r) for c in q.children]
    return best


def _pack(values: np.ndarray) -> bytes:
    # Four bytes a component unless one is too large.
    return values.astype(np.int32 if np.abs(values).max(initial=0) < 1 << 31 else np.int64).tobytes()


def _matrix(packed: bytes, rows: int, width: int) -> np.ndarray:
    return np.frombuffer(packed, np.int32 if len(packed) == 4 * rows * width else np.int64).reshape(rows, width).astype(np.float64)


def packed_blocks(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """One row per block of at most about :data:`BLOCK_ROWS` vectors of one cell, with its centre and radius."""

    @F.arrow_udf("int")
    def nearest_pivot(values: pa.Array) -> pa.Array:
        x = np.asarray(values.flatten()).reshape(len(values), -1).astype(np.float64)
        return pa.array((x @ pivots.T - 0.5 * (pivots ** 2).sum(1)).argmax(1).astype(np.int32))

    def pack(block: pa.Table) -> pa.Table:
        values = np.asarray(block["values"].combine_chunks().flatten()).astype(np.int64)
        x = values.reshape(block.num_rows, -1).astype(np.float64)
        centre = x.mean(0)
        return pa.table({"ids": [np.asarray(block["vec_id"]).astype(np.int64).tobytes()], "packed": [_pack(values)],
                         "centre": [centre], "norm": [float(np.sqrt(centre @ centre))],
                         "radius": [float(np.sqrt(((x - centre) ** 2).sum(1).max())) * (1 + 1e-9)]})

    in_cells = stored(vectors.withColumn("cell", nearest_pivot("values")), "nearest")
    # One count per pivot, of which there are at most MOST_PIVOTS.
    parts = in_cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    return stored(in_cells.join(F.broadcast(parts), "cell")
                  .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
                  .groupBy("cell", "part").applyInArrow(
                      pack, "ids binary, packed binary, centre array<double>, norm double, radius double")
                  .withColumn("block", F.xxhash64("ids")), "nearest")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other rows of every query, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``values``, an array of whole numbers. Rows
    with a null id, null or missing values, or a length other than the most
    common one take no part. Rows that share a query's id count as its own.
    Scores are exact up to 2**53.
    """
    length = vectors.agg(F.mode(F.size("values"))).first()[0]
    vectors = stored(vectors.where(F.col("vec_id").isNotNull() & (F.size("values") == F.lit(length)) & (F.size("values") > 0)
                                   & ~F.exists("values", lambda v: v.isNull())), "nearest")
    sample = vectors.select("values", F.xxhash64("vec_id").alias("turn"), "vec_id").orderBy("turn", "vec_id").limit(PIVOT_SAMPLE)
    sample = np.array([r[0] for r in sample.select("values").collect()], np.float64).reshape(-1, length or 1)
    n_pivots = min(MOST_PIVOTS, max(1, vectors.count() // BLOCK_ROWS))
    pivots = sample[spread_out(sample, n_pivots)[0]] if len(sample) else np.zeros((1, length or 1))
    data, queries = packed_blocks(vectors, pivots), packed_blocks(vectors.where(is_query), pivots)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                best = search_together(_matrix(row["queries"], len(query_ids), length), query_ids, _matrix(row["packed"], len(ids), length),
                                       ids, k, np.full(len(query_ids), row["at_least"]))
                at, column = np.nonzero(np.isfinite(best.scores))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), row["query_block"])), pa.array(query_ids[at]), pa.array(best.ids[at, column]),
                     pa.array(best.scores[at, column].astype(np.int64))], ["query_block", "query_id", "vec_id", "score"])

    def searched(pairs: DataFrame) -> DataFrame:
        packed = queries.select(F.col("block").alias("query_block"), F.col("ids").alias("query_ids"),
                                F.col("packed").alias("queries"))
        return (pairs.join(packed, "query_block").join(data.select("block", "ids", "packed"), "block")
                .select("query_block", "query_ids", "queries", "ids", "packed", "at_least")
                .mapInArrow(search, "query_block long, query_id long, vec_id long, score long"))

    # Summaries of blocks, not vectors, meet here: the query set against all rows.
    product = F.aggregate(F.zip_with("query_centre", "centre", lambda x, y: x * y), F.lit(0.0), lambda a, b: a + b)
    most = (product + F.col("query_radius") * F.col("norm") + F.col("radius") * F.col("query_norm")
            + F.col("radius") * F.col("query_radius")) * (1 + 1e-12) + 1e-6
    pairs = stored(queries.select(F.col("block").alias("query_block"), F.col("centre").alias("query_centre"),
                                  F.col("norm").alias("query_norm"), F.col("radius").alias("query_radius"))
                   .join(data.select("block", "centre", "norm", "radius"), F.lit(True))
                   .select("query_block", "block", product.alias("likely"), most.alias("most")), "nearest")
    # Each query block meets its most promising block first; its worst kth
    # score there then rules out blocks that can't do better.
    first = pairs.groupBy("query_block").agg(F.max_by("block", F.struct("likely", "block")).alias("block"))
    found = stored(searched(first.withColumn("at_least", F.lit(float("-inf")))), "nearest")
    reached = (found.groupBy("query_block", "query_id").agg(F.count("*").alias("n"), F.min("score").alias("worst"))
               .groupBy("query_block").agg(F.min(F.when(F.col("n") >= k, F.col("worst").cast("double"))
                                                 .otherwise(F.lit(float("-inf")))).alias("at_least"),
                                           F.count("*").alias("n_queries")))
    sizes = queries.select(F.col("block").alias("query_block"), (F.length("ids") / 8).alias("size"))
    # A query that found nothing yet has no bound.
    reached = sizes.join(reached, "query_block", "left").select("query_block", F.when(
        F.col("n_queries") == F.col("size"), F.col("at_least")).otherwise(F.lit(float("-inf"))).alias("at_least"))
    rest = (pairs.join(first, ["query_block", "block"], "left_anti").join(reached, "query_block")
            .where(F.col("most") >= F.col("at_least")).select("query_block", "block", "at_least"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.unionByName(searched(rest)).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, in steps of 1/256."""
    scaled = F.transform("embedding", lambda x: F.when(
        F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None)).otherwise(F.floor(x.cast("double") * 256)))
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", scaled.alias("values"))
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0, 5)
