"""Connected components of an undirected graph, as iterated DataFrame joins.

The algorithm alternates the *large-star* and *small-star* steps of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is
a ``groupBy().min()`` plus a join on the vertex; together they shrink every
component into a star around its smallest vertex in O(log^2 n) rounds, no
matter how long the longest path is, which plain label propagation cannot
promise (it needs as many rounds as the diameter).

Every step's edges and minimums are written as Parquet tables under the shared
checkpoint folder (``spark.checkpoint.dir``) and read back. This cuts the
lineage in a single pass (``DataFrame.checkpoint`` would compute each round
twice), so a lost executor only repeats the current step. A round replaces the
tables of the round before last, which keeps disk use level. The edge list
never reaches the driver. If the round limit is hit the job raises rather than
returning a partial answer.

Skew: hub vertices (and, after a few rounds, each component's root) carry many
edges. Minimums are partial aggregates. As both sides of the joins are stored
tables, they come straight from a shuffle, and adaptive execution can split
the edges of one vertex over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.session import fresh_work_dir

MAX_ROUNDS = 100


class ConvergenceError(RuntimeError):
    """Raised when connected components did not settle within the round limit."""


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Every vertex that occurs in ``src`` or ``dst``, once."""
    return (edges.select(F.col("src").alias("vertex"))
            .union(edges.select(F.col("dst").alias("vertex")))
            .distinct())


def canonical_edges(edges: DataFrame) -> DataFrame:
    """Undirected edges oriented as ``(a, b)`` with ``a > b``; repeats and self-loops removed."""
    return (edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
            .where(F.col("a") != F.col("b"))
            .distinct())


def smallest_below(e: DataFrame) -> DataFrame:
    # For each vertex with a smaller neighbour: the smallest such neighbour.
    return e.groupBy("a").agg(F.min("b").alias("m"))


def large_star(e: DataFrame, smallest: DataFrame) -> DataFrame:
    """Links every vertex's larger neighbours to the smallest vertex around it.

    ``smallest`` is :func:`smallest_below` of the edges ``e``. With edges
    oriented larger-to-smaller, the larger neighbours of u are the edges
    (x, u) and its smaller ones the (u, b). Repeated links are left in place:
    the small-star step removes them.
    """
    around = smallest.withColumnRenamed("a", "u")
    return e.join(around, e["b"] == around["u"], "left").select("a", F.coalesce("m", "b").alias("b"))


def small_star(e: DataFrame, smallest: DataFrame) -> DataFrame:
    """Links every vertex and its smaller neighbours to the smallest of these."""
    neighbours = e.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    itself = smallest.select("a", F.col("m").alias("b"))
    return neighbours.union(itself).where(F.col("a") != F.col("b")).distinct()


def is_star_forest(e: DataFrame) -> bool:
    """Whether oriented edges ``(a, b)``, ``a > b``, form stars around their smallest vertex.

    True when every vertex has at most one parent and no parent has a parent
    of its own. Large-star and small-star steps never merge or split
    components, so once this holds each star is exactly one component and its
    root, the smallest vertex of the star, is the component's label. One
    aggregation per check; nothing is collected but the empty-or-not answer.
    """
    roles = (e.select(F.col("a").alias("v"), F.lit(1).alias("as_child"), F.lit(0).alias("as_root"))
             .union(e.select(F.col("b").alias("v"), F.lit(0).alias("as_child"), F.lit(1).alias("as_root"))))
    per_vertex = roles.groupBy("v").agg(F.sum("as_child").alias("c"), F.sum("as_root").alias("r"))
    broken = per_vertex.where((F.col("c") > 1) | ((F.col("c") > 0) & (F.col("r") > 0)))
    return broken.isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS,
                         vertices: DataFrame | None = None) -> DataFrame:
    """``(vertex, component)`` for every vertex; the component is its smallest vertex id.

    ``edges`` has ``src`` and ``dst``; each row is an undirected edge.
    ``vertices`` (a ``vertex`` column) may add vertices without edges, each
    its own component. Rounds stop as soon as the edges form a star forest
    (:func:`is_star_forest`).
    """
    spark = edges.sparkSession
    work = fresh_work_dir(spark, "connected-components")

    def saved(df: DataFrame, name: str) -> DataFrame:
        path = f"{work}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    current = saved(canonical_edges(edges), "edges-0")
    n_edges, shrinking = current.count(), False
    rounds = 0
    # While rounds still remove edges the forest is still contracting, so the
    # star check (a shuffle) waits until the count holds; the count of a
    # written table comes from Parquet metadata.
    while shrinking or not is_star_forest(current):
        if rounds == max_rounds:
            raise ConvergenceError(f"connected components did not converge in {max_rounds} rounds")
        rounds += 1
        linked = saved(large_star(current, saved(smallest_below(current), "smallest")), "linked")
        current = saved(small_star(linked, saved(smallest_below(linked), "smallest-linked")), f"edges-{rounds % 2}")
        n_next = current.count()
        shrinking, n_edges = n_next < n_edges, n_next
    # In the star forest every edge joins a vertex to its component's root,
    # the smallest vertex; vertices without edges are their own root.
    every_vertex = graph_vertices(edges)
    if vertices is not None:
        every_vertex = every_vertex.union(vertices.select(F.col("vertex").cast("bigint")))
    candidates = (every_vertex.select("vertex", F.col("vertex").alias("component"))
                  .union(current.select(F.col("a").alias("vertex"), F.col("b").alias("component"))))
    return saved(candidates.groupBy("vertex").agg(F.min("component").alias("component")), "labels")
