"""PageRank of an undirected graph, as iterated DataFrame joins.

Ranks solve ``rank = base + damping * (what the neighbours pass on)``. Plain
repetition of that equation settles by a factor of ``damping`` a round. In an
undirected graph the equation, taken per neighbour (``rank / degree``), is
symmetric, so each round may also use the one before it (Golub and Varga,
"Chebyshev semi-iterative methods", 1961); at 0.85 the factor drops to 0.56.

Every third round is written as a Parquet table under ``spark.checkpoint.dir``,
which cuts the lineage: a lost executor repeats at most three rounds. Links and
ranks are stored in buckets by vertex, so a round shuffles only what vertices
pass on, never the links. Only two numbers per written round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.graph import ConvergenceError, canonical_edges
from linewise.sources.tables import bucketed_table, written_table

MAX_ROUNDS = 200
ROUNDS_PER_TABLE = 3
TOLERANCE = 0.0005


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = TOLERANCE,
              max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(vertex, page_rank)`` for every vertex of the undirected ``edges`` (``src``, ``dst``).

    Repeated and reversed edges count once and self-loops join nothing.
    Vertices without neighbours spread their rank over all. Each rank is within
    ``tolerance``, relative to itself, of the exact solution; if that is not
    reached in ``max_rounds``, :class:`ConvergenceError` is raised.
    """
    pairs = canonical_edges(edges)
    links = bucketed_table(pairs.select(F.col("a").alias("vertex"), F.col("b").alias("other"))
                           .union(pairs.select("b", "a")), "vertex", "page-rank-links")
    degrees = bucketed_table(links.groupBy("vertex").agg(F.count(F.lit(1)).alias("degree")), "vertex", "page-rank-degrees", dealt=True)
    # An edge with one end missing names a vertex, as a self-loop does.
    named = edges.select(F.greatest("src", "dst").alias("vertex"), F.least("src", "dst").alias("other"))
    alone = written_table(named.where("vertex = other").select("vertex").distinct().join(degrees, "vertex", "left_anti"),
                          "page-rank-alone")
    n_alone = alone.count()
    n_linked, n_links = degrees.agg(F.count(F.lit(1)), F.sum("degree")).first()
    n = n_linked + n_alone
    # What vertices without neighbours pass on reaches all vertices alike, so
    # it only raises the base, which is also the rank of those vertices.
    base = (1 - damping) / (n - damping * n_alone) if n else 0.0
    alone = alone.select("vertex", F.lit(base).alias("page_rank"))
    if not n_linked:
        return alone

    # ``share`` is rank / degree, ``before`` the share a round earlier. The
    # first shares are what follows from equal ones that add up to all rank.
    equal = (1 - base * n_alone) / n_links
    state = degrees.select("vertex", "degree", (F.lit(base) / F.col("degree") + F.lit(damping * equal)).alias("share"),
                           F.lit(0.0).alias("before"))
    weight = 1.0
    # Seven digits of what is passed on are ample, except for very small tolerances.
    digits = "float" if tolerance >= 0.00001 else "double"
    for done in range(max_rounds):
        # Merge joins keep the buckets; a broadcast would deal the rows anew.
        passed = (links.join(state.select("vertex", "share").hint("merge"), "vertex")
                  .groupBy(F.col("other").alias("vertex")).agg(F.sum(F.col("share").cast(digits)).alias("passed")))
        step = (F.lit(base) + F.lit(damping) * F.col("passed")) / F.col("degree")
        # All vertices here have neighbours. A left join lets Spark leave out sums that a later round does not need.
        state = state.join(passed.hint("merge"), "vertex", "left").select(
            "vertex", "degree", (F.lit(weight) * (step - F.col("before")) + F.col("before")).alias("share"),
            F.col("share").alias("before"), F.abs(step - F.col("share")).cast("float").alias("gap"))
        weight = 1 / (1 - damping ** 2 * weight / (4 if done else 2))
        if (done + 1) % ROUNDS_PER_TABLE and done + 1 < max_rounds:
            continue
        state = bucketed_table(state, "vertex", "page-rank-round", dealt=True)
        # No share is further from the solution than the largest gap / (1 - damping).
        gap, least = state.agg(F.max("gap"), F.min("before")).first()
        if gap <= tolerance * (1 - damping) * least:
            return state.select("vertex", (F.col("before") * F.col("degree")).alias("page_rank")).union(alone)
    raise ConvergenceError(f"page ranks did not settle in {max_rounds} rounds")
