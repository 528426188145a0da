"""Graph jobs over an undirected edge list: components, their sizes and degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.aggregates import top_k
from linewise.operators.graph import MAX_ROUNDS, connected_components
from linewise.operators.page_rank import page_rank
from linewise.sources.tables import read_edges, read_vertices

LARGEST_COMPONENTS = 10


def connected_component_labels(edges: DataFrame, max_rounds: int = MAX_ROUNDS,
                               vertices: DataFrame | None = None) -> DataFrame:
    """``(vertex, component)``: each vertex with the smallest vertex id of its component."""
    return connected_components(edges, max_rounds, vertices)


def connected_component_count(edges: DataFrame, max_rounds: int = MAX_ROUNDS,
                              vertices: DataFrame | None = None) -> DataFrame:
    """One row: the number of components (each has exactly one vertex that is its own label).

    Optional ``vertices`` adds vertices without edges, each its own component.
    """
    labels = connected_components(edges, max_rounds, vertices)
    return labels.agg(F.count_if(F.col("vertex") == F.col("component")).alias("n_components"))


def component_sizes(edges: DataFrame, max_rounds: int = MAX_ROUNDS,
                    vertices: DataFrame | None = None) -> DataFrame:
    """How many components have each vertex count."""
    per_component = connected_components(edges, max_rounds, vertices).groupBy("component").agg(
        F.count(F.lit(1)).alias("size"))
    return per_component.groupBy("size").agg(F.count(F.lit(1)).alias("n_components"))


def largest_components(edges: DataFrame, k: int = LARGEST_COMPONENTS, max_rounds: int = MAX_ROUNDS,
                       vertices: DataFrame | None = None) -> DataFrame:
    """The ``k`` components with most vertices, with their distinct undirected edge counts.

    Ties go to the smaller component id. Self-loops count once per vertex,
    repeated and reversed edges not again.
    """
    labels = connected_components(edges, max_rounds, vertices)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
    # ``top`` has at most k rows, so broadcasting it is bounded by k.
    top = F.broadcast(top_k(sizes, k, [F.col("n_vertices").desc(), F.col("component").asc()]))
    members = labels.join(top.select("component"), "component")
    pairs = edges.select(F.least("src", "dst").alias("vertex"), F.greatest("src", "dst").alias("other")).distinct()
    # The union gives components without edges a row too.
    n_edges = (pairs.join(members, "vertex").select("component", F.lit(1).alias("edge"))
               .union(top.select("component", F.lit(0)))
               .groupBy("component").agg(F.sum("edge").alias("n_edges")))
    return n_edges.join(top, "component").select("rank", "component", "n_vertices", "n_edges").orderBy("rank")


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Per vertex: distinct neighbours (self-loops add none) and edge rows it appears in."""
    ends = (edges.select(F.col("src").alias("vertex"), F.col("dst").alias("other"))
            .union(edges.where(F.col("src") != F.col("dst"))
                   .select(F.col("dst").alias("vertex"), F.col("src").alias("other"))))
    return ends.groupBy("vertex").agg(
        F.count_distinct(F.when(F.col("other") != F.col("vertex"), F.col("other"))).alias("degree"),
        F.count(F.lit(1)).alias("n_edge_rows"),
    )


def connected_component_labels_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connected_component_labels(read_edges(spark, tables_dir))


def connected_component_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connected_component_count(read_edges(spark, tables_dir))


def connected_component_labels_with_vertices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of all vertices of the edge list and the vertex list; those without edges are their own component."""
    return connected_component_labels(read_edges(spark, tables_dir), vertices=read_vertices(spark, tables_dir))


def component_sizes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return component_sizes(read_edges(spark, tables_dir))


def largest_components_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_components(read_edges(spark, tables_dir))


def vertex_degrees_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vertex_degrees(read_edges(spark, tables_dir))


def vertex_page_rank_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most central vertices of the edge list have the highest ranks."""
    return page_rank(read_edges(spark, tables_dir))


# --- reference SQL (DuckDB) over a view named graph_edges ---------------------

_LABELS = """WITH RECURSIVE u AS (
  SELECT src AS a, dst AS b FROM graph_edges UNION SELECT dst, src FROM graph_edges),
r(v, c) AS (
  SELECT a, a FROM u
  UNION
  SELECT u.b, r.c FROM r JOIN u ON u.a = r.v WHERE r.c < u.b),
labels AS (SELECT v AS vertex, min(c) AS component FROM r GROUP BY v)"""

CONNECTED_COMPONENT_LABELS_SQL = f"{_LABELS} SELECT vertex, component FROM labels"

CONNECTED_COMPONENT_LABELS_WITH_VERTICES_SQL = f"""{_LABELS}
SELECT vertex, component FROM labels
UNION SELECT vertex, vertex FROM graph_vertices WHERE vertex NOT IN (SELECT vertex FROM labels)"""

CONNECTED_COMPONENT_COUNT_SQL = f"{_LABELS} SELECT count(DISTINCT component) AS n_components FROM labels"

COMPONENT_SIZES_SQL = f"""{_LABELS}
SELECT size, count(*) AS n_components FROM (SELECT component, count(*) AS size FROM labels GROUP BY component)
GROUP BY size"""

LARGEST_COMPONENTS_SQL = f"""{_LABELS},
sizes AS (SELECT component, count(*) AS n_vertices FROM labels GROUP BY component),
pairs AS (SELECT DISTINCT least(src, dst) AS x, greatest(src, dst) AS y FROM graph_edges),
edge_counts AS (SELECT component, count(*) AS n_edges FROM pairs JOIN labels ON labels.vertex = pairs.x GROUP BY component)
SELECT CAST(row_number() OVER (ORDER BY n_vertices DESC, sizes.component) AS INTEGER) AS rank,
       sizes.component, n_vertices, coalesce(n_edges, 0) AS n_edges
FROM sizes LEFT JOIN edge_counts USING (component)
ORDER BY rank LIMIT {LARGEST_COMPONENTS}"""

VERTEX_DEGREES_SQL = """
WITH ends AS (SELECT src AS vertex, dst AS other FROM graph_edges
              UNION ALL SELECT dst, src FROM graph_edges WHERE src <> dst)
SELECT vertex, count(DISTINCT other) FILTER (WHERE other <> vertex) AS degree, count(*) AS n_edge_rows
FROM ends GROUP BY vertex"""
