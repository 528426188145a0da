"""Connected components: small graphs, long chains, a union-find check and reference SQL."""

from __future__ import annotations

import random

import pytest
from conftest import assert_same_rows, duck_rows, spark_rows

from linewise.operators.graph import ConvergenceError, connected_components, large_star, small_star, smallest_below
from linewise.plans import graph
from linewise.sources.tables import read_edges


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def union_find_labels(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def labels_of(df):
    return {r.vertex: r.component for r in df.collect()}


def test_small_graph(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 4), (6, 6)]
    e = edges_df(spark, pairs)
    assert graph.connected_component_count(e).first().n_components == 3
    assert labels_of(graph.connected_component_labels(e)) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}
    sizes = {r.size: r.n_components for r in graph.component_sizes(e).collect()}
    assert sizes == {3: 1, 2: 1, 1: 1}
    top = [tuple(r) for r in graph.largest_components(e, k=2).collect()]
    assert top == [(1, 1, 3, 3), (2, 4, 2, 1)]


def test_isolated_vertices_count_when_supplied(spark):
    e = edges_df(spark, [(1, 2), (2, 3), (3, 1), (4, 5), (5, 4), (6, 6)])
    vertices = spark.range(1, 8).withColumnRenamed("id", "vertex")
    assert graph.connected_component_count(e, vertices=vertices).first().n_components == 4
    sizes = {r.size: r.n_components for r in graph.component_sizes(e, vertices=vertices).collect()}
    assert sizes == {3: 1, 2: 1, 1: 2}
    top = [tuple(r) for r in graph.largest_components(e, k=4, vertices=vertices).collect()]
    assert top == [(1, 1, 3, 3), (2, 4, 2, 1), (3, 6, 1, 1), (4, 7, 1, 0)]


def test_empty_graph(spark):
    e = edges_df(spark, [])
    assert graph.connected_component_count(e).first().n_components == 0


def test_long_chain_in_reverse_order(spark):
    n = 1000
    pairs = [(i + 1, i) for i in range(n - 1, 0, -1)]
    labels = labels_of(graph.connected_component_labels(edges_df(spark, pairs)))
    assert len(labels) == n and set(labels.values()) == {1}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)]
    pairs += [(v, v) for v in range(400, 410)]
    assert labels_of(connected_components(edges_df(spark, pairs))) == union_find_labels(pairs)


def test_round_limit_raises(spark):
    pairs = [(i, i + 1) for i in range(64)]
    with pytest.raises(ConvergenceError):
        connected_components(edges_df(spark, pairs), max_rounds=1).collect()


def test_degrees(spark):
    e = edges_df(spark, [(1, 2), (2, 1), (1, 2), (1, 1), (3, 3), (1, 4)])
    got = {r.vertex: (r.degree, r.n_edge_rows) for r in graph.vertex_degrees(e).collect()}
    assert got == {1: (2, 5), 2: (1, 3), 3: (0, 1), 4: (1, 1)}


def test_labels_match_union_find_on_table(spark, sf_medium):
    edges = read_edges(spark, sf_medium)
    pairs = [(r.src, r.dst) for r in edges.collect()]
    assert labels_of(graph.connected_component_labels(edges)) == union_find_labels(pairs)


@pytest.mark.parametrize("name", [
    "connected_component_labels", "connected_component_count", "component_sizes",
    "largest_components", "vertex_degrees",
    "connected_component_labels_with_vertices",
])
def test_matches_reference_sql(spark, sf_small, name):
    df = getattr(graph, f"{name}_from_tables")(spark, sf_small)
    sql = getattr(graph, f"{name.upper()}_SQL")
    assert_same_rows(spark_rows(df), duck_rows(sf_small, sql))


def test_star_forest_check(spark):
    from linewise.operators.graph import is_star_forest
    def e(pairs):
        return spark.createDataFrame(pairs, "a bigint, b bigint")
    assert is_star_forest(e([(2, 1), (3, 1), (5, 4)]))
    assert is_star_forest(e([]))
    assert not is_star_forest(e([(3, 2), (2, 1)]))      # a parent with a parent
    assert not is_star_forest(e([(3, 1), (3, 2)]))      # two parents


@pytest.mark.parametrize("step, hub_edges", [
    # A low-numbered hub gathers its larger neighbours, a high-numbered one its smaller ones.
    (large_star, [(i, 1) for i in range(2, 60_000)] + [(1, 0)]),
    (small_star, [(60_000, i) for i in range(60_000)]),
])
def test_edges_of_a_hub_are_split_over_tasks(spark, scratch, step, hub_edges):
    import pandas as pd

    def stored(df, name):
        df.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    others = [(v + 1, v) for v in range(100_000, 104_000, 2)]
    edges = stored(spark.createDataFrame(pd.DataFrame(hub_edges + others, columns=["a", "b"])).repartition(8), "edges")
    smallest = stored(smallest_below(edges), "smallest")
    lowered = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
               "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {key: spark.conf.get(key, None) for key in lowered}
    for key, value in lowered.items():
        spark.conf.set(key, value)
    try:
        result = step(edges, smallest)
        result.collect()
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
