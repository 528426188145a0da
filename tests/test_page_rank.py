"""PageRank against a direct solution of its equations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from linewise.operators.graph import ConvergenceError
from linewise.operators.page_rank import page_rank
from linewise.sources.tables import bucketed_table


def solved(pairs, damping=0.85):
    vertices = sorted({v for pair in pairs for v in pair})
    at = {v: i for i, v in enumerate(vertices)}
    linked = np.zeros((len(at), len(at)))
    for a, b in pairs:
        if a != b:
            linked[at[a], at[b]] = linked[at[b], at[a]] = 1
    degree = linked.sum(axis=0)
    passed = np.where(degree > 0, linked / np.maximum(degree, 1), 1 / len(at))
    ranks = np.linalg.solve(np.eye(len(at)) - damping * passed, np.full(len(at), (1 - damping) / len(at)))
    return dict(zip(vertices, ranks))


def ranks_of(spark, pairs, **options):
    return {r.vertex: r.page_rank for r in page_rank(spark.createDataFrame(pairs, "src bigint, dst bigint"), **options).collect()}


def test_hubs_chains_and_lone_vertices(spark):
    draw = random.Random(3)
    pairs = [(1, v) for v in range(2, 80)] + [(v, v + 1) for v in range(100, 160)] + [(200, 200), (201, 201), (5, 5)]
    pairs += [(draw.randrange(60), draw.randrange(60)) for _ in range(90)] + [(2, 1), (1, 2)]
    got, expected = ranks_of(spark, pairs), solved(pairs)
    assert got.keys() == expected.keys()
    assert all(abs(got[v] - expected[v]) <= 0.001 * expected[v] for v in expected)
    assert sum(got.values()) == pytest.approx(1, rel=0.001)


def test_no_edges_only_loops_and_round_limit(spark):
    assert ranks_of(spark, []) == {}
    assert ranks_of(spark, [(1, 1), (2, 2)]) == pytest.approx({1: 0.5, 2: 0.5})
    with pytest.raises(ConvergenceError):
        ranks_of(spark, [(1, 2), (2, 3)], max_rounds=1)


def test_tables_in_buckets_join_and_group_without_a_shuffle(spark):
    rows = spark.range(1000).selectExpr("id % 100 as vertex", "id as other")
    first, second = (bucketed_table(rows, "vertex", "test-buckets") for _ in range(2))
    counted = first.join(second.hint("merge"), "vertex").groupBy("vertex").count()
    assert {r["count"] for r in counted.collect()} == {100}
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("bucketed")]
