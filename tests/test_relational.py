"""Generic row operators: projection, fixed width, validation modes, filters, one per key."""

from __future__ import annotations

import pytest

from linewise.operators import relational as R


def lines_df(spark, texts):
    return spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)],
                                 "source_file string, line_no bigint, line string")


def test_project_fields_keeps_positions(spark):
    df = R.project_fields(lines_df(spark, ["a||c|", "x"]), "|", ["first", "second", "third"])
    rows = [(r.n_fields, r.first, r.second, r.third) for r in df.orderBy("line_no").collect()]
    assert rows == [(3, "a", "", "c"), (1, "x", None, None)]


def test_fixed_width(spark):
    df = R.fixed_width_fields(lines_df(spark, ["12345 20200101   4.5"]), {"station": (1, 5), "v": (16, 6)})
    assert [(r.station, r.v) for r in df.collect()] == [("12345", "4.5")]


def test_enforce_valid_modes(spark):
    parsed = lines_df(spark, ["ok", "bad"]).withColumn("is_valid", R.F.col("line") == "ok")
    assert R.enforce_valid(parsed).count() == 1
    with pytest.raises(Exception, match="invalid line at f:2"):
        R.enforce_valid(parsed, R.FAIL).select("source_file").collect()
    with pytest.raises(ValueError):
        R.enforce_valid(parsed, "ignore")


def test_filters(spark):
    df = spark.createDataFrame([(1, 1, 41.0), (1, 0, 40.0), (0, 1, float("nan")), (1, 1, None)],
                               "radio int, skipped int, t double")
    assert R.filter_flags(df, radio=1, skipped=1).count() == 2
    assert R.filter_threshold(df, "t", above=40.0).count() == 1
    assert R.filter_threshold(df, "t", below=40.5).count() == 1
    assert R.having_at_least(df, "t", 40.0).count() == 3


def test_one_per_key(spark):
    df = spark.createDataFrame([("d", 41.0, 1), ("d", 43.5, 0), ("e", 1.0, 5)], "k string, v double, r int")
    assert {r.k: r.v for r in R.one_per_key(df, ["k"], "v").collect()} == {"d": 43.5, "e": 1.0}
    assert {r.k: r.v for r in R.one_per_key(df, ["k"], "v", "r").collect()} == {"d": 41.0, "e": 1.0}
