"""Keyed aggregates, job-wide counters and top-k ranking.

All keyed aggregates are plain ``groupBy().agg()`` calls, so Spark plans a
partial (map-side) aggregate before the shuffle: a key that holds a third of
all rows still sends only one partial row per task across the network.
Distinct counts use Spark's exact two-stage plan (deduplicate on key and
value, then count per key), which is also skew-safe because the first
exchange is keyed by the value too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sketch size for approximate distinct counts: 2^14 registers, a relative
# standard error near 0.8%. Small sets are counted exactly by the sketch's
# list mode.
HLL_LG_K = 14

# Rank accuracy for approximate percentiles per key: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000

# Items a quantile sketch keeps per level: a rank error near 0.02% of all rows.
QUANTILE_K = 32768

# Sketches of all rows are first merged in so many tasks, then in one.
SKETCH_GROUPS = 1024


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: str | Sequence[str], value: str, name: str) -> DataFrame:
    """Integer sum of ``value`` per key; a key whose values are all zero keeps 0."""
    return df.groupBy(*_keys(keys)).agg(F.sum(value).cast("bigint").alias(name))


def max_by_key(df: DataFrame, keys: str | Sequence[str], value: str, name: str,
               floor: int | float | None = None) -> DataFrame:
    """Maximum per key, optionally never below ``floor``."""
    top = F.max(value)
    if floor is not None:
        top = F.greatest(top, F.lit(floor).cast(df.schema[value].dataType))
    return df.groupBy(*_keys(keys)).agg(top.alias(name))


def avg_by(df: DataFrame, keys: str | Sequence[str], value: str, name: str) -> DataFrame:
    """Arithmetic mean per key: the sum of all values over their count."""
    return df.groupBy(*_keys(keys)).agg(F.avg(value).alias(name))


def count_distinct_by(df: DataFrame, keys: str | Sequence[str], value: str, name: str) -> DataFrame:
    """Exact number of distinct ``value`` per key."""
    return df.groupBy(*_keys(keys)).agg(F.count_distinct(value).alias(name))


def approx_distinct(value: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated distinct count from a mergeable HyperLogLog sketch.

    Memory per group is bounded by the sketch size whatever the group's size,
    and feeding the same value twice never raises the estimate.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))


def sketch_all(df: DataFrame, sketches: Sequence[Column], merged: Sequence[Column]) -> DataFrame:
    """Aggregates all rows to one in two steps, so that no task gets a sketch from every scan task.

    ``sketches`` are named aggregates of groups of scan tasks; ``merged``
    combines them.
    """
    group = F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("sketch_group")
    return df.select("*", group).groupBy("sketch_group").agg(*sketches).agg(*merged)


def record_counters(df: DataFrame, **predicates: Column) -> DataFrame:
    """One row of job-wide counts: ``n_total`` plus one count per predicate."""
    return df.agg(
        F.count(F.lit(1)).alias("n_total"),
        *[F.count_if(F.coalesce(predicate, F.lit(False))).alias(name) for name, predicate in predicates.items()],
    )


def top_k_per_key(df: DataFrame, keys: str | Sequence[str], k: int, order: Sequence[Column],
                  rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every key in ``order``, with a 1-based rank without gaps.

    Spark cuts each task's rows to ``k`` per key before the shuffle and again
    after it, so a key with a large share of all rows sends ``k`` rows per task.
    """
    ranked = df.withColumn(rank_name, F.row_number().over(Window.partitionBy(*_keys(keys)).orderBy(*order)).cast("int"))
    return ranked.where(F.col(rank_name) <= k)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank without gaps.

    ``orderBy().limit()`` plans a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so no task ever holds more than ``k``
    rows per input partition; the rank is numbered over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name),
        *df.columns,
    )
