"""Incremental merges of newly delivered log files into keyed totals.

Each run finds the delivered files that were not merged before, reads only
their lines and adds their sums per file and key as parts
(:mod:`linewise.sources.parts`). Totals are the sums over all files. A run that
dies part-way leaves nothing that counts, and a file merged by two overlapping
runs counts once. The result does not depend on how the files were batched or
in which order they came.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.records import long_distance_calls, plays
from linewise.plans.calls import CALLS_CTE
from linewise.plans.music import PLAYS_CTE
from linewise.session import fresh_work_dir
from linewise.sources.parts import add_parts, finished_parts, read_parts
from linewise.sources.tables import CALL_LINES, PLAY_LINES, read_line_table

Summarize = Callable[[DataFrame], DataFrame]

TRACK_TOTALS_SCHEMA = "track_id bigint, n_listens bigint, n_shares bigint, n_radio bigint, n_skips bigint"
CALLER_MINUTES_SCHEMA = "caller string, n_std_calls bigint, std_minutes bigint"


def merged_files(spark: SparkSession, table: str) -> DataFrame:
    """``source_file`` of every file in the totals."""
    return finished_parts(spark, table).select(F.col("part").alias("source_file"))


def merge_new_files(lines: DataFrame, table: str, summarize: Summarize) -> bool:
    """Adds the sums of files not merged before; returns whether there were any.

    ``summarize`` turns line rows into one row per ``source_file`` and key with additive measures.
    """
    new = lines.select("source_file").distinct().join(merged_files(lines.sparkSession, table), "source_file", "left_anti")
    if new.isEmpty():
        return False
    sums = summarize(lines.join(new, "source_file", "left_semi"))
    add_parts(sums.withColumnRenamed("source_file", "part"), new.withColumnRenamed("source_file", "part"), table)
    return True


def read_totals(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The totals over all merged files; the first column of ``schema`` is the key, the others are summed."""
    parts = read_parts(spark, table, schema).drop("part")
    key, *measures = parts.columns
    return parts.groupBy(key).agg(*[F.sum(m).alias(m) for m in measures])


# --- the two merges -------------------------------------------------------

def summarize_plays(lines: DataFrame) -> DataFrame:
    """Per file and track: plays, shared plays, radio sum and radio skips of valid play lines."""
    return plays(lines).groupBy("source_file", "track_id").agg(
        F.count(F.lit(1)).alias("n_listens"),
        F.count_if(F.col("shared") == 1).alias("n_shares"),
        F.sum("radio").cast("bigint").alias("n_radio"),
        F.count_if((F.col("radio") == 1) & (F.col("skipped") == 1)).alias("n_skips"),
    )


def summarize_std_minutes(lines: DataFrame) -> DataFrame:
    """Per file and caller: STD calls and their whole minutes."""
    return long_distance_calls(lines).groupBy("source_file", "caller").agg(
        F.count(F.lit(1)).alias("n_std_calls"),
        F.sum("minutes").cast("bigint").alias("std_minutes"),
    )


def merge_track_totals(lines: DataFrame, table: str) -> bool:
    """Merges newly delivered play files into per-track totals."""
    return merge_new_files(lines, table, summarize_plays)


def merge_caller_minutes(lines: DataFrame, table: str) -> bool:
    """Merges newly delivered call files into per-caller STD totals."""
    return merge_new_files(lines, table, summarize_std_minutes)


def incremental_track_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges every play file of the table into fresh totals and returns them."""
    table = fresh_work_dir(spark, "track-totals")
    merge_track_totals(read_line_table(spark, tables_dir, PLAY_LINES), table)
    return read_totals(spark, table, TRACK_TOTALS_SCHEMA)


def incremental_caller_minutes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges every call file of the table into fresh totals and returns them."""
    table = fresh_work_dir(spark, "caller-minutes")
    merge_caller_minutes(read_line_table(spark, tables_dir, CALL_LINES), table)
    return read_totals(spark, table, CALLER_MINUTES_SCHEMA)


# --- reference SQL (DuckDB): the totals once every file has been merged

INCREMENTAL_TRACK_TOTALS_SQL = f"""{PLAYS_CTE}
SELECT track_id, count(*) AS n_listens, count(*) FILTER (WHERE shared = 1) AS n_shares,
       CAST(sum(radio) AS BIGINT) AS n_radio, count(*) FILTER (WHERE radio = 1 AND skipped = 1) AS n_skips
FROM plays GROUP BY track_id"""

INCREMENTAL_CALLER_MINUTES_SQL = f"""{CALLS_CTE}
SELECT caller, count(*) AS n_std_calls, CAST(sum(minutes) AS BIGINT) AS std_minutes
FROM calls WHERE std_flag = '1' GROUP BY caller"""
