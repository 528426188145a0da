"""Incremental merges: any batching gives the batch result; re-delivered files are skipped."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

from conftest import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from linewise.operators.records import plays
from linewise.plans import calls
from linewise.sources.tables import read_line_table
from linewise.streaming import incremental


def batches_of_files(lines, n_batches, seed):
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    random.Random(seed).shuffle(files)
    return [lines.where(F.col("source_file").isin(files[i::n_batches])) for i in range(n_batches)]


def expected_track_totals(lines):
    return plays(lines).groupBy("track_id").agg(
        F.count(F.lit(1)), F.count_if(F.col("shared") == 1), F.sum("radio").cast("bigint"),
        F.count_if((F.col("radio") == 1) & (F.col("skipped") == 1)))


def test_caller_minutes_any_batching(spark, sf_small, scratch):
    lines = read_line_table(spark, sf_small, "call_lines")
    expected = spark_rows(calls.std_minutes_by_caller(lines))
    for seed, n in [(1, 3), (2, 5)]:
        state = f"{scratch}/state-{seed}"
        for batch in batches_of_files(lines, n, seed):
            incremental.merge_caller_minutes(batch, state)
        got = incremental.read_totals(spark, state, incremental.CALLER_MINUTES_SCHEMA)
        assert_same_rows(spark_rows(got), expected)


def test_redelivered_files_are_skipped(spark, sf_small, scratch):
    lines = read_line_table(spark, sf_small, "call_lines")
    state = f"{scratch}/state"
    first, second = batches_of_files(lines, 2, 3)
    assert incremental.merge_caller_minutes(first, state)
    assert incremental.merge_caller_minutes(first.unionByName(second), state)
    assert not incremental.merge_caller_minutes(lines, state)
    got = incremental.read_totals(spark, state, incremental.CALLER_MINUTES_SCHEMA)
    assert_same_rows(spark_rows(got), spark_rows(calls.std_minutes_by_caller(lines)))
    n_files = lines.select("source_file").distinct().count()
    assert incremental.merged_files(spark, state).count() == n_files


def test_a_run_that_died_leaves_nothing_that_counts(spark, sf_small, scratch):
    lines = read_line_table(spark, sf_small, "call_lines")
    state = f"{scratch}/state"
    # A run that wrote its sums but died before it listed their files.
    died = incremental.summarize_std_minutes(lines).withColumnRenamed("source_file", "part")
    died.write.parquet(f"{state}/parts/attempt=died")
    assert incremental.read_totals(spark, state, incremental.CALLER_MINUTES_SCHEMA).isEmpty()
    incremental.merge_caller_minutes(lines, state)
    got = incremental.read_totals(spark, state, incremental.CALLER_MINUTES_SCHEMA)
    assert_same_rows(spark_rows(got), spark_rows(calls.std_minutes_by_caller(lines)))


def test_overlapping_merges_count_every_file_once(spark, sf_small, scratch):
    lines = read_line_table(spark, sf_small, "call_lines")
    first, second = batches_of_files(lines, 2, 5)
    expected = spark_rows(calls.std_minutes_by_caller(lines))
    for turn in range(20):
        state = f"{scratch}/state-{turn}"
        with ThreadPoolExecutor(3) as pool:
            list(pool.map(lambda part: incremental.merge_caller_minutes(part, state), [first, second, lines]))
        assert_same_rows(spark_rows(incremental.read_totals(spark, state, incremental.CALLER_MINUTES_SCHEMA)), expected)


def test_track_totals_by_file(spark, sf_medium, scratch):
    lines = read_line_table(spark, sf_medium, "play_lines")
    state = f"{scratch}/state"
    # The medium play log has one file: a second delivery of it changes nothing.
    incremental.merge_track_totals(lines, state)
    incremental.merge_track_totals(lines, state)
    got = incremental.read_totals(spark, state, incremental.TRACK_TOTALS_SCHEMA)
    assert_same_rows(spark_rows(got), spark_rows(expected_track_totals(lines)))
