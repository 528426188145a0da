"""Streaming jobs: results equal the batch jobs, across restarts and replayed batches."""

from __future__ import annotations

import glob
import os

import pytest
from conftest import assert_same_rows, spark_rows
from pyspark.errors import StreamingQueryException

from linewise.plans import calls, music, patients, words
from linewise.sources.tables import LINE_TABLE_SCHEMA, read_line_table
from linewise.streaming import jobs

# Made-up key for this test only.
KEY = b"0123456789abcdef"


def split_tables(spark, tables_dir, name, n_parts):
    """The line table split by source file into ``n_parts`` DataFrames."""
    lines = read_line_table(spark, tables_dir, name)
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    return [lines.where(lines.source_file.isin(files[i::n_parts])) for i in range(n_parts)]


def replay_last_batch(table):
    """Forgets that the last micro-batch finished, so the next run processes it again."""
    commits = sorted(glob.glob(os.path.join(table, "_checkpoint", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_word_count_survives_restarts(spark, sf_small, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/table"
    first, second = split_tables(spark, sf_small, "text_lines", 2)
    first.write.parquet(f"{landing}/part=1")
    jobs.streaming_word_count(spark, f"{landing}/*", table)
    assert_same_rows(spark_rows(jobs.read_word_count(spark, table)), spark_rows(words.word_count(first)))
    second.write.parquet(f"{landing}/part=2")
    jobs.streaming_word_count(spark, f"{landing}/*", table)
    replay_last_batch(table)
    jobs.streaming_word_count(spark, f"{landing}/*", table)
    expected = words.word_count(read_line_table(spark, sf_small, "text_lines"))
    assert_same_rows(spark_rows(jobs.read_word_count(spark, table)), spark_rows(expected))


def test_music_streams_match_batch(spark, sf_small, scratch):
    landing = f"{scratch}/landing"
    read_line_table(spark, sf_small, "play_lines").repartition(3).write.parquet(landing)
    lines = read_line_table(spark, sf_small, "play_lines")

    jobs.streaming_total_listens(spark, landing, f"{scratch}/total")
    assert_same_rows(spark_rows(jobs.read_total_listens(spark, f"{scratch}/total")), spark_rows(music.total_listens(lines)))
    expected_counts = music.play_line_counters(lines).first()
    counts = jobs.read_line_counts(spark, f"{scratch}/total").first()
    assert tuple(counts) == (expected_counts.n_total, expected_counts.n_invalid)

    jobs.streaming_unique_listeners(spark, landing, f"{scratch}/unique")
    assert_same_rows(spark_rows(jobs.read_unique_listeners(spark, f"{scratch}/unique")), spark_rows(music.unique_listeners(lines)))


def test_invalid_lines_are_counted_over_all_batches_and_runs(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/table"
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    # Fewer progress reports are kept than there are batches.
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
    try:
        for run in range(2):
            for part in range(3):
                # Made-up lines: one valid play and two broken ones.
                rows = [(f"{run}-{part}", i, line) for i, line in enumerate(["5|7|0|1|0", "5|7", "broken"], 1)]
                spark.createDataFrame(rows, LINE_TABLE_SCHEMA).coalesce(1).write.parquet(f"{landing}/p={run}{part}")
            jobs.streaming_total_listens(spark, f"{landing}/*", table, max_files_per_trigger=1)
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
    assert [tuple(r) for r in jobs.read_total_listens(spark, table).collect()] == [(7, 6)]
    assert tuple(jobs.read_line_counts(spark, table).first()) == (18, 12)


def test_unique_listeners_not_counted_twice_across_runs(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/table"
    batch1 = [("a", 1, "1|7|0|0|0"), ("a", 2, "2|7|0|0|0")]
    batch2 = [("b", 1, "1|7|0|0|0"), ("b", 2, "3|7|0|0|0"), ("b", 3, "1|8|0|0|0")]
    spark.createDataFrame(batch1, LINE_TABLE_SCHEMA).write.parquet(f"{landing}/p=1")
    jobs.streaming_unique_listeners(spark, f"{landing}/*", table)
    spark.createDataFrame(batch2, LINE_TABLE_SCHEMA).write.parquet(f"{landing}/p=2")
    jobs.streaming_unique_listeners(spark, f"{landing}/*", table)
    assert {r.track_id: r.n_listeners for r in jobs.read_unique_listeners(spark, table).collect()} == {7: 3, 8: 1}


def test_late_hotter_reading_updates_a_day(spark, scratch):
    def reading(t_max):
        return "%5s %8s %6s %7s %7s %7.1f %7.1f" % ("10001", "20200103", "1.000", "-10.00", "50.00", t_max, 20.0)
    landing, table = f"{scratch}/landing", f"{scratch}/table"
    spark.createDataFrame([("w/1", 1, reading(41.0))], LINE_TABLE_SCHEMA).write.parquet(f"{landing}/p=1")
    jobs.streaming_hot_cold_days(spark, f"{landing}/*", table)
    spark.createDataFrame([("w/2", 1, reading(44.5))], LINE_TABLE_SCHEMA).write.parquet(f"{landing}/p=2")
    jobs.streaming_hot_cold_days(spark, f"{landing}/*", table)
    assert [tuple(r) for r in jobs.read_hot_cold_days(spark, table).collect()] == [("Hot Day", "20200103", 44.5)]


def test_play_records_exactly_once(spark, sf_small, scratch):
    landing = f"{scratch}/landing"
    records, quarantined = f"{scratch}/records", f"{scratch}/quarantine"
    lines = read_line_table(spark, sf_small, "play_lines")
    half = lines.where("line_no <= 1000")
    rest = lines.where("line_no > 1000")
    half.write.parquet(f"{landing}/p=1")
    jobs.streaming_play_records(spark, f"{landing}/*", records, quarantined)
    rest.write.parquet(f"{landing}/p=2")
    jobs.streaming_play_records(spark, f"{landing}/*", records, quarantined)
    replay_last_batch(records)
    replay_last_batch(quarantined)
    jobs.streaming_play_records(spark, f"{landing}/*", records, quarantined)
    got = jobs.read_appended(spark, records, jobs.PLAY_RECORD_SCHEMA)
    assert_same_rows(spark_rows(got), spark_rows(music.play_records(lines)))
    bad = jobs.read_appended(spark, quarantined, "source_file string, line_no bigint, text string")
    assert_same_rows(spark_rows(bad), spark_rows(music.play_quarantine(lines)))


def test_deidentify_stream_matches_batch(spark, sf_small, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/table"
    for i, part in enumerate(split_tables(spark, sf_small, "patient_lines", 2)):
        part.write.parquet(f"{landing}/p={i}")
        jobs.streaming_deidentify_patients(spark, f"{landing}/*", table, KEY)
    got = jobs.read_appended(spark, table, jobs.PATIENT_SCHEMA)
    expected = patients.deidentify_patients(read_line_table(spark, sf_small, "patient_lines"), KEY)
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_windowed_minutes_match_hourly_batch_totals(spark, sf_small, scratch):
    from pyspark.sql import functions as F
    from linewise.operators.records import long_distance_calls
    landing, table = f"{scratch}/landing", f"{scratch}/table"
    for i, part in enumerate(split_tables(spark, sf_small, "call_lines", 2)):
        part.write.parquet(f"{landing}/p={i}")
        jobs.windowed_std_minutes(spark, f"{landing}/*", table, lateness="3650 days")
    got = jobs.read_windowed_std_minutes(spark, table).select("caller", "hour_start", "n_std_calls", "std_minutes")
    std = long_distance_calls(read_line_table(spark, sf_small, "call_lines"))
    expected = std.groupBy("caller", F.date_trunc("hour", "start_ts").alias("hour_start")).agg(
        F.count(F.lit(1)), F.sum("minutes").cast("bigint"))
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_backlog_in_bounded_micro_batches(spark, sf_small, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/table"
    for i, part in enumerate(split_tables(spark, sf_small, "call_lines", 4)):
        part.coalesce(1).write.parquet(f"{landing}/p={i}")
    query = jobs.streaming_long_distance_callers(spark, f"{landing}/*", table, max_files_per_trigger=1)
    assert len([p for p in query.recentProgress if p.numInputRows > 0]) == 4
    expected = calls.long_distance_callers(read_line_table(spark, sf_small, "call_lines"))
    assert_same_rows(spark_rows(jobs.read_long_distance_callers(spark, table)), spark_rows(expected))


def test_a_second_source_cannot_share_a_quarantine(spark, scratch):
    for name, line in (("a", "broken"), ("b", "5|7")):
        rows = [(name, 1, "5|7|0|1|0"), (name, 2, line)]  # made-up lines
        spark.createDataFrame(rows, LINE_TABLE_SCHEMA).write.parquet(f"{scratch}/{name}")
    jobs.streaming_play_records(spark, f"{scratch}/a", f"{scratch}/records-a", f"{scratch}/quarantine-a")
    # It stops instead of passing over its invalid line; with a quarantine of its own nothing is lost.
    with pytest.raises(StreamingQueryException):
        jobs.streaming_play_records(spark, f"{scratch}/b", f"{scratch}/records-b", f"{scratch}/quarantine-a")
    jobs.streaming_play_records(spark, f"{scratch}/b", f"{scratch}/records-b", f"{scratch}/quarantine-b")
    for name, line in (("a", "broken"), ("b", "5|7")):
        bad = jobs.read_appended(spark, f"{scratch}/quarantine-{name}", "source_file string, line_no bigint, text string")
        assert [r.text for r in bad.collect()] == [line]
        assert jobs.read_appended(spark, f"{scratch}/records-{name}", jobs.PLAY_RECORD_SCHEMA).count() == 1
