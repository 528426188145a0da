"""Structured Streaming jobs that keep results current as log files arrive.

Every job reads line files (Parquet, ``source_file, line_no, line``) from a
landing folder or glob with ``readStream`` and reuses the batch parsers and
aggregates. Progress is kept in a checkpoint inside the job's own table, so a
stopped job resumes where it left off, and a table can't be filled from two
different checkpoints.

* Row-by-row jobs append to Parquet with Spark's file sink, exactly once.
* Aggregates summarize each micro-batch and add the summary as a part
  (:mod:`linewise.sources.parts`); a replayed batch counts once. The ``read_*``
  functions combine the parts. A batch costs what its own lines cost, however
  much came before, and late records count like any others.
* The windowed job keeps open windows in Spark's state store, which a watermark
  clears, and adds the windows that changed.

Runs use ``availableNow`` by default: process everything that has arrived,
then stop, which suits scheduled runs; pass a processing-time trigger to keep
a job running. ``max_files_per_trigger`` bounds each micro-batch, so a large
backlog is worked off in several batches of known size rather than one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linewise.operators.aggregates import count_by, count_distinct_by
from linewise.operators.records import (
    PATIENT_COLUMNS,
    PLAY_COLUMNS,
    STD_FLAG,
    long_distance_calls,
    parse_call_lines,
    parse_play_lines,
    patient_records,
    plays,
    quarantine,
    valid_rows,
)
from linewise.operators.relational import having_at_least
from linewise.plans.calls import LONG_DISTANCE_CALLERS_SQL, LONG_DISTANCE_MINUTES
from linewise.plans.music import PLAY_RECORDS_SQL, TOTAL_LISTENS_SQL, UNIQUE_LISTENERS_SQL
from linewise.plans.patients import deidentify
from linewise.plans.weather import COLD_BELOW, HOT_ABOVE, HOT_COLD_DAYS_SQL, HOT_DAY, hot_cold_days
from linewise.plans.words import WORD_COUNT_SQL, word_count
from linewise.session import fresh_work_dir
from linewise.sources.parts import add_parts, read_parts
from linewise.sources.tables import (
    CALL_LINES,
    PATIENT_LINES,
    PLAY_LINES,
    TEXT_LINES,
    WEATHER_LINES,
    stream_line_table,
    stream_table_path,
)

AVAILABLE_NOW = {"availableNow": True}
HOURLY_LATENESS = "30 days"


def _start(writer: DataStreamWriter, table: str, trigger: dict | None) -> StreamingQuery:
    trigger = trigger or AVAILABLE_NOW
    # Readers of a table pass over names that start with an underscore.
    query = writer.option("checkpointLocation", f"{table}/_checkpoint").trigger(**trigger).start()
    if trigger == AVAILABLE_NOW:
        query.awaitTermination()
    return query


def _append(rows: DataFrame, table: str, trigger: dict | None) -> StreamingQuery:
    return _start(rows.writeStream.format("parquet").option("path", table), table, trigger)


def _add_summaries(stream: DataFrame, summarize: Callable[[DataFrame], DataFrame], table: str, trigger: dict | None,
                   output_mode: str = "append") -> StreamingQuery:
    def add(batch: DataFrame, batch_id: int) -> None:
        part = F.lit(str(batch_id)).alias("part")
        add_parts(summarize(batch).select(part, "*"), batch.sparkSession.range(1).select(part), table)

    return _start(stream.writeStream.outputMode(output_mode).foreachBatch(add), table, trigger)


# --- aggregates -------------------------------------------------------------

def streaming_word_count(spark: SparkSession, source: str, table: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps token counts over every line that has arrived."""
    return _add_summaries(stream_line_table(spark, source, max_files_per_trigger), word_count, table, trigger)


def read_word_count(spark: SparkSession, table: str) -> DataFrame:
    """``word, n`` as of the last finished micro-batch."""
    return read_parts(spark, table, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def streaming_total_listens(spark: SparkSession, source: str, table: str, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps the number of valid plays per track, and of invalid lines."""

    def summarize(lines: DataFrame) -> DataFrame:
        track = F.when(F.col("is_valid"), F.col("track_id")).alias("track_id")
        return count_by(parse_play_lines(lines).select("is_valid", track), ["is_valid", "track_id"], "n_lines")

    return _add_summaries(stream_line_table(spark, source, max_files_per_trigger), summarize, table, trigger)


def read_total_listens(spark: SparkSession, table: str) -> DataFrame:
    """``track_id, n_listens`` as of the last finished micro-batch."""
    parts = read_parts(spark, table, "is_valid boolean, track_id bigint, n_lines bigint").where("is_valid")
    return parts.groupBy("track_id").agg(F.sum("n_lines").alias("n_listens"))


def read_line_counts(spark: SparkSession, table: str) -> DataFrame:
    """One row: all lines and the invalid ones that a job over plays or calls has read since its first run."""
    parts = read_parts(spark, table, "is_valid boolean, n_lines bigint")
    invalid = F.sum(F.when(~F.col("is_valid"), F.col("n_lines")))
    return parts.agg(F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_lines"), F.coalesce(invalid, F.lit(0)).alias("n_invalid"))


def streaming_unique_listeners(spark: SparkSession, source: str, table: str, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps the different (track, user) pairs of every micro-batch."""
    return _add_summaries(stream_line_table(spark, source, max_files_per_trigger),
                          lambda lines: plays(lines).select("track_id", "user_id").distinct(), table, trigger)


def read_unique_listeners(spark: SparkSession, table: str) -> DataFrame:
    """``track_id, n_listeners``, exact, as of the last finished micro-batch."""
    return count_distinct_by(read_parts(spark, table, "track_id bigint, user_id bigint"), "track_id", "user_id", "n_listeners")


def streaming_long_distance_callers(spark: SparkSession, source: str, table: str, trigger: dict | None = None,
                                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps the STD minutes per caller, and the number of invalid lines; late records always count."""

    def summarize(lines: DataFrame) -> DataFrame:
        is_std = F.col("is_valid") & (F.col("std_flag") == STD_FLAG)
        # All other lines share two keys, so a part holds callers with STD calls only.
        return parse_call_lines(lines).groupBy("is_valid", F.when(is_std, F.col("caller")).alias("caller")).agg(
            F.count(F.lit(1)).alias("n_lines"), F.sum(F.when(is_std, F.col("minutes"))).alias("total_minutes"))

    return _add_summaries(stream_line_table(spark, source, max_files_per_trigger), summarize, table, trigger)


def read_long_distance_callers(spark: SparkSession, table: str, min_minutes: int = LONG_DISTANCE_MINUTES) -> DataFrame:
    """``caller, total_minutes`` of callers whose STD minutes reach ``min_minutes`` over all micro-batches."""
    parts = read_parts(spark, table, "caller string, total_minutes bigint").where("total_minutes is not null")
    return having_at_least(parts.groupBy("caller").agg(F.sum("total_minutes").alias("total_minutes")), "total_minutes", min_minutes)


def streaming_hot_cold_days(spark: SparkSession, source: str, table: str, hot: float = HOT_ABOVE, cold: float = COLD_BELOW,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps the hot and cold days of every micro-batch."""
    return _add_summaries(stream_line_table(spark, source, max_files_per_trigger),
                          lambda lines: hot_cold_days(lines, hot, cold), table, trigger)


def read_hot_cold_days(spark: SparkSession, table: str) -> DataFrame:
    """``label, obs_date, temperature``: the most extreme reading of each day, however late it came."""
    parts = read_parts(spark, table, "label string, obs_date string, temperature double")
    extreme = F.when(F.col("label") == HOT_DAY, F.max("temperature")).otherwise(F.min("temperature"))
    return parts.groupBy("label", "obs_date").agg(extreme.alias("temperature"))


def windowed_std_minutes(spark: SparkSession, source: str, table: str, lateness: str = HOURLY_LATENESS,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps STD minutes and calls per caller per hour of call start.

    Records later than ``lateness`` behind the newest call start seen are
    dropped by the watermark; windows that can no longer change leave the
    state store.
    """
    calls = long_distance_calls(stream_line_table(spark, source, max_files_per_trigger)).withWatermark("start_ts", lateness)
    hourly = calls.groupBy(F.window("start_ts", "1 hour").alias("hour"), "caller").agg(
        F.count(F.lit(1)).alias("n_std_calls"),
        F.sum("minutes").cast("bigint").alias("std_minutes"),
    ).select("caller", F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"), "n_std_calls", "std_minutes")
    return _add_summaries(hourly, lambda changed: changed, table, trigger, "update")


def read_windowed_std_minutes(spark: SparkSession, table: str) -> DataFrame:
    """``caller, hour_start, hour_end, n_std_calls, std_minutes``, each window as it last changed."""
    parts = read_parts(spark, table, "caller string, hour_start timestamp, hour_end timestamp, n_std_calls bigint, std_minutes bigint")
    last = F.max(F.struct(F.col("part").cast("bigint"), "n_std_calls", "std_minutes")).alias("last")
    return parts.groupBy("caller", "hour_start", "hour_end").agg(last).select(
        "caller", "hour_start", "hour_end", "last.n_std_calls", "last.std_minutes")


# --- row-by-row jobs --------------------------------------------------------

PLAY_RECORD_SCHEMA = ("source_file string, line_no bigint, user_id bigint, track_id bigint, "
                      "shared int, radio int, skipped int")
PATIENT_SCHEMA = ", ".join(f"{c} string" for c in PATIENT_COLUMNS)


def streaming_play_records(spark: SparkSession, source: str, records_table: str, quarantine_table: str,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Appends typed plays to one table and invalid lines to another, each exactly once.

    Two queries, each with its own progress, read the arriving files.
    """
    parsed = parse_play_lines(stream_line_table(spark, source, max_files_per_trigger))
    return [_append(valid_rows(parsed, PLAY_COLUMNS), records_table, trigger), _append(quarantine(parsed), quarantine_table, trigger)]


def streaming_deidentify_patients(spark: SparkSession, source: str, table: str, key: bytes | str, trigger: dict | None = None,
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Appends de-identified patient records as their files arrive; headers skipped."""
    records = deidentify(patient_records(stream_line_table(spark, source, max_files_per_trigger)), key)
    return _append(records.select(*PATIENT_COLUMNS), table, trigger)


def read_appended(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows appended by a row-by-row streaming job so far."""
    return spark.read.schema(schema).parquet(table)


# --- runs over a folder of tables, to completion ---------------------------

def streaming_word_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = fresh_work_dir(spark, "streaming-word-count")
    streaming_word_count(spark, stream_table_path(tables_dir, TEXT_LINES), table)
    return read_word_count(spark, table)


def streaming_total_listens_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = fresh_work_dir(spark, "streaming-total-listens")
    streaming_total_listens(spark, stream_table_path(tables_dir, PLAY_LINES), table)
    return read_total_listens(spark, table)


def streaming_unique_listeners_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = fresh_work_dir(spark, "streaming-unique-listeners")
    streaming_unique_listeners(spark, stream_table_path(tables_dir, PLAY_LINES), table)
    return read_unique_listeners(spark, table)


def streaming_long_distance_callers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = fresh_work_dir(spark, "streaming-long-distance")
    streaming_long_distance_callers(spark, stream_table_path(tables_dir, CALL_LINES), table)
    return read_long_distance_callers(spark, table)


def streaming_hot_cold_days_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = fresh_work_dir(spark, "streaming-hot-cold")
    streaming_hot_cold_days(spark, stream_table_path(tables_dir, WEATHER_LINES), table)
    return read_hot_cold_days(spark, table)


def windowed_std_minutes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = fresh_work_dir(spark, "windowed-std-minutes")
    windowed_std_minutes(spark, stream_table_path(tables_dir, CALL_LINES), table)
    return read_windowed_std_minutes(spark, table)


def streaming_play_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "streaming-play-records")
    streaming_play_records(spark, stream_table_path(tables_dir, PLAY_LINES), f"{work}/records", f"{work}/quarantine")
    return read_appended(spark, f"{work}/records", PLAY_RECORD_SCHEMA)


def streaming_deidentify_patients_from_tables(spark: SparkSession, tables_dir: str, key: bytes | str) -> DataFrame:
    table = fresh_work_dir(spark, "streaming-deidentify")
    streaming_deidentify_patients(spark, stream_table_path(tables_dir, PATIENT_LINES), table, key)
    return read_appended(spark, table, PATIENT_SCHEMA)


# --- reference SQL (DuckDB): once every row has arrived, each stream equals its batch job

STREAMING_WORD_COUNT_SQL = WORD_COUNT_SQL
STREAMING_TOTAL_LISTENS_SQL = TOTAL_LISTENS_SQL
STREAMING_UNIQUE_LISTENERS_SQL = UNIQUE_LISTENERS_SQL
STREAMING_LONG_DISTANCE_CALLERS_SQL = LONG_DISTANCE_CALLERS_SQL
STREAMING_HOT_COLD_DAYS_SQL = HOT_COLD_DAYS_SQL
STREAMING_PLAY_RECORDS_SQL = PLAY_RECORDS_SQL
