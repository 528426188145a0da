"""Complete batch jobs: read delivered files, compute, write the outputs, report counters.

Each ``run_*`` function takes an input path (raw text files by default, or a
Parquet line table with ``fmt="parquet"``) and output paths, writes its result
in the text layout the original programs produced (``key<TAB>value``, keys
ascending) and returns its job-wide counters. Jobs that parse records take
``on_invalid``: ``"drop"`` (the default) counts invalid lines and leaves them
out, ``"fail"`` stops the job at the first one. Counters are collected with
``DataFrame.observe`` in the pass that computes the result, never by a
separate count. Jobs that need line numbers (de-identification skips line 1
of each file; typed tables and quarantines are keyed by line) read raw text
twice to number lines, as do runs with ``on_invalid="fail"`` so the error
can name the line; the others read it once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linewise.functions.crypto import check_key
from linewise.operators.graph import connected_components
from linewise.operators.records import (
    parse_call_lines,
    parse_patent_lines,
    parse_patient_lines,
    parse_play_lines,
    parse_salary_lines,
    parse_temperature_lines,
    parse_weather_lines,
    quarantine,
    valid_rows,
)
from linewise.operators.relational import DROP, FAIL, enforce_valid
from linewise.plans import calls, identities, music, patents, patients, payroll, temperatures, weather, words
from linewise.sources.sinks import OVERWRITE, REFUSE_EXISTING, write_key_value, write_lines, write_table
from linewise.sources.text_files import read_lines


def _observe(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("n_lines"),
                      *[m.alias(k) for k, m in metrics.items()]), observation


def _counted(df: DataFrame, name: str, on_invalid: str = DROP) -> tuple[DataFrame, Observation]:
    observed, observation = _observe(df, name, n_invalid=F.count_if(~F.col("is_valid")))
    return _checked(observed, on_invalid), observation


def _checked(parsed: DataFrame, on_invalid: str) -> DataFrame:
    # ``drop``: the jobs skip invalid lines themselves. ``fail``: the first
    # invalid line stops the job with its file and line number.
    if on_invalid == DROP:
        return parsed
    return enforce_valid(parsed, on_invalid)


# --- text -------------------------------------------------------------------

def run_word_count(spark: SparkSession, input_path: str, output_path: str, fmt: str = "text") -> dict:
    """``word<TAB>n`` for every token, sorted bytewise; refuses an existing output path."""
    lines, observed = _observe(read_lines(spark, input_path, fmt, line_numbers=False), "word_count")
    write_key_value(words.word_count(lines), output_path, ["word"], ["n"], mode=REFUSE_EXISTING)
    return observed.get


def run_word_length_histogram(spark: SparkSession, input_path: str, output_path: str, fmt: str = "text") -> dict:
    """``length<TAB>n`` in ascending length."""
    lines = read_lines(spark, input_path, fmt, line_numbers=False)
    lines, observed = _observe(lines, "word_length_histogram")
    write_key_value(words.word_length_histogram(lines), output_path, ["word_length"], ["n"], mode=REFUSE_EXISTING)
    return observed.get


def run_inverted_index(spark: SparkSession, input_path: str, output_path: str, fmt: str = "text") -> dict:
    """Writes the search index as a table in the order of word and file, for :func:`words.look_up`.

    The order lets a look-up skip every row group without its words, and
    spreads a word that is in every file over several part files.
    """
    lines, observed = _observe(read_lines(spark, input_path, fmt), "inverted_index")
    write_table(words.inverted_index(lines).orderBy("word", "source_file"), output_path)
    return observed.get


# --- weather, temperatures, payroll, patents ----------------------------------

def run_hot_cold_days(spark: SparkSession, input_path: str, output_path: str, fmt: str = "text",
                      on_invalid: str = DROP) -> dict:
    """``label date<TAB>temperature`` lines; invalid lines are counted and dropped."""
    lines = read_lines(spark, input_path, fmt, line_numbers=on_invalid == FAIL)
    parsed, observed = _counted(parse_weather_lines(lines), "hot_cold_days", on_invalid)
    result = weather.hot_cold_days(parsed)
    write_key_value(result, output_path, ["label", "obs_date"], ["temperature"], mode=REFUSE_EXISTING)
    return observed.get


def run_max_temp_by_year(spark: SparkSession, input_path: str, output_path: str, fmt: str = "text",
                         floor: int | None = None, on_invalid: str = DROP) -> dict:
    """``year<TAB>max`` lines, replacing earlier output; invalid lines counted and dropped."""
    lines = read_lines(spark, input_path, fmt, line_numbers=on_invalid == FAIL)
    parsed, observed = _counted(parse_temperature_lines(lines), "max_temp_by_year", on_invalid)
    result = temperatures.max_temp_by_year(parsed, floor=floor)
    write_key_value(result, output_path, ["year"], ["max_temp"], mode=OVERWRITE)
    return observed.get


def run_average_salary(spark: SparkSession, input_path: str, output_path: str, fmt: str = "text",
                       on_invalid: str = DROP) -> dict:
    """``id<TAB>average`` lines; invalid lines counted and dropped."""
    lines = read_lines(spark, input_path, fmt, line_numbers=on_invalid == FAIL)
    parsed, observed = _counted(parse_salary_lines(lines), "average_salary", on_invalid)
    write_key_value(payroll.average_salary(parsed), output_path, ["id"], ["avg_salary"],
                    mode=REFUSE_EXISTING)
    return observed.get


def run_sub_patent_count(spark: SparkSession, input_path: str, output_path: str, fmt: str = "text",
                         on_invalid: str = DROP) -> dict:
    """``patent<TAB>count`` sorted bytewise, replacing earlier output; odd lines counted as invalid."""
    lines = read_lines(spark, input_path, fmt, line_numbers=on_invalid == FAIL)
    parsed, observed = _counted(parse_patent_lines(lines), "sub_patent_count", on_invalid)
    write_key_value(patents.sub_patent_count(parsed), output_path, ["patent_id"], ["n_sub_patents"],
                    mode=OVERWRITE)
    return observed.get


def run_patent_pairs(spark: SparkSession, input_path: str, output_path: str, fmt: str = "text",
                     on_invalid: str = DROP) -> dict:
    """``patent<TAB>sub_patent`` per pair, unsorted; lines with an odd token count are counted as invalid."""
    lines = read_lines(spark, input_path, fmt, line_numbers=on_invalid == FAIL)
    parsed, observed = _counted(parse_patent_lines(lines), "patent_pairs", on_invalid)
    write_key_value(patents.patent_pairs(parsed), output_path, ["patent_id"], ["sub_patent_id"],
                    mode=REFUSE_EXISTING, sort=False)
    return observed.get


def run_patent_catalog(spark: SparkSession, input_path: str, catalog_path: str, quarantine_path: str,
                       fmt: str = "text", on_invalid: str = DROP) -> dict:
    """Writes every patent with its different sub-patents, and the lines that can't be paired to a quarantine."""
    return _run_with_quarantine(parse_patent_lines(read_lines(spark, input_path, fmt)), "patent_catalog",
                                patents.patent_catalog, catalog_path, quarantine_path, on_invalid)


def run_patient_master_index(spark: SparkSession, input_path: str, index_path: str, quarantine_path: str,
                             fmt: str = "text", on_invalid: str = DROP) -> dict:
    """Writes the person behind every patient id, and records without nine fields or an id to a quarantine."""
    return _run_with_quarantine(parse_patient_lines(read_lines(spark, input_path, fmt)), "patient_master_index",
                                identities.patient_master_index, index_path, quarantine_path, on_invalid)


# --- music ------------------------------------------------------------------

_MUSIC_OUTPUTS = {
    "unique_listeners": (music.unique_listeners, "n_listeners"),
    "track_shares": (music.track_shares, "n_shares"),
    "radio_listens": (music.radio_listens, "n_radio"),
    "total_listens": (music.total_listens, "n_listens"),
    "total_listens_radio_only": (music.total_listens_radio_only, "n_listens"),
    "radio_skips": (music.radio_skips, "n_skips"),
}


def run_music_job(spark: SparkSession, job: str, input_path: str, output_path: str, fmt: str = "text",
                  on_invalid: str = DROP) -> dict:
    """One of the per-track music jobs as ``track<TAB>value`` in ascending track id.

    ``job`` is one of unique_listeners, track_shares, radio_listens,
    total_listens, total_listens_radio_only or radio_skips. Returns the total
    and invalid line counts.
    """
    compute, value = _MUSIC_OUTPUTS[job]
    parsed, observed = _counted(parse_play_lines(read_lines(spark, input_path, fmt, line_numbers=on_invalid == FAIL)), job, on_invalid)
    write_key_value(compute(parsed), output_path, ["track_id"], [value], mode=REFUSE_EXISTING)
    return observed.get


# --- calls ------------------------------------------------------------------

def run_long_distance_callers(spark: SparkSession, input_path: str, output_path: str, fmt: str = "text",
                              min_minutes: int = calls.LONG_DISTANCE_MINUTES, on_invalid: str = DROP) -> dict:
    """``caller<TAB>minutes`` for callers reaching ``min_minutes``; invalid lines counted and dropped."""
    parsed = parse_call_lines(read_lines(spark, input_path, fmt, line_numbers=on_invalid == FAIL))
    parsed, observed = _observe(
        parsed, "long_distance_callers",
        n_invalid=F.count_if(~F.col("is_valid")),
        n_std_invalid=F.count_if(F.col("has_fields") & (F.col("std_flag") == "1") & ~F.col("is_valid")),
    )
    result = calls.long_distance_callers(_checked(parsed, on_invalid), min_minutes)
    write_key_value(result, output_path, ["caller"], ["total_minutes"], mode=REFUSE_EXISTING)
    return observed.get


# --- patients ---------------------------------------------------------------

def run_deidentify_patients(spark: SparkSession, input_path: str, output_path: str, key: bytes | str,
                            fmt: str = "text", columns: Sequence[str | int] = patients.PERSONAL_COLUMNS) -> dict:
    """Writes ``Encrypt<TAB>record`` lines, then the ``Header<TAB>names`` line last.

    ``columns`` lists the fields to encrypt, by name or 1-based position. Raises ``ValueError`` for a key that is not 16 bytes, before reading anything.
    """
    key = check_key(key)
    lines, observed = _observe(read_lines(spark, input_path, fmt), "deidentify_patients",
                               n_headers=F.count_if(F.col("line_no") == 1))
    write_lines(patients.deidentified_export_lines(lines, key, columns), output_path, mode=REFUSE_EXISTING)
    return observed.get


# --- typed tables and quarantines -------------------------------------------

_PARSERS = {
    "play_records": (parse_play_lines, ("user_id", "track_id", "shared", "radio", "skipped")),
    "call_records": (parse_call_lines, ("caller", "callee", "start_ts", "end_ts", "std_flag")),
    "weather_readings": (parse_weather_lines, ("station", "obs_date", "t_max", "t_min")),
    "temperature_readings": (parse_temperature_lines, ("year", "temperature")),
    "salary_entries": (parse_salary_lines, ("id", "amount")),
}


def _run_with_quarantine(parsed: DataFrame, name: str, compute: Callable[[DataFrame], DataFrame], output_path: str,
                         quarantine_path: str, on_invalid: str) -> dict:
    # The parse runs once and is cached for its two outputs, then released.
    parsed, observed = _counted(parsed, name, on_invalid)
    parsed = parsed.persist()
    try:
        write_table(compute(parsed), output_path)
        write_table(quarantine(parsed), quarantine_path)
    finally:
        parsed.unpersist()
    counts = dict(observed.get)
    counts["n_valid"] = counts["n_lines"] - counts["n_invalid"]
    return counts


def run_parse(spark: SparkSession, kind: str, input_path: str, records_path: str, quarantine_path: str,
              fmt: str = "text", on_invalid: str = DROP) -> dict:
    """Parses raw lines into a typed Parquet table and a quarantine of invalid lines.

    ``kind`` is one of play_records, call_records, weather_readings,
    temperature_readings or salary_entries. The parse runs once and is cached
    for its two outputs (memory and disk), then released.
    """
    parse, columns = _PARSERS[kind]
    return _run_with_quarantine(parse(read_lines(spark, input_path, fmt)), kind, lambda rows: valid_rows(rows, columns),
                                records_path, quarantine_path, on_invalid)


# --- graph ------------------------------------------------------------------

def _read_integers(spark: SparkSession, path: str, fmt: str, columns: Sequence[str]) -> DataFrame:
    # A Parquet table with these columns, or lines of as many integers separated by blanks.
    if fmt == "parquet":
        return spark.read.parquet(path).select(*[F.col(c).cast("bigint") for c in columns])
    fields = F.split(F.trim(F.col("line")), r"\s+")
    return read_lines(spark, path, "text", line_numbers=False).select(
        *[F.get(fields, i).try_cast("bigint").alias(c) for i, c in enumerate(columns)]).dropna()


def run_connected_components(spark: SparkSession, edges_path: str, labels_path: str, fmt: str = "parquet",
                             vertices_path: str | None = None) -> dict:
    """Writes ``(vertex, component)`` labels as a Parquet table and returns the component count.

    Edges are a Parquet table ``(src, dst)`` or, with ``fmt="text"``, lines of
    two integers separated by blanks. ``vertices_path`` names a list of
    vertices in the same format (column ``vertex``, or one integer a line);
    those without edges are components of their own.
    """
    edges = _read_integers(spark, edges_path, fmt, ["src", "dst"])
    vertices = _read_integers(spark, vertices_path, fmt, ["vertex"]) if vertices_path else None
    write_table(connected_components(edges, vertices=vertices), labels_path)
    labels = spark.read.parquet(labels_path)
    return {"n_vertices": labels.count(),
            "n_components": labels.where(F.col("vertex") == F.col("component")).count()}
