"""Parsers that turn raw line tables into typed records.

Each ``parse_*`` function keeps ``source_file``, ``line_no`` and ``line`` and
adds an ``is_valid`` flag plus typed columns. They are narrow projections (no
shuffle), so Catalyst fuses them with the scan and with whatever filter or
aggregate follows, and column pruning drops every typed column a job does not
use. :func:`valid_rows` and :func:`quarantine` split one parse into the typed
table and the rejected lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.fields import (
    drop_trailing,
    field,
    java_trim,
    parse_decimal,
    parse_integer,
    parse_utc_timestamp,
    whole_minutes,
)
from linewise.functions.text import space_tokens
from linewise.operators.relational import project_fields

KEY_COLUMNS = ("source_file", "line_no")
QUARANTINE_COLUMNS = ("source_file", "line_no", "text")

# A play line after trailing pipes are dropped: exactly five pipe-separated
# integers (user_id, track_id, shared, radio, skipped).
PLAY_LINE_PATTERN = r"^[+-]?[0-9]+(?:\|[+-]?[0-9]+){4}\z"
PLAY_COLUMNS = ("user_id", "track_id", "shared", "radio", "skipped")

CALL_COLUMNS = ("caller", "callee", "start_ts", "end_ts", "std_flag")
STD_FLAG = "1"

# Fixed-width weather layout, 1-based (start, length): station, date, daily
# maximum and daily minimum. The temperature slices skip the first character
# of their seven-character fields, so ``-9999.0`` reads as ``9999.0``.
WEATHER_STATION = (1, 5)
WEATHER_DATE = (7, 8)
WEATHER_MAX = (40, 6)
WEATHER_MIN = (48, 6)
WEATHER_MIN_LENGTH = 53
# A reading of 9999.0 or -9999.0 means "not measured".
WEATHER_MISSING = 9999.0

# Two space-separated tokens: a patent and its sub-patent.
PATENT_PAIR_PATTERN = r"([^ ]+) +([^ ]+)"

PATIENT_COLUMNS = ("patient_id", "name", "dob", "phone", "email", "ssn", "gender", "disease", "weight")
PATIENT_HEADER = ",".join(PATIENT_COLUMNS)


def _line(lines: DataFrame) -> Column:
    # A missing line is read as empty text, which every parser rejects.
    return F.coalesce(lines["line"], F.lit(""))


def _parsed_already(lines: DataFrame, columns: tuple[str, ...]) -> bool:
    # A parse handed to its own parser again (e.g. after counters were
    # attached to it) is returned as it is rather than parsed twice.
    return {"is_valid", *columns} <= set(lines.columns)


def valid_rows(parsed: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """The typed rows of a parse: valid lines, keyed by file and line number."""
    return parsed.where("is_valid").select(*KEY_COLUMNS, *columns)


def quarantine(parsed: DataFrame) -> DataFrame:
    """The rejected lines of a parse, with their file, line number and text."""
    return parsed.where(~F.col("is_valid")).select(*KEY_COLUMNS, F.col("line").alias("text"))


# --- plays -----------------------------------------------------------------

def parse_play_lines(lines: DataFrame) -> DataFrame:
    """``user_id|track_id|shared|radio|skipped`` lines to typed plays.

    Trailing pipes are dropped; then exactly five fields, each an optional sign
    and ASCII digits, make a valid line. Leading zeros vanish (``07`` is 7).
    Ids too large for a 64-bit integer make the line invalid.
    """
    if _parsed_already(lines, PLAY_COLUMNS):
        return lines
    body = drop_trailing(_line(lines), "|")

    def cut(i: int) -> Column:
        # Field i without building an array: the part before the i-th pipe,
        # after the one before it. The line pattern guarantees five fields.
        return F.substring_index(F.substring_index(body, "|", i), "|", -1)

    user_id = cut(1).try_cast("bigint")
    track_id = cut(2).try_cast("bigint")
    flags = [cut(i).try_cast("int") for i in (3, 4, 5)]
    typed_ok = user_id.isNotNull() & track_id.isNotNull()
    for flag in flags:
        typed_ok = typed_ok & flag.isNotNull()
    is_valid = body.rlike(PLAY_LINE_PATTERN) & typed_ok
    return lines.select(
        *KEY_COLUMNS,
        "line",
        is_valid.alias("is_valid"),
        user_id.alias("user_id"),
        track_id.alias("track_id"),
        flags[0].alias("shared"),
        flags[1].alias("radio"),
        flags[2].alias("skipped"),
    )


def plays(lines: DataFrame) -> DataFrame:
    """Valid plays only: ``source_file, line_no`` and the five typed fields."""
    return valid_rows(parse_play_lines(lines), PLAY_COLUMNS)


# --- calls -----------------------------------------------------------------

def parse_call_lines(lines: DataFrame) -> DataFrame:
    """``caller|callee|start|end|std_flag`` lines to typed calls.

    Trailing pipes are dropped, fields after the fifth ignored. A line is valid
    with at least five fields and both times exactly ``yyyy-MM-dd HH:mm:ss``
    with a real date and time, read as UTC. Text fields stay exactly as
    written. ``seconds`` is end minus start (negative kept) and ``minutes`` its
    truncation toward zero.
    """
    if _parsed_already(lines, ("has_fields", "start_ts", "end_ts", "minutes")):
        return lines
    body = drop_trailing(_line(lines), "|")
    n_fields = F.length(body) - F.length(F.replace(body, F.lit("|"), F.lit(""))) + 1

    def cut(i: int) -> Column:
        # Field i of a line with at least i fields, without building an array.
        return F.substring_index(F.substring_index(body, "|", i), "|", -1)

    start_text = cut(3)
    end_text = cut(4)
    start_ts = parse_utc_timestamp(start_text)
    end_ts = parse_utc_timestamp(end_text)
    has_fields = n_fields >= 5
    times_ok = start_ts.isNotNull() & end_ts.isNotNull()
    seconds = F.unix_seconds(end_ts) - F.unix_seconds(start_ts)
    return lines.select(
        *KEY_COLUMNS,
        "line",
        (has_fields & times_ok).alias("is_valid"),
        has_fields.alias("has_fields"),
        cut(1).alias("caller"),
        cut(2).alias("callee"),
        start_text.alias("start_text"),
        start_ts.alias("start_ts"),
        end_ts.alias("end_ts"),
        cut(5).alias("std_flag"),
        seconds.alias("seconds"),
        whole_minutes(seconds).alias("minutes"),
    )


def calls(lines: DataFrame) -> DataFrame:
    """Valid calls with their duration in seconds and whole minutes."""
    return valid_rows(parse_call_lines(lines), (*CALL_COLUMNS, "start_text", "seconds", "minutes"))


def long_distance_calls(lines: DataFrame) -> DataFrame:
    """Valid calls whose ``std_flag`` is exactly ``1`` (``' 1'``, ``01``, ``Y`` are not)."""
    return calls(lines).where(F.col("std_flag") == STD_FLAG)


# --- weather ---------------------------------------------------------------

def _slice(text: Column, span: tuple[int, int]) -> Column:
    return F.substring(text, span[0], span[1])


def parse_weather_lines(lines: DataFrame) -> DataFrame:
    """Fixed-width daily readings to ``station, obs_date, t_max, t_min``.

    A line needs at least 53 characters. Each temperature slice is trimmed and
    must be a decimal number or NaN; a reading of 9999.0 or -9999.0 becomes
    NULL. Extra columns flags describe each slice for data-quality reports:
    ``max_missing``/``min_missing`` (a missing marker), ``max_parsed``/
    ``min_parsed`` (the slice reads as a number, marker or NaN).
    """
    if _parsed_already(lines, ("long_enough", "t_max", "t_min", "max_parsed")):
        return lines
    text = _line(lines)
    long_enough = F.length(text) >= WEATHER_MIN_LENGTH
    max_value = parse_decimal(_slice(text, WEATHER_MAX))
    min_value = parse_decimal(_slice(text, WEATHER_MIN))
    max_missing = F.abs(max_value) == WEATHER_MISSING
    min_missing = F.abs(min_value) == WEATHER_MISSING
    max_parsed = max_value.isNotNull()
    min_parsed = min_value.isNotNull()
    return lines.select(
        *KEY_COLUMNS,
        "line",
        (long_enough & max_parsed & min_parsed).alias("is_valid"),
        long_enough.alias("long_enough"),
        java_trim(_slice(text, WEATHER_STATION)).alias("station"),
        _slice(text, WEATHER_DATE).alias("obs_date"),
        F.when(~max_missing, max_value).alias("t_max"),
        F.when(~min_missing, min_value).alias("t_min"),
        F.coalesce(max_missing, F.lit(False)).alias("max_missing"),
        F.coalesce(min_missing, F.lit(False)).alias("min_missing"),
        max_parsed.alias("max_parsed"),
        min_parsed.alias("min_parsed"),
    )


def weather_readings(lines: DataFrame) -> DataFrame:
    """Valid readings: ``source_file, line_no, station, obs_date, t_max, t_min``."""
    return valid_rows(parse_weather_lines(lines), ("station", "obs_date", "t_max", "t_min"))


# --- yearly temperatures ---------------------------------------------------

def parse_temperature_lines(lines: DataFrame) -> DataFrame:
    """``year temperature`` lines split on single spaces.

    Trailing spaces are ignored; a doubled space makes an empty field and a
    tab is not a separator. Field 2 must be a strict integer; further fields
    are ignored.
    """
    if _parsed_already(lines, ("year", "temperature")):
        return lines
    temperature = parse_integer(F.col("degrees"), "int")
    return project_fields(lines, " ", ["year", "degrees"]).select(
        *KEY_COLUMNS,
        "line",
        ((F.col("n_fields") >= 2) & temperature.isNotNull()).alias("is_valid"),
        "year",
        temperature.alias("temperature"),
    )


def temperature_readings(lines: DataFrame) -> DataFrame:
    """Valid ``source_file, line_no, year, temperature`` rows."""
    return valid_rows(parse_temperature_lines(lines), ("year", "temperature"))


# --- payroll ---------------------------------------------------------------

def parse_salary_lines(lines: DataFrame) -> DataFrame:
    """``id amount`` payroll lines split on single spaces.

    Field 2 must be a double in decimal syntax or NaN (blanks around it are
    allowed, thousands separators are not); the id is kept as written.
    """
    if _parsed_already(lines, ("id", "amount")):
        return lines
    amount = parse_decimal(F.col("paid"))
    return project_fields(lines, " ", ["id", "paid"]).select(
        *KEY_COLUMNS,
        "line",
        ((F.col("n_fields") >= 2) & amount.isNotNull()).alias("is_valid"),
        "id",
        amount.alias("amount"),
    )


def salary_entries(lines: DataFrame) -> DataFrame:
    """Valid ``source_file, line_no, id, amount`` rows."""
    return valid_rows(parse_salary_lines(lines), ("id", "amount"))


# --- patients --------------------------------------------------------------

def patient_records(lines: DataFrame) -> DataFrame:
    """Comma-separated patient records, one header line per file skipped.

    Line 1 of every file is the header. Other lines split on every comma with
    positions kept, so an empty phone does not shift the disease column;
    missing and empty fields are NULL and fields after the ninth are dropped.
    """
    parts = F.split(_line(lines), ",", -1)
    return lines.where(F.col("line_no") != 1).select(
        *KEY_COLUMNS,
        *[F.nullif(field(parts, i + 1), F.lit("")).alias(name) for i, name in enumerate(PATIENT_COLUMNS)],
    )


def parse_patient_lines(lines: DataFrame) -> DataFrame:
    """Data lines of patient files with their fields exactly as written; header lines are left out.

    A line is valid with exactly nine fields and a patient id.
    """
    if _parsed_already(lines, PATIENT_COLUMNS):
        return lines
    parts = F.split(_line(lines), ",", -1)
    return lines.where(F.col("line_no") != 1).select(
        *KEY_COLUMNS,
        "line",
        ((F.size(parts) == len(PATIENT_COLUMNS)) & (parts[0] != "")).alias("is_valid"),
        *[F.get(parts, F.lit(i)).alias(name) for i, name in enumerate(PATIENT_COLUMNS)],
    )


# --- patents ---------------------------------------------------------------

def parse_patent_lines(lines: DataFrame) -> DataFrame:
    """Space-separated ``patent sub_patent`` pair lines.

    Tokens split on spaces only (tabs stay inside tokens). Tokens 1-2, 3-4, ...
    form pairs; a line with an odd token count is invalid and yields nothing.
    ``patents`` and ``subs`` are the two halves of the pairs, in order: one
    regular-expression pass per half, matching a token, spaces, a token.
    """
    if _parsed_already(lines, ("patents", "subs")):
        return lines
    text = _line(lines)
    n_tokens = F.size(space_tokens(text))
    even = n_tokens % 2 == 0
    return lines.select(
        *KEY_COLUMNS,
        "line",
        even.alias("is_valid"),
        F.when(even, F.regexp_extract_all(text, F.lit(PATENT_PAIR_PATTERN), 1)).alias("patents"),
        F.when(even, F.regexp_extract_all(text, F.lit(PATENT_PAIR_PATTERN), 2)).alias("subs"),
    )


def patent_pairs(lines: DataFrame) -> DataFrame:
    """One row per pair: ``source_file, line_no, pair_no, patent_id, sub_patent_id``."""
    parsed = parse_patent_lines(lines)
    exploded = parsed.select(*KEY_COLUMNS, "subs", F.posexplode("patents").alias("pos", "patent_id"))
    return exploded.select(
        *KEY_COLUMNS,
        (F.col("pos") + 1).cast("int").alias("pair_no"),
        "patent_id",
        F.get("subs", F.col("pos")).alias("sub_patent_id"),
    )


def patent_ids(lines: DataFrame) -> DataFrame:
    """Only the ``patent_id`` of every pair, for counts that need nothing else."""
    toks = space_tokens(_line(lines))
    n_tokens = F.size(toks)
    firsts = F.when(n_tokens % 2 == 0, F.filter(toks, lambda _, i: i % 2 == 0))
    return lines.select(F.explode(firsts).alias("patent_id"))
