"""Yearly temperature extremes from ``year temperature`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.aggregates import max_by_key
from linewise.operators.records import parse_temperature_lines, quarantine, temperature_readings as readings
from linewise.sources.tables import TEMPERATURE_LINES, read_line_table

# The original job started its running maximum at zero, so a year of only
# negative readings reported 0. ``floor=0`` reproduces that figure.
ORIGINAL_FLOOR = 0


def temperature_readings(lines: DataFrame) -> DataFrame:
    """Valid ``source_file, line_no, year, temperature`` rows."""
    return readings(lines)


def temperature_quarantine(lines: DataFrame) -> DataFrame:
    """Invalid temperature lines: ``source_file, line_no, text``."""
    return quarantine(parse_temperature_lines(lines))


def max_temp_by_year(lines: DataFrame, floor: int | None = None) -> DataFrame:
    """Highest temperature per year; with ``floor``, never below it."""
    return max_by_key(readings(lines), "year", "temperature", "max_temp", floor=floor)


def max_temp_by_year_floored(lines: DataFrame) -> DataFrame:
    """Per-year maximum never below zero, as the original job reported it."""
    return max_temp_by_year(lines, floor=ORIGINAL_FLOOR)


def yearly_temperature_stats(lines: DataFrame) -> DataFrame:
    """Per year: reading count, true minimum and maximum, and mean."""
    return readings(lines).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.avg("temperature").alias("avg_temp"),
    )


def _temperature_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, TEMPERATURE_LINES)


def temperature_readings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_readings(_temperature_lines(spark, tables_dir))


def max_temp_by_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_temp_by_year(_temperature_lines(spark, tables_dir))


def max_temp_by_year_floored_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_temp_by_year_floored(_temperature_lines(spark, tables_dir))


def yearly_temperature_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_temperature_stats(_temperature_lines(spark, tables_dir))


def temperature_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_quarantine(_temperature_lines(spark, tables_dir))


# --- reference SQL (DuckDB) over a view named temperature_lines --------------

_READINGS = r"""WITH split AS (
  SELECT source_file, line_no, string_split(regexp_replace(coalesce(line, ''), ' +$', ''), ' ') AS f
  FROM temperature_lines),
readings AS (
  SELECT source_file, line_no, f[1] AS year, TRY_CAST(f[2] AS INTEGER) AS temperature
  FROM split WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL)"""

TEMPERATURE_READINGS_SQL = f"{_READINGS} SELECT * FROM readings"

MAX_TEMP_BY_YEAR_SQL = f"{_READINGS} SELECT year, max(temperature) AS max_temp FROM readings GROUP BY year"

MAX_TEMP_BY_YEAR_FLOORED_SQL = f"{_READINGS} SELECT year, greatest(max(temperature), 0) AS max_temp FROM readings GROUP BY year"

YEARLY_TEMPERATURE_STATS_SQL = f"""{_READINGS}
SELECT year, count(*) AS n_readings, min(temperature) AS min_temp, max(temperature) AS max_temp,
       avg(temperature) AS avg_temp
FROM readings GROUP BY year"""

TEMPERATURE_QUARANTINE_SQL = f"""{_READINGS}
SELECT l.source_file, l.line_no, l.line AS text FROM temperature_lines l ANTI JOIN readings r USING (source_file, line_no)"""
