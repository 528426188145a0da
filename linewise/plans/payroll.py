"""Payroll statistics from ``id amount`` lines.

Means are the sum of all valid amounts over their count per id, computed by a
partial-then-final aggregate; never a mean of per-file or per-task means.
Medians come from a bounded quantile sketch per id, so an id holding a large
share of all entries never has to fit its values into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.operators.aggregates import PERCENTILE_ACCURACY, avg_by, count_by
from linewise.operators.records import parse_salary_lines, quarantine, salary_entries as entries
from linewise.operators.relational import filter_threshold
from linewise.sources.tables import SALARY_LINES, read_line_table


def salary_entries(lines: DataFrame) -> DataFrame:
    """Valid ``source_file, line_no, id, amount`` rows."""
    return entries(lines)


def salary_quarantine(lines: DataFrame) -> DataFrame:
    """Invalid payroll lines: ``source_file, line_no, text``."""
    return quarantine(parse_salary_lines(lines))


def average_salary(lines: DataFrame) -> DataFrame:
    """Mean amount per id over all valid entries; a NaN amount makes the mean NaN."""
    return avg_by(entries(lines), "id", "amount", "avg_salary")


def salary_stats_by_id(lines: DataFrame) -> DataFrame:
    """Per id: entry count, sum, minimum, maximum and mean of the amounts."""
    return entries(lines).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.sum("amount").alias("total"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.avg("amount").alias("avg_amount"),
    )


def approx_median_salary_by_id(lines: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median amount per id, NaN amounts left out."""
    numbers = entries(lines).where(~F.isnan("amount"))
    return numbers.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.percentile_approx("amount", 0.5, accuracy).alias("median_amount"),
    )


def payroll_outliers(lines: DataFrame) -> DataFrame:
    """Entries more than 1.5 interquartile ranges below the first or above the third quartile of their id.

    The quartiles are exact, interpolated between neighbouring amounts. They
    come from the number of entries per id and amount, so only different
    amounts are put in order; entries are then matched by id and amount, which
    spreads a busy id over many tasks.
    """
    paid = filter_threshold(entries(lines), "amount")
    in_order, of_id = Window.partitionBy("id").orderBy("amount"), Window.partitionBy("id")
    amounts = (count_by(paid, ["id", "amount"])
               .withColumn("upto", F.sum("n").over(in_order)).withColumn("total", F.sum("n").over(of_id)))

    def quartile(share: float) -> Column:
        place = (F.col("total") - 1) * share

        def at(index: Column) -> Column:
            return F.min(F.when(F.col("upto") > index, F.col("amount"))).over(of_id)

        below = at(F.floor(place))
        return below + (at(F.ceil(place)) - below) * (place - F.floor(place))

    unusual = (amounts.withColumns({"q1": quartile(0.25), "q3": quartile(0.75)})
               .withColumn("margin", 1.5 * (F.col("q3") - F.col("q1")))
               .where((F.col("amount") < F.col("q1") - F.col("margin")) | (F.col("amount") > F.col("q3") + F.col("margin"))))
    return paid.join(unusual.select("id", "amount", "q1", "q3"), ["id", "amount"]).select(
        "source_file", "line_no", "id", "amount", "q1", "q3")


def _salary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, SALARY_LINES)


def salary_entries_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_entries(_salary_lines(spark, tables_dir))


def average_salary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_salary(_salary_lines(spark, tables_dir))


def salary_stats_by_id_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_stats_by_id(_salary_lines(spark, tables_dir))


def approx_median_salary_by_id_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_median_salary_by_id(_salary_lines(spark, tables_dir))


def payroll_outliers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll_outliers(_salary_lines(spark, tables_dir))


def salary_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_quarantine(_salary_lines(spark, tables_dir))


# --- reference SQL (DuckDB) over a view named salary_lines -------------------

_ENTRIES = r"""WITH split AS (
  SELECT source_file, line_no, string_split(regexp_replace(coalesce(line, ''), ' +$', ''), ' ') AS f
  FROM salary_lines),
trimmed AS (
  SELECT source_file, line_no, len(f) AS nf, f[1] AS id,
         regexp_replace(coalesce(f[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a
  FROM split),
entries AS (
  SELECT source_file, line_no, id,
         CASE WHEN regexp_full_match(a, '[+-]?NaN') THEN 'NaN'::DOUBLE
              WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(a AS DOUBLE)
         END AS amount
  FROM trimmed WHERE nf >= 2)"""

SALARY_ENTRIES_SQL = f"{_ENTRIES} SELECT * FROM entries WHERE amount IS NOT NULL"

AVERAGE_SALARY_SQL = f"""{_ENTRIES}
SELECT id, CASE WHEN bool_or(isnan(amount)) THEN 'NaN'::DOUBLE ELSE avg(amount) END AS avg_salary
FROM entries WHERE amount IS NOT NULL GROUP BY id"""

SALARY_STATS_BY_ID_SQL = f"""{_ENTRIES}
SELECT id, count(*) AS n_entries,
       CASE WHEN bool_or(isnan(amount)) THEN 'NaN'::DOUBLE ELSE sum(amount) END AS total,
       min(amount) AS min_amount,
       CASE WHEN bool_or(isnan(amount)) THEN 'NaN'::DOUBLE ELSE max(amount) END AS max_amount,
       CASE WHEN bool_or(isnan(amount)) THEN 'NaN'::DOUBLE ELSE avg(amount) END AS avg_amount
FROM entries WHERE amount IS NOT NULL GROUP BY id"""

PAYROLL_OUTLIERS_SQL = f"""{_ENTRIES},
paid AS (SELECT * FROM entries WHERE amount IS NOT NULL AND NOT isnan(amount)),
spread AS (SELECT id, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM paid GROUP BY id)
SELECT source_file, line_no, id, amount, q1, q3 FROM paid JOIN spread USING (id)
WHERE amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1)"""

SALARY_QUARANTINE_SQL = f"""{_ENTRIES}
SELECT l.source_file, l.line_no, l.line AS text FROM salary_lines l
ANTI JOIN (SELECT * FROM entries WHERE amount IS NOT NULL) e USING (source_file, line_no)"""
