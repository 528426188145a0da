"""Patent citation counts from space-separated pair lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.aggregates import count_by, count_distinct_by
from linewise.operators.records import parse_patent_lines, patent_ids
from linewise.operators.records import patent_pairs as pairs
from linewise.sources.tables import PATENT_LINES, read_line_table


def patent_pairs(lines: DataFrame) -> DataFrame:
    """One row per pair: ``source_file, line_no, pair_no, patent_id, sub_patent_id``."""
    return pairs(lines)


def odd_patent_lines(lines: DataFrame) -> DataFrame:
    """Lines with an odd token count, which yield no pairs: ``source_file, line_no, text``."""
    parsed = parse_patent_lines(lines)
    return parsed.where(~F.col("is_valid")).select("source_file", "line_no", F.col("line").alias("text"))


def sub_patent_count(lines: DataFrame) -> DataFrame:
    """Pairs per patent id; a repeated pair counts again.

    Only the patent half of each pair is generated, so the shuffle carries
    nothing but ids, already counted per task.
    """
    return count_by(patent_ids(lines), "patent_id", "n_sub_patents")


def distinct_sub_patent_count(lines: DataFrame) -> DataFrame:
    """Different sub-patents per patent id, repeated pairs counted once."""
    return count_distinct_by(pairs(lines), "patent_id", "sub_patent_id", "n_distinct")


def patent_catalog(lines: DataFrame) -> DataFrame:
    """Per patent: its different sub-patents in the order of their UTF-8 bytes, and the number of its pairs.

    Repeated pairs are counted into one row each before they are gathered, so a
    patent's list is built from its different sub-patents alone.
    """
    different = count_by(pairs(lines), ["patent_id", "sub_patent_id"])
    return different.groupBy("patent_id").agg(
        F.sort_array(F.collect_list("sub_patent_id")).alias("sub_patents"), F.sum("n").alias("n_pairs"))


def _patent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, PATENT_LINES)


def patent_pairs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patent_pairs(_patent_lines(spark, tables_dir))


def sub_patent_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sub_patent_count(_patent_lines(spark, tables_dir))


def distinct_sub_patent_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_sub_patent_count(_patent_lines(spark, tables_dir))


def patent_catalog_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patent_catalog(_patent_lines(spark, tables_dir))


def odd_patent_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return odd_patent_lines(_patent_lines(spark, tables_dir))


# --- reference SQL (DuckDB) over a view named patent_lines --------------------

_PAIRS = r"""WITH toks AS (
  SELECT source_file, line_no, regexp_extract_all(coalesce(line, ''), '[^ ]+') AS t FROM patent_lines),
pairs AS (
  SELECT source_file, line_no, CAST(k AS INTEGER) AS pair_no, t[2 * k - 1] AS patent_id, t[2 * k] AS sub_patent_id
  FROM (SELECT *, unnest(generate_series(1, len(t) // 2)) AS k FROM toks WHERE len(t) % 2 = 0 AND len(t) > 0))"""

PATENT_PAIRS_SQL = f"{_PAIRS} SELECT * FROM pairs"

SUB_PATENT_COUNT_SQL = f"{_PAIRS} SELECT patent_id, count(*) AS n_sub_patents FROM pairs GROUP BY patent_id"

DISTINCT_SUB_PATENT_COUNT_SQL = f"{_PAIRS} SELECT patent_id, count(DISTINCT sub_patent_id) AS n_distinct FROM pairs GROUP BY patent_id"

PATENT_CATALOG_SQL = f"""{_PAIRS}
SELECT patent_id, list_sort(list(DISTINCT sub_patent_id)) AS sub_patents, count(*) AS n_pairs FROM pairs GROUP BY patent_id"""

ODD_PATENT_LINES_SQL = r"""
SELECT source_file, line_no, line AS text FROM patent_lines
WHERE len(regexp_extract_all(coalesce(line, ''), '[^ ]+')) % 2 = 1"""
