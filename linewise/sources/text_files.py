"""Reads delivered text files into the line-table shape ``(source_file, line_no, line)``.

Spark's text reader yields lines without their position. The 1-based line
number is rebuilt without moving any line across the network: each input
split is read by exactly one task, in order, so within a split the rows'
``monotonically_increasing_id`` values are consecutive. A small table with
one row per split (its first id and its line count) gives every split the
number of lines before it in its file; joining that table back turns ids
into line numbers.

Numbering needs one pass over the input to count each split's lines before
the pass that reads them, so jobs that do not use line numbers ask for none
(``line_numbers=False``) and read the input once. Spark cuts files by the
number of cores it has at the moment, which changes while a cluster grows.
Both passes therefore read through a session of their own in which the cut
depends on file sizes alone, and a line whose split was not counted fails the
run.

Line breaks may be LF, CRLF or CR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.session import fresh_work_dir


def _steady_reader(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that cuts files alike however many cores there are."""
    reader = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            reader.conf.set(key, value)
    reader.conf.set("spark.sql.files.minPartitionNum", "1")
    return reader


def read_text_lines(spark: SparkSession, path: str | list[str], line_numbers: bool = True) -> DataFrame:
    """Every line of every file under ``path`` (file, folder or glob) with its file and line number.

    With ``line_numbers=False`` the ``line_no`` column is NULL and the input
    is read in a single pass.
    """
    if not line_numbers:
        return spark.read.text(path).select(F.col("_metadata.file_path").alias("source_file"),
                          F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    tagged = _steady_reader(spark).read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    splits = tagged.groupBy("source_file", "block_start").agg(
        F.min("row_id").alias("first_id"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    earlier = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)))
    # Written first, the table has a known size, by which Spark chooses the join.
    counted = fresh_work_dir(spark, "line-numbers")
    splits.drop("n_lines").write.parquet(counted)
    numbered = tagged.join(tagged.sparkSession.read.parquet(counted), ["source_file", "block_start"], "left")
    line_no = F.col("row_id") - F.col("first_id") + F.col("lines_before") + 1
    return numbered.select(
        "source_file",
        F.when(line_no >= 1, line_no).otherwise(F.raise_error(F.lit("the input changed while it was read"))
                                                .cast("bigint")).alias("line_no"),
        "line",
    )


def read_lines(spark: SparkSession, path: str | list[str], fmt: str = "text",
               line_numbers: bool = True) -> DataFrame:
    """Lines from raw text files (``fmt='text'``) or from a Parquet line table (``fmt='parquet'``).

    ``line_numbers=False`` lets raw text be read in one pass when a job does
    not use line numbers; a Parquet line table always has them.
    """
    if fmt == "text":
        return read_text_lines(spark, path, line_numbers)
    if fmt == "parquet":
        from linewise.sources.tables import LINE_TABLE_SCHEMA
        return spark.read.schema(LINE_TABLE_SCHEMA).parquet(path)
    raise ValueError(f"unknown line format {fmt!r}; use 'text' or 'parquet'")
