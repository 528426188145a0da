"""Reads the corpus tables and keeps intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.session import fresh_work_dir
from linewise.sources.tables import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once under the shared checkpoint folder and reads it back.

    This cuts the lineage, so a lost executor costs no more than a new read,
    and it lets adaptive execution see both sides of a later join as plain
    shuffles, whose oversized partitions it splits.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_id(doc_id: str = "doc_id", text: str = "text") -> Column:
    """The document's id, or for a row without one a number beyond all ids, made from its text."""
    return F.coalesce(F.col(doc_id).cast("long"), F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(1 << 62))


def remainder(doc_id: Column, divisor: int) -> Column:
    """``crc32`` of the id's text modulo ``divisor``, which deals documents into folds; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % divisor, F.lit(0))
