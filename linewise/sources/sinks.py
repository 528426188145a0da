"""Writers for job outputs: ``key<TAB>value`` text, plain lines and Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark save modes: refuse to write over earlier output, or replace it.
REFUSE_EXISTING = "errorifexists"
OVERWRITE = "overwrite"


def _text(c: str):
    # NULL renders as an empty field so later fields keep their position.
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def key_value_lines(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One ``value`` column: key columns joined by spaces, a tab, then the values joined by tabs."""
    key = F.concat_ws(" ", *[_text(k) for k in keys])
    return df.select(F.concat_ws("\t", key, *[_text(v) for v in values]).alias("value"))


def write_key_value(df: DataFrame, path: str, keys: Sequence[str], values: Sequence[str],
                    mode: str = REFUSE_EXISTING, sort: bool = True) -> None:
    """Headerless, unquoted ``key<TAB>value`` text files, in ascending key order by default.

    Text keys sort bytewise and numeric keys numerically. The sort is a range
    partitioning done only here, at the sink, so part files are in key order.
    """
    ordered = df.orderBy(*keys) if sort else df
    key_value_lines(ordered, keys, values).write.mode(mode).text(path)


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = REFUSE_EXISTING) -> None:
    """Writes one text line per row of ``column``, in partition order."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = REFUSE_EXISTING, partition_by: Sequence[str] = ()) -> None:
    """Writes a Parquet table; by default refuses a path that already exists."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
