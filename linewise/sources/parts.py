"""Results that grow by parts: every micro-batch or delivered file adds its own, and readers add them up.

Parts are plain Parquet appends. A writer first writes the rows of its parts,
then a list of the parts that are done, both to new folders. Readers take one
finished attempt for each part, so a part that was written again after a
crash, or by two overlapping runs, counts once, and half-written rows never do.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def add_parts(rows: DataFrame, done: DataFrame, table: str) -> None:
    """Adds ``rows``, whose column ``part`` names the part they belong to; ``done`` lists all these parts."""
    attempt = uuid.uuid4().hex
    rows.write.parquet(f"{table}/parts/attempt={attempt}")
    done.select("part").write.parquet(f"{table}/done/attempt={attempt}")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        # Nothing was written yet.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def finished_parts(spark: SparkSession, table: str) -> DataFrame:
    """``part`` and the one ``attempt`` that counts, for every part that is done."""
    return _read(spark, f"{table}/done", "part string, attempt string").groupBy("part").agg(F.max("attempt").alias("attempt"))


def read_parts(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of all finished parts: ``part`` and the columns of ``schema``."""
    rows = _read(spark, f"{table}/parts", f"part string, {schema}, attempt string")
    return rows.join(finished_parts(spark, table), ["part", "attempt"]).drop("attempt")
