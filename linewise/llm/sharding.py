"""Shuffles a corpus of any size and writes it in shards of equal length.

This is a two-pass external shuffle. A seeded hash scatters the records over
buckets small enough for the memory of one task; then each bucket is shuffled
there (Fisher and Yates) and written. The buckets one after another are the new
order of the corpus, which is cut into shards whose lengths differ by one
record at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise.llm.tables import read_table
from linewise.session import fresh_work_dir

SHARDS = 16
BUCKET_BYTES = 32 << 20
RECORD_BYTES = 64


def _size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def shuffled(documents: DataFrame, shards: int = SHARDS, seed: int = 42, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``document`` (the caller's columns), ``shard`` from 0 and ``slot``, its place in the shard, from 0 without gaps.

    The order depends on ``seed``, the ids and the texts alone, so retries and
    reruns agree. Null ids and texts take part like any others; rows equal in
    both are interchangeable and share a bucket. ``bucket_bytes`` bounds the
    text that a task holds, apart from a single longer document.
    """
    code = F.xxhash64(F.lit(seed), "doc_id", "text")
    total = documents.agg(F.sum(_size(F.col("text")) + RECORD_BYTES)).first()[0] or 0
    bucket = F.pmod(code, F.lit(total // bucket_bytes + 1))
    # One row per bucket: where it starts, and where the corpus ends.
    starts = documents.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("rows")).select(
        "bucket", (F.sum("rows").over(Window.orderBy("bucket")) - F.col("rows")).alias("start"),
        F.sum("rows").over(Window.partitionBy()).alias("total"))
    schema = T.StructType([T.StructField("document", documents.schema), T.StructField("shard", T.IntegerType()),
                           T.StructField("slot", T.LongType())])

    def shuffle(bucket_rows: pa.Table) -> pa.Table:
        start, rows = bucket_rows["start"][0].as_py(), bucket_rows["total"][0].as_py()
        # Rows arrive in any order; this one is the same at every attempt.
        order = np.argsort(np.asarray(bucket_rows["code"]), kind="stable")
        order = np.random.default_rng([seed, bucket_rows["bucket"][0].as_py()]).permutation(order)
        place = start + np.arange(len(order))
        shard = place * shards // rows
        # Shard s starts at the first place p with p * shards >= s * rows.
        return pa.table({"document": bucket_rows["document"].take(pa.array(order)), "shard": pa.array(shard, pa.int32()),
                         "slot": pa.array(place + (-shard * rows // shards))})

    return (documents.select(F.struct("*").alias("document"), code.alias("code"), bucket.alias("bucket"))
            .join(starts, "bucket").groupBy("bucket").applyInArrow(shuffle, schema))


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, seed: int = 42,
                 bucket_bytes: int = BUCKET_BYTES) -> None:
    """Writes the :func:`shuffled` corpus with one folder ``shard=N`` per shard; files hold their rows in slot order."""
    (shuffled(documents, shards, seed, bucket_bytes).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str, document: T.StructType) -> DataFrame:
    """Reads what :func:`write_shards` wrote from documents with the schema ``document``."""
    return spark.read.schema(T.StructType([T.StructField("document", document), T.StructField("slot", T.LongType()),
                                           T.StructField("shard", T.IntegerType())])).parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus in shards and returns where every document went, shards having equally many rows."""
    documents = read_table(spark, tables_dir, "documents")
    path = fresh_work_dir(spark, "shards")
    write_shards(documents, path)
    text = F.coalesce("document.text", F.lit(""))
    return read_shards(spark, path, documents.schema).select(
        "document.doc_id", (_size(text) + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
