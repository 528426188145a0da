"""Prepares a corpus for training: filters, deduplicates, decontaminates and mixes its documents.

Each stage reads what the one before it wrote. A lost executor or a failed
stage costs no more than that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.llm.decontamination import without_benchmark_items
from linewise.llm.mixing import mixed_documents
from linewise.llm.near_duplicates import without_near_duplicates
from linewise.llm.substrings import without_repeated_passages
from linewise.llm.tables import read_table, stored
from linewise.llm.toxicity import without_toxic_documents


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the table ``labels`` doesn't reject."""
    return without_toxic_documents(documents, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(documents)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the long passages that earlier ones hold too."""
    return without_repeated_passages(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    return without_benchmark_items(documents, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The sources in their target proportions, documents repeated where a source is too small."""
    return mixed_documents(documents)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    documents = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), "pipeline")
    return documents
