"""Readers for the delivered line tables and the edge list.

A *line table* holds raw log lines exactly as delivered: ``source_file`` (the
delivered file), ``line_no`` (1-based line within it) and ``line`` (the text
without its line break). Jobs parse lines themselves, so one reader serves
every log family. The schema is given rather than inferred, so only the
columns a job uses are read from Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linewise.session import fresh_work_dir

LINE_TABLE_SCHEMA = "source_file string, line_no bigint, line string"
EDGE_SCHEMA = "src bigint, dst bigint"

PLAY_LINES = "play_lines"
CALL_LINES = "call_lines"
TEXT_LINES = "text_lines"
WEATHER_LINES = "weather_lines"
PATENT_LINES = "patent_lines"
TEMPERATURE_LINES = "temperature_lines"
SALARY_LINES = "salary_lines"
PATIENT_LINES = "patient_lines"
GRAPH_EDGES = "graph_edges"
GRAPH_VERTICES = "graph_vertices"
DOCUMENTS = "documents"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads a line table ``(source_file, line_no, line)`` from Parquet."""
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(table_path(tables_dir, name))


def read_edges(spark: SparkSession, tables_dir: str, name: str = GRAPH_EDGES) -> DataFrame:
    """Reads an undirected edge list ``(src, dst)`` from Parquet."""
    return spark.read.schema(EDGE_SCHEMA).parquet(table_path(tables_dir, name))


def read_vertices(spark: SparkSession, tables_dir: str, name: str = GRAPH_VERTICES) -> DataFrame:
    """Reads a vertex list ``(vertex)`` from Parquet."""
    return spark.read.schema("vertex bigint").parquet(table_path(tables_dir, name))


def read_documents(spark: SparkSession, tables_dir: str, name: str = DOCUMENTS) -> DataFrame:
    """Reads whole texts ``(doc_id, text)`` from Parquet."""
    return spark.read.schema("doc_id bigint, text string").parquet(table_path(tables_dir, name))


def written_table(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` under the shared checkpoint folder and reads it back, which cuts its lineage."""
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed_table(df: DataFrame, column: str, purpose: str, dealt: bool = False) -> DataFrame:
    """Like :func:`written_table`, in buckets by ``column``: joins and groups by it need no shuffle of the table.

    There are as many buckets as shuffle partitions. ``dealt`` says that the
    rows already lie in such partitions, as after a join of bucketed tables.
    """
    spark = df.sparkSession
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"bucketed_{uuid.uuid4().hex}"
    rows = df if dealt else df.repartition(n_buckets, column)
    rows.write.format("parquet").bucketBy(n_buckets, column).option("path", fresh_work_dir(spark, purpose)).saveAsTable(name)
    table = spark.table(name)
    # Only the catalog knows of buckets. The entry goes once it is read; the files stay.
    spark.sql(f"DROP TABLE {name}")
    return table


def stream_line_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads Parquet line files under ``path`` (a folder or glob) as a stream.

    New files dropped into the folder are picked up by later micro-batches;
    the checkpoint of the query that consumes the stream records which files
    were read.
    """
    reader = spark.readStream.schema(LINE_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_table_path(tables_dir: str, name: str) -> str:
    """A glob that matches one table file, usable as a file-stream source path."""
    return table_path(tables_dir, name)[:-1] + "[t]"
