"""Master patient index: finds patients who were registered under several ids.

Records with the same social security number, or the same name and birth date,
belong to one person, and so do records that a chain of such matches connects.
That makes the patient ids a graph and every person one of its components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.graph import MAX_ROUNDS, connected_components
from linewise.operators.records import parse_patient_lines, valid_rows
from linewise.sources.tables import PATIENT_LINES, read_line_table, written_table


def patient_master_index(lines: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(patient_id, person_id, n_patient_ids)``: each patient id, the person's smallest id and number of ids.

    Names match regardless of case and of spaces around them; empty fields
    match nothing. Ids are ordered by their UTF-8 bytes. Lines without exactly
    nine fields or without a patient id take no part. Raises
    :class:`~linewise.operators.graph.ConvergenceError` at the round limit.

    A value that very many patients share (a placeholder number) links each of
    them to the smallest one, never all of them to each other.
    """
    records = valid_rows(parse_patient_lines(lines), ("patient_id", "name", "dob", "ssn"))
    name = F.lower(F.trim("name"))
    has_birth = (name != "") & (F.col("dob") != "")
    marks = F.array(F.when(F.col("ssn") != "", F.struct(F.col("ssn").alias("a"), F.lit(None).cast("string").alias("b"))),
                    F.when(has_birth, F.struct(name.alias("a"), F.col("dob").alias("b"))))
    # Numbers follow the order of the ids, so that a component's smallest
    # number is its person's smallest id. Written once, they can't change
    # when a lost task is computed again.
    ids = written_table(records.select("patient_id").distinct().orderBy("patient_id")
                        .select("patient_id", F.monotonically_increasing_id().alias("vertex")), "patient-ids")
    marked = (records.select("patient_id", F.explode(marks).alias("mark")).where("mark is not null").distinct()
              .join(ids, "patient_id").select(F.to_json("mark").alias("mark"), "vertex"))
    marked = written_table(marked, "patient-marks")
    first = written_table(marked.groupBy("mark").agg(F.min("vertex").alias("first"), F.count(F.lit(1)).alias("n"))
                          .where("n > 1").drop("n"), "patient-matches")
    edges = marked.join(first, "mark").select(F.col("vertex").alias("src"), F.col("first").alias("dst"))
    labels = connected_components(edges, max_rounds, vertices=ids)
    persons = (labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_patient_ids"))
               .join(ids, F.col("component") == F.col("vertex"))
               .select("component", F.col("patient_id").alias("person_id"), "n_patient_ids"))
    return labels.join(ids, "vertex").join(persons, "component").select("patient_id", "person_id", "n_patient_ids")


def patient_master_index_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patient_master_index(read_line_table(spark, tables_dir, PATIENT_LINES))
