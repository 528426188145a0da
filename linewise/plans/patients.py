"""De-identification of patient records so files can be shared.

Personal columns (name, birth date, phone, email, SSN, disease) are replaced
by deterministic AES ciphertext (:mod:`linewise.functions.crypto`); patient id,
gender and weight pass through. The work is a projection: no shuffle, no
plaintext in shuffle files, logs or Python.

The key is always supplied by the caller; nothing here stores one. Spark
prints literal values, including the key, in ``explain()`` output; the
session settings in :mod:`linewise.session` mask such literals through
``spark.sql.redaction.string.regex``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.crypto import check_key, encrypt_field
from linewise.operators.records import PATIENT_COLUMNS, PATIENT_HEADER, patient_records
from linewise.sources.tables import PATIENT_LINES, read_line_table

# Columns encrypted by default, by name (positions 2-6 and 8 of the record).
PERSONAL_COLUMNS = ("name", "dob", "phone", "email", "ssn", "disease")

# For research every column that points to a person is encrypted; the rest stays readable.
RESEARCH_COLUMNS = ("patient_id", "name", "dob", "phone", "email", "ssn", "weight")
LEAST_PATIENTS = 5
FREQUENT_GROUPS = 10_000

ENCRYPT_TAG = "Encrypt"
HEADER_TAG = "Header"


def deidentify(records: DataFrame, key: bytes | str, columns=PERSONAL_COLUMNS) -> DataFrame:
    """Replaces ``columns`` of any DataFrame with their ciphertext; other columns pass through."""
    raw = check_key(key)
    return records.withColumns({c: encrypt_field(F.col(c), raw) for c in columns})


def personal_columns(columns=PERSONAL_COLUMNS) -> tuple[str, ...]:
    """Column names from names or 1-based record positions (2 is ``name``); others raise ``ValueError``."""
    positions = dict(enumerate(PATIENT_COLUMNS, 1))
    names = tuple(positions.get(c, c) for c in columns)
    unknown = [c for c in names if c not in PATIENT_COLUMNS]
    if unknown:
        raise ValueError(f"no such patient fields: {unknown}")
    return names


def deidentify_patients(lines: DataFrame, key: bytes | str, columns=PERSONAL_COLUMNS) -> DataFrame:
    """One de-identified row per data line, header lines skipped, repeats kept.

    ``columns`` lists the fields to encrypt, by name or 1-based position; the
    default is positions 2-6 and 8.
    """
    return deidentify(patient_records(lines), key, personal_columns(columns)).select(*PATIENT_COLUMNS)


def deidentified_export_lines(lines: DataFrame, key: bytes | str, columns=PERSONAL_COLUMNS) -> DataFrame:
    """The text export: ``Encrypt<TAB>record`` per record, then one ``Header<TAB>names`` line.

    NULL fields are written empty, so every record keeps nine fields. The
    header row is a union's last partition, so a text sink writes it in the
    last file without sorting the records.
    """
    rows = deidentify_patients(lines, key, columns)
    fields = [F.coalesce(F.col(c), F.lit("")) for c in PATIENT_COLUMNS]
    records = rows.select(F.concat(F.lit(ENCRYPT_TAG + "\t"), F.concat_ws(",", *fields)).alias("line"))
    header = lines.sparkSession.range(1).select(F.lit(f"{HEADER_TAG}\t{PATIENT_HEADER}").alias("line"))
    return records.unionByName(header)


def deidentified_disease_counts(lines: DataFrame, key: bytes | str) -> DataFrame:
    """Records per encrypted disease value (NULL included); no plaintext reaches the shuffle."""
    tokens = patient_records(lines).select(encrypt_field(F.col("disease"), key).alias("disease_token"))
    return tokens.groupBy("disease_token").agg(F.count(F.lit(1)).alias("n_records"))


def repeated_patient_records(lines: DataFrame) -> DataFrame:
    """Data lines whose exact text occurs more than once, with copy and file counts."""
    data = lines.where(F.col("line_no") != 1)
    per_text = data.groupBy(F.col("line").alias("record")).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("source_file").alias("n_files"),
    )
    return per_text.where(F.col("n_copies") >= 2).select(
        "record", F.substring_index("record", ",", 1).alias("patient_id"), "n_copies", "n_files")


def patient_research_release(lines: DataFrame, key: bytes | str, columns=RESEARCH_COLUMNS,
                             k: int = LEAST_PATIENTS) -> DataFrame:
    """De-identified records whose readable columns fit at least ``k`` different patients.

    ``columns`` (names or 1-based positions) are encrypted. Records are alike
    if all other columns are equal, NULL to NULL; they are released if they
    hold ``k`` or more different patient ids, and held back otherwise. Repeated
    records are kept.

    The most frequent groups, a fixed number of them, are looked up without a
    shuffle, so a group with a third of all records needs no task of its own.
    Only records of smaller groups are shuffled to meet theirs.
    """
    hidden = personal_columns(columns)
    readable = [c for c in PATIENT_COLUMNS if c not in hidden]
    records = patient_records(lines).select(*PATIENT_COLUMNS)
    groups = records.groupBy(*[F.col(c).alias(f"{c}_of") for c in readable]).agg(
        F.count_distinct("patient_id").alias("n_patients"), F.count(F.lit(1)).alias("n_records"))
    by_size = [F.col("n_records").desc(), *[F.col(f"{c}_of") for c in readable]]
    frequent = F.broadcast(groups.orderBy(*by_size).limit(FREQUENT_GROUPS))
    alike = F.lit(True)
    for c in readable:
        alike = alike & F.col(c).eqNullSafe(F.col(f"{c}_of"))
    released = (records.join(frequent.where(F.col("n_patients") >= k), alike, "left_semi")
                .union(records.join(frequent, alike, "left_anti")
                       .join(groups.where(F.col("n_patients") >= k), alike, "left_semi")))
    return deidentify(released, key, hidden)


def _patient_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, PATIENT_LINES)


def deidentify_patients_from_tables(spark: SparkSession, tables_dir: str, key: bytes | str) -> DataFrame:
    return deidentify_patients(_patient_lines(spark, tables_dir), key)


def deidentified_export_lines_from_tables(spark: SparkSession, tables_dir: str, key: bytes | str) -> DataFrame:
    return deidentified_export_lines(_patient_lines(spark, tables_dir), key)


def deidentified_disease_counts_from_tables(spark: SparkSession, tables_dir: str, key: bytes | str) -> DataFrame:
    return deidentified_disease_counts(_patient_lines(spark, tables_dir), key)


def patient_research_release_from_tables(spark: SparkSession, tables_dir: str, key: bytes | str) -> DataFrame:
    return patient_research_release(_patient_lines(spark, tables_dir), key)


def repeated_patient_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_patient_records(_patient_lines(spark, tables_dir))


# --- reference SQL (DuckDB) over a view named patient_lines ------------------

REPEATED_PATIENT_RECORDS_SQL = """
SELECT line AS record, split_part(line, ',', 1) AS patient_id, count(*) AS n_copies,
       count(DISTINCT source_file) AS n_files
FROM patient_lines WHERE line_no <> 1 GROUP BY line HAVING count(*) >= 2"""
