"""De-identification: known ciphertexts, field positions, round trips and export layout."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_rows, spark_rows
from pyspark.sql import functions as F

from linewise.functions.crypto import decrypt_field, encrypt_field
from linewise.plans import patients

# Made-up key and patient records, for this test only.
KEY = b"0123456789abcdef"
HEADER = "patient_id,name,dob,phone,email,ssn,gender,disease,weight"
RECORDS = [
    "1,Ann Lee,1990-01-02,5550100,ann@example.com,000-00-0001,F,Flu,60",
    "2,Ann Lee,1990-01-02,,ann@example.com,000-00-0001,F,Flu,60",
    "3,Bo",
    "4,Cy,,,,,M,Cold,70,extra",
]

KNOWN = {
    "Ann Lee": "INecBmr7liaQnJxSLlzDhQ==",
    "1990-01-02": "NTzxfgON5VBaRlrld/T5kA==",
    "5550100": "iapg6dcnnbmRSfT0wX6X1A==",
    "ann@example.com": "5F7tVjPSgh4JMGk2jVH8Mg==",
    "000-00-0001": "0HfILJmujLCFuxNomBtdEg==",
    "Flu": "s9Vn0rfwXP8BEdKeEWvOfw==",
    "BUILDING": "TUsudu/cFi+/66uFAGk8gA==",
}


def lines_df(spark, files):
    rows = []
    for name, texts in files.items():
        rows += [(name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def test_known_ciphertexts(spark):
    df = spark.createDataFrame([(k,) for k in KNOWN], "v string")
    got = dict(df.select("v", encrypt_field(F.col("v"), KEY).alias("c")).collect())
    assert got == KNOWN


def test_long_values_have_no_line_breaks(spark):
    df = spark.createDataFrame([("x" * 48,)], "v string")
    token = df.select(encrypt_field(F.col("v"), KEY)).first()[0]
    assert len(token) == 88 and "\n" not in token and "\r" not in token


def test_wrong_key_length_raises(spark):
    lines = lines_df(spark, {"a.csv": [HEADER] + RECORDS})
    with pytest.raises(ValueError):
        patients.deidentify_patients(lines, b"short")


def test_positions_kept_and_headers_skipped(spark):
    lines = lines_df(spark, {"a.csv": [HEADER] + RECORDS[:2], "b.csv": [HEADER] + RECORDS[2:]})
    rows = {r.patient_id: r for r in patients.deidentify_patients(lines, KEY).collect()}
    assert set(rows) == {"1", "2", "3", "4"}
    assert rows["2"].phone is None and rows["2"].disease == KNOWN["Flu"]
    assert rows["3"].dob is None and rows["3"].weight is None
    assert rows["4"].gender == "M" and rows["4"].weight == "70"
    plain = set(" ".join(RECORDS).replace(",", " ").split()) - {"1", "2", "3", "4", "F", "M", "60", "70", "extra"}
    for row in rows.values():
        for value in row:
            assert value not in plain


def test_round_trip(spark, sf_small):
    from linewise.operators.records import patient_records
    from linewise.sources.tables import read_line_table
    lines = read_line_table(spark, sf_small, "patient_lines")
    plain = patient_records(lines).orderBy("source_file", "line_no")
    secret = patients.deidentify(plain, KEY)
    back = secret.select(*[decrypt_field(F.col(c), KEY).alias(c) if c in patients.PERSONAL_COLUMNS else F.col(c)
                           for c in secret.columns])
    assert back.collect() == plain.collect()


def test_export_lines(spark):
    lines = lines_df(spark, {"a.csv": [HEADER] + RECORDS})
    out = [r.line for r in patients.deidentified_export_lines(lines, KEY).collect()]
    assert out[-1] == "Header\t" + HEADER
    assert len(out) == len(RECORDS) + 1
    assert out[1] == "Encrypt\t2,%s,%s,,%s,%s,F,%s,60" % (
        KNOWN["Ann Lee"], KNOWN["1990-01-02"], KNOWN["ann@example.com"], KNOWN["000-00-0001"], KNOWN["Flu"])
    assert all(line.count(",") == 8 for line in out)


def test_disease_counts(spark):
    lines = lines_df(spark, {"a.csv": [HEADER] + RECORDS})
    got = {r.disease_token: r.n_records for r in patients.deidentified_disease_counts(lines, KEY).collect()}
    assert got[KNOWN["Flu"]] == 2 and got[None] == 1 and sum(got.values()) == 4


def test_repeated_records_match_reference_sql(spark, sf_medium):
    df = patients.repeated_patient_records_from_tables(spark, sf_medium)
    assert_same_rows(spark_rows(df), duck_rows(sf_medium, patients.REPEATED_PATIENT_RECORDS_SQL))


def test_disease_counts_decrypt_to_plaintext_counts(spark, sf_medium):
    from collections import Counter
    from linewise.operators.records import patient_records
    from linewise.sources.tables import read_line_table
    lines = read_line_table(spark, sf_medium, "patient_lines")
    counts = patients.deidentified_disease_counts(lines, KEY)
    decrypted = {r.d: r.n_records for r in counts.select(decrypt_field(F.col("disease_token"), KEY).alias("d"),
                                                         "n_records").collect()}
    plain = Counter(r.disease for r in patient_records(lines).select("disease").collect())
    assert decrypted == dict(plain)


def test_columns_by_position(spark):
    lines = lines_df(spark, {"a.csv": [HEADER] + RECORDS[:1]})
    by_position = patients.deidentify_patients(lines, KEY, columns=(2, 3, 4, 5, 6, 8)).collect()
    by_name = patients.deidentify_patients(lines, KEY).collect()
    assert by_position == by_name
    only_name = patients.deidentify_patients(lines, KEY, columns=(2,)).first()
    assert only_name.name == KNOWN["Ann Lee"] and only_name.disease == "Flu"


def test_key_is_masked_in_explain_output(spark, capsys):
    df = spark.createDataFrame([("Flu",)], "disease string")
    patients.deidentify(df, KEY, ["disease"]).explain(True)
    out = capsys.readouterr().out
    assert "aes_encrypt" in out and KEY.hex() not in out.lower()


def research_lines(spark):
    # Invented records: gender and disease stay readable. Two Flu patients are one id twice; F,Flu fits five ids.
    data = [f"{i},n{i},,,,,F,Flu,{50 + i}" for i in range(5)] + ["3,other name,,,,,F,Flu,1"]
    data += [f"{i},n{i},,,,,M,Flu,70" for i in range(4)] + ["3,n3,,,,,M,Flu,70", ",nobody,,,,,M,Flu,70"]
    data += [f"{i},n{i},,,,,,," for i in range(5)]
    return lines_df(spark, {"a.csv": [HEADER] + data})


def test_research_release_holds_back_small_groups(spark):
    rows = patients.patient_research_release(research_lines(spark), KEY).collect()
    assert sorted((r.gender or "-", r.disease or "-") for r in rows) == [("-", "-")] * 5 + [("F", "Flu")] * 6
    token = patients.deidentify_patients(research_lines(spark), KEY, columns=("patient_id",)).first().patient_id
    assert token in {r.patient_id for r in rows} and all(r.phone is None for r in rows)


def test_research_release_is_the_same_for_rare_and_frequent_groups(spark, monkeypatch):
    every = sorted(map(repr, patients.patient_research_release(research_lines(spark), KEY).collect()))
    for frequent in (0, 1, 2):
        monkeypatch.setattr(patients, "FREQUENT_GROUPS", frequent)
        assert sorted(map(repr, patients.patient_research_release(research_lines(spark), KEY).collect())) == every


def test_research_release_with_other_columns_and_limits(spark):
    lines = research_lines(spark)
    assert patients.patient_research_release(lines, KEY, k=1).count() == 17
    assert patients.patient_research_release(lines, KEY, columns=range(1, 10), k=5).count() == 17
    with pytest.raises(ValueError):
        patients.patient_research_release(lines, KEY, columns=("surname",))
    with pytest.raises(ValueError):
        patients.patient_research_release(lines, b"short")
