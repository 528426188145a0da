"""The command line runs jobs in the current session and prints counters as JSON."""

from __future__ import annotations

import glob
import json
import os

from linewise.__main__ import main


def test_word_count_and_deidentify_from_the_command_line(spark, scratch, capsys):
    os.makedirs(f"{scratch}/text")
    with open(f"{scratch}/text/a.txt", "w") as handle:
        handle.write("b a b\n")
    assert main(["word_count", f"{scratch}/text", f"{scratch}/wc"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"job": "word_count", "n_lines": 1}
    parts = sorted(glob.glob(f"{scratch}/wc/part-*"))
    assert "".join(open(p).read() for p in parts) == "a\t1\nb\t2\n"

    # Made-up key and patient record, for this test only.
    with open(f"{scratch}/key.bin", "wb") as handle:
        handle.write(b"0123456789abcdef\n")
    os.makedirs(f"{scratch}/clinic")
    with open(f"{scratch}/clinic/p.csv", "w") as handle:
        handle.write("patient_id,name,dob,phone,email,ssn,gender,disease,weight\n1,Ann Lee,,,,,F,Flu,60\n")
    args = ["deidentify_patients", f"{scratch}/clinic", f"{scratch}/export", "--key-file", f"{scratch}/key.bin"]
    assert main(args) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out == {"job": "deidentify_patients", "n_lines": 2, "n_headers": 1}


def test_parse_job_needs_a_quarantine_folder(spark, scratch, capsys):
    os.makedirs(f"{scratch}/plays")
    with open(f"{scratch}/plays/log.txt", "w") as handle:
        handle.write("1|2|0|1|0\nbad\n")
    assert main(["parse:play_records", f"{scratch}/plays", f"{scratch}/rec", "--quarantine", f"{scratch}/bad"]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out == {"job": "parse:play_records", "n_lines": 2, "n_invalid": 1, "n_valid": 1}


def test_table_subcommand_runs_any_job(spark, sf_small, scratch, capsys):
    assert main(["table", "music.total_listens", sf_small, f"{scratch}/totals"]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    from linewise.plans import music
    expected = music.total_listens_from_tables(spark, sf_small).count()
    assert out == {"job": "music.total_listens", "n_rows": expected}
    assert spark.read.parquet(f"{scratch}/totals").columns == ["track_id", "n_listens"]
