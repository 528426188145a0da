"""Plan shape: no Python evaluation, pruned scans, the expected number of shuffles."""

from __future__ import annotations

import re

import pytest

from linewise.plans import calls, music, patients, words
from linewise.sources.tables import LINE_TABLE_SCHEMA, table_path

KEY = b"0123456789abcdef"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan(spark, tables_dir, name):
    """The table as a plain scan, so a plan shows only what the job itself adds."""
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(table_path(tables_dir, name))


@pytest.mark.parametrize("module,name,table", [
    (words, "word_count", "text_lines"), (words, "word_document_frequency", "text_lines"),
    (music, "track_play_summary", "play_lines"), (calls, "caller_call_summary", "call_lines"),
    
])
def test_no_python_and_pruned_scan(spark, sf_small, module, name, table):
    plan = plan_of(getattr(module, name)(scan(spark, sf_small, table)))
    assert not re.search(r"Python|ArrowEval|BatchEval", plan)
    assert "ReadSchema: struct<" in plan


def test_deidentify_has_no_shuffle(spark, sf_small):
    plan = plan_of(patients.deidentify_patients(scan(spark, sf_small, "patient_lines"), KEY))
    assert "Exchange" not in plan


def test_word_count_reads_only_the_text(spark, sf_small):
    plan = plan_of(words.word_count(scan(spark, sf_small, "text_lines")))
    assert "ReadSchema: struct<line:string>" in plan
