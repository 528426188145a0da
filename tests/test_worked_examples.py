"""Small inputs whose results are worked out by hand. All lines are made up for these tests."""

from __future__ import annotations

from datetime import date

import pytest
from conftest import spark_rows

from linewise.plans import calls, music, patients, words
from linewise.sources.tables import LINE_TABLE_SCHEMA
from linewise.streaming import jobs

PLAYS = [
    "1|7|1|1|1",
    "1|7|0|1|0",
    "1|8|0|0|1",
    "2|7|0|1|0",
    "2|9|1|0|0",
    "2|9",
]

CALLS = [
    "ann|bob|2021-03-01 10:00:00|2021-03-01 10:05:30|1",
    "ann|bob|2021-03-01 23:59:00|2021-03-02 00:09:00|1",
    "ann|cy|2021-03-02 08:00:00|2021-03-02 08:00:59|0",
    "bob|ann|2021-03-02 09:00:00|2021-03-02 09:15:00|1",
    "cy|ann|2021-03-02 09:00|2021-03-02 10:00|1",
]


def lines_of(spark, lines, file="a.txt"):
    return spark.createDataFrame([(file, i, line) for i, line in enumerate(lines, 1)], LINE_TABLE_SCHEMA)


@pytest.mark.parametrize("query, lines, expected", [
    # user, plays, tracks, shares, radio plays, skips
    (music.user_listening_profile, PLAYS, [(1, 3, 2, 1, 2, 2), (2, 2, 2, 1, 1, 0)]),
    # Only track 7 was played on the radio: three times, once skipped.
    (music.track_skip_rate, PLAYS, [(7, 3, 1, 1 / 3)]),
    (calls.caller_callee_minutes, CALLS, [("ann", "bob", 2, 15), ("ann", "cy", 1, 0), ("bob", "ann", 1, 15)]),
    # A call belongs to the day on which it starts.
    (calls.daily_std_minutes, CALLS, [(date(2021, 3, 1), 2, 15, 1), (date(2021, 3, 2), 1, 15, 1)]),
    # caller, calls, STD calls, minutes, STD minutes, callees
    (calls.caller_call_summary, CALLS, [("ann", 3, 2, 15, 15, 2), ("bob", 1, 1, 15, 15, 1)]),
    # A tie goes to the smaller caller.
    (calls.top_callers_by_std_minutes, CALLS, [(1, "ann", 15), (2, "bob", 15)]),
])
def test_worked_results(spark, query, lines, expected):
    assert sorted(spark_rows(query(lines_of(spark, lines)))) == expected


def test_top_words_break_ties_by_bytes(spark):
    lines = lines_of(spark, ["b a B", "b c", "a"])
    assert sorted(spark_rows(words.top_words(lines, k=3))) == [(1, "a", 2), (2, "b", 2), (3, "B", 1)]


def test_repeated_patient_records_skip_headers(spark):
    first = lines_of(spark, ["header", "1,x", "2,y", "1,x"], "a.csv")
    second = lines_of(spark, ["header", "1,x"], "b.csv")
    repeated = patients.repeated_patient_records(first.union(second)).select("n_copies", "n_files")
    assert spark_rows(repeated) == [(3, 2)]


def test_a_call_behind_the_watermark_is_dropped(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/table"

    def arrive(part, lines):
        lines_of(spark, lines, part).coalesce(1).write.parquet(f"{landing}/p={part}")
        jobs.windowed_std_minutes(spark, f"{landing}/*", table, lateness="1 hour")

    arrive("1", ["ann|bob|2021-03-02 10:00:00|2021-03-02 10:05:00|1"])
    arrive("2", ["ann|bob|2021-03-01 10:00:00|2021-03-01 10:30:00|1", "ann|bob|2021-03-02 10:30:00|2021-03-02 10:32:00|1"])
    assert spark_rows(jobs.read_windowed_std_minutes(spark, table).select("caller", "n_std_calls", "std_minutes")) == [("ann", 2, 7)]
