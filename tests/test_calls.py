"""Call jobs: small samples, boundary cases and reference SQL."""

from __future__ import annotations

import math

import pytest
from conftest import assert_same_rows, duck_rows, spark_rows

from linewise.plans import calls
from linewise.sources.tables import read_line_table

SAMPLE = [
    "7000000001|7000000009|2015-05-04 22:15:00|2015-05-04 22:50:00|1",  # 35 minutes
    "7000000001|7000000008|2015-05-04 23:05:30|2015-05-04 23:35:45|1",  # 30 whole minutes
    "7000000001|7000000009|2015-05-04 21:00:00|2015-05-04 22:30:00|0",
    "7000000002|7000000009|2015-05-04 22:00:00|2015-05-04 22:59:59|1",  # 59 whole minutes
    "7000000003|7000000001|2015-05-04 22:10:00|2015-05-04 23:25:00|1",
]


def lines_df(spark, texts, source="cdr/20150301/a.log"):
    rows = [(source, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_sample_totals(spark):
    got = as_dict(calls.long_distance_callers(lines_df(spark, SAMPLE)))
    assert got == {"7000000001": 65, "7000000003": 75}


def test_boundaries(spark):
    lines = lines_df(spark, [
        "a|x|2015-01-01 00:00:00|2015-01-01 00:30:40|1",   # 30 min
        "a|x|2015-01-02 00:00:00|2015-01-02 00:29:40|1",   # 29 min: total 59, absent
        "b|x|2015-01-01 00:00:00|2015-01-01 01:00:00|1",   # exactly 60
        "c|x|2015-01-01 00:01:30|2015-01-01 00:00:00|1",   # -90 s gives -1
        "c|x|2015-01-01 00:00:00|2015-01-01 01:01:00|1|extra",
        "d|x|2015-02-30 09:00:00|2015-02-30 10:30:00|1",   # no such date
        "d|x|2015-01-01 09:00:00|2015-01-01 24:00:00|1",   # no such time
        "d|x|2015-01-01T09:00:00|2015-01-01 10:30:00|1",
        "e|x|2015-01-01 09:00:00|2015-01-01 10:30:00| 1",  # flag must be exactly 1
        "f|x|2015-01-01 09:00:00",
        "",
        "g|x|2015-01-01 09:00:00|2015-01-01 10:30:00|",    # trailing pipe: four fields
    ])
    assert as_dict(calls.long_distance_callers(lines)) == {"b": 60, "c": 60}
    counters = calls.call_line_counters(lines).collect()[0].asDict()
    assert counters == {"n_total": 12, "n_short": 3, "n_bad_time": 3, "n_std": 8, "n_std_invalid": 3}
    minutes = {(r.caller, r.seconds): r.minutes for r in calls.call_durations(lines).collect()}
    assert minutes[("c", -90)] == -1


def test_split_files_do_not_lose_minutes(spark):
    a = lines_df(spark, ["p|x|2015-01-01 00:00:00|2015-01-01 00:40:00|1"], "cdr/20150101/a.log")
    b = lines_df(spark, ["p|x|2015-01-02 00:00:00|2015-01-02 00:40:00|1"], "cdr/20150102/b.log")
    assert as_dict(calls.long_distance_callers(a.unionByName(b).repartition(4))) == {"p": 80}


def test_late_calls(spark):
    lines = lines_df(spark, [
        "a|x|2015-02-27 23:59:59|2015-02-28 00:10:00|1",
        "a|x|2015-03-01 00:00:00|2015-03-01 00:10:00|1",
    ], "cdr/20150301/switch-000.log")
    got = [(r.line_no, r.days_late) for r in calls.late_arriving_calls(lines).collect()]
    assert got == [(1, 2)]


def test_duration_quantiles_within_rank_bounds(spark, sf_medium):
    lines = read_line_table(spark, sf_medium, "call_lines")
    durations = sorted(r.seconds for r in calls.call_durations(lines).collect())
    n = len(durations)
    for row in calls.approx_call_duration_quantiles(lines).collect():
        target = math.ceil(row.p * n)
        positions = [i + 1 for i, d in enumerate(durations) if d == row.seconds]
        assert positions, row
        assert min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("name", [
    "call_quarantine", "call_hourly_load",
    "call_records", "call_durations", "call_line_counters", "long_distance_callers",
    "caller_call_summary", "caller_callee_minutes", "daily_std_minutes",
    "top_callers_by_std_minutes", "late_arriving_calls",
    "peak_concurrent_calls", "overlapping_caller_calls", "caller_retention",
])
def test_matches_reference_sql(spark, sf_medium, name):
    df = getattr(calls, f"{name}_from_tables")(spark, sf_medium)
    sql = getattr(calls, f"{name.upper()}_SQL")
    assert_same_rows(spark_rows(df), duck_rows(sf_medium, sql))


def test_hourly_load(spark):
    lines = lines_df(spark, SAMPLE)
    got = {r.hour: (r.n_calls, r.n_std_calls, r.total_minutes, r.n_callers)
           for r in calls.call_hourly_load(lines).collect()}
    assert got == {21: (1, 0, 90, 1), 22: (3, 3, 35 + 59 + 75, 3), 23: (1, 1, 30, 1)}


def test_peak_is_carried_over_midnight_and_quiet_days(spark):
    lines = lines_df(spark, [
        "a|x|2015-12-30 23:00:00|2016-01-02 01:00:00|1",   # lasts over a day without any change, and a new year
        "b|x|2015-12-30 23:10:00|2015-12-31 00:00:00|0",
        "b|x|2015-12-30 23:10:00|2015-12-31 00:00:00|0",   # delivered again
        "c|x|2015-12-31 00:00:00|2015-12-31 00:05:00|0",   # starts as b ends
        "d|x|2016-01-02 01:00:00|2016-01-02 01:00:30|0",   # starts as a ends
        "e|x|2016-01-05 10:00:00|2016-01-06 00:00:00|0",   # ends at midnight: not in progress on the 6th
        "f|x|2016-01-07 10:00:00|2016-01-07 10:00:00|0",   # takes no time
        "g|x|2016-01-07 10:00:00|2016-01-07 09:00:00|0",   # ends before it starts
        "h|x|2016-01-08 10:00:00|2016-01-08 11:00:00",     # too short
    ])
    got = {str(r.call_date): (r.peak_calls, str(r.peak_at)) for r in calls.peak_concurrent_calls(lines.repartition(5)).collect()}
    assert got == {
        "2015-12-30": (2, "2015-12-30 23:10:00"), "2015-12-31": (2, "2015-12-31 00:00:00"),
        "2016-01-01": (1, "2016-01-01 00:00:00"), "2016-01-02": (1, "2016-01-02 00:00:00"),
        "2016-01-05": (1, "2016-01-05 10:00:00")}


def test_overlapping_calls_of_one_caller(spark):
    lines = lines_df(spark, [
        "a|x|2015-01-01 08:00:00|2015-01-01 12:00:00|1",   # spans the next two, hours later
        "a|y|2015-01-01 10:00:00|2015-01-01 10:01:00|1",
        "a|z|2015-01-01 11:59:59|2015-01-01 12:30:00|1",
        "a|y|2015-01-01 12:30:00|2015-01-01 12:40:00|1",   # starts as the one before ends
        "b|x|2015-01-01 08:00:00|2015-01-01 09:00:00|1",
        "b|x|2015-01-01 08:00:00|2015-01-01 09:00:00|0",   # the same call again
        "c|x|2015-01-01 08:00:00|2015-01-01 09:00:00|1",
        "c|y|2015-01-01 08:00:00|2015-01-01 08:30:00|1",   # same start, other callee
        "C|y|2015-01-01 08:00:00|2015-01-01 08:30:00|1",
    ])
    got = {r.caller: (r.n_calls, r.n_overlapping, str(r.first_overlap_at)) for r in calls.overlapping_caller_calls(lines).collect()}
    assert got == {"a": (4, 3, "2015-01-01 10:00:00"), "c": (2, 2, "2015-01-01 08:00:00")}


def test_retention(spark):
    lines = lines_df(spark, [
        "a|x|2015-01-31 08:00:00|2015-01-31 08:00:00|1", "a|x|2015-03-01 08:00:00|2015-03-01 08:01:00|1",
        "b|x|2015-01-01 08:00:00|2015-01-01 08:01:00|0", "b|x|2015-01-02 08:00:00|2015-01-02 08:01:00|0",
        "c|x|2014-12-31 23:59:59|2015-01-01 08:01:00|0", "c|x|2015-01-02 08:00:00|2015-01-02 08:01:00|0",
    ])
    got = {(str(r.first_month), r.months_later): (r.n_callers, r.n_active, r.retention) for r in calls.caller_retention(lines).collect()}
    assert got == {("2015-01-01", 0): (2, 2, 1.0), ("2015-01-01", 2): (2, 1, 0.5),
                   ("2014-12-01", 0): (1, 1, 1.0), ("2014-12-01", 1): (1, 1, 1.0)}
