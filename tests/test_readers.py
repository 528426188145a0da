"""Generic typed readers: delimited, CSV with a header per file, fixed width."""

from __future__ import annotations

import os

import pytest

from linewise.sources.readers import read_csv_with_header, read_delimited, read_fixed_width


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write(text)
    return folder


def test_delimited_with_exact_arity(spark, scratch):
    folder = write(f"{scratch}/p", "log.txt", "1|07|01|1|0|\n1|2|3\nx|2|0|1|0\n5|6|0|2|1\n")
    schema = "user_id bigint, track_id bigint, shared int, radio int, skipped int"
    rows = read_delimited(spark, folder, "|", schema, arity=5).orderBy("line_no").collect()
    assert [tuple(r)[2:] for r in rows] == [(1, 7, 1, 1, 0), (5, 6, 0, 2, 1)]
    kept = read_delimited(spark, folder, "|", schema, arity=5, on_invalid="keep")
    assert sorted(r.line_no for r in kept.where("NOT is_valid").collect()) == [2, 3]
    with pytest.raises(Exception, match="invalid line at"):
        read_delimited(spark, folder, "|", schema, arity=5, on_invalid="fail").collect()


def test_delimited_extra_fields_and_timestamps(spark, scratch):
    folder = write(f"{scratch}/c", "cdr.txt",
                   "a|b|2015-03-01 09:08:10|2015-03-01 10:12:15|1|extra\n"
                   "a|b|2015-02-30 09:00:00|2015-03-01 10:00:00|1\n")
    schema = "caller string, callee string, start_ts timestamp, end_ts timestamp, std_flag string"
    rows = read_delimited(spark, folder, "|", schema).collect()
    assert len(rows) == 1 and rows[0].start_ts.hour == 9


def test_csv_with_header_per_file(spark, scratch):
    folder = write(f"{scratch}/csv", "a.csv", "id,name,weight\n1,Ann,60\n2,,x\n3\n")
    write(folder, "b.csv", "id,name,weight\n4,Bo,70.5\n")
    schema = "id int, name string, weight double"
    rows = {r.id: (r.name, r.weight) for r in read_csv_with_header(spark, folder, schema).collect()}
    assert rows == {1: ("Ann", 60.0), 3: (None, None), 4: ("Bo", 70.5)}


def test_fixed_width_with_missing_markers(spark, scratch):
    lines = ["%5s %8s %7.1f" % ("10001", "20200101", 41.5), "%5s %8s %7.1f" % ("10002", "20200102", -9999.0), "short"]
    folder = write(f"{scratch}/w", "w.txt", "\n".join(lines) + "\n")
    fields = {"station": (1, 5, "string"), "obs_date": (7, 8, "string"), "t_max": (17, 6, "double")}
    rows = read_fixed_width(spark, folder, fields, missing={"t_max": [9999.0, -9999.0]}).orderBy("line_no").collect()
    assert [(r.station, r.obs_date, r.t_max) for r in rows] == [("10001", "20200101", 41.5), ("10002", "20200102", None)]
