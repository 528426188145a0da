"""Complete jobs over raw text files: line numbers, output layout, save modes, counters."""

from __future__ import annotations

import glob
import os

import pytest

from linewise import jobs
from linewise.plans import words
from linewise.sources.text_files import read_text_lines


def write_files(folder, files, newline="\n"):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
            handle.write(newline.join(lines))
    return folder


def read_output(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            out += handle.read().splitlines()
    return out


def test_line_numbers_across_files_and_splits(spark, scratch):
    lines = [f"line {i} " + "x" * (i % 37) for i in range(1, 3001)]
    folder = write_files(f"{scratch}/in", {"big.txt": lines, "small.txt": ["a", "", "c"]}, newline="\r\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_text_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 3
        rows = {(os.path.basename(r.source_file), r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 3003
    assert all(rows[("big.txt", i)] == lines[i - 1] for i in range(1, 3001))
    assert [rows[("small.txt", i)] for i in (1, 2, 3)] == ["a", "", "c"]


def test_word_count_output_and_save_mode(spark, scratch):
    folder = write_files(f"{scratch}/in", {"a.txt": ["b a", "", "B a"], "b.txt": ["10 2"]})
    counters = jobs.run_word_count(spark, folder, f"{scratch}/out")
    assert counters == {"n_lines": 4}
    assert read_output(f"{scratch}/out") == ["10\t1", "2\t1", "B\t1", "a\t2", "b\t1"]
    with pytest.raises(Exception):
        jobs.run_word_count(spark, folder, f"{scratch}/out")


def test_music_job_counts_invalid_lines(spark, scratch):
    folder = write_files(f"{scratch}/in", {"log.txt": [
        "41|5|0|1|0", "42|6|1|0|0", "41|6|1|0|1", "42|6|0|0|0", "bad", "1|2|3"]})
    counters = jobs.run_music_job(spark, "unique_listeners", folder, f"{scratch}/out")
    assert counters == {"n_lines": 6, "n_invalid": 2}
    assert read_output(f"{scratch}/out") == ["5\t1", "6\t2"]


def test_call_job(spark, scratch):
    folder = write_files(f"{scratch}/in", {"cdr.txt": [
        "7100000001|7100000002|2015-06-01 10:00:00|2015-06-01 11:05:00|1",
        "7100000001|7100000003|2015-06-01 12:00:00|2015-06-01 12:04:30|1",
        "7100000004|7100000003|2015-02-30 08:00:00|2015-03-01 10:00:00|1",
    ]})
    counters = jobs.run_long_distance_callers(spark, folder, f"{scratch}/out")
    assert counters == {"n_lines": 3, "n_invalid": 1, "n_std_invalid": 1}
    assert read_output(f"{scratch}/out") == ["7100000001\t69"]


def test_overwriting_jobs(spark, scratch):
    temps = write_files(f"{scratch}/temps", {"t.txt": ["1990 31", "1990 36 extra", "1991 -7", "1991 -2", "1992 3.5"]})
    out = f"{scratch}/max"
    jobs.run_max_temp_by_year(spark, temps, out)
    counters = jobs.run_max_temp_by_year(spark, temps, out, floor=0)
    assert counters == {"n_lines": 5, "n_invalid": 1}
    assert read_output(out) == ["1990\t36", "1991\t0"]
    pats = write_files(f"{scratch}/pats", {"p.txt": ["1 1.1 1 1.2", "2 2.1", "", "1 1.1", "10 10.1", "3 3.1 4"]})
    counters = jobs.run_sub_patent_count(spark, pats, f"{scratch}/pc")
    assert counters == {"n_lines": 6, "n_invalid": 1}
    assert read_output(f"{scratch}/pc") == ["1\t3", "10\t1", "2\t1"]


def test_weather_and_salary_jobs(spark, scratch):
    def reading(date, t_max, t_min):
        return "%5s %8s %6s %7s %7s %7.1f %7.1f" % ("10001", date, "1.000", "-10.00", "50.00", t_max, t_min)
    weather_in = write_files(f"{scratch}/w", {"w.txt": [reading("20200101", 8.5, -1.5),
                                                       reading("20200103", 43.5, 20.0), "short"]})
    assert jobs.run_hot_cold_days(spark, weather_in, f"{scratch}/hc") == {"n_lines": 3, "n_invalid": 1}
    assert read_output(f"{scratch}/hc") == ["Cold Day 20200101\t-1.5", "Hot Day 20200103\t43.5"]
    pay = write_files(f"{scratch}/p", {"a.txt": ["a 100", "a 200"], "b.txt": ["a 600", "b 50.5", "c n/a"]})
    assert jobs.run_average_salary(spark, pay, f"{scratch}/avg") == {"n_lines": 5, "n_invalid": 1}
    assert read_output(f"{scratch}/avg") == ["a\t300.0", "b\t50.5"]


def test_deidentify_job_puts_header_last(spark, scratch):
    header = "patient_id,name,dob,phone,email,ssn,gender,disease,weight"
    # Made-up patient records for this test only.
    folder = write_files(f"{scratch}/in", {
        "a.csv": [header, "1,Ann Lee,1990-01-02,5550100,ann@example.com,000-00-0001,F,Flu,60"],
        "b.csv": [header, "2,Bo,,,,,M,Cold,70"],
    })
    with pytest.raises(ValueError):
        jobs.run_deidentify_patients(spark, folder, f"{scratch}/bad", b"short key")
    counters = jobs.run_deidentify_patients(spark, folder, f"{scratch}/out", b"0123456789abcdef")
    assert counters == {"n_lines": 4, "n_headers": 2}
    out = read_output(f"{scratch}/out")
    assert out[-1] == "Header\t" + header and len(out) == 3
    assert all(line.startswith("Encrypt\t") for line in out[:-1])
    assert "Ann Lee" not in "\n".join(out) and "Flu" not in "\n".join(out)


def test_parse_job_writes_table_and_quarantine(spark, scratch):
    folder = write_files(f"{scratch}/in", {"log.txt": ["1|2|0|1|0", "x|2|0|1|0", "3|07|01|0|0|"]})
    counters = jobs.run_parse(spark, "play_records", folder, f"{scratch}/rec", f"{scratch}/bad")
    assert counters == {"n_lines": 3, "n_invalid": 1, "n_valid": 2}
    assert sorted(r.track_id for r in spark.read.parquet(f"{scratch}/rec").collect()) == [2, 7]
    assert [r.text for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["x|2|0|1|0"]


def test_components_job(spark, scratch):
    edges = write_files(f"{scratch}/e", {"e.txt": ["1 2", "2 3", "4 5", "6 6"]})
    counters = jobs.run_connected_components(spark, edges, f"{scratch}/labels", fmt="text")
    assert counters == {"n_vertices": 6, "n_components": 3}


def test_fail_mode_stops_at_the_first_invalid_line(spark, scratch):
    folder = write_files(f"{scratch}/in", {"log.txt": ["1|2|0|1|0", "x|2|0|1|0"]})
    with pytest.raises(Exception, match="invalid line at .*log.txt:2"):
        jobs.run_music_job(spark, "total_listens", folder, f"{scratch}/out", on_invalid="fail")
    good = write_files(f"{scratch}/good", {"log.txt": ["1|2|0|1|0", "3|2|1|0|0"]})
    counters = jobs.run_music_job(spark, "total_listens", good, f"{scratch}/out2", on_invalid="fail")
    assert counters == {"n_lines": 2, "n_invalid": 0}
    assert read_output(f"{scratch}/out2") == ["2\t2"]


def test_carriage_return_lines_and_byte_order_mark(spark, scratch):
    folder = f"{scratch}/cr"
    os.makedirs(folder)
    with open(os.path.join(folder, "cr.txt"), "wb") as handle:
        handle.write("\ufeffa b\rc\rd".encode("utf-8"))
    rows = [(r.line_no, r.line) for r in read_text_lines(spark, folder).orderBy("line_no").collect()]
    assert rows == [(1, "a b"), (2, "c"), (3, "d")]


def test_unnumbered_lines_are_read_in_one_pass(spark, scratch):
    folder = write_files(f"{scratch}/in", {"a.txt": ["x y", "z"]})
    numbered = read_text_lines(spark, folder)
    plain = read_text_lines(spark, folder, line_numbers=False)
    def scans(df):
        return df._jdf.queryExecution().executedPlan().toString().count("FileScan text")
    # The counts of a numbered read are written before; its own plan reads the text once too.
    assert scans(plain) == 1 and scans(numbered) == 1
    assert sorted(r.line for r in plain.collect()) == ["x y", "z"]
    assert all(r.line_no is None for r in plain.collect())


def test_patent_pairs_job_counts_odd_lines(spark, scratch):
    folder = write_files(f"{scratch}/in", {"p.txt": ["1 1.1 2 2.1", "3 3.1 4", "1 1.1"]})
    assert jobs.run_patent_pairs(spark, folder, f"{scratch}/out") == {"n_lines": 3, "n_invalid": 1}
    assert sorted(read_output(f"{scratch}/out")) == ["1\t1.1", "1\t1.1", "2\t2.1"]


def test_components_job_counts_vertices_without_edges(spark, scratch):
    edges = write_files(f"{scratch}/edges", {"e.txt": ["1 2", "2 3"]})
    vertices = write_files(f"{scratch}/vertices", {"v.txt": ["1", "7", "8"]})
    counters = jobs.run_connected_components(spark, edges, f"{scratch}/labels", fmt="text", vertices_path=vertices)
    assert counters == {"n_vertices": 5, "n_components": 3}


def test_deidentify_job_encrypts_the_chosen_columns(spark, scratch):
    # A made-up patient and key.
    record = "11,Ann Example,1/2/1990,5550100,ann@example.org,000000000,F,Cold,60"
    folder = write_files(f"{scratch}/in", {"c.csv": ["header", record]})
    jobs.run_deidentify_patients(spark, folder, f"{scratch}/out", b"0123456789abcdef", columns=[2, "ssn"])
    fields = read_output(f"{scratch}/out")[0].removeprefix("Encrypt\t").split(",")
    assert [i for i, (a, b) in enumerate(zip(fields, record.split(",")), 1) if a != b] == [2, 6]
    with pytest.raises(ValueError, match="shoe"):
        jobs.run_deidentify_patients(spark, folder, f"{scratch}/bad", b"0123456789abcdef", columns=["shoe"])


def test_master_index_job_sets_invalid_records_aside(spark, scratch):
    # Made-up patients.
    rows = ["patient_id,name,dob,phone,email,ssn,gender,disease,weight", "p2,Ann,1990-01-01,,,1,F,,", "p1,Bo,,,,1,M,,", "p3,cut"]
    path = write_files(f"{scratch}/patients", {"a.csv": rows})
    counts = jobs.run_patient_master_index(spark, path, f"{scratch}/index", f"{scratch}/bad")
    assert (counts["n_lines"], counts["n_invalid"]) == (3, 1)
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/index").collect()} == {("p1", "p1", 2), ("p2", "p1", 2)}
    assert [(r.line_no, r.text) for r in spark.read.parquet(f"{scratch}/bad").collect()] == [(4, "p3,cut")]


def test_catalogue_and_index_jobs(spark, scratch):
    path = write_files(f"{scratch}/patents", {"a.txt": ["1 1.2 1 1.1", "", "1 1.2 1"]})
    counts = jobs.run_patent_catalog(spark, path, f"{scratch}/catalog", f"{scratch}/odd")
    assert (counts["n_lines"], counts["n_invalid"]) == (3, 1)
    assert [r.sub_patents for r in spark.read.parquet(f"{scratch}/catalog").collect()] == [["1.1", "1.2"]]
    assert [(r.line_no, r.text) for r in spark.read.parquet(f"{scratch}/odd").collect()] == [(3, "1 1.2 1")]
    jobs.run_inverted_index(spark, write_files(f"{scratch}/text", {"a.txt": ["b a", "a"]}), f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    assert [(r.n, r.line_nos) for r in words.look_up(index, "a").collect()] == [(2, [1, 2])]
