"""Temperatures, payroll and patents: examples, edge cases and reference SQL."""

from __future__ import annotations

import math

import pytest
from conftest import assert_same_rows, duck_rows, spark_rows

from linewise.plans import patents, payroll, temperatures
from linewise.sources.tables import read_line_table


def lines_df(spark, texts, source="f.txt"):
    rows = [(source, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_yearly_maximum_and_floor(spark):
    lines = lines_df(spark, ["1990 31", "1990 36 extra", "1991 -7", "1991 -2", "1992 3.5",
                             "1993  4", "1994\t5", "1995", "", "1996 +8", "1997 99999999999"])
    assert as_dict(temperatures.max_temp_by_year(lines)) == {"1990": 36, "1991": -2, "1996": 8}
    assert as_dict(temperatures.max_temp_by_year_floored(lines)) == {"1990": 36, "1991": 0, "1996": 8}
    bad = {r.line_no for r in temperatures.temperature_quarantine(lines).collect()}
    assert bad == {5, 6, 7, 8, 9, 11}


def test_mean_is_not_a_mean_of_means(spark):
    one = lines_df(spark, ["a 100", "a 200"], "one.txt")
    two = lines_df(spark, ["a 600", "b 50.5", "b n/a", "c 1,200.00", "d NaN", "d 1", "e 1e2", "e \t3 "], "two.txt")
    got = as_dict(payroll.average_salary(one.unionByName(two)))
    assert got["a"] == 300.0 and got["b"] == 50.5 and "c" not in got
    assert math.isnan(got["d"]) and got["e"] == 51.5
    stats = {r.id: r for r in payroll.salary_stats_by_id(one.unionByName(two)).collect()}
    assert math.isnan(stats["d"].max_amount) and stats["d"].min_amount == 1.0


def test_patent_pairs(spark):
    lines = lines_df(spark, ["1 1.1 1 1.2", "2 2.1", "", "1 1.1", "10 10.1", "3 3.1 4", "  5   5.1  "])
    assert as_dict(patents.sub_patent_count(lines)) == {"1": 3, "10": 1, "2": 1, "5": 1}
    assert as_dict(patents.distinct_sub_patent_count(lines)) == {"1": 2, "10": 1, "2": 1, "5": 1}
    pairs = sorted((r.line_no, r.pair_no, r.patent_id, r.sub_patent_id) for r in patents.patent_pairs(lines).collect())
    assert pairs[:2] == [(1, 1, "1", "1.1"), (1, 2, "1", "1.2")]
    assert [r.line_no for r in patents.odd_patent_lines(lines).collect()] == [6]


def test_median_within_rank_bounds(spark, sf_medium):
    lines = read_line_table(spark, sf_medium, "salary_lines")
    values = {}
    for r in payroll.salary_entries(lines).collect():
        if not math.isnan(r.amount):
            values.setdefault(r.id, []).append(r.amount)
    got = {r.id: r for r in payroll.approx_median_salary_by_id(lines).collect()}
    assert set(got) == set(values)
    for key, amounts in values.items():
        amounts.sort()
        n = len(amounts)
        assert got[key].n_entries == n
        target = math.ceil(0.5 * n)
        positions = [i + 1 for i, a in enumerate(amounts) if a == got[key].median_amount]
        assert min(abs(p - target) for p in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("module,name", [
    (temperatures, "temperature_readings"), (temperatures, "max_temp_by_year"),
    (temperatures, "max_temp_by_year_floored"), (temperatures, "yearly_temperature_stats"),
    (payroll, "salary_entries"), (payroll, "average_salary"), (payroll, "salary_stats_by_id"),
    (patents, "patent_pairs"), (patents, "sub_patent_count"), (patents, "distinct_sub_patent_count"),
    (payroll, "payroll_outliers"), (patents, "patent_catalog"),
])
def test_matches_reference_sql(spark, sf_medium, module, name):
    df = getattr(module, f"{name}_from_tables")(spark, sf_medium)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same_rows(spark_rows(df), duck_rows(sf_medium, sql))


@pytest.mark.parametrize("module,name", [
    (temperatures, "temperature_quarantine"), (payroll, "salary_quarantine"), (patents, "odd_patent_lines"),
])
def test_invalid_line_reports_match_reference_sql(spark, sf_medium, module, name):
    df = getattr(module, f"{name}_from_tables")(spark, sf_medium)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same_rows(spark_rows(df), duck_rows(sf_medium, sql))


def test_catalogue_lists_different_sub_patents_in_byte_order(spark):
    lines = lines_df(spark, ["7 7.2 7 7.10  07 7.1", "7 7.2", "", "7 7.3 7", "  7   7.é "])
    got = {r.patent_id: (r.sub_patents, r.n_pairs) for r in patents.patent_catalog(lines).collect()}
    assert got == {"7": (["7.10", "7.2", "7.é"], 4), "07": (["7.1"], 1)}


def test_payroll_outliers_lie_outside_the_fences(spark):
    # Quartiles of 10, 20, 30, 40, 200 are 20 and 40, so entries above 70 stand out; of 1, 2 nothing does.
    lines = lines_df(spark, ["a 10", "a 40", "a 20", "a 200", "a 30", "b 1", "b 2", "a NaN", "c 5", "c 5", "a x"])
    assert [tuple(r)[1:] for r in payroll.payroll_outliers(lines).collect()] == [(4, "a", 200.0, 20.0, 40.0)]
    # 70 lies on the upper fence and is not beyond it.
    assert payroll.payroll_outliers(lines_df(spark, ["a 10", "a 40", "a 20", "a 70", "a 30"])).count() == 0
    assert payroll.payroll_outliers(lines_df(spark, ["d 1"] * 9 + ["d 3"] * 2)).count() == 2


def test_yearly_statistics(spark):
    lines = lines_df(spark, ["1990 -5", "1990 7 extra", "1990 4", "1991 3.5", "1991  3", "1992 +2", "1992"])
    got = {r[0]: tuple(r)[1:] for r in temperatures.yearly_temperature_stats(lines).collect()}
    assert got == {"1990": (3, -5, 7, 2.0), "1992": (1, 2, 2, 2.0)}
