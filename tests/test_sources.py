"""Line sources: Parquet line tables, raw text, and the format switch between them."""

from __future__ import annotations

import pytest

from linewise.sources.tables import read_line_table, table_path
from linewise.sources.text_files import read_lines


def test_parquet_lines_equal_the_table(spark, sf_small):
    via_switch = read_lines(spark, table_path(sf_small, "call_lines"), "parquet")
    assert sorted(map(tuple, via_switch.collect())) == sorted(map(tuple, read_line_table(spark, sf_small, "call_lines").collect()))


def test_unknown_format_is_refused(spark, scratch):
    with pytest.raises(ValueError, match="unknown line format"):
        read_lines(spark, scratch, "csv")


def test_line_numbers_survive_a_change_of_cores(spark, scratch):
    from linewise.sources.text_files import read_text_lines
    with open(f"{scratch}/log.txt", "w") as out:
        out.writelines(f"line {i}\n" for i in range(1, 600_001))
    before = spark.conf.get("spark.sql.files.minPartitionNum", None)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    lines = read_text_lines(spark, f"{scratch}/log.txt")
    # A cluster that gains cores now would cut the file into more splits.
    spark.conf.set("spark.sql.files.minPartitionNum", "10")
    try:
        assert lines.where("line = concat('line ', line_no)").count() == 600_000
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum") if before is None else spark.conf.set(
            "spark.sql.files.minPartitionNum", before)
