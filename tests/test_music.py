"""Music jobs: built-in examples, edge cases and agreement with reference SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_rows, spark_rows

from linewise.plans import music


def lines_df(spark, texts, source="music/a.log"):
    rows = [(source, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


SAMPLE = ["31|7|1|1|1", "32|7|0|1|0", "31|8|0|0|0", "31|8|1|0|1", "33|9|1|1|1"]


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_sample_log(spark):
    lines = lines_df(spark, SAMPLE)
    assert as_dict(music.unique_listeners(lines)) == {7: 2, 8: 1, 9: 1}
    assert as_dict(music.track_shares(lines)) == {7: 1, 8: 1, 9: 1}
    assert as_dict(music.radio_listens(lines)) == {7: 2, 8: 0, 9: 1}
    assert as_dict(music.total_listens(lines)) == {7: 2, 8: 2, 9: 1}
    assert as_dict(music.total_listens_radio_only(lines)) == {7: 2, 9: 1}
    assert as_dict(music.radio_skips(lines)) == {7: 1, 9: 1}


def test_dirty_lines(spark):
    lines = lines_df(spark, [
        "1|07|01|1|0",        # leading zeros: track 7, shared 1
        "2|7|0|2|1|",         # trailing pipe still five fields; radio 2
        "3|7|0|1",            # four fields
        "3|7|0|1|0|0",        # six fields
        "3||0|1|0",           # empty field
        "x|7|0|1|0",          # non-numeric id
        " 3|7|0|1|0",         # padded id
        "",                   # blank
        "4|7|0|1|1\r",        # trailing carriage return is not a digit
        "+5|7|0|1|1",         # explicit sign
    ])
    counters = music.play_line_counters(lines).collect()[0].asDict()
    assert counters == {"n_total": 10, "n_invalid": 7, "n_shared": 1, "n_radio": 2,
                        "n_skipped": 2, "n_radio_skipped": 1}
    assert as_dict(music.radio_listens(lines)) == {7: 4}
    assert as_dict(music.total_listens_radio_only(lines)) == {7: 2}
    assert as_dict(music.radio_skips(lines)) == {7: 1}
    quarantined = {r.line_no for r in music.play_quarantine(lines).collect()}
    assert quarantined == {3, 4, 5, 6, 7, 8, 9}


def test_laws_hold(spark, sf_small):
    from linewise.sources.tables import read_line_table
    lines = read_line_table(spark, sf_small, "play_lines")
    summary = {r.track_id: r for r in music.track_play_summary(lines).collect()}
    for track, n in as_dict(music.unique_listeners(lines)).items():
        assert summary[track].n_listeners == n
        assert summary[track].n_listens >= n
    for track, n in as_dict(music.radio_skips(lines)).items():
        assert summary[track].n_skips == n <= summary[track].n_radio_plays


def test_approx_listeners_within_bounds(spark, sf_medium):
    from linewise.sources.tables import read_line_table
    lines = read_line_table(spark, sf_medium, "play_lines")
    exact = as_dict(music.unique_listeners(lines))
    est = as_dict(music.approx_unique_listeners(lines))
    assert set(exact) == set(est)
    for track, n in exact.items():
        if n <= 10:
            assert est[track] == n
        else:
            assert abs(est[track] - n) <= 0.1 * n


def test_top_tracks_rank_order(spark, sf_small):
    from linewise.sources.tables import read_line_table
    lines = read_line_table(spark, sf_small, "play_lines")
    rows = music.top_tracks_by_listeners(lines, k=5).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    keys = [(-r.n_listeners, r.track_id) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("name", [
    "play_quarantine",
    "play_records", "play_line_counters", "unique_listeners", "track_shares", "radio_listens",
    "total_listens", "total_listens_radio_only", "radio_skips", "track_play_summary",
    "user_listening_profile", "track_skip_rate", "top_tracks_by_listeners", "listener_top_tracks",
])
def test_matches_reference_sql(spark, sf_medium, name):
    df = getattr(music, f"{name}_from_tables")(spark, sf_medium)
    sql = getattr(music, f"{name.upper()}_SQL")
    assert_same_rows(spark_rows(df), duck_rows(sf_medium, sql))


def test_top_tracks_of_each_listener(spark):
    lines = lines_df(spark, ["1|30|0|0|0"] * 3 + ["1|10|0|1|1", "1|010|0|0|0", "1|20|0|0|0|", "1|20|1|0|0", "1|40|0|0|0", "2|10|0|0|0", "2|x|0|0|0"])
    got = [tuple(r) for r in music.listener_top_tracks(lines, k=3).orderBy("user_id", "rank").collect()]
    assert got == [(1, 1, 30, 3), (1, 2, 10, 2), (1, 3, 20, 2), (2, 1, 10, 1)]


def test_tracks_are_cut_to_the_top_before_the_shuffle(spark, capsys):
    music.listener_top_tracks(lines_df(spark, ["1|30|0|0|0"])).explain()
    plan = capsys.readouterr().out
    assert plan.index("Final") < plan.index("Exchange") < plan.index("Partial", plan.index("WindowGroupLimit"))


def test_track_associations(spark, sf_small):
    # Of 4 listeners, 3 know track 1, 2 know track 2 and 2 know both; track 3 has one listener.
    plays = ["1|1|0|0|0", "1|2|0|0|0", "01|2|1|1|1", "2|1|0|0|0", "2|2|0|0|0", "3|1|0|0|0", "4|3|0|0|0", "4|3|0|x|0"]
    lines = spark.createDataFrame([("a", i, p) for i, p in enumerate(plays)], "source_file string, line_no bigint, line string")
    got = {tuple(r) for r in music.track_associations(lines, min_support=0.5).collect()}
    assert got == {(1, 2, 2, 2 / 3, 4 / 3), (2, 1, 2, 1.0, 4 / 3)}
    assert music.track_associations(lines, min_support=0.51).count() == 0
    assert_same_rows(spark_rows(music.track_associations_from_tables(spark, sf_small)), duck_rows(sf_small, music.TRACK_ASSOCIATIONS_SQL))
