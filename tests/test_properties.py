"""Properties: Spark results equal plain-Python versions on generated dirty input."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linewise.plans import calls, music, words

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

TEXT_ALPHABET = st.sampled_from(list("aB é,.") + [" ", "\t", "\x0b", "\x0c", "\r", "\n", "\xa0", "\U0001F600"])
PLAY_ALPHABET = st.sampled_from(list("0127|+- x"))


def lines_df(spark, texts):
    rows = [("f", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


@SETTINGS
@given(st.lists(st.text(TEXT_ALPHABET, max_size=30), min_size=1, max_size=20))
def test_tokens_match_python(spark, texts):
    expected = Counter(w for t in texts for w in re.findall(r"[^ \t\n\r\f]+", t))
    lines = lines_df(spark, texts)
    assert as_dict(words.word_count(lines)) == dict(expected)
    lengths = Counter()
    for w, n in expected.items():
        lengths[len(w.encode("utf-16-le")) // 2] += n
    assert as_dict(words.word_length_histogram(lines)) == dict(lengths)


def python_play(line):
    body = line.rstrip("|")
    fields = body.split("|")
    if len(fields) != 5 or not all(re.fullmatch(r"[+-]?[0-9]+", f) for f in fields):
        return None
    values = [int(f) for f in fields]
    if any(abs(v) >= 2 ** 31 for v in values[2:]) or any(abs(v) >= 2 ** 63 for v in values[:2]):
        return None
    return values


@SETTINGS
@given(st.lists(st.text(PLAY_ALPHABET, max_size=16), min_size=1, max_size=30))
def test_play_parsing_matches_python(spark, texts):
    parsed = [python_play(t) for t in texts]
    lines = lines_df(spark, texts)
    got = {r.line_no: [r.user_id, r.track_id, r.shared, r.radio, r.skipped]
           for r in music.play_records(lines).collect()}
    assert got == {i + 1: p for i, p in enumerate(parsed) if p is not None}
    radio = Counter()
    for p in parsed:
        if p is not None:
            radio[p[1]] += p[3]
    assert as_dict(music.radio_listens(lines)) == dict(radio)


@SETTINGS
@given(st.lists(st.integers(min_value=-4000, max_value=9000), min_size=1, max_size=20))
def test_minutes_truncate_toward_zero(spark, offsets):
    texts = []
    for s in offsets:
        start = "2015-06-01 12:00:00"
        end_seconds = 12 * 3600 + s
        day = 1 + end_seconds // 86400
        rem = end_seconds % 86400
        end = "2015-06-%02d %02d:%02d:%02d" % (day, rem // 3600, rem % 3600 // 60, rem % 60)
        texts.append(f"c|x|{start}|{end}|1")
    got = sorted((r.line_no, r.seconds, r.minutes) for r in calls.call_durations(lines_df(spark, texts)).collect())
    assert got == [(i + 1, s, int(s / 60)) for i, s in enumerate(offsets)]


SLICE_ALPHABET = st.sampled_from(list("0123456789.-+eE ") + ["NaN", "9999.0", "\t"])


def python_weather(line):
    if len(line) < 53:
        return None
    values = []
    for start in (39, 47):
        text = line[start:start + 6].strip("".join(chr(c) for c in range(33)))
        if not re.fullmatch(r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)", text):
            return None
        value = float(text)
        values.append(None if abs(value) == 9999.0 else value)
    return tuple(values)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32),
                          st.integers(0, 25), st.integers(0, 61)), min_size=1, max_size=20))
def test_call_times_match_python(spark, stamps):
    import datetime
    texts, expected = [], {}
    for i, (y, mo, d, h, mi) in enumerate(stamps):
        start = "%04d-%02d-%02d %02d:%02d:00" % (y, mo, d, h, mi)
        texts.append(f"c|x|{start}|2015-06-01 00:00:00|1")
        try:
            parsed = datetime.datetime(y, mo, d, h, mi)
        except ValueError:
            parsed = None
        if parsed is not None and mi < 60:
            expected[i + 1] = parsed
    got = {r.line_no: r.start_ts.replace(tzinfo=None) for r in calls.call_records(lines_df(spark, texts)).collect()}
    assert got == expected


LINE_ALPHABET = st.sampled_from(list("0123456789+-. e\tNa,"))


def python_fields(line):
    return line.rstrip(" ").split(" ")


def python_temperature(line):
    fields = python_fields(line)
    if len(fields) < 2 or not re.fullmatch(r"[+-]?[0-9]+", fields[1]):
        return None
    value = int(fields[1])
    return (fields[0], value) if -2 ** 31 <= value < 2 ** 31 else None


def python_salary(line):
    fields = python_fields(line)
    if len(fields) < 2:
        return None
    text = fields[1].strip("".join(chr(c) for c in range(33)))
    if not re.fullmatch(r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)", text):
        return None
    return (fields[0], float(text))


@SETTINGS
@given(st.lists(st.text(LINE_ALPHABET, max_size=14), min_size=1, max_size=25))
def test_year_and_payroll_lines_match_python(spark, texts):
    from linewise.plans import payroll, temperatures
    lines = lines_df(spark, texts)
    expected_t = {i + 1: v for i, t in enumerate(texts) if (v := python_temperature(t)) is not None}
    got_t = {r.line_no: (r.year, r.temperature) for r in temperatures.temperature_readings(lines).collect()}
    assert got_t == expected_t
    expected_s = {i + 1: v for i, t in enumerate(texts) if (v := python_salary(t)) is not None}
    got_s = {r.line_no: (r.id, r.amount) for r in payroll.salary_entries(lines).collect()}
    assert set(got_s) == set(expected_s)
    for k, (ident, amount) in got_s.items():
        assert ident == expected_s[k][0]
        assert amount == expected_s[k][1] or (amount != amount and expected_s[k][1] != expected_s[k][1])
