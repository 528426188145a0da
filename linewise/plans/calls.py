"""Call detail record totals.

A call line is ``caller|callee|start|end|std_flag`` with times written
``yyyy-MM-dd HH:mm:ss`` in UTC; ``std_flag`` ``1`` marks a long-distance (STD)
call. :func:`linewise.operators.records.parse_call_lines` parses and checks
every line once; the jobs below are single aggregates over its valid rows.
Per-call minutes are truncated toward zero *before* summing, and thresholds
apply to final sums only, so totals do not depend on how files are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.operators.aggregates import QUANTILE_K, record_counters, sketch_all, top_k
from linewise.operators.relational import having_at_least
from linewise.operators.records import (
    STD_FLAG,
    calls,
    long_distance_calls,
    parse_call_lines,
    quarantine,
    valid_rows,
)
from linewise.sources.tables import CALL_LINES, read_line_table

LONG_DISTANCE_MINUTES = 60
TOP_CALLERS = 50
DURATION_PERCENTAGES = (0.5, 0.9, 0.99)
DAY_SECONDS = 86_400
HOUR_SECONDS = 3_600

# Delivered call files sit under a folder named for their arrival day,
# e.g. ``cdr/20150301/switch-000.log``.
ARRIVAL_DATE_PATTERN = r"(^|/)([0-9]{8})/"


def call_records(lines: DataFrame) -> DataFrame:
    """Typed calls: ``source_file, line_no, caller, callee, start_ts, end_ts, std_flag``."""
    return valid_rows(parse_call_lines(lines), ("caller", "callee", "start_ts", "end_ts", "std_flag"))


def call_quarantine(lines: DataFrame) -> DataFrame:
    """Unparsable call lines: ``source_file, line_no, text``."""
    return quarantine(parse_call_lines(lines))


def call_durations(lines: DataFrame) -> DataFrame:
    """Every valid call with its duration in seconds and whole minutes."""
    return calls(lines).select("source_file", "line_no", "caller", "std_flag", "seconds", "minutes")


def call_line_counters(lines: DataFrame) -> DataFrame:
    """One row: total, too-short, bad-time, STD and invalid STD lines."""
    parsed = parse_call_lines(lines)
    has_fields = F.col("has_fields")
    bad_time = has_fields & ~F.col("is_valid")
    std = has_fields & (F.col("std_flag") == STD_FLAG)
    return record_counters(
        parsed,
        n_short=~has_fields,
        n_bad_time=bad_time,
        n_std=std,
        n_std_invalid=std & bad_time,
    )


def std_minutes_by_caller(lines: DataFrame) -> DataFrame:
    """Per caller with an STD call: ``n_std_calls`` and summed ``std_minutes``."""
    return long_distance_calls(lines).groupBy("caller").agg(
        F.count(F.lit(1)).alias("n_std_calls"),
        F.sum("minutes").cast("bigint").alias("std_minutes"),
    )


def long_distance_callers(lines: DataFrame, min_minutes: int = LONG_DISTANCE_MINUTES) -> DataFrame:
    """Callers whose STD minutes, summed over all their calls, reach ``min_minutes``."""
    totals = long_distance_calls(lines).groupBy("caller").agg(F.sum("minutes").cast("bigint").alias("total_minutes"))
    return having_at_least(totals, "total_minutes", min_minutes)


def caller_call_summary(lines: DataFrame) -> DataFrame:
    """Per caller: calls, STD calls, minutes, STD minutes and distinct callees."""
    std = F.col("std_flag") == STD_FLAG
    return calls(lines).groupBy("caller").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(std).alias("n_std_calls"),
        F.sum("minutes").cast("bigint").alias("total_minutes"),
        F.coalesce(F.sum(F.when(std, F.col("minutes"))), F.lit(0)).cast("bigint").alias("std_minutes"),
        F.count_distinct("callee").alias("n_callees"),
    )


def caller_callee_minutes(lines: DataFrame) -> DataFrame:
    """Calls and whole minutes per (caller, callee), direction kept."""
    return calls(lines).groupBy("caller", "callee").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum("minutes").cast("bigint").alias("total_minutes"),
    )


def daily_std_minutes(lines: DataFrame) -> DataFrame:
    """STD calls, minutes and distinct callers per UTC day of call start."""
    std = long_distance_calls(lines).withColumn("call_date", F.to_date(F.substring("start_text", 1, 10)))
    return std.groupBy("call_date").agg(
        F.count(F.lit(1)).alias("n_std_calls"),
        F.sum("minutes").cast("bigint").alias("std_minutes"),
        F.count_distinct("caller").alias("n_callers"),
    )


def call_hourly_load(lines: DataFrame) -> DataFrame:
    """Calls, STD calls, whole minutes and distinct callers per UTC hour of day (0-23) of call start.

    The hour comes from the start text, which is written in UTC, so the result
    does not depend on the session time zone. The distinct count makes the
    shuffle carry one row per task, hour and caller.
    """
    std = F.col("std_flag") == STD_FLAG
    hour = F.substring("start_text", 12, 2).cast("int").alias("hour")
    return calls(lines).groupBy(hour).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(std).alias("n_std_calls"),
        F.sum("minutes").cast("bigint").alias("total_minutes"),
        F.count_distinct("caller").alias("n_callers"),
    )


def top_callers_by_std_minutes(lines: DataFrame, k: int = TOP_CALLERS) -> DataFrame:
    """The ``k`` callers with most STD minutes; ties go to the bytewise smaller caller."""
    totals = std_minutes_by_caller(lines).select("caller", F.col("std_minutes").alias("total_minutes"))
    return top_k(totals, k, [F.col("total_minutes").desc(), F.col("caller").asc()])


def late_arriving_calls(lines: DataFrame) -> DataFrame:
    """Valid calls delivered in a file dated after the day the call started."""
    arrival = F.try_to_date(F.regexp_extract("source_file", ARRIVAL_DATE_PATTERN, 2), "yyyyMMdd")
    start_date = F.to_date(F.substring("start_text", 1, 10))
    late = calls(lines).select(
        "source_file", "line_no", "caller", "start_ts",
        F.datediff(arrival, start_date).alias("days_late"),
    )
    return late.where(F.col("days_late") >= 1)


def approx_call_duration_quantiles(lines: DataFrame,
                                   percentages: tuple[float, ...] = DURATION_PERCENTAGES) -> DataFrame:
    """Approximate percentiles of call duration in seconds, one row per percentage.

    Bounded quantile sketches are merged in two steps; the durations
    themselves are never shuffled or collected. Without calls every value is
    null.
    """
    sketch = sketch_all(calls(lines), [F.kll_sketch_agg_bigint("seconds", QUANTILE_K).alias("durations")],
                        [F.kll_merge_agg_bigint("durations", QUANTILE_K).alias("durations"), F.count("*").alias("n")])
    rows = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint(
        "durations", F.lit(float(p)))).alias("seconds")) for p in percentages])
    return sketch.select(F.inline(rows))


def ongoing_calls(lines: DataFrame) -> DataFrame:
    """Different calls that take time: ``caller, callee, start, end``, times in seconds since 1970.

    A call delivered again (same caller, callee, start and end) counts once. It
    is in progress from ``start`` until just before ``end``; calls that don't
    end after they start are left out.
    """
    return calls(lines).where(F.col("seconds") > 0).select(
        "caller", "callee", F.unix_seconds("start_ts").alias("start"), F.unix_seconds("end_ts").alias("end")).distinct()


def peak_concurrent_calls(lines: DataFrame) -> DataFrame:
    """Per calendar day (UTC) with a call in progress: the most at one moment, and the first such moment.

    Starts and ends are summed per second first, so however many calls there
    are, a day has at most 86,400 changes to sweep over. Each day is swept on
    its own. The calls in progress at its midnight follow from the net changes
    of earlier days, summed within each year and then over the years.
    """
    changes = (ongoing_calls(lines)
               .select(F.inline(F.array(*[F.struct(F.col(c).alias("at"), F.lit(change).alias("change"))
                                          for c, change in (("start", 1), ("end", -1))])))
               .groupBy("at").agg(F.sum("change").alias("change"))
               .select(F.floor(F.col("at") / DAY_SECONDS).alias("day"), F.pmod("at", F.lit(DAY_SECONDS)).alias("second"),
                       "change"))
    # The highest level of a day relative to its midnight; of equal ones, the
    # first. Unless calls start or end at midnight, that moment is one too.
    level = F.sum("change").over(Window.partitionBy("day").orderBy("second"))
    days = (changes.withColumn("level", level).groupBy("day").agg(
        F.sum("change").alias("net"),
        F.greatest(F.max(F.struct("level", (-F.col("second")).alias("before"))),
                   F.when(F.min("second") > 0, F.struct(F.lit(0).cast("bigint").alias("level"),
                                                        F.lit(0).cast("bigint").alias("before")))).alias("top"))
        .withColumn("year", F.year(F.date_from_unix_date(F.col("day").cast("int")))))

    by_year, in_year = Window.orderBy("year"), Window.partitionBy("year").orderBy("day")
    # At most one row per calendar year.
    years = days.groupBy("year").agg(F.sum("net").alias("net"), F.min("day").alias("first_day")).select(
        "year", (F.sum("net").over(by_year) - F.col("net")).alias("carried"), F.lead("first_day").over(by_year).alias("next_year_day"))
    days = (days.withColumn("evening", F.sum("net").over(in_year)).withColumn("next_day", F.lead("day").over(in_year))
            .join(years, "year")
            .withColumn("evening", F.col("evening") + F.col("carried"))
            .withColumn("next_day", F.coalesce("next_day", "next_year_day")))

    def row(day, level, second):
        return F.struct(day.alias("day"), level.alias("peak_calls"), second.alias("second"))

    # Calls may last over days on which none starts or ends.
    own = row(F.col("day"), F.col("evening") - F.col("net") + F.col("top.level"), -F.col("top.before"))
    quiet = F.when((F.col("evening") > 0) & (F.col("next_day") > F.col("day") + 1),
                   F.transform(F.sequence(F.col("day") + 1, F.col("next_day") - 1),
                               lambda day: row(day, F.col("evening"), F.lit(0).cast("bigint"))))
    every = F.concat(F.array(own), F.coalesce(quiet, F.filter(F.array(own), lambda _: F.lit(False))))
    return days.select(F.inline(every)).where(F.col("peak_calls") > 0).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("call_date"), "peak_calls",
        F.timestamp_seconds(F.col("day") * DAY_SECONDS + F.col("second")).alias("peak_at"))


def overlapping_caller_calls(lines: DataFrame) -> DataFrame:
    """Callers with two or more calls in progress at once, and how many of their calls share a moment.

    In order of start, a call overlaps an earlier one if it starts before the
    latest end so far, and a later one if the next call starts before it ends.
    Both are looked up within the caller's calls of one hour; what earlier and
    later hours add is one row an hour. So no task sorts all calls of a busy
    caller, and calls are never compared in pairs.
    """
    ongoing = ongoing_calls(lines).withColumn("hour", F.floor(F.col("start") / HOUR_SECONDS))
    by_hour = Window.partitionBy("caller").orderBy("hour")
    hours = ongoing.groupBy("caller", "hour").agg(F.max("end").alias("last_end"), F.min("start").alias("first_start")).select(
        "caller", "hour",
        F.max("last_end").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("end_of_earlier"),
        F.lead("first_start").over(by_hour).alias("start_of_later"))
    in_hour = Window.partitionBy("caller", "hour").orderBy("start", "end")
    nearest = (ongoing.withColumn("end_before", F.max("end").over(in_hour.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("next_start", F.lead("start").over(in_hour))
               .join(hours, ["caller", "hour"]))
    starts_within = F.coalesce(F.col("start") < F.greatest("end_before", "end_of_earlier"), F.lit(False))
    next_within = F.coalesce(F.coalesce("next_start", "start_of_later") < F.col("end"), F.lit(False))
    per_caller = nearest.groupBy("caller").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(starts_within | next_within).alias("n_overlapping"),
        F.timestamp_seconds(F.min(F.when(starts_within, F.col("start")))).alias("first_overlap_at"),
    )
    return having_at_least(per_caller, "n_overlapping", 2)


def caller_retention(lines: DataFrame) -> DataFrame:
    """Of the callers first active in a month, how many call again 0, 1, 2, ... months later.

    A caller is active in every month (UTC) in which a valid call of theirs
    starts. The shuffle carries one row per task, caller and month.
    """
    month = F.substring("start_text", 1, 4).cast("int") * 12 + F.substring("start_text", 6, 2).cast("int") - 1
    active = calls(lines).select("caller", month.alias("month")).distinct()
    # A caller has at most one row per calendar month here.
    first = F.min("month").over(Window.partitionBy("caller"))
    cohorts = (active.withColumn("first", first).groupBy("first", (F.col("month") - F.col("first")).alias("months_later"))
               .agg(F.count(F.lit(1)).alias("n_active")))
    n_callers = F.max(F.when(F.col("months_later") == 0, F.col("n_active"))).over(Window.partitionBy("first"))
    return cohorts.withColumn("n_callers", n_callers).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("first_month"),
        "months_later", "n_callers", "n_active", (F.col("n_active") / F.col("n_callers")).alias("retention"))


# --- readers over a folder of tables ----------------------------------------

def _call_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, CALL_LINES)


def call_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_records(_call_lines(spark, tables_dir))


def call_durations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_durations(_call_lines(spark, tables_dir))


def call_line_counters_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_line_counters(_call_lines(spark, tables_dir))


def long_distance_callers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return long_distance_callers(_call_lines(spark, tables_dir))


def caller_call_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return caller_call_summary(_call_lines(spark, tables_dir))


def caller_callee_minutes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return caller_callee_minutes(_call_lines(spark, tables_dir))


def daily_std_minutes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_std_minutes(_call_lines(spark, tables_dir))


def call_hourly_load_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_hourly_load(_call_lines(spark, tables_dir))


def top_callers_by_std_minutes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_callers_by_std_minutes(_call_lines(spark, tables_dir))


def late_arriving_calls_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arriving_calls(_call_lines(spark, tables_dir))


def approx_call_duration_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_call_duration_quantiles(_call_lines(spark, tables_dir))


def peak_concurrent_calls_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_concurrent_calls(_call_lines(spark, tables_dir))


def overlapping_caller_calls_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlapping_caller_calls(_call_lines(spark, tables_dir))


def caller_retention_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return caller_retention(_call_lines(spark, tables_dir))


def call_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_quarantine(_call_lines(spark, tables_dir))


# --- reference SQL (DuckDB) over a view named call_lines ---------------------

_TS = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

CALLS_CTE = rf"""WITH split AS (
  SELECT source_file, line_no, string_split(regexp_replace(coalesce(line, ''), '\|+$', ''), '|') AS f
  FROM call_lines),
parsed AS (
  SELECT source_file, line_no, len(f) AS nf, f[1] AS caller, f[2] AS callee, f[3] AS s, f[5] AS std_flag,
         CASE WHEN regexp_full_match(f[3], '{_TS}') THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS start_ts,
         CASE WHEN regexp_full_match(f[4], '{_TS}') THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS end_ts
  FROM split),
calls AS (
  SELECT *, date_diff('second', start_ts, end_ts) AS seconds,
         CAST(trunc(date_diff('second', start_ts, end_ts) / 60) AS BIGINT) AS minutes
  FROM parsed WHERE nf >= 5 AND start_ts IS NOT NULL AND end_ts IS NOT NULL)"""

CALL_RECORDS_SQL = f"{CALLS_CTE} SELECT source_file, line_no, caller, callee, start_ts, end_ts, std_flag FROM calls"

CALL_DURATIONS_SQL = f"{CALLS_CTE} SELECT source_file, line_no, caller, std_flag, seconds, minutes FROM calls"

CALL_LINE_COUNTERS_SQL = f"""{CALLS_CTE}
SELECT count(*) AS n_total,
       count(*) FILTER (WHERE nf < 5) AS n_short,
       count(*) FILTER (WHERE nf >= 5 AND (start_ts IS NULL OR end_ts IS NULL)) AS n_bad_time,
       count(*) FILTER (WHERE nf >= 5 AND std_flag = '1') AS n_std,
       count(*) FILTER (WHERE nf >= 5 AND std_flag = '1' AND (start_ts IS NULL OR end_ts IS NULL)) AS n_std_invalid
FROM parsed"""

LONG_DISTANCE_CALLERS_SQL = f"""{CALLS_CTE}
SELECT caller, CAST(sum(minutes) AS BIGINT) AS total_minutes FROM calls WHERE std_flag = '1'
GROUP BY caller HAVING sum(minutes) >= {LONG_DISTANCE_MINUTES}"""

CALLER_CALL_SUMMARY_SQL = f"""{CALLS_CTE}
SELECT caller, count(*) AS n_calls, count(*) FILTER (WHERE std_flag = '1') AS n_std_calls,
       CAST(sum(minutes) AS BIGINT) AS total_minutes,
       CAST(coalesce(sum(minutes) FILTER (WHERE std_flag = '1'), 0) AS BIGINT) AS std_minutes,
       count(DISTINCT callee) AS n_callees
FROM calls GROUP BY caller"""

CALLER_CALLEE_MINUTES_SQL = f"""{CALLS_CTE}
SELECT caller, callee, count(*) AS n_calls, CAST(sum(minutes) AS BIGINT) AS total_minutes
FROM calls GROUP BY caller, callee"""

DAILY_STD_MINUTES_SQL = f"""{CALLS_CTE}
SELECT CAST(start_ts AS DATE) AS call_date, count(*) AS n_std_calls, CAST(sum(minutes) AS BIGINT) AS std_minutes,
       count(DISTINCT caller) AS n_callers
FROM calls WHERE std_flag = '1' GROUP BY 1"""

TOP_CALLERS_BY_STD_MINUTES_SQL = f"""{CALLS_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_minutes DESC, caller) AS INTEGER) AS rank, caller, total_minutes
FROM (SELECT caller, CAST(sum(minutes) AS BIGINT) AS total_minutes FROM calls WHERE std_flag = '1' GROUP BY caller)
ORDER BY rank LIMIT {TOP_CALLERS}"""

LATE_ARRIVING_CALLS_SQL = f"""{CALLS_CTE}
SELECT source_file, line_no, caller, start_ts, CAST(days_late AS INTEGER) AS days_late
FROM (SELECT *, date_diff('day', CAST(start_ts AS DATE),
                          CAST(try_strptime(regexp_extract(source_file, '{ARRIVAL_DATE_PATTERN}', 2), '%Y%m%d') AS DATE)) AS days_late
      FROM calls)
WHERE days_late >= 1"""

CALL_QUARANTINE_SQL = f"""{CALLS_CTE}
SELECT l.source_file, l.line_no, l.line AS text FROM call_lines l ANTI JOIN calls c USING (source_file, line_no)"""

CALL_HOURLY_LOAD_SQL = f"""{CALLS_CTE}
SELECT CAST(hour(start_ts) AS INTEGER) AS hour, count(*) AS n_calls,
       count(*) FILTER (WHERE std_flag = '1') AS n_std_calls,
       CAST(sum(minutes) AS BIGINT) AS total_minutes, count(DISTINCT caller) AS n_callers
FROM calls GROUP BY 1"""

_ONGOING = f"""{CALLS_CTE},
ongoing AS (SELECT DISTINCT caller, callee, start_ts AS s, end_ts AS e FROM calls WHERE end_ts > start_ts)"""

PEAK_CONCURRENT_CALLS_SQL = f"""{_ONGOING},
days AS (SELECT CAST(unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS DATE) AS day, s, e
         FROM ongoing),
pieces AS (SELECT day, greatest(s, CAST(day AS TIMESTAMP)) AS s, e FROM days),
changes AS (SELECT day, moment, sum(change) AS change
            FROM (SELECT day, s AS moment, 1 AS change FROM pieces
                  UNION ALL SELECT day, e, -1 FROM pieces WHERE CAST(e AS DATE) = day)
            GROUP BY day, moment),
levels AS (SELECT day, moment, sum(change) OVER (PARTITION BY day ORDER BY moment) AS n FROM changes)
SELECT day AS call_date, CAST(max(n) AS BIGINT) AS peak_calls, arg_max(moment, (n, -epoch(moment))) AS peak_at
FROM levels GROUP BY day"""

OVERLAPPING_CALLER_CALLS_SQL = f"""{_ONGOING},
nearest AS (SELECT caller, s, e, max(e) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
                   lead(s) OVER w AS later
            FROM ongoing WINDOW w AS (PARTITION BY caller ORDER BY s, e))
SELECT caller, count(*) AS n_calls, count(*) FILTER (WHERE s < earlier OR later < e) AS n_overlapping,
       min(s) FILTER (WHERE s < earlier) AS first_overlap_at
FROM nearest GROUP BY caller HAVING count(*) FILTER (WHERE s < earlier OR later < e) >= 2"""

CALLER_RETENTION_SQL = f"""{CALLS_CTE},
active AS (SELECT DISTINCT caller, date_trunc('month', start_ts) AS m FROM calls),
firsts AS (SELECT caller, min(m) AS f FROM active GROUP BY caller),
sizes AS (SELECT f, count(*) AS n_callers FROM firsts GROUP BY f)
SELECT CAST(f AS DATE) AS first_month, CAST(date_diff('month', f, m) AS INTEGER) AS months_later, n_callers,
       count(*) AS n_active, count(*) / n_callers AS retention
FROM active JOIN firsts USING (caller) JOIN sizes USING (f) GROUP BY f, m, n_callers"""
