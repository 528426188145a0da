"""Music listening metrics over a play log.

A play line is ``user_id|track_id|shared|radio|skipped``. Every job here reads
the valid plays (:func:`linewise.operators.records.plays`) and aggregates them
per track or per user in one shuffle; skewed tracks (one track may carry a
large share of all plays) are absorbed by Spark's map-side partial aggregate.

Each job has a DataFrame form (taking the raw line table) and a ``*_from_tables``
form that reads ``play_lines`` from a folder of Parquet tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.aggregates import (
    approx_distinct,
    count_by,
    count_distinct_by,
    record_counters,
    sum_by,
    top_k,
    top_k_per_key,
)
from linewise.operators.records import parse_play_lines, plays, quarantine
from linewise.operators.relational import filter_flags
from linewise.sources.tables import PLAY_LINES, read_line_table

TOP_TRACKS = 100
LISTENER_TRACKS = 5
ASSOCIATION_SUPPORT = 0.02


def play_records(lines: DataFrame) -> DataFrame:
    """Typed plays: ``source_file, line_no, user_id, track_id, shared, radio, skipped``."""
    return plays(lines)


def play_quarantine(lines: DataFrame) -> DataFrame:
    """Invalid play lines: ``source_file, line_no, text``."""
    return quarantine(parse_play_lines(lines))


def play_line_counters(lines: DataFrame) -> DataFrame:
    """One row of job-wide counters: total, invalid, shared, radio, skipped and radio-skipped lines."""
    parsed = parse_play_lines(lines)
    valid = F.col("is_valid")
    return record_counters(
        parsed,
        n_invalid=~valid,
        n_shared=valid & (F.col("shared") == 1),
        n_radio=valid & (F.col("radio") == 1),
        n_skipped=valid & (F.col("skipped") == 1),
        n_radio_skipped=valid & (F.col("radio") == 1) & (F.col("skipped") == 1),
    )


def unique_listeners(lines: DataFrame) -> DataFrame:
    """Exact number of distinct users per track, whatever the flags."""
    return count_distinct_by(plays(lines), "track_id", "user_id", "n_listeners")


def approx_unique_listeners(lines: DataFrame) -> DataFrame:
    """Estimated distinct users per track from a bounded-size sketch per track."""
    return plays(lines).groupBy("track_id").agg(approx_distinct("user_id").cast("bigint").alias("est_listeners"))


def track_shares(lines: DataFrame) -> DataFrame:
    """Shared plays per track; tracks never shared are absent."""
    return count_by(filter_flags(plays(lines), shared=1), "track_id", "n_shares")


def radio_listens(lines: DataFrame) -> DataFrame:
    """Sum of the radio field per track (a 2 adds 2); tracks without radio plays show 0."""
    return sum_by(plays(lines), "track_id", "radio", "n_radio")


def total_listens(lines: DataFrame) -> DataFrame:
    """All valid plays per track, skipped ones included."""
    return count_by(plays(lines), "track_id", "n_listens")


def total_listens_radio_only(lines: DataFrame) -> DataFrame:
    """Plays with radio exactly 1 per track; the count the original total job produced."""
    return count_by(filter_flags(plays(lines), radio=1), "track_id", "n_listens")


def radio_skips(lines: DataFrame) -> DataFrame:
    """Plays both on radio and skipped, per track; other tracks absent."""
    return count_by(filter_flags(plays(lines), radio=1, skipped=1), "track_id", "n_skips")


def track_play_summary(lines: DataFrame) -> DataFrame:
    """Every per-track measure in one pass and one row per track."""
    radio_play = F.col("radio") == 1
    return plays(lines).groupBy("track_id").agg(
        F.count_distinct("user_id").alias("n_listeners"),
        F.count(F.lit(1)).alias("n_listens"),
        F.count_if(F.col("shared") == 1).alias("n_shares"),
        F.sum("radio").cast("bigint").alias("n_radio"),
        F.count_if(radio_play).alias("n_radio_plays"),
        F.count_if(radio_play & (F.col("skipped") == 1)).alias("n_skips"),
    )


def user_listening_profile(lines: DataFrame) -> DataFrame:
    """Per-user plays, distinct tracks, shares, radio plays and skips."""
    return plays(lines).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.count_distinct("track_id").alias("n_tracks"),
        F.count_if(F.col("shared") == 1).alias("n_shares"),
        F.count_if(F.col("radio") == 1).alias("n_radio_plays"),
        F.count_if(F.col("skipped") == 1).alias("n_skips"),
    )


def track_skip_rate(lines: DataFrame) -> DataFrame:
    """Share of each track's radio plays that were skipped; tracks without radio plays absent."""
    counts = plays(lines).where(F.col("radio") == 1).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n_radio_plays"),
        F.count_if(F.col("skipped") == 1).alias("n_skips"),
    )
    return counts.withColumn("skip_rate", F.col("n_skips") / F.col("n_radio_plays"))


def top_tracks_by_listeners(lines: DataFrame, k: int = TOP_TRACKS) -> DataFrame:
    """The ``k`` tracks with most distinct listeners; ties go to the smaller track id."""
    listeners = unique_listeners(lines)
    return top_k(listeners, k, [F.col("n_listeners").desc(), F.col("track_id").asc()])


def listener_top_tracks(lines: DataFrame, k: int = LISTENER_TRACKS) -> DataFrame:
    """Every listener's ``k`` most played tracks; ties go to the smaller track id."""
    played = count_by(plays(lines), ["user_id", "track_id"], "n_plays")
    return top_k_per_key(played, "user_id", k, [F.col("n_plays").desc(), F.col("track_id").asc()]).select(
        "user_id", "rank", "track_id", "n_plays")


# --- readers over a folder of tables ----------------------------------------

def track_associations(lines: DataFrame, min_support: float = ASSOCIATION_SUPPORT) -> DataFrame:
    """Ordered pairs of tracks that at least the share ``min_support`` of all listeners know both of.

    ``confidence`` is the share of the first track's listeners who know the
    other one too, ``lift`` how many times that of all listeners it is.

    Both tracks of such a pair are known that widely themselves, so rarer
    tracks go first. Listeners who know the same of the tracks left are counted
    together, and their pairs are counted before the shuffle.
    """
    known = plays(lines).select("user_id", "track_id").distinct()
    n_listeners = known.agg(F.count_distinct("user_id").alias("n_all"))
    least = F.lit(Decimal(str(min_support))) * F.col("n_all")
    # One row with the number of all listeners joins every row of a table of tracks.
    tracks = (known.groupBy("track_id").agg(F.count(F.lit(1)).alias("n_track"))
              .join(F.broadcast(n_listeners)).where(F.col("n_track") >= least))
    baskets = (known.join(tracks.select("track_id"), "track_id")
               .groupBy("user_id").agg(F.sort_array(F.collect_list("track_id")).alias("tracks"))
               .groupBy("tracks").agg(F.count(F.lit(1)).alias("n")))
    pairs = (baskets.select("n", "tracks", F.posexplode("tracks").alias("at", "a"))
             .select("n", "a", F.explode(F.slice("tracks", F.col("at") + 2, F.size("tracks"))).alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("n_listeners")))
    both_ways = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("track_id"), F.col("b").alias("other_track_id"), "n_listeners"),
        F.struct(F.col("b").alias("track_id"), F.col("a").alias("other_track_id"), "n_listeners")))).select("col.*")
    others = tracks.select(F.col("track_id").alias("other_track_id"), F.col("n_track").alias("n_other"))
    confidence = F.col("n_listeners") / F.col("n_track")
    return (both_ways.join(tracks, "track_id").where(F.col("n_listeners") >= least).join(others, "other_track_id")
            .select("track_id", "other_track_id", "n_listeners", confidence.alias("confidence"),
                    (F.col("n_listeners") * F.col("n_all") / (F.col("n_track") * F.col("n_other"))).alias("lift")))


def _play_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, PLAY_LINES)


def play_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return play_records(_play_lines(spark, tables_dir))


def play_line_counters_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return play_line_counters(_play_lines(spark, tables_dir))


def unique_listeners_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_listeners(_play_lines(spark, tables_dir))


def approx_unique_listeners_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_unique_listeners(_play_lines(spark, tables_dir))


def track_shares_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return track_shares(_play_lines(spark, tables_dir))


def radio_listens_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return radio_listens(_play_lines(spark, tables_dir))


def total_listens_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_listens(_play_lines(spark, tables_dir))


def total_listens_radio_only_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_listens_radio_only(_play_lines(spark, tables_dir))


def radio_skips_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return radio_skips(_play_lines(spark, tables_dir))


def track_play_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return track_play_summary(_play_lines(spark, tables_dir))


def user_listening_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_listening_profile(_play_lines(spark, tables_dir))


def track_skip_rate_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return track_skip_rate(_play_lines(spark, tables_dir))


def top_tracks_by_listeners_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_tracks_by_listeners(_play_lines(spark, tables_dir))


def listener_top_tracks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listener_top_tracks(_play_lines(spark, tables_dir))


def play_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return play_quarantine(_play_lines(spark, tables_dir))


def track_associations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return track_associations(_play_lines(spark, tables_dir))


# --- reference SQL (DuckDB) over a view named play_lines ---------------------

VALID_PLAYS_SQL = r"""
SELECT source_file, line_no,
       TRY_CAST(split_part(body, '|', 1) AS BIGINT) AS user_id,
       TRY_CAST(split_part(body, '|', 2) AS BIGINT) AS track_id,
       TRY_CAST(split_part(body, '|', 3) AS INTEGER) AS shared,
       TRY_CAST(split_part(body, '|', 4) AS INTEGER) AS radio,
       TRY_CAST(split_part(body, '|', 5) AS INTEGER) AS skipped
FROM (SELECT *, regexp_replace(coalesce(line, ''), '\|+$', '') AS body FROM play_lines)
WHERE regexp_full_match(body, '[+-]?[0-9]+(\|[+-]?[0-9]+){4}')
"""

PLAYS_CTE = f"WITH parsed AS ({VALID_PLAYS_SQL}), plays AS (SELECT * FROM parsed WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND shared IS NOT NULL AND radio IS NOT NULL AND skipped IS NOT NULL)"

PLAY_RECORDS_SQL = f"{PLAYS_CTE} SELECT * FROM plays"

PLAY_LINE_COUNTERS_SQL = f"""{PLAYS_CTE}
SELECT (SELECT count(*) FROM play_lines) AS n_total,
       (SELECT count(*) FROM play_lines) - count(*) AS n_invalid,
       count(*) FILTER (WHERE shared = 1) AS n_shared,
       count(*) FILTER (WHERE radio = 1) AS n_radio,
       count(*) FILTER (WHERE skipped = 1) AS n_skipped,
       count(*) FILTER (WHERE radio = 1 AND skipped = 1) AS n_radio_skipped
FROM plays"""

UNIQUE_LISTENERS_SQL = f"{PLAYS_CTE} SELECT track_id, count(DISTINCT user_id) AS n_listeners FROM plays GROUP BY track_id"

LISTENER_TOP_TRACKS_SQL = f"""{PLAYS_CTE}
SELECT user_id, CAST(rank AS INTEGER) AS rank, track_id, n_plays
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_plays DESC, track_id) AS rank
      FROM (SELECT user_id, track_id, count(*) AS n_plays FROM plays GROUP BY user_id, track_id))
WHERE rank <= {LISTENER_TRACKS}"""

TRACK_SHARES_SQL = f"{PLAYS_CTE} SELECT track_id, count(*) AS n_shares FROM plays WHERE shared = 1 GROUP BY track_id"

RADIO_LISTENS_SQL = f"{PLAYS_CTE} SELECT track_id, CAST(sum(radio) AS BIGINT) AS n_radio FROM plays GROUP BY track_id"

TOTAL_LISTENS_SQL = f"{PLAYS_CTE} SELECT track_id, count(*) AS n_listens FROM plays GROUP BY track_id"

TOTAL_LISTENS_RADIO_ONLY_SQL = f"{PLAYS_CTE} SELECT track_id, count(*) AS n_listens FROM plays WHERE radio = 1 GROUP BY track_id"

RADIO_SKIPS_SQL = f"{PLAYS_CTE} SELECT track_id, count(*) AS n_skips FROM plays WHERE radio = 1 AND skipped = 1 GROUP BY track_id"

TRACK_PLAY_SUMMARY_SQL = f"""{PLAYS_CTE}
SELECT track_id, count(DISTINCT user_id) AS n_listeners, count(*) AS n_listens,
       count(*) FILTER (WHERE shared = 1) AS n_shares, CAST(sum(radio) AS BIGINT) AS n_radio,
       count(*) FILTER (WHERE radio = 1) AS n_radio_plays,
       count(*) FILTER (WHERE radio = 1 AND skipped = 1) AS n_skips
FROM plays GROUP BY track_id"""

USER_LISTENING_PROFILE_SQL = f"""{PLAYS_CTE}
SELECT user_id, count(*) AS n_plays, count(DISTINCT track_id) AS n_tracks,
       count(*) FILTER (WHERE shared = 1) AS n_shares,
       count(*) FILTER (WHERE radio = 1) AS n_radio_plays,
       count(*) FILTER (WHERE skipped = 1) AS n_skips
FROM plays GROUP BY user_id"""

TRACK_SKIP_RATE_SQL = f"""{PLAYS_CTE}
SELECT track_id, count(*) AS n_radio_plays, count(*) FILTER (WHERE skipped = 1) AS n_skips,
       (count(*) FILTER (WHERE skipped = 1)) / count(*) AS skip_rate
FROM plays WHERE radio = 1 GROUP BY track_id"""

TOP_TRACKS_BY_LISTENERS_SQL = f"""{PLAYS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n_listeners DESC, track_id) AS INTEGER) AS rank, track_id, n_listeners
FROM (SELECT track_id, count(DISTINCT user_id) AS n_listeners FROM plays GROUP BY track_id)
ORDER BY rank LIMIT {TOP_TRACKS}"""

PLAY_QUARANTINE_SQL = f"""{PLAYS_CTE}
SELECT l.source_file, l.line_no, l.line AS text FROM play_lines l ANTI JOIN plays p USING (source_file, line_no)"""

TRACK_ASSOCIATIONS_SQL = f"""{PLAYS_CTE},
known AS (SELECT DISTINCT user_id, track_id FROM plays),
n AS (SELECT count(DISTINCT user_id) AS n_all FROM known),
tracks AS (SELECT track_id, count(*) AS n_track FROM known GROUP BY track_id),
wide AS (SELECT user_id, track_id FROM known JOIN tracks USING (track_id), n WHERE n_track >= {ASSOCIATION_SUPPORT} * n_all),
pairs AS (SELECT a.track_id, b.track_id AS other_track_id, count(*) AS n_listeners
          FROM wide a JOIN wide b ON a.user_id = b.user_id AND a.track_id <> b.track_id GROUP BY 1, 2)
SELECT p.track_id, other_track_id, n_listeners, n_listeners / t.n_track AS confidence,
       (n_listeners / t.n_track) / (o.n_track / n_all) AS lift
FROM pairs p JOIN tracks t ON t.track_id = p.track_id JOIN tracks o ON o.track_id = other_track_id, n
WHERE n_listeners >= {ASSOCIATION_SUPPORT} * n_all"""
