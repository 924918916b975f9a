"""Fact (songplays) builders, one per load profile, plus the play-level transforms they share.

| profile   | match                      | unmatched play | key                  | time     |
| --------- | -------------------------- | -------------- | -------------------- | -------- |
| row-wise  | exact triple, one match    | kept           | dense 1..N, arrival  | 1 ms     |
| warehouse | whole-second triple, inner | dropped        | dense 0..N-1         | 1 s      |
| lake      | title, then artist name    | dropped        | sparse unique        | float32  |
| staged    | whole-second triple, left  | kept           | MD5(session, time)   | 1 s      |
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions import time as tf
from cadenza.functions import keys as kf
from cadenza.operators.dedup import first_record_per_file
from cadenza.operators.filters import plays
from cadenza.operators.matching import (catalogue, count_shared_times, join_time_fanout, match_first,
                                        match_rounded, match_title_then_name, repeat_rows,
                                        song_lookup)
from cadenza.operators.ordering import ARRIVAL_ORDER, with_arrival
from cadenza.operators.sequence import dense_sequence
from cadenza.plans import dimensions as dims
from cadenza.sources import tables

FACT_VALUES = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
               "location", "user_agent"]
# Fact columns not already in the arrival order, which break its ties.
ROWWISE_TIEBREAK = ["userId", "level", "song_id", "artist_id", "location", "userAgent"]


def _fact_values(start_time):
    return [start_time.alias("start_time"), dims.user_id().alias("user_id"), F.col("level"),
            F.col("song_id"), F.col("artist_id"), F.col("sessionId").alias("session_id"),
            F.col("location"), F.col("userAgent").alias("user_agent")]


def first_seen_catalogue(records: DataFrame) -> DataFrame:
    """Row-wise catalogue: first-seen songs joined to first-seen artists. Each file's first
    record is computed once for both."""
    firsts = first_record_per_file(records)
    return catalogue(dims.build_songs_first_seen(records, firsts),
                     dims.build_artists_first_seen(records, firsts))


def build_plays_first_match(events: DataFrame, records: DataFrame) -> DataFrame:
    """Every play with at most one exactly matching catalogue song (smallest song_id)."""
    return match_first(plays(events), first_seen_catalogue(records))


def build_songplays_rowwise(events: DataFrame, records: DataFrame, arrivals: DataFrame,
                            start: int = 1) -> DataFrame:
    """Row-wise fact: one row per play, at most one matched song, millisecond time, and a
    serial key numbering plays from ``start`` in arrival order."""
    return number_matched_plays(build_plays_first_match(events, records), arrivals, start)


def number_matched_plays(matched: DataFrame, arrivals: DataFrame, start: int = 1) -> DataFrame:
    """The row-wise fact of plays that carry the ids of their matched song."""
    matched = with_arrival(matched, arrivals)
    # Only the arrival order and the fact's own columns go into the numbering (and so into its
    # checkpoint); plays equal in all of them are interchangeable in the result.
    slim = matched.select(*ARRIVAL_ORDER, *ROWWISE_TIEBREAK)
    keyed = dense_sequence(slim, ARRIVAL_ORDER + ROWWISE_TIEBREAK, start=start,
                           name="songplay_id")
    return keyed.select("songplay_id", *_fact_values(tf.epoch_millis("ts")))


def build_songplays_staged(events: DataFrame, records: DataFrame) -> DataFrame:
    """Staged fact: every play once per whole-second triple match, or once unmatched, keyed
    by the MD5 of session and second-precision time (so the key repeats on fan-out)."""
    matched = match_rounded(plays(events), records, "left")
    values = matched.select(*_fact_values(tf.epoch_seconds("ts")))
    return values.select(kf.play_hash_key("session_id", "start_time").alias("songplay_id"),
                         *FACT_VALUES)


def build_songplays_from_staging(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The staged fact from staged log rows (lower-case names, whole-second ``length``) and a
    catalogue in keyed form (:func:`cadenza.operators.matching.keyed_catalogue`): every play
    once per whole-second match or once unmatched, keyed by MD5 of session and time. The join
    keys are the catalogue's own columns, so a catalogue stored bucketed by them is not
    shuffled; the same builder serves batch loads and the incremental stream."""
    cond = ((F.col("song") == F.col("match_title")) & (F.col("artist") == F.col("match_artist"))
            & (F.col("length") == F.col("match_seconds")))
    matched = plays(events).join(catalogue, cond, "left")
    values = matched.select(tf.epoch_seconds("ts").alias("start_time"),
                            F.col("userid").alias("user_id"), "level", "song_id", "artist_id",
                            F.col("sessionid").alias("session_id"), "location",
                            F.col("useragent").alias("user_agent"))
    return values.select(kf.play_hash_key("session_id", "start_time").alias("songplay_id"),
                         *FACT_VALUES)


def build_songplays_warehouse(events: DataFrame, records: DataFrame, start: int = 0) -> DataFrame:
    """Warehouse fact: matched plays only (whole-second triple, inner), distinct over the
    eight values, then numbered densely from ``start``."""
    matched = match_rounded(plays(events), records, "inner")
    values = matched.select(*_fact_values(tf.epoch_seconds("ts"))).distinct()
    keyed = dense_sequence(values, [F.col(c).asc_nulls_first() for c in FACT_VALUES],
                           start=start, name="songplay_id")
    return keyed.select("songplay_id", *FACT_VALUES)


def with_float32_time(events: DataFrame) -> DataFrame:
    """Plays with the lake's float-based start_time."""
    return plays(events).withColumn("start_time", tf.epoch_float32_seconds("ts"))


def build_plays_time_join(events: DataFrame) -> DataFrame:
    """Plays joined to the per-play time table on start_time, adding calendar year and month;
    a play sharing its start_time with k plays appears k times."""
    time_rows = dims.build_time_per_play(events).select("start_time", "year", "month")
    return join_time_fanout(with_float32_time(events), time_rows, ["year", "month"])


def build_songplays_lake(events: DataFrame, songs: DataFrame, artists: DataFrame,
                         time_rows: DataFrame | None = None,
                         repeat_shared_times: bool = False) -> DataFrame:
    """Lake fact: plays matched to songs by title and to artists by name, one row per match,
    float-based time with its calendar year and month. Plays without a time are left out.

    ``repeat_shared_times`` joins the time table, which holds one row per play, so that a match
    is repeated once per play sharing its start_time. That output grows with the square of
    plays per 128-second slot."""
    timed = with_float32_time(events)
    if repeat_shared_times:
        if time_rows is None:
            time_rows = dims.build_time_per_play(events)
        # Counted before the plays are matched and repeated after it, so no repeats are shuffled.
        counted = count_shared_times(timed, time_rows.select("start_time", "year", "month"),
                                     ["year", "month"])
        fanned = repeat_rows(match_title_then_name(counted, songs, artists))
    else:
        fanned = match_title_then_name(timed.where(F.col("start_time").isNotNull()), songs, artists
                                       ).withColumns({"year": F.year("start_time"),
                                                      "month": F.month("start_time")})
    return fanned.select(
        kf.unique_key().alias("songplay_id"), "start_time", F.col("userId").alias("user_id"),
        "level", "song_id", "artist_id", F.col("sessionId").cast("bigint").alias("sessionId"),
        "location", F.col("userAgent").alias("user_agent"), "year", "month")


# ---------------------------------------------------------------- over a folder of raw tables

def plays_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows that are song plays, all columns unchanged."""
    return plays(tables.play_log(spark, folder))


def songplays_rowwise(spark: SparkSession, folder: str) -> DataFrame:
    """Row-wise fact: one row per play, serial key in arrival order."""
    return build_songplays_rowwise(tables.play_log(spark, folder),
                                   tables.song_records(spark, folder),
                                   tables.log_arrivals(spark, folder))


def songplays_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Staged fact: every play once per whole-second match, MD5 key."""
    return build_songplays_staged(tables.play_log(spark, folder),
                                  tables.song_records(spark, folder))


def songplays_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse fact: distinct matched plays keyed from 0."""
    return build_songplays_warehouse(tables.play_log(spark, folder),
                                     tables.song_records(spark, folder))


def songplays_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Lake fact joined to the per-play time table: a match repeats for each play sharing its
    start time."""
    events = tables.play_log(spark, folder)
    records = tables.song_records(spark, folder)
    return build_songplays_lake(events, dims.build_songs_distinct(records),
                                dims.build_artists_distinct(records), repeat_shared_times=True)


def songplays_lake_single(spark: SparkSession, folder: str) -> DataFrame:
    """Lake fact with one row per match, for use at any size."""
    records = tables.song_records(spark, folder)
    return build_songplays_lake(tables.play_log(spark, folder), dims.build_songs_distinct(records),
                                dims.build_artists_distinct(records))


def plays_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Every play with at most one exactly matching catalogue song."""
    return build_plays_first_match(tables.play_log(spark, folder),
                                   tables.song_records(spark, folder))


def plays_inner_rounded_match(spark: SparkSession, folder: str) -> DataFrame:
    """Plays paired with raw catalogue records on whole seconds; misses dropped."""
    return match_rounded(plays(tables.play_log(spark, folder)),
                         tables.song_records(spark, folder), "inner")


def plays_left_rounded_match(spark: SparkSession, folder: str) -> DataFrame:
    """Plays paired with raw catalogue records on whole seconds; misses kept once."""
    return match_rounded(plays(tables.play_log(spark, folder)),
                         tables.song_records(spark, folder), "left")


def plays_title_then_name(spark: SparkSession, folder: str) -> DataFrame:
    """Plays joined to songs by title and to artists by name."""
    records = tables.song_records(spark, folder)
    return match_title_then_name(plays(tables.play_log(spark, folder)),
                                 dims.build_songs_distinct(records),
                                 dims.build_artists_distinct(records))


def plays_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Plays with calendar year and month from the per-play time table."""
    return build_plays_time_join(tables.play_log(spark, folder))


def song_triple_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the ids of one reported triple. The triple is taken from the data: the
    smallest (song, artist, length) among plays that the first-seen catalogue matches."""
    events = tables.play_log(spark, folder)
    cat = first_seen_catalogue(tables.song_records(spark, folder))
    matched = match_first(plays(events), cat)
    probe = (matched.where(F.col("song_id").isNotNull())
             .agg(F.min(F.struct("song", "artist", "length")).alias("t")).first())
    if probe is None or probe["t"] is None:
        return cat.where(F.lit(False)).select("song_id", "artist_id")
    title, name, length = probe["t"]
    return song_lookup(cat, title, name, length)


def play_hash_key(spark: SparkSession, folder: str) -> DataFrame:
    """The staged fact's play key per distinct (session, second-precision start time)."""
    p = plays(tables.play_log(spark, folder)).select(
        F.col("sessionId").alias("session_id"), tf.epoch_seconds("ts").alias("start_time"))
    return p.distinct().select("session_id", "start_time",
                               kf.play_hash_key("session_id", "start_time").alias("songplay_id"))


def dense_sequence_key(spark: SparkSession, folder: str) -> DataFrame:
    """Plays numbered 1..N without gaps in arrival order."""
    p = with_arrival(plays(tables.play_log(spark, folder)), tables.log_arrivals(spark, folder))
    keyed = dense_sequence(p.select(*ARRIVAL_ORDER), ARRIVAL_ORDER, start=1,
                           name="songplay_id")
    return keyed.select("songplay_id", "log_file", "sessionId", "itemInSession", "ts")


def unique_row_key(spark: SparkSession, folder: str) -> DataFrame:
    """Plays with a unique, uncoordinated 64-bit key."""
    p = plays(tables.play_log(spark, folder))
    return p.select(kf.unique_key().alias("songplay_id"), "log_file", "sessionId",
                    "itemInSession", "ts")


def epoch_millis_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event time as a millisecond timestamp."""
    ts = tables.play_log(spark, folder).select("ts").distinct()
    return ts.select("ts", tf.epoch_millis("ts").alias("start_time"))


def epoch_seconds_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event time truncated to whole seconds."""
    ts = tables.play_log(spark, folder).select("ts").distinct()
    return ts.select("ts", tf.epoch_seconds("ts").alias("start_time"))


def float32_epoch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event time through the lake's 32-bit float conversion."""
    ts = tables.play_log(spark, folder).select("ts").distinct()
    return ts.select("ts", tf.epoch_float32_seconds("ts").alias("start_time"))


def time_from_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Staged time: one calendar row per staged fact row."""
    return dims.build_time_from_fact(songplays_staged(spark, folder))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)
# Independent statements of what the builders above return, over the raw tables registered
# as views under their own names. Tests run them in DuckDB and compare the rows.

PLAYS_SQL = "SELECT * FROM play_log WHERE page = 'NextSong'"

PLAYS_FILTER_SQL = PLAYS_SQL

ROUNDED_MATCH_ON = """s.title = p.song AND s.artist_name = p.artist
    AND CAST(s.duration AS DECIMAL(18,0)) = CAST(p.length AS DECIMAL(18,0))"""

PLAYS_INNER_ROUNDED_MATCH_SQL = f"""
SELECT p.*, s.song_id, s.artist_id
FROM ({PLAYS_SQL}) p JOIN song_records s ON {ROUNDED_MATCH_ON}
"""

PLAYS_LEFT_ROUNDED_MATCH_SQL = f"""
SELECT p.*, s.song_id, s.artist_id
FROM ({PLAYS_SQL}) p LEFT JOIN song_records s ON {ROUNDED_MATCH_ON}
"""

FIRST_MATCH_CTE = f"""songs AS ({dims.SONGS_FIRST_SEEN_SQL}),
artists AS ({dims.ARTISTS_FIRST_SEEN_SQL}),
triples AS (
  SELECT s.title, a.name, CAST(s.duration AS DOUBLE) AS duration,
         min(s.song_id) AS song_id, arg_min(s.artist_id, s.song_id) AS artist_id
  FROM songs s JOIN artists a USING (artist_id)
  GROUP BY s.title, a.name, CAST(s.duration AS DOUBLE)),
matched AS (
  SELECT p.*, t.song_id, t.artist_id
  FROM ({PLAYS_SQL}) p
  LEFT JOIN triples t ON t.title = p.song AND t.name = p.artist AND t.duration = p.length)"""

PLAYS_FIRST_MATCH_SQL = f"WITH {FIRST_MATCH_CTE}\nSELECT * FROM matched"

PLAYS_TITLE_THEN_NAME_SQL = f"""
WITH songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records),
artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location,
                   artist_latitude, artist_longitude FROM song_records)
SELECT p.*, s.song_id, a.artist_id
FROM ({PLAYS_SQL}) p JOIN songs s ON s.title = p.song JOIN artists a ON a.name = p.artist
"""

PLAYS_TIME_JOIN_SQL = f"""
WITH p AS (SELECT *, {dims.FLOAT32_TIME_EXPR} AS start_time FROM play_log WHERE page = 'NextSong'),
t AS (SELECT start_time, CAST(year(start_time) AS INT) AS year,
             CAST(month(start_time) AS INT) AS month FROM p)
SELECT p.*, t.year, t.month FROM p JOIN t USING (start_time)
"""

SECONDS_TIME_EXPR = "make_timestamp((ts // 1000) * 1000000)"

SONGPLAYS_STAGED_SQL = f"""
WITH m AS (
  SELECT p.*, s.song_id, s.artist_id
  FROM ({PLAYS_SQL}) p LEFT JOIN song_records s ON {ROUNDED_MATCH_ON}),
v AS (
  SELECT {SECONDS_TIME_EXPR} AS start_time, CAST(NULLIF(userId, '') AS INT) AS user_id, level,
         song_id, artist_id, sessionId AS session_id, location, userAgent AS user_agent
  FROM m)
SELECT md5(CAST(session_id AS VARCHAR) || strftime(start_time, '%Y-%m-%d %H:%M:%S'))
         AS songplay_id, *
FROM v
"""

SONGPLAYS_WAREHOUSE_SQL = f"""
WITH v AS (
  SELECT DISTINCT {SECONDS_TIME_EXPR} AS start_time, CAST(NULLIF(userId, '') AS INT) AS user_id,
         level, s.song_id, s.artist_id, sessionId AS session_id, location,
         userAgent AS user_agent
  FROM ({PLAYS_SQL}) p JOIN song_records s ON {ROUNDED_MATCH_ON})
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST,
         level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST,
         session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST) - 1 AS BIGINT)
         AS songplay_id, *
FROM v
"""

ARRIVAL_SORT = ", ".join(f"{c} NULLS FIRST" for c in [
    "first_arrived", "log_file", "ts", "sessionId", "itemInSession", "artist", "auth",
    "firstName", "gender", "lastName", "length", "level", "location", "method", "page",
    "registration", "song", "status", "userAgent", "userId"])

ARRIVAL_CTE = """arrived AS (SELECT log_file, min(arrived_at) AS first_arrived
                   FROM log_arrivals GROUP BY log_file)"""

SONGPLAYS_ROWWISE_SQL = f"""
WITH {FIRST_MATCH_CTE},
{ARRIVAL_CTE}
SELECT CAST(row_number() OVER (ORDER BY {ARRIVAL_SORT}) AS BIGINT) AS songplay_id,
       make_timestamp(m.ts * 1000) AS start_time, CAST(NULLIF(m.userId, '') AS INT) AS user_id,
       m.level, m.song_id, m.artist_id, m.sessionId AS session_id, m.location,
       m.userAgent AS user_agent
FROM matched m LEFT JOIN arrived a USING (log_file)
"""

DENSE_SEQUENCE_KEY_SQL = f"""
WITH {ARRIVAL_CTE}
SELECT CAST(row_number() OVER (ORDER BY {ARRIVAL_SORT}) AS BIGINT) AS songplay_id,
       p.log_file, p.sessionId, p.itemInSession, p.ts
FROM ({PLAYS_SQL}) p LEFT JOIN arrived a USING (log_file)
"""

PLAY_HASH_KEY_SQL = f"""
SELECT DISTINCT sessionId AS session_id, {SECONDS_TIME_EXPR} AS start_time,
       md5(CAST(sessionId AS VARCHAR)
           || strftime({SECONDS_TIME_EXPR}, '%Y-%m-%d %H:%M:%S')) AS songplay_id
FROM play_log WHERE page = 'NextSong'
"""

EPOCH_MILLIS_TIME_SQL = "SELECT DISTINCT ts, make_timestamp(ts * 1000) AS start_time FROM play_log"

EPOCH_SECONDS_TIME_SQL = f"SELECT DISTINCT ts, {SECONDS_TIME_EXPR} AS start_time FROM play_log"

FLOAT32_EPOCH_TIME_SQL = f"SELECT DISTINCT ts, {dims.FLOAT32_TIME_EXPR} AS start_time FROM play_log"

TIME_FROM_FACT_SQL = f"""
WITH f AS ({SONGPLAYS_STAGED_SQL})
SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST(weekofyear(start_time) AS INT) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INT) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM f
"""

# Without songplay_id, whose values are open.
SONGPLAYS_LAKE_SINGLE_VALUES_SQL = f"""
WITH songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records),
artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location,
                   artist_latitude, artist_longitude FROM song_records),
m AS (
  SELECT p.*, {dims.FLOAT32_TIME_EXPR} AS start_time, s.song_id, a.artist_id
  FROM ({PLAYS_SQL}) p JOIN songs s ON s.title = p.song JOIN artists a ON a.name = p.artist
  WHERE p.ts IS NOT NULL)
SELECT start_time, userId AS user_id, level, song_id, artist_id,
       CAST(sessionId AS BIGINT) AS sessionId, location, userAgent AS user_agent,
       CAST(year(start_time) AS INT) AS year, CAST(month(start_time) AS INT) AS month
FROM m
"""

SONGPLAYS_LAKE_VALUES_SQL = f"""
WITH p AS (SELECT *, {dims.FLOAT32_TIME_EXPR} AS start_time FROM play_log
           WHERE page = 'NextSong'),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records),
artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location,
                   artist_latitude, artist_longitude FROM song_records),
t AS (SELECT start_time, CAST(year(start_time) AS INT) AS year,
             CAST(month(start_time) AS INT) AS month FROM p)
SELECT p.start_time, p.userId AS user_id, p.level, s.song_id, a.artist_id,
       CAST(p.sessionId AS BIGINT) AS sessionId, p.location, p.userAgent AS user_agent,
       t.year, t.month
FROM p JOIN songs s ON s.title = p.song JOIN artists a ON a.name = p.artist
JOIN t USING (start_time)
"""
