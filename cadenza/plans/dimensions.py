"""Dimension builders for songs, artists, users and time, one per load profile.

The profiles keep different rows: the row-wise load keeps the first record seen per key, the
lake and staged loads keep distinct tuples (so a key can repeat), the warehouse keeps distinct
tuples with a key and rounds coordinates after the distinct, and so on. Each builder is a pure
function of DataFrames; the functions at the end run them over a folder of raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions import time as tf
from cadenza.operators.dedup import distinct_rows, first_per_key, first_record_per_file
from cadenza.operators.filters import key_present, listener_plays, plays
from cadenza.operators.matching import whole_seconds
from cadenza.operators.merge import insert_ignore, upsert_columns
from cadenza.operators.ordering import ARRIVAL_ORDER, arrival_key, with_arrival
from cadenza.sources import tables

SONG_TUPLE = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_RENAMES = [("artist_id", "artist_id"), ("artist_name", "name"),
                  ("artist_location", "location"), ("artist_latitude", "latitude"),
                  ("artist_longitude", "longitude")]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
USER_FIELDS = ["firstName", "lastName", "gender", "level"]


def user_id(col: str = "userId"):
    """The listener id as int; an empty id is NULL and any other non-number fails the job."""
    return F.nullif(F.col(col), F.lit("")).cast("int")


def _artist_columns():
    return [F.col(src).alias(dst) for src, dst in ARTIST_RENAMES]


def _user_columns():
    return [user_id().alias("user_id"), F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"), "gender", "level"]


# ---------------------------------------------------------------- songs and artists

def build_songs_first_seen(records: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Row-wise songs: each file's first record, then one row per song_id from the first
    such record in file_path order; records without a song_id are dropped. ``firsts`` may
    pass the first records per file when they are already computed."""
    firsts = key_present(first_record_per_file(records) if firsts is None else firsts,
                         "song_id")
    one = first_per_key(firsts, ["song_id"], F.col("file_path"),
                        columns=["song_id", "title", "artist_id", "year", "duration"])
    return one.select("song_id", "title", "artist_id", "year",
                      F.col("duration").cast("decimal(18,5)").alias("duration"))


def build_artists_first_seen(records: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Row-wise artists: one row per artist_id from its first file's first record.
    Empty locations stay empty strings and missing coordinates stay NULL."""
    firsts = key_present(first_record_per_file(records) if firsts is None else firsts,
                         "artist_id")
    one = first_per_key(firsts, ["artist_id"], F.col("file_path"),
                        columns=[src for src, _ in ARTIST_RENAMES])
    return one.select(*_artist_columns())


def build_songs_distinct(records: DataFrame) -> DataFrame:
    """Lake songs: distinct (song_id, title, artist_id, year, duration) tuples as stored."""
    return distinct_rows(records, SONG_TUPLE)


def build_songs_distinct_staged(records: DataFrame) -> DataFrame:
    """Staged songs: duration rounded to whole seconds at staging, then distinct tuples."""
    return distinct_rows(records.select(
        "song_id", "title", "artist_id", "year",
        whole_seconds(F.col("duration"), 18).alias("duration")))


def build_songs_distinct_warehouse(records: DataFrame) -> DataFrame:
    """Warehouse songs: records with a song_id, duration held in whole seconds, distinct."""
    return distinct_rows(key_present(records, "song_id").select(
        "song_id", "title", "artist_id", "year",
        whole_seconds(F.col("duration"), 10).alias("duration")))


def build_artists_distinct(records: DataFrame) -> DataFrame:
    """Lake artists: distinct artist tuples, so two locations give two rows."""
    return distinct_rows(records.select(*_artist_columns()))


def build_artists_distinct_staged(records: DataFrame) -> DataFrame:
    """Staged artists: coordinates rounded to whole numbers at staging, then distinct."""
    return distinct_rows(records.select(
        F.col("artist_id"), F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        whole_seconds(F.col("artist_latitude"), 18).alias("latitude"),
        whole_seconds(F.col("artist_longitude"), 18).alias("longitude")))


def build_artists_distinct_warehouse(records: DataFrame) -> DataFrame:
    """Warehouse artists: distinct tuples with a key as stored, then coordinates rounded to
    whole numbers; rounding may make two kept rows identical."""
    tuples = distinct_rows(key_present(records, "artist_id").select(*_artist_columns()))
    return tuples.select("artist_id", "name", "location",
                         whole_seconds(F.col("latitude"), 10).alias("latitude"),
                         whole_seconds(F.col("longitude"), 10).alias("longitude"))


def merge_songs(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Merge a batch of raw song records into the row-wise songs table: each file's first
    record with a song_id, a stored song winning, otherwise the batch's first record in
    file_path order. Merging the same batch again changes nothing."""
    batch = key_present(first_record_per_file(records), "song_id").select(
        "song_id", "title", "artist_id", "year",
        F.col("duration").cast("decimal(18,5)").alias("duration"), "file_path")
    return insert_ignore(stored, batch, ["song_id"], F.col("file_path"))


# ---------------------------------------------------------------- users

def build_users_distinct(events: DataFrame) -> DataFrame:
    """Lake and staged users: distinct listener tuples over plays, so a listener who changed
    level or surname appears once per combination."""
    return distinct_rows(plays(events).select(*_user_columns()))


def build_users_latest(events: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Warehouse users: each listener's whole row from the play with the greatest ts; among
    plays tied on ts the later arrival wins."""
    p = with_arrival(listener_plays(events), arrivals).select(
        *_user_columns(), arrival_key(USER_FIELDS, prefix=["ts"]).alias("_order"))
    latest = p.groupBy("user_id").agg(
        F.max_by(F.struct("first_name", "last_name", "gender", "level"), "_order").alias("_u"))
    return latest.select("user_id", *[F.col(f"_u.{c}").alias(c) for c in USER_COLUMNS[1:]])


def build_users_upserted(events: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Row-wise users: name and gender from the listener's first play in arrival order,
    level from the last one (even if that level is NULL)."""
    p = with_arrival(listener_plays(events), arrivals).select(
        *_user_columns(), arrival_key(USER_FIELDS).alias("_order"))
    merged = p.groupBy("user_id").agg(
        F.min_by(F.struct("first_name", "last_name", "gender"), "_order").alias("_first"),
        F.max_by("level", "_order").alias("level"))
    return merged.select("user_id", "_first.first_name", "_first.last_name", "_first.gender",
                         "level")


def merge_users(stored: DataFrame, events: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge newer log rows into the row-wise users table: name and gender keep their first
    stored value, level takes the value of the listener's last play in arrival order (even
    NULL). Merging the same rows again changes nothing."""
    merged = upsert_columns(stored, user_plays_in_arrival_order(events, arrivals), ["user_id"],
                            ["first_name", "last_name", "gender"], ["level"],
                            ARRIVAL_ORDER + USER_COLUMNS[1:])
    return merged.select(*USER_COLUMNS)


def user_plays_in_arrival_order(events: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Listener plays with user columns and the arrival order columns, for user merges."""
    p = with_arrival(listener_plays(events), arrivals)
    return p.select(*_user_columns(), *ARRIVAL_ORDER)


# ---------------------------------------------------------------- time

def build_time_unique(events: DataFrame) -> DataFrame:
    """Row-wise time: one calendar row per distinct play time to the millisecond, weekday
    Monday 0 ... Sunday 6."""
    starts = plays(events).select(tf.epoch_millis("ts").alias("start_time")).distinct()
    return starts.select("start_time", *tf.calendar_parts("start_time"),
                         tf.weekday_monday0("start_time").alias("weekday"))


def build_time_from_fact(songplays: DataFrame) -> DataFrame:
    """Staged time: one calendar row per fact row (repeats kept); month and weekday are text,
    weekday Sunday '0' ... Saturday '6'."""
    t = F.col("start_time")
    return songplays.select(
        "start_time", F.hour(t).alias("hour"), F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"), F.month(t).cast("string").alias("month"),
        F.year(t).alias("year"), tf.weekday_sunday0(t).cast("string").alias("weekday"))


def build_time_per_play(events: DataFrame) -> DataFrame:
    """Lake time: one calendar row per play, matched or not, on the 32-bit float time, weekday
    Sunday 1 ... Saturday 7."""
    starts = plays(events).select(tf.epoch_float32_seconds("ts").alias("start_time"))
    return starts.select("start_time", *tf.calendar_parts("start_time"),
                         tf.weekday_sunday1("start_time").alias("weekday"))


def distinct_play_times(events: DataFrame) -> DataFrame:
    """Distinct millisecond start times of plays."""
    return plays(events).select(tf.epoch_millis("ts").alias("start_time")).distinct()


def build_calendar_parts(events: DataFrame) -> DataFrame:
    """hour, day, ISO week, month and calendar year per distinct play time."""
    return distinct_play_times(events).select("start_time",
                                              *tf.calendar_parts("start_time"))


def build_weekday_numbers(events: DataFrame) -> DataFrame:
    """The three weekday numberings side by side per distinct play time."""
    t = F.col("start_time")
    return distinct_play_times(events).select(
        "start_time", tf.weekday_monday0(t).alias("weekday_monday0"),
        tf.weekday_sunday0(t).alias("weekday_sunday0"),
        tf.weekday_sunday1(t).alias("weekday_sunday1"))


# ---------------------------------------------------------------- over a folder of raw tables

def songs_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Row-wise songs: one row per song_id from the first record seen."""
    return build_songs_first_seen(tables.song_records(spark, folder))


def artists_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Row-wise artists: one row per artist_id from the first record seen."""
    return build_artists_first_seen(tables.song_records(spark, folder))


def songs_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Lake songs: distinct song tuples as stored."""
    return build_songs_distinct(tables.song_records(spark, folder))


def songs_distinct_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Staged songs: distinct tuples after rounding durations to whole seconds."""
    return build_songs_distinct_staged(tables.song_records(spark, folder))


def songs_distinct_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse songs: distinct tuples with a song_id, whole-second durations."""
    return build_songs_distinct_warehouse(tables.song_records(spark, folder))


def artists_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Lake artists: distinct artist tuples as stored."""
    return build_artists_distinct(tables.song_records(spark, folder))


def artists_distinct_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Staged artists: coordinates rounded first, then distinct tuples."""
    return build_artists_distinct_staged(tables.song_records(spark, folder))


def artists_distinct_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse artists: distinct tuples with a key, coordinates rounded after."""
    return build_artists_distinct_warehouse(tables.song_records(spark, folder))


def users_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Lake and staged users: distinct listener tuples over plays."""
    return build_users_distinct(tables.play_log(spark, folder))


def users_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse users: each listener's row from their most recent play."""
    return build_users_latest(tables.play_log(spark, folder), tables.log_arrivals(spark, folder))


def users_upserted(spark: SparkSession, folder: str) -> DataFrame:
    """Row-wise users: first name and gender, latest level, in arrival order."""
    return build_users_upserted(tables.play_log(spark, folder),
                                tables.log_arrivals(spark, folder))


def time_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Row-wise time: one row per distinct millisecond play time."""
    return build_time_unique(tables.play_log(spark, folder))


def time_per_play(spark: SparkSession, folder: str) -> DataFrame:
    """Lake time: one row per play on the 32-bit float time."""
    return build_time_per_play(tables.play_log(spark, folder))


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of each distinct millisecond play time."""
    return build_calendar_parts(tables.play_log(spark, folder))


def weekday_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """The three weekday numberings of each distinct millisecond play time."""
    return build_weekday_numbers(tables.play_log(spark, folder))


def song_file_first_record(spark: SparkSession, folder: str) -> DataFrame:
    """Each song file's first record, with all ten fields and its file path."""
    recs = tables.song_records(spark, folder)
    firsts = first_record_per_file(recs)
    return firsts.select("num_songs", "artist_id", "artist_latitude", "artist_longitude",
                         "artist_location", "artist_name", "song_id", "title", "duration",
                         "year", "file_path")


def key_present_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue records that carry a song_id, as stored, without file path and position."""
    recs = key_present(tables.song_records(spark, folder), "song_id")
    return recs.drop("file_path", "record_no")


# ---------------------------------------------------------------- expected results as SQL (DuckDB)
# Independent statements of what the builders above return, over the raw tables registered
# as views under their own names. Tests run them in DuckDB and compare the rows.

FIRST_RECORDS_CTE = """firsts AS (
  SELECT * FROM song_records
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY record_no) = 1)"""

SONGS_FIRST_SEEN_SQL = f"""
WITH {FIRST_RECORDS_CTE}
SELECT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,5)) AS duration
FROM firsts WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path) = 1
"""

ARTISTS_FIRST_SEEN_SQL = f"""
WITH {FIRST_RECORDS_CTE}
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM firsts WHERE artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_path) = 1
"""

SONG_FILE_FIRST_RECORD_SQL = f"""
WITH {FIRST_RECORDS_CTE}
SELECT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
       song_id, title, duration, year, file_path
FROM firsts
"""

KEY_PRESENT_FILTER_SQL = """
SELECT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
       song_id, title, duration, year
FROM song_records WHERE song_id IS NOT NULL
"""

SONGS_DISTINCT_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records
"""

SONGS_DISTINCT_STAGED_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,0)) AS duration
FROM song_records
"""

SONGS_DISTINCT_WAREHOUSE_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, CAST(duration AS DECIMAL(10,0)) AS duration
FROM song_records WHERE song_id IS NOT NULL
"""

ARTISTS_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records
"""

ARTISTS_DISTINCT_STAGED_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(artist_latitude AS DECIMAL(18,0)) AS latitude,
       CAST(artist_longitude AS DECIMAL(18,0)) AS longitude
FROM song_records
"""

ARTISTS_DISTINCT_WAREHOUSE_SQL = """
SELECT artist_id, name, location, CAST(latitude AS DECIMAL(10,0)) AS latitude,
       CAST(longitude AS DECIMAL(10,0)) AS longitude
FROM (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
             artist_latitude AS latitude, artist_longitude AS longitude
      FROM song_records WHERE artist_id IS NOT NULL)
"""

USERS_DISTINCT_SQL = """
SELECT DISTINCT CAST(NULLIF(userId, '') AS INT) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM play_log WHERE page = 'NextSong'
"""

ARRIVAL_COLUMNS = ["first_arrived", "log_file", "ts", "sessionId", "itemInSession",
                   "firstName", "lastName", "gender", "level"]
FIRST_IN_ARRIVAL = ", ".join(f"{c} ASC NULLS FIRST" for c in ARRIVAL_COLUMNS)
LAST_IN_ARRIVAL = ", ".join(f"{c} DESC NULLS LAST" for c in ARRIVAL_COLUMNS)

LISTENER_PLAYS_CTE = """p AS (
  SELECT l.*, a.first_arrived, CAST(l.userId AS INT) AS uid
  FROM play_log l
  LEFT JOIN (SELECT log_file, min(arrived_at) AS first_arrived
             FROM log_arrivals GROUP BY log_file) a USING (log_file)
  WHERE l.page = 'NextSong' AND l.userId <> '')"""

USERS_LATEST_SQL = f"""
WITH {LISTENER_PLAYS_CTE}
SELECT uid AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM p
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts DESC, {LAST_IN_ARRIVAL}) = 1
"""

USERS_UPSERTED_SQL = f"""
WITH {LISTENER_PLAYS_CTE},
firsts AS (SELECT uid, firstName, lastName, gender FROM p
           QUALIFY row_number() OVER (PARTITION BY uid ORDER BY {FIRST_IN_ARRIVAL}) = 1),
lasts AS (SELECT uid, level FROM p
          QUALIFY row_number() OVER (PARTITION BY uid ORDER BY {LAST_IN_ARRIVAL}) = 1)
SELECT uid AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM firsts JOIN lasts USING (uid)
"""

_CALENDAR = """CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST(weekofyear(start_time) AS INT) AS week, CAST(month(start_time) AS INT) AS month,
       CAST(year(start_time) AS INT) AS year"""

TIME_UNIQUE_SQL = f"""
WITH t AS (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time
           FROM play_log WHERE page = 'NextSong')
SELECT start_time, {_CALENDAR}, CAST(isodow(start_time) - 1 AS INT) AS weekday FROM t
"""

CALENDAR_PARTS_SQL = f"""
WITH t AS (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time
           FROM play_log WHERE page = 'NextSong')
SELECT start_time, {_CALENDAR} FROM t
"""

WEEKDAY_NUMBERS_SQL = """
WITH t AS (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time
           FROM play_log WHERE page = 'NextSong')
SELECT start_time, CAST(isodow(start_time) - 1 AS INT) AS weekday_monday0,
       CAST(dayofweek(start_time) AS INT) AS weekday_sunday0,
       CAST(dayofweek(start_time) + 1 AS INT) AS weekday_sunday1
FROM t
"""

FLOAT32_TIME_EXPR = "make_timestamp(CAST(trunc(CAST(ts / 1000 AS FLOAT)) AS BIGINT) * 1000000)"

TIME_PER_PLAY_SQL = f"""
WITH t AS (SELECT {FLOAT32_TIME_EXPR} AS start_time FROM play_log WHERE page = 'NextSong')
SELECT start_time, {_CALENDAR}, CAST(dayofweek(start_time) + 1 AS INT) AS weekday FROM t
"""
