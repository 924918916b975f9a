"""Reports on top of the star: the monthly song chart, and why plays found no catalogue song."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadenza.functions import time as tf
from cadenza.operators.filters import plays
from cadenza.operators.matching import whole_seconds
from cadenza.plans import dimensions as dims
from cadenza.plans import facts
from cadenza.sources import tables

MONTH = ["year", "month"]


def build_monthly_song_chart(songplays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays, listeners and paid plays per month and song, with the song's rank in the month.

    ``songplays`` needs start_time, user_id, level and song_id. Songs with equally many plays share a
    rank, and the next one counts them all. Plays without a song form one row per month without a rank.

    The rank is counted over the different numbers of plays in a month, which are few, so no task has
    to sort all songs of a month.
    """
    played = songplays.groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month"),
                               "song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"))
    charted = played.withColumn("_height", F.when(F.col("song_id").isNotNull(), F.col("plays")))
    heights = charted.where("_height IS NOT NULL").groupBy(*MONTH, "_height").agg(
        F.count(F.lit(1)).alias("_songs"))
    above = Window.partitionBy(*MONTH).orderBy(F.col("_height").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = heights.select(*MONTH, "_height", (F.lit(1) + F.coalesce(
        F.sum("_songs").over(above), F.lit(0))).cast("int").alias("rank_in_month"))
    titles = songs.select("song_id", "title", "artist_id").join(
        artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left")
    return (charted.join(ranks, [*MONTH, "_height"], "left").join(titles, "song_id", "left")
            .select(*MONTH, "song_id", "title", "artist_name", "plays", "listeners", "paid_plays",
                    "rank_in_month"))


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in composed form (NFC), which Spark has no function for."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def plain_spelling(text: Column) -> Column:
    """Text as it compares when case, outer spaces and the form of accents do not count."""
    return F.trim(F.lower(composed(text)))


def build_missed_match_report(events: DataFrame, records: DataFrame) -> DataFrame:
    """What plays without a catalogue song reported, how often, and what differs from the catalogue.

    The reason is the first that holds: a value is missing; a record has this title and artist, so the
    duration differs; a record has both in another spelling; a record has the title, so the artist
    differs; no record has the title. Plays are counted per reported song before anything is joined.
    """
    reported = plays(events).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
    seconds = whole_seconds(F.col("length"))
    known = records.select("title", "artist_name", whole_seconds(F.col("duration")).alias("_seconds"))
    missed = reported.join(known, (F.col("song") == F.col("title"))
                           & (F.col("artist") == F.col("artist_name"))
                           & (seconds == F.col("_seconds")), "left_anti")
    missed = missed.withColumns({"_song": plain_spelling(F.col("song")),
                                 "_artist": plain_spelling(F.col("artist"))})

    exact = records.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"))
    spelled = records.select("title", "artist_name").distinct().select(
        plain_spelling(F.col("title")).alias("_song"), plain_spelling(F.col("artist_name")).alias("_artist"))
    for found, keys, name in ((exact, ["song", "artist"], "_exact"),
                              (spelled, ["_song", "_artist"], "_spelled"),
                              (spelled.select("_song"), ["_song"], "_titled")):
        missed = missed.join(found.distinct().withColumn(name, F.lit(True)), keys, "left")
    absent = F.col("song").isNull() | F.col("artist").isNull() | F.col("length").isNull()
    reason = (F.when(absent, "missing value").when(F.col("_exact"), "duration")
              .when(F.col("_spelled"), "spelling").when(F.col("_titled"), "artist")
              .otherwise("unknown song"))
    return missed.select("song", "artist", "length", "plays", reason.alias("reason"))


# ---------------------------------------------------------------- over a folder of raw tables

def monthly_song_chart(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly chart of the row-wise star's plays."""
    records = tables.song_records(spark, folder)
    matched = facts.build_plays_first_match(tables.play_log(spark, folder), records)
    fact = matched.select(tf.epoch_millis("ts").alias("start_time"), dims.user_id().alias("user_id"),
                          "level", "song_id")
    return build_monthly_song_chart(fact, dims.build_songs_first_seen(records),
                                    dims.build_artists_first_seen(records))


def missed_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reported songs that whole-second matching does not find, with the reason."""
    return build_missed_match_report(tables.play_log(spark, folder), tables.song_records(spark, folder))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

MONTHLY_SONG_CHART_SQL = f"""
WITH fact AS ({facts.SONGPLAYS_ROWWISE_SQL}),
songs AS ({dims.SONGS_FIRST_SEEN_SQL}),
artists AS ({dims.ARTISTS_FIRST_SEEN_SQL}),
played AS (
  SELECT CAST(year(start_time) AS INT) AS year, CAST(month(start_time) AS INT) AS month, song_id,
         count(*) AS plays, count(DISTINCT user_id) AS listeners,
         count(*) FILTER (WHERE level = 'paid') AS paid_plays
  FROM fact GROUP BY ALL)
SELECT p.year, p.month, p.song_id, s.title, a.name AS artist_name, p.plays, p.listeners, p.paid_plays,
       CASE WHEN p.song_id IS NOT NULL THEN CAST(rank() OVER (
         PARTITION BY p.year, p.month, p.song_id IS NULL ORDER BY p.plays DESC) AS INT) END
         AS rank_in_month
FROM played p LEFT JOIN songs s USING (song_id) LEFT JOIN artists a USING (artist_id)
"""

MISSED_MATCH_REPORT_SQL = f"""
WITH missed AS (
  SELECT song, artist, length, count(*) AS plays
  FROM ({facts.PLAYS_SQL}) p
  WHERE NOT EXISTS (SELECT 1 FROM song_records s WHERE {facts.ROUNDED_MATCH_ON})
  GROUP BY ALL),
spelled AS (
  SELECT DISTINCT trim(lower(nfc_normalize(title)), ' ') AS title,
         trim(lower(nfc_normalize(artist_name)), ' ') AS name
  FROM song_records),
m AS (SELECT *, trim(lower(nfc_normalize(song)), ' ') AS title,
             trim(lower(nfc_normalize(artist)), ' ') AS name FROM missed)
SELECT song, artist, length, plays,
  CASE WHEN song IS NULL OR artist IS NULL OR length IS NULL THEN 'missing value'
       WHEN (song, artist) IN (SELECT (title, artist_name) FROM song_records) THEN 'duration'
       WHEN (title, name) IN (SELECT (title, name) FROM spelled) THEN 'spelling'
       WHEN title IN (SELECT title FROM spelled) THEN 'artist'
       ELSE 'unknown song' END AS reason
FROM m
"""
