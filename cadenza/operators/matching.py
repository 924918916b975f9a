"""Matching plays to the song catalogue.

A play reports (song, artist, length); the catalogue holds (title, artist name, duration).
The profiles match on that triple exactly, on a whole-second rounding of it, or on title and
name separately. All matches are equi-joins; Spark chooses broadcast or sort-merge by measured
size, and adaptive execution splits a join key that holds a large share of the plays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_seconds(c: Column, precision: int = 18) -> Column:
    """A duration rounded half away from zero to whole seconds, as decimal(precision, 0)."""
    return c.cast(f"decimal({precision},0)")


def catalogue(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs joined to their artists: song_id, artist_id, title, name, duration."""
    return (songs.select("song_id", "title", "artist_id", "duration")
            .join(artists.select("artist_id", "name"), "artist_id")
            .select("song_id", "artist_id", "title", "name", "duration"))


def song_lookup(cat: DataFrame, title: str, name: str, duration: float) -> DataFrame:
    """Song and artist ids of catalogue songs matching one (title, name, duration) triple,
    compared exactly: case, spaces and code points count; durations compare as numbers."""
    return (cat.where((F.col("title") == F.lit(title)) & (F.col("name") == F.lit(name))
                      & (F.col("duration").cast("double") == F.lit(float(duration))))
            .select("song_id", "artist_id"))


def match_first(plays: DataFrame, cat: DataFrame) -> DataFrame:
    """Attach at most one catalogue song per play on the exact triple; the smallest song_id
    wins among several, and a play without a match keeps NULL ids. Row count is unchanged."""
    one_per_triple = (cat.groupBy("title", "name", F.col("duration").cast("double")
                                  .alias("_duration"))
                      .agg(F.min(F.struct("song_id", "artist_id")).alias("_m"))
                      .select(F.col("title").alias("_title"), F.col("name").alias("_name"),
                              "_duration", F.col("_m.song_id").alias("song_id"),
                              F.col("_m.artist_id").alias("artist_id")))
    cond = ((F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_name"))
            & (F.col("length") == F.col("_duration")))
    return plays.join(one_per_triple, cond, "left").select(*plays.columns, "song_id",
                                                           "artist_id")


def match_rounded(plays: DataFrame, records: DataFrame, how: str = "inner",
                  precision: int = 18) -> DataFrame:
    """Pair plays with raw catalogue records on title, artist name and whole-second duration.

    ``how='inner'`` drops misses and fans out on several matches; ``how='left'`` also keeps a
    play without a match once, with NULL ids. Text compares exactly.
    """
    recs = records.select(F.col("title").alias("_title"),
                          F.col("artist_name").alias("_name"),
                          whole_seconds(F.col("duration"), precision).alias("_duration"),
                          "song_id", "artist_id")
    cond = ((F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_name"))
            & (whole_seconds(F.col("length"), precision) == F.col("_duration")))
    return plays.join(recs, cond, how).select(*plays.columns, "song_id", "artist_id")


MATCH_KEY = ["match_title", "match_artist", "match_seconds"]


def keyed_catalogue(records: DataFrame, precision: int = 18) -> DataFrame:
    """The raw catalogue's whole-second match key (title, artist name, whole seconds) as plain
    columns, with the ids a match returns; stored bucketed by the key, it lets a join skip
    shuffling the catalogue."""
    return records.select(F.col("title").alias("match_title"),
                          F.col("artist_name").alias("match_artist"),
                          whole_seconds(F.col("duration"), precision).alias("match_seconds"),
                          "song_id", "artist_id")


def match_rounded_keyed(plays: DataFrame, keyed: DataFrame, how: str = "left",
                        precision: int = 18) -> DataFrame:
    """As :func:`match_rounded`, against a catalogue already in :func:`keyed_catalogue` form.
    The join keys are exactly the stored key columns, so a catalogue table bucketed by them
    is read bucket by bucket and only the plays are shuffled."""
    cond = ((F.col("song") == F.col("match_title")) & (F.col("artist") == F.col("match_artist"))
            & (whole_seconds(F.col("length"), precision) == F.col("match_seconds")))
    return plays.join(keyed, cond, how).select(*plays.columns, "song_id", "artist_id")


def match_title_then_name(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Two independent inner joins: songs on title alone, artists on name alone. Duration is
    ignored and the song need not be that artist's; several matches multiply.

    Matches can outnumber the plays by far, so they are made last and never shuffled: a play first
    gets the list of its artists, then meets its songs, and there becomes one row per match.
    """
    by_name = artists.groupBy(F.col("name").alias("_name")).agg(
        F.collect_list(F.struct("artist_id")).alias("_artists"))
    s = songs.select(F.col("title").alias("_title"), "song_id")
    named = dealt_out(plays.join(by_name, F.col("artist") == F.col("_name")), "song")
    return (named.join(s, F.col("song") == F.col("_title"))
            .select(*plays.columns, "song_id", F.inline("_artists")))


def dealt_out(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` over all shuffle partitions, for a next step that makes many rows of each: adaptive
    execution would gather them in few tasks, as it goes by their size before that step."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def count_shared_times(plays: DataFrame, time: DataFrame, columns: list[str]) -> DataFrame:
    """Left join plays to a time table on start_time, with the number of equal time rows as
    ``_copies`` in place of as many rows."""
    counted = time.groupBy("start_time", *columns).agg(F.count(F.lit(1)).alias("_copies"))
    return plays.join(counted, "start_time", "left").select(
        *plays.columns, *[c for c in columns if c not in plays.columns],
        F.coalesce("_copies", F.lit(1).cast("bigint")).alias("_copies"))


def repeat_rows(counted: DataFrame) -> DataFrame:
    """Each row as many times as its ``_copies`` says, without that column."""
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))
    return counted.withColumn("_copy", copies).drop("_copy", "_copies")


def join_time_fanout(plays: DataFrame, time: DataFrame, columns: list[str]) -> DataFrame:
    """Left join plays to a time table on start_time, keeping the fan-out of repeated times.

    A play whose start_time occurs on k time rows comes back k times. Rather than pairing rows,
    the time table is counted per (start_time, columns) and each play is repeated by that count,
    which gives the same rows without building all pairs of a crowded start time.
    """
    return repeat_rows(dealt_out(count_shared_times(plays, time, columns)))
