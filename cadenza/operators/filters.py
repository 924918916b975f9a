"""Row filters applied before dimensions and facts are built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"


def plays(events: DataFrame, page_col: str = "page") -> DataFrame:
    """Keep log rows that are song plays: page equal to 'NextSong', case and spaces counting."""
    return events.where(F.col(page_col) == F.lit(PLAY_PAGE))


def key_present(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is NULL; an empty string counts as present."""
    return df.where(F.col(key).isNotNull())


def has_artist(events: DataFrame, artist_col: str = "artist") -> DataFrame:
    """Keep event records that name an artist (neither NULL nor empty), whatever their page."""
    return events.where(F.col(artist_col).isNotNull() & (F.col(artist_col) != F.lit("")))


def listener_plays(events: DataFrame) -> DataFrame:
    """Plays by an identified listener: a play whose userId is neither NULL nor empty."""
    return plays(events).where(F.col("userId").isNotNull() & (F.col("userId") != F.lit("")))
