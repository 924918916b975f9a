"""Staging conversions, write-and-read-back queries and audits against SQL statements."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadenza.plans import facts as f
from cadenza.plans import serving as s
from cadenza.plans import storage as w


def test_triple_lookup_finds_the_song_of_the_smallest_matched_play(spark, sf001):
    matched = f.plays_first_match(spark, sf001).where("song_id IS NOT NULL")
    first = matched.orderBy("song", "artist", "length").first()
    found = {tuple(r) for r in f.song_triple_lookup(spark, sf001).collect()}
    assert (first["song_id"], first["artist_id"]) in found


def bag(df):
    return Counter(tuple("" if v is None else v for v in row) for row in df.collect())


def test_extract_survives_its_csv_file(spark, sf001):
    extract = s.event_extract(spark, sf001)
    back = w.event_extract_csv_write(spark, sf001)
    typed = back.select(*[F.nullif(F.col(c), F.lit("")).cast(extract.schema[c].dataType).alias(c)
                          for c in extract.columns])
    assert bag(typed) == bag(extract)


def test_records_with_an_artist_are_those_of_the_extract(spark, sf001):
    kept = s.artist_present_filter(spark, sf001)
    assert kept.where("artist IS NULL OR artist = ''").isEmpty()
    pick = ["artist", "song", "firstName"]
    assert bag(kept.select(*pick)) == bag(
        s.event_extract(spark, sf001).select("artist", "song", "first_name"))


def test_stored_slices_hold_one_row_for_each_key(spark, sf001):
    extract = s.event_extract(spark, sf001)
    key = ["user_id", "session_id", "item_in_session"]
    stored = s.keyed_lookup_write(spark, sf001)
    assert bag(stored.select(*key)) == bag(extract.select(*key).distinct())
