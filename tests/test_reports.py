"""The song chart and the report on missed matches, against SQL and on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadenza.plans import facts, reports
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_reports_equal_their_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(reports.monthly_song_chart(spark, folder), folder, reports.MONTHLY_SONG_CHART_SQL)
    assert_same(reports.missed_match_report(spark, folder), folder, reports.MISSED_MATCH_REPORT_SQL)


def test_equal_songs_share_a_rank(spark):
    december, january = dt.datetime(2025, 12, 31, 23, 59), dt.datetime(2026, 1, 1)
    plays = [("S1", 1, "paid"), ("S1", 1, "free"), ("S2", 1, "paid"), ("S2", None, None),
             ("S3", 2, "free"), (None, 3, "paid"), (None, 3, "paid"), (None, 4, "free")]
    fact = spark.createDataFrame([(december, *p) for p in plays] + [(january, "S3", 2, "free")],
                                 "start_time timestamp, song_id string, user_id int, level string")
    songs = spark.createDataFrame([("S1", "One", "A1"), ("S2", "One", "A1"), ("S3", "Three", None)],
                                  "song_id string, title string, artist_id string")
    artists = spark.createDataFrame([("A1", "Band")], "artist_id string, name string")
    found = reports.build_monthly_song_chart(fact, songs, artists).collect()
    assert {tuple(r) for r in found} == {
        (2025, 12, "S1", "One", "Band", 2, 1, 1, 1), (2025, 12, "S2", "One", "Band", 2, 1, 1, 1),
        (2025, 12, "S3", "Three", None, 1, 1, 0, 3), (2025, 12, None, None, None, 3, 2, 2, None),
        (2026, 1, "S3", "Three", None, 1, 1, 0, 1)}
    assert sum(r.plays for r in found) == fact.count()


def test_each_reason_for_a_missed_match(spark):
    records = spark.createDataFrame(
        [("Café", "Band", 100.0, "S1", "A1"), ("Song", "Band", 50.0, "S2", "A1")],
        "title string, artist_name string, duration double, song_id string, artist_id string")
    reported = [("Song", "Band", None, "missing value"), ("Song", "Band", 51.0, "duration"),
                (" Café", "BAND ", 100.0, "spelling"), ("song", "Crew", 50.0, "artist"),
                ("Cafe", "Band", 100.0, "unknown song"), ("Song", "Band", 50.4, None)]
    events = spark.createDataFrame(
        [(s, a, n, "NextSong") for s, a, n, _ in reported for _ in range(2)] + [("x", "y", 1.0, "Home")],
        "song string, artist string, length double, page string")
    found = reports.build_missed_match_report(events, records).collect()
    assert {tuple(r) for r in found} == {(s, a, n, 2, why) for s, a, n, why in reported if why}


def test_reported_plays_add_up_to_the_unmatched(spark, odd):
    total = reports.missed_match_report(spark, odd).agg(F.sum("plays")).first()[0]
    matched = facts.plays_left_rounded_match(spark, odd)
    inner = facts.plays_inner_rounded_match(spark, odd)
    assert total == matched.count() - inner.count()
