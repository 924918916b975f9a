"""Matching plays to the catalogue: exact, whole-second, title-then-name, time fan-out."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from cadenza.operators.matching import (join_time_fanout, match_first, match_rounded,
                                        match_title_then_name, song_lookup)

PLAYS = "pid int, song string, artist string, length double"
RECORDS = "title string, artist_name string, duration double, song_id string, artist_id string"


def plays_df(spark):
    return spark.createDataFrame([
        (1, "Song A", "Band", 200.4),     # rounds to 200 like 200.1, but not exactly equal
        (2, "Song B", "Band", 200.5),     # rounds to 201, 200.4 rounds to 200: no match
        (3, "Song C", "Band", 180.0),     # two song ids share this triple
        (4, None, "Band", 180.0),         # NULL title never matches
        (5, "song a", "Band", 200.1),     # case counts
    ], PLAYS)


def records_df(spark):
    return spark.createDataFrame([
        ("Song A", "Band", 200.1, "S1", "A1"),
        ("Song B", "Band", 200.4, "S2", "A1"),
        ("Song C", "Band", 180.0, "S4", "A1"),
        ("Song C", "Band", 180.0, "S3", "A2"),
    ], RECORDS)


def test_rounded_inner_and_left(spark):
    inner = match_rounded(plays_df(spark), records_df(spark), "inner")
    assert sorted((r["pid"], r["song_id"]) for r in inner.collect()) == [
        (1, "S1"), (3, "S3"), (3, "S4")]
    left = match_rounded(plays_df(spark), records_df(spark), "left")
    assert sorted((r["pid"], r["song_id"] or "") for r in left.collect()) == [
        (1, "S1"), (2, ""), (3, "S3"), (3, "S4"), (4, ""), (5, "")]


def test_first_match_keeps_row_count_and_takes_smallest_id(spark):
    cat = records_df(spark).withColumnRenamed("artist_name", "name")
    out = match_first(plays_df(spark), cat).collect()
    assert len(out) == 5
    got = {r["pid"]: (r["song_id"], r["artist_id"]) for r in out}
    assert got[1] == (None, None)          # 200.4 is not exactly 200.1
    assert got[3] == ("S3", "A2")          # smallest song_id, with its own artist
    assert got[5] == (None, None)


def test_title_then_name_ignores_duration_and_ownership(spark):
    plays = spark.createDataFrame([(1, "Hit", "Other Band", 1.0)], PLAYS)
    songs = spark.createDataFrame([("S1", "Hit"), ("S2", "Hit")], "song_id string, title string")
    artists = spark.createDataFrame([("A9", "Other Band")], "artist_id string, name string")
    out = match_title_then_name(plays, songs, artists).collect()
    assert sorted((r["song_id"], r["artist_id"]) for r in out) == [("S1", "A9"), ("S2", "A9")]


def test_title_then_name_shuffles_no_matches(spark):
    # Made-up plays for the test: 3 plays, 2 songs of one title and 3 artist rows of one name, one without id.
    plays = spark.createDataFrame([(i, "Hit", "Band", 1.0) for i in (1, 2, 2)], PLAYS)
    songs = spark.createDataFrame([("S1", "Hit"), ("S2", "Hit")], "song_id string, title string")
    artists = spark.createDataFrame([("A1", "Band"), ("A1", "Band"), (None, "Band")],
                                    "artist_id string, name string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = match_title_then_name(plays, songs, artists)
        rows = Counter(map(tuple, out.select("pid", "song_id", "artist_id").collect()))
        plan = out._jdf.queryExecution().sparkPlan().toString()
        last = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == {(p, s, a): (1 + (p == 2)) * (1 + (a == "A1"))
                    for p in (1, 2) for s in ("S1", "S2") for a in ("A1", None)}
    # The join that multiplies rows comes last, and nothing above it is shuffled.
    assert "_title" in next(line for line in plan.splitlines() if "Join" in line)
    assert "Exchange" not in last[:last.index("Join")]


def test_time_fanout_repeats_by_shared_start_time(spark):
    t1, t2 = dt.datetime(2025, 12, 31, 23, 58), dt.datetime(2026, 1, 1, 0, 2)
    plays = spark.createDataFrame([(1, t1), (2, t1), (3, t2)], "pid int, start_time timestamp")
    time_rows = spark.createDataFrame([(t1, 2025, 12), (t1, 2025, 12), (t2, 2026, 1)],
                                      "start_time timestamp, year int, month int")
    out = join_time_fanout(plays, time_rows, ["year", "month"]).collect()
    assert sorted((r["pid"], r["year"], r["month"]) for r in out) == [
        (1, 2025, 12), (1, 2025, 12), (2, 2025, 12), (2, 2025, 12), (3, 2026, 1)]


def test_lake_fact_without_repetition(spark):
    from cadenza.plans.facts import build_songplays_lake
    # Made-up plays for the test: two plays in one 128-second slot.
    events = spark.createDataFrame(
        [("f", "Band", "NextSong", ts, "Hit", 5, "7", "ua", "free", "X")
         for ts in (1764556278000, 1764556279000)],
        "log_file string, artist string, page string, ts bigint, song string, sessionId int, "
        "userId string, userAgent string, level string, location string")
    songs = spark.createDataFrame([("S1", "Hit")], "song_id string, title string")
    artists = spark.createDataFrame([("A1", "Band")], "artist_id string, name string")
    assert build_songplays_lake(events, songs, artists, repeat_shared_times=True).count() == 4
    assert build_songplays_lake(events, songs, artists).count() == 2


def test_song_lookup_compares_the_triple_exactly(spark):
    cat = spark.createDataFrame(
        [("S1", "A1", "Hit", "Band", 200.5), ("S2", "A1", "Hit", "Band", 200.5),
         ("S3", "A1", "hit", "Band", 200.5), ("S4", "A2", "Hit", "Band ", 200.5),
         ("S5", "A1", "Hit", "Band", 200.4), ("S6", "A1", None, "Band", 200.5)],
        "song_id string, artist_id string, title string, name string, duration double")
    found = song_lookup(cat, "Hit", "Band", 200.5)
    assert sorted(map(tuple, found.collect())) == [("S1", "A1"), ("S2", "A1")]
