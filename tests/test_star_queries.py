"""Dimension and fact builders against independent SQL statements of the same results."""

from __future__ import annotations

import pytest

from cadenza.plans import dimensions as d
from cadenza.plans import facts as f
from tests.oracle import assert_same

CASES = [
    (d.songs_first_seen, d.SONGS_FIRST_SEEN_SQL),
    (d.artists_first_seen, d.ARTISTS_FIRST_SEEN_SQL),
    (d.song_file_first_record, d.SONG_FILE_FIRST_RECORD_SQL),
    (d.key_present_filter, d.KEY_PRESENT_FILTER_SQL),
    (d.songs_distinct, d.SONGS_DISTINCT_SQL),
    (d.songs_distinct_staged, d.SONGS_DISTINCT_STAGED_SQL),
    (d.songs_distinct_warehouse, d.SONGS_DISTINCT_WAREHOUSE_SQL),
    (d.artists_distinct, d.ARTISTS_DISTINCT_SQL),
    (d.artists_distinct_staged, d.ARTISTS_DISTINCT_STAGED_SQL),
    (d.artists_distinct_warehouse, d.ARTISTS_DISTINCT_WAREHOUSE_SQL),
    (d.users_distinct, d.USERS_DISTINCT_SQL),
    (d.users_latest, d.USERS_LATEST_SQL),
    (d.users_upserted, d.USERS_UPSERTED_SQL),
    (d.time_unique, d.TIME_UNIQUE_SQL),
    (d.calendar_parts, d.CALENDAR_PARTS_SQL),
    (d.weekday_numbers, d.WEEKDAY_NUMBERS_SQL),
    (d.time_per_play, d.TIME_PER_PLAY_SQL),
    (f.plays_filter, f.PLAYS_FILTER_SQL),
    (f.plays_inner_rounded_match, f.PLAYS_INNER_ROUNDED_MATCH_SQL),
    (f.plays_left_rounded_match, f.PLAYS_LEFT_ROUNDED_MATCH_SQL),
    (f.plays_first_match, f.PLAYS_FIRST_MATCH_SQL),
    (f.plays_title_then_name, f.PLAYS_TITLE_THEN_NAME_SQL),
    (f.plays_time_join, f.PLAYS_TIME_JOIN_SQL),
    (f.songplays_staged, f.SONGPLAYS_STAGED_SQL),
    (f.songplays_warehouse, f.SONGPLAYS_WAREHOUSE_SQL),
    (f.songplays_rowwise, f.SONGPLAYS_ROWWISE_SQL),
    (f.dense_sequence_key, f.DENSE_SEQUENCE_KEY_SQL),
    (f.play_hash_key, f.PLAY_HASH_KEY_SQL),
    (f.epoch_millis_time, f.EPOCH_MILLIS_TIME_SQL),
    (f.epoch_seconds_time, f.EPOCH_SECONDS_TIME_SQL),
    (f.float32_epoch_time, f.FLOAT32_EPOCH_TIME_SQL),
    (f.time_from_fact, f.TIME_FROM_FACT_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql_statement(spark, request, scale, build, sql):
    folder = request.getfixturevalue(scale)
    assert_same(build(spark, folder), folder, sql)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_lake_fact_values_and_unique_keys(spark, request, scale):
    from pyspark.sql import functions as F
    folder = request.getfixturevalue(scale)
    fact = f.songplays_lake(spark, folder)
    assert_same(fact.drop("songplay_id"), folder, f.SONGPLAYS_LAKE_VALUES_SQL)
    counts = fact.agg(F.count("*"), F.countDistinct("songplay_id")).first()
    assert counts[0] == counts[1]
    single = f.songplays_lake_single(spark, folder)
    assert_same(single.drop("songplay_id"), folder, f.SONGPLAYS_LAKE_SINGLE_VALUES_SQL)
    keys = f.unique_row_key(spark, folder)
    counts = keys.agg(F.count("*"), F.countDistinct("songplay_id")).first()
    assert counts[0] == counts[1] == f.plays_filter(spark, folder).count()
