"""Hot keys: per-key picks are combined before the shuffle, and a song holding a third of
the plays is split by adaptive execution instead of landing in one task."""

from __future__ import annotations

import os

from cadenza.operators.matching import match_rounded
from cadenza.plans import dimensions as d
from cadenza.plans import serving
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_key_picks_aggregate_partially(spark):
    folder = os.path.join(data_root(), "sf0.001")
    assert "partial_max_by" in plan_of(d.users_upserted(spark, folder))
    assert "partial_min_by" in plan_of(d.songs_first_seen(spark, folder))
    assert "partial_max_by" in plan_of(serving.serving_rows_upsert(spark, folder))


def test_hot_song_join_is_split(spark):
    # Made-up plays for the test: one song takes a third of them.
    plays = spark.range(0, 60000, numPartitions=8).selectExpr(
        "id AS pid", "IF(id % 3 = 0, 'Hot', concat('S', id % 5000)) AS song",
        "'Band' AS artist", "200.2 AS length")
    records = spark.range(0, 5000).selectExpr(
        "concat('S', id) AS title", "'Band' AS artist_name", "200.0 AS duration",
        "concat('SO', id) AS song_id", "'AR1' AS artist_id").unionByName(
        spark.createDataFrame([("Hot", "Band", 200.0, "SOHOT", "AR1")],
                              "title string, artist_name string, duration double, "
                              "song_id string, artist_id string"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
                "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = match_rounded(plays, records, "left")
        assert len(joined.collect()) == 60000
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan and "skewed" in plan
