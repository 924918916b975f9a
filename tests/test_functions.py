"""Time conversions, calendar parts, weekday conventions and the play hash key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cadenza.functions import keys as kf
from cadenza.functions import time as tf


def one_row(spark, **cols):
    return spark.createDataFrame([tuple(cols.values())], list(cols.keys()))


def test_epoch_vectors(spark):
    df = spark.createDataFrame([(1541106106796,), (1764556278836,), (None,)], "ts bigint")
    rows = df.select("ts", tf.epoch_millis("ts").alias("ms"), tf.epoch_seconds("ts").alias("s"),
                     tf.epoch_float32_seconds("ts").alias("f")).collect()
    got = {r["ts"]: (r["ms"], r["s"], r["f"]) for r in rows}
    assert got[1541106106796] == (dt.datetime(2018, 11, 1, 21, 1, 46, 796000),
                                  dt.datetime(2018, 11, 1, 21, 1, 46),
                                  dt.datetime(2018, 11, 1, 21, 0, 48))
    assert got[1764556278836] == (dt.datetime(2025, 12, 1, 2, 31, 18, 836000),
                                  dt.datetime(2025, 12, 1, 2, 31, 18),
                                  dt.datetime(2025, 12, 1, 2, 31, 28))
    assert got[None] == (None, None, None)


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 12, 31, 23, 59),),
                                (dt.datetime(2026, 1, 1, 0, 0),),
                                (dt.datetime(2018, 12, 31, 8, 0),)], "t timestamp")
    rows = df.select(*tf.calendar_parts("t")).collect()
    assert [tuple(r) for r in rows] == [(23, 31, 1, 12, 2025), (0, 1, 1, 1, 2026),
                                        (8, 31, 1, 12, 2018)]


def test_weekday_conventions(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 12, 1),), (dt.datetime(2025, 12, 7),),
                                (dt.datetime(2018, 11, 1),)], "t timestamp")
    rows = df.select(tf.weekday_monday0("t"), tf.weekday_sunday0("t"),
                     tf.weekday_sunday1("t")).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 2), (6, 0, 1), (3, 4, 5)]


def test_play_hash_key(spark):
    df = spark.createDataFrame([(139, dt.datetime(2018, 11, 1, 21, 1, 46)),
                                (None, dt.datetime(2018, 11, 1, 21, 1, 46)),
                                (139, None)], "sid int, t timestamp")
    keys = [r[0] for r in df.select(kf.play_hash_key("sid", "t")).collect()]
    assert keys == ["e30eb65b5ce5534fed9764a7996916ec", None, None]


def test_unique_key_is_unique(spark):
    df = spark.range(0, 5000, numPartitions=7).select(kf.unique_key().alias("k"))
    assert df.select(F.countDistinct("k")).first()[0] == 5000
