"""The incremental load appends each landed file once, across restarts and re-landings."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from cadenza.streaming.incremental import loaded_fact, run_incremental_load


def log_line(session, item, ts, song="Hit", length=200.2):
    # A made-up listening event for the test.
    return json.dumps({"artist": "Band", "auth": "Logged In", "firstName": "Ann", "gender": "F",
                       "itemInSession": item, "lastName": "Lee", "length": length,
                       "level": "free", "location": "Town, RG", "method": "PUT",
                       "page": "NextSong", "registration": 1.0, "sessionId": session,
                       "song": song, "status": 200, "ts": ts, "userAgent": "ua",
                       "userId": "7"})


def land(inbox, name, lines):
    path = os.path.join(inbox, "log_data", "2025", "12", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_each_file_once_across_restarts(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, out, ckpt = (os.path.join(run, n) for n in ("inbox", "out", "ckpt"))
    records = spark.createDataFrame([("Hit", "Band", 200.0, "S1", "A1")],
                                    "title string, artist_name string, duration double, "
                                    "song_id string, artist_id string")
    land(inbox, "2025-12-01-events-000-00.json",
         [log_line(1, 0, 1764556278000), log_line(1, 1, 1764556279000, song="Other")])
    run_incremental_load(spark, inbox, records, out, ckpt)
    assert loaded_fact(spark, out).count() == 2
    run_incremental_load(spark, inbox, records, out, ckpt)
    assert loaded_fact(spark, out).count() == 2
    land(inbox, "2025-12-01-events-000-00.json",
         [log_line(1, 0, 1764556278000), log_line(1, 1, 1764556279000, song="Other")])
    land(inbox, "2025-12-01-events-000-00-resend.json", [log_line(1, 0, 1764556278000)])
    run_incremental_load(spark, inbox, records, out, ckpt)
    rows = loaded_fact(spark, out).collect()
    assert len(rows) == 3
    assert sorted(r["song_id"] or "" for r in rows) == ["", "S1", "S1"]


def test_batches_bounded_by_bytes_take_many_small_files(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, out, ckpt = (os.path.join(run, n) for n in ("inbox", "out", "ckpt"))
    records = spark.createDataFrame([], "title string, artist_name string, duration double, "
                                        "song_id string, artist_id string")
    for i in range(20):
        land(inbox, f"2025-12-01-events-000-{i:02}.json", [log_line(i, 0, 1764556278000)])
    run_incremental_load(spark, inbox, records, out, ckpt, bytes_per_batch=1 << 20)
    assert loaded_fact(spark, out).count() == 20
    assert [n for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit()] == ["0"]


def test_damaged_line_fails_the_batch_until_it_is_repaired(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, out, ckpt = (os.path.join(run, n) for n in ("inbox", "out", "ckpt"))
    records = spark.createDataFrame([], "title string, artist_name string, duration double, "
                                        "song_id string, artist_id string")
    lines = [log_line(1, 0, 1764556278000), "", "  ", log_line(1, 1, 1764556279000)]
    # The last line is cut off on purpose, as by an upload that broke.
    land(inbox, "2025-12-01-events-000-00.json", [*lines[:-1], lines[-1][:90]])
    with pytest.raises(StreamingQueryException):
        run_incremental_load(spark, inbox, records, out, ckpt)
    land(inbox, "2025-12-01-events-000-00.json", lines)
    for _ in range(2):
        run_incremental_load(spark, inbox, records, out, ckpt)
        assert loaded_fact(spark, out).count() == 2


def test_bucketed_catalogue_is_not_shuffled(spark):
    from cadenza.operators.matching import match_rounded, match_rounded_keyed
    from cadenza.plans.jobs import new_namespace
    from cadenza.streaming.incremental import store_catalogue

    records = spark.createDataFrame(
        [("Hit", "Band", 200.0 + i % 3, f"S{i}", "A1") for i in range(50)],
        "title string, artist_name string, duration double, song_id string, artist_id string")
    table = f"{new_namespace(spark, 'cat')}.catalogue"
    keyed = store_catalogue(records, table, buckets=4)
    plays = spark.createDataFrame([(i, "Hit", "Band", 200.2 + i % 4) for i in range(20)],
                                  "pid int, song string, artist string, length double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = match_rounded_keyed(plays, keyed, "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        got = sorted((r["pid"], r["song_id"] or "") for r in joined.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange") == 1
    want = sorted((r["pid"], r["song_id"] or "") for r in
                  match_rounded(plays, records, "left").collect())
    assert got == want
