"""Serving tables against a brute-force replay of the CSV records in file order."""

from __future__ import annotations

import csv
import io
import os

import numpy as np

from cadenza.plans import serving
from tests.conftest import data_root


def replay(spark, folder):
    """Python replay: parse each line, keep records naming an artist, last write per key."""
    lines = sorted(spark.read.parquet(f"{folder}/csv_lines.parquet").collect(),
                   key=lambda r: (r["file_name"], r["line_no"]))
    song_plays, per_user, per_song = {}, {}, {}
    for r in lines:
        if r["line_no"] < 1:
            continue
        f = next(csv.reader(io.StringIO(r["line"])))
        f += [""] * (17 - len(f))
        artist, first, item, last, length, session, song, user = (
            f[0], f[2], f[4], f[5], f[6], f[12], f[13], f[16])
        if not artist:
            continue
        item, session = int(item), int(session)
        user = int(user) if user else None
        song_plays[(session, item)] = (artist, song or None,
                                       float(np.float32(float(length))) if length else None)
        per_user[(user, session, item)] = (artist, song or None, first or None, last or None)
        per_song[(song or None, user)] = (first or None, last or None)
    return song_plays, per_user, per_song


def test_serving_tables_match_replay(spark):
    folder = os.path.join(data_root(), "sf0.001")
    song_plays, per_user, per_song = replay(spark, folder)
    extract = serving.build_event_extract(
        serving.parse_lines(spark.read.parquet(f"{folder}/csv_lines.parquet")), keep_order=True)
    got = {(r[0], r[1]): tuple(r)[2:] for r in serving.build_song_plays(extract).collect()}
    assert got == song_plays
    got = {tuple(r)[:3]: tuple(r)[3:] for r in serving.build_plays_per_user(extract).collect()}
    assert got == per_user
    got = {tuple(r)[:2]: tuple(r)[2:] for r in serving.build_users_per_song(extract).collect()}
    assert got == per_song
    upserted = serving.serving_rows_upsert(spark, folder).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in upserted} == song_plays


def test_lookups_answer_from_one_slice(spark):
    folder = os.path.join(data_root(), "sf0.001")
    song_plays, per_user, per_song = replay(spark, folder)
    row = serving.play_by_session_item(spark, folder).collect()
    assert len(row) == 1 and song_plays[(row[0][0], row[0][1])] == tuple(row[0])[2:]
    ordered = serving.plays_by_user_session(spark, folder).collect()
    items = [r["item_in_session"] for r in ordered]
    assert items == sorted(items) and len(items) == len(set(items)) > 0
    listeners = [r["user_id"] for r in serving.listeners_by_song(spark, folder).collect()]
    assert listeners == sorted(listeners) and len(listeners) > 0


def test_lookups_on_an_empty_export(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    header = "artist,auth,firstName,gender,itemInSession,lastName,length,level,location,method,"\
             "page,registration,sessionId,song,status,ts,userId"
    spark.createDataFrame([("f.csv", 0, header)], "file_name string, line_no int, line string") \
        .write.parquet(f"{folder}/csv_lines.parquet")
    assert serving.play_by_session_item(spark, folder).count() == 0
    assert serving.listeners_by_song(spark, folder).count() == 0


def test_each_lookup_reads_one_slice(spark):
    folder = os.path.join(data_root(), "sf0.001")
    for lookup in (serving.play_by_session_item, serving.plays_by_user_session,
                   serving.listeners_by_song):
        plan = lookup(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(bucket" in plan and "(bucket#" in plan
