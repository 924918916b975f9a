"""Round trips through the readers and writers with small files built by the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cadenza.plans.jobs import new_namespace, read_extract_csv
from cadenza.sinks import files as fsink
from cadenza.sinks.keyed import lookup_keyed, read_keyed, write_keyed
from cadenza.sinks.tables import load_append, load_replace, reset_tables
from cadenza.sources import files as fsrc
from cadenza.specs import STAGING_EVENTS, TableSpec


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_lines(path: str, lines: list[str], end: str = "\n") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + end for line in lines))


def test_song_files_any_depth_fixed_schema(spark):
    root = scratch()
    # Made-up song records for the test.
    write_lines(f"{root}/song_data/A/B/C/TR1.json", [json.dumps(
        {"num_songs": 1, "artist_id": "AR1", "artist_location": "", "artist_name": "Zoë",
         "song_id": "SO1", "title": 'Say "hi", again', "duration": 218.93179, "year": 0},
        ensure_ascii=False)])
    write_lines(f"{root}/song_data/A/TR2.json", [json.dumps(
        {"num_songs": 1, "artist_id": "AR2", "artist_latitude": 1.5, "artist_name": "B",
         "title": "T", "duration": 1.0, "year": 1999})])
    write_lines(f"{root}/song_data/notes.txt", ["not a song"])
    rows = {r["file_path"]: r for r in fsrc.read_song_files(spark, root).collect()}
    assert set(rows) == {"song_data/A/B/C/TR1.json", "song_data/A/TR2.json"}
    first = rows["song_data/A/B/C/TR1.json"]
    assert first["artist_location"] == "" and first["artist_latitude"] is None
    assert first["title"] == 'Say "hi", again' and first["artist_name"] == "Zoë"
    assert rows["song_data/A/TR2.json"]["song_id"] is None


def test_stage_json_auto_matches_keys_in_any_case_and_fails_on_bad_values(spark):
    root = scratch()
    # Made-up log lines for the test, one with a user id that cannot load.
    write_lines(f"{root}/log_data/2025/12/2025-12-31-events-000-00.json", [
        json.dumps({"Artist": "A", "USERID": "", "length": 246.5, "ts": 1767225600000,
                    "extra": 1, "page": "NextSong", "sessionId": 3, "itemInSession": 0,
                    "status": 200, "registration": 1757621643013.0}),
        json.dumps({"artist": "B", "userId": "7", "length": -90.5, "ts": 1767225600001,
                    "page": "Home", "sessionId": 3, "itemInSession": 1, "status": 200})])
    write_lines(f"{root}/log_data/2026/01/2026-01-01-events-000-00.json", [
        json.dumps({"artist": "C", "userId": "8", "ts": 1767225600002})])
    staged = fsrc.stage_json_auto(spark, root, STAGING_EVENTS, recursive=True)
    rows = sorted(staged.collect(), key=lambda r: r["ts"])
    assert [r["artist"] for r in rows] == ["A", "B", "C"]
    assert rows[0]["userid"] is None and rows[0]["length"] == Decimal("247")
    assert rows[0]["registration"] == Decimal("1757621643013")
    assert rows[1]["length"] == Decimal("-91") and rows[1]["userid"] == 7
    sliced = fsrc.stage_templated(spark, root, "log_data/{year}/{month}/{date}-events",
                                  fsrc.date_context("2025-12-31"), STAGING_EVENTS)
    assert sliced.count() == 2
    with pytest.raises(ValueError):
        fsrc.stage_templated(spark, root, "x", {}, STAGING_EVENTS, file_format="avro")
    bad = scratch()
    write_lines(f"{bad}/x.json", [json.dumps({"userId": "seven", "ts": 1})])
    with pytest.raises(Exception):
        fsrc.stage_json_auto(spark, bad, STAGING_EVENTS, recursive=True).collect()


def test_staging_takes_the_usual_spelling_of_a_key_first(spark):
    root = scratch()
    # Made-up log lines for the test: one key in two spellings, one missing, one only in another spelling.
    write_lines(f"{root}/x.json", [
        json.dumps({"song": "usual", "SONG": "other", "Extra": 1, "extra": 2, "ts": 1}),
        json.dumps({"song": None, "Song": "respelled", "userId": "5", "ts": 2}),
        json.dumps({"userid": "6", "ts": 3})])
    rows = fsrc.stage_json_auto(spark, root, STAGING_EVENTS, recursive=True).orderBy("ts").collect()
    assert [(r["song"], r["userid"]) for r in rows] == [("usual", None), ("respelled", 5), (None, 6)]


def test_replace_load_leaves_table_untouched_on_bad_batch(spark):
    namespace = new_namespace(spark, "t")
    spec = TableSpec("users", "user_id int, level string")
    reset_tables(spark, namespace, {"users": spec})
    table = f"{namespace}.users"
    good = spark.createDataFrame([("1", "free"), ("", "paid")], "a string, b string")
    load_replace(spark, good, table)
    load_replace(spark, good, table)
    assert sorted((tuple(r) for r in spark.table(table).collect()), key=str) == [
        (1, "free"), (None, "paid")]
    bad = spark.createDataFrame([("x", "free")], "a string, b string")
    with pytest.raises(Exception):
        load_replace(spark, bad, table)
    assert spark.table(table).count() == 2
    load_append(spark, good, table)
    assert spark.table(table).count() == 4


def test_quoted_csv_round_trip(spark):
    path = scratch() + "/extract"
    # Made-up rows with commas, quotes, leading spaces, non-ASCII text and an empty string.
    df = spark.createDataFrame([("Band, The", ' "quoted" ', "Zoë", ""), (None, "x", "y", "z")],
                               "a string, b string, c string, d string")
    fsink.write_csv_quoted(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8", newline="").read()
                   for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.startswith('"a","b","c","d"\r\n')
    assert '"Band, The"," ""quoted"" ","Zoë",' in text
    back = (spark.read.schema("a string, b string, c string, d string")
            .options(**fsink.QUOTED_CSV).csv(path).collect())
    assert sorted(tuple(r) for r in back if r["a"]) == [("Band, The", ' "quoted" ', "Zoë", None)]


def test_partitioned_write_replaces_and_keeps_partition_columns(spark):
    path = scratch() + "/fact"
    df = spark.createDataFrame([(1, dt.datetime(2025, 12, 31, 23, 59), 2025, 12),
                                (2, dt.datetime(2026, 1, 1, 0, 1), 2026, 1)],
                               "id int, t timestamp, year int, month int")
    fsink.write_partitioned(df, path, ["year", "month"])
    fsink.write_partitioned(df, path, ["year", "month"])
    assert sorted(p for p in os.listdir(path) if p.startswith("year=")) == ["year=2025",
                                                                          "year=2026"]
    back = fsrc.read_parquet(spark, path).collect()
    assert sorted((r["id"], r["year"], r["month"]) for r in back) == [(1, 2025, 12),
                                                                      (2, 2026, 1)]


def test_keyed_lookup_reads_one_slice(spark):
    path = scratch() + "/plays_per_user"
    df = spark.createDataFrame([(u, s, i, f"song{u}{s}{i}") for u in range(20)
                                for s in range(3) for i in (2, 0, 1)] + [(None, 1, 0, "guest")],
                               "user_id int, session_id int, item int, song string")
    write_keyed(df, path, ["user_id", "session_id"], ["item"], buckets=8)
    assert read_keyed(spark, path).count() == df.count()
    hit = lookup_keyed(spark, path, {"user_id": 7, "session_id": 2}, 8, ["item"])
    assert [r["item"] for r in hit.collect()] == [0, 1, 2]
    plan = hit._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
    guest = lookup_keyed(spark, path, {"user_id": None, "session_id": 1}, 8)
    assert [r["song"] for r in guest.collect()] == ["guest"]


def test_extract_reader_types(spark):
    path = scratch() + "/e"
    df = spark.createDataFrame([("a", "b", "F", 1, "l", 2.5, "free", "x", 3, "s", None)],
                               "artist string, first_name string, gender string, "
                               "item_in_session int, last_name string, length double, "
                               "level string, location string, session_id int, song string, "
                               "user_id int")
    fsink.write_csv_quoted(df, path)
    assert [tuple(r) for r in read_extract_csv(spark, path).collect()] == [tuple(df.first())]


def test_delimited_staging_skips_several_header_lines(spark):
    root = scratch()
    header = ",".join(["artist", "auth", "firstName", "gender", "itemInSession", "lastName",
                       "length", "level", "location", "method", "page", "registration",
                       "sessionId", "song", "status", "ts", "userId"])
    body = ["A,Logged In,Ann,F,0,Lee,246.5,free,\"T, RG\",PUT,NextSong,1.76507E+12,5,S,200,"
            "1764559092360,7", "B;x,Logged In,Bo,M,1,Li,,paid,X,GET,Home,,5,,200,1.76507E+12,"]
    write_lines(f"{root}/a.csv", ["# export", header] + body, end="\r\n")
    write_lines(f"{root}/b.csv", ["# export", header] + body[:1], end="\r\n")
    from cadenza.specs import STAGING_CSV_EVENTS
    rows = fsrc.stage_delimited(spark, root, STAGING_CSV_EVENTS, skip=2).collect()
    assert sorted(r["artist"] for r in rows) == ["A", "A", "B;x"]
    b = [r for r in rows if r["artist"] == "B;x"][0]
    assert b["ts"] == 1765070000000 and b["userid"] is None and b["length"] is None
    a = [r for r in rows if r["artist"] == "A"][0]
    assert a["length"] == Decimal("247") and a["registration"] == Decimal("1765070000000")


def test_json_tree_reads_one_depth_only(spark):
    root = scratch()
    write_lines(f"{root}/song_data/A/B/C/TR1.json", [json.dumps({"song_id": "S1", "year": 1})])
    write_lines(f"{root}/song_data/A/B/TR2.json", [json.dumps({"song_id": "S2", "year": 2})])
    write_lines(f"{root}/song_data/A/B/C/D/TR3.json", [json.dumps({"song_id": "S3"})])
    got = fsrc.read_json_tree_inferred(spark, root, "song_data", 3).collect()
    assert [r["song_id"] for r in got] == ["S1"]


def test_quoted_line_breaks_round_trip_with_multiline(spark):
    path = scratch() + "/extract"
    # A made-up row whose text holds a line break inside a quoted field.
    df = spark.createDataFrame([("two\nlines", "F", 1, 1.5, 3, 7)],
                               "artist string, gender string, item_in_session int, "
                               "length double, session_id int, user_id int")
    full = df.selectExpr("artist", "'Ann' AS first_name", "gender", "item_in_session",
                         "'Lee' AS last_name", "length", "'free' AS level", "'X' AS location",
                         "session_id", "'S' AS song", "user_id")
    fsink.write_csv_quoted(full, path)
    back = read_extract_csv(spark, path, multiline=True).collect()
    assert [r["artist"] for r in back] == ["two\r\nlines"]   # the break is written as CRLF


def test_line_positions_across_many_splits(spark):
    root = scratch()
    # Made-up CSV files big enough to be cut into several splits at a 1 KB split size.
    for f in range(3):
        write_lines(f"{root}/f{f}.csv",
                    [",".join(["h"] * 17)] + [",".join([f"r{f}-{i}"] + [str(i)] * 16)
                                              for i in range(300)], end="\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        scanned = fsrc.read_event_csv(spark, root, with_order=True)
        assert scanned.rdd.getNumPartitions() > 10
        rows = fsrc.line_positions(scanned, "line").select("_file", "artist", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for f in range(3):
        mine = sorted((r["line"], r["artist"]) for r in rows if r["_file"].endswith(f"f{f}.csv"))
        assert mine == [(i, f"r{f}-{i}") for i in range(300)]


def test_position_append_refuses_wrong_width(spark):
    namespace = new_namespace(spark, "w")
    reset_tables(spark, namespace, {"t": TableSpec("t", "a int, b string")})
    with pytest.raises(ValueError):
        load_append(spark, spark.createDataFrame([(1,)], "a int"), f"{namespace}.t")


def test_small_folders_are_written_without_a_process_for_each_file(spark):
    path = scratch() + "/songs"
    df = spark.range(3000).selectExpr("id", "id % 1500 AS artist")
    fsink.write_partitioned(df, path, ["artist"], spread="hash")
    files = [f for _, _, found in os.walk(path) for f in found if f.endswith(".parquet")]
    # Hadoop's local file system, which starts such processes, leaves a checksum beside each file.
    checksums = [f for _, _, found in os.walk(path) for f in found if f.endswith(".parquet.crc")]
    assert len(files) == 1500 and not checksums


def test_rows_written_in_place_are_complete_and_take_little_room(spark):
    path = scratch() + "/fact"
    df = spark.range(0, 600_000, numPartitions=3).selectExpr("id", "'free' AS level", "id % 40 AS month")
    for _ in range(2):
        fsink.write_partitioned(df, path, ["month"], spread="in_place")
    back = fsrc.read_parquet(spark, path)
    assert back.count() == 600_000 and back.exceptAll(df.select(back.columns)).isEmpty()
    files = [os.path.join(at, f) for at, _, found in os.walk(path) for f in found if f.endswith(".parquet")]
    assert len(files) == 3 * 40  # one of each task and folder, more than a task keeps open
    assert sum(map(os.path.getsize, files)) < 2_400_000  # half of what the keys take as plain numbers
    assert spark.conf.get(fsink.OPEN_FILES) == "0"


def test_many_small_files_are_read_by_the_tasks_as_by_sparks_reader(spark, monkeypatch):
    root = scratch()
    # Made-up songs in files with odd names, line ends and sizes; the last three are no input.
    song = json.dumps({"num_songs": 1, "artist_name": "Zoë", "title": "T", "duration": 1.5, "year": 0})
    for name, lines in {"song_data/A/B/a b+c%20é.json": [song, "", song], "song_data/A/#1.json": ["﻿" + song],
                        "top.json": [song], "song_data/B/large.json": [song] * 1000, "song_data/empty.json": [],
                        "song_data/_x/no.json": [song], "song_data/.no.json": [song], "song_data/no.txt": [song]}.items():
        write_lines(f"{root}/{name}", lines, end="\r\n")
    expected = sorted(map(tuple, fsrc.read_song_files(spark, root).collect()), key=str)
    assert len(expected) == 1004
    monkeypatch.setattr("cadenza.sources.small_files.MANY_FILES", 1)
    found, larger = fsrc.small_files(spark, root, "*.json", fsrc.WHOLE_FILE_BYTES)
    assert found.count() == 4 and larger == 1 and not found.inputFiles()
    assert sorted(map(tuple, fsrc.read_song_files(spark, root).collect()), key=str) == expected
