"""Damaged lines and unusual folder names; the files are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.conform import convert
from cadenza.sources import files
from cadenza.specs import STAGING_EVENTS, TableSpec


@pytest.mark.parametrize("name", ["with space", "a+b", "100%"])
def test_paths_are_relative_to_any_root(spark, tmp_path, name):
    folder = tmp_path / name / "song_data"
    folder.mkdir(parents=True)
    (folder / "x.json").write_text('{"song_id": "S1"}\n')
    rows = files.read_song_files(spark, str(tmp_path / name)).collect()
    assert [r.file_path for r in rows] == ["song_data/x.json"]


def test_a_cut_off_line_fails_and_a_blank_one_is_skipped(spark, tmp_path):
    path = tmp_path / "log.json"
    path.write_text('{"page": "NextSong"}\n\n')
    assert files.stage_json_auto(spark, str(path), STAGING_EVENTS).count() == 1
    path.write_text('{"page": "NextSong"}\n{"page": "Next\n')
    with pytest.raises(Exception, match="(?i)malformed"):
        files.stage_json_auto(spark, str(path), STAGING_EVENTS).collect()


def test_whole_number_columns_refuse_fractions(spark):
    texts = spark.createDataFrame([("1.76507E+12",)], "ts string")
    value = convert(F.col("ts"), T.StringType(), T.LongType(), exponent_text=True)
    assert texts.select(value.alias("v")).first().v == 1765070000000
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        spark.createDataFrame([("12.6",)], "ts string").select(value.alias("v")).collect()


def test_many_small_files_take_few_tasks(spark, tmp_path):
    for i in range(400):
        (tmp_path / f"{i}.json").write_text(f'{{"song_id": "S{i}"}}\n')
    rows = files.read_song_files(spark, str(tmp_path))
    assert rows.rdd.getNumPartitions() <= 5
    assert sorted(r.song_id for r in rows.collect()) == sorted(f"S{i}" for i in range(400))


@pytest.mark.parametrize("limit", [0, 60, 1 << 20])
def test_small_and_large_files_give_the_same_lines(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(files, "WHOLE_FILE_BYTES", limit)
    (tmp_path / "a.json").write_bytes('﻿{"title": "Ü"}\r\n\r\n{"title": "b"}'.encode())
    (tmp_path / "b.json").write_bytes(b'{"title": "c"}\n' * 9)
    rows = files.read_song_files(spark, str(tmp_path)).collect()
    assert sorted((r.title, r.file_path) for r in rows) == [
        ("b", "a.json"), *[("c", "b.json")] * 9, ("Ü", "a.json")]
    (tmp_path / "a.json").write_bytes(b'{"title": "\xff"}\n')  # made up: no UTF-8 text
    with pytest.raises(Exception, match="(?i)utf-?8"):
        files.read_song_files(spark, str(tmp_path)).collect()


def test_json_paths_reach_plain_and_nested_keys(spark, tmp_path):
    spec = TableSpec("t", "a string, b int, c string")
    (tmp_path / "x.json").write_text('{"a": "x", "n": {"b": 5}}\n')
    found = files.stage_json_paths(spark, str(tmp_path / "x.json"), ["$.a", "$.n.b", "$.gone"], spec)
    assert [tuple(r) for r in found.collect()] == [("x", 5, None)]
    (tmp_path / "x.json").write_text('[{"a": "x"}]\n')
    with pytest.raises(Exception, match="(?i)malformed"):
        files.stage_json_paths(spark, str(tmp_path / "x.json"), ["$.a", "$.n.b", "$.gone"], spec).collect()
