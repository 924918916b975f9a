"""Listener history: values against SQL, its laws, and runs across the borders of chunks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cadenza.operators.runs import run_starts
from cadenza.plans.history import (LISTENER_HISTORY_SQL, build_listener_history, listener_history,
                                   with_state_then)
from cadenza.sources import tables
from tests.oracle import assert_same, rows_of

DAY = 86_400_000
EVENTS = ("log_file string, userId string, firstName string, lastName string, gender string, "
          "level string, ts bigint, page string")


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_history_equals_its_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(listener_history(spark, folder), folder, LISTENER_HISTORY_SQL)


def made_up_plays():
    """A level that changes and returns, a surname change, and a disagreement in one millisecond."""
    def play(ts, level, last="Lee", user="7", file="a"):
        return (file, user, "Ann", last, "F", level, ts, "NextSong")
    return [play(1, "free"), play(5, "free"), play(DAY + 1, "free"), play(DAY + 2, "paid"),
            play(3 * DAY, "paid"), play(3 * DAY + 1, "free"), play(4 * DAY, "free", "Li"),
            play(4 * DAY, "free", None), play(9, None, user="8"), play(10, None, user="8"),
            play(11, "free", user=""), ("a", "9", "Bo", "Li", "M", "free", 3, "Home")]


def test_levels_that_return_start_a_new_period(spark):
    rows = build_listener_history(spark.createDataFrame(made_up_plays(), EVENTS)).orderBy(
        "user_id", "valid_from").collect()
    assert [(r.user_id, r.level, r.last_name, r.is_current) for r in rows] == [
        (7, "free", "Lee", False), (7, "paid", "Lee", False), (7, "free", "Lee", False),
        (7, "free", "Li", True), (8, None, "Lee", True)]
    assert [r.valid_to for r in rows[:3]] == [r.valid_from for r in rows[1:4]]


def test_resent_files_and_row_order_change_nothing(spark):
    rows = made_up_plays()
    resent = rows + [("a-resend", *r[1:]) for r in rows[2:8]] + rows[:3]
    random.Random(4).shuffle(resent)
    first, second = (rows_of(build_listener_history(spark.createDataFrame(r, EVENTS)).collect())
                     for r in (rows, resent))
    assert first == second


def test_each_play_finds_one_period(spark, odd):
    events = tables.play_log(spark, odd)
    found = with_state_then(events, build_listener_history(events))
    expected = events.where("page = 'NextSong' AND userId <> ''")
    assert found.count() == expected.count()
    differing = found.where(~F.col("level").eqNullSafe(F.col("level_then"))).select("userId", "ts")
    disagreeing = expected.groupBy("userId", "ts").agg(F.count_distinct(
        F.coalesce("level", F.lit("-"))).alias("n")).where("n > 1")
    assert differing.join(disagreeing, ["userId", "ts"], "left_anti").count() == 0


def test_runs_do_not_depend_on_chunks(spark):
    draw = random.Random(8)
    rows = [(k, t, draw.choice("ab")) for k in (1, 2) for t in range(60)]
    frame = spark.createDataFrame(rows, "k int, t int, s string")
    expected = {r for i, r in enumerate(rows) if i == 0 or rows[i - 1][0] != r[0] or rows[i - 1][2] != r[2]}
    for size in (1, 7, 1000):
        found = run_starts(frame, "k", "t", "s", F.expr(f"t div {size}")).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
