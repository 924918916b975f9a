"""Plan shape: filters and column pruning reach the scan, no Python evaluation or cartesian
product, and the fact builders stay on built-in operators."""

from __future__ import annotations

import os

import pytest

from cadenza.plans import dimensions as d
from cadenza.plans import facts as f
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_is_pushed_to_the_scan(spark):
    plan = plan_of(f.plays_filter(spark, os.path.join(data_root(), "sf0.001")))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan


def test_projection_prunes_scan_columns(spark):
    plan = plan_of(f.epoch_millis_time(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<ts:bigint>" in plan


@pytest.mark.parametrize("build", [d.users_latest, d.users_upserted])
def test_users_read_only_their_own_columns(spark, build):
    plan = plan_of(build(spark, os.path.join(data_root(), "sf0.001")))
    scans = [s.split("]")[0] for s in plan.split("FileScan parquet [")[1:]]
    log_scan = next(s for s in scans if "userId#" in s)
    assert {c.split("#")[0] for c in log_scan.split(",")} == {
        "log_file", "ts", "sessionId", "itemInSession", "userId", "firstName", "lastName", "gender",
        "level", "page"}


@pytest.mark.parametrize("build", [f.songplays_staged, f.songplays_rowwise,
                                   f.songplays_warehouse, f.songplays_lake, d.users_upserted,
                                   d.users_latest])
def test_no_python_or_cartesian(spark, build):
    plan = plan_of(build(spark, os.path.join(data_root(), "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_fact_runs_in_whole_stage_code(spark):
    df = f.songplays_staged(spark, os.path.join(data_root(), "sf0.001"))
    df.collect()
    plan = plan_of(df)
    assert "isFinalPlan=true" in plan
    codegen = [line for line in plan.splitlines() if "*(" in line]
    assert any("Project" in line for line in codegen)
    assert any("HashJoin" in line for line in codegen)
