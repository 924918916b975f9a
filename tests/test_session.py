"""Job settings: applied once, respecting choices the session already made."""

from __future__ import annotations

import os
import subprocess
import sys

from cadenza.session import LISTING_PARALLELISM, configure, shared_root, work_folder


def test_configure_keeps_a_chosen_listing_parallelism(spark):
    before = spark.conf.get(LISTING_PARALLELISM)
    try:
        spark.conf.set(LISTING_PARALLELISM, "123")
        configure(spark)
        assert spark.conf.get(LISTING_PARALLELISM) == "123"
        spark.conf.set(LISTING_PARALLELISM, "10000")
        configure(spark)
        assert int(spark.conf.get(LISTING_PARALLELISM)) <= 10000
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    finally:
        spark.conf.set(LISTING_PARALLELISM, before)


def test_work_folders_are_new_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = work_folder(spark, "x"), work_folder(spark, "x")
    assert a != b and a.startswith(root.rstrip("/"))
    assert os.path.isdir(a.removeprefix("file:"))


PLAIN_SESSION = """
from pyspark.sql import SparkSession
from cadenza.operators.sequence import dense_sequence
from cadenza.plans.jobs import new_namespace
from cadenza.session import shared_root
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
root = shared_root(spark)
assert dense_sequence(spark.range(3), ["id"], name="n").count() == 3
new_namespace(spark, "plain")
assert shared_root(spark) == root
"""


def test_a_local_session_without_settings_gets_a_shared_root(tmp_path):
    done = subprocess.run([sys.executable, "-c", PLAIN_SESSION], capture_output=True, text=True,
                          env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)},
                          cwd=os.path.dirname(os.path.dirname(__file__)))
    assert done.returncode == 0, done.stderr[-2000:]
