"""Catalog tables: reset, bucketed and sorted storage, JDBC publishing, ranking, preview."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cadenza.operators.dedup import first_per_key, last_per_key, latest_per_key
from cadenza.operators.preview import preview
from cadenza.plans.jobs import new_namespace
from cadenza.plans.storage import EMBEDDED_DERBY_DRIVER, publish_jdbc
from cadenza.sinks.tables import load_replace, namespace_location, reset_tables, write_clustered
from cadenza.specs import ROWWISE_STAR


def test_reset_drops_and_recreates(spark):
    namespace = new_namespace(spark, "reset")
    reset_tables(spark, namespace, ROWWISE_STAR)
    spark.sql(f"INSERT INTO {namespace}.users VALUES (1, 'a', 'b', 'F', 'free')")
    reset_tables(spark, namespace, ROWWISE_STAR, drop=False)
    assert spark.table(f"{namespace}.users").count() == 1
    reset_tables(spark, namespace, ROWWISE_STAR, drop=True)
    names = sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary)
    assert names == ["artists", "songplays", "songs", "time", "users"]
    assert spark.table(f"{namespace}.users").count() == 0


def test_replace_loads_keep_the_contents_before_and_remove_older_ones(spark):
    namespace = new_namespace(spark, "versions")
    reset_tables(spark, namespace, {"users": ROWWISE_STAR["users"]})
    root = f"{namespace_location(spark, namespace)}/users".removeprefix("file:")

    def rows(n, level="free"):
        return spark.range(n).selectExpr("id AS user_id", "'a' AS first_name", "'b' AS last_name",
                                         "'F' AS gender", f"'{level}' AS level")

    for n in range(1, 11):
        load_replace(spark, rows(n), f"{namespace}.users", ROWWISE_STAR["users"])
        assert spark.table(f"{namespace}.users").count() == n
    stored = sorted(f for f in os.listdir(root) if os.listdir(f"{root}/{f}"))
    assert len(stored) == 2
    with pytest.raises(Exception, match="required"):
        load_replace(spark, rows(3).withColumn("user_id", F.lit(None)), f"{namespace}.users",
                     ROWWISE_STAR["users"])
    assert set(stored) <= set(os.listdir(root)) and spark.table(f"{namespace}.users").count() == 10


def test_clustered_table_is_bucketed_and_sorted(spark):
    namespace = new_namespace(spark, "wh")
    df = spark.range(200).select(F.col("id").alias("songplay_id"),
                                 (F.col("id") % 7).cast("int").alias("user_id"))
    write_clustered(df, f"{namespace}.songplays", "user_id", ("songplay_id",), buckets=4)
    detail = {r["col_name"]: r["data_type"] for r in
              spark.sql(f"DESCRIBE TABLE EXTENDED {namespace}.songplays").collect()}
    assert detail["Num Buckets"] == "4"
    assert "user_id" in detail["Bucket Columns"] and "songplay_id" in detail["Sort Columns"]
    per_file = (spark.table(f"{namespace}.songplays")
                .groupBy(F.input_file_name().alias("f"))
                .agg(F.countDistinct(F.pmod(F.hash("user_id"), F.lit(4))).alias("n")))
    assert per_file.agg(F.max("n")).first()[0] == 1
    assert spark.table(f"{namespace}.songplays").count() == 200


def test_clustered_write_makes_one_file_for_each_bucket(spark):
    namespace = new_namespace(spark, "wh")
    rows = spark.range(4000, numPartitions=16).select(
        F.col("id").alias("songplay_id"), (F.col("id") % 97).cast("int").alias("user_id"))
    write_clustered(rows, f"{namespace}.songplays", "user_id", ("songplay_id",), buckets=4)
    assert len(spark.table(f"{namespace}.songplays").inputFiles()) == 4


def test_jdbc_publish_replaces_rows(spark):
    url = "jdbc:derby:memory:cadenza_test;create=true"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    publish_jdbc(first, url, "t", EMBEDDED_DERBY_DRIVER)
    back = publish_jdbc(first.where("id = 2"), url, "t", EMBEDDED_DERBY_DRIVER).collect()
    assert [tuple(r) for r in back] == [(2, "b")]


def test_ranking_and_aggregate_picks_agree(spark):
    df = spark.createDataFrame([(1, 5, "x"), (1, 9, "y"), (2, 1, "z"), (2, 1, "z")],
                               "k int, o int, v string")
    ranked = latest_per_key(df, ["k"], [F.col("o").desc()]).select("k", "v").collect()
    picked = last_per_key(df, ["k"], F.col("o"), columns=["v"]).collect()
    assert sorted(tuple(r) for r in ranked) == sorted(tuple(r) for r in picked) == [
        (1, "y"), (2, "z")]
    assert sorted(tuple(r) for r in first_per_key(df, ["k"], F.col("o"), ["v"]).collect()) == [
        (1, "x"), (2, "z")]


def test_preview_in_order(spark):
    df = spark.range(100).repartition(5)
    assert [r["id"] for r in preview(df, 3, ["id"]).collect()] == [0, 1, 2]
    assert preview(df, 3).count() == 3
