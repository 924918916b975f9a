"""Dense keys: gap-free, unique, in order, whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadenza.operators.sequence import dense_sequence


def test_dense_sequence_in_order_with_ties(spark):
    data = [(i // 3, f"r{i}") for i in range(2000)] + [(5, "tie"), (5, "tie")]
    df = spark.createDataFrame(data, "k int, v string").repartition(13)
    out = dense_sequence(df, ["k", "v"], start=1, name="id", partitions=7).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(1, len(data) + 1))
    by_id = sorted(out, key=lambda r: r["id"])
    keys = [(r["k"], r["v"]) for r in by_id]
    assert keys == sorted(keys)


def test_dense_sequence_start_zero_and_empty(spark):
    df = spark.range(10).withColumn("k", F.col("id") % 3)
    ids = sorted(r["n"] for r in dense_sequence(df, ["k", "id"], start=0, name="n").collect())
    assert ids == list(range(10))
    empty = spark.createDataFrame([], "k int")
    assert dense_sequence(empty, ["k"]).count() == 0


def test_identical_copies_spread_over_partitions(spark):
    # A third of the rows are copies of one row; they must not all land in one range.
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, 0, id) AS k")
    out = dense_sequence(df, ["k"], start=1, name="n", partitions=6)
    assert sorted(r["n"] for r in out.collect()) == list(range(1, 3001))
    copies = out.where("k = 0").select("n").collect()
    assert sorted(r["n"] for r in copies) == list(range(1, 1001))
    per_task = out.withColumn("p", F.spark_partition_id()).groupBy("p").count().collect()
    assert max(r["count"] for r in per_task) < 1000
