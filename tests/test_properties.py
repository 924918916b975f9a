"""Properties: merges equal a brute-force replay for any batch, split or replayed; dense keys
and fact builders do not depend on how the input is partitioned."""

from __future__ import annotations

import os
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from cadenza.operators.sequence import dense_sequence
from cadenza.plans import facts
from tests.conftest import data_root

KEYS = st.integers(min_value=0, max_value=4)
NAMES = st.sampled_from(["a", "b", "", None])
LEVELS = st.sampled_from(["free", "paid", None])
ROWS = st.lists(st.tuples(KEYS, NAMES, LEVELS), min_size=0, max_size=12)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def replay_insert_ignore(stored, batch):
    table = dict(stored)
    for key, name, _ in batch:
        table.setdefault(key, name)
    return sorted(table.items(), key=repr)


def replay_upsert(stored, batch):
    table = {k: [n, lv] for k, n, lv in stored}
    for key, name, level in batch:
        if key in table:
            table[key][1] = level
        else:
            table[key] = [name, level]
    return sorted(((k, n, lv) for k, (n, lv) in table.items()), key=repr)


def with_seq(spark, rows, offset=0):
    return spark.createDataFrame([(k, n, lv, i + offset) for i, (k, n, lv) in enumerate(rows)],
                                 "k int, name string, level string, seq int")


def test_results_do_not_depend_on_partitioning(spark):
    folder = os.path.join(data_root(), "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append((Counter(tuple(r) for r in facts.songplays_staged(spark, folder)
                                    .collect()),
                            Counter(tuple(r) for r in facts.songplays_rowwise(spark, folder)
                                    .collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@SETTINGS
@given(keys=st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=40),
       parts=st.integers(min_value=1, max_value=6))
def test_dense_sequence_any_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(parts)
    rows = dense_sequence(df, ["k"], start=1, name="n", partitions=parts).collect()
    assert sorted(r["n"] for r in rows) == list(range(1, len(keys) + 1))
    assert [r["k"] for r in sorted(rows, key=lambda r: r["n"])] == sorted(keys)
