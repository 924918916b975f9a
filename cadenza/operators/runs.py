"""Runs of successive rows that share a state (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def run_starts(df: DataFrame, key: str, order: str, state: str, chunk: Column) -> DataFrame:
    """The first row of each longest run of a key's successive rows with an equal ``state``.

    ``order`` must not repeat within a key, and ``chunk`` must not fall as it rises (a day, for a
    time). Runs are first found inside each chunk, so a key that holds a large share of the rows is
    spread over as many tasks as it has chunks. What is left of a key then, one row for each change
    and chunk, is compared once more across the chunks' borders.
    """
    def changed(rows: DataFrame, *group: Column | str) -> DataFrame:
        before = F.lag(state).over(Window.partitionBy(*group).orderBy(order))
        return rows.withColumn("_same", before.eqNullSafe(F.col(state))).where("NOT _same").drop("_same")

    return changed(changed(df, key, chunk), key)
