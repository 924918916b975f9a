"""Deduplication: distinct tuples, first or last row per key, top one per group.

First and last per key are aggregates (``min_by``/``max_by`` over an order struct), so a key
that holds a large share of the rows is reduced map-side before the shuffle instead of being
sorted whole in one task, as a ranking window would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove duplicates over the whole projection (NULLs equal), so a key may still repeat."""
    return (df.select(*columns) if columns else df).distinct()


def _pick_per_key(df: DataFrame, key: Sequence[str], order: Column, pick, columns) -> DataFrame:
    key = list(key)
    values = [c for c in (columns or df.columns) if c not in key]
    packed = F.struct(*[F.col(c) for c in values])
    picked = df.groupBy(*key).agg(pick(packed, order).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in values])


def first_per_key(df: DataFrame, key: Sequence[str], order: Column,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row that comes first in ``order``."""
    return _pick_per_key(df, key, order, F.min_by, columns)


def last_per_key(df: DataFrame, key: Sequence[str], order: Column,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row that comes last in ``order``."""
    return _pick_per_key(df, key, order, F.max_by, columns)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Top one per group with a ranking window (``row_number`` filtered to 1).

    Spark plans the filter as a group limit, so each task keeps one row per key while it sorts;
    use :func:`last_per_key` when one key may hold a large share of the rows.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def first_record_per_file(records: DataFrame, file_col: str = "file_path",
                          position_col: str = "record_no") -> DataFrame:
    """Keep only the first record (smallest position) of each file."""
    cols = records.columns
    return first_per_key(records, [file_col], F.col(position_col), columns=cols).select(*cols)
