"""A quick look at a table: the first few rows in a stated order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def preview(df: DataFrame, n: int = 5, order: Sequence[str | Column] | None = None) -> DataFrame:
    """``n`` rows of ``df``; with ``order``, the first ``n`` in that order (each task keeps its
    own top ``n`` before they are merged, so nothing else is sorted or moved)."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)
