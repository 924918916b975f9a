"""Event-time conversions and calendar parts, as built-in column expressions.

The load profiles disagree on time precision and on weekday numbering; each variant is a
separate function so that a job states which one it uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts: str | Column) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_col(ts))


def epoch_seconds(ts: str | Column) -> Column:
    """Epoch milliseconds to a timestamp truncated toward zero to whole seconds.

    The division stays in exact long arithmetic: the remainder is removed before dividing.
    """
    c = _col(ts).cast("bigint")
    return F.timestamp_seconds(((c - c % 1000) / 1000).cast("bigint"))


def epoch_float32_seconds(ts: str | Column) -> Column:
    """The lake's conversion: ts / 1000 rounded to a 32-bit float, then whole seconds.

    A 32-bit float holds present-day epoch seconds only to a 128-second grid, so times move by
    up to 64 seconds. Kept because the lake profile's tables are defined by it.
    """
    return F.timestamp_seconds((_col(ts) / F.lit(1000.0)).cast("float").cast("bigint"))


def calendar_parts(start_time: str | Column) -> list[Column]:
    """hour, day of month, ISO-8601 week, month and calendar (not ISO week-based) year."""
    t = _col(start_time)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
    ]


def weekday_monday0(start_time: str | Column) -> Column:
    """Monday 0 ... Sunday 6 (row-wise profile)."""
    return F.weekday(_col(start_time))


def weekday_sunday0(start_time: str | Column) -> Column:
    """Sunday 0 ... Saturday 6 (warehouse and staged profiles)."""
    return F.dayofweek(_col(start_time)) - 1


def weekday_sunday1(start_time: str | Column) -> Column:
    """Sunday 1 ... Saturday 7 (lake profile)."""
    return F.dayofweek(_col(start_time))
