"""Generated keys: the staged profile's MD5 play key and sparse unique ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def play_hash_key(session_id: str | Column, start_time: str | Column) -> Column:
    """MD5 hex of the session id in decimal followed, with no separator, by the start time
    as ``yyyy-MM-dd HH:mm:ss``. NULL when either part is NULL (``concat`` propagates NULL)."""
    sid = F.col(session_id) if isinstance(session_id, str) else session_id
    t = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.md5(F.concat(sid.cast("string"), F.date_format(t, "yyyy-MM-dd HH:mm:ss")))


def unique_key() -> Column:
    """A unique 64-bit key per row without coordination between tasks (values are sparse)."""
    return F.monotonically_increasing_id()
