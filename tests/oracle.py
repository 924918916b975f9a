"""Compare a Spark result with the rows DuckDB returns for an SQL statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

RAW_TABLES = ("play_log", "song_records", "csv_lines", "log_arrivals", "quality_checks")


def normalize(value):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() else str(value)
    if isinstance(value, float):
        return repr(round(value, 9))
    if isinstance(value, bool):
        return str(value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in records)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, result.fetchall()


def assert_same(df, folder: str, sql: str, drop: tuple[str, ...] = ()):
    """Multiset equality of the Spark DataFrame and the DuckDB result, by column position."""
    names, expected = duckdb_rows(folder, sql)
    keep = [i for i, n in enumerate(names) if n not in drop]
    got_df = df.drop(*drop) if drop else df
    assert len(got_df.columns) == len(keep), (got_df.columns, names)
    got = rows_of(got_df.collect())
    want = rows_of([tuple(r[i] for i in keep) for r in expected])
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
