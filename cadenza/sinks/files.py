"""File datasets: unpartitioned and partitioned Parquet, quoted CSV, and JDBC publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cadenza.session import local_path
from cadenza.sinks.small_folders import replace_small_folders

# Options for CSV that round-trips text: every field quoted, inner quotes doubled, no
# whitespace trimming, CRLF line ends, UTF-8.
QUOTED_CSV = {"header": "true", "quoteAll": "true", "quote": '"', "escape": '"',
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
              "lineSep": "\r\n", "encoding": "UTF-8"}


def written_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet to a new ``path`` and read back, which cuts its lineage: later steps
    scan the columnar copy, and a lost executor does not send them back to the raw input."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned dataset."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str],
                      spread: str = "rebalance") -> None:
    """Replace a dataset laid out as one folder per value combination of ``by``.

    ``spread="rebalance"`` (few, large folders such as months): rows are rebalanced on the
    partition columns, so each folder gets few files while adaptive execution splits a value
    holding a large share of the rows (a busy month) over several tasks.
    ``spread="hash"`` (many small folders such as one per artist): rows are hash partitioned
    on the partition columns over all shuffle partitions, one file per folder, so the folders
    are written by every task in parallel rather than by the few tasks small data coalesces to.
    ``spread="in_place"`` (few folders, rows that are many times the input they are made from): each
    task writes its rows as it makes them, so nothing is shuffled or sorted. Rising keys take little
    room then, as only their differences are stored.
    """
    if spread == "hash":
        local = local_path(df.sparkSession, path)
        if local:
            return replace_small_folders(df, local, by)
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        laid_out = df.repartition(n, *by)
    elif spread == "in_place":
        return _write_in_place(df, path, by)
    elif spread == "rebalance":
        laid_out = df.hint("rebalance", *by)
    else:
        raise ValueError(f"unknown spread {spread!r}")
    laid_out.write.mode("overwrite").partitionBy(*by).parquet(path)


# Files that a task keeps open at once; if its rows belong to more folders, the rest is sorted first.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _write_in_place(df: DataFrame, path: str, by: Sequence[str]) -> None:
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES, "0")
    conf.set(OPEN_FILES, "24")
    try:
        df.write.mode("overwrite").option("parquet.writer.version", "v2").partitionBy(*by).parquet(path)
    finally:
        conf.set(OPEN_FILES, before)


def write_csv_quoted(df: DataFrame, path: str) -> None:
    """Write CSV with a header line and every field quoted. A line break inside a value is
    written as the file's CRLF separator; read such files back with multi-line parsing."""
    df.write.mode("overwrite").options(**QUOTED_CSV).csv(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None, connections: int = 8,
               batch_rows: int = 10000) -> None:
    """Publish a table to a relational database in parallel batched inserts.

    ``connections`` bounds the number of concurrent writers (the DataFrame is coalesced to
    it); ``truncate`` keeps the target's definition on overwrite.
    """
    opts = {"numPartitions": str(connections), "batchsize": str(batch_rows),
            "truncate": "true"}
    opts.update(properties or {})
    (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
     .options(**opts).save())
