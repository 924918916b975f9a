"""Reading the raw inputs when they are kept as Parquet tables in one folder.

Each input is stored as ``<folder>/<name>.parquet``. Reads are lazy, so Catalyst prunes the
columns and pushes the filters of whatever query uses them down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.session import configure

RAW_TABLES = ("play_log", "song_records", "csv_lines", "log_arrivals", "quality_checks")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The raw input ``name`` from ``folder``."""
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def play_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "play_log")


def song_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_records")


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_lines")


def log_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_arrivals")


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quality_checks")
