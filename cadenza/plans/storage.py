"""Writing the built tables out and reading them back: partitioned datasets, unpartitioned
replaces, quoted CSV extracts, position-matched appends, replace loads, bucketed facts and
JDBC publishing. Each function below writes into a fresh folder under the shared root and
returns what a reader of the written data sees.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.plans import dimensions as dims
from cadenza.plans import facts
from cadenza.plans import serving
from cadenza.plans.jobs import new_namespace, read_extract_csv
from cadenza.session import work_folder
from cadenza.sinks import files as fsink
from cadenza.sinks.small_folders import read_small_folders
from cadenza.sinks.tables import load_append, load_replace, reset_tables, write_clustered
from cadenza.sources import files as fsrc
from cadenza.specs import STAGED_STAR, WAREHOUSE_LAYOUT

SONGS_LAYOUT = "song_id string, title string, duration double, year int, artist_id string"
LAKE_FACT_LAYOUT = ("songplay_id bigint, start_time timestamp, user_id string, level string, "
                    "song_id string, artist_id string, sessionId bigint, location string, "
                    "user_agent string, year int, month int")


def read_partitioned(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A partitioned dataset read by its root with the written column types (partition
    values are parsed as those types, not inferred from folder names)."""
    return spark.read.schema(ddl).parquet(path)


def parquet_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct song tuples written partitioned by year and artist_id, read back by root."""
    path = work_folder(spark, "songs")
    fsink.write_partitioned(dims.songs_distinct(spark, folder), path, ["year", "artist_id"],
                            spread="hash")
    return read_small_folders(spark, path, T.StructType.fromDDL(SONGS_LAYOUT), ["year", "artist_id"])


def songs_write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The songs dimension written twice to one folder (the second write replaces the
    first), read back by root."""
    path = work_folder(spark, "songs")
    songs = dims.songs_distinct(spark, folder)
    for _ in range(2):
        fsink.write_partitioned(songs, path, ["year", "artist_id"], spread="hash")
    return read_small_folders(spark, path, T.StructType.fromDDL(SONGS_LAYOUT), ["year", "artist_id"])


def songplays_write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The lake fact written twice by calendar year and month, read back by root; the second
    write replaces the first, generated keys included."""
    path = work_folder(spark, "songplays")
    fact = facts.songplays_lake(spark, folder)
    for _ in range(2):
        fsink.write_partitioned(fact, path, ["year", "month"], spread="in_place")
    return read_partitioned(spark, path, LAKE_FACT_LAYOUT)


def dimension_write_replace(spark: SparkSession, folder: str) -> DataFrame:
    """artists written over an earlier dataset holding other rows, then again; read back."""
    path = work_folder(spark, "artists")
    fsink.write_parquet(dims.artists_first_seen(spark, folder), path)
    artists = dims.artists_distinct(spark, folder)
    for _ in range(2):
        fsink.write_parquet(artists, path)
    return fsrc.read_parquet(spark, path)


def event_extract_csv_write(spark: SparkSession, folder: str) -> DataFrame:
    """The 11-column extract written as quoted CSV with a header, read back as text."""
    path = work_folder(spark, "extract")
    fsink.write_csv_quoted(serving.event_extract(spark, folder), path)
    return read_extract_csv(spark, path, typed=False)


def fact_append_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """The staged fact appended twice, by column position, to an empty fact table."""
    namespace = new_namespace(spark, "facts")
    reset_tables(spark, namespace, {"songplays": STAGED_STAR["songplays"]})
    batch = facts.songplays_staged(spark, folder)
    for _ in range(2):
        load_append(spark, batch, f"{namespace}.songplays", STAGED_STAR["songplays"])
    return spark.table(f"{namespace}.songplays")


def dimension_replace(spark: SparkSession, folder: str) -> DataFrame:
    """users holding earlier rows, emptied and refilled with the distinct listener tuples,
    twice."""
    namespace = new_namespace(spark, "dims")
    reset_tables(spark, namespace, {"users": STAGED_STAR["users"]})
    table = f"{namespace}.users"
    load_append(spark, dims.users_latest(spark, folder), table)
    batch = dims.users_distinct(spark, folder)
    for _ in range(2):
        load_replace(spark, batch, table)
    return spark.table(table)


def fact_clustered_write(spark: SparkSession, folder: str, buckets: int = 32) -> DataFrame:
    """The warehouse fact stored bucketed by user_id and sorted by songplay_id."""
    namespace = new_namespace(spark, "warehouse")
    distribution, sort = WAREHOUSE_LAYOUT["songplays"]
    write_clustered(facts.songplays_warehouse(spark, folder), f"{namespace}.songplays",
                    distribution, sort, buckets)
    return spark.table(f"{namespace}.songplays")


# In-process database used to publish tables when no external database is configured.
EMBEDDED_DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def publish_jdbc(df: DataFrame, url: str, table: str, driver: str,
                 connections: int = 8) -> DataFrame:
    """Replace the database table with ``df`` and return the table as the database holds it."""
    fsink.write_jdbc(df, url, table, "overwrite", {"driver": driver}, connections)
    return (df.sparkSession.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("driver", driver).load())


def star_publish_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """The row-wise fact published twice to an in-memory embedded database table (the second
    publish replaces the first) and read back. The embedded database lives inside this Spark
    process only."""
    url = f"jdbc:derby:memory:star_{uuid.uuid4().hex[:8]};create=true"
    fact = facts.songplays_rowwise(spark, folder).checkpoint(eager=True)
    publish_jdbc(fact, url, "songplays", EMBEDDED_DERBY_DRIVER)
    back = publish_jdbc(fact, url, "songplays", EMBEDDED_DERBY_DRIVER)
    return back.select(*[F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c)
                         for c in fact.columns])


# ---------------------------------------------------------------- expected results as SQL (DuckDB)
# What a reader of the written datasets sees, over the raw tables registered as views.

SONGS_READBACK_SQL = """
SELECT DISTINCT song_id, title, duration, year, artist_id FROM song_records
"""

FACT_APPENDED_TWICE_SQL = f"""
WITH f AS ({facts.SONGPLAYS_STAGED_SQL})
SELECT * FROM f UNION ALL SELECT * FROM f
"""
