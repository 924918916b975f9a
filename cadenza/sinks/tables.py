"""Catalog tables: namespaces, reset, append and replace loads.

Built-in Parquet tables cannot be updated in place, and an overwrite deletes the old files
before the new ones are written, so a failing load would leave a table empty. A replace load
therefore writes the converted batch to a fresh folder first (any value that does not convert
fails the job there, with the table untouched) and then points the table at that folder, which
empties and refills it in one catalog change. Appends go through Spark's job commit, so a
failed append adds nothing.

The folder before stays for queries that still read it. Older ones are removed if this process
wrote them; folders of other processes are left to whoever looks after the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators.conform import conform
from cadenza.specs import TableSpec


# Earlier contents of a table that stay after a replace load.
KEPT_VERSIONS = 1
# Folders that replace loads of this process wrote, by table, oldest first.
_written_versions: dict[str, list[str]] = {}


def _quote(path: str) -> str:
    return path.replace("'", "\\'")


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{_quote(location)}'")


def namespace_location(spark: SparkSession, namespace: str) -> str:
    return spark.catalog.getDatabase(namespace).locationUri


def register_external(spark: SparkSession, namespace: str, paths: Mapping[str, str]) -> None:
    """Expose existing Parquet datasets as tables of ``namespace``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for name, path in paths.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} USING parquet "
                  f"LOCATION '{_quote(path)}'")


def reset_tables(spark: SparkSession, namespace: str, specs: Mapping[str, TableSpec],
                 drop: bool = True) -> None:
    """Create the namespace's tables empty; with ``drop``, drop existing ones first."""
    root = namespace_location(spark, namespace).rstrip("/")
    for name, spec in specs.items():
        if drop:
            spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
        location = f"{root}/{name}/v-{uuid.uuid4().hex[:12]}"
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} ({cols}) USING parquet "
                  f"LOCATION '{_quote(location)}'")


def spec_of(spark: SparkSession, table: str, base: TableSpec | None = None) -> TableSpec:
    """The table's stored schema as a TableSpec, keeping base's key and required columns."""
    schema = spark.table(table).schema
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    if base is None:
        return TableSpec(table, ddl)
    return TableSpec(table, ddl, base.key, base.required, base.max_lengths)


def load_append(spark: SparkSession, df: DataFrame, table: str,
                spec: TableSpec | None = None) -> None:
    """Append a query result, matching columns to the table's by position and converting to
    its types. A value that does not convert fails the job and nothing is added."""
    rows = conform(df, spec_of(spark, table, spec), by_position=True)
    rows.write.insertInto(table)


def load_replace(spark: SparkSession, df: DataFrame, table: str,
                 spec: TableSpec | None = None, by_position: bool = True,
                 exponent_text: bool = False) -> None:
    """Empty the table and fill it with a query result, atomically from a reader's view.

    The converted rows are written to a new folder first; only after that job succeeds is
    the table pointed at it, so a bad value leaves the previous contents in place.
    """
    rows = conform(df, spec_of(spark, table, spec), by_position=by_position,
                   exponent_text=exponent_text)
    namespace, name = table.split(".", 1)
    target = (f"{namespace_location(spark, namespace).rstrip('/')}/{name}/"
              f"v-{uuid.uuid4().hex[:12]}")
    rows.write.parquet(target)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{_quote(target)}'")
    spark.sql(f"REFRESH TABLE {table}")
    versions = _written_versions.setdefault(table, [])
    versions.append(target)
    while len(versions) > 1 + KEPT_VERSIONS:
        _remove_folder(spark, versions.pop(0))


def _remove_folder(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_clustered(df: DataFrame, table: str, distribution: str | None,
                    sort: tuple[str, ...], buckets: int = 32) -> None:
    """Store a table co-located by its distribution column and sorted by its sort columns.

    With a distribution column the table is bucketed (all rows of one value in one bucket,
    each bucket file sorted), so later joins and per-value reads on it skip the shuffle. Rows are
    grouped by bucket first, which gives about one file for each bucket however many tasks made
    the rows; adaptive execution splits a bucket that holds a large share over several tasks. A
    sort-only table is range partitioned and sorted, which keeps files in key order.
    """
    if distribution:
        (df.hint("rebalance", buckets, distribution).write.mode("overwrite")
         .bucketBy(buckets, distribution).sortBy(*sort)
         .format("parquet").saveAsTable(table))
    else:
        df.orderBy(*sort).write.mode("overwrite").format("parquet").saveAsTable(table)
