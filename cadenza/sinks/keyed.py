"""Query-shaped tables: rows sliced by a hash of their partition key and sorted by their
clustering columns, so that a lookup of one key reads one folder.

The slice is a stored column ``bucket = pmod(xxhash64(key...), n)`` used as the directory
partition; a lookup computes the same expression on literals cast to the stored key types
(the hash of an int differs from the hash of a long), so Spark prunes to one folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"


def slice_of(key: Sequence[Column], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets))


def write_keyed(df: DataFrame, path: str, partition_key: Sequence[str],
                clustering: Sequence[str] = (), buckets: int = 64) -> None:
    """Replace the dataset at ``path`` with ``df`` laid out by key slice, sorted by key and
    clustering columns inside every file.

    The rebalance hint lets adaptive execution split a slice that holds a large share of the
    rows into several files instead of one oversized task.
    """
    sliced = df.withColumn(BUCKET, slice_of([F.col(c) for c in partition_key], buckets))
    (sliced.hint("rebalance", BUCKET)
     .sortWithinPartitions(BUCKET, *partition_key, *clustering)
     .write.mode("overwrite").partitionBy(BUCKET).parquet(path))


def _read(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(T.StructType([*schema.fields,
                                           T.StructField(BUCKET, T.IntegerType())])).parquet(path)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The whole stored table, without the slice column. Give the table's ``schema`` to read
    a table that may hold no rows."""
    return _read(spark, path, schema).drop(BUCKET)


def lookup_keyed(spark: SparkSession, path: str, key_values: dict, buckets: int = 64,
                 clustering: Sequence[str] = (),
                 schema: T.StructType | None = None) -> DataFrame:
    """Rows of one partition key, reading only that key's slice, in clustering order."""
    table = _read(spark, path, schema)
    types = {f.name: f.dataType for f in table.schema.fields}
    literals = [F.lit(v).cast(types[k]) for k, v in key_values.items()]
    cond = F.col(BUCKET) == slice_of(literals, buckets)
    for (k, v), lit in zip(key_values.items(), literals):
        cond = cond & (F.col(k).isNull() if v is None else F.col(k) == lit)
    rows = table.where(cond).drop(BUCKET)
    return rows.orderBy(*clustering) if clustering else rows
