"""Running a numpy function over one text column, an Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadenza.session import configure, work_folder
from cadenza.sources.tables import read_table

# Bounds of an Arrow batch. Numpy's arrays take up to a hundred times the bytes of a batch's texts.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name``, with Arrow batches of a bounded size for what follows."""
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, value)
    configure(spark)
    return read_table(spark, folder, name)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns of these names, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def with_batch_columns(df: DataFrame, column: str, schema: str,
                       compute: Callable[[pa.Array], dict[str, object]],
                       drop_input: bool = False, kind: str = "string") -> DataFrame:
    """``df`` with the columns of ``schema``, worked out by ``compute`` from a whole ``column``.

    ``compute`` gets the column's values of one batch, cast to ``kind``, and returns an array for each new column.
    Columns of ``df`` with the new names are replaced.
    """
    new = StructType.fromDDL(schema)
    source = df.withColumn("__input", F.col(column).cast(kind))
    kept = without(source, new.names + ([column] if drop_input else []))
    out = StructType([f for f in kept.schema if f.name != "__input"] + list(new))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("__input")
            made = compute(batch.column(at))
            columns = [c for i, c in enumerate(batch.columns) if i != at]
            names = [n for i, n in enumerate(batch.schema.names) if i != at]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(made[n]) for n in new.names], names=names + new.names)

    return kept.mapInArrow(apply, out)


# Rows of a table that each executor may hold whole, which takes it about 100 MB.
SMALL_ROWS = 1 << 21


def small_or_shuffled(df: DataFrame) -> DataFrame:
    """A stored table for the side of a join: sent to all executors if small, else shuffled."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read again, so later steps do not repeat it."""
    path = f"{work_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
