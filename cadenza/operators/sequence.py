"""Dense sequence keys: 1, 2, 3, ... without gaps in a stated order, computed in parallel.

A global ``row_number`` window would pull every row into one task. Instead the rows are range
partitioned on the order, numbered inside each partition, and shifted by the row counts of the
partitions before them. The counts table has one row per partition, so broadcasting it is
bounded by the partition count, not by the data.

Range boundaries come from sampling the input, and the input's order inside partitions is not
fixed after a shuffle, so two evaluations may cut the ranges differently. The numbered rows are
therefore checkpointed once (to the shared checkpoint folder) and both the counts and the final
rows are read from that one copy; the checkpoint also survives the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def dense_sequence(df: DataFrame, order: Sequence[Column | str], start: int = 1,
                   name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start + the row's position in ``order`` (ties numbered consecutively)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    # Rows equal in the whole order are interchangeable; a random last key spreads a large
    # group of such copies over several range partitions instead of one task.
    spread = df.withColumn("_tie", F.rand(seed=17))
    order = order + [F.col("_tie")]
    shared_root(spark)
    ranged = (spread.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS)
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                            .alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select(
        (F.lit(start).cast("bigint") + F.col("_offset") + local).alias(name),
        *[F.col(f"`{c}`") for c in df.columns])
