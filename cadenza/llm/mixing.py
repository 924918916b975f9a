"""Mixing sources of text so that each gets its weight, repeating small ones a limited number of times.

Each source's words, in a fixed order, fill blocks of equal length. The mix consists of output shards
with a fixed number of slots; a multinomial draw says how many slots of a shard each source gets. A
source's slots, counted over all shards, go through its blocks in a pseudorandom order that visits each
block once before any comes again, and blocks and slots are joined by that index.

Only the fractions left over after whole expected slots are drawn at random, which keeps each source
within a few slots of its target in every shard. The same documents give the same mix every time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.batches import stored
from cadenza.llm.packing import word_count

WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in code point order, repeating
MOST_PASSES = 3
BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 16
LANE_WORDS = 1 << 18  # words of a source that are put in order together


@dataclass
class Source:
    name: str | None
    size: int
    blocks: int = 0
    target: float = 0.0


def set_targets(sources: list[Source], weights: tuple[float, ...], most: int) -> None:
    """Share the total size by weight; what exceeds a source's limit goes to the others by weight."""
    sources.sort(key=lambda s: (s.name is None, s.name or ""))
    open_ = {i: weights[i % len(weights)] for i in range(len(sources))}
    left = float(sum(s.size for s in sources))
    while open_:
        total = sum(open_.values())
        full = [i for i, w in open_.items() if left * w / total > most * sources[i].size]
        for i in full or open_:
            sources[i].target = float(most * sources[i].size) if full else left * open_[i] / total
        if not full:
            return
        for i in full:
            left -= sources[i].target
            del open_[i]


def shuffled(index: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(count)`` sends each index.

    Four rounds of a Feistel network over the next power of four; results outside the range go
    through it again, which keeps the mapping one to one.
    """
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(seed).integers(1, 1 << 62, 4, dtype=np.uint64)
    result = index.astype(np.uint64)
    todo = np.arange(len(result))
    while len(todo):
        left, right = result[todo] >> np.uint64(half), result[todo] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(40) & mask)
        result[todo] = left << np.uint64(half) | right
        todo = todo[result[todo] >= count]
    return result.astype(np.int64)


def draw_slots(spark: SparkSession, sources: list[Source], seed: int) -> DataFrame:
    """The mix's slots: source_no, block, shard and slot, with slots numbered within their source."""
    expected = np.array([s.target / s.size * s.blocks if s.size else 0.0 for s in sources])
    total = int(round(expected.sum()))
    share = expected / max(expected.sum(), 1e-300)
    limits = {i: (s.blocks, MOST_PASSES * s.blocks) for i, s in enumerate(sources)}

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.id.to_numpy():
                slots = min(SHARD_SLOTS, total - int(shard) * SHARD_SLOTS)
                whole = np.floor(slots * share).astype(np.int64)
                rest = slots * share - whole
                count = whole + np.random.default_rng([seed, int(shard)]).multinomial(
                    slots - whole.sum(), rest / max(rest.sum(), 1e-300)) if slots > whole.sum() else whole
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(count)),
                                    "n": count})[count > 0]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                blocks, most = limits[row.source_no]
                slot = np.arange(row.first, min(row.first + row.n, most))
                yield pd.DataFrame({"source_no": row.source_no, "shard": row.shard, "slot": slot,
                                    "block": shuffled(slot % blocks, blocks, seed + row.source_no)})

    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1)
    return (spark.range(-(-total // SHARD_SLOTS))
            .mapInPandas(draw, "shard long, source_no int, n long")
            .withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .mapInPandas(place, "source_no int, shard long, slot long, block long"))


def place_words(rows: DataFrame) -> DataFrame:
    """``rows`` (source_no, size, key) with start: the words of its source before each row."""
    lanes = rows.groupBy("source_no").agg(
        F.ceil(F.sum("size") / LANE_WORDS).alias("lanes"))
    laned = rows.join(F.broadcast(lanes), "source_no").withColumn(
        "lane", F.pmod("key", F.greatest("lanes", F.lit(1)))).drop("lanes")
    by_lane = Window.partitionBy("source_no").orderBy("lane").rowsBetween(
        Window.unboundedPreceding, -1)
    before = laned.groupBy("source_no", "lane").agg(F.sum("size").alias("held")).select(
        "source_no", "lane", F.coalesce(F.sum("held").over(by_lane), F.lit(0)).alias("before"))
    in_lane = Window.partitionBy("source_no", "lane").orderBy("key", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    return (laned.withColumn("inside", F.coalesce(F.sum("size").over(in_lane), F.lit(0)))
            .join(before, ["source_no", "lane"])
            .withColumn("start", F.col("before") + F.col("inside")).drop("lane", "before", "inside"))


def allot_words(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """What the mix takes of each document.

    Returns doc_id, size (words), source_size, target (of its source), taken (words, with repeats),
    key (a hash of doc_id and text) and passages: an array of (first, length, times), the runs of words
    that the mix takes and how often. A null or empty text has size 0 and nothing is taken of it; rows
    with a null source form the last source; repeated rows take part one by one. The number of sources
    is that of the weights' entries and is held on the driver.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                              word_count().cast("long").alias("size"),
                              F.xxhash64("doc_id", "text").alias("key")), "mix")
    sources = [Source(r.source, r.size, -(-r.size // BLOCK_WORDS))
               for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    set_targets(sources, weights, MOST_PASSES)
    numbered = spark.createDataFrame(
        [(i, s.name, s.size, s.target) for i, s in enumerate(sources)],
        "source_no int, source string, source_size long, target double")
    rows = rows.join(F.broadcast(numbered), rows.source.eqNullSafe(numbered.source)).drop("source")

    start, size, block = F.col("start"), F.col("size"), F.col("block")
    first = F.expr(f"start div {BLOCK_WORDS}")
    blocks = F.when(size > 0, F.sequence(first, F.expr(f"(start + size - 1) div {BLOCK_WORDS}")))
    pieces = place_words(rows).withColumn("block", F.explode_outer(blocks))
    begin = F.greatest(start, block * BLOCK_WORDS)
    taken = (draw_slots(spark, sources, seed).groupBy("source_no", "block")
             .agg(F.count("*").alias("times")))
    # Spark takes the slots for a small table, as they are made from a few rows; they grow with docs.
    return (pieces.join(taken.hint("merge"), ["source_no", "block"], "left")
            .withColumn("passage", F.when(F.col("times") > 0, F.struct(
                (begin - start).alias("first"),
                (F.least(start + size, (block + 1) * BLOCK_WORDS) - begin).alias("length"), "times")))
            .groupBy("source_no", "start", "key", "doc_id", "size", "source_size", "target")
            .agg(F.sort_array(F.collect_list("passage")).alias("passages"), F.count("*").alias("rows"))
            .withColumn("rows", F.when(size > 0, 1).otherwise(F.col("rows")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows")))).drop("rows", "copy")
            .withColumn("taken", F.aggregate("passages", F.lit(0).cast("long"),
                                             lambda n, p: n + p.length * p.times))
            .drop("source_no", "start"))


def mixed_texts(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """The mix as rows of ``docs``: each document as often as the mix passes over it.

    Of a pass that takes part of a document, the row's text has only the words taken, each with the
    white space after it. Columns other than text keep their values. Documents that the mix does not
    take, and empty ones, are left out.
    """
    passes = (allot_words(docs, weights, seed).where("taken > 0")
              .withColumn("pass", F.explode(F.sequence(F.lit(1), F.array_max(
                  F.transform("passages", lambda p: p.times)))))
              .select(F.col("key").alias("__key"), F.col("size").alias("__size"), F.filter(
                  "passages", lambda p: p.times >= F.col("pass")).alias("__passages")))
    texts = docs.withColumn("__key", F.xxhash64("doc_id", "text")).dropDuplicates(["__key"])
    joined = texts.join(passes, "__key").withColumn("__taken", F.aggregate(
        "__passages", F.lit(0).cast("long"), lambda n, p: n + p.length))
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    part = F.array_join(F.flatten(F.transform("__passages", lambda p: F.slice(
        words, (p.first + 1).cast("int"), p.length.cast("int")))), "")
    text = F.when(F.col("__taken") == F.col("__size"), F.col("text")).otherwise(part)
    return joined.withColumn("text", text).select(*[F.col(f"`{c}`") for c in docs.columns])
