"""Similarity join of documents on word n-grams, with exact filters before full sets are compared.

Two sets that share enough shingles differ in few. So if the shingles of a set are put in one order for
all sets, the rarest first, linked sets share a shingle among their first ones, the prefix. Sets that meet
on a prefix shingle stay candidates if their sizes, the position of that shingle, and the shingles left
after it allow enough in common. Candidates are compared on full sets in one place, so a pair that meets on
many shingles is compared once.

Counting how rare shingles are takes a shuffle of them all. Most documents are spared that: a linked set
consists of shared shingles but for a few, and a fixed quarter of all shingles is enough to see that a set
has too many of its own. This loses no link.

Until full sets are compared, a shingle is known by 32 bits of its hash, which halves what is shuffled. Where
two shingles have the same bits they only look shared, which can add candidates but take none away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import small_or_shuffled, stored, with_batch_columns
from cadenza.llm.near_dups import connect_groups, search, set_links, shingle_sets, whole_groups
from cadenza.llm.words import mixed

QUARTER = np.uint64(1 << 62)  # hashes below it are the quarter of shingles used for screening
CLASSES = 16  # the shingles after a prefix shingle are counted by class, for the suffix filter
BUCKET_ROWS = 2048
CLUSTER_ROWS = 2048
ROW_SHINGLES = 1000  # a set counts as one more row of a group for each so many shingles
SHIFT = 32  # lower bits of a shingle's hash left out until full sets are compared
SMALL = 6
OTHER = np.uint64(0xA0761D6478BD642F)


def _lists(sets: list[np.ndarray], bits: int = 64) -> pa.Array:
    """One list of signed values for each set: whole hashes, or the lower ``bits`` of them."""
    values = np.concatenate([*sets, np.zeros(0, np.uint64)]).astype(f"u{bits // 8}").view(f"i{bits // 8}")
    return pa.ListArray.from_arrays(np.cumsum([0] + [len(s) for s in sets], dtype=np.int32), values)


def _screened(texts: pa.Array, size: int) -> dict[str, object]:
    """Of each text's set: its size, two hashes of the whole, and the shingles used for screening."""
    sets = shingle_sets(texts, size)
    return {"n_shingles": np.array([len(s) for s in sets], np.int64),
            "set_a": np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
            "set_b": np.array([mixed(s ^ OTHER).sum(dtype=np.uint64) for s in sets],
                              np.uint64).view(np.int64),
            # All of these are below the quarter, so their upper two bits tell nothing.
            "screen": _lists([s[:np.searchsorted(s, QUARTER)] >> np.uint64(30) for s in sets], 32)}


def _missing(n: str, percent: int) -> F.Column:
    """How many shingles of a set of ``n`` a linked set can lack."""
    return F.expr(f"{n} - ({percent} * {n} + 99) div 100")


def without_loners(sets: DataFrame, percent: int) -> DataFrame:
    """The nodes of ``sets`` that other sets may be linked with.

    A shingle of a set counts as shared if any other set has it.
    """
    pieces = sets.select("node", F.explode("screen").alias("shingle"))
    shared = stored(pieces.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
                    .select("shingle"), "shared")
    hits = pieces.join(small_or_shuffled(shared), "shingle").groupBy("node").agg(F.count("*").alias("hits"))
    enough = F.coalesce("hits", F.lit(0)) >= F.col("size") - _missing("n_shingles", percent)
    return sets.select("node", "n_shingles", F.size("screen").alias("size")).join(hits, "node", "left").where(enough).select("node").distinct()


def prefix_rows(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """For each shingle of a set's prefix that others have: key, node, n and counts of what follows.

    ``ranked`` holds a set's shared shingles, the rarest first; those of its own come before them.
    """
    for batch in batches:
        made: list[tuple[np.ndarray, ...]] = []
        for node, n, ranked in zip(batch["node"].to_pylist(), batch["n"].to_pylist(), batch["ranked"]):
            length = n - -(-percent * n // 100) + 1 - (n - len(ranked))
            if length < 1:
                continue
            shingles = ranked.values.field("shingle").to_numpy(zero_copy_only=False)
            classes = np.arange(CLASSES) == (shingles[:, None] & (CLASSES - 1))
            rest = classes.sum(axis=0) - np.cumsum(classes[:length], axis=0)
            keys = shingles[:length].astype(np.int64)
            made.append((keys, np.full(len(keys), node), np.full(len(keys), n), rest.astype("<i4")))
        if made:
            key, node, n, rest = map(np.concatenate, zip(*made))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(node), pa.array(n),
                 pa.array([r.tobytes() for r in rest], pa.binary())], names=["key", "node", "n", "rest"])


def candidate_links(rows: pd.DataFrame, percent: int) -> np.ndarray:
    """Links that connect the candidates of each group of ``rows`` that met on one prefix shingle.

    The shingle counts as the first that a pair has in common: where it is not, the pair also meets on
    the first. So only the shingles after it can add to what the two share.
    """
    ids, n = rows.node.to_numpy(), rows.n.to_numpy()
    rest = np.frombuffer(b"".join(rows.rest), "<i4").reshape(-1, CLASSES)
    left = rest.sum(axis=1)

    def close(a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
        least = -(-percent * (n[a] + n[b]) // (100 + percent))
        fine = 100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])  # length
        fine &= 1 + np.minimum(left[a], left[b]) >= least  # position
        at = np.flatnonzero(fine)
        first = rest[a[at]] if isinstance(a, np.ndarray) else rest[a]
        fine[at] = 1 + np.minimum(first, rest[b[at]]).sum(axis=1) >= least[at]  # suffix
        return fine

    group = rows[["key", "p", "q"]].to_numpy(np.int64)
    starts = np.append(0, 1 + np.flatnonzero((group[1:] != group[:-1]).any(axis=1)))
    ends = np.append(starts[1:], len(rows))
    size, end = np.repeat(ends - starts, ends - starts), np.repeat(ends, ends - starts)
    links = []
    for step in range(1, SMALL):  # small groups, all at once
        a = np.flatnonzero((size <= SMALL) & (np.arange(len(rows)) + step < end))
        a = a[close(a, a + step)]
        links.append(np.stack([ids[a], ids[a + step]], axis=1))
    for a, b in zip(starts[ends - starts > SMALL], ends[ends - starts > SMALL]):
        found = list(search(b - a, lambda i, others: close(a + i, a + others)))
        links.append(ids[a + np.array(found, np.int64).reshape(-1, 2)])
    return np.unique(np.concatenate(links), axis=0)


def candidate_clusters(full: DataFrame, percent: int) -> DataFrame:
    """(node, component) for sets (node, set_a, n, shingles) that prefixes and filters connect."""
    items = full.select("node", "set_a", "n", F.explode("shingles").alias("shingle")).withColumn(
        "shingle", F.shiftright("shingle", SHIFT).cast("int"))
    counts = stored(items.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1"), "counts")
    ranked = items.join(small_or_shuffled(counts), "shingle").groupBy("node", "set_a", "n").agg(
        F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("ranked"))
    prefixes = stored(ranked.select("node", "n", "ranked").mapInArrow(
        lambda batches: prefix_rows(batches, percent), "key long, node long, n long, rest binary"),
        "prefixes")
    shared = stored(prefixes.groupBy("key").agg(
        F.count("*").alias("members"), F.min("node").alias("centre")).where("members > 1"), "keys")
    met = stored(prefixes.join(shared, "key"), "met")

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches):
            yield pd.DataFrame(candidate_links(rows, percent), columns=["a", "b"])

    def link(rows: DataFrame) -> DataFrame:
        return (rows.distinct().join(met.select("key", "node", "n", "rest"), ["key", "node"])
                .repartition("key", "p", "q").sortWithinPartitions("key", "p", "q")
                .mapInPandas(within, "a long, b long"))

    return connect_groups(met.select("key", "node", "members", "centre"), BUCKET_ROWS, link)


def join_similar(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Each row's doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Documents are linked if the intersection of their sets of word shingles has at least ``percent`` of
    the union. A text with fewer words than a shingle has one shingle of all its words. Texts that are
    null or have no words are linked with nothing. Rows that share a doc_id count as one document, linked
    if any of their texts is; without a doc_id a row has no component. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    same = ["n_shingles", "set_a", "set_b"]
    # Worked out twice, since the screening shingles take far more room than the rest.
    screened = with_batch_columns(docs, "text", "n_shingles long, set_a long, set_b long, screen array<int>",
                                  lambda texts: _screened(texts, shingle_words), True)
    made = stored(screened.select("doc_id", *same), "sets")
    sets = stored(screened.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(
        F.min("doc_id").alias("node"), F.first("screen").alias("screen")), "distinct-sets")

    def whole(texts: pa.Array) -> dict[str, object]:
        sets = shingle_sets(texts, shingle_words)
        return {"n": np.array([len(s) for s in sets], np.int64), "shingles": _lists(sets),
                "set_a": np.array([mixed(s).sum(dtype=np.uint64) for s in sets],
                                  np.uint64).view(np.int64)}

    social = small_or_shuffled(stored(without_loners(sets, percent), "social"))
    chosen = docs.withColumnRenamed("doc_id", "node").join(social, "node")
    full = stored(with_batch_columns(chosen, "text", "n long, set_a long, shingles array<long>",
                                     whole, True).where("n > 0").dropDuplicates(["node", "set_a"]), "full")
    clusters = stored(candidate_clusters(full, percent).withColumnRenamed("component", "key"), "clusters")
    weight = F.greatest(F.count("*"), F.ceil(F.sum("n") / ROW_SHINGLES))
    members = stored(clusters.join(full, "node").groupBy("key").agg(
        weight.alias("members"), F.min("node").alias("centre")), "members")

    def confirm(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found = list(set_links(list(group.shingles), percent))
        return pd.DataFrame(group.node.to_numpy()[np.array(found, np.int64).reshape(-1, 2)],
                            columns=["a", "b"])

    def link(rows: DataFrame) -> DataFrame:
        return (rows.join(full.select("node", "shingles"), "node").groupBy("key", "p", "q")
                .applyInPandas(confirm, "a long, b long"))

    # Copies of a set, and rows that share a doc_id, are connected from the start.
    copies = made.where("n_shingles > 0").join(sets.select(*same, "node"), same).where(
        "doc_id != node").select("doc_id", "node")
    linked = stored(connect_groups(clusters.join(members, "key"), CLUSTER_ROWS, link, copies), "linked")
    return made.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
