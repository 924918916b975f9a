"""Finding near copies: documents whose sets of word shingles are alike.

Each distinct set of shingles gets a MinHash signature of b-bit symbols. Signatures within a threshold
of differing symbols are found by a multi-index join: the signature is cut into chunks, and by the
pigeonhole principle two signatures that differ in few symbols have a chunk that differs in at most one.
So every chunk is looked up with each of its symbols left out in turn. Documents that meet this way and
have signatures within the threshold form clusters; inside a cluster links are confirmed on full sets.

Exact copies are one set from the start. Neither step writes out all pairs of a group: a search from one
document to the next passes over those already reached, and gives one link for each. Large groups are
cut into blocks, so a task's memory has a bound. One member, the centre, is in all blocks of its group; as
a rule it connects them, and the work grows with the group's size. Only groups that are still apart after
that have their blocks compared with each other, each pair as a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import stored, with_batch_columns
from cadenza.llm.components import components
from cadenza.llm.words import find_words, hash_slices, mixed, windows

CHUNKS, CHUNK = 16, 5
SYMBOLS = CHUNKS * CHUNK
# Two errors in every chunk need 32 differing symbols, so all signatures within the limit meet. At a
# similarity of 0.80 the number is 15.9 on average with a deviation of 3.6, and one pair in 33,000 exceeds
# the limit. What the limit lets in is still confirmed on full sets.
CLUSTER_ERRORS = 2 * CHUNKS - 1
BUCKET_ROWS = 2048
CLUSTER_ROWS = 2048
ROW_SHINGLES = 1000  # a set counts as one more row of a cluster for each so many shingles
SMALL = 6

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
FACTORS = np.random.default_rng(9).integers(1, 1 << 63, SYMBOLS, dtype=np.uint64) | np.uint64(1)

FINGERPRINTS = "n_shingles long, set_a long, set_b long, signature binary"


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its word shingles, with A-Z in lower case.

    A text with fewer words than ``size`` has one shingle, of all its words; without words it has none.
    """
    words = find_words(texts)
    hashes = hash_slices(LOWER[words.data], words.starts, words.ends)
    rolled, at = windows(words, hashes, size)
    bounds = np.searchsorted(at, words.first)
    sets = [np.unique(rolled[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    count = np.diff(words.first)
    for short in range(1, size):
        rolled, at = windows(words, hashes, short)
        for i in np.flatnonzero(count == short):
            sets[i] = rolled[np.searchsorted(at, words.first[i]):][:1]
    return sets


def fingerprints(texts: pa.Array, size: int) -> dict[str, object]:
    """Size, two hashes and signature of each text's set; texts without words get no signature."""
    sets = shingle_sets(texts, size)
    count = np.array([len(s) for s in sets], np.int64)
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    full = np.flatnonzero(count)
    starts = (np.cumsum(count) - count)[full]
    set_a, set_b = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
    signature = np.zeros((len(full), SYMBOLS), np.uint8)
    if len(full):
        set_a[full] = np.add.reduceat(mixed(values), starts)
        set_b[full] = np.add.reduceat(mixed(values ^ FACTORS[0]), starts)
        for i, factor in enumerate(FACTORS):
            least = np.minimum.reduceat((values * factor) >> np.uint64(20), starts)
            signature[:, i] = mixed(least) >> np.uint64(56)
    rows: list[bytes | None] = [None] * len(sets)
    for i, row in zip(full, signature):
        rows[i] = row.tobytes()
    return {"n_shingles": count, "set_a": set_a.view(np.int64), "set_b": set_b.view(np.int64),
            "signature": pa.array(rows, pa.binary())}


def search(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links (first, reached) that connect what ``near`` connects, at most one for each item.

    ``near(i, others)`` tells which of the others item i is linked with.
    """
    left = np.arange(count)
    while len(left) > 1:
        first, left = int(left[0]), left[1:]
        queue = [first]
        while queue and len(left):
            close = near(queue.pop(), left)
            found = left[close].tolist()
            yield from ((first, i) for i in found)
            queue += found
            left = left[~close]


def _signature_links(rows: pd.DataFrame) -> np.ndarray:
    """Links between signatures of one bucket that are within the limit; rows are sorted by bucket."""
    ids = rows.node.to_numpy()
    signature = np.frombuffer(b"".join(rows.signature), np.uint8).reshape(-1, SYMBOLS)
    bucket = rows[["key", "p", "q"]].to_numpy(np.int64)
    starts = np.append(0, 1 + np.flatnonzero((bucket[1:] != bucket[:-1]).any(axis=1)))
    ends = np.append(starts[1:], len(rows))
    size = np.repeat(ends - starts, ends - starts)
    end = np.repeat(ends, ends - starts)
    links = []
    for step in range(1, SMALL):  # small buckets, all at once
        a = np.flatnonzero((size <= SMALL) & (np.arange(len(rows)) + step < end))
        a = a[(signature[a] != signature[a + step]).sum(axis=1) <= CLUSTER_ERRORS]
        links.append(np.stack([ids[a], ids[a + step]], axis=1))
    for a, b in zip(starts[ends - starts > SMALL], ends[ends - starts > SMALL]):
        own = signature[a:b]
        found = list(search(b - a, lambda i, others: (
            own[others] != own[i]).sum(axis=1) <= CLUSTER_ERRORS))
        links.append(ids[a + np.array(found, np.int64).reshape(-1, 2)])
    return np.unique(np.concatenate(links), axis=0)


def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, sorted by key, p and q, cut so that rows equal in these stay together."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch.iloc[-1]
        open_ = ((batch.key == last.key) & (batch.p == last.p) & (batch.q == last.q)).to_numpy()
        if not open_.all():
            yield pd.concat([*held, batch[~open_]])
            held = []
        held.append(batch[open_])
    if held:
        yield pd.concat(held)


def _bucket_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in whole_groups(batches):
        yield pd.DataFrame(_signature_links(rows), columns=["a", "b"])


def _blocks(limit: int) -> F.Column:
    return F.ceil(F.col("members") / limit).cast("int")


def _own_block(limit: int) -> F.Column:
    return F.pmod(F.xxhash64("node"), _blocks(limit)).cast("int")


def _single_blocks(rows: DataFrame, limit: int) -> DataFrame:
    """Each row once, in its block p = q of its group, and the group's centre in all of them."""
    places = F.when(F.col("node") == F.col("centre"), F.sequence(F.lit(0), _blocks(limit) - 1)
                    ).otherwise(F.array(_own_block(limit)))
    return rows.select("key", "node", F.explode(places).alias("p")).withColumn("q", F.col("p"))


def _block_pairs(rows: DataFrame, limit: int) -> DataFrame:
    """Each row once for every other block of its group; p and q are the two blocks."""
    own, other = _own_block(limit), F.col("other")
    return (rows.withColumn("other", F.explode(F.sequence(F.lit(0), _blocks(limit) - 1)))
            .where(own != other)
            .select("key", "node", F.least(own, other).alias("p"), F.greatest(own, other).alias("q")))


def connect_groups(rows: DataFrame, limit: int, link: Callable[[DataFrame], DataFrame],
                   known: DataFrame | None = None) -> DataFrame:
    """(node, component) for what is linked inside groups, and by the links ``known``.

    ``rows`` has a group's key and node, the group's number of members and its centre. ``link`` gets
    rows (key, node, p, q) and returns links that connect what belongs together among the rows with
    the same key, p and q. No more than twice ``limit`` rows, on average, are searched together.
    """
    links = link(_single_blocks(rows, limit))
    found = components(links if known is None else links.union(known))
    large = rows.where(F.col("members") > limit)
    place = F.coalesce("component", "node")
    apart = stored(large.join(found, "node", "left").groupBy("key")
                   .agg(F.min(place).alias("least"), F.max(place).alias("most"))
                   .where("least != most").select("key"), "apart")
    if apart.isEmpty():
        return found
    return components(link(_block_pairs(large.join(apart, "key"), limit)).union(found))


def signature_clusters(sets: DataFrame) -> DataFrame:
    """(node, component) for sets (node, signature) whose signatures are connected."""
    at = "i div {c} * {c}".format(c=CHUNK)
    keys = sets.select("node", F.explode(F.expr(
        f"transform(sequence(0, {SYMBOLS - 1}), i -> xxhash64(i, "
        f"substring(signature, {at} + 1, i % {CHUNK}), "
        f"substring(signature, i + 2, {CHUNK} - 1 - i % {CHUNK})))")).alias("key"))
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("members"), F.min("node").alias("centre"))
                    .where("members > 1"), "keys")
    met = stored(keys.join(shared, "key"), "met")

    def link(rows: DataFrame) -> DataFrame:
        return (rows.join(sets, "node").select("key", "p", "q", "node", "signature")
                .repartition("key", "p", "q").sortWithinPartitions("key", "p", "q")
                .mapInPandas(_bucket_links, "a long, b long"))

    return connect_groups(met, BUCKET_ROWS, link)


def set_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets whose intersection has at least ``percent`` of their union."""
    size = np.array([len(s) for s in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    state = {"rows": np.arange(len(sets)), "places": places, "starts": np.cumsum(size) - size}
    own = np.split(places, np.cumsum(size)[:-1])

    def near(i: int, others: np.ndarray) -> np.ndarray:
        if 2 * len(others) < len(state["rows"]):  # most are reached: search what is left
            state["rows"], state["places"] = others, np.concatenate([own[j] for j in others])
            state["starts"] = np.cumsum(size[others]) - size[others]
        mark = np.zeros(len(values), np.int32)
        mark[own[i]] = 1
        common = np.add.reduceat(mark[state["places"]], state["starts"])
        common = common[np.searchsorted(state["rows"], others)]
        return 100 * common >= percent * (size[i] + size[others] - common)

    return search(len(sets), near)


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Each row's doc_id, n_shingles and component_id, and whether it is kept.

    Documents are linked if the intersection of their shingle sets has at least ``percent`` of the union;
    component_id is the smallest doc_id that links lead to, and a document is kept if that is its own.
    Texts that are null or have no words are linked with nothing. Rows that share a doc_id count as one
    document; without a doc_id a row is kept and has no component. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    made = stored(with_batch_columns(docs, "text", FINGERPRINTS,
                                     lambda texts: fingerprints(texts, shingle_words), True), "prints")
    same = ["n_shingles", "set_a", "set_b"]
    sets = stored(made.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature")), "sets")

    clusters = stored(signature_clusters(sets.select("node", "signature"))
                      .withColumnRenamed("component", "key"), "clusters")
    # A doc_id may have several sets, and all its texts are compared: each counts.
    weight = F.greatest(F.count("*"), F.ceil(F.sum("n_shingles") / ROW_SHINGLES))
    members = stored(clusters.join(sets.select("node", "n_shingles"), "node").groupBy("key").agg(
        weight.alias("members"), F.min("node").alias("centre")), "members")

    def confirm(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sets = shingle_sets(pa.array(group.text, pa.string()), shingle_words)
        full = np.flatnonzero([len(s) for s in sets])  # a doc_id with a text may have a row without
        found = list(set_links([sets[i] for i in full], percent))
        ids = group.node.to_numpy()[full[np.array(found, np.int64).reshape(-1, 2)]]
        return pd.DataFrame(ids, columns=["a", "b"])

    def link(rows: DataFrame) -> DataFrame:
        return (rows.join(docs.withColumnRenamed("doc_id", "node"), "node")
                .groupBy("key", "p", "q").applyInPandas(confirm, "a long, b long"))

    # Rows that share a doc_id connect the sets they have.
    repeated = made.where("n_shingles > 0").join(
        sets.select(*same, "node"), same).where("doc_id != node").select("doc_id", "node")
    linked = stored(connect_groups(clusters.join(members, "key"), CLUSTER_ROWS, link, repeated), "linked")
    component = F.coalesce("component", "doc_id")
    return made.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id.

    Of rows that share a doc_id one stays; rows without a doc_id all stay. All columns are kept.
    """
    kept = near_copies(docs, shingle_words, percent).where("kept AND doc_id IS NOT NULL").select("doc_id")
    return (docs.join(stored(kept.distinct(), "kept"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id IS NULL")))
