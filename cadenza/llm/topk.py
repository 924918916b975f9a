"""Exact search for the vectors with the largest inner products.

Vectors are rounded to whole numbers, so scores are exact, and dealt into shards. Each shard builds a
KD-tree by median splits, with the tightest box around the vectors of each node. The largest score that a
box allows says which leaves a query visits first and when it can stop: as soon as no box left can beat
the k-th best found so far. Every query first searches one shard and takes its k-th score along to all
others, which then rule out most of their boxes at once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import stored

LEAF = 64
SHARD_ROWS = 1 << 16  # at most, so that a shard and its tree fit a task
QUERY_ROWS = 1 << 13  # queries searched together
NO_SCORE, NO_ID = -np.inf, np.iinfo(np.int64).max
RESULT = "query_id long, vec_id long, score long"


@dataclass
class Tree:
    """A KD-tree; node i has the children 2i + 1 and 2i + 2, and the last level are the leaves."""

    ids: np.ndarray  # leaves x LEAF, padded with NO_ID
    vectors: np.ndarray  # leaves x LEAF x dimensions
    low: np.ndarray  # nodes x dimensions
    high: np.ndarray
    least_id: np.ndarray  # nodes


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> Tree:
    """Split at the median of the widest dimension until a node fits a leaf; equal values by id."""
    depth = max(0, int(np.ceil(np.log2(max(1, len(ids)) / LEAF))))
    level = [np.argsort(ids, kind="stable")]
    low, high, least = [], [], []
    for step in range(depth + 1):
        for rows in level:
            own = vectors[rows]
            low.append(own.min(axis=0) if len(rows) else np.zeros(vectors.shape[1]))
            high.append(own.max(axis=0) if len(rows) else np.zeros(vectors.shape[1]))
            least.append(ids[rows].min() if len(rows) else NO_ID)
        if step < depth:
            halves = []
            for i, rows in enumerate(level, len(low) - len(level)):
                order = rows[np.argsort(vectors[rows, np.argmax(high[i] - low[i])], kind="stable")]
                halves += [order[:(len(rows) + 1) // 2], order[(len(rows) + 1) // 2:]]
            level = halves
    width = max(map(len, level))
    leaf_ids = np.full((len(level), width), NO_ID)
    leaf_vectors = np.zeros((len(level), width, vectors.shape[1]), vectors.dtype)
    for i, rows in enumerate(level):
        leaf_ids[i, :len(rows)], leaf_vectors[i, :len(rows)] = ids[rows], vectors[rows]
    return Tree(leaf_ids, leaf_vectors, np.array(low), np.array(high), np.array(least))


def search_tree(tree: Tree, query_ids: np.ndarray, queries: np.ndarray, k: int,
                bound_score: np.ndarray, bound_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's k best that come before its bound; NO_ID where there are fewer.

    A vector comes before another with a higher score, or the same score and a smaller id.
    """
    count = len(queries)
    best_id = np.concatenate([np.full((count, k - 1), NO_ID), bound_id[:, None]], axis=1)
    best = np.concatenate([np.full((count, k - 1), NO_SCORE), bound_score[:, None]], axis=1)
    best, best_id = np.sort(best, axis=1)[:, ::-1].copy(), np.sort(best_id, axis=1).copy()

    # Largest score in each box, from the root down; boxes below a ruled-out one are not looked at.
    leaves, exact = len(tree.ids), queries.dtype != object
    if exact:
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        allowed, first, alive = np.full((count, leaves), NO_SCORE), 0, np.ones((count, 1), bool)
        while True:
            nodes = slice(first, first + alive.shape[1])
            most = up @ tree.high[nodes].T + down @ tree.low[nodes].T
            alive &= (most > bound_score[:, None]) | (
                (most == bound_score[:, None]) & (tree.least_id[nodes] < bound_id[:, None]))
            if alive.shape[1] == leaves:
                allowed[alive] = most[alive]
                break
            first, alive = 2 * first + 1, np.repeat(alive, 2, axis=1)
    else:
        allowed = np.full((count, leaves), np.inf)
    leaf_least = tree.least_id[-leaves:]
    order = np.lexsort((np.broadcast_to(leaf_least, allowed.shape), -allowed), axis=-1)

    active = np.arange(count)
    for turn in range(leaves):
        leaf = order[active, turn]
        most = allowed[active, leaf]
        worst, worst_id = best[active, -1], best_id[active, -1]
        # Later leaves allow no more, but one that allows as much may hold a smaller id.
        active, leaf = active[(most > NO_SCORE) & (most >= worst)], leaf[
            (most > NO_SCORE) & (most >= worst)]
        if not len(active):
            break
        open_ = (allowed[active, leaf] > best[active, -1]) | (leaf_least[leaf] < best_id[active, -1])
        at, leaf = active[open_], leaf[open_]
        for part in range(0, len(at), 512):
            a, b = at[part:part + 512], leaf[part:part + 512]
            scores = np.matmul(tree.vectors[b], queries[a][:, :, None])[:, :, 0]
            ids = tree.ids[b]
            own = (ids == NO_ID) | (ids == query_ids[a][:, None])
            scores = np.where(own, NO_SCORE, scores)
            ids = np.where(own, NO_ID, ids)
            scores, ids = np.concatenate([best[a], scores], 1), np.concatenate([best_id[a], ids], 1)
            top = np.lexsort((ids, -scores), axis=-1)[:, :k]
            best[a] = np.take_along_axis(scores, top, 1)
            best_id[a] = np.take_along_axis(ids, top, 1)
    return best_id, best


def _matrix(vectors: pd.Series, width: int, exact: bool) -> np.ndarray:
    """Whole numbers as doubles if these hold all products exactly, else as Python's integers."""
    matrix = np.zeros((len(vectors), width), float if exact else object)
    for i, vector in enumerate(vectors):
        matrix[i, :len(vector)] = vector if exact else [int(x) for x in vector]
    return matrix


def _rounded(vector: np.ndarray, scale: int) -> np.ndarray | list[int]:
    """floor(scale * x) of each component; doubles as large as 2**53 are whole numbers already."""
    if np.abs(vector).max(initial=0) < 2.0 ** 1000:
        return np.floor(vector * scale)
    return [int(x) * scale if abs(x) >= 2.0 ** 53 else math.floor(x * scale) for x in vector.tolist()]


def _each(count: int) -> F.Column:
    """A row for each number below ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def top_products(vectors: DataFrame, is_query: F.Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row that ``is_query`` picks, the k other rows with the largest inner product.

    ``vectors`` has vec_id and embedding; each component x counts as floor(scale * x). Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller vec_id. Rows take no part without a vec_id,
    or if the vector is null or has a component that is null or not finite. A shorter vector is filled up with zeros. Repeated rows are one. Scores beyond 64 bits
    become the largest or smallest such number. Other columns are ignored.
    """
    component = F.col("embedding").cast("array<double>")
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(F.forall(
        component, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))
    ).select(F.col("vec_id").cast("long").alias("vec_id"), component.alias("v"), is_query.alias("asks"))
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    tasks = 4 * vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(1, -(-count // SHARD_ROWS), min(tasks, count // 1024))
    blocks = max(1, -(-asking // QUERY_ROWS))

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        shard, asked = (t.assign(v=[_rounded(v, scale) for v in t.v]) for t in (shard, asked))
        shard = shard[~pd.Series([(i, tuple(v)) for i, v in zip(shard.vec_id, shard.v)]).duplicated()
                      .to_numpy()]
        width = max(max(map(len, shard.v)), max(map(len, asked.v)))
        largest = [max(abs(int(x)) for v in t.v for x in (min(v, default=0), max(v, default=0)))
                   for t in (shard, asked)]
        exact = max(width, 1) * largest[0] * largest[1] < 1 << 53
        tree = build_tree(shard.vec_id.to_numpy(), _matrix(shard.v, width, exact))
        known = asked.kth_score.notna().to_numpy()
        ids, scores = search_tree(
            tree, asked.query_id.to_numpy(), _matrix(asked.v, width, exact), k,
            np.where(known, asked.kth_score.fillna(0).astype(float), NO_SCORE),
            np.where(known, asked.kth_id.fillna(0).astype("int64"), NO_ID))
        found = (ids != NO_ID) & (ids != np.where(known, asked.kth_id.fillna(0), NO_ID)[:, None])
        limit = np.iinfo(np.int64)
        return pd.DataFrame({"query_id": np.repeat(asked.query_id.to_numpy(), k)[found.ravel()],
                             "vec_id": ids[found],
                             "score": [min(max(int(s), limit.min), limit.max) for s in scores[found]]})

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    asked = stored(rows.where("asks").select(
        F.col("vec_id").alias("query_id"), "v", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards))
        .alias("home"), F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(blocks)).alias("block")),
        "queries")
    dealt = rows.select("vec_id", "v", shard.alias("shard"),
                        _each(blocks).alias("block"))

    def searched(queries: DataFrame) -> DataFrame:
        return dealt.groupBy("shard", "block").cogroup(
            queries.groupBy("shard", "block")).applyInPandas(search, RESULT)

    none = F.lit(None).cast("long")
    first = stored(searched(asked.withColumns(
        {"shard": F.col("home"), "kth_score": none, "kth_id": none})), "first")
    place = F.struct((-F.col("score")).alias("minus"), "vec_id")
    ranked = F.sort_array(F.collect_set(place))
    kth = first.groupBy("query_id").agg(F.get(ranked, F.lit(k - 1)).alias("kth")).select(
        "query_id", (-F.col("kth.minus")).alias("kth_score"), F.col("kth.vec_id").alias("kth_id"))
    others = asked.join(kth, "query_id", "left").withColumn(
        "shard", _each(shards)).where("shard != home")
    return (first.union(searched(others)).groupBy("query_id")
            .agg(F.slice(ranked, 1, k).alias("best"))
            .select("query_id", F.posexplode("best").alias("at", "row"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("row.vec_id").alias("vec_id"),
                    (-F.col("row.minus")).alias("score")))
