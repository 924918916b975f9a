"""Scoring the quality of texts with word vectors learned from the corpus.

Word vectors come from random indexing: every token has a fixed sparse random vector, and a token's word
vector is the sum of those of its neighbours over the whole corpus. Tokens are runs of letters and digits
or runs of marks, and share a table of fixed size by hash, so the sums of any corpus fit the same space.
A text is the mean of its tokens' vectors. A network with one hidden layer learns from labelled texts, and
a temperature, fitted on labelled texts that it has not learned from, makes its outputs probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import with_batch_columns
from cadenza.llm.words import SPACE, hash_slices, text_bytes

TABLE_BITS = 14
DIMENSIONS = 32
NEIGHBOURS = (1, 2)
HIDDEN = 32
LABELLED_ROWS = 20_000  # labelled texts learned from, at most; chosen by a hash of doc_id

MARK = np.zeros(256, bool)
MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
KINDS = np.where(SPACE, 0, np.where(MARK, 2, 1)).astype(np.int8)


def index_vectors() -> np.ndarray:
    """The fixed random vectors: four places with 1 and four with -1."""
    order = np.random.default_rng(6).random((1 << TABLE_BITS, DIMENSIONS)).argsort(axis=1)
    return ((order < 4).astype(np.int32) - ((order >= 4) & (order < 8)))


def find_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The place in the table of every token of every text, and the bounds of the texts."""
    data, offsets = text_bytes(texts)
    kind = KINDS[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    cuts = np.flatnonzero(change)
    starts, ends = cuts[:-1], cuts[1:]
    inside = kind[starts] > 0
    starts, ends = starts[inside], ends[inside]
    place = hash_slices(data, starts, ends) >> np.uint64(64 - TABLE_BITS)
    return place.astype(np.int64), np.searchsorted(starts, offsets)


def context_sums(docs: DataFrame, text: str = "text") -> np.ndarray:
    """For each place of the table the sum of its neighbours' random vectors, over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fixed = index_vectors()
        sums = np.zeros_like(fixed, np.int64)
        for batch in batches:
            tokens, bounds = find_tokens(batch.column(0))
            texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            for step in NEIGHBOURS:
                same = texts[step:] == texts[:-step]
                a, b = tokens[:-step][same], tokens[step:][same]
                for own, other in ((a, b), (b, a)):
                    order = np.argsort(own.astype(np.uint16), kind="stable")  # sorts by digits
                    for part in range(0, len(order), 1 << 18):
                        rows = order[part:part + (1 << 18)]
                        starts = np.flatnonzero(np.diff(own[rows], prepend=-1))
                        sums[own[rows][starts]] += np.add.reduceat(fixed[other[rows]], starts)
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(c) for c in sums[used].T)],
            names=["place", *(f"c{i}" for i in range(DIMENSIONS))])

    columns = [f"c{i}" for i in range(DIMENSIONS)]
    parts = docs.select(F.col(text).cast("string")).mapInArrow(
        count, "place long, " + ", ".join(f"{c} long" for c in columns))
    total = parts.groupBy("place").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    sums = np.zeros((1 << TABLE_BITS, DIMENSIONS))
    sums[total.place.to_numpy(np.int64)] = total[columns].to_numpy(float)
    return sums


@dataclass
class QualityModel:
    """Word vectors and network; ``score`` gives the probability of label 1."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """The mean of each text's word vectors; zeros for a text without tokens."""
        tokens, bounds = find_tokens(texts)
        result = np.zeros((len(texts), self.vectors.shape[1]))
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            sums = np.add.reduceat(self.vectors[tokens], bounds[full])
            result[full] = sums / np.diff(bounds)[full, None]
        return result

    def score(self, pooled: np.ndarray) -> np.ndarray:
        logits = _forward(self.weights, (pooled - self.mean) / self.spread)[1]
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -30, 30)))


def _forward(weights: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ weights[0] + weights[1])
    return hidden, (hidden @ weights[2] + weights[3])[:, 0]


def train_network(x: np.ndarray, y: np.ndarray, steps: int = 400,
                  rate: float = 0.01) -> tuple[np.ndarray, ...]:
    """Two layers fitted by Adam on all rows at once, with a small penalty on large weights."""
    random = np.random.default_rng(1)
    weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
               random.normal(0, HIDDEN ** -0.5, (HIDDEN, 1)), np.zeros(1)]
    slope, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        hidden, logits = _forward(tuple(weights), x)
        error = ((1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y) / len(y))[:, None]
        back = (error @ weights[2].T) * (1 - hidden ** 2)
        for i, gradient in enumerate((x.T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
            gradient = gradient + 1e-4 * weights[i]
            slope[i] = 0.9 * slope[i] + 0.1 * gradient
            square[i] = 0.999 * square[i] + 0.001 * gradient ** 2
            weights[i] = weights[i] - rate * (slope[i] / (1 - 0.9 ** step)) / (
                np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(weights)


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature under which the labels are most likely."""
    def loss(temperature: float) -> float:
        return float(np.logaddexp(0, np.where(y == 1, -logits, logits) / temperature).mean())

    return min(np.geomspace(0.25, 8, 61).tolist(), key=loss)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn word vectors from all ``docs`` and the network from ``labels`` (doc_id, label 0 or 1).

    Without labels of both kinds every text scores as the share of label 1, or 0.5 without any.
    """
    sums = context_sums(docs)
    sums -= sums.sum(axis=0) * np.abs(sums).sum(axis=1, keepdims=True) / max(np.abs(sums).sum(), 1)
    vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    zero = np.zeros(DIMENSIONS)
    model = QualityModel(vectors, zero, zero + 1, (
        np.zeros((DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 1)), np.zeros(1)))

    chosen = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id")
              .agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(LABELLED_ROWS))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [f"x{i}" for i in range(DIMENSIONS)]
    rows = with_batch_columns(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "text",
        ", ".join(f"{c} double" for c in columns),
        lambda texts: dict(zip(columns, shared.value.pooled(texts).T)), drop_input=True).toPandas()
    rows = rows.sort_values(["doc_id", *columns])
    x, y = rows[columns].to_numpy(float), rows.label.to_numpy(float)
    if len(set(y)) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        model.weights[3][:] = np.log(share / (1 - share))
        return model
    model.mean, model.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - model.mean) / model.spread
    apart = np.random.default_rng(2).random(len(y)) < 0.2
    if len(set(y[apart])) == 2 and len(set(y[~apart])) == 2:
        held = train_network(x[~apart], y[~apart])
        model.temperature = fit_temperature(_forward(held, x[apart])[1], y[apart])
        model.weights = held
    else:
        model.weights = train_network(x, y)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                  drop_text: bool = False) -> DataFrame:
    """``docs`` with score, the probability that a text is of good quality; empty texts get one too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_batch_columns(docs, text, "score double", lambda texts: {
        "score": shared.value.score(shared.value.pooled(texts))}, drop_text)
