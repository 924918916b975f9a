"""Drawing documents that resemble a target corpus: importance resampling on hashed word runs.

The distinct words of a stretch of text form an Aho-Corasick dictionary, each bounded by spaces and carrying
its checksum and length. One scan of the stretch gives these payloads word by word. The checksum of a run of
words follows from the payloads of its neighbours, without touching the text again, and gives the bucket in
which the run is counted. Buckets that are fuller in the target than in the corpus gain weight; documents
are drawn by the sum of these gains and a random term, which makes the highest scores a weighted sample.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import stored, with_batch_columns, without
from cadenza.operators.sequence import dense_sequence

# Bytes of words: digits, letters in lower case, and all of characters beyond ASCII. 0xFF, which no UTF-8
# text has, stands between texts and becomes BREAK.
BREAK, HELD = b"\x02", b"\x03"
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else 2 if b == 255 else b if b >= 128 or chr(b).isalnum() else 32
    for b in range(256))
STRETCH = 2 << 20  # bytes scanned with one dictionary
LONG = 200  # longer words are held under a number, so the dictionary's size has a bound
VERY_LONG = re.compile(rb"[^ ]{%d,}" % LONG)

FEATURES = "n_words long, n_features long, buckets binary"


@lru_cache(maxsize=1)
def _shifts() -> np.ndarray:
    """For each power of two, what so many zero bytes after a text make of each byte of its checksum."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    place = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    shifts = [step[place & 255] ^ (place >> 8)]
    for _ in range(40):
        shifts.append(_shifted(shifts[-1], shifts[-1]))
    return np.stack(shifts)


def _shifted(shift: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (shift[0][values & 255] ^ shift[1][values >> 8 & 255]
            ^ shift[2][values >> 16 & 255] ^ shift[3][values >> 24])


def joined_checksums(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together, from those of both parts and the second part's length in bytes."""
    first = first.copy()
    for bit in range(int(length.max(initial=0)).bit_length()):
        at = np.flatnonzero(length >> bit & 1)
        first[at] = _shifted(_shifts()[bit], first[at])
    return first ^ second


def _payloads(stretch: bytes) -> np.ndarray:
    """Length and checksum of each word of ``stretch`` in one number, and -1 between texts."""
    held: dict[bytes, bytes] = {}
    words = set(stretch.split())
    if max(map(len, words), default=0) >= LONG:
        stretch = VERY_LONG.sub(lambda m: held.setdefault(m[0], HELD + b"%d" % len(held)), stretch)
        words = set(stretch.split())
    whole = {short: long for long, short in held.items()}
    dictionary = ahocorasick.Automaton()
    for word in words:
        text = whole.get(word, word)
        payload = -1 if word == BREAK else len(text) << 32 | zlib.crc32(text)
        dictionary.add_word(f" {word.decode('latin-1')} ", payload)
    if not words:
        return np.zeros(0, np.int64)
    dictionary.make_automaton()
    return np.array([payload for _, payload in dictionary.iter(stretch.decode("latin-1"))], np.int64)


def word_checksums(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 and length of all words of ``texts``, and where each text's words begin and end."""
    raw = texts.cast(pa.string()).fill_null("").cast(pa.binary()).to_pylist()
    data = b" " + b"\xff".join([*raw, b""]).translate(WORD_BYTES).replace(BREAK, b" " + BREAK + b" ")
    found, at = [np.zeros(0, np.int64)], 0
    while at < len(data) - 1:
        end = data.find(b" ", at + STRETCH)
        end = len(data) - 1 if end < 0 else end
        found.append(_payloads(data[at:end + 1]))
        at = end
    payload = np.concatenate(found)
    word = payload >= 0
    ends = np.cumsum(word)[~word]
    return ((payload[word] & 0xFFFFFFFF).astype(np.uint32), payload[word] >> 32,
            np.concatenate([[0], ends]))


def run_buckets(texts: pa.Array, longest: int, buckets: int) -> dict[str, object]:
    """For each text the buckets of all runs of up to ``longest`` consecutive words, as 32-bit numbers."""
    checksums, lengths, bounds = word_checksums(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    runs, owners = [checksums % np.uint32(buckets)], [text]
    grown = checksums
    space = np.uint32(zlib.crc32(b" "))
    for more in range(1, longest):
        grown = joined_checksums(grown[:-1], np.full(max(0, len(grown) - 1), space),
                                 np.ones(max(0, len(grown) - 1), np.int64))
        grown = joined_checksums(grown, checksums[more:], lengths[more:])
        inside = text[:len(grown)] == text[more:]
        runs.append((grown % np.uint32(buckets))[inside])
        owners.append(text[:len(grown)][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable") if longest > 1 else slice(None)
    data = np.concatenate(runs)[order].astype("<u4").tobytes()
    count = np.bincount(owner, minlength=len(texts))
    ends = 4 * np.cumsum(count)
    return {"n_words": np.diff(bounds), "n_features": count,
            "buckets": pa.array([data[e - 4 * n:e] for e, n in zip(ends, count)], pa.binary())}


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            data = b"".join(batch["buckets"].to_pylist())
            total += np.bincount(np.frombuffer(data, "<u4"), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    rows = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).collect()  # no more rows than buckets
    total = np.zeros(buckets)
    for row in rows:
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus."""
    size = len(corpus)
    ratio = (target + 1) * (corpus.sum() + size) / ((corpus + 1) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def random_term(seed: int) -> F.Column:
    """Thousandths of a Gumbel variate that depends on the seed and the doc_id only."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def sample_like(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1,
                buckets: int = 10_000, least_words: int = 20, seed: int = 2024,
                drop_text: bool = False) -> DataFrame:
    """``docs`` with n_features, weight, score and rank; the rows with a rank are the sample.

    ``target`` holds texts like those wanted. The sample has ``percent`` of the documents with at least
    ``least_words`` words: those with the highest scores, of equal ones the smaller doc_id first. A null
    or empty text has no features and weight 0. Each row counts as a document, also where rows share a
    doc_id; a missing doc_id comes last among equals. Other columns stay, unless they have the name of
    a new one.
    """
    def compute(texts: pa.Array) -> dict[str, object]:
        return run_buckets(texts, longest, buckets)

    made = ["weight", "score", "rank"]
    found = stored(with_batch_columns(without(docs, made), "text", FEATURES, compute, drop_text),
                   "features")
    wanted = with_batch_columns(target.select("text"), "text", FEATURES, compute, True)
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets)))

    kept = [c for c in found.columns if c != "buckets"]
    schema = f"{found.select(*[f'`{c}`' for c in kept])._jdf.schema().toDDL()}, weight BIGINT"

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = gains.value[np.frombuffer(b"".join(batch["buckets"].to_pylist()), "<u4")]
            sums = np.concatenate([[0], np.cumsum(values)])
            ends = np.cumsum(batch["n_features"].to_numpy())
            weight = sums[ends] - sums[ends - batch["n_features"].to_numpy()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(weight)],
                                             names=[*kept, "weight"])

    scored = stored(found.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + random_term(seed)),
                    "scored")
    able = scored.where(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    ranked = dense_sequence(able, [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], name="rank")
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        rest).select(*without(scored, ["score"]).columns, "score", "rank")
