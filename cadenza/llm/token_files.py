"""Token ids in compressed files with access to single documents.

Documents are put in order of their id and encoded; the ids of each are compressed on their own with
zstandard and one shared dictionary, trained on the serialized ids of a bounded sample. A file holds
Parquet rows of about a megabyte: the compressed documents end to end, an index of where each begins,
and the hash of the dictionary that opens them. The dictionary lies beside the files. All reading and
writing goes through Spark, so the files may lie in any store that it reaches.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadenza.llm.token_counts import byte_characters

SAMPLE_TEXTS = 1000  # for the dictionary: different texts, those with the smallest hashes
DICTIONARY_BYTES = 64 << 10
CHUNK_BYTES = 1 << 20
TABLE_SIZE = 900_000  # words in a worker's table before it is emptied

CHUNKS = ("part int, chunk int, part_start long, n_tokens long, dictionary_hash string, "
          "doc_ids binary, offsets binary, frames binary")


def _serialized(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes texts word by word, for vocabularies whose tokens never hold white space.

    Ids are serialized as little-endian unsigned 32-bit integers. Plain Latin words with marks after
    them skip the library's normalizing if a test at the start finds that this makes no difference.
    """

    PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-&(-/:;=-@\\[-`{-~]*)")

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.characters = {b: c for c, b in byte_characters().items()}
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {"": b""}
        self.plain = all(self._plain_word(w) == self._library(w)
                         for w in ("Straße.", "ÉTÉ,", "WORD!!", "niño|"))

    def _library(self, word: str) -> bytes:
        return _serialized(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _piece(self, piece: str) -> bytes:
        if piece not in self.pieces:
            mapped = piece if piece.isascii() else "".join(
                self.characters[b] for b in piece.encode())
            self.pieces[piece] = _serialized([t.id for t in self.model.tokenize(mapped)])
        return self.pieces[piece]

    def _plain_word(self, word: str) -> bytes | None:
        match = self.PLAIN.fullmatch(word)
        return match and self._piece(match[1].lower()) + self._piece(match[2])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The serialized ids of each text; none for a null one."""
        split = [(t or "").encode("utf-8", "replace").split() for t in texts]
        if len(self.words) > TABLE_SIZE:
            self.words.clear()
            self.pieces = {"": b""}
        plain = self._plain_word if self.plain else self._library
        for word in set().union(*split) - self.words.keys():
            text = word.decode()
            self.words[word] = plain(text) or self._library(text)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def counts(self, texts: list[str | None]) -> list[int]:
        """The number of ids of each text."""
        return [len(ids) // 4 for ids in self.encode(texts)]


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def dictionary_hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for texts like the samples; their first bytes if they are too few to train on."""
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Write the ids of each document's whole text, then ``end_id``, under ``path``.

    The vocabulary must be one that drops white space. A null or empty text has the end id only.
    Rows that share a doc_id are all written, in order of a hash of their text; null ids come first.
    Columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.xxhash64("text").alias("place"))
    end = np.array([end_id], "<u4").tobytes()

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        samples = [s for b in batches for s in encoder(vocabulary.value).encode(list(b.text))]
        yield pd.DataFrame({"dictionary": [train_dictionary(samples)]})

    # Hashes are chosen first, so that only the texts of the sample travel.
    places = rows.select("place").distinct().orderBy("place").limit(SAMPLE_TEXTS)
    sample = rows.join(F.broadcast(places), "place").groupBy("place").agg(F.min("text").alias("text"))
    trained = sample.coalesce(1).sortWithinPartitions("place").mapInPandas(train, "dictionary binary").collect()
    dictionary = bytes(trained[0].dictionary) if trained else b""
    shared = spark.sparkContext.broadcast(dictionary)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        press = zstandard.ZstdCompressor(dict_data=_shared(shared.value))
        part, chunk, start = TaskContext.get().partitionId(), 0, 0
        ids, frames, size, tokens = [], [], 0, 0

        def closed() -> pd.DataFrame:
            offsets = np.cumsum([0] + [len(f) for f in frames]).astype("<i8")
            known = np.array([(i is not None and i == i, i if i == i and i is not None else 0)
                              for i in ids], [("known", "?"), ("id", "<i8")])
            return pd.DataFrame({
                "part": [part], "chunk": [chunk], "part_start": [start], "n_tokens": [tokens],
                "dictionary_hash": [dictionary_hash(shared.value)], "doc_ids": [known.tobytes()],
                "offsets": [offsets.tobytes()], "frames": [b"".join(frames)]})

        for batch in batches:
            encoded = encoder(vocabulary.value).encode(list(batch.text))
            for doc_id, serialized in zip(batch.doc_id.astype(object), encoded):
                frames.append(press.compress(serialized + end))
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                size += len(frames[-1])
                tokens += len(serialized) // 4 + 1
                if size >= CHUNK_BYTES:
                    yield closed()
                    chunk, start = chunk + 1, start + tokens
                    ids, frames, size, tokens = [], [], 0, 0
        if frames:
            yield closed()

    (rows.repartitionByRange("doc_id", "place").sortWithinPartitions("doc_id", "place")
     .mapInPandas(pack, CHUNKS).write.parquet(f"{path}/chunks"))
    spark.createDataFrame([(dictionary_hash(dictionary), bytearray(dictionary))],
                          "dictionary_hash string, dictionary binary").coalesce(1).write.parquet(
                              f"{path}/dictionary")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it) and ids.

    ids holds little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(f"{path}/dictionary").collect()[0]
    key, shared = stored.dictionary_hash, spark.sparkContext.broadcast(bytes(stored.dictionary))
    chunks = spark.read.schema(CHUNKS).parquet(f"{path}/chunks")
    # One row for each writing task, so the running sum stays small at any size.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if dictionary_hash(shared.value) != key:
            raise ValueError("the stored dictionary does not match its hash")
        for batch in batches:
            for row in batch.itertuples():
                if row.dictionary_hash != key:
                    raise ValueError("these documents were compressed with another dictionary")
                yield documents(row.doc_ids, row.offsets, row.frames, shared.value, row.start)

    return (chunks.join(F.broadcast(parts), "part")
            .select("dictionary_hash", "doc_ids", "offsets", "frames",
                    (F.col("part_start") + F.col("before")).alias("start"))
            .mapInPandas(unpack, "doc_id long, start long, ids binary"))


def documents(doc_ids: bytes, offsets: bytes, frames: bytes, dictionary: bytes,
              start: int = 0) -> pd.DataFrame:
    """The documents of one stored row, with the position of each one's first id."""
    known = np.frombuffer(doc_ids, [("known", "?"), ("id", "<i8")])
    ids = [one_document(offsets, frames, dictionary, i) for i in range(len(known))]
    starts = start + np.cumsum([0] + [len(i) // 4 for i in ids])[:-1]
    return pd.DataFrame({"doc_id": pd.array(known["id"], "Int64").copy(), "start": starts,
                         "ids": ids}).assign(
        doc_id=lambda d: d.doc_id.where(pd.Series(known["known"])))


@lru_cache(maxsize=2)
def _opener(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=_shared(dictionary))


def one_document(offsets: bytes, frames: bytes, dictionary: bytes, position: int) -> bytes:
    """The ids of the document at ``position`` of a stored row; no other is decompressed."""
    begin, end = np.frombuffer(offsets, "<i8", 2, 8 * position)
    return _opener(dictionary).decompress(frames[begin:end])
