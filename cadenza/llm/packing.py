"""Packing documents into training sequences of several permitted lengths.

Best fit: each piece, longest first, goes where it leaves the least room. If it fits nowhere, a new
sequence is opened, in the length that costs least for each place expected to be filled, given what
shorter pieces are still to come. At the end every sequence shrinks to the shortest permitted length
that holds its contents. Documents are packed where they are read, so no text is moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.token_files import WordEncoder

CAPACITIES = (1024, 2048, 4096, 8192)
# Cost of a sequence of n places: n, plus attention that grows with its square, plus a fixed share.
ATTENTION_PLACES = 32768
FIXED_PLACES = 64
# Documents packed together. It bounds memory; what it costs is a few half-full sequences each time.
WINDOW = 100_000

PIECES = ("doc_id long, piece int, piece_start long, piece_length int, "
          "sequence_id long, capacity int, position int")
TEXT_KEY = "text_key"


def word_count(text: str = "text") -> F.Column:
    """Words of a text: runs of characters other than space and U+0009 to U+000D."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def sequence_cost(capacity: int) -> float:
    return FIXED_PLACES + capacity + capacity * capacity / ATTENTION_PLACES


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...]) -> tuple[np.ndarray, ...]:
    """For each piece, longest first, its sequence and position there; and each sequence's length.

    ``lengths`` must fall and fit the largest capacity.
    """
    sizes = sorted(capacities)
    later = np.concatenate([np.cumsum(lengths[::-1])[::-1], [0]])  # places in pieces from here on
    place, position = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[int] = []
    opened: list[int] = []
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a sequence has room for exactly r more
    for i, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            sequence = with_room[left].pop()
            if not with_room[left]:
                rooms ^= 1 << left
        else:
            def rate(size: int) -> float:
                spare = size - length
                first = max(i + 1, int(np.searchsorted(-lengths, -spare)))
                return sequence_cost(size) / max(1, length + min(spare, int(later[first])))

            left = min((s for s in sizes if s >= length), key=rate)
            sequence = len(room)
            room.append(left)
            opened.append(left)
        place[i], position[i] = sequence, opened[sequence] - left
        left -= length
        room[sequence] = left
        with_room.setdefault(left, []).append(sequence)
        rooms |= 1 << left
    held = np.array(opened, np.int64) - np.array(room, np.int64)
    return place, position, np.array(sizes)[np.searchsorted(sizes, held)]


def pack_sequences(docs: DataFrame, length: F.Column,
                   capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Where each document goes: a row for each piece of it, with its sequence and position there.

    A document longer than the largest capacity is cut into full pieces and a rest. A null or
    negative length counts as 0; such documents are placed too. Repeated rows are packed one by one.
    Columns other than doc_id are read only through ``length``. The same input files read the same
    way give the same sequences.
    """
    rows = docs.select(F.col("doc_id").cast("long"),
                       F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("long").alias("n"))
    return _pack_rows(rows, lambda: lambda batch: batch.n, capacities)


def _pack_rows(rows: DataFrame, measure: Callable[[], Callable[[pd.DataFrame], object]],
               capacities: tuple[int, ...]) -> DataFrame:
    """Packs rows with a doc_id; each task calls ``measure`` for what finds the lengths of a batch.

    Measuring and packing share a Python worker, as a second one for each task would need its own memory.
    A text_key in ``rows`` is handed on to the pieces.
    """
    largest = max(capacities)
    keyed = TEXT_KEY in rows.columns

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_id = TaskContext.get().partitionId() << 40
        held: list[pd.DataFrame] = []
        lengths = measure()
        for batch in batches:
            key = {TEXT_KEY: batch[TEXT_KEY]} if keyed else {}
            held.append(pd.DataFrame({"doc_id": batch.doc_id, "n": lengths(batch)} | key))
            if sum(map(len, held)) >= WINDOW:
                made, next_id = packed(pd.concat(held), next_id)
                held = []
                yield made
        if held:
            yield packed(pd.concat(held), next_id)[0]

    def packed(window: pd.DataFrame, next_id: int) -> tuple[pd.DataFrame, int]:
        n = window.n.to_numpy()
        pieces = np.maximum(1, -(-n // largest))
        row = np.repeat(np.arange(len(n)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        size = np.minimum(n[row] - piece * largest, largest)
        order = np.argsort(-size, kind="stable")
        sequence, position, capacity = best_fit(size[order], capacities)
        key = {TEXT_KEY: window[TEXT_KEY].array[row[order]]} if keyed else {}
        return pd.DataFrame({
            "doc_id": window.doc_id.array[row[order]], "piece": piece[order],
            "piece_start": piece[order] * largest, "piece_length": size[order],
            "sequence_id": next_id + sequence, "capacity": capacity[sequence],
            "position": position} | key), next_id + len(capacity)

    return rows.mapInPandas(pack, PIECES + f", {TEXT_KEY} long" * keyed)


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Packs whole texts measured in tokens, each followed by an end id, as token files hold them.

    The vocabulary must be one that drops white space. A null or empty text has the end id only.
    text_key, the xxhash64 of doc_id and text, tells which text a piece is of where a doc_id has several,
    as in a mix that takes parts of it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def measure() -> Callable[[pd.DataFrame], object]:
        words = WordEncoder(vocabulary.value)  # its table is freed with the task
        return lambda batch: np.array(words.counts(list(batch.text)), np.int64) + 1

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                        F.xxhash64("doc_id", "text").alias(TEXT_KEY))
    return _pack_rows(texts, measure, CAPACITIES)
