"""Words of many texts at once, on the UTF-8 bytes of an Arrow batch.

A word is a longest run of characters other than space and U+0009 to U+000D. All texts of a batch
lie in one byte buffer, so numpy finds and hashes their words without a Python step per word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Odd multiplier of the polynomial hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Words:
    """Words of a batch: bounds in the byte buffer, and for each text its first word's position."""

    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # text i has the bytes offsets[i] to offsets[i + 1]
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # text i has the words first[i] to first[i + 1]

    def texts(self) -> np.ndarray:
        """For each word, the position of its text in the batch."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and their offsets; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array) -> Words:
    """All words of ``texts``, in order; no word crosses from one text into the next."""
    data, offsets = text_bytes(texts)
    inside = ~SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class SliceHashes:
    """64-bit hashes of any slices of ``data``, from running sums of a polynomial hash."""

    def __init__(self, data: np.ndarray):
        self.inverse = _powers(INVERSE, max(16, int(len(data)).bit_length()))
        powers = _powers(BASE, max(16, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts]
                     + (ends - starts).astype(np.uint64))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of ``data``."""
    return SliceHashes(data).of(starts, ends)


def windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, and the position of its first word."""
    count = max(0, len(hashes) - size + 1)
    rolled = np.zeros(count, np.uint64)
    for step in range(size):
        rolled = rolled * np.uint64(BASE) + hashes[step:step + count]
    last = np.repeat(words.first[1:], np.diff(words.first))[:count]
    at = np.flatnonzero(np.arange(count) + size <= last)
    return mixed(rolled[at]), at


class HashIndex:
    """Finds 64-bit hashes in a fixed set of them, by their leading bits."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes)
        self.sorted = np.concatenate([hashes[self.order], np.zeros(1, np.uint64)])
        bits = int(len(hashes)).bit_length() + 3
        self.shift = np.uint64(64 - bits)
        leading = (hashes[self.order] >> self.shift).astype(np.int64)
        self.bucket = np.searchsorted(leading, np.arange((1 << bits) + 1)).astype(np.int32)
        self.most = int(np.diff(self.bucket).max())

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each hash in the set as it was given, or -1."""
        at = self.bucket[(hashes >> self.shift).astype(np.int64)]
        found = np.full(len(hashes), -1)
        for step in range(self.most):
            place = np.minimum(at + step, len(self.order))
            hit = np.flatnonzero(self.sorted[place] == hashes)
            hit = hit[place[hit] < len(self.order)]
            found[hit] = self.order[place[hit]]
        return found
