"""How the tokens of two vocabularies cover the same text, and which tokens correspond.

One vocabulary is byte-level BPE of the tokenizers library, the other a sentencepiece model. The library's
character offsets and the model's spans cut a text coarsely. Where a character's bytes are shared out to
several tokens, or a token stands for a single byte, the bytes that the tokens decode to refine the cuts.

Neither vocabulary joins anything across the start of a space that follows other text. So a text is cut
there, each distinct stretch is aligned once, and the texts' alignments are put together from these. They are
stored as links, so that corpus-wide counts and scores need no second look at the texts.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadenza.llm.batches import stored, with_batch_columns
from cadenza.llm.token_counts import WHITE, byte_characters

TABLE_BYTES = 150_000_000  # about what a worker's table may take before it is emptied
JOINED = 256  # new stretches encoded as one text
PAIRS_AT_ONCE = 4_000_000  # token pairs whose counts are sent to the tasks together

BORDER = re.compile(f"(?<=[^{WHITE}])(?= )")
LOOSE = re.compile(f"[{WHITE}] ")
SPACE_MARK = "▁"
WHITE_SPACE = frozenset(filter(re.compile(f"[{WHITE}]").match, map(chr, range(0x3001))))
COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups string"
SCORES = "n_best_{0} long, count_sum_{0} long"
LINKS = "__links"


class Rows:
    """An array that grows at its end."""

    def __init__(self, kind: np.dtype | type):
        self.count, self.held = 0, np.zeros(1024, kind)

    def append(self, rows: np.ndarray) -> None:
        if self.count + len(rows) > len(self.held):
            grown = np.zeros(2 * (self.count + len(rows)), self.held.dtype)
            grown[:self.count] = self.rows()
            self.held = grown
        self.held[self.count:self.count + len(rows)] = rows
        self.count += len(rows)

    def rows(self) -> np.ndarray:
        return self.held[:self.count]


class Aligner:
    """Alignments of stretches of text under two vocabularies."""

    def __init__(self, vocabulary: str, model: bytes):
        spec = json.loads(vocabulary)
        self.first = Tokenizer.from_str(vocabulary)
        self.first.encode_special_tokens = True
        self.first.no_padding()
        self.first.no_truncation()
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        to_byte = byte_characters()
        self.first_bytes = {i: bytes(to_byte[c] for c in t) if all(c in to_byte for c in t) else t.encode()
                            for t, i in self.first.get_vocab().items()}
        pieces = [self.second.id_to_piece(i) for i in range(len(self.second))]
        self.is_byte = np.array([self.second.is_byte(i) for i in range(len(pieces))])
        self.second_bytes = [bytes([int(p[3:5], 16)]) if byte else p.replace(SPACE_MARK, " ").encode()
                             for p, byte in zip(pieces, self.is_byte)]
        self.first_size = np.zeros(max(self.first_bytes) + 1, np.int64)
        self.first_size[list(self.first_bytes)] = [len(raw) for raw in self.first_bytes.values()]
        self.second_size = np.array([len(raw) for raw in self.second_bytes])
        # Two tokens that overlap, and which of them end with their common bytes: 1 the first, 2 the second.
        self.link = np.dtype([("a", np.min_scalar_type(len(self.first_size))),
                              ("b", np.min_scalar_type(len(pieces))), ("ends", "u1")])
        # Whole texts are aligned at once if a vocabulary might join across the start of a space.
        self.cuts = (not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)
                     and spec["normalizer"] is None and spec["pre_tokenizer"]["type"] == "ByteLevel"
                     and spec["pre_tokenizer"]["use_regex"])
        self.clear()

    def clear(self) -> None:
        self.held = 0
        self.places = defaultdict(count().__next__)  # a number for each stretch, in order of appearance
        self.sizes = Rows(np.int64)  # links of each stretch; none: a vocabulary changes it
        self.starts = Rows(np.int64)  # the first of them
        self.links = Rows(self.link)

    def stretches(self, text: str) -> list[str]:
        """``text`` after a space, in stretches that do not affect each other."""
        if not self.cuts:
            return [" " + text]
        if LOOSE.search(text) or text[0] == " ":
            return BORDER.split(" " + text)
        return [" " + part for part in text.split(" ")]

    def _first_ends(self, text: str, ids: list[int], offsets: np.ndarray) -> np.ndarray:
        """The byte at which each token of the byte-level vocabulary ends.

        Character offsets give it, unless the next token starts with a character that this one holds too.
        """
        if text.isascii():
            place = np.arange(len(text) + 1)
        else:
            code = np.frombuffer(text.encode("utf-32-le"), "<u4")
            size = 1 + (code > 0x7F).astype(int) + (code > 0x7FF) + (code > 0xFFFF)
            place = np.concatenate([[0], np.cumsum(size)])
        begin, end = offsets.T
        shared = np.append(begin[1:] < end[:-1], False)
        return self._refined(np.where(shared, 0, place[end]), shared,
                             self.first_size[ids])

    @staticmethod
    def _refined(coarse: np.ndarray, open_: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Ends of tokens: ``coarse`` ones, and where ``open_`` the end before plus the token's bytes."""
        sums = np.cumsum(size)
        last = np.maximum.accumulate(np.where(open_, -1, np.arange(len(open_))))
        known = np.where(last >= 0, coarse[last] - sums[last], 0)
        return np.where(open_, known + sums, coarse)

    def add(self, stretches: list[str]) -> None:
        """Align new stretches and keep the results in the table.

        They are encoded joined to longer texts. Those that end in white space would change there, and go alone.
        """
        alone = np.array([not self.cuts or s[-1] in WHITE_SPACE for s in stretches])
        order = np.argsort(~alone, kind="stable")
        first, ending = self.links.count, int(alone.sum())
        sizes = np.concatenate([self._add_block([stretches[i]]) for i in order[:ending]]
                               + [self._add_block([stretches[i] for i in order[ending:]])])
        back = np.argsort(order)
        self.sizes.append(sizes[back])
        self.starts.append((first + np.cumsum(sizes) - sizes)[back])
        self.held += 150 * len(stretches) + 4 * sum(map(len, stretches))

    def _add_block(self, stretches: list[str]) -> np.ndarray:
        """Keep the links of ``stretches``, which are encoded together, and return how many each has."""
        if not stretches:
            return np.zeros(0, np.int64)
        text = "".join(stretches)
        # The model puts a space before what it gets. A letter takes that space, if it cannot join the rest.
        lead = "a" if self.cuts else ""
        parts = ["".join(stretches[i:i + JOINED]) for i in range(0, len(stretches), JOINED)]
        # One at a time, as a batch would use threads that other tasks need.
        encoded = [self.first.encode(p, add_special_tokens=False) for p in parts]
        protos = self.second.encode([lead + p[1 - len(lead):] for p in parts], return_type="proto",
                                    num_threads=1)
        a_ids, offsets, b_ids, b_end, character, byte = [], [], [], [], 0, 1 - 2 * len(lead)
        for part, first, second in zip(parts, encoded, protos):
            a_ids += first.ids
            offsets.append(np.fromiter(chain.from_iterable(first.offsets), np.int64) + character)
            piece_end = [p.end + byte for p in second.pieces]
            own = bisect_right(piece_end, byte + 1) if lead else 0  # pieces of the letter in front
            b_ids += [p.id for p in second.pieces][own:]
            b_end += piece_end[own:]
            character += len(part)
            byte += len(part.encode())
        raw = text.encode()
        if (b"".join(map(self.first_bytes.__getitem__, a_ids)) != raw
                or b"".join(map(self.second_bytes.__getitem__, b_ids)) != raw):
            if len(stretches) == 1:
                return np.zeros(1, np.int64)
            half = len(stretches) // 2  # look for the ones that a vocabulary changes
            return np.concatenate([self._add_block(stretches[:half]), self._add_block(stretches[half:])])
        a_end = self._first_ends(text, a_ids, np.concatenate(offsets).reshape(-1, 2))
        open_ = self.is_byte[b_ids]
        b_end = self._refined(np.array(b_end), open_, self.second_size[b_ids])
        stretch_end = np.cumsum([len(s.encode()) for s in stretches])
        every = np.sort(np.concatenate([a_end, b_end]), kind="stable")
        # Two tokens overlap in one share of the text, and each share lies in one token of both.
        shares = every[np.append(True, every[1:] != every[:-1])]
        a, b = np.searchsorted(a_end, shares), np.searchsorted(b_end, shares)
        links = np.empty(len(shares), self.link)
        links["a"], links["b"] = np.array(a_ids)[a], np.array(b_ids)[b]
        links["ends"] = (a_end[a] == shares) + 2 * (b_end[b] == shares)
        self.links.append(links)
        return np.diff(np.searchsorted(shares, stretch_end, "right"), prepend=0)

    def align(self, texts: pa.Array) -> dict[str, object]:
        """The links of each text, in order.

        A text without tokens has none: one that is null or empty, or that a vocabulary changes.
        """
        if self.held > TABLE_BYTES:
            self.clear()
        split = [self.stretches(t) if t else [] for t in texts.to_pylist()]
        parts = np.array([len(part) for part in split], np.int64)
        known = len(self.places)
        flat = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64, parts.sum())
        if len(self.places) > known:
            self.add([*islice(reversed(self.places), len(self.places) - known)][::-1])
        text = np.repeat(np.arange(len(split)), parts)
        size = self.sizes.rows()[flat]
        bad = np.bincount(text[size == 0], minlength=len(split)) > 0
        size[bad[text]] = 0
        at = np.repeat(self.starts.rows()[flat], size) + _spread(size)
        data, length = self.links.rows()[at].tobytes(), self.link.itemsize * _sums(size, parts)
        return {LINKS: pa.array([data[e - n:e] for e, n in zip(np.cumsum(length), length)], pa.binary())}


@lru_cache(maxsize=1)
def aligner(vocabulary: str, model: bytes) -> Aligner:
    return Aligner(vocabulary, model)


def _sums(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Sums of successive ``count`` rows of ``values``."""
    sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(count)
    return sums[ends] - sums[ends - count]


def _spread(count: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)


def _unpacked(links: pa.Array, link: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch of texts, and each text's number of them."""
    texts = links.to_pylist()
    size = np.array([len(t) for t in texts], np.int64) // link.itemsize
    return np.frombuffer(b"".join(texts), link), size


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``values`` in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[first], np.diff(first, append=len(values))


def document_pairs(links: pa.Array, link: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of linked ids in a batch of texts, and how many of the texts hold each."""
    found, size = _unpacked(links, link)
    a, b = (1 + int(found[name].max(initial=0)) for name in "ab")
    text = np.repeat(np.arange(len(size)), size)
    held, _ = _distinct((text * a + found["a"]) * b + found["b"])  # each pair once for a text
    pairs, documents = _distinct(held % (a * b))
    return pairs // b, pairs % b, documents


def pair_counts(aligned: DataFrame, link: np.dtype) -> DataFrame:
    """(a, b, documents, best) for all linked ids: how many documents hold the pair linked.

    best tells whether no other pair with the same a is in more documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, document_pairs(batch[LINKS], link))),
                                             names=["a", "b", "documents"])

    found = aligned.select(LINKS).mapInArrow(count, "a long, b long, documents long").groupBy(
        "a", "b").agg(F.sum("documents").alias("documents"))
    most = F.max("documents").over(Window.partitionBy("a"))  # no more rows than the second has tokens
    return found.withColumn("best", F.col("documents") == most)


def spelled_groups(found: np.ndarray, size: np.ndarray) -> list[str]:
    """The groups of tokens of texts with ``size`` links each, written as ``align_tokens`` describes."""
    a_last, b_last, last = found["ends"] & 1 > 0, found["ends"] & 2 > 0, found["ends"] == 3
    group = np.cumsum(last) - last
    a_group, b_group = group[a_last], group[b_last]
    groups = int(last.sum())
    a_until = np.cumsum(np.bincount(a_group, minlength=groups))
    b_until = np.append(0, np.cumsum(np.bincount(b_group, minlength=groups)))
    a_at = np.arange(len(a_group)) + b_until[a_group]
    b_at = np.arange(len(b_group)) + a_until[b_group]

    token, mark = np.empty(len(a_at) + len(b_at), np.uint32), np.empty(len(a_at) + len(b_at), np.uint8)
    token[a_at], token[b_at] = found["a"][a_last], found["b"][b_last]
    mark[a_at] = np.where(last[a_last], ord("|"), ord(","))
    mark[b_at] = np.where(last[b_last], ord(";"), ord(","))
    digits = len(str(token.max(initial=0)))
    written, shown = np.empty((len(token), digits + 1), np.uint8), np.ones((len(token), digits + 1), bool)
    written[:, digits] = mark
    for digit in range(digits - 1, -1, -1):
        if digit < digits - 1:
            shown[:, digit] = token > 0
        rest = token // 10
        written[:, digit] = token - 10 * rest + ord("0")
        token = rest
    data = written[shown].tobytes().decode()
    length = _sums(shown.sum(axis=1), _sums(a_last, size) + _sums(b_last, size))
    return [data[e - n:max(e - n, e - 1)] for e, n in zip(np.cumsum(length).tolist(), length.tolist())]


def align_tokens(docs: DataFrame, vocabulary_file: str, model_file: str) -> DataFrame:
    """``docs`` with the alignment of each text's tokens under both vocabularies, instead of the text.

    New columns: n_a and n_b, the tokens of each; groups, the shortest runs of tokens that cover the same
    bytes, written ``a1,a2|b1;a3|b2,b3``, and n_groups; n_links, the pairs of tokens that overlap; n_best,
    those links whose pair of ids is in as many documents as any with the same first id; count_sum, the
    number of documents for each link, summed. The model must put a space before a text; the other
    vocabulary gets the same space. Texts that are null or empty, or that a vocabulary does not give back
    byte for byte, have no tokens. Each row counts as a document.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    with open(model_file, "rb") as file:
        model = file.read()
    link = Aligner(vocabulary, model).link
    files = spark.sparkContext.broadcast((vocabulary, model))
    aligned = stored(with_batch_columns(docs, "text", f"{LINKS} binary",
                                        lambda texts: aligner(*files.value).align(texts), True), "links")
    counts = stored(pair_counts(aligned, link), "pairs")
    parts = max(1, -(-counts.count() // PAIRS_AT_ONCE))
    part = F.pmod(F.xxhash64("a", "b"), F.lit(parts))
    for number in range(parts):
        chosen = counts.where(part == number).select(
            (F.shiftleft("a", 32) + F.col("b")).alias("pair"), "documents", F.col("best").cast("long")
        ).toArrow().sort_by("pair")
        known = spark.sparkContext.broadcast(np.stack([c.to_numpy() for c in chosen.columns]))
        last = number == parts - 1
        aligned = with_batch_columns(
            aligned, LINKS, SCORES.format(number) + f", {COLUMNS}" * last,
            partial(_columns, link, known, number, last), last, "binary")
    scores = {name: sum(F.col(f"{name}_{i}") for i in range(parts)) for name in ("n_best", "count_sum")}
    return aligned.withColumns(scores).drop(*[f"{name}_{i}" for name in scores for i in range(parts)])


def _columns(link: np.dtype, known: Broadcast, number: int, last: bool, links: pa.Array) -> dict[str, object]:
    """Scores by the pairs in ``known``, and with the last of these the alignments."""
    found, size = _unpacked(links, link)
    pairs, pair = np.unique(found["a"].astype(np.int64) << 32 | found["b"], return_inverse=True)
    stored_pairs, documents, best = known.value
    at = np.minimum(np.searchsorted(stored_pairs, pairs), max(0, len(stored_pairs) - 1))
    score = np.zeros((2, len(pairs)), np.int64)
    if len(stored_pairs):
        hit = stored_pairs[at] == pairs
        score[:, hit] = best[at[hit]], documents[at[hit]]
    made = {f"n_best_{number}": _sums(score[0][pair], size), f"count_sum_{number}": _sums(score[1][pair], size)}
    if last:
        made |= {"n_a": _sums(found["ends"] & 1, size), "n_b": _sums(found["ends"] >> 1, size),
                 "n_groups": _sums(found["ends"] == 3, size), "n_links": size,
                 "groups": spelled_groups(found, size)}
    return made
