"""Exact token counts of a text and of every beginning of it, for byte-level BPE vocabularies.

The encoding of a prefix ends in one token, and what stands before that token is the encoding of a
shorter prefix. So one pass from left to right finds the last token of every prefix and with it every
count. A token may follow another if merging their bytes anew would not join anything across the
border between them. The pass runs in numpy over all new words of a batch at once; the few that are much
longer than the rest are finished one by one. Words seen before come from a table.

A text's counts are kept as steps: a signed byte for each character, the change in the token count as
the text grows by it. Their sum is the text's count; running sums answer how many tokens a shortened
text has, and how much of a text fits a budget, without encoding again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cadenza.llm.batches import with_batch_columns
from cadenza.llm.words import HashIndex, SliceHashes, hash_slices, mixed

WHITE = "\t-\r \x85\xa0  -     　"
PIECE = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+"
                      rf"| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
UNIT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
# White space other than single characters between words.
LOOSE = re.compile(f"^[{WHITE}]|[{WHITE}]$|[{WHITE}][{WHITE}]")
LEADING = re.compile(f"[{WHITE}]*")

# Units kept in a worker's table before it is emptied, and bytes handled at once.
TABLE_SIZE = 600_000
BLOCK_BYTES = 1 << 20
# Beyond LONG bytes, so many words or fewer are quicker to finish one by one than in numpy.
LONG, FEW = 300, 40
NEVER = 1 << 40


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is visible."""
    seen = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    table = {chr(b): b for b in seen}
    hidden = [b for b in range(256) if b not in set(seen)]
    return table | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixCounter:
    """Token counts of all prefixes under one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.specials = [t["content"] for t in spec["added_tokens"]]
        to_byte = byte_characters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        tokens = [*to_byte, *("".join(m) for m in merges)]
        order = {t: i for i, t in reversed(list(enumerate(tokens)))}
        self.left = np.array([*range(256), *(order[a] for a, _ in merges)])
        self.right = np.array([*range(256), *(order[b] for _, b in merges)])
        self.pairs = HashIndex(self._pair(self.left[256:], self.right[256:]))
        self.halves = list(zip(self.left.tolist(), self.right.tolist()))
        self.joined = {pair: 256 + i for i, pair in enumerate(self.halves[256:])}
        self.follows: dict[tuple[int, int], bool] = {}

        model = Tokenizer.from_str(vocabulary).model
        usable = [i for i, t in enumerate(tokens) if order[t] == i and len(model.tokenize(t)) == 1]
        raw = [bytes(to_byte[c] for c in tokens[i]) for i in usable]
        self.lengths = sorted({len(r) for r in raw})
        ends = np.cumsum([len(r) for r in raw])
        hashes = hash_slices(np.frombuffer(b"".join(raw), np.uint8),
                             np.concatenate([[0], ends[:-1]]), ends)
        self.tokens, self.usable = HashIndex(hashes), np.array(usable)
        self.pieces: dict[str, bytes] = {}
        self.units: dict[str, bytes] = {}

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return mixed((first * len(self.left) + second).astype(np.uint64))

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves ``second`` after ``first`` as two tokens.

        Goes back in the order of merges, from the two whole tokens to the bytes at their border,
        and looks at each moment whether the tokens there would have been joined before they went
        into larger ones. Of equal merges the left one comes first.
        """
        fine = np.ones(len(first), bool)
        at = np.arange(len(first))
        a, b = first.copy(), second.copy()
        a_gone, b_gone = np.full(len(a), NEVER), np.full(len(b), NEVER)
        while len(at):
            merge = self.pairs.find(self._pair(a, b))
            joined = np.where(merge >= 0, merge + 256, NEVER)
            crossed = (joined < a_gone) & (joined <= b_gone) & (joined < NEVER)
            fine[at[crossed]] = False
            undo_a = a > b
            a_gone, b_gone = np.where(undo_a, a, a_gone), np.where(undo_a, b_gone, b)
            on = ~crossed & ((a >= 256) | (b >= 256))
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            at, a, b, a_gone, b_gone = at[on], a[on], b[on], a_gone[on], b_gone[on]
        return fine

    def _one_may_follow(self, first: int, second: int) -> bool:
        """``may_follow`` for two single tokens."""
        a, b, a_gone, b_gone = first, second, NEVER, NEVER
        while True:
            joined = self.joined.get((a, b), NEVER)
            if joined < a_gone and joined <= b_gone:
                return False
            if a < 256 and b < 256:
                return True
            if a > b:
                a_gone, a = a, self.halves[a][1]
            else:
                b_gone, b = b, self.halves[b][0]

    def _finish(self, place: list[int], found: Iterator[tuple[int, int, int]],
                last: np.ndarray, count: np.ndarray) -> None:
        """Fill in ``last`` and ``count`` from the tokens (end, length, token) found, in order of place."""
        lasts, counts = last.tolist(), count.tolist()
        for at, (end, length, token) in zip(place, found):
            if length == at:
                lasts[end], counts[end] = token, 1
            elif not counts[end]:
                pair = (lasts[end - length], token)
                if pair not in self.follows:
                    self.follows[pair] = self._one_may_follow(*pair)
                if self.follows[pair]:
                    lasts[end], counts[end] = token, counts[end - length] + 1
        last[:], count[:] = lasts, counts

    def _count_pieces(self, pieces: list[str]) -> None:
        """Add the steps of new pieces to the table."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        size = np.array([len(r) for r in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        starts = np.concatenate([[0], np.cumsum(size)[:-1]])
        place = np.arange(len(data)) - np.repeat(starts, size) + 1  # length of the prefix
        hashes = SliceHashes(data)
        ends, lengths, tokens = [], [], []
        for length in self.lengths:
            at = np.flatnonzero(place >= length)
            if not len(at):
                break
            found = self.tokens.find(hashes.of(at + 1 - length, at + 1))
            hit = found >= 0
            ends.append(at[hit])
            lengths.append(np.full(int(hit.sum()), length))
            tokens.append(self.usable[found[hit]])
        end, length, token = map(np.concatenate, (ends, lengths, tokens))
        order = np.argsort(place[end], kind="stable")
        end, length, token = end[order], length[order], token[order]
        bounds = np.searchsorted(place[end], np.arange(1, size.max() + 2))

        last, count = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        # The place from which on only a few pieces are left.
        most = max(min(size.max(), LONG), np.sort(size)[-FEW - 1] if len(size) > FEW else 0)
        for i in range(1, most + 1):
            now = slice(bounds[i - 1], bounds[i])
            e, n, t = end[now], length[now], token[now]
            whole = n == i
            last[e[whole]], count[e[whole]] = t[whole], 1
            part = ~whole & (count[e] == 0)
            e, n, t = e[part], n[part], t[part]
            fits = self.may_follow(last[e - n], t)
            e, n, t = e[fits], n[fits], t[fits]
            last[e], count[e] = t, count[e - n] + 1
        rest = slice(bounds[most], None)
        if len(end[rest]):
            self._finish(place[end[rest]].tolist(), zip(
                end[rest].tolist(), length[rest].tolist(), token[rest].tolist()), last, count)

        # Bytes that end a character, and the change of the count from one to the next.
        full = np.ones(len(data), bool)
        full[:-1] = (data[1:] & 0xC0) != 0x80
        full[starts[1:] - 1] = True
        counts = count[full]
        steps = np.diff(counts, prepend=0)
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        steps[bounds[:-1]] = counts[bounds[:-1]]
        packed = _signed(steps)
        for i, piece in enumerate(pieces):
            self.pieces[piece] = packed[bounds[i]:bounds[i + 1]]

    def _count_units(self, units: list[str]) -> None:
        """Add the steps of new units to the table: words with the white space before them."""
        split = [PIECE.findall(u) for u in units]
        white = [LEADING.match(u)[0] for u in units]
        new = {p for ps in split for p in ps} | {w for w in white if len(w) > 1} | {
            c for ps in split for p in ps if p[0] == "'" and len(p) == 3 for c in p[:2]}
        new = sorted(new - self.pieces.keys(), key=len)
        held = 0
        block: list[str] = []
        for piece in new:
            block.append(piece)
            held += len(piece)
            if held > BLOCK_BYTES:
                self._count_pieces(block)
                held, block = 0, []
        if block:
            self._count_pieces(block)
        for unit, pieces, space in zip(units, split, white):
            self.units[unit] = self._unit_steps(pieces, space)

    def _unit_steps(self, pieces: list[str], space: str) -> bytes:
        steps = [self._piece_steps(p) for p in pieces]
        if len(space) < 2 or len(pieces) == 1:
            return b"".join(steps)
        # Until a word follows, all white space is one piece; then its last character leaves it.
        run = self.pieces[space]
        rest = b"".join(steps[1:])
        change = _sum(steps[0]) + _sum(rest[:2]) - _sum(run)
        return run + _signed(np.array([change])) + rest[2:]

    def _piece_steps(self, piece: str) -> bytes:
        steps = self.pieces[piece]
        if piece[0] != "'" or len(piece) != 3 or not piece[1].isalpha():
            return steps
        # "'r" is a mark and a letter until "'re" is complete.
        letter = _sum(self.pieces[piece[1]])
        return steps[:1] + _signed(np.array([letter, _sum(steps) - 1 - letter]))

    def steps(self, texts: list[str]) -> list[bytes]:
        """For each text a signed byte for each character: the change in the token count."""
        cut = []
        for text in texts:
            parts = [text]
            for special in self.specials:
                parts = [x for p in parts for x in _around(p, special)] if special in text else parts
            cut.append([p if p in self.specials else _units(p) for p in parts])
        if len(self.units) > TABLE_SIZE:
            self.units.clear()
            self.pieces.clear()
        if len(self.follows) > TABLE_SIZE:
            self.follows.clear()
        wanted = {u for parts in cut for p in parts if isinstance(p, list) for u in p}
        for parts in cut:  # the beginnings of a special string are ordinary text after the last word
            for before, part in zip([[]] + parts, parts):
                if isinstance(part, str):
                    wanted.add(_tail(before) + part[:-1])
        new = [u for u in wanted if u not in self.units]
        if new:
            self._count_units(new)
        return [b"".join(self._part_steps(b, p) for b, p in zip([[]] + parts, parts))
                for parts in cut]

    def _part_steps(self, before: list[str] | str, part: list[str] | str) -> bytes:
        if isinstance(part, list):
            return b"".join(map(self.units.__getitem__, part))
        tail = _tail(before)
        growing = self.units[tail + part[:-1]][len(tail):]
        return growing + _signed(np.array([1 - _sum(growing)]))


def _tail(part: list[str] | str) -> str:
    return part[-1] if isinstance(part, list) and part else ""


def _around(text: str, special: str) -> list[str]:
    parts = [x for p in text.split(special) for x in (special, p)][1:]
    return [p for p in parts if p]


def _units(text: str) -> list[str]:
    if LOOSE.search(text):
        return UNIT.findall(text)
    first, *rest = text.replace("\n", " \n").split(" ")
    return ([first] if first else []) + [r if r[0] == "\n" else " " + r for r in rest]


def _signed(values: np.ndarray) -> bytes:
    small = values.astype(np.int8)
    if (small != values).any():
        raise OverflowError("a character changes the token count by more than 127")
    return small.tobytes()


def _sum(steps: bytes) -> int:
    return int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))


def tokens_of_prefix(steps: bytes, characters: int) -> int:
    """Tokens of a text's first ``characters`` characters."""
    return _sum(steps[:characters])


def prefix_within(steps: bytes, budget: int) -> int:
    """Characters of the longest beginning that has at most ``budget`` tokens."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


@lru_cache(maxsize=2)
def counter(vocabulary: str) -> PrefixCounter:
    return PrefixCounter(vocabulary)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text",
                 drop_text: bool = False) -> DataFrame:
    """``docs`` with n_tokens and token_steps, the steps of every prefix.

    ``tokenizer_file`` is a byte-level BPE vocabulary in the JSON format of the tokenizers library,
    whose counts these equal; a special string inside a text counts as its one token. A null or
    empty text has no tokens and no steps.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts: pa.Array) -> dict[str, object]:
        steps = counter(vocabulary.value).steps(texts.fill_null("").to_pylist())
        return {"n_tokens": [_sum(s) for s in steps], "token_steps": pa.array(steps, pa.binary())}

    return with_batch_columns(docs, text, "n_tokens long, token_steps binary", compute, drop_text)
