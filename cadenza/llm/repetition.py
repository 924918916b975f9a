"""Rules against texts that repeat themselves.

For several window lengths, rolling hashes find word windows that occur more than once in a text;
the rule looks at the share of the text's characters inside them, and at the share inside lines that
repeat an earlier line. The work is done in numpy for all texts of an Arrow batch at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cadenza.llm.batches import with_batch_columns
from cadenza.llm.words import find_words, hash_slices, mixed, windows

# Largest share of characters inside repeated windows, by window length in words, and inside
# repeated lines. The first occurrence of a window counts, that of a line does not.
WINDOW_LIMITS = {5: 0.25, 7: 0.22, 10: 0.20}
LINE_LIMIT = 0.30
MIN_WORDS = 10
BASE_WINDOW, BASE_PERCENT = 5, 20

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "repeat_share double, dup_line_share double, base_failed boolean, kept boolean")


def _total(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between neighbouring ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _found_again(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their text, and which repeat an earlier one."""
    keys = mixed(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_ | later, later


def measure_repetition(texts: pa.Array) -> dict[str, np.ndarray]:
    """The rule's columns for each text; a null or empty text has no words and fails."""
    words = find_words(texts)
    data, count = words.data, len(texts)
    n_words = np.diff(words.first)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = characters[words.ends] - characters[words.starts]
    total_chars = _total(word_chars, words.first)
    of_text, hashes = words.texts(), hash_slices(data, words.starts, words.ends)

    failed = np.zeros(count, bool)
    share = np.zeros(count)
    repeat_words = np.zeros(count, np.int64)
    for size, limit in WINDOW_LIMITS.items():
        rolled, at = windows(words, hashes, size)
        if size > BASE_WINDOW:  # a repeated longer window holds repeated shorter ones
            again = repeat_words[of_text[at]] > 0
            rolled, at = rolled[again], at[again]
        found = at[_found_again(of_text[at], rolled)[0]]
        places = len(hashes) + 1
        steps = np.bincount(found, minlength=places) - np.bincount(found + size, minlength=places)
        covered = np.cumsum(steps)[:-1] > 0
        if size == BASE_WINDOW:
            repeat_words = _total(covered, words.first)
        inside = _total(covered * word_chars, words.first) / np.maximum(total_chars, 1)
        share = np.maximum(share, inside)
        failed |= inside > limit

    # Lines: cut at each newline and between texts; a line counts if it holds a word.
    cuts = np.flatnonzero(data == 0x0A)
    begins = np.concatenate([words.offsets[:-1], cuts + 1])
    ends = np.concatenate([cuts, words.offsets[1:]])
    begins.sort()
    ends.sort()
    held = (np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, begins))
    begins, ends = begins[held], ends[held]
    line_text = np.searchsorted(words.offsets, begins, side="right") - 1
    later = _found_again(line_text, hash_slices(data, begins, ends))[1]
    line_chars = (characters[ends] - characters[begins]).astype(float)
    line_share = (np.bincount(line_text[later], line_chars[later], count)
                  / np.maximum(np.bincount(line_text, line_chars, count), 1))

    base_failed = (n_words < MIN_WORDS) | (100 * repeat_words > BASE_PERCENT * n_words)
    return {
        "n_words": n_words, "word_chars": total_chars,
        "n_symbols": _total(SYMBOLS[data], words.offsets),
        "n_dup_lines": np.bincount(line_text[later], minlength=count), "n_repeat_words": repeat_words,
        "repeat_share": share, "dup_line_share": line_share, "base_failed": base_failed,
        "kept": ~(base_failed | failed | (line_share > LINE_LIMIT)),
    }


def judge_repetition(docs: DataFrame, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with the rule's figures and whether each text is kept; other columns stay.

    A null or empty text has no words and is not kept. Columns with the names of the figures are replaced.
    """
    return with_batch_columns(docs, text, COLUMNS, measure_repetition, drop_input=drop_text)
