"""The repetition verdict against a plain version; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from cadenza.llm import repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_shares(text):
    """Largest share of characters inside repeated windows beyond its limit, and that of repeated lines."""
    words = WORD.findall(text)
    total = max(1, sum(map(len, words)))
    shares = {}
    for size in repetition.WINDOW_LIMITS:
        found = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        often = Counter(found)
        covered = {i + k for i, w in enumerate(found) if often[w] > 1 for k in range(size)}
        shares[size] = sum(len(words[i]) for i in covered) / total
    lines = [line for line in text.split("\n") if WORD.search(line)]
    repeated = [line for i, line in enumerate(lines) if line in lines[:i]]
    return shares, sum(map(len, repeated)) / max(1, sum(map(len, lines)))


def made_up_text(draw):
    def fresh(count):
        return [draw.choice(["é", "wo", "日", "x"]) * draw.randrange(1, 9) + str(draw.randrange(10**6))
                for _ in range(count)]

    passage, line = fresh(draw.randrange(4, 16)), " ".join(fresh(draw.randrange(1, 5)))
    parts = [" ".join(fresh(draw.randrange(5, 60))), *[" ".join(passage)] * draw.randrange(4),
             *[f"\n{line}\n"] * draw.randrange(12), " ".join(fresh(draw.randrange(60)))]
    draw.shuffle(parts)
    return " ".join(parts) if draw.random() < 0.5 else "\n".join(parts)


def test_verdict_equals_plain_version():
    draw = random.Random(8)
    texts = [made_up_text(draw) for _ in range(600)]
    found = repetition.measure_repetition(pa.array(texts))
    reasons = Counter()
    for i, text in enumerate(texts):
        shares, lines = plain_shares(text)
        assert found["repeat_share"][i] == pytest.approx(max(shares.values()))
        assert found["dup_line_share"][i] == pytest.approx(lines)
        windows = any(shares[size] > limit for size, limit in repetition.WINDOW_LIMITS.items())
        too_many = lines > repetition.LINE_LIMIT
        assert found["kept"][i] == (not (found["base_failed"][i] or windows or too_many)), text
        reasons[bool(found["base_failed"][i]), windows, too_many] += 1
    assert reasons[False, False, False] > 50 and reasons[False, False, True] > 0
    assert sum(n for (_, windows, _), n in reasons.items() if windows) > 50
