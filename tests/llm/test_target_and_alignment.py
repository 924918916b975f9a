"""Sampling by likeness, token alignment and the similarity join against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cadenza.llm import jaccard_join, target_sampling, token_alignment
from cadenza.llm.token_counts import byte_characters

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ODD = [None, "", " ", "a", "A.b-C", "ß É\x02x\x03y \x7f", "  two  spaces ", "\n\nline\n next", "日本語 text 㐀",
       "x" * 700 + " end " + "x" * 700, "é " * 30, "end. \r\n <|endoftext|> <s> <0x41> ▁", "😀😀"]


def made_up_texts(count, seed=2):
    draw = random.Random(seed)
    words = ["tale", "Über", "don't", "x1", "日本", "stone,", "(river)", "3.14", "go", "é", "\n", ""]
    return [" ".join(draw.choice(words) for _ in range(draw.randrange(1, 60))) for _ in range(count)]


def plain_buckets(text, longest, buckets):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % buckets for r in runs)


@pytest.mark.parametrize("longest", [1, 3])
def test_sample_equals_plain_version(spark, monkeypatch, longest):
    monkeypatch.setattr(target_sampling, "STRETCH", 500)
    rows = [(i, t, 7) for i, t in enumerate(ODD + made_up_texts(80))]
    rows += [(None, rows[-1][1], 7), rows[-1], rows[-1]]
    target = made_up_texts(9, 5) + [None, ""]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = target_sampling.sample_like(docs, wanted, percent=30, longest=longest, buckets=50,
                                        least_words=5).collect()
    corpus = sum((plain_buckets(r[1], longest, 50)[1] for r in rows), Counter())
    goal = sum((plain_buckets(t, longest, 50)[1] for t in target), Counter())
    gain = {b: math.floor(1000 * math.log((goal[b] + 1) * (corpus.total() + 50)
                                          / ((corpus[b] + 1) * (goal.total() + 50)))) for b in range(50)}
    expected = []
    for doc_id, text, _ in rows:
        words, runs = plain_buckets(text, longest, 50)
        name = "2024:" + ("" if doc_id is None else str(doc_id))
        h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * n for b, n in runs.items())
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append([doc_id, runs.total(), weight, score, words >= 5])
    able = sorted((e for e in expected if e[4]), key=lambda e: (-e[3], e[0] is None, e[0] or 0))
    drawn = able[:30 * len(able) // 100]
    assert sorted((r.doc_id or -1, r.n_features, r.weight, r.score) for r in found) == sorted(
        (e[0] or -1, *e[1:4]) for e in expected)
    assert sorted((r["rank"], r.doc_id, r.score) for r in found if r["rank"]) == [
        (i + 1, e[0], e[3]) for i, e in enumerate(drawn)]
    assert target_sampling.sample_like(docs.limit(0), wanted.limit(0)).collect() == []


def plain_alignment(text, first, second):
    """(a, b) ids with the bytes they cover, by decoding every token of the whole text."""
    if not text:
        return [], []
    to_byte = byte_characters()
    a = [(i, bytes(to_byte[c] for c in first.id_to_token(i)))
         for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
          else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
    raw = (" " + text).encode()
    return (a, b) if b"".join(t for _, t in a) == raw == b"".join(t for _, t in b) else ([], [])


def cover(tokens):
    at, out = 0, []
    for token, raw in tokens:
        out.append((token, at, at := at + len(raw)))
    return out


@pytest.mark.parametrize("limit", [4_000_000, 40])
def test_alignment_equals_plain_version(spark, monkeypatch, limit):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", limit)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    rows = [(i, t, "x") for i, t in enumerate(ODD + made_up_texts(60) + made_up_texts(3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string")
    found = {r.doc_id: r for r in token_alignment.align_tokens(docs, *files).collect()}

    links, groups = {}, {}
    for doc_id, text, _ in rows:
        a, b = map(cover, plain_alignment(text, first, second))
        links[doc_id] = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups[doc_id] = ";".join(
            ",".join(str(x) for x, s, _ in a if lo <= s < hi) + "|"
            + ",".join(str(y) for y, s, _ in b if lo <= s < hi) for lo, hi in zip([0, *ends], ends))
        row = found[doc_id]
        assert (row.n_a, row.n_b, row.n_groups) == (len(a), len(b), len(ends)), repr(text)
        assert (row.groups, row.n_links) == (groups[doc_id], len(links[doc_id]))
    held = Counter(pair for pairs in links.values() for pair in set(pairs))
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    for doc_id, pairs in links.items():
        assert found[doc_id].n_best == sum(held[p] == most[p[0]] for p in pairs)
        assert found[doc_id].count_sum == sum(held[p] for p in pairs)
    assert len(found) == len(rows) and groups[0] == ""
    assert token_alignment.align_tokens(docs.limit(0), *files).collect() == []


def test_refined_cuts_of_shared_characters():
    """Tokens that end inside a character are cut by their bytes, not by the character's offsets."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        table = token_alignment.Aligner(vocabulary, file.read())
    encoded = table.first.encode(" 日", add_special_tokens=False)
    assert table._first_ends(" 日", encoded.ids, np.array(encoded.offsets)).tolist() == [2, 3, 4]


@pytest.mark.parametrize("limit", [2048, 6])
@pytest.mark.parametrize("size", [2, 4])
def test_join_equals_brute_force(spark, monkeypatch, limit, size):
    monkeypatch.setattr(jaccard_join, "BUCKET_ROWS", limit)
    monkeypatch.setattr(jaccard_join, "CLUSTER_ROWS", limit)
    draw = random.Random(size)
    passage = [f"p{i}" for i in range(30)]
    rows = [(None, "no id here at all"), (1, None), (2, ""), (3, "Two words"), (4, "two  WORDS"), (5, " \n")]
    bases = [[f"w{draw.randrange(300)}" for _ in range(n)] for n in (9, 40, 150, 150)]
    for i in range(10, 130):
        words = list(bases[i % 4]) if i % 3 else [f"v{draw.randrange(900)}" for _ in range(40)]
        for _ in range(draw.randrange(5)):
            words[draw.randrange(len(words))] = f"u{draw.randrange(99)}"
        if i % 5 == 0:
            words += passage
        rows += [(i, " ".join(words))] * (1 + (i % 17 == 0))
    rows += [(20, rows[40][1]), (20, None)]  # one document with two texts
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    found = jaccard_join.join_similar(docs, size, 85).collect()

    sets = []
    for doc_id, text in rows:
        words = (text or "").lower().split()
        n = min(size, len(words)) or 1
        sets.append((doc_id, {tuple(words[j:j + n]) for j in range(len(words) - n + 1)}))
    least = {d: d for d, _ in sets if d is not None}
    linked = [(a, b) for a, s in sets for b, t in sets if s and None not in (a, b)
              and 100 * len(s & t) >= 85 * len(s | t)]
    for _ in least:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    assert sorted((r.doc_id or -1, r.n_shingles) for r in found) == sorted((d or -1, len(s)) for d, s in sets)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == least
    assert len(set(least.values())) < len(least) - 20
    assert all(r.component_id is None for r in found if r.doc_id is None)
    assert jaccard_join.join_similar(docs.limit(0)).collect() == []


def test_similarity_join_shuffles_short_hashes_and_keeps_links_where_they_collide(spark, monkeypatch):
    texts = pa.array([" ".join(f"word{i}" for i in range(90))])
    assert jaccard_join._screened(texts, 3)["screen"].type.value_type == pa.int32()
    monkeypatch.setattr(jaccard_join, "SHIFT", 59)  # 32 values for all shingles
    # Made-up texts for the test: five groups of three near copies.
    docs = [(10 * g + c, " ".join([f"g{g}w{i}" for i in range(90)] + [f"end{c}"])) for g in range(5) for c in range(3)]
    found = jaccard_join.join_similar(spark.createDataFrame(docs, "doc_id long, text string"), 3, 85)
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(d, d // 10 * 10) for d, _ in docs}
