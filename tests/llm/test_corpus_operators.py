"""Operators on whole corpora against brute force; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from cadenza.llm import mixing, near_dups, packing, quality_model, topk
from cadenza.llm.batches import stored
from cadenza.llm.components import components

DOCS = "doc_id long, text string, source string, component_id string"


def made_up_docs():
    draw = random.Random(3)
    rows = [(None, "no id here", "a"), (1, None, None), (2, "", "a"), (3, "two words", "b"),
            (4, "Two  words", "b")]
    base = [f"w{draw.randrange(500)}" for _ in range(120)]
    for i in range(10, 60):
        words = list(base) if i % 2 else [f"v{draw.randrange(900)}" for _ in range(80)]
        for _ in range(draw.randrange(6)):
            words[draw.randrange(len(words))] = f"u{draw.randrange(99)}"
        rows += [(i, " ".join(words), draw.choice("abc"))] * (1 + (i % 17 == 0))
    return [(*r, "x") for r in rows]


@pytest.mark.parametrize("limit", [2048, 5])
def test_near_copies_equal_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(near_dups, "BUCKET_ROWS", limit)
    monkeypatch.setattr(near_dups, "CLUSTER_ROWS", limit)
    rows = made_up_docs()
    found = near_dups.near_copies(spark.createDataFrame(rows, DOCS), 3, 85).collect()
    assert len(found) == len(rows)
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    least = {d: d for d in sets if d is not None}
    for _ in least:  # enough passes for the longest chain
        for a in least:
            for b in least:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    for row in found:
        assert row.n_shingles == len(sets[row.doc_id])
        assert row.component_id == least.get(row.doc_id)
        assert row.kept == (row.doc_id == row.component_id)


def test_near_copies_with_empty_rows_of_the_same_id(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(2, text + " end"), (1, text), (1, None), (1, ""), (3, "x"), (3, " "), (4, "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = near_dups.near_copies(docs, 3, 85).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [
        (1, 1), (1, 1), (1, 1), (2, 1), (3, 3), (3, 3), (4, 4)]
    assert near_dups.near_copies(docs.limit(0)).collect() == []


def test_signatures_within_the_limit_meet_however_errors_are_spread(spark):
    spread = [c * near_dups.CHUNK + i for i in range(near_dups.CHUNK) for c in range(near_dups.CHUNKS)]
    first, second = bytearray(near_dups.SYMBOLS), bytearray(near_dups.SYMBOLS)
    for place in spread[:near_dups.CLUSTER_ERRORS]:
        second[place] = 1
    sets = spark.createDataFrame([(1, first), (2, second)], "node long, signature binary")
    found = near_dups.signature_clusters(sets).collect()
    assert {r.node: r.component for r in found} == {1: 1, 2: 1}


def test_large_groups_connect_across_blocks(spark):
    """A group whose members only link with the next higher number, searched a few at a time."""
    rows = spark.range(40).selectExpr("id AS node", "1L AS key", "40L AS members", "0L AS centre")

    def link(placed):
        def neighbours(group):
            nodes = set(group.node)
            return pd.DataFrame([(n, n + 1) for n in nodes if n + 1 in nodes and n != 19],
                                columns=["a", "b"], dtype="int64")
        return placed.groupBy("key", "p", "q").applyInPandas(neighbours, "a long, b long")

    found = near_dups.connect_groups(rows, 8, link).collect()
    assert {r.node: r.component for r in found} == {i: 0 if i < 20 else 20 for i in range(40)}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(300)] + [(500, 400), (400, 500), (7, 7)]
    found = components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(301)}, 400: 400, 500: 400}


def test_top_products_equal_brute_force(spark):
    random_ = np.random.default_rng(5)
    vectors = {i: random_.normal(size=6).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 420)}
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (None, [1.0] * 6)]
    rows = [*vectors.items(), *odd, (0, vectors[0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk.top_products(frame, frame.vec_id % 50 == 0).collect()
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors.items()}
    expected = set()
    for q in range(0, 420, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], w)), i) for i, w in whole.items() if i != q)
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in found} == expected


def test_top_products_of_several_shards_and_huge_components(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 500)
    monkeypatch.setattr(topk, "QUERY_ROWS", 20)
    random_ = np.random.default_rng(6)
    vectors = {i: random_.normal(size=4).tolist() for i in range(3000)}
    vectors |= {3000: [2.0 ** 54, 0.0, 0.0, 1.0], 3001: [-2.0 ** 60, 1.5, 0.0, 0.0]}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = topk.top_products(frame, frame.vec_id % 50 == 0).collect()
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors.items()}
    largest = (1 << 63) - 1
    expected = set()
    for q in range(0, 3001, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], w)), i) for i, w in whole.items() if i != q)
        expected |= {(q, rank + 1, i, min(-s, largest)) for rank, (s, i) in enumerate(scores[:5])}
    got = {(r.query_id, r.rank, r.vec_id, r.score) for r in found}
    assert {r for r in got if r[0] != 3000} == {r for r in expected if r[0] != 3000}
    assert {r[3] for r in got if r[0] == 3000} == {largest}  # beyond 64 bits all scores are equal


def test_a_packed_mix_gives_back_every_sequence(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = [(i, " ".join(f"w{i} t{j}" for j in range(20 + i % 90)), "a" if i % 9 else "b", "x")
            for i in range(120)]
    mixed = stored(mixing.mixed_texts(spark.createDataFrame(rows, DOCS)), "mix")
    texts = {r.k: r.text for r in mixed.selectExpr("xxhash64(doc_id, text) AS k", "text").collect()}
    pieces = packing.pack_documents(mixed, path).collect()
    assert len(texts) > len({r.doc_id for r in pieces})  # some documents are there in several forms
    sequences = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.position)):
        ids = library.encode(texts[r.text_key], add_special_tokens=False).ids + [1]
        sequence = sequences.setdefault(r.sequence_id, [])
        assert len(sequence) == r.position
        sequence += ids[r.piece_start:r.piece_start + r.piece_length]
        assert len(sequence) <= r.capacity
    total = sum(len(library.encode(r.text, add_special_tokens=False).ids) + 1 for r in mixed.collect())
    assert sum(map(len, sequences.values())) == total


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "w " * (40 + i % 90), "a" if i % 3 else "b", "x") for i in range(400)]
    rows += [(900, "tiny source", None, "x"), (901, None, "a", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.allot_words(docs).collect()
    assert len(found) == len(rows) and all(r.taken <= 3 * r.size for r in found)
    for target in {r.target for r in found}:
        taken = sum(r.taken for r in found if r.target == target)
        assert abs(taken - target) <= 0.03 * target + mixing.BLOCK_WORDS
    texts = mixing.mixed_texts(docs).collect()
    assert sum(len(r.text.split()) for r in texts) == sum(r.taken for r in found)
    assert mixing.allot_words(docs.limit(0)).collect() == []


def test_shuffled_is_a_permutation():
    for count in (1, 2, 3, 100, 1025):
        assert sorted(mixing.shuffled(np.arange(count), count, 4)) == list(range(count))


def test_quality_model_tells_held_out_texts_apart(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(f"{draw.choice('abcdefgh')}{'!!' if i % 2 else ''}" for _ in range(40)), i % 2)
            for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], 1 - r[2]) for r in rows[:160]], "doc_id long, label int")
    model = quality_model.fit_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in quality_model.score_quality(docs, model).collect()}
    assert all((scores[i] > 0.5) == (kind == 0) for i, _, kind in rows[160:])
    assert 0 <= scores[999] <= 1
    plain = quality_model.fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in quality_model.score_quality(docs, plain).collect()} == {0.5}
