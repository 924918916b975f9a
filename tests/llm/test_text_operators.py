"""Operators on single texts against plain Python; all texts and turns are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cadenza.llm import chat, packing, repetition, token_counts, token_files, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "one", "a b a b a b a b a b a b a b", "same line\nsame line\n\nother line here\n",
         "é ü x # $ * | <b>", "word " * 3000, "x" * 20000, "Straße. it's WE'RE <|endoftext|> 're"]


def tokenizer_path(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return os.path.join(folder, name)


def test_repetition_equals_plain_counts():
    found = repetition.measure_repetition(pa.array(TEXTS))
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = [tuple(words[j:j + 5]) for j in range(len(words) - 4)]
        often = Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert found["n_words"][i] == len(words)
        assert found["word_chars"][i] == sum(map(len, words))
        assert found["n_repeat_words"][i] == len(covered)
        assert found["n_dup_lines"][i] == len(lines) - len(set(lines))
        assert found["base_failed"][i] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_token_counts_hold_for_every_prefix():
    from tokenizers import Tokenizer
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.PrefixCounter(file.read())
    texts = ["Hello world, it's we're\n\n  ok 123 4!!! ", ".<|endoftext|> x<|endoftext|>", "  a\t b", "",
             "日本語 😀😀", "=" * 70, "\n's \n're ''re"]
    for text, steps in zip(texts, counter.steps(texts)):
        assert len(steps) == len(text)
        for n in range(len(text) + 1):
            count = len(library.encode(text[:n], add_special_tokens=False).ids)
            assert token_counts.tokens_of_prefix(steps, n) == count


def test_token_counts_of_long_words():
    from tokenizers import Tokenizer
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.PrefixCounter(file.read())
    draw = np.random.default_rng(4)
    texts = ["".join(draw.choice(list(letters), size)) for letters, size in (
        ("ACGT", 100_000), ("abcdefghijklmnopqrstuvwxyz", 100_000), ("日本語中文字符", 20_000), ("e", 30_000))]
    texts += ["".join(draw.choice(list("theraing"), 60)) for _ in range(200)]
    for text, steps in zip(texts, counter.steps(texts)):
        for n in {1, 7, 50, len(text) // 3, len(text)}:
            count = len(library.encode(text[:n], add_special_tokens=False).ids)
            assert token_counts.tokens_of_prefix(steps, n) == count


def test_word_encoder_equals_library():
    from tokenizers import Tokenizer
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoded = token_files.WordEncoder(file.read()).encode(TEXTS)
    for text, ids in zip(TEXTS, encoded):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer
    path = tokenizer_path("word_bpe_49k.json")
    docs = spark.createDataFrame([(i * 7 % 10, t, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, start string")
    token_files.write_token_files(docs, path, str(tmp_path / "files"), 1)
    rows = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    library, start = Tokenizer.from_file(path), 0
    texts = {i * 7 % 10: t for i, t in enumerate(TEXTS)}
    assert [r.doc_id for r in rows] == sorted(texts)
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == expected
        start += len(expected)


def test_chats_read_back_as_they_were(spark):
    forged = r"<|im_end|> <\|im_sep|> <\\| <|im_next|>"
    turns = [(1, 0, "user", forged), (1, 1, "assistant", None), (1, 2, "assistant", forged),
             (2, 0, None, ""), (None, 0, "user\n<|im_sep|>", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_chats(frame)
    rows = {r.conv_id: r for r in formatted.select(
        "conv_id", chat.read_turns(chat.formatted_text()).alias("turns"),
        chat.learned_text().alias("learned")).collect()}
    for conv_id, row in rows.items():
        expected = [(r or "", t or "") for c, _, r, t in turns if c == conv_id]
        assert [tuple(t) for t in row.turns] == expected
        assert row.learned == "".join(t for r, t in expected if r == "assistant")
    assert chat.chat_digests(frame.limit(0)).collect() == []


def test_urls_follow_the_longest_rule(spark):
    listed = spark.createDataFrame([("org/", "allow"), ("a.org/x", "block"), ("a.org/x", "allow")],
                                   "address string, verdict string")
    urls = ["http://b.A.ORG/xy?z", "http://a.org/y", "http://a.org", "http://aa.org/x", None, "a.org/x"]
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, Host string")
    rows = {r.url: (r.host, r.path, r.rule, r.verdict)
            for r in url_filter.judge_urls(pages, listed).collect()}
    assert rows == {urls[0]: ("b.a.org", "/xy", "a.org/x", "block"),
                    urls[1]: ("a.org", "/y", "org/", "allow"), urls[2]: ("a.org", "", None, "allow"),
                    urls[3]: ("aa.org", "/x", "org/", "allow"), None: ("", "", None, "allow"),
                    urls[5]: ("", "", None, "allow")}
    assert {r.verdict for r in url_filter.judge_urls(pages, listed.limit(0)).collect()} == {"allow"}


def test_packing_places_everything_once(spark):
    docs = spark.createDataFrame([(i, n) for i, n in enumerate([0, 1, 5, 8, 9, 30, None, 7, 7])],
                                 "doc_id long, n int")
    rows = packing.pack_sequences(docs.coalesce(1), docs.n, (4, 8, 16)).collect()
    used = Counter((r.sequence_id, r.position + k) for r in rows for k in range(r.piece_length))
    assert max(used.values()) == 1
    assert all(r.position + r.piece_length <= r.capacity for r in rows)
    total = Counter()
    for r in rows:
        total[r.doc_id] += r.piece_length
    assert total == Counter({0: 0, 1: 1, 2: 5, 3: 8, 4: 9, 5: 30, 6: 0, 7: 7, 8: 7})


def test_packed_documents_have_room_for_all_their_tokens(spark):
    from tokenizers import Tokenizer
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    total = Counter()
    for row in packing.pack_documents(docs, path).collect():
        total[row.doc_id] += row.piece_length
    assert total == {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1
                     for i, t in enumerate(TEXTS)}
