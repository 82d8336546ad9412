"""Token ids against the tokenizer on uncut texts, and the way back to bytes."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from pulsekit.llm import byte_bpe


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_cuts_change_no_ids(rank_file):
    cut = byte_bpe.ByteBPE(rank_file, part=5, long_space=3)
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choice(["a", "B", "7", "'s", "'", " ", " ", "\n", "\t", "　", "\x85", "é", "字", "😀", "!", "\x1c"])
                       for _ in range(draw.randrange(40)))
        assert cut.encode(text).tolist() == cut.words.encode_ordinary(text), repr(text)


def test_very_long_runs(rank_file):
    bpe = byte_bpe.tokenizer(rank_file)
    for text in [" " * 3_000_000 + "x", "x" + "\n" * 2_000_000, "ab" * 300_000, "字。" * 200_000]:
        ids = bpe.encode(text)
        assert bpe.decode(ids) == text.encode()
    assert bpe.encode(" " * 3_000_000 + "x")[-1] == bpe.encode(" x")[0]


def test_round_trip_of_odd_rows(spark, rank_file):
    texts = ["Some text.", "Some text.", None, "", "<|endoftext|> é́ 😀\r\n", " word" * 60_000]
    docs = spark.createDataFrame([(i if i else None, t, b"x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids binary, data string")
    rows = byte_bpe.decoded(byte_bpe.encoded(docs)).collect()
    words = byte_bpe.tokenizer(rank_file).words
    assert sorted((r.doc_id or 0, bytes(r.data)) for r in rows) == [(i, (t or "").encode()) for i, t in enumerate(texts)]
    assert all(np.frombuffer(r.ids, "<u4").tolist() == words.encode_ordinary(texts[r.doc_id or 0] or "") for r in rows)
    assert byte_bpe.decoded(byte_bpe.encoded(docs.limit(0))).collect() == []


def test_ids_cut_within_a_character(rank_file):
    bpe = byte_bpe.tokenizer(rank_file)
    ids = bpe.encode("😀")
    assert len(ids) > 1 and bpe.decode(ids[:1]) == "😀".encode()[:len(bpe.decode(ids[:1]))]
