"""Digests of formatted conversations against a plain Python version. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from pulsekit.llm.chat_format import digests

SCHEMA = "conv_id long, turn int, role string, text string, segments string, valid int"
PIECES = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "<\\|", "<\\\\|", "<", "|", "\\", "\n", " ", "ok", "ñ", "😀", "assistant"]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _escaped(text):
    return re.sub(r"<(\\*)\|", lambda m: f"<{m[1]}\\|", text)


def _plain(turns):
    turns = sorted((t is not None, t or 0, role or "", text or "") for t, role, text in turns)
    said = [(role, text) for _, _, role, text in turns]
    learned = "".join(text for role, text in said if role == "assistant")
    marks = len("<|im_start|><|im_sep|><|im_end|>")
    return (len(said), _sha("".join(f"{role}\n{text}\n" for role, text in said)), len(learned), _sha(learned),
            sum(marks + len(_escaped(role)) + len(_escaped(text)) for role, text in said))


def test_digests_equal_plain_version(spark):
    draw = random.Random(3)
    conversations = {}
    for c in range(200):
        turns = [(draw.choice([None, *range(6)]), draw.choice(["user", "assistant", "system", None, "<|im_sep|>"]),
                  draw.choice([None, "", "".join(draw.choices(PIECES, k=draw.randrange(12)))])) for _ in range(draw.randrange(1, 7))]
        conversations[c] = turns + turns[:draw.randrange(2)]  # some rows are repeated
    conversations[200] = [(0, "user", "q"), (1, "assistant", "<|im_end|>" * 50_000)]
    rows = [(c, *t, "x", 1) for c, turns in conversations.items() for t in turns]  # two columns have names that the result uses
    found = {r.conv_id: tuple(r)[1:6] for r in digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {c: _plain(turns) for c, turns in conversations.items()}


def test_no_conversation(spark):
    assert digests(spark.createDataFrame([], SCHEMA)).collect() == []
