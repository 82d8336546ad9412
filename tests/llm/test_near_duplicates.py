"""Deduplication where ids repeat."""

from __future__ import annotations

import random

from pulsekit.llm import near_duplicates


def _prose(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("river stone winter letter garden market silver window answer".split()) for _ in range(n))


def test_no_text_of_a_repeated_id_is_lost(spark):
    rows = [(1, _prose(1)), (1, _prose(2)), (2, _prose(3)), (2, _prose(3)), (3, _prose(2)), (4, _prose(1) + " end"), (5, None),
            (5, ""), (2, None)]
    docs = spark.createDataFrame([(i, t, "c") for i, t in rows], "doc_id long, text string, copy string")
    want = sorted([(1, _prose(1)), (1, _prose(2)), (2, _prose(3)), (5, ""), (2, ""), (5, "")])
    for _ in range(2):
        kept = near_duplicates.one_of_each(docs.repartition(3)).collect()
        assert sorted((r.doc_id, r.text or "") for r in kept if r.text) == [w for w in want if w[1]]
        assert {r.doc_id for r in kept if not r.text} == {2, 5}
