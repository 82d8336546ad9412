"""Alignment against plain edit distances, short and edited items, and items that share an opening."""

from __future__ import annotations

import random
import time

import numpy as np

from pulsekit.llm import decontamination as D


def _distance(item, region) -> int:
    """Fewest edits between the item and any part of the region."""
    row = [0] * (len(region) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, r in enumerate(region, 1):
            new.append(min(row[j - 1] + (c != r), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_alignment_equals_edit_distance():
    draw = random.Random(2)
    for budget in (1, 2, 4):
        items, regions, want = [], [], []
        for _ in range(60):
            item = [draw.randrange(97, 101) for _ in range(draw.randrange(18, 60))]
            passage = list(item)
            for _ in range(draw.randrange(budget + 3)):
                at = draw.randrange(2 * budget + 2, len(passage))  # the passage starts where the band expects it
                passage[at:at + draw.randrange(2)] = [draw.randrange(97, 101)] * draw.randrange(2)
            region = [0] * (2 * budget) + passage + [0] * (2 * budget)
            items.append(np.array(item, np.uint32))
            regions.append(np.array(region, np.uint32))
            want.append(min(_distance(item, region), budget + 1))
        assert D.aligned(items, regions, budget)[0].tolist() == want


def _letters(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(n))


def test_items_of_every_length(spark):
    items = {n: _letters(n, n) for n in range(1, 30)}
    edited = {n: t[:2] + "z" + t[3:] for n, t in items.items()}
    docs = spark.createDataFrame([(n, f"Before {t}, after.", "x") for n, t in items.items()]
                                 + [(100 + n, f"Before {t}, after.", "x") for n, t in edited.items()],
                                 "doc_id long, text string, item_id string")
    found = {(r.doc_id, r.item_id, r.edits) for r in D.contaminated(
        docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()}
    assert found == {(n, n, 0) for n in items} | {(100 + n, n, 1) for n in items if D.edit_budget(5 * n)}
    assert D.edit_budget(17) == 0 and D.edit_budget(18) == 1 and D.edit_budget(100) == 8


def test_a_shared_opening_costs_little():
    opening = _letters(1, 20)
    index = D._Items(list(range(2000)), [f"{opening} {_letters(5 + i, 15)}" for i in range(2000)])
    start = time.perf_counter()
    assert list(index.matches(f"{opening} but nothing else that any item has")) == []
    assert [m[0] for m in index.matches(f"{opening} {_letters(5 + 77, 15)}")] == [77]
    assert time.perf_counter() - start < 3
