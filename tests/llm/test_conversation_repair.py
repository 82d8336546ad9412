"""Repairs against all possible edits of short conversations, and long ones that several tasks share.

All turns are made up for the test.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache
from hashlib import sha256

import pytest

from pulsekit.llm import conversation_repair as R

SCHEMA = "conv_id long, turn long, role string, text string, chunk string, copies string"


def _faults(rows):
    out, seen = [], set()
    for role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    return out


def _brute(rows):
    """(cost, audit, repaired turns) by trying every edit, for rows of (role, text)."""
    faults = _faults(rows)

    @lru_cache(maxsize=None)
    def best(i, state, inserted):
        options = [(0, "", ())] if i == len(rows) and state in "0a" else []
        free = {"0": "u", "s": "u", "a": "u", "u": "a"}[state]
        name = {"u": "user", "a": "assistant"}[free]

        def add(price, letter, to, turn, j, k):
            if (rest := best(j, to, k)) is not None:
                options.append((price + rest[0], letter + rest[1], turn + rest[2]))

        if inserted < 2:
            add(5, "I", free, ((name, ""),), i, inserted + 1)
        if i < len(rows):
            role, text = rows[i]
            add(2, "D", state, (), i + 1, 0)
            if faults[i] not in ("blank", "duplicate"):
                late = 5 if faults[i] else 0
                add(late + 1, "R", free, ((name, text),), i + 1, 0)
                if role[:1] == free or (role[:1] == "s" and state == "0"):
                    add(late, "K", role[:1], ((role, text),), i + 1, 0)
        return min(options, default=None)

    for i in reversed(range(len(rows))):  # from the end, so that the recursion stays shallow
        best(i, "0", 0), best(i, "a", 0), best(i, "u", 0), best(i, "s", 0)
    return best(0, "0", 0)


def _expected(rows):
    cost, audit, turns = _brute(tuple((r, t) for _, r, t in rows))
    faults = _faults([r[1:] for r in rows])
    numbers = [t for t, _, _ in rows if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest())


def _reports(spark, convs, chunks=None):
    rows = [(c, *r, "x", "y") for c, own in convs.items() for r in own]
    random.Random(1).shuffle(rows)
    turns = R.repaired(spark.createDataFrame(rows, SCHEMA), chunks)
    return {r.conv_id: tuple(r)[1:] for r in R.repair_report(turns).collect()}


def _conversation(draw, n, roles=("user", "assistant", "system", "tool", "")):
    order, turn = [], 0
    for i in range(n):
        turn += draw.choice([1, 1, 1, 2])
        text = draw.choice([f"T{i}.", f"T{i}.", f"T{i}", "Yes.", " ", "No"])
        order.append((turn, draw.choice(roles) if draw.random() < 0.4 else ("user", "assistant")[i % 2], text))
    return order


@pytest.mark.parametrize("chunks", [None, 60])
def test_repairs_are_the_cheapest(spark, chunks):
    draw = random.Random(4)
    convs = {c: _conversation(draw, draw.randrange(1, 9)) for c in range(150)}
    got = _reports(spark, convs, chunks)
    assert got == {c: _expected(rows) for c, rows in convs.items()}


def test_conversations_shared_by_tasks(spark):
    draw = random.Random(5)
    convs = {1: _conversation(draw, 400), 2: _conversation(draw, 3), 3: _conversation(draw, 300, ("tool",)),
             4: [(i, "tool", f"T{i}.") for i in range(201)], 5: [(i, "user", "Yes.") for i in range(300)],
             6: [(i, "user", f"T{i}.") for i in range(99)]}
    assert _reports(spark, convs, 40) == {c: _expected(rows) for c, rows in convs.items()}


def test_odd_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, None, None, None), (1, 3, "assistant", "Yes."),
            (2, None, None, None), (None, 1, "user", "Lost."), (3, 1, "user", "x. " * 50_000), (3, 2, "assistant", "Ok!")]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = {r.conv_id: r for r in R.repair_report(R.repaired(df)).collect()}
    assert {c: (r.gaps, r.blank, r.duplicate, r.audit) for c, r in got.items()} == {
        1: (0, 1, 1, "DKDK"), 2: (0, 1, 0, "D"), 3: (0, 0, 0, "KK")}
    assert R.repair_report(R.repaired(df.limit(0))).collect() == []


def test_repaired_turns(spark):
    rows = [(1, 1, "system", "Be brief."), (1, 2, "user", "Hi."), (1, 3, "user", "Hello."), (1, 3, "user", "Hello.")]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    turns = sorted(R.repaired(df).collect(), key=lambda r: (r.chunk, r.place))
    assert [(r.edit, r.role, r.text, r.fault) for r in turns] == [
        ("K", "system", "Be brief.", None), ("K", "user", "Hi.", None), ("R", "assistant", "Hello.", None),
        ("D", None, None, "duplicate")]
    assert re.fullmatch("K+RD", "".join(r.edit for r in turns))


def test_a_rerun_stops_where_costs_are_parallel():
    codes = "ua" * 50
    first = R.backward(codes, R.SPECULATIVE)
    assert R.backward(codes, R.END, (R.SPECULATIVE, first)) == R.backward(codes, R.END)
