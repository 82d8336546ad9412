"""Close exits against every way of dealing them, in one block and in many."""

from __future__ import annotations

import os
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from pulsekit.plans import contagion as C


def _export(spark, exits, ties):
    """Roster, comments and reactions of one made-up company, from exit days and pairs of colleagues."""
    roster = spark.createDataFrame([("a", e, False, d * 86_400) for e, d in exits.items()] + [("a", 90, True, 0), ("a", 91, False, None)],
                                   "company string, employee long, stayed boolean, s long")
    comments = spark.createDataFrame([("a", e, f"c{e}", 0, 0) for e in [*exits, 90]],
                                     "company string, employee long, comment_id string, likes long, dislikes long")
    reactions = spark.createDataFrame([("a", a, f"c{b}") for a, b in ties] * 2, "company string, employee long, comment_id string")
    return roster.withColumn("last_participation_date", F.timestamp_seconds("s")), comments, reactions


@pytest.mark.parametrize("block", [C.BLOCK_TIES, 2])
def test_chance_equals_all_deals(spark, monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK_TIES", block)
    exits = {1: 0, 2: 10, 3: 40, 4: 41, 5: 200, 6: 230, 7: 500}
    ties = [(1, 2), (2, 1), (3, 4), (5, 6), (1, 7), (4, 7), (3, 3), (90, 1), (2, 90), (91, 1)]
    pairs = {(min(p), max(p)) for p in ties if p[0] != p[1] and max(p) < 90}

    def close(days):
        when = dict(zip(exits, days))
        return sum(abs(when[a] - when[b]) <= 30 for a, b in pairs)

    every = [close(p) for p in permutations(exits.values())]
    real = close(exits.values())
    company, total = sorted(C.exit_contagion(*_export(spark, exits, ties)).collect(), key=lambda r: r.company is None)
    assert (company.company, company.n_leavers, company.n_tied, company.n_close) == ("a", 7, 5, real)
    assert abs(company.expected_close - sum(every) / len(every)) < 1e-9
    assert abs(company.p_value - sum(n >= real for n in every) / len(every)) < 0.05
    assert tuple(total)[1:] == tuple(company)[1:]


def test_no_tie_gives_no_rows(spark):
    assert C.exit_contagion(*_export(spark, {1: 0, 2: 5}, [(1, 90)])).collect() == []


def test_export(spark, data_root):
    rows = C.run_exit_contagion(spark, os.path.join(data_root, "sf0.01")).collect()
    total = next(r for r in rows if r.company is None)
    own = [r for r in rows if r.company is not None]
    assert (total.n_tied, total.n_close) == (sum(r.n_tied for r in own), sum(r.n_close for r in own))
    assert all(0 <= r.p_value <= 1 and r.n_close <= r.n_tied for r in rows)
    assert abs(total.expected_close - sum(r.expected_close for r in own)) < 1e-6
