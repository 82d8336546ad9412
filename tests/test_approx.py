"""Approximate answers checked against exact DuckDB counts, within their stated error."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from pulsekit.plans import approx as AP
from tests.conftest import duck_rows


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_distinct_voters_within_five_percent(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    exact = {(c, m): n for c, m, n in duck_rows(base, AP.EXACT_DISTINCT_VOTERS_BY_MONTH_SQL)}
    got = {(r.company, r.month): r.approx_voters for r in AP.run_approx_distinct_voters_by_month(spark, base).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_quantiles_within_rank_error(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    groups = defaultdict(list)
    for stayed, n in duck_rows(base, AP.EXACT_VOTES_PER_PERSON_SQL):
        groups[stayed].append(n)
    got = AP.run_approx_votes_per_person_quantiles(spark, base).collect()
    assert {r.stayed for r in got} == set(groups)
    for r in got:
        counts = sorted(groups[r.stayed])
        n = len(counts)
        assert r.n_people == n
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, c in enumerate(counts) if c == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_top_reacted_comments(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    true = {c: n for c, n in duck_rows(base, AP.EXACT_REACTORS_PER_COMMENT_SQL)}
    total = sum(true.values())
    c100 = sorted(true.values(), reverse=True)[min(100, len(true)) - 1]
    got = {r.comment_id: r.est_reactors for r in AP.run_approx_top_reacted_comments(spark, base).collect()}
    assert len(got) == min(100, len(true))
    for c, est in got.items():
        assert abs(est - true[c]) <= 0.001 * total
        assert true[c] >= c100 - 0.002 * total
    for c, n in true.items():
        if n > c100 + 0.002 * total:
            assert c in got
