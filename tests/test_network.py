"""Reaction-graph analyses: DuckDB statements and brute-force graph computations."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from pulsekit.operators import graph
from pulsekit.operators.graph import connected_components, pagerank


def _edges(spark, pairs):
    rows = [(("c", a), ("c", b), 1) for a, b in pairs]
    return spark.createDataFrame(
        rows, "src struct<company:string,employee:bigint>, dst struct<company:string,employee:bigint>, weight bigint"
    )


def test_components_on_small_graph(spark):
    # two chains, one long enough to need several rounds, one triangle, a self loop
    pairs = [(i, i + 1) for i in range(1, 12)] + [(20, 21), (21, 22), (22, 20), (30, 30), (31, 30)]
    cc = connected_components(_edges(spark, pairs))
    got = {r.vertex.employee: r.component.employee for r in cc.collect()}
    assert all(got[i] == 1 for i in range(1, 13))
    assert got[20] == got[21] == got[22] == 20
    assert got[30] == got[31] == 30


def _brute_pagerank(edges, d=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for u, _, w in edges:
        out[u] += w
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[v], idx[u]] += w / out[u]
    sink = np.array([0.0 if out[x] else 1.0 for x in nodes])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - d) / n + d * (m @ r + (sink @ r) / n)
    return {x: r[idx[x]] for x in nodes}


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    rounds, count = [], graph._unfinished
    monkeypatch.setattr(graph, "_unfinished", lambda pairs: rounds.append(1) or count(pairs))
    chain = [1, *range(300, 1, -1)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(v, 1) for v in chain}
    assert len(rounds) < 20


def test_pagerank_matches_power_iteration(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (4, 1), (4, 2), (5, 4), (1, 6)]
    weights = [1, 2, 1, 3, 1, 1, 2]
    rows = [(("c", a), ("c", b), w) for (a, b), w in zip(pairs, weights)]
    df = spark.createDataFrame(
        rows, "src struct<company:string,employee:bigint>, dst struct<company:string,employee:bigint>, weight bigint"
    )
    got = {r.vertex.employee: r.rank for r in pagerank(df).collect()}
    want = _brute_pagerank([(a, b, w) for (a, b), w in zip(pairs, weights)])
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def _union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}
