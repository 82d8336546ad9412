"""Revisits against a search through all captures. All captures are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pulsekit.llm.revisits import PERMITTED, resolved

SCHEMA = "record_id long, url string, s long, status int, headers map<string,string>, digest string, address string, found int"


def _expected(revisit, captures):
    _, url, at, _, headers, _ = revisit
    earlier = [] if url is None or at is None else [
        c for c in captures if c[1] == url and c[3] == 200 and c[2] is not None and c[2] < at]
    if not earlier:
        return "no response", None, None, None
    response = max(earlier, key=lambda c: (c[2], c[0]))
    stored = response[4]
    key = "etag" if "etag" in headers and "etag" in stored else "last-modified"
    if key not in headers or headers[key] != stored.get(key):
        return "validators differ", None, None, None
    return "resolved", response[0], response[5], stored | {k: v for k, v in headers.items() if k in PERMITTED}


def test_revisits_equal_a_full_search(spark):
    draw = random.Random(11)

    def headers():
        values = {"etag": draw.choice("ab"), "last-modified": draw.choice("cd"), "server": draw.choice("ef"), "date": draw.choice("gh")}
        return {k: v for k, v in values.items() if draw.random() < 0.7}

    captures = [(i, draw.choice(["a.com/1", "a.com/2", "b.com", None]), draw.choice([None, *range(0, 40_000, 900)]),
                 draw.choice([200, 304, 304, 404]), headers(), f"d{i}") for i in range(400)]
    rows = [(*c, "x", 1) for c in captures]  # two columns have names that the operator uses itself
    df = spark.createDataFrame(rows, SCHEMA).withColumn("captured_at", F.timestamp_seconds("s"))
    found = {r.record_id: (r.outcome, r.refers_to, r.digest, r.headers) for r in resolved(df).collect()}
    expected = {c[0]: _expected(c, captures) for c in captures if c[3] == 304}
    assert {e[0] for e in expected.values()} == {"resolved", "validators differ", "no response"}
    assert found == expected
    assert resolved(df.limit(0)).collect() == []
