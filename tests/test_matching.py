"""Pairs against taking leavers one after the other, and the comparison against plain sums."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsekit.plans import matching as M


def _pairs(people):
    """{(company, leaver): colleague} for people of (company, employee, stayed, first, until)."""
    free, out = defaultdict(list), {}
    for c, e, stayed, first, _ in people:
        if stayed:
            free[c].append((first, e))
    for c, e, _, first, until in sorted((p for p in people if not p[2]), key=lambda p: (p[3], p[1])):
        able = [p for p in free[c] if p[0] <= first]
        if until is not None and until >= first and able:
            free[c].remove(max(able))
            out[c, e] = max(able)[1]
    return out


def test_pairs_equal_one_by_one_matching(spark):
    draw = random.Random(7)
    people = [(c, e, draw.random() < (0.6 if c == "a" else 0.4), draw.randrange(12) * 43_200, draw.choice([None, 0, 900_000, 10**7]))
              for c in "abc" for e in range(1, 120)]
    roster = spark.createDataFrame([(c, e, s, u) for c, e, s, _, u in people], "company string, employee long, stayed boolean, u long")
    votes = spark.createDataFrame([(c, e, 3, f + k) for c, e, _, f, _ in people for k in (0, 5)],
                                  "company string, employee long, vote int, f long")
    got = M.matched_leavers(roster.withColumn("last_participation_date", F.timestamp_seconds("u")),
                            votes.withColumn("vote_date", F.timestamp_seconds("f"))).collect()
    want = _pairs(people)
    assert {(r.company, r.employee): r.colleague for r in got} == want and len(want) > 50


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_comparison_of_the_export(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    con = duckdb.connect()
    read = {t: f"read_parquet('{base}/{t}.parquet')" for t in ("churn", "votes", "comments", "reaction_log")}
    people = con.execute(f"""
        SELECT c, e, NOT quit, f, u FROM (
          SELECT companyAlias AS c, employee AS e, coalesce(bool_or(stillExists = 'false'), false) AS quit, epoch_us(max(lastParticipationDate)) AS u
          FROM {read['churn']} WHERE employee > 0 AND companyAlias IS NOT NULL GROUP BY 1, 2
          HAVING bool_or(stillExists IN ('true', 'false')))
        JOIN (SELECT companyAlias AS c, employee AS e, epoch_us(min(voteDate)) AS f FROM {read['votes']}
              WHERE employee > 0 AND vote BETWEEN 1 AND 4 GROUP BY 1, 2) USING (c, e)""").fetchall()
    times = {(c, e): (f, u) for c, e, _, f, u in people}
    rows = []
    for (c, e), colleague in _pairs(people).items():
        first, until = times[c, e]
        for person in (e, colleague):
            who = [c, person, first, until]
            n, mean = con.execute(f"""SELECT count(*), avg(vote) FROM {read['votes']} WHERE companyAlias = ? AND employee = ?
                AND vote BETWEEN 1 AND 4 AND epoch_us(voteDate) BETWEEN ? AND ?""", who).fetchone()
            written = con.execute(f"""SELECT count(DISTINCT commentId) FROM {read['comments']} WHERE companyAlias = ? AND employee = ?
                AND epoch_us(commentDate) BETWEEN ? AND ?""", who).fetchone()[0]
            given = con.execute(f"""SELECT count(DISTINCT commentId) FROM {read['reaction_log']} WHERE companyAlias = ? AND employee = ?
                AND reactedAt * 1000000 BETWEEN ? AND ?""", who).fetchone()[0]
            rows.append([n, np.nan if mean is None else mean, written, given])
    quit_, stay = np.array(rows[::2], float), np.array(rows[1::2], float)
    got = {r.measure: r for r in M.run_matched_leaver_comparison(spark, base).collect()}
    for i, m in enumerate(M.MEASURES):
        known = ~np.isnan(quit_[:, i] + stay[:, i])
        a, b = quit_[known, i], stay[known, i]
        want = [len(a), a.mean(), b.mean(), a.mean() - b.mean(), (a - b).std(ddof=1) / len(a)**0.5]
        assert np.allclose(list(got[m])[1:], want), m


def test_nobody_left(spark):
    pairs = spark.createDataFrame([], "company string, employee long, colleague long, since long, until long")
    rows = spark.createDataFrame([("a", 1, 3, "c", 5)], "company string, employee long, vote int, comment_id string, reacted_at long")
    dated = rows.withColumns({"vote_date": F.timestamp_seconds("reacted_at"), "comment_date": F.timestamp_seconds("reacted_at")})
    got = M.matched_leaver_comparison(pairs, dated, dated, rows).collect()
    assert [tuple(r) for r in got] == [(m, 0, None, None, None, None) for m in M.MEASURES]
