"""The best cut against all cuts, and the periods of the exports against their votes."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest

from pulsekit.plans import turning_points as T
from tests.conftest import assert_same_rows, duck_rows, rows_of


def _cost(weeks, starts, penalty):
    ends = [*starts[1:], len(weeks)]
    return sum(penalty + sum((v - np.mean(own))**2 for v in own)
               for own in ([v for w in weeks[a:b] for v in w] for a, b in zip(starts, ends)))


def test_no_other_cut_is_cheaper():
    draw = random.Random(1)
    for penalty in (0.5, 3.0):
        for _ in range(40):
            weeks = [[draw.choice([1, 2] if i < 4 else [3, 4]) for _ in range(draw.randrange(1, 6))] for i in range(draw.randrange(1, 9))]
            sums = [np.array([f(w) for w in weeks]) for f in (len, sum, lambda w: sum(v * v for v in w))]
            every = [(0, *c) for k in range(len(weeks)) for c in combinations(range(1, len(weeks)), k)]
            least = min(_cost(weeks, c, penalty) for c in every)
            assert abs(_cost(weeks, T.best_cut(*sums, penalty), penalty) - least) < 1e-9


def test_a_changed_level_is_found(spark):
    rows = [("a", 1, 2 if week < 20 else 4, week) for week in range(40) for _ in range(5)] + [("a", 0, 1, 3), ("b", 2, 3, 0)]
    votes = spark.createDataFrame(rows, "company string, employee long, vote int, week int").selectExpr(
        "company", "employee", "vote", "timestamp_seconds(1451865600 + week * 604800) AS vote_date")  # from Monday 2016-01-04
    got = sorted((r.company, str(r.first_week), str(r.last_week), r.n_votes, r.mean_vote, r.change)
                 for r in T.mood_turning_points(votes).collect())
    assert got == [("a", "2016-01-04", "2016-05-16", 100, 2.0, None), ("a", "2016-05-23", "2016-10-03", 100, 4.0, 2.0),
                   ("b", "2016-01-04", "2016-01-04", 1, 3.0, None)]
    assert T.mood_turning_points(votes.limit(0)).collect() == []


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_periods_cover_all_votes(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    found = T.run_mood_turning_points(spark, base)
    whole = found.groupBy("company").agg({"n_votes": "sum", "first_week": "min", "last_week": "max"}).selectExpr(
        "company", "`sum(n_votes)`", "`min(first_week)`", "`max(last_week)`")
    assert_same_rows(rows_of(whole), duck_rows(base, """
        SELECT companyAlias, count(*), CAST(date_trunc('week', min(voteDate)) AS DATE), CAST(date_trunc('week', max(voteDate)) AS DATE)
        FROM votes WHERE companyAlias IS NOT NULL AND employee > 0 AND vote BETWEEN 1 AND 4 GROUP BY 1"""))
    assert found.where("change IS NOT NULL").count() > 0
