"""Frequent patterns against every subsequence of every sequence."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter
from itertools import combinations

import pytest

from pulsekit.plans import vote_patterns as V
from pulsekit.session import checkpoint_root
from tests.conftest import assert_same_rows, duck_rows, rows_of

SEQUENCES = "stayed boolean, sequence string, n long"


def test_patterns_equal_all_subsequences(spark):
    draw = random.Random(3)
    rows = [(draw.random() < 0.7, "".join(draw.choice("11234") for _ in range(draw.randrange(1, 9))), draw.randrange(1, 4))
            for _ in range(120)]
    counts = {True: Counter(), False: Counter()}
    for stayed, s, n in rows:
        for p in {c for k in range(1, len(s) + 1) for c in combinations(s, k)}:
            counts[stayed]["-".join(p)] += n
    total = {side: sum(n for stayed, _, n in rows if stayed == side) for side in counts}
    want = [(p, n, counts[True][p], 100 * n / total[False], 100 * counts[True][p] / total[True],
             None if not counts[True][p] else n / total[False] / (counts[True][p] / total[True]))
            for p, n in counts[False].items() if n >= 0.1 * total[False]]
    got = rows_of(V.pre_exit_vote_patterns(spark.createDataFrame(rows, SEQUENCES)))
    assert_same_rows(got, [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in want])


def test_only_the_last_rests_stay(spark):
    folders = checkpoint_root(spark).removeprefix("file:") + "/pulsekit/vote-patterns-*/rests-*"
    before = set(glob.glob(folders))
    V.pre_exit_vote_patterns(spark.createDataFrame([(False, "213", 4), (True, "13", 2)], SEQUENCES)).collect()
    left = set(glob.glob(folders)) - before
    assert [os.path.basename(p) for p in left] == ["rests-3"]


@pytest.mark.parametrize("rows", [[], [(True, "123", 4)]])
def test_nobody_left(spark, rows):
    assert V.pre_exit_vote_patterns(spark.createDataFrame(rows, SEQUENCES)).collect() == []


def test_only_leavers(spark):
    got = V.pre_exit_vote_patterns(spark.createDataFrame([(False, "21", 4)], SEQUENCES)).collect()
    assert sorted(tuple(r) for r in got) == [(p, 4, 0, 100.0, None, None) for p in ("1", "2", "2-1")]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_sequences_of_the_export(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    t = V.load_tables(spark, base)
    assert_same_rows(rows_of(V.last_votes(t.roster, t.votes)), duck_rows(base, """
        SELECT stayed, s, count(*) FROM (
          SELECT stayed, string_agg(CAST(vote AS VARCHAR), '' ORDER BY voteDate, vote) AS s
          FROM (SELECT companyAlias, employee, NOT coalesce(bool_or(stillExists = 'false'), false) AS stayed, max(lastParticipationDate) AS l
                FROM churn WHERE employee > 0 AND companyAlias IS NOT NULL GROUP BY 1, 2 HAVING bool_or(stillExists IN ('true', 'false')))
          JOIN votes USING (companyAlias, employee)
          WHERE vote BETWEEN 1 AND 4 AND voteDate <= l AND voteDate > l - INTERVAL 60 DAY GROUP BY companyAlias, employee, stayed)
        GROUP BY 1, 2"""))
