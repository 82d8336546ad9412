"""Voting participation by status and before exit, against DuckDB."""

from __future__ import annotations

import os
from datetime import UTC, datetime, timedelta
from statistics import median

import pytest

from pulsekit.operators.timeline import exact_median
from pulsekit.plans import participation as P
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    ("voting_participation_by_status", P.run_voting_participation_by_status, P.VOTING_PARTICIPATION_BY_STATUS_SQL),
    ("pre_exit_participation_trend", P.run_pre_exit_participation_trend, P.PRE_EXIT_PARTICIPATION_TREND_SQL),
    ("company_engagement_trend", P.run_company_engagement_trend, P.COMPANY_ENGAGEMENT_TREND_SQL),
    ("vote_comment_latency", P.run_vote_comment_latency, P.VOTE_COMMENT_LATENCY_SQL),
    ("vote_reaction_latency", P.run_vote_reaction_latency, P.VOTE_REACTION_LATENCY_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, dataset, name, run, sql):
    base = os.path.join(data_root, dataset)
    expected = duck_rows(base, sql)
    assert expected
    assert_same_rows(rows_of(run(spark, base)), expected)


def test_exact_median(spark):
    groups = {"a": [5.0], "b": [1.0, 900.0], "c": [3.0, 3.0, 70.0, 71.0, 500.0], "d": [59.0, 60.0, 61.0, 200.0]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    rows = rows.withColumnRenamed("v", "value")
    got = {r.g: (r.n, r.median) for r in exact_median(rows, "g", "value", 60.0).collect()}
    assert got == {g: (len(vs), median(vs)) for g, vs in groups.items()}


def test_exact_median_of_counted_values(spark):
    rows = spark.createDataFrame([("a", 1.0, 3), ("a", 90.0, 2), ("a", None, 9), ("b", None, 4)], "g string, value double, n long")
    assert set(map(tuple, exact_median(rows, "g", "value", 60.0, "n").collect())) == {("a", 5, 1.0), ("b", 0, None)}


def test_reaction_latency_deals_activity_out_once(spark):
    # made-up activity: repeated rows, a reaction at the instant of a vote, reactions before any vote, NULLs
    at = [datetime(2016, 1, 1, tzinfo=UTC) + timedelta(seconds=s) for s in (0, 100, 200)]
    start = int(at[0].timestamp())
    roster = spark.createDataFrame([("a", 1, True), ("a", 1, None), ("a", 2, True), ("a", 2, False), ("a", 3, None), ("a", 4, True)],
                                   "company string, employee long, stayed boolean")
    votes = spark.createDataFrame(
        [("a", 1, 4, at[0]), ("a", 1, 2, at[0]), ("a", 1, 4, at[1]), ("a", 1, 9, at[2]), ("a", 1, 3, None), ("a", 2, 3, at[0]),
         ("a", 3, 3, at[0]), (None, 1, 3, at[0])], "company string, employee long, vote int, vote_date timestamp")
    log = spark.createDataFrame(
        [("a", 1, "x", start + 100), ("a", 1, "x", start + 100), ("a", 1, "", start + 100), ("a", 1, "x", start + 130),
         ("a", 1, None, start + 5), ("a", 1, "y", None), ("a", 1, "y", start - 1), ("a", 3, "x", start + 9), ("a", 4, "x", start + 9),
         (None, 1, "x", start + 9)], "company string, employee long, comment_id string, reacted_at long")
    found = P.vote_reaction_latency(roster, votes, log)
    assert set(map(tuple, found.collect())) == {(True, 2, 1, 50.0, 3, 0.0), (False, 1, 0, 0.0, 0, None)}
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # votes with reactions, and the roster; all results share what follows from them
    assert plan.count("Exchange hashpartitioning(company") == 2 and plan.count("Scan") == 3
