"""Vote volatility and latest vote by status, against DuckDB and a hand-built case."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pulsekit.plans import mood as M
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    ("vote_volatility_by_status", M.run_vote_volatility_by_status, M.VOTE_VOLATILITY_BY_STATUS_SQL),
    ("latest_vote_by_status", M.run_latest_vote_by_status, M.LATEST_VOTE_BY_STATUS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, dataset, name, run, sql):
    base = os.path.join(data_root, dataset)
    expected = duck_rows(base, sql)
    assert expected
    assert_same_rows(rows_of(run(spark, base)), expected)


def test_latest_vote_breaks_ties_low(spark):
    # made-up rows: person 1 votes 4 and 2 at the same last instant, person 2 has one vote and a bad one
    t0, t1 = dt.datetime(2016, 1, 1, 9), dt.datetime(2016, 1, 2, 9)
    roster = spark.createDataFrame(
        [("c", 1, 10, False, t1), ("c", 2, 1, True, t1)],
        "company string, employee long, num_votes long, stayed boolean, last_participation_date timestamp",
    )
    votes = spark.createDataFrame(
        [("c", 1, 3, t0), ("c", 1, 4, t1), ("c", 1, 2, t1), ("c", 2, 4, t0), ("c", 2, 5, t1)],
        "company string, employee long, vote int, vote_date timestamp",
    )
    got = {(r.stayed, r.vote): r.n_people for r in M.latest_vote_by_status(roster, votes).collect()}
    assert got == {(False, 2): 1, (True, 4): 1}
    vol = {r.stayed: r for r in M.vote_volatility_by_status(roster, votes).collect()}
    assert set(vol) == {False}
    assert vol[False].n_people == 1 and abs(vol[False].mean_person_stddev - 1.0) < 1e-12
