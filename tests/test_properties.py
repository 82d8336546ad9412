"""Properties: repeated rows and row order change nothing where they should not; plans stay in the JVM."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from pulsekit.plans import engagement as E
from pulsekit.plans import roster as R
from pulsekit.sources.raw import RAW_SCHEMAS, Tables, load_tables, read_raw
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "odd"))


@pytest.fixture(scope="module")
def doubled(odd):
    """Every row of the roster, comments and reactions twice, in shuffled order."""
    def twice(df):
        return df.unionByName(df).orderBy(F.rand(11))
    return Tables(roster=twice(odd.roster), votes=odd.votes, comments=twice(odd.comments),
                  reactions=twice(odd.reactions))


def test_repeated_rows_change_counts(odd, doubled):
    a = rows_of(R.roster_row_count(odd.roster))[0][0]
    b = rows_of(R.roster_row_count(doubled.roster))[0][0]
    assert b == 2 * a


def test_surplus_reconciles(odd):
    rows = rows_of(R.roster_row_count(odd.roster))[0][0]
    people = rows_of(R.employee_count(odd.roster))[0][0]
    surplus = sum(n - 1 for _, _, n in rows_of(R.duplicate_employees(odd.roster)))
    assert rows - people == surplus
    quit_total = sum(r[1] for r in rows_of(R.status_by_company(odd.roster)))
    assert quit_total == rows_of(R.quit_count(odd.roster))[0][0]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keep_one_is_limited_before_the_shuffle(odd):
    plan = _plan(E.comment_reception(odd.roster, odd.comments))
    assert plan.count("WindowGroupLimit") >= 2


def test_text_ids_in_parquet_are_read(spark, scratch_dir):
    # a made-up export whose ids are text
    path = os.path.join(scratch_dir, "churn.parquet")
    spark.createDataFrame([("a", "7", "3", "true"), ("a", "x", None, "false")],
                          "companyAlias string, employee string, numVotes string, stillExists string").write.parquet(path)
    assert sorted((r.employee or 0, r.numVotes) for r in read_raw(spark, path, "churn").collect()) == [(0, None), (7, 3)]


def test_non_numeric_ids_become_null(spark, scratch_dir):
    # a made-up CSV export with a bad id
    path = os.path.join(scratch_dir, "churn.csv")
    with open(path, "w") as f:
        f.write("companyAlias,employee,numVotes,stillExists,lastParticipationDate\n")
        f.write("A,1,3,true,\nA,x7,2,false,\nA,2,abc,false,\n")
    df = read_raw(spark, path, "churn", fmt="csv")
    assert [tuple(r) for r in df.select("employee", "numVotes").collect()] == [(1, 3), (None, 2), (2, None)]
    assert [f.dataType for f in df.schema.fields] == [f.dataType for f in RAW_SCHEMAS["churn"].fields]


def test_kaplan_meier_matches_brute_force(spark):
    from pulsekit.operators.timeline import kaplan_meier

    # made-up subjects: ties at one time, censored rows, and a last time where everyone at risk has the event
    subjects = [(1, True), (1, True), (1, False), (3, False), (4, True), (6, False), (7, True), (7, True)]
    df = spark.createDataFrame(subjects, "t int, quit boolean")
    got = {r.t: r for r in kaplan_meier(df, "t", "quit").collect()}
    survival = 1.0
    expected = {}
    for t in sorted({t for t, _ in subjects}):
        at_risk = sum(1 for u, _ in subjects if u >= t)
        events = sum(1 for u, q in subjects if u == t and q)
        if events:
            survival *= 1.0 - events / at_risk
            expected[t] = (at_risk, events, survival)
    assert sorted(got) == sorted(expected)
    for t, (at_risk, events, s) in expected.items():
        assert (got[t].n_at_risk, got[t].n_events) == (at_risk, events)
        assert abs(got[t].survival - s) < 1e-12
    assert got[7].survival == 0.0
