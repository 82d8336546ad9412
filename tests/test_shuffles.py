"""Rows that hardly repeat are dealt out by key before they are grouped, and read once.

A task that groups what it reads holds one entry for each such row, so its
memory would grow with the size of the files.
"""

from __future__ import annotations

import os

import pytest

from pulsekit.operators.graph import unique_numbers
from pulsekit.operators.storage import bucketed
from pulsekit.plans import approx, engagement, roster

ROSTER = [("a", 1, 3, True, None), ("a", 2, 3, False, None)]
VOTES = [("a", 1, 4, None), ("a", 2, 1, None)]
COMMENTS = [("a", 1, "c1", 2, 0, "x", None), ("a", 2, "c2", 1, 0, "y", None)]
REACTIONS = [("a", 2, "c1", True, False), ("a", 2, "c1", True, False), ("a", 1, "c2", False, True)]


@pytest.fixture()
def tables(spark):
    return (
        spark.createDataFrame(ROSTER, "company string, employee long, num_votes long, stayed boolean, last_participation_date timestamp"),
        spark.createDataFrame(VOTES, "company string, employee long, vote int, vote_date timestamp"),
        spark.createDataFrame(COMMENTS, "company string, employee long, comment_id string, likes long, dislikes long, "
                                        "txt string, comment_date timestamp"),
        spark.createDataFrame(REACTIONS, "company string, employee long, comment_id string, liked boolean, disliked boolean"))


def _readers(df, column: str) -> list[list[str]]:
    """For each scan of the table with this column, the operators between it and the next exchange."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Scan" in line and f"{column}#" in line:
            above = [k for k in range(i) if "Exchange" in lines[k]]
            found.append(lines[above[-1] + 1:i] if above else lines[:i])
    return found


def _grouped_while_read(df, column: str) -> bool:
    scans = _readers(df, column)
    assert scans
    return any("Aggregate" in line for above in scans for line in above)


def test_multiplicity(tables):
    assert not _grouped_while_read(engagement.reaction_multiplicity(tables[3]), "liked")


def test_duplicate_profile(tables):
    profile = roster.duplicate_profile(tables[0], tables[2], tables[3])
    assert not _grouped_while_read(profile, "liked") and not _grouped_while_read(profile, "likes")
    assert sorted(map(tuple, profile.collect())) == [
        ("churn", 1, 2, 0), ("comment_interactions", 1, 1, 0), ("comment_interactions", 2, 1, 1), ("comments", 1, 2, 0)]


def test_top_reacted_comments(tables):
    assert not _grouped_while_read(approx.approx_top_reacted_comments(tables[3]), "liked")


def test_stored_buckets_stay_where_they_are(spark):
    edges = spark.range(1000).selectExpr("id % 7 AS near", "id AS u", "id + 1 AS v")
    ranks = spark.range(1000).selectExpr("id % 7 AS near", "id AS u", "0.5D AS rank")
    with bucketed(edges, 4, "near") as stored:
        joined = stored.join(ranks.repartition(4, "near").hint("shuffle_hash"), ["near", "u"])
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        assert joined.count() == 1000
        name = stored.inputFiles()[0]
    assert not os.path.exists(name.removeprefix("file://"))


def test_numbers_are_unique(spark):
    people = spark.createDataFrame([(c, e) for c in ("a", "b", None) for e in range(500)], "company string, employee long")
    number = unique_numbers(people, ["company", "employee"])
    assert people.select(number("company", "employee")).distinct().count() == 1500
