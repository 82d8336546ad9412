"""A hand-sized export with worked answers: duplicates, conflicts, placeholders, NULLs.

The rows are made up for the test.  Parameters: min_per_status=1 and the
company list A, B, C.
"""

from __future__ import annotations

import pytest

from pulsekit.plans import engagement as E
from pulsekit.plans import roster as R
from pulsekit.sources.raw import RAW_SCHEMAS, normalize
from tests.conftest import assert_same_rows, rows_of

CHURN = [
    ("A", 1, 2, "true"), ("A", 1, 2, "true"), ("A", 2, 2, "false"), ("A", 3, 0, "true"), ("A", 0, 1, "true"),
    ("B", 1, 1, "false"), ("B", 2, 3, "true"), ("B", 3, 1, "true"), ("B", 3, 1, "false"), ("C", 1, 1, "true"),
    ("D", -1, 1, "false"),
]
VOTES = [
    ("A", 1, 3), ("A", 1, 4), ("A", 2, 1), ("A", 2, 3), ("A", 0, 1), ("A", 9, 1), ("B", 1, 2), ("B", 2, 3),
    ("B", 2, 3), ("B", 2, 4), ("B", 3, 3), ("C", 1, 4),
]
COMMENTS = [
    ("A", 1, "a1", 4, 1), ("A", 1, "a1", 4, 1), ("A", 1, "a2", 1, 3), ("A", 1, "a2", 2, 0), ("A", 2, "a3", 1, 2),
    ("A", 3, "a4", 9, 9), ("A", 9, "a5", 5, 5), ("A", -1, "a6", 7, 7), ("B", 2, "b1", None, 1),
]
REACTIONS = [
    ("A", 1, "a3", "true", "false"), ("A", 1, "a3", "true", "false"), ("A", 1, "a4", "true", "false"),
    ("A", 2, "a1", "false", "true"), ("A", 2, "a2", "false", "true"), ("A", 2, "a2", "true", "false"),
    ("A", 0, "a6", "true", "false"), ("B", 2, "b1", "true", "false"), ("B", 2, "b2", "false", "true"),
    ("C", 1, "c1", "false", "false"),
]
LIST = ["A", "B", "C"]


def _table(spark, name, rows):
    schema = RAW_SCHEMAS[name]
    width = len(schema.fields)
    padded = [tuple(r) + (None,) * (width - len(r)) for r in rows]
    return normalize(name, spark.createDataFrame(padded, schema))


@pytest.fixture(scope="module")
def t(spark):
    class T:
        roster = _table(spark, "churn", CHURN)
        votes = _table(spark, "votes", VOTES)
        comments = _table(spark, "comments", COMMENTS)
        reactions = _table(spark, "comment_interactions", REACTIONS)
    return T


def test_roster_counts(t):
    assert rows_of(R.company_count(t.roster)) == [(4,)]
    assert rows_of(R.roster_row_count(t.roster)) == [(9,)]
    assert rows_of(R.employee_count(t.roster)) == [(7,)]
    assert rows_of(R.duplicate_employees(t.roster)) == [("A", 1, 2), ("B", 3, 2)]
    assert rows_of(R.quit_count(t.roster)) == [(3,)]
    assert_same_rows(rows_of(R.status_by_company(t.roster)), [("A", 1, 2), ("B", 2, 1), ("C", 0, 1)])
    assert rows_of(R.companies_without_leavers(t.roster)) == [(1, 4)]


def test_comments(t):
    assert rows_of(E.commenter_count(t.comments)) == [(5,)]
    assert_same_rows(
        rows_of(E.vote_to_comment_funnel(t.roster, t.comments, LIST)),
        [("A", 1, 1, 1, 1, 100.0, 100.0), ("B", 2, 2, 0, 1, 0.0, 50.0), ("C", 0, 1, 0, 0, None, 0.0)],
    )
    assert rows_of(E.comment_multiplicity(t.comments)) == [
        ("A", 1, "a1", 2), ("A", 1, "a2", 2), ("A", 2, "a3", 1), ("A", 3, "a4", 1), ("A", 9, "a5", 1),
        ("B", 2, "b1", 1),
    ]
    assert_same_rows(
        rows_of(E.comment_reception(t.roster, t.comments, LIST)),
        [(False, 1.0, 2.0, 3.0), (True, 2.0, 0.666667, 2.666667)],
    )


def test_reactions(t):
    assert rows_of(E.reactor_count(t.reactions)) == [(4,)]
    assert_same_rows(
        rows_of(E.vote_to_reaction_funnel(t.roster, t.reactions, LIST)),
        [("A", 1, 1, 1, 1, 100.0, 100.0), ("B", 2, 2, 0, 1, 0.0, 50.0), ("C", 0, 1, 0, 1, None, 100.0)],
    )
    assert rows_of(E.reacted_comment_count(t.reactions, LIST)) == [(7,)]
    assert rows_of(E.reaction_multiplicity(t.reactions)) == [
        ("A", 1, "a3", 2), ("A", 2, "a2", 2), ("A", 1, "a4", 1), ("A", 2, "a1", 1), ("B", 2, "b1", 1),
        ("B", 2, "b2", 1), ("C", 1, "c1", 1),
    ]
    assert_same_rows(
        rows_of(E.reaction_summary(t.roster, t.reactions, LIST)),
        [(False, 1, 1, 2, 1, 1, 1, 50.0, 50.0), (True, 3, 1, 4, 3, 1, 0, 75.0, 25.0)],
    )


def test_edge_cases(spark):
    # empty tables: sums of per-company counts are NULL, distinct companies 0
    empty = _table(spark, "churn", [])
    assert rows_of(R.company_count(empty)) == [(0,)]
    assert rows_of(R.roster_row_count(empty)) == [(None,)]
    assert rows_of(R.employee_count(empty)) == [(None,)]
    # a NULL company is a company of its own; unrecognized status text is no status
    odd = _table(spark, "churn", [(None, 1, 1, "true"), (None, 2, 1, "TRUE"), ("X", 1, 1, " false")])
    assert rows_of(R.employee_count(odd)) == [(3,)]
    assert_same_rows(rows_of(R.status_by_company(odd)), [(None, 0, 1), ("X", 0, 0)])
    assert rows_of(R.churn_rate(odd)) == [(0, 3, 0.0)]
    # cohorts of exactly 9 and 10 people
    rows = [("P", i, 1, "false") for i in range(1, 11)] + [("P", i, 1, "true") for i in range(11, 21)]
    rows += [("Q", i, 1, "false") for i in range(1, 10)] + [("Q", i, 1, "true") for i in range(10, 30)]
    sized = _table(spark, "churn", rows)
    assert rows_of(R.eligible_companies(sized, 10)) == [("P", 10, 10)]
    assert len(rows_of(R.eligible_companies(sized, 9))) == 2
    # a NULL comment id and a reaction with both flags
    reactions = _table(spark, "comment_interactions", [("A", 1, None, "true", "false"), ("A", 1, "x", "true", "true")])
    voters = _table(spark, "churn", [("A", 1, 3, "true")])
    got = rows_of(E.reaction_summary(voters, reactions, ["A"]))
    assert got == [(True, 1, 1, 2, 1, 1, 1, 50.0, 50.0)]
