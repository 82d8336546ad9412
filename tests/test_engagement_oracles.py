"""Engagement analyses against their DuckDB statements on the shared tables."""

from __future__ import annotations

import os

import pytest

from pulsekit.plans import engagement as E
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    ("commenter_count", E.run_commenter_count, E.COMMENTER_COUNT_SQL, False),
    ("reactor_count", E.run_reactor_count, E.REACTOR_COUNT_SQL, False),
    ("comment_multiplicity", E.run_comment_multiplicity, E.COMMENT_MULTIPLICITY_SQL, True),
    ("reaction_multiplicity", E.run_reaction_multiplicity, E.REACTION_MULTIPLICITY_SQL, True),
    ("vote_to_comment_funnel", E.run_vote_to_comment_funnel, E.VOTE_TO_COMMENT_FUNNEL_SQL, False),
    ("vote_to_reaction_funnel", E.run_vote_to_reaction_funnel, E.VOTE_TO_REACTION_FUNNEL_SQL, False),
    ("comment_cohort", E.run_comment_cohort, E.COMMENT_COHORT_SQL, False),
    ("reaction_cohort", E.run_reaction_cohort, E.REACTION_COHORT_SQL, False),
    ("comment_reception", E.run_comment_reception, E.COMMENT_RECEPTION_SQL, False),
    ("comment_reception_by_company", E.run_comment_reception_by_company, E.COMMENT_RECEPTION_BY_COMPANY_SQL, False),
    ("reacted_comment_count", E.run_reacted_comment_count, E.REACTED_COMMENT_COUNT_SQL, False),
    ("reaction_summary", E.run_reaction_summary, E.REACTION_SUMMARY_SQL, False),
    ("participation_rates", E.run_participation_rates, E.PARTICIPATION_RATES_SQL, False),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, dataset, name, run, sql, ordered):
    base = os.path.join(data_root, dataset)
    expected = duck_rows(base, sql)
    assert expected, "the statement selects nothing on this data"
    assert_same_rows(rows_of(run(spark, base)), expected, ordered=ordered)
