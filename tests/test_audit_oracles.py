"""Audits against their DuckDB statements on the shared tables."""

from __future__ import annotations

import os

import pytest

from pulsekit.plans import audits as A
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    ("roster_vote_count_audit", A.run_roster_vote_count_audit, A.ROSTER_VOTE_COUNT_AUDIT_SQL),
    ("last_participation_audit", A.run_last_participation_audit, A.LAST_PARTICIPATION_AUDIT_SQL),
    ("orphan_activity_audit", A.run_orphan_activity_audit, A.ORPHAN_ACTIVITY_AUDIT_SQL),
    ("comment_like_reconciliation", A.run_comment_like_reconciliation, A.COMMENT_LIKE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, dataset, name, run, sql):
    base = os.path.join(data_root, dataset)
    expected = duck_rows(base, sql)
    if dataset == "odd":
        assert expected, "the statement selects nothing on this data"
    assert_same_rows(rows_of(run(spark, base)), expected)
