"""Roster analyses against their DuckDB statements on the shared tables."""

from __future__ import annotations

import os

import pytest

from pulsekit.plans import roster as R
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    ("company_count", R.run_company_count, R.COMPANY_COUNT_SQL, False),
    ("roster_row_count", R.run_roster_row_count, R.ROSTER_ROW_COUNT_SQL, False),
    ("employee_count", R.run_employee_count, R.EMPLOYEE_COUNT_SQL, False),
    ("duplicate_employees", R.run_duplicate_employees, R.DUPLICATE_EMPLOYEES_SQL, True),
    ("quit_count", R.run_quit_count, R.QUIT_COUNT_SQL, False),
    ("status_by_company", R.run_status_by_company, R.STATUS_BY_COMPANY_SQL, False),
    ("churn_rate", R.run_churn_rate, R.CHURN_RATE_SQL, False),
    ("eligible_companies", R.run_eligible_companies, R.ELIGIBLE_COMPANIES_SQL, False),
    ("status_share_by_company", R.run_status_share_by_company, R.STATUS_SHARE_BY_COMPANY_SQL, False),
    ("companies_without_leavers", R.run_companies_without_leavers, R.COMPANIES_WITHOUT_LEAVERS_SQL, False),
    ("duplicate_profile", R.run_duplicate_profile, R.DUPLICATE_PROFILE_SQL, False),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, dataset, name, run, sql, ordered):
    base = os.path.join(data_root, dataset)
    assert_same_rows(rows_of(run(spark, base)), duck_rows(base, sql), ordered=ordered)
