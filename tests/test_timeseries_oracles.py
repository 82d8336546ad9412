"""Time-series analyses against their DuckDB statements on the shared tables."""

from __future__ import annotations

import os

import pytest

from pulsekit.plans import timeseries as TS
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    ("weekly_happiness_by_status", TS.run_weekly_happiness_by_status, TS.WEEKLY_HAPPINESS_BY_STATUS_SQL),
    ("vote_by_weekday", TS.run_vote_by_weekday, TS.VOTE_BY_WEEKDAY_SQL),
    ("active_headcount_by_month", TS.run_active_headcount_by_month, TS.ACTIVE_HEADCOUNT_BY_MONTH_SQL),
    ("monthly_churn_cohorts", TS.run_monthly_churn_cohorts, TS.MONTHLY_CHURN_COHORTS_SQL),
    ("tenure_survival_curve", TS.run_tenure_survival_curve, TS.TENURE_SURVIVAL_CURVE_SQL),
    ("pre_exit_vote_trend", TS.run_pre_exit_vote_trend, TS.PRE_EXIT_VOTE_TREND_SQL),
    ("vote_streaks", TS.run_vote_streaks, TS.VOTE_STREAKS_SQL),
    ("vote_sessions", TS.run_vote_sessions, TS.VOTE_SESSIONS_SQL),
    ("quarterly_churn_by_company", TS.run_quarterly_churn_by_company, TS.QUARTERLY_CHURN_BY_COMPANY_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, dataset, name, run, sql):
    base = os.path.join(data_root, dataset)
    expected = duck_rows(base, sql)
    assert expected, "the statement selects nothing on this data"
    assert_same_rows(rows_of(run(spark, base)), expected)
