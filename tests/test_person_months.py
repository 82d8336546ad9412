"""Monthly features against DuckDB, the monthly risk model, and the drivers against Newton's method."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsekit.plans import person_months as M
from tests.conftest import assert_same_rows, duck_rows, rows_of


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_features_match_sql(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    assert_same_rows(rows_of(M.run_person_month_features(spark, base)), duck_rows(base, M.PERSON_MONTH_FEATURES_SQL))


def test_risk_by_month(spark, data_root, scratch_dir):
    features = M.run_person_month_features(spark, os.path.join(data_root, "sf0.01"))
    rows = M.churn_risk_by_month(features, scratch_dir).collect()
    assert sum(r.headcount for r in rows) == features.count()
    assert sum(r.n_left for r in rows) == features.where("left_in_month").count()
    assert all(0 <= r.mean_risk <= 1 for r in rows)
    split = {r.company: r.held_out for r in rows}
    assert all(r.held_out == split[r.company] for r in rows) and len(set(split.values())) == 2
    found = spark.read.parquet(os.path.join(scratch_dir, "evaluation")).first()
    assert found.held_out_roc_auc > 0.55 and abs(found.mean_risk - found.share_left) < 0.01


def _features(spark, rows):
    columns = ", ".join(f"{c} double" for c in M.DRIVERS)
    return spark.createDataFrame(rows, f"left_in_month boolean, {columns}")


def test_drivers_match_newton(spark):
    draw = random.Random(3)
    rows = []
    for _ in range(400):
        x = [draw.gauss(5, 2) for _ in range(5)]
        rows.append((bool(draw.random() < 1 / (1 + np.exp(4 - x[0] * 0.6))), *x, 1.0))  # the last measure never varies
    x = np.array([r[1:6] for r in rows])
    x = np.c_[(x - x.mean(0)) / x.std(0), np.ones(len(x))]
    y, b = np.array([r[0] for r in rows], float), np.zeros(6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        information = (x * (p * (1 - p))[:, None]).T @ x
        b += np.linalg.solve(information, x.T @ (y - p))
    errors = np.sqrt(np.diag(np.linalg.inv(information)))
    got = {r.measure: (r.odds_ratio, r.std_error) for r in M.turnover_drivers(_features(spark, rows)).collect()}
    assert got.pop(M.DRIVERS[-1]) == (None, None)
    assert np.allclose([got[c] for c in M.DRIVERS[:-1]], np.c_[np.exp(b), errors][:5], rtol=1e-6)


def test_drivers_without_an_answer(spark):
    same = [(i % 2 == 0, *([float(i % 7)] * 6)) for i in range(40)]
    stayed = [(False, *(float((i * k) % 11) for k in range(1, 7))) for i in range(40)]
    for rows in (same, stayed, []):
        got = M.turnover_drivers(_features(spark, rows)).collect()
        assert [(r.measure, r.odds_ratio) for r in got] == [(c, None) for c in M.DRIVERS]


def test_separated_outcomes_give_some_answer(spark):
    rows = [(i >= 20, float(i), *(float((i * k) % 11) for k in range(2, 7))) for i in range(40)]
    assert M.turnover_drivers(_features(spark, rows)).count() == len(M.DRIVERS)


def test_no_activity_gives_no_months(spark, data_root):
    t = M.load_tables(spark, os.path.join(data_root, "odd"))
    log = M.load_reaction_log(spark, os.path.join(data_root, "odd"))
    none = M.person_month_features(t.roster, t.votes.where(F.lit(False)), t.comments, log)
    assert none.count() == 0
