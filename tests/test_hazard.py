"""The hazard model against Newton's method on explicit risk sets."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsekit.plans import hazard as H
from pulsekit.plans.person_months import DRIVERS, run_person_month_features
from pulsekit.sources.raw import load_tables


def _plain(rows):
    """(hazard ratio, standard error) per measure for rows of (stratum, exit or None, measures)."""
    x = np.array([r[2] for r in rows], float)
    x = (x - x.mean(0)) / x.std(0)
    sets = []
    for i, (stratum, exit_, _) in enumerate(rows):
        if exit_ is not None:
            sets.append((i, [j for j, r in enumerate(rows) if r[0] == stratum and (r[1] is None or r[1] >= exit_)]))
    b = np.zeros(x.shape[1])
    for _ in range(40):
        gradient, information = np.zeros(len(b)), np.zeros((len(b), len(b)))
        for i, risk in sets:
            w = np.exp(x[risk] @ b)
            w /= w.sum()
            mean = w @ x[risk]
            gradient += x[i] - mean
            information += (x[risk] * w[:, None]).T @ x[risk] - np.outer(mean, mean)
        b += np.linalg.solve(information, gradient)
    return np.c_[np.exp(b), np.sqrt(np.diag(np.linalg.inv(information)))]


def _frames(spark, rows):
    """Features and roster for rows of (company, exit in seconds or None, measures)."""
    features = [(c, i, "2016-01-01", e is not None, *map(float, m)) for i, (c, e, m) in enumerate(rows, 1)]
    columns = ", ".join(f"{c} double" for c in DRIVERS)
    roster = spark.createDataFrame([(c, i, e) for i, (c, e, _) in enumerate(rows, 1)] * 2, "company string, employee long, e long")
    return (spark.createDataFrame(features, f"company string, employee long, month string, left_in_month boolean, {columns}"),
            roster.withColumn("last_participation_date", F.timestamp_seconds("e")))


def test_hazard_matches_explicit_risk_sets(spark):
    draw = random.Random(6)
    rows = []
    for _ in range(300):
        m = [draw.gauss(3, 1) for _ in DRIVERS]
        leaves = draw.random() < 0.1 + 0.2 * (m[0] > 3)
        rows.append((draw.choice("abc"), draw.randrange(8) if leaves else None, m))  # many leave at the same moment
    got = {r.measure: (r.hazard_ratio, r.std_error) for r in H.leaving_hazard(*_frames(spark, rows)).collect()}
    assert np.allclose([got[c] for c in DRIVERS], _plain(rows), rtol=1e-6)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_hazard_of_the_export(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    features = run_person_month_features(spark, base).collect()
    ends = {(r.company, r.employee): r.e for r in load_tables(spark, base).roster.groupBy("company", "employee").agg(
        F.max(F.unix_micros("last_participation_date")).alias("e")).collect()}
    rows = [((r.company, r.month), ends[r.company, r.employee] if r.left_in_month else None, [r[c] for c in DRIVERS]) for r in features]
    exits = {r[0] for r in rows if r[1] is not None}
    # other months have no exit; they count for the standard deviations only
    x = np.array([r[2] for r in rows], float)
    mean, sd = x.mean(0), x.std(0)
    kept = [(s, e, (np.array(m, float) - mean) / sd) for s, e, m in rows if s in exits]
    own = np.array([m for _, _, m in kept]).std(0)
    want = _plain(kept)
    got = [(r.hazard_ratio, r.std_error) for r in H.run_leaving_hazard(spark, base).collect()]
    assert np.allclose(got, np.c_[np.exp(np.log(want[:, 0]) / own), want[:, 1] / own], rtol=1e-5)


def test_no_single_answer(spark):
    constant = [("a", 5 if i % 4 == 0 else None, [i % 7, i % 5, i % 3, (i * i) % 11, 1, (i * 3) % 13]) for i in range(80)]
    got = {r.measure: r.hazard_ratio for r in H.leaving_hazard(*_frames(spark, constant)).collect()}
    assert got[DRIVERS[4]] is None and sum(v is not None for v in got.values()) == 5
    nobody = [("a", None, m) for _, _, m in constant]
    double = [(c, e, [m[0], m[0], *m[2:]]) for c, e, m in constant]
    for rows in (nobody, double, []):
        assert [r.hazard_ratio for r in H.leaving_hazard(*_frames(spark, rows)).collect()] == [None] * 6
