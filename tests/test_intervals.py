"""Intervals against drawing people one by one, and the gaps against the scorecard."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsekit.plans import intervals as I


def test_intervals_equal_real_draws(spark):
    draw = np.random.default_rng(1)
    n = 400
    stayed, votes = np.arange(n) % 5 > 0, draw.integers(1, 30, n)
    total = np.array([draw.integers(1, 5, v).sum() for v in votes])
    rows = [("a", i, bool(stayed[i]), float(total[i]), float(votes[i])) for i in range(n)]
    parts = spark.createDataFrame(rows, "company string, employee long, stayed boolean, vote_sum double, votes double")
    parts = parts.withColumns({p: F.lit(0.0) for p in I.PARTS if p not in parts.columns}).repartition(7)
    gaps = []
    for _ in range(20_000):
        k = np.bincount(draw.integers(0, n, n), minlength=n)
        quit_, stay = k * ~stayed, k * stayed
        gaps.append(stay @ total / (stay @ votes) - quit_ @ total / (quit_ @ votes))
    got = {r.metric: r for r in I.scorecard_intervals(parts).collect()}
    assert np.percentile(gaps, 1) <= got["mean_vote"].low <= np.percentile(gaps, 4)
    assert np.percentile(gaps, 96) <= got["mean_vote"].high <= np.percentile(gaps, 99)
    assert got["like_share_pct"].low is None
    again = {r.metric: r for r in I.scorecard_intervals(parts.repartition(3)).collect()}
    assert again == got


def test_people_are_drawn_once_on_average():
    times = I.times_drawn(np.arange(3000) * 7919, 2000)
    assert abs(times[:, 1:].mean() - 1) < 0.002 and abs(times[:, 1:].var() - 1) < 0.01 and (times[:, 0] == 1).all()
    assert abs(np.corrcoef(times[:, 1], times[:, 2])[0, 1]) < 0.06
