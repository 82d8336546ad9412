"""Noise of published company results: its size, its sameness for equal data, and what one person can change."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsekit.plans import publishing as P
from tests.conftest import assert_same_rows, duck_rows, rows_of

SUMS = "company string, quit long, stay long, high long, low long"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_true_sums(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    t = P.load_tables(spark, base)
    sums = P.company_sums(t.roster, t.votes)
    got = sums.select("company", "quit", "stay", F.round((F.col("high") + F.col("low")) / P.UNIT).cast("long"),
                      F.round(1 + 3 * F.try_divide("high", F.col("high") + F.col("low")), 2))
    assert_same_rows(rows_of(got), duck_rows(base, """
        WITH p AS (SELECT companyAlias AS c, employee AS e, coalesce(bool_or(stillExists = 'false'), false) AS quit FROM churn
                   WHERE employee > 0 AND companyAlias IS NOT NULL GROUP BY 1, 2 HAVING bool_or(stillExists IN ('true', 'false'))),
        m AS (SELECT companyAlias AS c, employee AS e, avg(vote) AS m FROM votes WHERE vote BETWEEN 1 AND 4 GROUP BY 1, 2)
        SELECT c, count(*) FILTER (WHERE quit), count(*) FILTER (WHERE NOT quit), count(m), round(avg(m), 2)
        FROM (SELECT DISTINCT companyAlias AS c FROM churn WHERE companyAlias IS NOT NULL) LEFT JOIN p USING (c) LEFT JOIN m USING (c, e)
        GROUP BY 1"""))


def test_errors_stay_small(spark):
    sums = spark.createDataFrame([(f"c{i}", i % 40, i % 200, 600 * (i % 240), 400 * (i % 240)) for i in range(3000)], SUMS)
    rows = P.publishable_company_report(sums, "made-up secret").join(sums, "company").toPandas()
    n = rows["quit"] + rows["stay"]
    voted = (rows["high"] + rows["low"]) / 1000
    true = 100 * rows["quit"] / n.clip(lower=1)
    assert ((rows["n_people"] - n).abs() <= 30).mean() > 0.99
    assert ((rows["pct_quit"] - true).abs() * n <= 3000).mean() > 0.99
    assert ((rows["mean_vote"] - 2.8).abs() * voted <= 100)[voted > 0].mean() > 0.99
    assert rows["pct_quit"].between(0, 100).all() and rows["mean_vote"].between(1, 4).all() and (rows["n_people"] >= 0).all()


def test_noise_follows_the_budget(spark):
    for epsilon, largest in ((0.5, 1), (0.5, 1000), (2.0, 1)):
        sums = spark.createDataFrame([(f"c{i}", 5, 5, 5, 5) for i in range(20_000)], SUMS)
        noise = np.array([r[0] for r in sums.select(P._noise("made-up secret", "quit", epsilon, largest)).collect()], float)
        ratio = np.exp(-epsilon / largest)
        assert abs(noise.mean()) < 5 * noise.std() / len(noise)**0.5
        assert abs(noise.var() / (2 * ratio / (1 - ratio)**2) - 1) < 0.08


def test_same_data_same_values(spark):
    one = spark.createDataFrame([("a", 50, 100, 90_000, 60_000), ("b", 50, 100, 90_000, 60_000)], SUMS)
    more = one.withColumn("stay", F.col("stay") + 1)

    def published(sums, secret="made-up secret"):
        return sorted(tuple(r) for r in P.publishable_company_report(sums, secret).collect())

    assert published(one) == published(one.repartition(2))
    assert published(one)[0][1:] != published(one)[1][1:]
    assert all(a[2] != b[2] for a, b in zip(published(one), published(more)))  # other noise, not the same plus one person
    assert published(one) != published(one, "another")


def test_published_files(spark, data_root, scratch_dir):
    found = P.publish_company_report(spark, os.path.join(data_root, "odd"), scratch_dir, "made-up secret")
    assert found.columns == ["company", "n_people", "pct_quit", "mean_vote"]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/privacy_budget").collect()] == [("published", 1.0)]
    secret = P.kept_secret(spark, f"{scratch_dir}/secret")
    assert secret == P.kept_secret(spark, f"{scratch_dir}/secret") and len(secret) == 64
