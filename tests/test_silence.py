"""Streamed silence alerts equal those of the whole table, whatever the order in which the votes arrive."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pulsekit.sources.raw import RAW_SCHEMAS
from pulsekit.streaming import silence as S
from tests.conftest import assert_same_rows, duck_rows, rows_of

COLUMNS = ["company", "employee", "last_vote", "n_recent", "alert_at"]
START = datetime(2016, 1, 20)


def _add_votes(spark, folder, days):
    """Append one file with a made-up vote of person 1 (or of the given person) on each day."""
    rows = [("a", *(d if isinstance(d, tuple) else (1, d))) for d in days]
    spark.createDataFrame([(c, e, 3, START + timedelta(days=d)) for c, e, d in rows], RAW_SCHEMAS["votes"]).coalesce(
        1).write.mode("append").parquet(folder)


def _last_days(df):
    return sorted(((r.employee, (r.last_vote - START).days, r.n_recent) for r in df.collect()))


def test_late_votes_withdraw_and_add_alerts(spark, scratch_dir):
    src, work = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "work")
    _add_votes(spark, src, range(8))
    assert _last_days(S.silence_alerts_stream(spark, src, work)) == []  # nobody has voted later yet
    _add_votes(spark, src, [(2, 21)])
    assert _last_days(S.silence_alerts_stream(spark, src, work)) == [(1, 7, 8)]
    _add_votes(spark, src, [(2, 90)])
    assert _last_days(S.silence_alerts_stream(spark, src, work)) == [(1, 7, 8)]
    _add_votes(spark, src, [21])  # exactly 14 days later: no silence after day 7, but after day 21
    assert _last_days(S.silence_alerts_stream(spark, src, work)) == [(1, 21, 9)]
    _add_votes(spark, src, [38])  # 17 days later, with votes 8 to 38 in its 30 days
    assert _last_days(S.silence_alerts_stream(spark, src, work)) == [(1, 21, 9)]


def test_votes_are_dealt_out_once_and_not_grouped(spark):
    # made-up votes: rows with the same instant, rows for several votes, one vote exactly 30 days before the last and one earlier
    day, rows = S.MICROS_PER_DAY, [("a", 1, 0, 1), ("a", 1, 1, 2), ("a", 1, 25, 3), ("a", 1, 31, 1), ("a", 1, 31, 2), ("a", 2, 31, 7)]
    votes = spark.createDataFrame([(c, e, d * day, n) for c, e, d, n in rows], "company string, employee long, t long, n long")
    votes = votes.unionByName(votes.where("t = 0").withColumn("t", F.lit(day - 1)))
    found = S.silences(votes, 45 * day)
    assert [(r.employee, r.n_recent) for r in found.collect()] == [(1, 8)]
    assert S.silences(votes, 45 * day - 1).count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan


def test_failure_between_alerts_and_votes(spark, scratch_dir, monkeypatch):
    src, work = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "work")
    _add_votes(spark, src, range(8))
    S.silence_alerts_stream(spark, src, work)
    _add_votes(spark, src, [(2, 200)])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(S.KeyedTable, "upsert", stop)
        with pytest.raises(Exception):
            S.silence_alerts_stream(spark, src, work)
    assert _last_days(S.silence_alerts_stream(spark, src, work)) == [(1, 7, 8)]


def test_no_clean_vote(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    _add_votes(spark, src, [(0, 1)])
    out = S.silence_alerts_stream(spark, src, os.path.join(scratch_dir, "work"))
    assert out.columns == COLUMNS and out.count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_stream_in_parts_equals_whole_table(spark, data_root, scratch_dir, dataset):
    base, src = os.path.join(data_root, dataset), os.path.join(scratch_dir, "in")
    work = os.path.join(scratch_dir, "work")
    votes = spark.read.schema(RAW_SCHEMAS["votes"]).parquet(os.path.join(base, "votes.parquet"))
    for part in votes.randomSplit([0.5, 0.3, 0.2], seed=5):
        part.coalesce(1).write.mode("append").parquet(src)
        out = S.silence_alerts_stream(spark, src, work, max_files_per_trigger=1)
    expected = duck_rows(base, S.SILENCE_ALERTS_SQL)
    assert expected or dataset == "odd"
    assert_same_rows(rows_of(out.select(*COLUMNS)), expected)
