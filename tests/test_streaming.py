"""Streaming jobs: final results equal the batch statements, and restarts neither lose nor double count."""

from __future__ import annotations

import os
import shutil
from datetime import datetime

import pytest

from pulsekit.sources.raw import RAW_SCHEMAS
from pulsekit.streaming import jobs as S
from tests.conftest import assert_same_rows, duck_rows, rows_of

COLS = {
    "daily": ["company", "day", "n_votes", "n_voters", "sum_vote", "mean_vote"],
    "reactions": ["comment_id", "n_reactors", "n_likes", "n_dislikes"],
    "alerts": ["company", "day", "n_votes", "day_mean", "baseline_mean", "baseline_sd"],
}


def _split_into_files(spark, base, table, target, parts):
    """Write one export as several files, in its row order, to stream them in turns."""
    df = spark.read.schema(RAW_SCHEMAS[table]).parquet(os.path.join(base, f"{table}.parquet"))
    df.coalesce(1).write.parquet(os.path.join(target, "all"))
    whole = spark.read.parquet(os.path.join(target, "all"))
    chunks = whole.randomSplit([1.0] * parts, seed=3)
    os.makedirs(os.path.join(target, "in"))
    return [c for c in chunks]


def _drop_file(chunk, folder, i):
    tmp = folder + f"_stage{i}"
    chunk.coalesce(1).write.parquet(tmp)
    for name in os.listdir(tmp):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(tmp, name), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.mark.parametrize("dataset", ["odd"])
def test_votes_daily_restart(spark, data_root, scratch_dir, dataset):
    base = os.path.join(data_root, dataset)
    chunks = _split_into_files(spark, base, "votes", scratch_dir, 3)
    src = os.path.join(scratch_dir, "in")
    work = os.path.join(scratch_dir, "work")
    _drop_file(chunks[0], src, 0)
    S.votes_daily_stream(spark, src, work)
    # the stream stops; more files land; it is restarted from its checkpoint
    _drop_file(chunks[1], src, 1)
    _drop_file(chunks[2], src, 2)
    out = S.votes_daily_stream(spark, src, work, max_files_per_trigger=1)
    assert_same_rows(rows_of(out.select(*COLS["daily"])), duck_rows(base, S.VOTES_DAILY_SQL))
    # a restart with nothing new changes nothing
    again = S.votes_daily_stream(spark, src, work)
    assert_same_rows(rows_of(again.select(*COLS["daily"])), duck_rows(base, S.VOTES_DAILY_SQL))


def test_reaction_counts_restart(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "odd")
    chunks = _split_into_files(spark, base, "comment_interactions", scratch_dir, 2)
    src = os.path.join(scratch_dir, "in")
    work = os.path.join(scratch_dir, "work")
    _drop_file(chunks[0], src, 0)
    S.reaction_counts_stream(spark, src, work)
    _drop_file(chunks[1], src, 1)
    out = S.reaction_counts_stream(spark, src, work)
    assert_same_rows(rows_of(out.select(*COLS["reactions"])), duck_rows(base, S.REACTION_COUNTS_SQL))


def _votes(spark, folder, rows):
    spark.createDataFrame(rows, "companyAlias string, employee long, vote int, voteDate timestamp").coalesce(1).write.mode("append").parquet(folder)


def test_stop_between_tables_counts_each_vote_once(spark, scratch_dir, monkeypatch):
    src, work = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "work")
    day = datetime(2020, 1, 1, 12)
    _votes(spark, src, [("x", 1, 4, day), ("x", 1, 4, day), ("x", 2, 1, day)])
    S.votes_daily_stream(spark, src, work)
    _votes(spark, src, [("x", 1, 3, day), ("x", 3, 2, day)])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(Exception, match="stopped"):
        m.setattr(S.KeyedTable, "replace", stop)
        S.votes_daily_stream(spark, src, work)
    out = S.votes_daily_stream(spark, src, work)
    assert [tuple(r)[2:] for r in out.collect()] == [(5, 3, 14, 2.8)]


def test_no_streaming_state(spark, scratch_dir):
    """Streaming state would hold each person's every day, and each reaction, in memory."""
    votes, reactions = os.path.join(scratch_dir, "votes"), os.path.join(scratch_dir, "reactions")
    _votes(spark, votes, [("x", 1, 4, datetime(2020, 1, 1, 12))])
    spark.createDataFrame([("x", 1, "c", "true", None)], RAW_SCHEMAS["comment_interactions"]).write.parquet(reactions)
    for job, src in ((S.votes_daily_stream, votes), (S.daily_happiness_alerts_stream, votes), (S.reaction_counts_stream, reactions)):
        work = os.path.join(scratch_dir, job.__name__)
        job(spark, src, work)
        assert os.path.exists(os.path.join(work, "_checkpoint", "offsets"))
        assert not os.path.exists(os.path.join(work, "_checkpoint", "state"))


def test_replayed_batch_is_idempotent(spark, scratch_dir):
    table = S.KeyedTable(spark, os.path.join(scratch_dir, "t"), ["k"], "bucket", S.key_bucket("k", n=2))
    a = spark.createDataFrame([(1, 10), (2, 20), (4, 40)], "k int, v int")
    b = spark.createDataFrame([(2, 25), (3, 30)], "k int, v int")
    table.upsert(a)
    table.upsert(b)
    table.upsert(b)  # the same updates again, as when a micro-batch is re-run after a failure
    got = sorted(tuple(r) for r in table.read().select("k", "v").collect())
    assert got == [(1, 10), (2, 25), (3, 30), (4, 40)]


def test_stop_before_publishing_loses_nothing(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "t")
    table = S.KeyedTable(spark, path, ["k"], "bucket", S.key_bucket("k", n=2))
    table.upsert(spark.createDataFrame([(1, 10), (2, 20), (4, 40)], "k int, v int"))
    batch = spark.createDataFrame([(2, 25), (3, 30)], "k int, v int")

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(table, "_publish", stop)
    with pytest.raises(RuntimeError):
        table.upsert(batch)
    again = S.KeyedTable(spark, path, ["k"], "bucket", S.key_bucket("k", n=2))
    assert sorted(tuple(r) for r in again.read().select("k", "v").collect()) == [(1, 10), (2, 20), (4, 40)]
    again.upsert(batch)
    assert sorted(tuple(r) for r in again.read().select("k", "v").collect()) == [(1, 10), (2, 25), (3, 30), (4, 40)]


def test_alerts_stream_equals_batch(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.01")
    chunks = _split_into_files(spark, base, "votes", scratch_dir, 2)
    src = os.path.join(scratch_dir, "in")
    work = os.path.join(scratch_dir, "work")
    _drop_file(chunks[0], src, 0)
    S.daily_happiness_alerts_stream(spark, src, work)
    _drop_file(chunks[1], src, 1)
    out = S.daily_happiness_alerts_stream(spark, src, work)
    expected = duck_rows(base, S.DAILY_HAPPINESS_ALERTS_SQL)
    assert expected
    assert_same_rows(rows_of(out.select(*COLS["alerts"])), expected)
