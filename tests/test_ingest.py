"""Ingest, validation, deduplication and the person-table merge."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pulsekit.plans import ingest as I
from pulsekit.plans.roster import resolve_roster
from pulsekit.sources.raw import load_tables, read_raw
from tests.conftest import assert_same_rows, duck_rows, rows_of


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ingest_keeps_every_row(spark, data_root, scratch_dir, dataset):
    base = os.path.join(data_root, dataset)
    out = I.ingest_raw_tables(spark, base, scratch_dir)
    assert_same_rows(rows_of(out), duck_rows(base, I.INGEST_SUMMARY_SQL))
    t = I.load_ingested(spark, scratch_dir)
    assert t.roster.columns == ["company", "employee", "num_votes", "stayed", "last_participation_date"]
    assert dict(t.reactions.dtypes)["liked"] == "boolean"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_validation_summary(spark, data_root, scratch_dir, dataset):
    base = os.path.join(data_root, dataset)
    out = I.validate_raw_tables(spark, base, scratch_dir)
    got = rows_of(out)
    assert len(got) == 19
    assert_same_rows(got, duck_rows(base, I.VALIDATION_SUMMARY_SQL))
    q = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    per_check = {(r[0], r[1]): r[2] for r in q.groupBy("table_name", "check").agg(F.sum("n_rows")).collect()}
    for table, check, n in got:
        assert per_check.get((table, check), 0) == n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_resolved_roster(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    got = rows_of(resolve_roster(load_tables(spark, base).roster))
    assert_same_rows(got, duck_rows(base, I.RESOLVED_ROSTER_SQL))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_deduped_reactions(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    got = rows_of(I.dedupe_reactions(load_tables(spark, base).reactions))
    assert_same_rows(got, duck_rows(base, I.DEDUPED_REACTIONS_SQL))


def test_deduped_comments_keep_whole_rows(spark, data_root):
    base = os.path.join(data_root, "odd")
    comments = load_tables(spark, base).comments
    kept = I.dedupe_comments(comments)
    assert kept.count() == comments.where("comment_id IS NOT NULL").select("comment_id").distinct().count()
    # every kept row is one of the input rows, never a mix of copies
    cols = ["comment_id", "company", "employee", "likes", "dislikes", "txt", "comment_date"]
    missing = kept.select(*cols).exceptAll(comments.select(*cols))
    assert missing.count() == 0
    total = kept.agg(F.sum("n_copies")).first()[0]
    assert total == comments.where("comment_id IS NOT NULL").count()


def test_person_table_merge_is_order_free(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "odd")
    churn = read_raw(spark, os.path.join(base, "churn.parquet"), "churn")
    expected = duck_rows(base, I.PERSON_TABLE_SQL)
    one = I.roster_snapshot_upsert(spark, churn, os.path.join(scratch_dir, "a"))
    assert_same_rows(rows_of(one), expected)
    # the same rows in three batches, applied in reverse order and one batch twice
    parts = churn.randomSplit([1.0, 1.0, 1.0], seed=7)
    path = os.path.join(scratch_dir, "b")
    for p in [parts[2], parts[1], parts[0], parts[1]]:
        state = I.roster_snapshot_upsert(spark, p, path)
    assert_same_rows(rows_of(state), expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_deduped_comments_match_sql(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    got = rows_of(I.dedupe_comments(load_tables(spark, base).comments))
    assert_same_rows(got, duck_rows(base, I.DEDUPED_COMMENTS_SQL))
