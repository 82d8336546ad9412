"""Loading text exports and publishing copies without identities."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pulsekit.plans import exports as X
from pulsekit.sources.raw import RAW_TABLES, read_raw
from tests.conftest import assert_same_rows, duck_rows, rows_of


def test_text_files_of_any_content(spark, scratch_dir):
    # made-up exports for the test: other column orders, quotes and line breaks in texts, ids that aren't numbers
    files = {
        "churn": 'employee,companyAlias\n1,a\nanonymous,a\n1,a\n',
        "votes": 'voteDate,vote,employee,companyAlias\n2016-01-02T03:04:05.000006Z,4,2,a\n',
        "comments": 'companyAlias,txt,employee\na,"say ""hi"", you\r\nthere",1\na,"",2\na,,3\n,"\\",x\n',
        "comment_interactions": "companyAlias,employee,commentId,liked,disliked\n"}
    for table, text in files.items():
        with open(os.path.join(scratch_dir, f"{table}.csv"), "w", newline="") as f:
            f.write(text)
    out = os.path.join(scratch_dir, "out")
    assert_same_rows(rows_of(X.load_text_exports(spark, scratch_dir, out)), [
        ("churn", 3, 1, 1, 0, 0), ("votes", 1, 0, 1, 0, 0), ("comments", 4, 1, 3, 1, 21), ("comment_interactions", 0, 0, 0, 0, 0)])
    texts = {r.txt for r in spark.read.parquet(f"{out}/comments").collect()}
    assert texts == {'say "hi", you\r\nthere', "", None, "\\"}
    assert spark.read.parquet(f"{out}/votes").select(F.unix_micros("voteDate")).first()[0] == 1451703845000006


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_anonymized_copies(spark, data_root, scratch_dir, dataset):
    base = os.path.join(data_root, dataset)
    people = X.anonymize_exports(spark, base, scratch_dir, "made-up secret")
    counts = [r[2:] for r in rows_of(people)]
    per_person = " UNION ALL ".join(f"SELECT companyAlias AS c, employee AS e, {i} AS t FROM {t}" for i, t in enumerate(RAW_TABLES))
    columns = ", ".join(f"count(*) FILTER (WHERE t = {i})" for i in range(4))
    assert_same_rows(counts, duck_rows(base, f"SELECT {columns} FROM ({per_person}) WHERE c IS NOT NULL AND e > 0 GROUP BY c, e"))
    for table in RAW_TABLES:
        old = read_raw(spark, os.path.join(base, f"{table}.parquet"), table)
        new = spark.read.parquet(os.path.join(scratch_dir, table))
        assert old.dtypes == new.dtypes and old.count() == new.count()
        for c in ("companyAlias", "commentId"):
            if c in old.columns:
                assert old.select(c).distinct().count() == new.select(c).distinct().count()
                assert old.select(c).distinct().join(new.select(c).distinct(), c).count() == 0
        rest = [c for c in old.columns if c not in ("companyAlias", "commentId", "employee", "txt")]
        placeholder = F.when(F.coalesce(F.col("employee") <= 0, F.lit(True)), F.col("employee")).otherwise(1).alias("e")
        assert old.select(placeholder, *rest).exceptAll(new.select(placeholder, *rest)).count() == 0


def test_employee_pseudonyms_never_meet(spark):
    ids = spark.range(1, 20001).withColumnRenamed("id", "employee").withColumn("companyAlias", F.lit("a"))
    edges = spark.createDataFrame([(2**63 - 1, "a"), (2**32, "a"), (0, "a"), (-3, "a"), (None, "a"), (7, None)], ids.schema.simpleString()[7:-1].replace(":", " ").replace(",", ", "))

    def named(rows, secret):
        return X.with_pseudonyms(rows.withColumn("new", F.col("employee")), secret, employee="new")

    new = named(ids.unionByName(edges), "made-up secret")
    real = new.where("employee > 0")
    assert real.select("new").distinct().count() == real.count() == real.where("new > 0").count() == 20003
    assert sorted(r.new for r in new.where("employee <= 0").collect()) == [-3, 0]
    a, b = (named(ids, s).first().new for s in ("one", "two"))
    assert a != b
    plan = named(ids, "one").select("new")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("sha2(") <= 4 + 11  # one for each step, and those for the number that would become 0
