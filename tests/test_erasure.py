"""Erasing former employees: counts, untouched other rows, and a second run that finds nothing."""

from __future__ import annotations

import os

import pytest

from pulsekit.plans import erasure as E
from tests.conftest import assert_same_rows, duck_rows, rows_of


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_erased_rows(spark, data_root, scratch_dir, dataset):
    base, target = os.path.join(data_root, dataset), os.path.join(scratch_dir, "kept")
    assert_same_rows(rows_of(E.erase_former_employees(spark, base, target)), duck_rows(base, E.ERASED_ROWS_SQL))
    gone = {tuple(r) for r in E.long_gone(spark.read.parquet(os.path.join(base, "churn.parquet"))).collect()}
    for name in E.TABLES:
        before, after = (spark.read.parquet(os.path.join(d, f"{name}.parquet")) for d in (base, target))
        assert after.columns == before.columns
        erased = before.exceptAll(after).select("companyAlias", "employee").collect()
        assert {tuple(r) for r in erased} <= gone and after.exceptAll(before).isEmpty()
    again = E.erase_former_employees(spark, target, os.path.join(scratch_dir, "again")).collect()
    assert [r.n_erased for r in again] == [0] * len(E.TABLES)
