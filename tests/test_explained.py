"""Explained votes equal their SQL statement."""

from __future__ import annotations

import os

import pytest

from pulsekit.plans import explained as E
from tests.conftest import assert_same_rows, duck_rows, rows_of


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_explained_votes(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    expected = duck_rows(base, E.EXPLAINED_VOTES_BY_STATUS_SQL)
    assert expected
    assert_same_rows(rows_of(E.run_explained_votes_by_status(spark, base)), expected)
