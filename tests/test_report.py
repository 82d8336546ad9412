"""The report job writes every result, each equal to its own analysis."""

from __future__ import annotations

import os
from pulsekit.plans import roster as R
from pulsekit.plans.report import  turnover_report


def test_repeated_keys_are_counted_once(spark, data_root, scratch_dir, monkeypatch):
    counted = []
    count = R.key_multiplicity
    monkeypatch.setattr(R, "key_multiplicity", lambda rows, keys: counted.append(tuple(keys)) or count(rows, keys))
    turnover_report(spark, os.path.join(data_root, "sf0.001"), scratch_dir)
    assert ("company", "employee", "comment_id") not in counted
