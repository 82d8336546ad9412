"""The hidden Markov model against all possible courses of mood, and on people it hasn't seen."""

from __future__ import annotations

import os
from itertools import product

import numpy as np
import pytest

from pulsekit.plans import mood_states as M
from tests.conftest import assert_same_rows, duck_rows, rows_of


def test_posterior_equals_all_courses():
    m = M.FIRST_GUESS
    sequences = [[1, 2, 4, 4, 3], [3, 3, 1], [2]]
    padded = np.array([s + [0] * (5 - len(s)) for s in sequences])
    states, changes, likelihood = M.posterior(m, padded, np.array([5, 3, 1]))
    moved = np.zeros((2, 2))
    for i, s in enumerate(sequences):
        weights = {c: m.start[c[0]] * np.prod([m.votes[a][v - 1] for a, v in zip(c, s)]) * np.prod([m.stay[a][b] for a, b in zip(c, c[1:])])
                   for c in product((0, 1), repeat=len(s))}
        total = sum(weights.values())
        assert np.isclose(likelihood[i], np.log(total))
        for t in range(len(s)):
            assert np.isclose(states[i, t, 0], sum(w for c, w in weights.items() if c[t] == 0) / total)
        for c, w in weights.items():
            for a, b in zip(c, c[1:]):
                moved[a, b] += w / total
    assert np.allclose(changes, moved)


def _people(seed: int, n: int):
    """Made-up people with moods that last for about ten votes."""
    draw = np.random.default_rng(seed)
    for e in range(n):
        state, votes = draw.integers(2), ""
        for _ in range(draw.integers(5, 80)):
            state = 1 - state if draw.random() < 0.1 else state
            votes += str(draw.choice(4, p=[[0.4, 0.4, 0.1, 0.1], [0.05, 0.05, 0.4, 0.5]][state]) + 1)
        yield "a", e, e % 5 == 0, votes


def test_planted_moods_are_learnt(spark, scratch_dir):
    rows = spark.createDataFrame(list(_people(1, 600)), "company string, employee long, held_out boolean, sequence string")
    model = M.learnt(rows.where("NOT held_out"))
    assert np.allclose(model.votes, [[0.4, 0.4, 0.1, 0.1], [0.05, 0.05, 0.4, 0.5]], atol=0.04)
    assert np.allclose(model.stay, [[0.9, 0.1], [0.1, 0.9]], atol=0.03)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_export(spark, data_root, scratch_dir, dataset):
    base = os.path.join(data_root, dataset)
    sequences = M.vote_sequences(M.load_tables(spark, base).votes)
    found = M.mood_states(sequences, scratch_dir)
    assert_same_rows(rows_of(found.select("company", "employee", "n_votes")), duck_rows(base, """
        SELECT companyAlias, employee, count(*) FROM votes WHERE companyAlias IS NOT NULL AND employee > 0 AND vote BETWEEN 1 AND 4 GROUP BY 1, 2"""))
    assert found.where("NOT (p_low BETWEEN 0 AND 1 AND share_low BETWEEN 0 AND 1)").count() == 0
    record = spark.read.parquet(os.path.join(scratch_dir, "evaluation")).first()
    assert record.log_likelihood > record.independent_log_likelihood
    assert os.path.exists(os.path.join(scratch_dir, "mood_model.json"))


def test_no_votes(spark, scratch_dir):
    none = spark.createDataFrame([], "company string, employee long, held_out boolean, sequence string")
    assert M.mood_states(none, scratch_dir).collect() == []
