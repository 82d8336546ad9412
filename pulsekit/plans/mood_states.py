"""Telling a lasting low mood from a single bad day, with a hidden Markov model of people's votes.

At each vote a person is in a low or a high state, which mostly lasts to the
next vote.  Tasks work out what the current model expects of their people and
return a few sums; from these the driver takes the next, likelier model.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.columns import clean_vote
from pulsekit.operators.cohorts import PERSON
from pulsekit.operators.storage import write_table, write_text
from pulsekit.plans.text import held_out_company
from pulsekit.session import scratch_folder
from pulsekit.sources.raw import load_tables

VALUES = 4
#: Learning ends when a round gains less than this in log-likelihood per vote.
LEAST_GAIN = 1e-7
#: Votes of several people handled at a time.
AT_ONCE = 200_000


@dataclass(frozen=True)
class MoodModel:
    """Probabilities of the first state, of the next state and of each vote; state 0 is the low one."""

    start: list[float]
    stay: list[list[float]]
    votes: list[list[float]]


FIRST_GUESS = MoodModel([0.3, 0.7], [[0.8, 0.2], [0.1, 0.9]], [[0.3, 0.4, 0.2, 0.1], [0.05, 0.15, 0.4, 0.4]])


def posterior(model: MoodModel, votes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of each state at each vote given all votes, expected changes of state, and log-likelihood per person.

    ``votes`` has a row per person, longest first, padded with 0.
    """
    move, seen = np.array(model.stay), np.array(model.votes).T[votes - 1]
    n, last = votes.shape
    forward, scale, back = np.zeros((n, last, 2)), np.ones((n, last)), np.ones((n, last, 2))
    for t in range(last):
        k = np.count_nonzero(lengths > t)
        now = seen[:k, t] * (forward[:k, t - 1] @ move if t else np.array(model.start))
        scale[:k, t] = now.sum(axis=1)
        forward[:k, t] = now / scale[:k, t, None]
    changes = np.zeros((2, 2))
    for t in range(last - 2, -1, -1):
        k = np.count_nonzero(lengths > t + 1)
        after = seen[:k, t + 1] * back[:k, t + 1] / scale[:k, t + 1, None]
        back[:k, t] = after @ move.T
        changes += move * (forward[:k, t].T @ after)
    return forward * back, changes, np.log(scale).sum(axis=1)


def _groups(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """People of a batch with their votes as a padded matrix, a bounded number of votes at a time."""
    batch = batch.assign(n=batch["sequence"].str.len()).sort_values("n", ascending=False, kind="stable")
    at = 0
    while at < len(batch):
        part = batch.iloc[at:at + max(AT_ONCE // int(batch["n"].iloc[at]), 1)]
        at += len(part)
        padded = "".join(part["sequence"].str.ljust(int(part["n"].iloc[0]), "0")).encode()
        yield part, np.frombuffer(padded, np.uint8).reshape(len(part), -1).astype(np.int64) - ord("0"), part["n"].to_numpy()


def vote_sequences(votes: DataFrame) -> DataFrame:
    """Each person's clean votes in order of time, as a string of digits: company, employee, held_out, sequence."""
    in_order = F.sort_array(F.collect_list(F.struct("vote_date", "vote")))
    return votes.where(clean_vote()).groupBy(*PERSON).agg(
        F.array_join(F.transform(in_order, lambda v: v["vote"].cast("string")), "").alias("sequence")).select(
            *PERSON, held_out_company().alias("held_out"), "sequence")


def _expected(sequences: DataFrame, model: MoodModel) -> tuple[MoodModel, float, int] | None:
    """The model that fits what ``model`` expects of the sequences, their log-likelihood and number of votes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 + 4 + 2 * VALUES + 2)
        for batch in batches:
            for _, votes, lengths in _groups(batch):
                states, changes, likelihood = posterior(model, votes, lengths)
                by_vote = [states[votes == v].sum(axis=0) for v in range(1, VALUES + 1)]
                total += np.r_[states[:, 0].sum(axis=0), changes.ravel(), np.ravel(by_vote), likelihood.sum(), lengths.sum()]
        yield pd.DataFrame({"at": range(len(total)), "value": total})

    sums = sequences.select("sequence").mapInPandas(run, "at int, value double").groupBy("at").agg(F.sum("value")).collect()
    total = np.array([value for _, value in sorted(sums)])
    if not len(total) or not total[-1]:
        return None
    start, move, seen = total[:2], total[2:6].reshape(2, 2), total[6:-2].reshape(VALUES, 2).T
    rows = [(a / np.maximum(a.sum(axis=-1, keepdims=True), 1e-300)).tolist() for a in (start, move + 1e-9, seen + 1e-9)]
    return MoodModel(*rows), float(total[-2]), int(total[-1])


def learnt(sequences: DataFrame) -> MoodModel:
    """The likeliest model of the sequences, reached from a fixed first guess."""
    model, before = FIRST_GUESS, -np.inf
    while (found := _expected(sequences, model)) is not None:
        new, likelihood, n = found
        if likelihood - before < LEAST_GAIN * n:
            break
        model, before = new, likelihood
    if np.dot(model.votes[0], range(VALUES)) > np.dot(model.votes[1], range(VALUES)):
        model = MoodModel(model.start[::-1], [r[::-1] for r in model.stay[::-1]], model.votes[::-1])
    return model


def mood_states(sequences: DataFrame, out_dir: str) -> DataFrame:
    """How likely each person is in a low mood: company, employee, held_out, n_votes, p_low and share_low.

    p_low belongs to their last vote, share_low is the mean over all their
    votes.  ``sequences`` comes from ``vote_sequences``.  People of held-out
    companies don't influence the model.  It is saved as
    ``<out_dir>/mood_model.json``; ``<out_dir>/evaluation`` compares its
    log-likelihood per held-out vote with that of independent votes.
    """
    spark = sequences.sparkSession
    training, test = sequences.where("NOT held_out"), sequences.where("held_out")
    model = learnt(training)
    write_text(spark, os.path.join(out_dir, "mood_model.json"), json.dumps(asdict(model)))

    def counts(rows: DataFrame) -> np.ndarray:
        found = (F.sum(F.size(F.split("sequence", str(v))) - 1) for v in range(1, VALUES + 1))
        return np.array(rows.agg(*(F.coalesce(n, F.lit(0)) for n in found)).first(), float)

    shares, held_out, found = counts(training), counts(test), _expected(test, model)
    known = found is not None and shares.sum() > 0
    alone = float(held_out @ np.log(np.maximum(shares / shares.sum(), 1e-12)) / held_out.sum()) if known else None
    write_table(spark.createDataFrame([(int(held_out.sum()), found[1] / found[2] if known else None, alone)],
                                      "n_votes long, log_likelihood double, independent_log_likelihood double"),
                os.path.join(out_dir, "evaluation"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, votes, lengths in _groups(batch):
                low = posterior(model, votes, lengths)[0][:, :, 0] * (votes > 0)
                # rounded, because the last bits depend on who else is in the batch
                yield part[[*PERSON, "held_out"]].assign(
                    n_votes=lengths, p_low=low[np.arange(len(part)), lengths - 1].round(10),
                    share_low=(low.sum(axis=1) / lengths).round(10))

    return sequences.mapInPandas(
        run, "company string, employee long, held_out boolean, n_votes long, p_low double, share_low double")


def run_mood_states(spark: SparkSession, base_dir: str) -> DataFrame:
    out_dir = scratch_folder(spark, "mood-states")
    write_table(vote_sequences(load_tables(spark, base_dir).votes), os.path.join(out_dir, "sequences"))
    return mood_states(spark.read.parquet(os.path.join(out_dir, "sequences")), out_dir)
