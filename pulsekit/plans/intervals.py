"""How certain the report's quit-versus-stay gaps are, by drawing its people anew.

Every metric of the scorecard is a ratio of sums over people.  So each person's
part in these sums is worked out once, and a draw only has to count people
differently.  How often a draw takes a person follows from a hash of the two,
so all draws are made in one pass over the people, wherever these are stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.columns import pct, ratio
from pulsekit.operators.cohorts import PERSON, participants, valid_rows
from pulsekit.plans.engagement import comment_cohort, kept_voter_comments, reaction_cohort, reactions_given, voter_rows
from pulsekit.plans.roster import eligible_companies
from pulsekit.plans.votes import eligible_people_votes
from pulsekit.session import checkpoint_root
from pulsekit.sources.raw import load_tables

#: What each person adds to the metrics.
PARTS = ("vote_sum", "votes", "voters", "commented", "reacted", "likes", "liked_comments", "dislikes", "disliked_comments",
         "comments", "likes_given", "dislikes_given", "reactors")
#: With many people, drawing with replacement takes each of them a Poisson-distributed number of times, once on average.
#: For each value of 16 random bits, that number.
TIMES = np.searchsorted(np.cumsum([exp(-1) / factorial(k) for k in range(12)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(float)
PEOPLE = 256


def _metrics(side: str) -> dict[str, Column]:
    """The scorecard's metrics from the sums of one side."""

    def total(part: str) -> Column:
        return F.col(f"{side}_{part}")

    given = total("likes_given") + total("dislikes_given")
    return {
        "mean_vote": ratio(total("vote_sum"), total("votes")),
        "comment_rate_pct": pct(total("commented"), total("voters")),
        "reaction_rate_pct": pct(total("reacted"), total("voters")),
        "likes_per_comment": F.when(total("liked_comments") > 0, ratio(total("likes"), total("comments"))),
        "dislikes_per_comment": F.when(total("disliked_comments") > 0, ratio(total("dislikes"), total("comments"))),
        "reactions_per_reactor": ratio(given, total("reactors")),
        "like_share_pct": pct(total("likes_given"), given)}


def scorecard_parts(roster: DataFrame, votes: DataFrame, comments: DataFrame, reactions: DataFrame,
                    min_per_status: int = 10) -> DataFrame:
    """One row per person and status with their part in each sum behind the scorecard: company, employee, stayed, ``PARTS``."""
    checkpoint_root(roster.sparkSession)
    eligible = eligible_companies(roster, min_per_status).checkpoint()
    people = voter_rows(roster, eligible)
    one = F.lit(1).cast("long")
    found = [
        eligible_people_votes(roster, votes, min_per_status).where("vote IS NOT NULL").select(
            *PERSON, "stayed", (F.col("vote") * F.col("n")).alias("vote_sum"), F.col("n").alias("votes")),
        participants(people, valid_rows(comments)).select(
            *PERSON, "stayed", one.alias("voters"), F.col("active").cast("long").alias("commented")),
        participants(people, valid_rows(reactions)).select(*PERSON, "stayed", F.col("active").cast("long").alias("reacted")),
        kept_voter_comments(roster, comments, comment_cohort(roster, comments, min_per_status)).select(
            *PERSON, "stayed", "likes", F.col("likes").isNotNull().cast("long").alias("liked_comments"), "dislikes",
            F.col("dislikes").isNotNull().cast("long").alias("disliked_comments"), one.alias("comments")),
        reactions_given(roster, reactions, reaction_cohort(roster, reactions, min_per_status)).select(
            *PERSON, "stayed", F.col("n_likes").alias("likes_given"), F.col("n_dislikes").alias("dislikes_given"),
            one.alias("reactors"))]
    stacked = found[0]
    for more in found[1:]:
        stacked = stacked.unionByName(more, allowMissingColumns=True)
    return stacked.where("stayed IS NOT NULL").groupBy(*PERSON, "stayed").agg(
        *(F.coalesce(F.sum(p), F.lit(0)).cast("double").alias(p) for p in PARTS))


def times_drawn(person: np.ndarray, draws: int) -> np.ndarray:
    """How often each draw takes each person, given by a 64-bit hash; draw 0 takes everyone once."""
    x = person.astype(np.uint64)[:, None] + np.arange(draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    times = TIMES[(x >> np.uint64(48)).astype(np.int64)]
    times[:, 0] = 1
    return times


def _summed(draws: int):
    """For every draw, the sums over the people of a task, for quit and staying people side by side."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((draws + 1, 2 * len(PARTS)))
        for batch in batches:
            stayed, parts = batch["stayed"].to_numpy(bool)[:, None], batch[list(PARTS)].to_numpy()
            sides = np.hstack([parts * ~stayed, parts * stayed])
            for at in range(0, len(batch), PEOPLE):
                total += times_drawn(batch["person"].to_numpy()[at:at + PEOPLE], draws).T @ sides[at:at + PEOPLE]
        out = pd.DataFrame(total, columns=[f"{side}_{p}" for side in ("quit", "stay") for p in PARTS])
        yield out.assign(draw=np.arange(draws + 1))

    return run


def scorecard_intervals(parts: DataFrame, draws: int = 2000, level: float = 0.95) -> DataFrame:
    """Each metric with its gap (staying minus quit people) and the interval that ``level`` of the draws lie in.

    ``parts`` comes from ``scorecard_parts``.  Each draw takes as many people
    as there are, with replacement; someone taken twice counts as two people
    with all they did.  The selected companies and comments stay the same.
    Draws without a gap don't count; without a gap in the data itself there is
    no interval.  Equal tables give equal intervals.
    """
    sums = [f"{side}_{p}" for side in ("quit", "stay") for p in PARTS]
    drawn = parts.select(F.xxhash64(*PERSON).alias("person"), "stayed", *PARTS).mapInPandas(
        _summed(draws), ", ".join(f"{c} double" for c in sums) + ", draw long")
    nobody = parts.sparkSession.range(1).select(F.col("id").alias("draw"), *(F.lit(0.0).alias(c) for c in sums))
    per_draw = drawn.unionByName(nobody).groupBy("draw").agg(*(F.sum(c).alias(c) for c in sums))
    quit_side, stay_side = _metrics("quit"), _metrics("stay")
    rows = per_draw.select("draw", F.explode(F.array(*(
        F.struct(F.lit(m).alias("metric"), quit_side[m].alias("quit_value"), stay_side[m].alias("stay_value"))
        for m in quit_side))).alias("m")).select("draw", "m.*").withColumn("gap", F.col("stay_value") - F.col("quit_value"))
    whole = F.col("draw") == 0
    tails = F.percentile(F.when(~whole, F.col("gap")), F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2)))
    out = rows.groupBy("metric").agg(
        *(F.max(F.when(whole, F.col(c))).alias(c) for c in ("quit_value", "stay_value", "gap")), tails.alias("tails"))
    return out.select("metric", "quit_value", "stay_value", "gap", *(
        F.when(F.col("gap").isNotNull(), F.col("tails")[i]).alias(name) for i, name in enumerate(("low", "high"))))


def run_scorecard_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return scorecard_intervals(scorecard_parts(t.roster, t.votes, t.comments, t.reactions))
