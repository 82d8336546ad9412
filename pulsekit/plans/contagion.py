"""Whether people leave at about the same time as colleagues they are in touch with.

Exits cluster anyway, for instance when a company shrinks.  So the exits of each
company are dealt anew among its leavers many times, while the ties stay: that
shows how many tied people would leave close together by chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators.cohorts import PERSON, valid_rows
from pulsekit.operators.timeline import MICROS_PER_DAY
from pulsekit.plans.network import reaction_ties
from pulsekit.session import checkpoint_root
from pulsekit.sources.raw import load_tables

#: Ties of one company that a task holds.
BLOCK_TIES = 1_000_000
#: Exits dealt at a time, over several deals.
DEALT = 1_000_000

COUNTS = "company string, deal long, n_leavers long, n_tied long, n_close long, close_pairs long"


def leavers(roster: DataFrame) -> DataFrame:
    """People with a row that says they quit, and when they last took part: company, employee, exit (microseconds)."""
    return valid_rows(roster).where("company IS NOT NULL").groupBy(*PERSON).agg(
        F.bool_or(~F.col("stayed")).alias("quit"), F.max(F.unix_micros("last_participation_date")).alias("exit")).where(
            "quit AND exit IS NOT NULL").drop("quit")


def _dealt(days: int, deals: int):
    """For one company, how many of some of its ties are close as they are (deal 0) and in each deal."""
    limit = days * MICROS_PER_DAY

    def run(people: pd.DataFrame, ties: pd.DataFrame) -> pd.DataFrame:
        if not len(ties):
            return pd.DataFrame({c.split()[0]: [] for c in COUNTS.split(", ")})
        people = people.sort_values(["employee"])
        exits, company = people["exit"].to_numpy(), people["company"].iloc[0]
        a, b = (np.searchsorted(people["employee"].to_numpy(), ties[c].to_numpy()) for c in ("employee", "colleague"))
        close = [np.count_nonzero(np.abs(exits[a] - exits[b]) <= limit)]
        # all ties of a company see the same deals, whichever task has them
        draw = np.random.default_rng(list(company.encode()))
        at_once = max(DEALT // len(exits), 1)
        while len(close) <= deals:
            dealt = draw.permuted(np.tile(exits, (min(at_once, deals + 1 - len(close)), 1)), axis=1)
            close += [np.count_nonzero(np.abs(row[a] - row[b]) <= limit) for row in dealt]
        in_order = np.sort(exits)
        pairs = int((np.searchsorted(in_order, in_order + limit, "right") - np.arange(len(exits)) - 1).sum())
        return pd.DataFrame({"company": company, "deal": np.arange(deals + 1), "n_leavers": len(exits), "n_tied": len(ties),
                             "n_close": close, "close_pairs": pairs})

    return run


def exit_contagion(roster: DataFrame, comments: DataFrame, reactions: DataFrame, days: int = 30, deals: int = 2000) -> DataFrame:
    """Tied leavers who left within ``days`` of each other, against chance.

    Two leavers of a company are tied if one reacted to a comment of the other.
    Output, for each company with a tie and for all of them together (null
    company): n_leavers, n_tied, n_close, expected_close (the exact mean under
    chance) and p_value, the share of ``deals`` with at least as many close
    ties.  A low one says that people follow each other out.  The same tables
    give the same values.
    """
    checkpoint_root(roster.sparkSession)
    people = leavers(roster).checkpoint()
    links = reaction_ties(comments, reactions).where("company = author_company").select(
        "company", F.least("employee", "author_employee").alias("employee"),
        F.greatest("employee", "author_employee").alias("colleague")).distinct()
    known = people.select(*PERSON)
    ties = links.join(known, list(PERSON), "left_semi").join(
        known.withColumnRenamed("employee", "colleague"), ["company", "colleague"], "left_semi").checkpoint()
    blocks = ties.groupBy("company").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TIES).alias("blocks"))
    ties = ties.join(blocks, "company").withColumn("block", F.pmod(F.xxhash64("employee", "colleague"), "blocks"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    people = people.join(blocks, "company").select(*PERSON, "exit", every_block.alias("block")).checkpoint()
    counts = people.groupBy("company", "block").cogroup(ties.groupBy("company", "block")).applyInPandas(
        _dealt(days, deals), COUNTS)
    pairs = F.col("n_leavers") * (F.col("n_leavers") - 1) / 2
    per_deal = counts.groupBy("company", "deal").agg(
        F.max("n_leavers").alias("n_leavers"), F.sum("n_tied").alias("n_tied"), F.sum("n_close").alias("n_close"),
        F.max("close_pairs").alias("close_pairs")).withColumn("expected", F.col("n_tied") * F.col("close_pairs") / pairs).checkpoint()
    together = per_deal.groupBy("deal").agg(*(F.sum(c).alias(c) for c in ("n_leavers", "n_tied", "n_close", "expected")))
    both = per_deal.drop("close_pairs").unionByName(together.withColumn("company", F.lit(None).cast("string")))
    real = {c: F.max(F.when(F.col("deal") == 0, F.col(c))) for c in ("n_leavers", "n_tied", "n_close", "expected")}
    dealt = F.collect_list(F.when(F.col("deal") > 0, F.col("n_close")))
    out = both.groupBy("company").agg(*(v.alias(c) for c, v in real.items()), dealt.alias("dealt"))
    return out.select("company", "n_leavers", "n_tied", "n_close", F.col("expected").alias("expected_close"), (
        F.size(F.filter("dealt", lambda n: n >= F.col("n_close"))) / F.lit(deals)).alias("p_value"))


def run_exit_contagion(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return exit_contagion(t.roster, t.comments, t.reactions)
