"""Successions of votes that are typical of people's last weeks before leaving.

Patterns grow by one vote at a time.  Each sequence of votes keeps what follows
the earliest occurrence of a pattern, so a longer pattern only needs the next
such vote in it.  Patterns that too few leavers share are not grown further,
because no longer one can be more frequent.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.columns import clean_vote, pct
from pulsekit.operators.cohorts import PERSON, resolve_status, valid_rows
from pulsekit.operators.storage import delete_folder, write_table
from pulsekit.operators.timeline import MICROS_PER_DAY
from pulsekit.session import scratch_folder
from pulsekit.sources.raw import load_tables

#: How many days before someone's last participation count.
LAST_DAYS = 60
PATTERNS = "pattern string, n_quit bigint, n_stay bigint, pct_quit double, pct_stay double, lift double"


def last_votes(roster: DataFrame, votes: DataFrame, days: int = LAST_DAYS) -> DataFrame:
    """The different sequences of votes in people's last ``days``: stayed, sequence (a string of digits), n (people).

    People without a status, a last participation or a vote in that time are left out.
    """
    people = resolve_status(valid_rows(roster).where("company IS NOT NULL"), extra=[
        F.max(F.unix_micros("last_participation_date")).alias("until")]).where("stayed IS NOT NULL AND until IS NOT NULL")
    at = F.unix_micros("vote_date")
    recent = votes.where(clean_vote()).join(people, list(PERSON)).where(
        (at <= F.col("until")) & (at > F.col("until") - days * MICROS_PER_DAY))
    in_order = F.sort_array(F.collect_list(F.struct("vote_date", "vote")))
    sequences = recent.groupBy(*PERSON, "stayed").agg(
        F.array_join(F.transform(in_order, lambda v: v["vote"].cast("string")), "").alias("sequence"))
    return sequences.groupBy("stayed", "sequence").agg(F.count(F.lit(1)).alias("n"))


def pre_exit_vote_patterns(sequences: DataFrame, least_share: float = 0.1) -> DataFrame:
    """Patterns that at least ``least_share`` of the leavers' sequences have, and how many stayers' have them.

    ``sequences`` comes from ``last_votes``.  A sequence has a pattern if its
    votes occur in this order, with or without others in between.  Output:
    pattern (votes joined with hyphens), n_quit, n_stay, pct_quit, pct_stay and
    lift, their ratio; null where a divisor is 0.
    """
    spark = sequences.sparkSession
    folder = scratch_folder(spark, "vote-patterns")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        write_table(rows, os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    # ``rest`` is the part of a sequence after the pattern
    at_end = stored(sequences.select("stayed", "n", F.lit("").alias("pattern"), F.col("sequence").alias("rest")), "rests-0")

    def people(stayed: bool):
        return F.coalesce(F.sum(F.when(F.col("stayed") == stayed, F.col("n"))), F.lit(0))

    all_quit, all_stay = at_end.agg(people(False), people(True)).first()
    found = []
    while all_quit:
        votes = F.explode(F.array(*map(F.lit, "1234")))
        longer = at_end.withColumn("next", votes).withColumn("at", F.expr("locate(next, rest)")).where("at > 0").select(
            "stayed", "n", F.concat("pattern", "next").alias("pattern"), F.expr("substring(rest, at + 1)").alias("rest"))
        frequent = stored(longer.groupBy("pattern").agg(people(False).alias("n_quit"), people(True).alias("n_stay")).where(
            F.col("n_quit") >= least_share * all_quit), f"frequent-{len(found)}")
        if frequent.isEmpty():
            break
        # looking for the next votes twice is cheaper than storing those of rare patterns too
        at_end = stored(longer.where("rest != ''").join(frequent.select("pattern"), "pattern", "left_semi"),
                        f"rests-{len(found) + 1}")
        delete_folder(spark, os.path.join(folder, f"rests-{len(found)}"))
        found.append(frequent)
    if not found:
        return spark.createDataFrame([], PATTERNS)
    shares = reduce(DataFrame.unionByName, found).select(
        F.array_join(F.split("pattern", ""), "-").alias("pattern"), "n_quit", "n_stay",
        pct("n_quit", F.lit(all_quit)).alias("pct_quit"), pct("n_stay", F.lit(all_stay)).alias("pct_stay"))
    return shares.withColumn("lift", F.try_divide("pct_quit", "pct_stay"))


def run_pre_exit_vote_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return pre_exit_vote_patterns(last_votes(t.roster, t.votes))
