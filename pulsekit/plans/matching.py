"""Leavers beside colleagues who joined at about the same time, both measured over the same weeks.

Taken in the order in which they joined, each leaver gets the latest colleague
before them who is still free.  That pairs people like brackets: someone who
stays opens one, a leaver closes the last one open.  The depth of brackets comes
from running sums, first within each day and then over the days of a company, so
no task has to sort all people of a large company.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.functions.columns import clean_vote, ratio, utc_day
from pulsekit.operators.cohorts import PERSON, resolve_status, valid_rows
from pulsekit.operators.storage import write_table
from pulsekit.session import scratch_folder
from pulsekit.sources.raw import load_reaction_log, load_tables

MEASURES = ("n_votes", "mean_vote", "n_comments", "n_reactions")


def matched_leavers(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Pairs of a leaver and a colleague who stayed: company, employee, colleague, since and until (microseconds).

    Leavers are taken by their first vote, then by number.  Each gets the
    colleague of their company whose first vote is the latest, but not later
    than theirs, among those without a partner; of equally late ones the largest
    number.  Leavers without one are left out, as are those whose last
    participation is unknown or before their first vote.  The pair is compared
    from the leaver's first vote to their last participation.
    """
    people = resolve_status(valid_rows(roster).where("company IS NOT NULL"), extra=[
        F.max(F.unix_micros("last_participation_date")).alias("until")])
    joined = votes.where(clean_vote()).groupBy(*PERSON).agg(F.min("vote_date").alias("first"))
    people = people.join(joined, list(PERSON)).withColumn("since", F.unix_micros("first")).where(
        "stayed OR (NOT stayed AND since <= until)")
    step = F.when(F.col("stayed"), 1).otherwise(-1)
    events = people.select(*PERSON, (~F.col("stayed")).alias("left"), "since", "until", utc_day("first").alias("day"),
                           step.alias("step"))

    order = ["since", "left", "employee"]
    that_day = Window.partitionBy("company", "day").orderBy(*order)
    so_far = that_day.rowsBetween(Window.unboundedPreceding, 0)
    earlier = that_day.rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("sum", F.sum("step").over(so_far)).withColumn("least", F.min("sum").over(earlier))
    days_before = Window.partitionBy("company").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("company", "day").agg(F.sum("step").alias("total"), F.min("sum").alias("lowest"))
    days = days.withColumn("before", F.coalesce(F.sum("total").over(days_before), F.lit(0))).withColumn(
        "floor", F.coalesce(F.min(F.col("before") + F.col("lowest")).over(days_before), F.lit(0)))
    events = events.join(days.select("company", "day", "before", "floor"), ["company", "day"])
    # the ground is where no bracket is open; a leaver who closes none lowers it
    ground = F.least(F.lit(0), "floor", F.col("before") + F.col("least"))
    above = F.col("before") + F.col("sum") - ground
    depth = F.when(F.col("left"), above + 1).otherwise(above)
    events = events.withColumn("depth", depth).where("depth > 0")
    # at each depth, opening and closing take turns
    partner = F.lag("employee").over(Window.partitionBy("company", "depth").orderBy(*order))
    return events.withColumn("colleague", partner).where("left").select(*PERSON, "colleague", "since", "until")


def _in_time(rows: DataFrame, sides: DataFrame, moment: Column) -> DataFrame:
    """Rows of matched people within the time over which their pair is compared."""
    return rows.withColumn("moment", moment).join(sides, list(PERSON)).where(F.col("moment").between(F.col("since"), F.col("until")))


def matched_leaver_comparison(pairs: DataFrame, votes: DataFrame, comments: DataFrame, reaction_log: DataFrame) -> DataFrame:
    """Means of leavers and their partners, with the gap (leavers minus partners) and its standard error.

    ``pairs`` comes from ``matched_leavers``.  One row per measure: n_votes,
    mean_vote (only pairs in which both voted), n_comments written and
    n_reactions given (different comments).  Null where undefined.
    """
    sides = pairs.select("company", F.col("employee").alias("pair"), "since", "until", F.explode(F.array(
        F.struct(F.col("employee"), F.lit(True).alias("left")),
        F.struct(F.col("colleague").alias("employee"), F.lit(False).alias("left")))).alias("side")).select(
            "company", "side.employee", "pair", "side.left", "since", "until")
    key = ["company", "pair", "left"]
    voted = _in_time(votes.where(clean_vote()), sides, F.unix_micros("vote_date")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_votes"), F.avg("vote").alias("mean_vote"))

    def different(rows: DataFrame, moment: Column, name: str) -> DataFrame:
        named = rows.where("comment_id IS NOT NULL").select(*PERSON, "comment_id", moment.alias("at"))
        return _in_time(named, sides, F.col("at")).select(*key, "comment_id").distinct().groupBy(*key).agg(
            F.count(F.lit(1)).alias(name))

    written = different(comments, F.unix_micros("comment_date"), "n_comments")
    given = different(reaction_log, F.col("reacted_at") * 1_000_000, "n_reactions")
    every = sides.select(*key).join(voted, key, "left").join(written, key, "left").join(given, key, "left").na.fill(
        0, ["n_votes", "n_comments", "n_reactions"])
    both = every.groupBy("company", "pair").agg(*(
        F.max(F.when(side, F.col(m).cast("double"))).alias(f"{m}_{name}")
        for m in MEASURES for name, side in (("quit", F.col("left")), ("stay", ~F.col("left")))))

    def compared(m: str) -> list[Column]:
        known = F.col(f"{m}_quit").isNotNull() & F.col(f"{m}_stay").isNotNull()
        difference = F.col(f"{m}_quit") - F.col(f"{m}_stay")  # null unless both are known
        return [F.count(difference).alias(f"{m}_n"), F.avg(F.when(known, F.col(f"{m}_quit"))).alias(f"{m}_quit"),
                F.avg(F.when(known, F.col(f"{m}_stay"))).alias(f"{m}_stay"), F.stddev_samp(difference).alias(f"{m}_sd")]

    whole = both.agg(*(c for m in MEASURES for c in compared(m)))
    return whole.select(F.explode(F.array(*(F.struct(
        F.lit(m).alias("measure"), F.col(f"{m}_n").alias("n_pairs"), F.col(f"{m}_quit").alias("mean_quit"),
        F.col(f"{m}_stay").alias("mean_stay"), (F.col(f"{m}_quit") - F.col(f"{m}_stay")).alias("gap"),
        ratio(f"{m}_sd", F.sqrt(f"{m}_n")).alias("std_error")) for m in MEASURES))).alias("r")).select("r.*")


def run_matched_leaver_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    path = os.path.join(scratch_folder(spark, "matched-leavers"), "pairs")
    write_table(matched_leavers(t.roster, t.votes), path)
    return matched_leaver_comparison(spark.read.parquet(path), t.votes, t.comments, load_reaction_log(spark, base_dir))
