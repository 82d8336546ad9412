"""Individual mood: how much each person's votes swing, and the mood they last reported.

The report compares quit and staying employees by their pooled votes.  These
analyses look at each person first: the spread of their own votes, and their
most recent vote, then compare the two groups.  Votes are reduced to one row
per person (an algebraic aggregate, combined map-side) before the roster
join, so neither a large company nor a prolific voter lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.functions.columns import clean_vote, pct, vote_label
from pulsekit.operators.cohorts import PERSON, persons
from pulsekit.sources.raw import load_tables


def _people_with_status(roster: DataFrame) -> DataFrame:
    return persons(roster).where(F.col("stayed").isNotNull())


def vote_volatility_by_status(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Per status: spread of each person's own clean votes, averaged over persons.

    Persons are valid roster persons with a status (quit wins) and at least
    two clean votes.  Output: stayed, n_people, mean_person_stddev (mean of
    per-person sample standard deviations), mean_person_mean_vote,
    pct_constant (share of persons who always gave the same vote).
    """
    per_person = votes.where(clean_vote()).groupBy(*PERSON).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("vote").alias("sd"), F.avg("vote").alias("m"),
        (F.min("vote") == F.max("vote")).alias("constant"),
    ).where(F.col("n") >= 2)
    j = per_person.join(_people_with_status(roster), list(PERSON), "inner")
    out = j.groupBy("stayed").agg(
        F.count(F.lit(1)).alias("n_people"), F.avg("sd").alias("mean_person_stddev"),
        F.avg("m").alias("mean_person_mean_vote"), F.count_if("constant").alias("_constant"),
    )
    return out.select(
        "stayed", "n_people", "mean_person_stddev", "mean_person_mean_vote",
        pct("_constant", "n_people").alias("pct_constant"),
    )


def latest_vote_by_status(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Per status and vote value: how many persons gave that value as their most recent clean vote.

    The latest vote is the one with the latest timestamp; among votes cast
    at the same instant the lowest value is taken.  Persons are valid roster
    persons with a status (quit wins) and at least one clean vote.
    Output: stayed, vote, label, n_people, pct_people (share within the status).
    """
    # ordering key: the timestamp in microseconds, then a lower vote ranks higher;
    # a fixed-width key keeps this a hash aggregate combined map-side
    order = F.unix_micros("vote_date") * F.lit(8) + (F.lit(4) - F.col("vote"))
    latest = votes.where(clean_vote()).groupBy(*PERSON).agg(F.max_by("vote", order).alias("vote"))
    j = latest.join(_people_with_status(roster), list(PERSON), "inner")
    cells = j.groupBy("stayed", "vote").agg(F.count(F.lit(1)).alias("n_people"))
    # at most two statuses times four vote values: the window runs over eight rows
    total = F.sum("n_people").over(Window.partitionBy("stayed"))
    return cells.select(
        "stayed", "vote", vote_label("vote").alias("label"), "n_people", pct("n_people", total).alias("pct_people")
    )


def run_vote_volatility_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return vote_volatility_by_status(t.roster, t.votes)


def run_latest_vote_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return latest_vote_by_status(t.roster, t.votes)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_STATUS = """(SELECT companyAlias, employee,
       CASE WHEN bool_or(stillExists = 'false') THEN false WHEN bool_or(stillExists = 'true') THEN true END AS stayed
  FROM churn WHERE employee > 0 GROUP BY 1, 2 HAVING bool_or(stillExists = 'false') OR bool_or(stillExists = 'true'))"""

_CLEAN = """(SELECT companyAlias, employee, vote, voteDate FROM votes
  WHERE companyAlias IS NOT NULL AND employee > 0 AND vote BETWEEN 1 AND 4)"""

VOTE_VOLATILITY_BY_STATUS_SQL = f"""
WITH pp AS (
  SELECT companyAlias, employee, stddev_samp(vote) AS sd, avg(vote) AS m, min(vote) = max(vote) AS constant
  FROM {_CLEAN} GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT s.stayed, CAST(count(*) AS BIGINT) AS n_people, avg(sd) AS mean_person_stddev, avg(m) AS mean_person_mean_vote,
       100.0::DOUBLE * count(*) FILTER (WHERE constant) / count(*) AS pct_constant
FROM pp JOIN {_STATUS} s USING (companyAlias, employee) GROUP BY 1
"""

LATEST_VOTE_BY_STATUS_SQL = f"""
WITH l AS (
  SELECT companyAlias, employee, arg_min(vote, (-epoch_us(voteDate), vote)) AS vote
  FROM {_CLEAN} GROUP BY 1, 2
), c AS (
  SELECT s.stayed, l.vote, count(*) AS n FROM l JOIN {_STATUS} s USING (companyAlias, employee) GROUP BY 1, 2
)
SELECT stayed, vote,
       CASE vote WHEN 1 THEN 'Pretty Bad' WHEN 2 THEN 'So So' WHEN 3 THEN 'Good' WHEN 4 THEN 'Great' END AS label,
       CAST(n AS BIGINT) AS n_people, 100.0::DOUBLE * n / sum(n) OVER (PARTITION BY stayed) AS pct_people
FROM c
"""
