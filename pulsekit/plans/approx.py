"""Approximate answers that stay cheap over the whole history.

They use Spark's sketch aggregates, which keep a fixed-size buffer per
group and combine partial buffers map-side, so memory per task is bounded
whatever the group sizes:

* ``hll_sketch_agg`` (HyperLogLog), relative standard deviation below 1%;
* ``approx_top_k`` (frequent items);
* ``percentile_approx`` (Greenwald-Khanna summaries), rank error 1/10000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.columns import clean_vote, month_start
from pulsekit.operators.cohorts import PERSON, persons
from pulsekit.sources.raw import load_tables

#: 2^14 registers; small groups are counted nearly exactly.
SKETCH_BITS = 14
#: Comments that the frequency sketch of the top list tracks at once.
TRACKED = 50_000
QUANTILE_ACCURACY = 10000


def approx_distinct_voters_by_month(votes: DataFrame) -> DataFrame:
    """Estimated distinct clean voters per company and UTC month, in one aggregation pass."""
    return votes.where(clean_vote()).groupBy("company", month_start("vote_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("employee", F.lit(SKETCH_BITS))).cast("double").alias("approx_voters")
    )


def approx_votes_per_person_quantiles(roster: DataFrame, votes: DataFrame,
                                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of clean votes per person, by status (0 for non-voters)."""
    people = persons(roster).where(F.col("stayed").isNotNull())
    counts = votes.where(clean_vote()).groupBy(*PERSON).agg(F.count(F.lit(1)).alias("_n"))
    j = people.join(counts, list(PERSON), "left").select("stayed", F.coalesce("_n", F.lit(0)).alias("n"))
    q = j.groupBy("stayed").agg(
        F.count(F.lit(1)).alias("n_people"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "stayed", "n_people",
        F.col("_q")[0].cast("bigint").alias("q50"),
        F.col("_q")[1].cast("bigint").alias("q90"),
        F.col("_q")[2].cast("bigint").alias("q99"),
    )


def approx_top_reacted_comments(reactions: DataFrame, top: int = 100, tracked: int = TRACKED) -> DataFrame:
    """The ``top`` comments with the most distinct reactors, estimated with a frequency sketch.

    Repeated reactions of one person to one comment are removed first, after
    they are dealt out evenly, so that no task holds all reactions of a large
    file.  The sketch holds ``tracked`` comments whatever their total number.
    """
    keys = ["comment_id", *PERSON]
    once = reactions.where(F.col("comment_id").isNotNull()).select(*keys).repartition(*keys).distinct()
    best = once.agg(F.expr(f"approx_top_k(comment_id, {top}, {tracked})").alias("best")).select(F.inline("best"))
    return best.select(F.col("item").alias("comment_id"), F.col("count").cast("double").alias("est_reactors")).orderBy(
        F.col("est_reactors").desc(), F.col("comment_id").asc())


def run_approx_distinct_voters_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_voters_by_month(load_tables(spark, base_dir).votes)


def run_approx_votes_per_person_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return approx_votes_per_person_quantiles(t.roster, t.votes)


def run_approx_top_reacted_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_top_reacted_comments(load_tables(spark, base_dir).reactions)


# ---------------------------------------------------------------------------
# Exact DuckDB statements the estimates are checked against.

EXACT_DISTINCT_VOTERS_BY_MONTH_SQL = """
SELECT companyAlias AS company, CAST(date_trunc('month', voteDate) AS DATE) AS month,
       count(DISTINCT employee) AS voters
FROM votes WHERE companyAlias IS NOT NULL AND employee > 0 AND vote BETWEEN 1 AND 4 GROUP BY 1, 2
"""

EXACT_VOTES_PER_PERSON_SQL = """
WITH p AS (
  SELECT companyAlias, employee,
         CASE WHEN bool_or(stillExists = 'false') THEN false WHEN bool_or(stillExists = 'true') THEN true END AS stayed
  FROM churn WHERE employee > 0 GROUP BY 1, 2 HAVING bool_or(stillExists = 'false') OR bool_or(stillExists = 'true')
), c AS (SELECT companyAlias, employee, count(*) AS n FROM votes WHERE vote BETWEEN 1 AND 4 GROUP BY 1, 2)
SELECT p.stayed, coalesce(c.n, 0) AS n FROM p LEFT JOIN c USING (companyAlias, employee)
"""

EXACT_REACTORS_PER_COMMENT_SQL = """
SELECT commentId AS comment_id, count(DISTINCT (companyAlias, employee)) AS n
FROM comment_interactions WHERE commentId IS NOT NULL GROUP BY 1
"""
