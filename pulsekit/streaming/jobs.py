"""Streaming jobs: daily happiness aggregates, running reaction counts, happiness alerts.

Each job reads an export folder as a file stream, adds every micro-batch to
stored per-key aggregates, and works out anew the result partitions that it
touched (see :mod:`pulsekit.streaming.upsert`).  Late rows update the day they
belong to; nothing is dropped.  No streaming state is kept, so memory doesn't
grow with the history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.functions.columns import clean_vote, ratio, utc_day
from pulsekit.session import scratch_folder
from pulsekit.sources.raw import RAW_SCHEMAS, normalize_reactions, normalize_votes
from pulsekit.operators.storage import VersionedTable
from pulsekit.streaming.upsert import (
    KeyedTable,
    key_bucket,
    month_of,
    run_until_caught_up,
    stream_source,
)

PERSON_DAY = ["company", "day", "employee"]
COMPANY_DAY = ["company", "day"]


def _vote_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """Clean votes as rows that add up per person and day: company, day, employee, n, s."""
    reader = spark.readStream.schema(RAW_SCHEMAS["votes"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    votes = normalize_votes(reader.parquet(source)).where(clean_vote())
    return votes.select("company", utc_day("vote_date").alias("day"), "employee",
                        F.lit(1).cast("bigint").alias("n"), F.col("vote").cast("bigint").alias("s"))


def _day_tables(spark: SparkSession, work_dir: str) -> tuple[KeyedTable, KeyedTable]:
    """The stored tables of the votes per person and day, and per company and day."""
    return (KeyedTable(spark, os.path.join(work_dir, "person_day"), PERSON_DAY, "month", month_of("day")),
            KeyedTable(spark, os.path.join(work_dir, "daily"), COMPANY_DAY, "month", month_of("day")))


def _add_votes(details: KeyedTable, daily: KeyedTable, batch: DataFrame, batch_id: int) -> bool:
    """Add a micro-batch of votes to both tables; returns whether it had any."""
    months = details.add(batch, [F.sum("n").alias("n"), F.sum("s").alias("s")], batch_id)
    if months:
        daily.replace(summarize_company_days(details.read(months)), months)
    return bool(months)


def summarize_company_days(person_days: DataFrame) -> DataFrame:
    """Per (company, day): n_votes, n_voters, sum_vote, mean_vote from per-person-day rows."""
    return person_days.groupBy(*COMPANY_DAY).agg(
        F.sum("n").cast("bigint").alias("n_votes"),
        F.count(F.lit(1)).alias("n_voters"),
        F.sum("s").cast("bigint").alias("sum_vote"),
    ).withColumn("mean_vote", ratio("sum_vote", "n_votes"))


def votes_daily_stream(spark: SparkSession, source: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-company daily happiness aggregates up to date from a stream of vote files.

    Tables under ``work_dir``: ``person_day`` (the per-person detail the
    distinct voter counts need), ``daily`` (the result), ``_checkpoint``.
    Returns the current result table.
    """
    details, daily = _day_tables(spark, work_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        _add_votes(details, daily, batch, batch_id)

    writer = _vote_stream(spark, source, max_files_per_trigger).writeStream.option(
        "checkpointLocation", os.path.join(work_dir, "_checkpoint")
    ).foreachBatch(apply)
    run_until_caught_up(writer)
    return daily.read().select("company", "day", "n_votes", "n_voters", "sum_vote", "mean_vote")


def reaction_counts_stream(spark: SparkSession, source: str, work_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep running like and dislike counts per comment from a stream of reaction files.

    Repeated rows of one (company, employee, comment) count once: the kept
    reaction is liked true before false before NULL, then disliked likewise,
    stored as one packed rank per key.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["comment_interactions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    r = normalize_reactions(reader.parquet(source)).where(F.col("comment_id").isNotNull())

    def rank(c):
        return F.when(F.col(c), F.lit(2)).when(~F.col(c), F.lit(1)).otherwise(F.lit(0))

    keys = ["comment_id", "company", "employee"]
    ranks = r.select(*keys, (rank("liked") * 3 + rank("disliked")).alias("best"))
    details = KeyedTable(spark, os.path.join(work_dir, "reaction"), keys, "bucket", key_bucket("comment_id"))
    counts = KeyedTable(spark, os.path.join(work_dir, "per_comment"), ["comment_id"], "bucket",
                        key_bucket("comment_id"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        buckets = details.add(batch, [F.max("best").alias("best")], batch_id)
        if buckets:
            counts.replace(details.read(buckets).groupBy("comment_id").agg(
                F.count(F.lit(1)).alias("n_reactors"),
                F.count_if(F.floor(F.col("best") / 3) == 2).alias("n_likes"),
                F.count_if(F.col("best") % 3 == 2).alias("n_dislikes"),
            ), buckets)

    writer = ranks.writeStream.option(
        "checkpointLocation", os.path.join(work_dir, "_checkpoint")
    ).foreachBatch(apply)
    run_until_caught_up(writer)
    return counts.read().select("comment_id", "n_reactors", "n_likes", "n_dislikes")


def happiness_alerts(company_days: DataFrame, min_votes: int = 5, baseline_days: int = 28,
                     min_baseline_days: int = 7, n_sd: float = 2.0) -> DataFrame:
    """Company days whose mean vote falls more than ``n_sd`` deviations below the recent baseline.

    The baseline of day d is the company's days d-28 .. d-1 with at least one
    vote: the unweighted mean of their day means and its population standard
    deviation.  A range window per company over its days (a company has at
    most one row per day of the history).
    """
    d = company_days.select(
        "company", "day", "n_votes", ratio("sum_vote", "n_votes").alias("day_mean"),
        F.unix_date("day").alias("_dn"),
    )
    w = Window.partitionBy("company").orderBy("_dn").rangeBetween(-baseline_days, -1)
    b = d.select(
        "*",
        F.count(F.lit(1)).over(w).alias("_nb"),
        F.avg("day_mean").over(w).alias("baseline_mean"),
        F.stddev_pop("day_mean").over(w).alias("baseline_sd"),
    )
    return b.where(
        (F.col("n_votes") >= min_votes) & (F.col("_nb") >= min_baseline_days)
        & (F.col("day_mean") < F.col("baseline_mean") - F.lit(n_sd) * F.col("baseline_sd"))
    ).select("company", "day", "n_votes", "day_mean", "baseline_mean", "baseline_sd")


def daily_happiness_alerts_stream(spark: SparkSession, source: str, work_dir: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream votes, keep daily aggregates, and keep the alert table of every touched company current."""
    details, daily = _day_tables(spark, work_dir)
    # alerts are few, so their table is rewritten whole, as numbered committed versions
    alerts = VersionedTable(spark, os.path.join(work_dir, "alerts"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not _add_votes(details, daily, batch, batch_id):
            return
        companies = batch.select("company").distinct()
        fresh = happiness_alerts(daily.read().join(companies, "company", "left_semi"))
        prev = alerts.read(before=batch_id)
        kept = None if prev is None else prev.join(companies, "company", "left_anti")
        merged = fresh if kept is None else kept.unionByName(fresh)
        alerts.commit(merged, version=batch_id)

    writer = _vote_stream(spark, source, max_files_per_trigger).writeStream.option(
        "checkpointLocation", os.path.join(work_dir, "_checkpoint")
    ).foreachBatch(apply)
    run_until_caught_up(writer)
    return alerts.read()


def daily_happiness_alerts(votes: DataFrame) -> DataFrame:
    """The alerts over a whole (batch) votes table, equal to the streamed result."""
    pd = votes.where(clean_vote()).groupBy("company", utc_day("vote_date").alias("day"), "employee").agg(
        F.count(F.lit(1)).alias("n"), F.sum("vote").alias("s")
    )
    return happiness_alerts(summarize_company_days(pd))


def run_votes_daily_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return votes_daily_stream(spark, stream_source(base_dir, "votes"), scratch_folder(spark, "votes-daily"))


def run_reaction_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return reaction_counts_stream(spark, stream_source(base_dir, "comment_interactions"),
                                  scratch_folder(spark, "reaction-counts"))


def run_daily_happiness_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_happiness_alerts_stream(spark, stream_source(base_dir, "votes"),
                                         scratch_folder(spark, "happiness-alerts"))


# ---------------------------------------------------------------------------
# DuckDB statements of the final results.

VOTES_DAILY_SQL = """
SELECT companyAlias AS company, CAST(voteDate AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_votes,
       CAST(count(DISTINCT employee) AS BIGINT) AS n_voters, CAST(sum(vote) AS BIGINT) AS sum_vote,
       sum(vote)::DOUBLE / count(*) AS mean_vote
FROM votes WHERE companyAlias IS NOT NULL AND employee > 0 AND vote BETWEEN 1 AND 4 GROUP BY 1, 2
"""

REACTION_COUNTS_SQL = """
WITH r AS (
  SELECT commentId, companyAlias, employee,
         max((CASE WHEN liked = 'true' THEN 2 WHEN liked = 'false' THEN 1 ELSE 0 END) * 3
             + CASE WHEN disliked = 'true' THEN 2 WHEN disliked = 'false' THEN 1 ELSE 0 END) AS best
  FROM comment_interactions WHERE commentId IS NOT NULL GROUP BY 1, 2, 3
)
SELECT commentId AS comment_id, CAST(count(*) AS BIGINT) AS n_reactors,
       CAST(count(*) FILTER (WHERE best // 3 = 2) AS BIGINT) AS n_likes,
       CAST(count(*) FILTER (WHERE best % 3 = 2) AS BIGINT) AS n_dislikes
FROM r GROUP BY 1
"""

DAILY_HAPPINESS_ALERTS_SQL = f"""
WITH d AS (
  SELECT company, day, n_votes, sum_vote::DOUBLE / n_votes AS day_mean, date_diff('day', DATE '1970-01-01', day) AS dn
  FROM ({VOTES_DAILY_SQL})
), b AS (
  SELECT *, count(*) OVER w AS nb, avg(day_mean) OVER w AS baseline_mean, stddev_pop(day_mean) OVER w AS baseline_sd
  FROM d WINDOW w AS (PARTITION BY company ORDER BY dn RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT company, day, n_votes, day_mean, baseline_mean, baseline_sd FROM b
WHERE n_votes >= 5 AND nb >= 7 AND day_mean < baseline_mean - 2 * baseline_sd
"""
