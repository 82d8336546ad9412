"""What was known about each person at the start of each month, and models of who leaves in it.

Every vote, comment and reaction is assigned to the month starts that see it
and counted per person and month.  The counts and the calendar are then put
below each other and grouped, all dealt out by person at once, not joined.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.functions.columns import clean_vote, ratio, utc_day
from pulsekit.operators.cohorts import PERSON, resolve_status, valid_rows
from pulsekit.operators.storage import write_table
from pulsekit.operators.timeline import MICROS_PER_DAY
from pulsekit.plans.text import held_out_company
from pulsekit.session import checkpoint_root, scratch_folder
from pulsekit.sources.raw import Tables, load_reaction_log, load_tables

#: How many days before a month's start count as recent.
RECENT_DAYS = 30
#: The measures that ``turnover_drivers`` weighs together.
DRIVERS = ("tenure_days", "days_since_vote", "mean_vote", "recent_votes", "recent_comments", "recent_reactions")

PERSON_MONTH = (*PERSON, "month")


def _next_month(day: Column, months: int = 1) -> Column:
    return F.add_months(F.trunc(day, "month"), months)


def _is_recent(day: Column, month: Column) -> Column:
    return day >= F.date_sub(month, RECENT_DAYS)


def _recent_comment_ids(rows: DataFrame, day: Column) -> DataFrame:
    """Per person and month start, the distinct comment ids of the rows dated in the 30 days before it."""
    ids = valid_rows(rows).where("comment_id IS NOT NULL").select(*PERSON, "comment_id", day.alias("day")).repartition(*PERSON)
    # the last days of January are recent on 1 February and on 1 March
    day = F.col("day")
    seen = F.filter(F.array(_next_month(day), _next_month(day, 2)), lambda m: _is_recent(day, m))
    return ids.select(*PERSON, "comment_id", F.explode(seen).alias("month")).distinct().groupBy(*PERSON_MONTH).agg(
        F.count(F.lit(1)).alias("n"))


def person_month_features(roster: DataFrame, votes: DataFrame, comments: DataFrame, reaction_log: DataFrame) -> DataFrame:
    """One row per person and month start (UTC) with what was known then and whether they left in that month.

    People are roster persons with a status and a vote.  Their months begin
    after their first vote and end with the latest vote of anyone or, for
    leavers, with their last participation; leavers without one are left out.
    Tenure and silence are whole days since the first and the latest vote.
    The recent measures cover the 30 days before the month's start.
    """
    checkpoint_root(roster.sparkSession)
    day = utc_day("vote_date")
    soon, later = _is_recent(day, _next_month(day)), _is_recent(day, _next_month(day, 2))
    counted = votes.where(clean_vote()).groupBy(*PERSON, _next_month(day).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("vote").alias("s"),
        F.min(F.unix_micros("vote_date")).alias("first"), F.max(F.unix_micros("vote_date")).alias("last"),
        F.count_if(soon).alias("soon_n"), F.sum(F.when(soon, F.col("vote"))).alias("soon_s"),
        F.count_if(later).alias("later_n"), F.sum(F.when(later, F.col("vote"))).alias("later_s"),
    ).checkpoint()
    latest = F.lit(counted.agg(F.max("last")).first()[0]).cast("long")

    people = resolve_status(valid_rows(roster).where("company IS NOT NULL"), extra=[
        F.max(utc_day("last_participation_date")).alias("end")]).where("stayed OR (NOT stayed AND end IS NOT NULL)")
    starts = counted.groupBy(*PERSON).agg(F.min("month").alias("start"))
    until = F.least(utc_day(F.timestamp_micros(latest)), F.when(~F.col("stayed"), F.col("end")))
    months = people.join(starts, list(PERSON)).withColumn("until", until).where("start <= until").select(
        *PERSON, F.explode(F.expr("sequence(start, until, interval 1 month)")).alias("month"),
        (~F.col("stayed") & (F.trunc("end", "month") == F.col("month"))).alias("left_in_month"))

    so_far = Window.partitionBy(*PERSON).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    in_order = Window.partitionBy(*PERSON).orderBy("month")
    month_micros = F.unix_date("month").cast("long") * MICROS_PER_DAY

    def days_since(moment: Column) -> Column:
        return F.floor((month_micros - moment) / MICROS_PER_DAY).cast("bigint")

    def recent(name: str) -> Column:
        return F.coalesce(f"soon_{name}", F.lit(0)) + F.coalesce(F.lag(f"later_{name}").over(in_order), F.lit(0))

    written = _recent_comment_ids(comments, utc_day("comment_date")).withColumnRenamed("n", "written")
    reacted = _recent_comment_ids(reaction_log, utc_day(F.timestamp_seconds("reacted_at"))).withColumnRenamed("n", "reacted")
    known = months
    for counts in (counted, written, reacted):
        known = known.unionByName(counts, allowMissingColumns=True)
    # one row of each table at most, so the largest value is the only one
    known = known.repartition(*PERSON).groupBy(*PERSON_MONTH).agg(
        *(F.max(c).alias(c) for c in known.columns if c not in PERSON_MONTH))
    # counts of other people and of later months have no row of the calendar
    return known.select(
        *PERSON_MONTH, "left_in_month", "written", "reacted",
        days_since(F.min("first").over(so_far)).alias("tenure_days"),
        days_since(F.max("last").over(so_far)).alias("days_since_vote"),
        ratio(F.sum("s").over(so_far), F.sum("n").over(so_far)).alias("mean_vote"),
        recent("n").alias("recent_votes"), recent("s").alias("recent_sum")).where("left_in_month IS NOT NULL").select(
        *PERSON_MONTH, "left_in_month", "tenure_days", "days_since_vote", "mean_vote", "recent_votes",
        ratio("recent_sum", "recent_votes").alias("recent_mean_vote"),
        F.coalesce("written", F.lit(0)).cast("bigint").alias("recent_comments"),
        F.coalesce("reacted", F.lit(0)).cast("bigint").alias("recent_reactions"))


def _risk_inputs(features: DataFrame) -> tuple[DataFrame, list[str]]:
    """Damped measures, so that a month more of silence weighs less after a year than after a week."""
    never_recent = (F.col("recent_votes") == 0).cast("double")
    inputs = {
        "log_tenure": F.log1p("tenure_days"), "log_silence": F.log1p("days_since_vote"),
        "log_silence_squared": F.pow(F.log1p("days_since_vote"), F.lit(2.0)), "mood": F.col("mean_vote"),
        "mood_change": F.coalesce(F.col("recent_mean_vote") - F.col("mean_vote"), F.lit(0.0)), "silent": never_recent,
        "log_votes": F.log1p("recent_votes"), "log_comments": F.log1p("recent_comments"),
        "log_reactions": F.log1p("recent_reactions")}
    return features.withColumns(inputs), list(inputs)


def churn_risk_by_month(features: DataFrame, out_dir: str) -> DataFrame:
    """Per company and month: headcount, how many left, and the mean predicted risk of leaving in that month.

    ``features`` comes from ``person_month_features``.  About a fifth of the
    companies is held out by a hash of the company id, as in the model of
    overall churn; none of their rows is used for fitting.  The model is saved
    to ``<out_dir>/monthly_risk_model`` and its held-out ROC area, mean risk
    and share that left to ``<out_dir>/evaluation``.
    """
    data, inputs = _risk_inputs(features)
    data = data.withColumn("held_out", held_out_company()).withColumn("label", F.col("left_in_month").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-5)])
    path = os.path.join(out_dir, "monthly_risk_model")
    pipeline.fit(data.where("NOT held_out")).write().save(path)
    scored = PipelineModel.load(path).transform(data).withColumn("risk", vector_to_array("probability")[1])
    test = scored.where("held_out")
    n, n_left, mean_risk = test.agg(F.count(F.lit(1)), F.count_if("left_in_month"), F.avg("risk")).first()
    area = BinaryClassificationEvaluator(labelCol="label").evaluate(test) if 0 < n_left < n else None
    write_table(features.sparkSession.createDataFrame(
        [(n, area, mean_risk, n_left / n if n else None)],
        "n_rows long, held_out_roc_auc double, mean_risk double, share_left double"), os.path.join(out_dir, "evaluation"))
    return scored.groupBy("company", "month").agg(
        F.first("held_out").alias("held_out"), F.count(F.lit(1)).alias("headcount"),
        F.count_if("left_in_month").alias("n_left"), F.avg("risk").alias("mean_risk"))


def turnover_drivers(features: DataFrame) -> DataFrame:
    """Odds ratio and standard error of each measure in one logistic regression of leaving in a month.

    Measures are standardised, so an odds ratio belongs to a step of one
    standard deviation.  A measure with a single value has NULLs.  So have all
    of them if nobody or everybody left, or if measures depend on each other.
    """
    spark = features.sparkSession
    stats = features.agg(
        F.count_if("left_in_month").alias("left"), F.count_if(~F.col("left_in_month")).alias("kept"),
        *(F.avg(c).alias(f"mean_{c}") for c in DRIVERS), *(F.stddev_pop(c).alias(f"sd_{c}") for c in DRIVERS),
        *((F.min(c) < F.max(c)).alias(f"varies_{c}") for c in DRIVERS)).first()
    used = [c for c in DRIVERS if stats[f"varies_{c}"]]
    found = {}
    if used and stats["left"] and stats["kept"]:
        scaled = features.select(F.col("left_in_month").cast("double").alias("label"), *(
            ((F.col(c) - stats[f"mean_{c}"]) / stats[f"sd_{c}"]).alias(c) for c in used))
        rows = VectorAssembler(inputCols=used, outputCol="features").transform(scaled).select("label", "features")
        if np.linalg.matrix_rank(Correlation.corr(rows, "features").first()[0].toArray(), tol=1e-9) == len(used):
            model = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=100, tol=1e-12).fit(rows)
            errors = model.summary.coefficientStandardErrors
            found = {c: (float(np.exp(b)), float(e)) for c, b, e in zip(used, model.coefficients, errors)}
    return spark.createDataFrame([(c, *found.get(c, (None, None))) for c in DRIVERS],
                                 "measure string, odds_ratio double, std_error double")


def stored_features(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the features once, for all that reads them later."""
    t: Tables = load_tables(spark, base_dir)
    path = os.path.join(out_dir, "person_months")
    write_table(person_month_features(t.roster, t.votes, t.comments, load_reaction_log(spark, base_dir)), path)
    return spark.read.parquet(path)


def run_person_month_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_features(spark, base_dir, scratch_folder(spark, "person-months"))


def run_churn_risk_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    out_dir = scratch_folder(spark, "monthly-risk")
    return churn_risk_by_month(stored_features(spark, base_dir, out_dir), out_dir)


def run_turnover_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return turnover_drivers(stored_features(spark, base_dir, scratch_folder(spark, "turnover-drivers")))


# ---------------------------------------------------------------------------
# DuckDB statement of the features: every vote, comment and reaction is looked at for every month.

PERSON_MONTH_FEATURES_SQL = """
WITH v AS (SELECT companyAlias AS company, employee, vote, voteDate AS t FROM votes
           WHERE employee > 0 AND vote BETWEEN 1 AND 4),
p AS (SELECT companyAlias AS company, employee, coalesce(bool_or(stillExists = 'false'), false) AS quit,
             max(lastParticipationDate) AS ended
      FROM churn WHERE employee > 0 AND companyAlias IS NOT NULL GROUP BY 1, 2
      HAVING bool_or(stillExists = 'false') OR bool_or(stillExists = 'true')),
m AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2014-01-01', TIMESTAMP '2018-01-01', INTERVAL 1 MONTH)) AS TIMESTAMP) AS m),
g AS (SELECT p.*, m FROM p JOIN (SELECT company, employee, min(t) AS first FROM v GROUP BY 1, 2) f USING (company, employee)
      JOIN m ON m > first AND m <= (SELECT max(t) FROM v) AND (NOT quit OR m <= ended)),
a AS (SELECT g.company, g.employee, g.m, min(t) AS first, max(t) AS last, avg(vote) AS mean_vote,
             count(*) FILTER (WHERE t >= m - INTERVAL 30 DAY) AS n, avg(vote) FILTER (WHERE t >= m - INTERVAL 30 DAY) AS recent
      FROM g JOIN v ON v.company = g.company AND v.employee = g.employee AND t < m GROUP BY 1, 2, 3),
c AS (SELECT g.company, g.employee, g.m, count(DISTINCT commentId) AS n FROM g JOIN comments c
      ON c.companyAlias = g.company AND c.employee = g.employee AND commentDate < m AND commentDate >= m - INTERVAL 30 DAY
      GROUP BY 1, 2, 3),
r AS (SELECT g.company, g.employee, g.m, count(DISTINCT commentId) AS n FROM g JOIN reaction_log r
      ON r.companyAlias = g.company AND r.employee = g.employee AND reactedAt < epoch(m)
         AND reactedAt >= epoch(m - INTERVAL 30 DAY)
      GROUP BY 1, 2, 3)
SELECT g.company, g.employee, CAST(g.m AS DATE) AS month, quit AND ended < g.m + INTERVAL 1 MONTH AS left_in_month,
       CAST(floor((epoch_us(g.m) - epoch_us(first)) / 86400e6) AS BIGINT) AS tenure_days,
       CAST(floor((epoch_us(g.m) - epoch_us(last)) / 86400e6) AS BIGINT) AS days_since_vote,
       mean_vote, a.n AS recent_votes, recent AS recent_mean_vote,
       coalesce(c.n, 0) AS recent_comments, coalesce(r.n, 0) AS recent_reactions
FROM g JOIN a USING (company, employee, m) LEFT JOIN c USING (company, employee, m) LEFT JOIN r USING (company, employee, m)
"""
