"""Happiness and participation over time, tenure and churn timing.

Clean votes have a known company, a valid voter and a value on the 1..4
scale; identical rows are separate votes.  Every analysis first reduces the
votes to one row per person and period (partial aggregation on the person
key), then joins the roster and aggregates again, so neither a large company
nor a prolific voter is processed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.functions.columns import (
    clean_vote,
    month_start,
    pct,
    quarter_start,
    ratio,
    utc_day,
    week_start,
    weekday_number,
)
from pulsekit.operators.cohorts import PERSON, persons, resolve_status, valid_rows
from pulsekit.operators.timeline import MICROS_PER_DAY, day_runs, kaplan_meier, person_days, spells
from pulsekit.sources.raw import load_tables


def clean_votes(votes: DataFrame) -> DataFrame:
    return votes.where(clean_vote())


def _people_with_status(roster: DataFrame) -> DataFrame:
    return persons(roster).where(F.col("stayed").isNotNull())


def _per_person_period(votes: DataFrame, period) -> DataFrame:
    return clean_votes(votes).groupBy("company", "employee", period.alias("period")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("vote").alias("s")
    )


def weekly_happiness_by_status(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Votes, voters and mean vote per company, week (Monday start) and status."""
    pp = _per_person_period(votes, week_start("vote_date"))
    j = pp.join(_people_with_status(roster), list(PERSON), "inner")
    return j.groupBy("company", F.col("period").alias("week_start"), "stayed").agg(
        F.sum("n").alias("n_votes"), F.count(F.lit(1)).alias("n_voters"), ratio(F.sum("s"), F.sum("n")).alias("mean_vote")
    )


def vote_by_weekday(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Mean vote, vote count and share of the status's votes per UTC weekday (1 Monday .. 7 Sunday)."""
    pp = _per_person_period(votes, weekday_number("vote_date"))
    j = pp.join(_people_with_status(roster), list(PERSON), "inner")
    cells = j.groupBy("stayed", F.col("period").alias("weekday")).agg(
        F.sum("n").alias("n_votes"), F.sum("s").alias("_s")
    )
    return cells.select(
        "stayed",
        "weekday",
        "n_votes",
        ratio("_s", "n_votes").alias("mean_vote"),
        pct("n_votes", F.sum("n_votes").over(Window.partitionBy("stayed"))).alias("share_pct"),
    )


def active_headcount_by_month(votes: DataFrame) -> DataFrame:
    """Active voters, votes, votes per voter and mean vote per company and UTC month; no roster join."""
    pp = _per_person_period(votes, month_start("vote_date"))
    out = pp.groupBy("company", F.col("period").alias("month")).agg(
        F.count(F.lit(1)).alias("n_active"), F.sum("n").alias("n_votes"), F.sum("s").alias("_s")
    )
    return out.select(
        "company", "month", "n_active", "n_votes",
        ratio("n_votes", "n_active").alias("votes_per_active"), ratio("_s", "n_votes").alias("mean_vote"),
    )


def _first_clean_vote(votes: DataFrame) -> DataFrame:
    return clean_votes(votes).groupBy(*PERSON).agg(F.min("vote_date").alias("first_vote"))


def monthly_churn_cohorts(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Persons grouped by the UTC month of their first clean vote, with the share who quit."""
    j = _first_clean_vote(votes).join(_people_with_status(roster), list(PERSON), "inner")
    out = j.groupBy(month_start("first_vote").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("n_people"), F.count_if(F.col("stayed") == F.lit(False)).alias("n_quit")
    )
    return out.select("cohort_month", "n_people", "n_quit", pct("n_quit", "n_people").alias("pct_quit"))


def _people_with_last_participation(roster: DataFrame) -> DataFrame:
    return resolve_status(
        valid_rows(roster), extra=[F.max("last_participation_date").alias("last_participation")]
    )


def tenure_survival_curve(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Kaplan-Meier survival by days of app tenure; quitting is the event, staying is censored."""
    people = _people_with_last_participation(roster).where(
        F.col("stayed").isNotNull() & F.col("last_participation").isNotNull()
    )
    j = _first_clean_vote(votes).join(people, list(PERSON), "inner")
    days = F.floor(
        (F.unix_micros("last_participation") - F.unix_micros("first_vote")) / F.lit(MICROS_PER_DAY)
    ).cast("bigint")
    subjects = j.select(
        F.greatest(days, F.lit(0).cast("bigint")).alias("tenure_days"),
        (F.col("stayed") == F.lit(False)).alias("quit"),
    )
    return kaplan_meier(subjects, "tenure_days", "quit")


def pre_exit_vote_trend(roster: DataFrame, votes: DataFrame, window_days: int = 30) -> DataFrame:
    """Per company: quit persons' mean vote in their last ``window_days`` before leaving versus before that."""
    quitters = _people_with_last_participation(roster).where(
        (F.col("stayed") == F.lit(False)) & F.col("last_participation").isNotNull()
    )
    v = clean_votes(votes).select("company", "employee", "vote", F.unix_micros("vote_date").alias("t"))
    j = v.join(quitters.select("company", "employee", F.unix_micros("last_participation").alias("L")),
               list(PERSON), "inner")
    cut = F.col("L") - F.lit(window_days * MICROS_PER_DAY)
    final = (F.col("t") > cut) & (F.col("t") <= F.col("L"))
    earlier = F.col("t") <= cut
    per_person = j.groupBy("company", "employee").agg(
        F.count_if(final).alias("nf"), F.sum(F.when(final, F.col("vote"))).alias("sf"),
        F.count_if(earlier).alias("ne"), F.sum(F.when(earlier, F.col("vote"))).alias("se"),
    )
    out = per_person.groupBy("company").agg(
        F.count_if(F.col("nf") > 0).alias("n_people"),
        ratio(F.sum("sf"), F.sum("nf")).alias("mean_final"),
        ratio(F.sum("se"), F.sum("ne")).alias("mean_earlier"),
    ).where(F.col("n_people") > 0)
    return out.select("company", "n_people", "mean_final", "mean_earlier",
                      (F.col("mean_earlier") - F.col("mean_final")).alias("vote_drop"))


def vote_streaks(votes: DataFrame) -> DataFrame:
    """Per person: voting days, longest run of consecutive voting days, first and last voting day."""
    days = clean_votes(votes).select(*PERSON, utc_day("vote_date").alias("day")).distinct()
    runs = day_runs(days, PERSON)
    return runs.groupBy(*PERSON).agg(
        F.sum("run_days").alias("n_vote_days"),
        F.max("run_days").alias("longest_streak"),
        F.min("run_start").alias("first_vote_day"),
        F.max("run_end").alias("last_vote_day"),
    )


def vote_sessions(votes: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Per person: voting spells separated by more than ``max_gap_days`` days without a vote."""
    days = person_days(clean_votes(votes), PERSON, "vote_date")
    s = spells(days, PERSON, max_gap_days * MICROS_PER_DAY)
    return s.groupBy(*PERSON).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.max(F.floor((F.col("last_us") - F.col("first_us")) / F.lit(MICROS_PER_DAY))).cast("bigint")
        .alias("longest_session_days"),
        ratio(F.sum("n"), F.count(F.lit(1))).alias("mean_votes_per_session"),
    )


def quarterly_churn_by_company(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Leavers per calendar quarter against the headcount at the quarter's start.

    A person is counted from the first quarter starting after their first
    clean vote; a leaver stops counting from the first quarter starting after
    their last participation.  Those entries and exits are summed per
    (company, quarter) and turned into headcounts by a running sum per
    company; a company has only as many rows as quarters in the history.
    """
    people = _people_with_last_participation(roster).where(F.col("stayed").isNotNull())
    j = _first_clean_vote(votes).join(people, list(PERSON), "inner")
    quit = F.col("stayed") == F.lit(False)
    j = j.where(~quit | F.col("last_participation").isNotNull())
    qa = F.add_months(quarter_start("first_vote"), 3)
    qb = F.add_months(quarter_start("last_participation"), 3)
    counted = ~quit | (qb > qa)
    events = j.select(
        "company",
        F.explode(
            F.array(
                F.struct(qa.alias("q"), F.when(counted, 1).otherwise(0).alias("delta"), F.lit(0).alias("left")),
                F.struct(F.when(quit, qb).alias("q"), F.when(quit & counted, -1).otherwise(0).alias("delta"),
                         F.lit(0).alias("left")),
                F.struct(F.when(quit, quarter_start("last_participation")).alias("q"), F.lit(0).alias("delta"),
                         F.when(quit, 1).otherwise(0).alias("left")),
            )
        ).alias("e"),
    ).select("company", "e.*").where(F.col("q").isNotNull())
    per_q = events.groupBy("company", "q").agg(F.sum("delta").alias("delta"), F.sum("left").alias("n_left"))
    w = Window.partitionBy("company").orderBy("q").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hc = per_q.withColumn("headcount", F.sum("delta").over(w))
    return hc.where(F.col("n_left") > 0).select(
        "company",
        F.col("q").alias("quarter_start"),
        F.col("n_left").cast("bigint").alias("n_left"),
        F.col("headcount").cast("bigint").alias("headcount"),
        pct("n_left", "headcount").alias("churn_pct"),
    )


def run_weekly_happiness_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return weekly_happiness_by_status(t.roster, t.votes)


def run_vote_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return vote_by_weekday(t.roster, t.votes)


def run_active_headcount_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_headcount_by_month(load_tables(spark, base_dir).votes)


def run_monthly_churn_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return monthly_churn_cohorts(t.roster, t.votes)


def run_tenure_survival_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return tenure_survival_curve(t.roster, t.votes)


def run_pre_exit_vote_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return pre_exit_vote_trend(t.roster, t.votes)


def run_vote_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return vote_streaks(load_tables(spark, base_dir).votes)


def run_vote_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return vote_sessions(load_tables(spark, base_dir).votes)


def run_quarterly_churn_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return quarterly_churn_by_company(t.roster, t.votes)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_CLEAN_VOTES = """(SELECT companyAlias, employee, vote, voteDate FROM votes
  WHERE companyAlias IS NOT NULL AND employee > 0 AND vote BETWEEN 1 AND 4)"""

# Valid persons with a status (quit wins) and their latest participation.
_STATUS = """(SELECT companyAlias, employee,
       CASE WHEN bool_or(stillExists = 'false') THEN false WHEN bool_or(stillExists = 'true') THEN true END AS stayed,
       max(lastParticipationDate) AS L
  FROM churn WHERE employee > 0 GROUP BY companyAlias, employee
  HAVING bool_or(stillExists = 'false') OR bool_or(stillExists = 'true'))"""

WEEKLY_HAPPINESS_BY_STATUS_SQL = f"""
SELECT v.companyAlias AS company, CAST(date_trunc('week', v.voteDate) AS DATE) AS week_start, p.stayed,
       CAST(count(*) AS BIGINT) AS n_votes, CAST(count(DISTINCT v.employee) AS BIGINT) AS n_voters,
       avg(v.vote) AS mean_vote
FROM {_CLEAN_VOTES} v JOIN {_STATUS} p USING (companyAlias, employee)
GROUP BY 1, 2, 3
"""

VOTE_BY_WEEKDAY_SQL = f"""
SELECT p.stayed, CAST(isodow(v.voteDate) AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS n_votes,
       avg(v.vote) AS mean_vote,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY p.stayed) AS share_pct
FROM {_CLEAN_VOTES} v JOIN {_STATUS} p USING (companyAlias, employee)
GROUP BY 1, 2
"""

ACTIVE_HEADCOUNT_BY_MONTH_SQL = f"""
SELECT companyAlias AS company, CAST(date_trunc('month', voteDate) AS DATE) AS month,
       CAST(count(DISTINCT employee) AS BIGINT) AS n_active, CAST(count(*) AS BIGINT) AS n_votes,
       count(*)::DOUBLE / count(DISTINCT employee) AS votes_per_active, avg(vote) AS mean_vote
FROM {_CLEAN_VOTES} GROUP BY 1, 2
"""

MONTHLY_CHURN_COHORTS_SQL = f"""
WITH f AS (SELECT companyAlias, employee, min(voteDate) AS first_vote FROM {_CLEAN_VOTES} GROUP BY 1, 2)
SELECT CAST(date_trunc('month', first_vote) AS DATE) AS cohort_month, CAST(count(*) AS BIGINT) AS n_people,
       CAST(count(*) FILTER (WHERE NOT stayed) AS BIGINT) AS n_quit,
       100.0::DOUBLE * count(*) FILTER (WHERE NOT stayed) / count(*) AS pct_quit
FROM f JOIN {_STATUS} p USING (companyAlias, employee) GROUP BY 1
"""

TENURE_SURVIVAL_CURVE_SQL = f"""
WITH f AS (SELECT companyAlias, employee, min(voteDate) AS first_vote FROM {_CLEAN_VOTES} GROUP BY 1, 2),
s AS (
  SELECT greatest(CAST(floor((epoch_us(L) - epoch_us(first_vote)) / 86400000000.0) AS BIGINT), 0) AS t,
         NOT stayed AS quit
  FROM f JOIN {_STATUS} p USING (companyAlias, employee) WHERE L IS NOT NULL
),
d AS (SELECT t, count(*) FILTER (WHERE quit) AS n_events FROM s GROUP BY t HAVING count(*) FILTER (WHERE quit) > 0),
r AS (SELECT d.t, d.n_events, (SELECT count(*) FROM s WHERE s.t >= d.t) AS n_at_risk FROM d)
SELECT t AS tenure_days, CAST(n_at_risk AS BIGINT) AS n_at_risk, CAST(n_events AS BIGINT) AS n_events,
       product(1.0::DOUBLE - n_events / n_at_risk) OVER (ORDER BY t) AS survival
FROM r
"""

PRE_EXIT_VOTE_TREND_SQL = f"""
WITH q AS (SELECT * FROM {_STATUS} WHERE NOT stayed AND L IS NOT NULL),
j AS (
  SELECT q.companyAlias, q.employee, v.vote,
         epoch_us(v.voteDate) > epoch_us(q.L) - 30 * 86400000000 AND v.voteDate <= q.L AS final,
         epoch_us(v.voteDate) <= epoch_us(q.L) - 30 * 86400000000 AS earlier
  FROM q JOIN {_CLEAN_VOTES} v USING (companyAlias, employee)
)
SELECT companyAlias AS company, CAST(count(DISTINCT employee) FILTER (WHERE final) AS BIGINT) AS n_people,
       avg(vote) FILTER (WHERE final) AS mean_final, avg(vote) FILTER (WHERE earlier) AS mean_earlier,
       avg(vote) FILTER (WHERE earlier) - avg(vote) FILTER (WHERE final) AS vote_drop
FROM j GROUP BY 1 HAVING count(*) FILTER (WHERE final) > 0
"""

VOTE_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT companyAlias, employee, CAST(voteDate AS DATE) AS day FROM {_CLEAN_VOTES}),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY companyAlias, employee ORDER BY day) AS INTEGER) AS grp
      FROM d),
r AS (SELECT companyAlias, employee, count(*) AS len FROM g GROUP BY companyAlias, employee, grp)
SELECT d.companyAlias AS company, d.employee, CAST(count(*) AS BIGINT) AS n_vote_days,
       CAST((SELECT max(len) FROM r WHERE r.companyAlias = d.companyAlias AND r.employee = d.employee) AS BIGINT)
         AS longest_streak,
       min(day) AS first_vote_day, max(day) AS last_vote_day
FROM d GROUP BY d.companyAlias, d.employee
"""

VOTE_SESSIONS_SQL = f"""
WITH v AS (SELECT companyAlias, employee, epoch_us(voteDate) AS t FROM {_CLEAN_VOTES}),
s AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 604800000000 THEN 1 ELSE 0 END AS start
      FROM v WINDOW w AS (PARTITION BY companyAlias, employee ORDER BY t)),
n AS (SELECT *, sum(start) OVER (PARTITION BY companyAlias, employee ORDER BY t, start DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s),
x AS (SELECT companyAlias, employee, sid, min(t) AS a, max(t) AS b, count(*) AS n FROM n GROUP BY ALL)
SELECT companyAlias AS company, employee, CAST(count(*) AS BIGINT) AS n_sessions,
       CAST(max(floor((b - a) / 86400000000.0)) AS BIGINT) AS longest_session_days,
       sum(n)::DOUBLE / count(*) AS mean_votes_per_session
FROM x GROUP BY 1, 2
"""

QUARTERLY_CHURN_BY_COMPANY_SQL = f"""
WITH f AS (SELECT companyAlias, employee, min(voteDate) AS start FROM {_CLEAN_VOTES} GROUP BY 1, 2),
p AS (SELECT f.companyAlias, f.employee, f.start, s.stayed, CASE WHEN NOT s.stayed THEN s.L END AS e
      FROM f JOIN {_STATUS} s USING (companyAlias, employee) WHERE s.stayed OR s.L IS NOT NULL),
qs AS (SELECT DISTINCT companyAlias, CAST(date_trunc('quarter', e) AS DATE) AS q FROM p WHERE e IS NOT NULL)
SELECT qs.companyAlias AS company, qs.q AS quarter_start,
       CAST(count(*) FILTER (WHERE p.e IS NOT NULL AND CAST(date_trunc('quarter', p.e) AS DATE) = qs.q) AS BIGINT)
         AS n_left,
       CAST(count(*) FILTER (WHERE p.start < CAST(qs.q AS TIMESTAMP) AND (p.stayed OR p.e >= CAST(qs.q AS TIMESTAMP)))
            AS BIGINT) AS headcount,
       100.0::DOUBLE * count(*) FILTER (WHERE p.e IS NOT NULL AND CAST(date_trunc('quarter', p.e) AS DATE) = qs.q)
         / nullif(count(*) FILTER (WHERE p.start < CAST(qs.q AS TIMESTAMP)
                                   AND (p.stayed OR p.e >= CAST(qs.q AS TIMESTAMP))), 0) AS churn_pct
FROM qs JOIN p ON p.companyAlias = qs.companyAlias
GROUP BY 1, 2
"""
