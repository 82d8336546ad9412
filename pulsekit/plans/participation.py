"""Did leavers stop taking part?  Voting participation by status and before exit.

The report notes that many companies have no votes from people who quit
and asks whether leavers avoided voting.  These analyses answer that
directly from the roster and the votes, follow each company's active share
of its roster month by month, and measure how soon after voting people
comment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.functions.columns import clean_vote, month_start, pct, ratio, utc_day
from pulsekit.operators.cohorts import PERSON, keep_comment_copy, persons, resolve_status, valid_rows
from pulsekit.operators.timeline import MICROS_PER_DAY, exact_median
from pulsekit.sources.raw import load_reaction_log, load_tables


def voting_participation_by_status(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Per company: quit and staying persons, how many of them cast any clean vote, and the shares.

    Persons are valid roster persons with a status (quit wins).  Votes are
    reduced to one row per voter before the join.
    """
    voters = votes.where(clean_vote()).select(*PERSON).distinct().withColumn("_voted", F.lit(True))
    j = persons(roster).where(F.col("stayed").isNotNull()).join(voters, list(PERSON), "left")
    voted = F.coalesce("_voted", F.lit(False))
    quit = F.col("stayed") == F.lit(False)
    stay = F.col("stayed") == F.lit(True)
    out = j.groupBy("company").agg(
        F.count_if(quit).alias("n_quit"), F.count_if(quit & voted).alias("n_quit_voting"),
        F.count_if(stay).alias("n_stay"), F.count_if(stay & voted).alias("n_stay_voting"),
    )
    return out.select(
        "company", "n_quit", "n_quit_voting", pct("n_quit_voting", "n_quit").alias("pct_quit_voting"),
        "n_stay", "n_stay_voting", pct("n_stay_voting", "n_stay").alias("pct_stay_voting"),
    )


def pre_exit_participation_trend(roster: DataFrame, votes: DataFrame, window_days: int = 30) -> DataFrame:
    """Per company: leavers' votes per week in their last ``window_days`` days versus before.

    Leavers are valid persons who quit (quit wins) with a latest
    participation date L and at least one clean vote.  Final votes fall in
    (L - window, L]; earlier votes fall between the first clean vote and
    L - window.  Rates are pooled: votes over person-weeks of each span
    (earlier spans shorter than zero count as zero weeks).
    Output: company, n_people, final_votes_per_week, earlier_votes_per_week, rate_change
    (earlier minus final).
    """
    leavers = resolve_status(valid_rows(roster), extra=[F.max("last_participation_date").alias("L")]).where(
        (F.col("stayed") == F.lit(False)) & F.col("L").isNotNull()
    ).select(*PERSON, F.unix_micros("L").alias("L"))
    v = votes.where(clean_vote()).select(*PERSON, F.unix_micros("vote_date").alias("t"))
    j = v.join(leavers, list(PERSON), "inner")
    cut = F.col("L") - F.lit(window_days * MICROS_PER_DAY)
    per_person = j.groupBy(*PERSON).agg(
        F.min("t").alias("first"), F.max("L").alias("L"),
        F.count_if((F.col("t") > cut) & (F.col("t") <= F.col("L"))).alias("nf"),
        F.count_if(F.col("t") <= cut).alias("ne"),
    )
    week = F.lit(7 * MICROS_PER_DAY)
    earlier_weeks = F.greatest(F.col("L") - F.lit(window_days * MICROS_PER_DAY) - F.col("first"), F.lit(0)) / week
    out = per_person.groupBy("company").agg(
        F.count(F.lit(1)).alias("n_people"),
        F.sum("nf").alias("_nf"), F.sum("ne").alias("_ne"),
        F.sum(earlier_weeks).alias("_we"),
    )
    final_rate = ratio("_nf", F.col("n_people") * F.lit(window_days / 7.0))
    earlier_rate = F.try_divide(F.col("_ne").cast("double"), F.col("_we"))
    return out.select(
        "company", "n_people", final_rate.alias("final_votes_per_week"),
        earlier_rate.alias("earlier_votes_per_week"), (earlier_rate - final_rate).alias("rate_change"),
    )


def company_engagement_trend(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Per company and UTC month: roster headcount at the month's start and how many of them voted.

    A valid person with a status (quit wins) joins the headcount in the first
    month starting after their first clean vote.  A leaver leaves it from the
    first month starting after their last participation; leavers without a
    last participation date are left out.  Active persons are headcount
    members with a clean vote in the month.  Months run from a company's first
    entry to its last month with a clean vote; months with no headcount are
    not listed.

    Votes are first reduced to one row per person and month.  Headcounts come
    from +1/-1 events per (company, month) turned into a running sum over a
    per-company month calendar, so no task ever holds a company's persons.
    Output: company, month, headcount, n_active, active_pct.
    """
    pm = votes.where(clean_vote()).select(*PERSON, month_start("vote_date").alias("month")).distinct()
    first = pm.groupBy(*PERSON).agg(F.min("month").alias("_first"))
    people = resolve_status(valid_rows(roster), extra=[F.max("last_participation_date").alias("_last")]).where(
        F.col("stayed").isNotNull()
    )
    quit = F.col("stayed") == F.lit(False)
    spans = first.join(people, list(PERSON), "inner").where(~quit | F.col("_last").isNotNull()).select(
        *PERSON,
        F.add_months("_first", 1).alias("entry"),
        F.when(quit, F.add_months(month_start("_last"), 1)).alias("exit"),
    ).where(F.col("exit").isNull() | (F.col("exit") > F.col("entry")))
    events = spans.select(
        "company",
        F.explode(F.array(
            F.struct(F.col("entry").alias("month"), F.lit(1).alias("delta")),
            F.struct(F.col("exit").alias("month"), F.lit(-1).alias("delta")),
        )).alias("e"),
    ).select("company", "e.*").where(F.col("month").isNotNull())
    deltas = events.groupBy("company", "month").agg(F.sum("delta").alias("delta"))
    last_month = pm.groupBy("company").agg(F.max("month").alias("_end"))
    bounds = deltas.groupBy("company").agg(F.min("month").alias("_start")).join(last_month, "company")
    calendar = bounds.where(F.col("_start") <= F.col("_end")).select(
        "company", F.explode(F.sequence("_start", "_end", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    w = Window.partitionBy("company").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    headcount = calendar.join(deltas, ["company", "month"], "left").select(
        "company", "month", F.sum(F.coalesce("delta", F.lit(0))).over(w).alias("headcount")
    )
    active = pm.join(spans, list(PERSON), "inner").where(
        (F.col("month") >= F.col("entry")) & (F.col("exit").isNull() | (F.col("month") < F.col("exit")))
    ).groupBy("company", "month").agg(F.count(F.lit(1)).alias("n_active"))
    out = headcount.where(F.col("headcount") > 0).join(active, ["company", "month"], "left")
    n_active = F.coalesce("n_active", F.lit(0)).cast("bigint")
    return out.select(
        "company", "month", F.col("headcount").cast("bigint").alias("headcount"), n_active.alias("n_active"),
        pct(n_active, "headcount").alias("active_pct"),
    )


def vote_comment_latency(roster: DataFrame, votes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per status: how soon after their vote people comment on the same UTC day.

    Person-days count where a valid person with a status (quit wins) cast a
    clean vote and wrote a comment (each comment id once, credited to the
    author of its kept copy).  The latency is the hours from the day's first
    clean vote to the day's first comment; it is negative when the comment
    came first.  Both sides are reduced to one row per person and day before
    they are joined.
    Output: stayed, n_person_days, mean_latency_hours, mean_abs_latency_hours,
    pct_comment_after_vote.
    """
    day_votes = votes.where(clean_vote()).groupBy(*PERSON, utc_day("vote_date").alias("day")).agg(
        F.min("vote_date").alias("_vote")
    )
    kept = keep_comment_copy(
        comments.select("company", "employee", "comment_id", "likes", "dislikes", "comment_date")
    ).where(F.col("comment_date").isNotNull())
    day_comments = valid_rows(kept).groupBy(*PERSON, utc_day("comment_date").alias("day")).agg(
        F.min("comment_date").alias("_comment")
    )
    hours = (F.unix_micros("_comment") - F.unix_micros("_vote")) / F.lit(3_600_000_000.0)
    days = day_votes.join(day_comments, [*PERSON, "day"], "inner").select(*PERSON, hours.alias("h"))
    j = days.join(persons(roster).where(F.col("stayed").isNotNull()), list(PERSON), "inner")
    out = j.groupBy("stayed").agg(
        F.count(F.lit(1)).alias("n_person_days"), F.avg("h").alias("mean_latency_hours"),
        F.avg(F.abs("h")).alias("mean_abs_latency_hours"), F.count_if(F.col("h") >= 0).alias("_after"),
    )
    return out.select(
        "stayed", "n_person_days", "mean_latency_hours", "mean_abs_latency_hours",
        pct("_after", "n_person_days").alias("pct_comment_after_vote"),
    )


def vote_reaction_latency(roster: DataFrame, votes: DataFrame, reaction_log: DataFrame) -> DataFrame:
    """By status: how many votes are followed by reactions to comments, and after how long.

    A reaction belongs to its person's latest vote at or before it.  Votes and
    reactions are put in one timeline per person, so they are dealt out and
    sorted once and never multiplied.  Repeated rows count once: they stand
    next to each other there.  All results come from one count of the
    timeline's events by seconds since the vote.
    Output: stayed, n_votes, n_followed, pct_followed, n_reactions, median_seconds.
    """
    voted = votes.where(clean_vote()).select(
        *PERSON, F.unix_micros("vote_date").alias("t"), F.lit(None).cast("string").alias("comment_id")).where("t IS NOT NULL")
    reacted = valid_rows(reaction_log).where("comment_id IS NOT NULL AND reacted_at IS NOT NULL").select(
        *PERSON, (F.col("reacted_at") * 1_000_000).alias("t"), "comment_id")
    is_vote = F.col("comment_id").isNull()
    in_order = Window.partitionBy(*PERSON).orderBy("t", "comment_id")  # a vote has no comment_id and so comes first
    timeline = voted.unionByName(reacted).select(
        *PERSON, "t", "comment_id",
        F.max(F.when(is_vote, F.col("t"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("voted_at"),
        F.lag("t").over(in_order).alias("t_before"), F.lag("comment_id").over(in_order).alias("comment_before"))
    repeated = F.col("t").eqNullSafe(F.col("t_before")) & F.col("comment_id").eqNullSafe(F.col("comment_before"))
    # seconds from a vote to a reaction, and whether it is the vote's first; the vote itself has neither
    events = timeline.where(F.col("voted_at").isNotNull() & ~repeated).select(
        *PERSON, F.when(~is_vote, (F.col("t") - F.col("voted_at")) / 1e6).alias("seconds"),
        F.when(~is_vote, F.col("comment_before").isNull()).alias("first"))
    counts = events.join(persons(roster).where("stayed IS NOT NULL"), list(PERSON)).groupBy(
        "stayed", "seconds", "first").agg(F.count(F.lit(1)).alias("n"))

    def total(events: Column) -> Column:
        return F.sum(F.when(events, F.col("n")).otherwise(0))

    totals = counts.groupBy("stayed").agg(
        total(F.col("first").isNull()).alias("n_votes"), total(F.col("first")).alias("n_followed"),
        total(F.col("first").isNotNull()).alias("n_reactions"))
    medians = exact_median(counts, "stayed", "seconds", 60.0, "n").drop("n")
    return totals.join(medians, "stayed", "left").select(
        "stayed", "n_votes", "n_followed", pct("n_followed", "n_votes").alias("pct_followed"), "n_reactions",
        F.col("median").alias("median_seconds"))


def run_voting_participation_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return voting_participation_by_status(t.roster, t.votes)


def run_pre_exit_participation_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return pre_exit_participation_trend(t.roster, t.votes)


def run_company_engagement_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return company_engagement_trend(t.roster, t.votes)


def run_vote_comment_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return vote_comment_latency(t.roster, t.votes, t.comments)

def run_vote_reaction_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return vote_reaction_latency(t.roster, t.votes, load_reaction_log(spark, base_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_STATUS = """(SELECT companyAlias, employee,
       CASE WHEN bool_or(stillExists = 'false') THEN false WHEN bool_or(stillExists = 'true') THEN true END AS stayed,
       max(lastParticipationDate) AS L
  FROM churn WHERE employee > 0 GROUP BY 1, 2 HAVING bool_or(stillExists = 'false') OR bool_or(stillExists = 'true'))"""

_CLEAN = """(SELECT companyAlias, employee, voteDate FROM votes
  WHERE companyAlias IS NOT NULL AND employee > 0 AND vote BETWEEN 1 AND 4)"""

VOTING_PARTICIPATION_BY_STATUS_SQL = f"""
WITH p AS (
  SELECT s.companyAlias, s.employee, s.stayed,
         EXISTS (SELECT 1 FROM {_CLEAN} v WHERE v.companyAlias = s.companyAlias AND v.employee = s.employee) AS voted
  FROM {_STATUS} s
)
SELECT companyAlias AS company,
       CAST(count(*) FILTER (WHERE NOT stayed) AS BIGINT) AS n_quit,
       CAST(count(*) FILTER (WHERE NOT stayed AND voted) AS BIGINT) AS n_quit_voting,
       100.0::DOUBLE * count(*) FILTER (WHERE NOT stayed AND voted) / nullif(count(*) FILTER (WHERE NOT stayed), 0)
         AS pct_quit_voting,
       CAST(count(*) FILTER (WHERE stayed) AS BIGINT) AS n_stay,
       CAST(count(*) FILTER (WHERE stayed AND voted) AS BIGINT) AS n_stay_voting,
       100.0::DOUBLE * count(*) FILTER (WHERE stayed AND voted) / nullif(count(*) FILTER (WHERE stayed), 0)
         AS pct_stay_voting
FROM p GROUP BY 1
"""

PRE_EXIT_PARTICIPATION_TREND_SQL = f"""
WITH q AS (SELECT companyAlias, employee, epoch_us(L) AS L FROM {_STATUS} WHERE NOT stayed AND L IS NOT NULL),
pp AS (
  SELECT q.companyAlias, q.employee, min(epoch_us(v.voteDate)) AS first, max(q.L) AS L,
         count(*) FILTER (WHERE epoch_us(v.voteDate) > q.L - 30 * 86400000000 AND epoch_us(v.voteDate) <= q.L) AS nf,
         count(*) FILTER (WHERE epoch_us(v.voteDate) <= q.L - 30 * 86400000000) AS ne
  FROM q JOIN {_CLEAN} v USING (companyAlias, employee) GROUP BY 1, 2
), c AS (
  SELECT companyAlias AS company, count(*) AS n_people, sum(nf) AS nf, sum(ne) AS ne,
         sum(greatest(L - 30 * 86400000000 - first, 0) / (7 * 86400000000.0)) AS we
  FROM pp GROUP BY 1
)
SELECT company, CAST(n_people AS BIGINT) AS n_people, nf::DOUBLE / (n_people * (30 / 7.0)) AS final_votes_per_week,
       ne::DOUBLE / nullif(we, 0) AS earlier_votes_per_week,
       ne::DOUBLE / nullif(we, 0) - nf::DOUBLE / (n_people * (30 / 7.0)) AS rate_change
FROM c
"""

COMPANY_ENGAGEMENT_TREND_SQL = f"""
WITH pm AS (SELECT DISTINCT companyAlias, employee, CAST(date_trunc('month', voteDate) AS DATE) AS month FROM {_CLEAN}),
f AS (SELECT companyAlias, employee, min(voteDate) AS start FROM {_CLEAN} GROUP BY 1, 2),
p AS (SELECT f.companyAlias, f.employee, f.start, s.stayed, CASE WHEN NOT s.stayed THEN s.L END AS e
      FROM f JOIN {_STATUS} s USING (companyAlias, employee) WHERE s.stayed OR s.L IS NOT NULL),
b AS (SELECT companyAlias, CAST(min(date_trunc('month', start)) AS DATE) AS m0 FROM p GROUP BY 1),
z AS (SELECT companyAlias, max(month) AS m1 FROM pm GROUP BY 1),
cal AS (SELECT companyAlias, CAST(unnest(generate_series(CAST(m0 AS TIMESTAMP), CAST(m1 AS TIMESTAMP), INTERVAL 1 MONTH))
                                  AS DATE) AS month
        FROM b JOIN z USING (companyAlias)),
h AS (
  SELECT cal.companyAlias AS company, cal.month, count(*) AS headcount, count(pm.month) AS n_active
  FROM cal JOIN p ON p.companyAlias = cal.companyAlias AND p.start < CAST(cal.month AS TIMESTAMP)
                 AND (p.stayed OR p.e >= CAST(cal.month AS TIMESTAMP))
  LEFT JOIN pm ON pm.companyAlias = p.companyAlias AND pm.employee = p.employee AND pm.month = cal.month
  GROUP BY 1, 2
)
SELECT company, month, CAST(headcount AS BIGINT) AS headcount, CAST(n_active AS BIGINT) AS n_active,
       100.0::DOUBLE * n_active / headcount AS active_pct
FROM h
"""

VOTE_COMMENT_LATENCY_SQL = f"""
WITH v AS (SELECT companyAlias, employee, CAST(voteDate AS DATE) AS day, min(voteDate) AS tv FROM {_CLEAN} GROUP BY 1, 2, 3),
k AS (
  SELECT * FROM (
    SELECT companyAlias, employee, commentDate,
           row_number() OVER (PARTITION BY commentId ORDER BY likes DESC NULLS LAST, dislikes DESC NULLS LAST,
                              companyAlias ASC NULLS LAST, employee ASC NULLS LAST, commentDate ASC NULLS LAST) AS rn
    FROM comments WHERE commentId IS NOT NULL)
  WHERE rn = 1 AND commentDate IS NOT NULL AND employee > 0
),
c AS (SELECT companyAlias, employee, CAST(commentDate AS DATE) AS day, min(commentDate) AS tc FROM k GROUP BY 1, 2, 3),
d AS (SELECT companyAlias, employee, (epoch_us(tc) - epoch_us(tv)) / 3600000000.0 AS h
      FROM v JOIN c USING (companyAlias, employee, day))
SELECT s.stayed, CAST(count(*) AS BIGINT) AS n_person_days, avg(h) AS mean_latency_hours,
       avg(abs(h)) AS mean_abs_latency_hours,
       100.0::DOUBLE * count(*) FILTER (WHERE h >= 0) / count(*) AS pct_comment_after_vote
FROM d JOIN {_STATUS} s USING (companyAlias, employee) GROUP BY 1
"""

VOTE_REACTION_LATENCY_SQL = """
WITH p AS (SELECT companyAlias AS c, employee AS e, NOT coalesce(bool_or(stillExists = 'false'), false) AS stayed
           FROM churn WHERE employee > 0 AND companyAlias IS NOT NULL GROUP BY 1, 2
           HAVING bool_or(stillExists = 'false') OR bool_or(stillExists = 'true')),
v AS (SELECT DISTINCT stayed, c, e, voteDate AS t FROM votes JOIN p ON companyAlias = c AND employee = e WHERE vote BETWEEN 1 AND 4),
r AS (SELECT DISTINCT c, e, commentId, make_timestamp(reactedAt * 1000000) AS t FROM reaction_log
      JOIN p ON companyAlias = c AND employee = e WHERE commentId IS NOT NULL AND reactedAt IS NOT NULL),
j AS (SELECT v.stayed, v.c, v.e, v.t AS voted, (epoch_us(r.t) - epoch_us(v.t)) / 1e6 AS seconds
      FROM r ASOF JOIN v ON r.c = v.c AND r.e = v.e AND r.t >= v.t),
n AS (SELECT stayed, count(*) AS n_votes FROM v GROUP BY 1),
f AS (SELECT stayed, count(DISTINCT (c, e, voted)) AS n_followed, count(*) AS n_reactions, median(seconds) AS median_seconds
      FROM j GROUP BY 1)
SELECT stayed, n_votes, coalesce(n_followed, 0) AS n_followed, 100.0::DOUBLE * coalesce(n_followed, 0) / n_votes AS pct_followed,
       coalesce(n_reactions, 0) AS n_reactions, median_seconds FROM n LEFT JOIN f USING (stayed)
"""
