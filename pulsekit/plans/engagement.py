"""Who comments and reacts, and how feedback is received and given.

Company selections are DataFrames (or plain lists of ids).  The defaults
chain as the report does: the funnels run over the eligible companies, the
comment reception over the comment cohort, and the reaction analyses over
the reaction cohort.

Duplicate activity rows are removed only where they would change a result:
comment copies are reduced to one whole row per comment id, repeated
reactions to one reaction per person and comment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.columns import pct, ratio
from pulsekit.operators.cohorts import (
    PERSON,
    count_distinct_keys,
    funnel,
    keep_one,
    comment_order,
    kept_reaction_flags,
    key_multiplicity,
    resolve_status,
    restrict_companies,
    valid_rows,
)
from pulsekit.plans.roster import EMPLOYEE_COUNT_SQL, eligible_companies, employee_count
from pulsekit.sources.raw import load_tables

Companies = DataFrame | Sequence[str]


def commenter_count(comments: DataFrame) -> DataFrame:
    """Distinct valid comment authors, on the roster or not; NULL when none."""
    return count_distinct_keys(valid_rows(comments)).select(F.col("n").alias("n_employees"))


def reactor_count(reactions: DataFrame) -> DataFrame:
    """Distinct valid people who reacted to a comment, on the roster or not; NULL when none."""
    return count_distinct_keys(valid_rows(reactions)).select(F.col("n").alias("n_employees"))


def comment_multiplicity(comments: DataFrame) -> DataFrame:
    """Rows per valid (company, employee, comment_id), most repeated first."""
    return _multiplicity(comments)


def reaction_multiplicity(reactions: DataFrame) -> DataFrame:
    """Rows per valid (company, employee, comment_id) in the reactions, most repeated first."""
    return _multiplicity(reactions)


def _multiplicity(df: DataFrame) -> DataFrame:
    keys = ["company", "employee", "comment_id"]
    return key_multiplicity(valid_rows(df), keys).orderBy(
        F.col("n_rows").desc(), *[F.col(k).asc_nulls_last() for k in keys]
    )


def voter_rows(roster: DataFrame, companies: Companies) -> DataFrame:
    """Roster rows of valid persons counted as voters (num_votes > 0) in the listed companies."""
    rows = valid_rows(roster).where(F.col("num_votes") > 0)
    return restrict_companies(rows, companies)


def voters(roster: DataFrame, companies: Companies) -> DataFrame:
    """Voters of the listed companies with one status from their voter rows (quit wins)."""
    return resolve_status(voter_rows(roster, companies).select("company", "employee", "stayed"))


def vote_to_comment_funnel(roster: DataFrame, comments: DataFrame, companies: Companies | None = None,
                           min_per_status: int = 10) -> DataFrame:
    """Per company and status: voters, voters who commented, and the percentage."""
    if companies is None:
        companies = eligible_companies(roster, min_per_status)
    activity = valid_rows(comments)
    return funnel(voter_rows(roster, companies), activity)


def vote_to_reaction_funnel(roster: DataFrame, reactions: DataFrame, companies: Companies | None = None,
                            min_per_status: int = 10) -> DataFrame:
    """Per company and status: voters, voters who liked or disliked a comment, and the percentage."""
    if companies is None:
        companies = eligible_companies(roster, min_per_status)
    activity = valid_rows(reactions)
    return funnel(voter_rows(roster, companies), activity)


def comment_cohort(roster: DataFrame, comments: DataFrame, min_per_status: int = 10,
                   min_quit_comments: int = 2) -> DataFrame:
    """Eligible companies whose quit voters wrote at least ``min_quit_comments`` distinct comments."""
    eligible = eligible_companies(roster, min_per_status)
    quit_voters = (
        voter_rows(roster, eligible).where(F.col("stayed") == F.lit(False)).select(*PERSON).distinct()
    )
    written = comments.join(quit_voters, list(PERSON), "left_semi").where(F.col("comment_id").isNotNull())
    return (
        written.select("company", "comment_id").distinct()
        .groupBy("company").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_quit_comments)
        .select("company")
    )


def reaction_cohort(roster: DataFrame, reactions: DataFrame, min_per_status: int = 10,
                    min_quit_reactors: int = 2) -> DataFrame:
    """Eligible companies in which at least ``min_quit_reactors`` quit voters reacted."""
    f = vote_to_reaction_funnel(roster, reactions, eligible_companies(roster, min_per_status))
    return f.where(F.col("active_quit") >= min_quit_reactors).select("company")


def kept_voter_comments(roster: DataFrame, comments: DataFrame, companies: Companies) -> DataFrame:
    """Comments by the listed companies' voters, one kept row per comment id, with the author's status."""
    v = voters(roster, companies)
    joined = comments.join(v, list(PERSON), "inner")
    return keep_one(joined.where(F.col("comment_id").isNotNull()), ["comment_id"], comment_order())


def _reception(kept: DataFrame, group: Sequence[str]) -> DataFrame:
    agg = kept.groupBy(*group).agg(
        F.sum("likes").alias("_l"), F.sum("dislikes").alias("_d"), F.count("comment_id").alias("_c")
    )
    return agg.select(
        *group,
        ratio("_l", "_c").alias("likes_per_comment"),
        ratio("_d", "_c").alias("dislikes_per_comment"),
        ratio(F.col("_l") + F.col("_d"), "_c").alias("responses_per_comment"),
    )


def comment_reception(roster: DataFrame, comments: DataFrame, companies: Companies | None = None,
                      min_per_status: int = 10, min_quit_comments: int = 2) -> DataFrame:
    """Likes, dislikes and responses received per comment, by the author's status."""
    if companies is None:
        companies = comment_cohort(roster, comments, min_per_status, min_quit_comments)
    return _reception(kept_voter_comments(roster, comments, companies), ["stayed"])


def comment_reception_by_company(roster: DataFrame, comments: DataFrame, companies: Companies | None = None,
                                 min_per_status: int = 10, min_quit_comments: int = 2) -> DataFrame:
    """Comment reception for each selected company and status."""
    if companies is None:
        companies = comment_cohort(roster, comments, min_per_status, min_quit_comments)
    return _reception(kept_voter_comments(roster, comments, companies), ["company", "stayed"])


def reacted_comment_count(reactions: DataFrame, companies: Companies | None = None,
                          roster: DataFrame | None = None, min_per_status: int = 10,
                          min_quit_reactors: int = 2) -> DataFrame:
    """Distinct comments valid people reacted to in the listed companies (default: reaction cohort)."""
    if companies is None:
        if roster is None:
            raise ValueError("pass companies or the roster to derive the reaction cohort")
        companies = reaction_cohort(roster, reactions, min_per_status, min_quit_reactors)
    rows = valid_rows(reactions).where(F.col("comment_id").isNotNull()).select("company", "comment_id").distinct()
    n = restrict_companies(rows, companies).select("comment_id").distinct().agg(F.count(F.lit(1)).alias("n_comments"))
    return n


def reactions_given(roster: DataFrame, reactions: DataFrame, companies: Companies) -> DataFrame:
    """Likes and dislikes given by each voter of the listed companies who reacted: stayed, person, n_likes, n_dislikes."""
    v = voters(roster, companies)
    # one reaction per (person, comment) first: a partial aggregation, so
    # repeated rows and a very active reactor shrink before the join
    kept = kept_reaction_flags(valid_rows(reactions), ["company", "employee", "comment_id"]).join(v, list(PERSON), "inner")
    has_id = F.col("comment_id").isNotNull()
    return kept.groupBy("stayed", "company", "employee").agg(
        F.count_if(F.col("liked") & has_id).alias("n_likes"), F.count_if(F.col("disliked") & has_id).alias("n_dislikes")
    )


def reaction_summary(roster: DataFrame, reactions: DataFrame, companies: Companies | None = None,
                     min_per_status: int = 10, min_quit_reactors: int = 2) -> DataFrame:
    """Likes and dislikes given by quit versus staying voters who reacted.

    Reactions are reduced to one per (person, comment) with a hash aggregate
    (a like is preferred, then a dislike) before they meet the voters, then
    to one row per person, then to one row per status: three partial
    aggregations, no window.
    """
    if companies is None:
        companies = reaction_cohort(roster, reactions, min_per_status, min_quit_reactors)
    per_person = reactions_given(roster, reactions, companies)
    per_status = per_person.groupBy("stayed").agg(
        F.sum("n_likes").alias("n_likes"), F.sum("n_dislikes").alias("n_dislikes"), F.count(F.lit(1)).alias("n_employees")
    )
    total = F.col("n_likes") + F.col("n_dislikes")
    return per_status.select(
        "stayed",
        "n_likes",
        "n_dislikes",
        total.alias("n_reactions"),
        "n_employees",
        F.expr("n_likes div nullif(n_employees, 0)").alias("likes_per_employee"),
        F.expr("n_dislikes div nullif(n_employees, 0)").alias("dislikes_per_employee"),
        pct("n_likes", total).alias("pct_likes"),
        pct("n_dislikes", total).alias("pct_dislikes"),
    )


def participation_rates(roster: DataFrame, comments: DataFrame, reactions: DataFrame) -> DataFrame:
    """Share of roster employees who commented and who reacted (may exceed 100%).

    The three one-row counts are stacked and folded into one row by a global
    aggregate, then unpivoted into the two activity rows.
    """
    stacked = (
        commenter_count(comments).select(F.lit("comment").alias("k"), F.col("n_employees").alias("v"))
        .unionByName(reactor_count(reactions).select(F.lit("reaction").alias("k"), F.col("n_employees").alias("v")))
        .unionByName(employee_count(roster).select(F.lit("roster").alias("k"), F.col("n_employees").alias("v")))
    )
    one = stacked.agg(
        F.max(F.when(F.col("k") == "comment", F.col("v"))).alias("c"),
        F.max(F.when(F.col("k") == "reaction", F.col("v"))).alias("r"),
        F.max(F.when(F.col("k") == "roster", F.col("v"))).alias("e"),
    )
    rows = one.select(
        F.explode(
            F.array(
                F.struct(F.lit("comment").alias("activity"), F.col("c").alias("n_active"), F.col("e").alias("n_employees")),
                F.struct(F.lit("reaction").alias("activity"), F.col("r").alias("n_active"), F.col("e").alias("n_employees")),
            )
        ).alias("x")
    ).select("x.*")
    return rows.select("activity", "n_active", "n_employees", pct("n_active", "n_employees").alias("pct"))


# ---------------------------------------------------------------------------
# Entry points over an export folder (default parameters).


def run_commenter_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return commenter_count(load_tables(spark, base_dir).comments)


def run_reactor_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return reactor_count(load_tables(spark, base_dir).reactions)


def run_comment_multiplicity(spark: SparkSession, base_dir: str) -> DataFrame:
    return comment_multiplicity(load_tables(spark, base_dir).comments)


def run_reaction_multiplicity(spark: SparkSession, base_dir: str) -> DataFrame:
    return reaction_multiplicity(load_tables(spark, base_dir).reactions)


def run_vote_to_comment_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return vote_to_comment_funnel(t.roster, t.comments)


def run_vote_to_reaction_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return vote_to_reaction_funnel(t.roster, t.reactions)


def run_comment_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return comment_cohort(t.roster, t.comments)


def run_reaction_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return reaction_cohort(t.roster, t.reactions)


def run_comment_reception(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return comment_reception(t.roster, t.comments)


def run_comment_reception_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return comment_reception_by_company(t.roster, t.comments)


def run_reacted_comment_count(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return reacted_comment_count(t.reactions, roster=t.roster)


def run_reaction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return reaction_summary(t.roster, t.reactions)


def run_participation_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return participation_rates(t.roster, t.comments, t.reactions)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results (default parameters).

# Eligible companies at threshold 10.
ELIGIBLE_LIST_SQL = """
SELECT companyAlias FROM (
  SELECT companyAlias, employee,
         CASE WHEN bool_or(stillExists = 'false') THEN false WHEN bool_or(stillExists = 'true') THEN true END AS stayed
  FROM churn WHERE employee > 0 GROUP BY companyAlias, employee
) GROUP BY companyAlias
HAVING count(*) FILTER (WHERE stayed = false) >= 10 AND count(*) FILTER (WHERE stayed = true) >= 10
"""

COMMENTER_COUNT_SQL = """
SELECT CAST(sum(n) AS BIGINT) AS n_employees
FROM (SELECT companyAlias, count(DISTINCT employee) AS n FROM comments WHERE employee > 0 GROUP BY companyAlias)
"""

REACTOR_COUNT_SQL = """
SELECT CAST(sum(n) AS BIGINT) AS n_employees
FROM (SELECT companyAlias, count(DISTINCT employee) AS n FROM comment_interactions WHERE employee > 0
      GROUP BY companyAlias)
"""

COMMENT_MULTIPLICITY_SQL = """
SELECT companyAlias AS company, employee, commentId AS comment_id, CAST(count(*) AS BIGINT) AS n_rows
FROM comments WHERE employee > 0 GROUP BY ALL
ORDER BY n_rows DESC, company NULLS LAST, employee NULLS LAST, comment_id NULLS LAST
"""

REACTION_MULTIPLICITY_SQL = """
SELECT companyAlias AS company, employee, commentId AS comment_id, CAST(count(*) AS BIGINT) AS n_rows
FROM comment_interactions WHERE employee > 0 GROUP BY ALL
ORDER BY n_rows DESC, company NULLS LAST, employee NULLS LAST, comment_id NULLS LAST
"""


def _funnel_sql(activity: str, companies_sql: str) -> str:
    return f"""
WITH vr AS (
  SELECT DISTINCT companyAlias, employee, stillExists FROM churn
  WHERE employee > 0 AND numVotes > 0 AND companyAlias IN ({companies_sql})
), act AS (SELECT DISTINCT companyAlias, employee FROM {activity}),
f AS (
  SELECT vr.companyAlias AS company,
         count(DISTINCT vr.employee) FILTER (WHERE stillExists = 'false') AS voters_quit,
         count(DISTINCT vr.employee) FILTER (WHERE stillExists = 'true') AS voters_stay,
         count(DISTINCT vr.employee) FILTER (WHERE stillExists = 'false' AND act.employee IS NOT NULL) AS active_quit,
         count(DISTINCT vr.employee) FILTER (WHERE stillExists = 'true' AND act.employee IS NOT NULL) AS active_stay
  FROM vr LEFT JOIN act ON act.companyAlias = vr.companyAlias AND act.employee = vr.employee
  GROUP BY vr.companyAlias
)
SELECT company, CAST(voters_quit AS BIGINT) AS voters_quit, CAST(voters_stay AS BIGINT) AS voters_stay,
       CAST(active_quit AS BIGINT) AS active_quit, CAST(active_stay AS BIGINT) AS active_stay,
       100.0::DOUBLE * active_quit / nullif(voters_quit, 0) AS pct_quit,
       100.0::DOUBLE * active_stay / nullif(voters_stay, 0) AS pct_stay
FROM f
"""


VOTE_TO_COMMENT_FUNNEL_SQL = _funnel_sql("comments", ELIGIBLE_LIST_SQL)
VOTE_TO_REACTION_FUNNEL_SQL = _funnel_sql("comment_interactions", ELIGIBLE_LIST_SQL)

COMMENT_COHORT_SQL = f"""
SELECT c.companyAlias AS company
FROM comments c
JOIN (SELECT DISTINCT companyAlias, employee FROM churn
      WHERE employee > 0 AND numVotes > 0 AND stillExists = 'false' AND companyAlias IN ({ELIGIBLE_LIST_SQL})) q
  ON q.companyAlias = c.companyAlias AND q.employee = c.employee
GROUP BY c.companyAlias HAVING count(DISTINCT c.commentId) >= 2
"""

REACTION_COHORT_SQL = f"""
SELECT company FROM ({VOTE_TO_REACTION_FUNNEL_SQL}) WHERE active_quit >= 2
"""


def _voters_sql(companies_sql: str) -> str:
    return f"""
SELECT companyAlias, employee,
       CASE WHEN bool_or(stillExists = 'false') THEN false WHEN bool_or(stillExists = 'true') THEN true END AS stayed
FROM churn WHERE employee > 0 AND numVotes > 0 AND companyAlias IN ({companies_sql})
GROUP BY companyAlias, employee
"""


def _reception_sql(group: str) -> str:
    return f"""
WITH j AS (
  SELECT c.*, v.stayed,
         row_number() OVER (PARTITION BY c.commentId ORDER BY c.likes DESC NULLS LAST, c.dislikes DESC NULLS LAST,
                            c.companyAlias ASC NULLS LAST, c.employee ASC NULLS LAST) AS rn
  FROM comments c JOIN ({_voters_sql(COMMENT_COHORT_SQL)}) v
    ON v.companyAlias = c.companyAlias AND v.employee = c.employee
  WHERE c.commentId IS NOT NULL
)
SELECT {group}, sum(likes)::DOUBLE / nullif(count(commentId), 0) AS likes_per_comment,
       sum(dislikes)::DOUBLE / nullif(count(commentId), 0) AS dislikes_per_comment,
       (sum(likes) + sum(dislikes))::DOUBLE / nullif(count(commentId), 0) AS responses_per_comment
FROM j WHERE rn = 1 GROUP BY {group}
"""


COMMENT_RECEPTION_SQL = _reception_sql("stayed")
COMMENT_RECEPTION_BY_COMPANY_SQL = _reception_sql("companyAlias AS company, stayed").replace(
    "GROUP BY companyAlias AS company, stayed", "GROUP BY companyAlias, stayed"
)

REACTED_COMMENT_COUNT_SQL = f"""
SELECT CAST(count(DISTINCT commentId) AS BIGINT) AS n_comments FROM comment_interactions
WHERE employee > 0 AND companyAlias IN ({REACTION_COHORT_SQL})
"""

REACTION_SUMMARY_SQL = f"""
WITH k AS (
  SELECT v.stayed, i.companyAlias, i.employee, i.commentId, i.liked, i.disliked,
         row_number() OVER (PARTITION BY i.companyAlias, i.employee, i.commentId
                            ORDER BY (i.liked = 'true') IS TRUE DESC, (i.disliked = 'true') IS TRUE DESC) AS rn
  FROM comment_interactions i JOIN ({_voters_sql(REACTION_COHORT_SQL)}) v
    ON v.companyAlias = i.companyAlias AND v.employee = i.employee
), s AS (
  SELECT stayed,
         count(*) FILTER (WHERE liked = 'true' AND commentId IS NOT NULL) AS n_likes,
         count(*) FILTER (WHERE disliked = 'true' AND commentId IS NOT NULL) AS n_dislikes,
         count(DISTINCT (companyAlias, employee)) AS n_employees
  FROM k WHERE rn = 1 GROUP BY stayed
)
SELECT stayed, CAST(n_likes AS BIGINT) AS n_likes, CAST(n_dislikes AS BIGINT) AS n_dislikes,
       CAST(n_likes + n_dislikes AS BIGINT) AS n_reactions, CAST(n_employees AS BIGINT) AS n_employees,
       CAST(n_likes // nullif(n_employees, 0) AS BIGINT) AS likes_per_employee,
       CAST(n_dislikes // nullif(n_employees, 0) AS BIGINT) AS dislikes_per_employee,
       100.0::DOUBLE * n_likes / nullif(n_likes + n_dislikes, 0) AS pct_likes,
       100.0::DOUBLE * n_dislikes / nullif(n_likes + n_dislikes, 0) AS pct_dislikes
FROM s
"""

PARTICIPATION_RATES_SQL = f"""
WITH e AS ({EMPLOYEE_COUNT_SQL}), c AS ({COMMENTER_COUNT_SQL}), r AS ({REACTOR_COUNT_SQL})
SELECT 'comment' AS activity, c.n_employees AS n_active, e.n_employees,
       100.0::DOUBLE * c.n_employees / nullif(e.n_employees, 0) AS pct FROM c, e
UNION ALL
SELECT 'reaction', r.n_employees, e.n_employees, 100.0::DOUBLE * r.n_employees / nullif(e.n_employees, 0) FROM r, e
"""
