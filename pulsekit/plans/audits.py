"""Data audits: stored counters and dates against the activity actually recorded.

Activity tables are reduced to one row per person (or per comment) before
they meet the roster, so the joins carry a few rows per key, never every
vote or reaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators.cohorts import PERSON, keep_comment_copy, kept_reaction_flags, valid_rows
from pulsekit.sources.raw import load_tables


def roster_vote_count_audit(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Persons whose stored vote counter is missing or differs from their recorded votes."""
    people = valid_rows(roster).groupBy(*PERSON).agg(F.max("num_votes").alias("stored_votes"))
    counted = votes.where(F.col("employee") > 0).groupBy(*PERSON).agg(F.count(F.lit(1)).alias("_n"))
    j = people.join(counted, list(PERSON), "left").withColumn("counted_votes", F.coalesce("_n", F.lit(0)))
    return j.where(
        F.col("stored_votes").isNull() | (F.col("stored_votes") != F.col("counted_votes"))
    ).select(
        "company", "employee", "stored_votes", "counted_votes",
        (F.col("counted_votes") - F.col("stored_votes")).alias("difference"),
    )


def last_participation_audit(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Persons with votes whose recorded last participation is missing or earlier than their latest vote."""
    people = valid_rows(roster).groupBy(*PERSON).agg(F.max("last_participation_date").alias("last_participation"))
    last = votes.where(F.col("employee") > 0).groupBy(*PERSON).agg(F.max("vote_date").alias("last_vote"))
    j = people.join(last, list(PERSON), "inner")
    return j.where(
        F.col("last_participation").isNull() | (F.col("last_participation") < F.col("last_vote"))
    ).select(
        "company", "employee", "last_participation", "last_vote",
        F.floor(
            (F.unix_micros("last_vote") - F.unix_micros("last_participation")) / F.lit(1_000_000)
        ).cast("bigint").alias("gap_seconds"),
    )


def orphan_activity_audit(roster: DataFrame, votes: DataFrame, comments: DataFrame,
                          reactions: DataFrame) -> DataFrame:
    """Activity rows pointing to people missing from the roster or to unknown comments (four checks)."""
    known = valid_rows(roster).where(F.col("company").isNotNull()).select(*PERSON).distinct()

    def missing_people(name: str, df: DataFrame) -> DataFrame:
        per_key = valid_rows(df).where(F.col("company").isNotNull()).groupBy(*PERSON).agg(
            F.count(F.lit(1)).alias("_n")
        )
        return per_key.join(known, list(PERSON), "left_anti").agg(
            F.lit(name).alias("check"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_keys"),
        )

    ids = comments.where(F.col("comment_id").isNotNull()).select("comment_id").distinct()
    per_id = reactions.where(F.col("comment_id").isNotNull()).groupBy("comment_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    unknown = per_id.join(ids, "comment_id", "left_anti").agg(
        F.lit("reactions_comment_missing").alias("check"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
    )
    return (
        missing_people("votes_person_missing", votes)
        .unionByName(missing_people("comments_author_missing", comments))
        .unionByName(missing_people("reactions_person_missing", reactions))
        .unionByName(unknown)
    )


def comment_like_reconciliation(comments: DataFrame, reactions: DataFrame) -> DataFrame:
    """Comments whose stored like or dislike totals differ from the reactions recorded for them."""
    stored = keep_comment_copy(comments.select("company", "employee", "comment_id", "likes", "dislikes"))
    kept = kept_reaction_flags(reactions.where(F.col("comment_id").isNotNull()),
                               ["company", "employee", "comment_id"])
    counted = kept.groupBy("comment_id").agg(
        F.count_if("liked").alias("_l"), F.count_if("disliked").alias("_d")
    )
    j = stored.join(counted, "comment_id", "left").select(
        "comment_id",
        F.col("likes").alias("stored_likes"),
        F.coalesce("_l", F.lit(0)).cast("bigint").alias("counted_likes"),
        F.col("dislikes").alias("stored_dislikes"),
        F.coalesce("_d", F.lit(0)).cast("bigint").alias("counted_dislikes"),
    )
    differs = ~F.coalesce(
        (F.col("stored_likes") == F.col("counted_likes")) & (F.col("stored_dislikes") == F.col("counted_dislikes")),
        F.lit(False),
    )
    return j.where(differs)


def run_roster_vote_count_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return roster_vote_count_audit(t.roster, t.votes)


def run_last_participation_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return last_participation_audit(t.roster, t.votes)


def run_orphan_activity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return orphan_activity_audit(t.roster, t.votes, t.comments, t.reactions)


def run_comment_like_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return comment_like_reconciliation(t.comments, t.reactions)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

ROSTER_VOTE_COUNT_AUDIT_SQL = """
WITH p AS (SELECT companyAlias, employee, max(numVotes) AS stored_votes FROM churn WHERE employee > 0 GROUP BY 1, 2),
c AS (SELECT companyAlias, employee, count(*) AS n FROM votes GROUP BY 1, 2)
SELECT p.companyAlias AS company, p.employee, p.stored_votes, CAST(coalesce(c.n, 0) AS BIGINT) AS counted_votes,
       CAST(coalesce(c.n, 0) - p.stored_votes AS BIGINT) AS difference
FROM p LEFT JOIN c ON c.companyAlias = p.companyAlias AND c.employee = p.employee
WHERE p.stored_votes IS NULL OR p.stored_votes <> coalesce(c.n, 0)
"""

LAST_PARTICIPATION_AUDIT_SQL = """
WITH p AS (SELECT companyAlias, employee, max(lastParticipationDate) AS lp FROM churn WHERE employee > 0
           GROUP BY 1, 2),
v AS (SELECT companyAlias, employee, max(voteDate) AS lv FROM votes GROUP BY 1, 2)
SELECT p.companyAlias AS company, p.employee, p.lp AS last_participation, v.lv AS last_vote,
       CAST(floor((epoch_us(v.lv) - epoch_us(p.lp)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM p JOIN v ON v.companyAlias = p.companyAlias AND v.employee = p.employee
WHERE p.lp IS NULL OR p.lp < v.lv
"""

ORPHAN_ACTIVITY_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT companyAlias, employee FROM churn WHERE employee > 0 AND companyAlias IS NOT NULL),
mv AS (SELECT companyAlias, employee FROM votes v WHERE employee > 0 AND companyAlias IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM r WHERE r.companyAlias = v.companyAlias AND r.employee = v.employee)),
mc AS (SELECT companyAlias, employee FROM comments v WHERE employee > 0 AND companyAlias IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM r WHERE r.companyAlias = v.companyAlias AND r.employee = v.employee)),
mi AS (SELECT companyAlias, employee FROM comment_interactions v WHERE employee > 0 AND companyAlias IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM r WHERE r.companyAlias = v.companyAlias AND r.employee = v.employee)),
mk AS (SELECT commentId FROM comment_interactions i WHERE commentId IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM comments c WHERE c.commentId = i.commentId))
SELECT 'votes_person_missing' AS "check", CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (companyAlias, employee)) AS BIGINT) AS n_keys FROM mv
UNION ALL SELECT 'comments_author_missing', count(*), count(DISTINCT (companyAlias, employee)) FROM mc
UNION ALL SELECT 'reactions_person_missing', count(*), count(DISTINCT (companyAlias, employee)) FROM mi
UNION ALL SELECT 'reactions_comment_missing', count(*), count(DISTINCT commentId) FROM mk
"""

COMMENT_LIKE_RECONCILIATION_SQL = """
WITH s AS (
  SELECT commentId, likes, dislikes,
         row_number() OVER (PARTITION BY commentId ORDER BY likes DESC NULLS LAST, dislikes DESC NULLS LAST,
                            companyAlias ASC NULLS LAST, employee ASC NULLS LAST) AS rn
  FROM comments WHERE commentId IS NOT NULL
), k AS (
  SELECT commentId, liked, disliked,
         row_number() OVER (PARTITION BY companyAlias, employee, commentId
                            ORDER BY (liked = 'true') IS TRUE DESC, (disliked = 'true') IS TRUE DESC) AS rn
  FROM comment_interactions WHERE commentId IS NOT NULL
), c AS (
  SELECT commentId, count(*) FILTER (WHERE liked = 'true') AS l, count(*) FILTER (WHERE disliked = 'true') AS d
  FROM k WHERE rn = 1 GROUP BY commentId
)
SELECT s.commentId AS comment_id, s.likes AS stored_likes, CAST(coalesce(c.l, 0) AS BIGINT) AS counted_likes,
       s.dislikes AS stored_dislikes, CAST(coalesce(c.d, 0) AS BIGINT) AS counted_dislikes
FROM s LEFT JOIN c ON c.commentId = s.commentId
WHERE s.rn = 1 AND NOT coalesce(s.likes = coalesce(c.l, 0) AND s.dislikes = coalesce(c.d, 0), false)
"""
