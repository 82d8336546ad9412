"""Which votes people go on to explain in a comment, and how colleagues receive the explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.columns import clean_vote, pct
from pulsekit.operators.cohorts import PERSON, keep_comment_copy, persons
from pulsekit.sources.raw import load_comment_votes, load_tables

#: The app has noted which vote a comment explains since this day (UTC).
LINKED_SINCE = "2016-01-01"


def explained_votes_by_status(roster: DataFrame, votes: DataFrame, comments: DataFrame, comment_votes: DataFrame) -> DataFrame:
    """By status and vote value: the share of votes explained, and the likes and dislikes of the explanations.

    Repeated votes and links count once.  A comment counts once per status and
    vote value, with the reception of its kept copy.
    Output: stayed, vote, n_votes, n_explained, pct_explained, n_comments,
    likes_per_comment, dislikes_per_comment.
    """
    since = F.unix_micros("vote_date") >= F.unix_date(F.lit(LINKED_SINCE).cast("date")).cast("long") * 86_400_000_000
    cast = votes.where(clean_vote() & since).select(*PERSON, "vote_date", "vote").distinct()
    cast = cast.join(persons(roster).where("stayed IS NOT NULL"), list(PERSON))
    links = comment_votes.dropna().select(*PERSON, "vote_date", "comment_id").distinct()
    linked = cast.join(links, [*PERSON, "vote_date"], "left")
    per_vote = linked.groupBy("stayed", "vote", *PERSON, "vote_date").agg(F.count("comment_id").alias("n"))
    totals = per_vote.groupBy("stayed", "vote").agg(F.count(F.lit(1)).alias("n_votes"), F.count_if(F.col("n") > 0).alias("n_explained"))
    kept = keep_comment_copy(comments.select(*PERSON, "comment_id", "likes", "dislikes")).select("comment_id", "likes", "dislikes")
    received = linked.where("comment_id IS NOT NULL").select("stayed", "vote", "comment_id").distinct().join(
        kept, "comment_id", "left").groupBy("stayed", "vote").agg(
            F.count(F.lit(1)).alias("n_comments"), F.avg("likes").alias("likes_per_comment"),
            F.avg("dislikes").alias("dislikes_per_comment"))
    return totals.join(received, ["stayed", "vote"], "left").select(
        "stayed", "vote", "n_votes", "n_explained", pct("n_explained", "n_votes").alias("pct_explained"),
        F.coalesce("n_comments", F.lit(0)).cast("long").alias("n_comments"), "likes_per_comment", "dislikes_per_comment")


def run_explained_votes_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return explained_votes_by_status(t.roster, t.votes, t.comments, load_comment_votes(spark, base_dir))


EXPLAINED_VOTES_BY_STATUS_SQL = f"""
WITH p AS (SELECT companyAlias AS c, employee AS e, NOT coalesce(bool_or(stillExists = 'false'), false) AS stayed
           FROM churn WHERE employee > 0 AND companyAlias IS NOT NULL GROUP BY 1, 2
           HAVING bool_or(stillExists = 'false') OR bool_or(stillExists = 'true')),
v AS (SELECT DISTINCT stayed, vote, c, e, voteDate AS d FROM votes JOIN p ON companyAlias = c AND employee = e
      WHERE vote BETWEEN 1 AND 4 AND voteDate >= TIMESTAMP '{LINKED_SINCE}'),
l AS (SELECT stayed, vote, c, e, d, commentId AS id FROM v JOIN comment_votes ON companyAlias = c AND employee = e AND voteDate = d
      WHERE commentId IS NOT NULL),
k AS (SELECT commentId AS id, likes, dislikes FROM comments WHERE commentId IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY commentId ORDER BY likes DESC NULLS LAST, dislikes DESC NULLS LAST,
                                 companyAlias NULLS LAST, employee NULLS LAST) = 1),
n AS (SELECT stayed, vote, count(*) AS n_votes FROM v GROUP BY ALL),
x AS (SELECT stayed, vote, count(DISTINCT (c, e, d)) AS n_explained FROM l GROUP BY ALL),
r AS (SELECT stayed, vote, count(*) AS n_comments, avg(likes) AS likes, avg(dislikes) AS dislikes
      FROM (SELECT DISTINCT stayed, vote, id FROM l) LEFT JOIN k USING (id) GROUP BY ALL)
SELECT stayed, vote, n_votes, coalesce(n_explained, 0) AS n_explained, 100.0::DOUBLE * coalesce(n_explained, 0) / n_votes AS pct_explained,
       coalesce(n_comments, 0) AS n_comments, likes AS likes_per_comment, dislikes AS dislikes_per_comment
FROM n LEFT JOIN x USING (stayed, vote) LEFT JOIN r USING (stayed, vote)
"""
