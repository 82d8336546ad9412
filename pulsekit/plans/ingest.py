"""Getting the raw exports into analysis shape: ingest, validate, deduplicate, merge.

These jobs write tables.  Each takes an output folder and never replaces a
table in it; a rerun after a stop takes a new folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.operators.cohorts import keep_comment_copy, kept_reaction_exact
from pulsekit.operators.storage import VersionedTable, write_table
from pulsekit.plans.roster import resolve_roster
from pulsekit.session import scratch_folder
from pulsekit.sources.raw import RAW_TABLES, normalize, read_raw

NORMALIZED_NAMES = {
    "churn": "roster",
    "votes": "votes",
    "comments": "comments",
    "comment_interactions": "reactions",
}

_FLAG_COLUMNS = {"churn": ["stayed"], "comment_interactions": ["liked", "disliked"]}


def ingest_raw_tables(spark: SparkSession, base_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the four exports with declared schemas, write them normalized, and summarize.

    Every raw row is written (no filter, no deduplication).  The summary has
    one row per raw table: its row count and the rows whose flag columns are
    NULL after mapping (text other than exactly 'true'/'false').
    """
    parts = []
    ext = "parquet" if fmt == "parquet" else "csv"
    for name in RAW_TABLES:
        raw = read_raw(spark, os.path.join(base_dir, f"{name}.{ext}"), name, fmt)
        target = os.path.join(out_dir, NORMALIZED_NAMES[name])
        write_table(normalize(name, raw), target)
        written = spark.read.parquet(target)
        flags = _FLAG_COLUMNS.get(name, [])
        null_flag = F.lit(False)
        for c in flags:
            null_flag = null_flag | F.col(c).isNull()
        parts.append(
            written.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(null_flag).alias("n_null_flags"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_ingested(spark: SparkSession, out_dir: str):
    """Read back the normalized tables written by :func:`ingest_raw_tables`."""
    from pulsekit.sources.raw import Tables

    return Tables(
        roster=spark.read.parquet(os.path.join(out_dir, "roster")),
        votes=spark.read.parquet(os.path.join(out_dir, "votes")),
        comments=spark.read.parquet(os.path.join(out_dir, "comments")),
        reactions=spark.read.parquet(os.path.join(out_dir, "reactions")),
    )


# The fixed list of validation checks, by raw table.
VALIDATION_CHECKS = (
    ("churn", "bad_employee"),
    ("churn", "null_company"),
    ("churn", "bad_status"),
    ("churn", "null_num_votes"),
    ("churn", "repeated_row"),
    ("churn", "conflicting_status"),
    ("votes", "bad_employee"),
    ("votes", "bad_vote"),
    ("votes", "repeated_row"),
    ("comments", "bad_employee"),
    ("comments", "null_counts"),
    ("comments", "repeated_row"),
    ("comments", "multi_author"),
    ("comment_interactions", "bad_employee"),
    ("comment_interactions", "bad_flag"),
    ("comment_interactions", "both_or_neither"),
    ("comment_interactions", "null_comment"),
    ("comment_interactions", "repeated_row"),
    ("comment_interactions", "unknown_comment"),
)


def _exact_flag(c: str):
    return F.col(c).isin("true", "false")


def _row_checks(table: str):
    """Per-row checks: (check name, predicate over raw columns)."""
    bad_employee = F.col("employee").isNull() | (F.col("employee") <= 0)
    if table == "churn":
        return [
            ("bad_employee", bad_employee),
            ("null_company", F.col("companyAlias").isNull()),
            ("bad_status", ~F.coalesce(_exact_flag("stillExists"), F.lit(False))),
            ("null_num_votes", F.col("numVotes").isNull()),
        ]
    if table == "votes":
        return [
            ("bad_employee", bad_employee),
            ("bad_vote", ~F.coalesce(F.col("vote").between(1, 4), F.lit(False))),
        ]
    if table == "comments":
        return [
            ("bad_employee", bad_employee),
            ("null_counts", F.col("likes").isNull() | F.col("dislikes").isNull()),
        ]
    liked_t = F.coalesce(F.col("liked") == "true", F.lit(False))
    disliked_t = F.coalesce(F.col("disliked") == "true", F.lit(False))
    liked_f = F.coalesce(F.col("liked") == "false", F.lit(False))
    disliked_f = F.coalesce(F.col("disliked") == "false", F.lit(False))
    return [
        ("bad_employee", bad_employee),
        ("bad_flag", ~F.coalesce(_exact_flag("liked") & _exact_flag("disliked"), F.lit(False))),
        ("both_or_neither", (liked_t & disliked_t) | (liked_f & disliked_f)),
        ("null_comment", F.col("commentId").isNull()),
    ]


def _quarantine_rows(raw: DataFrame, table: str, check: str, n_rows: str | None = None) -> DataFrame:
    cols = [c for c in raw.columns if c != n_rows]
    return raw.select(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check"),
        F.to_json(F.struct(*cols)).alias("row"),
        (F.col(n_rows).cast("bigint") if n_rows is not None else F.lit(1).cast("bigint")).alias("n_rows"),
    )


def validate_raw_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count rule failures per table and check; set failing rows aside.

    Per-row checks are one pass per table.  Repeated rows are found
    by grouping on all columns (NULLs compare equal); the quarantine keeps one
    copy of each repeated row with the number of surplus copies, so a row
    repeated millions of times is still one record.  Set-based checks
    (conflicting statuses, comments under several authors, reactions to
    unknown comments) are aggregates and semi/anti joins.

    When ``out_dir`` is given, failing rows go to ``<out_dir>/quarantine``
    (table_name, check, row as JSON, n_rows) and the summary to
    ``<out_dir>/report``.
    """
    raws = {t: read_raw(spark, os.path.join(base_dir, f"{t}.parquet"), t) for t in RAW_TABLES}
    counts = []
    quarantine = []
    for table, raw in raws.items():
        checks = _row_checks(table)
        counts.append(
            raw.select(
                F.explode(
                    F.array(*[F.struct(F.lit(name).alias("check"), F.when(p, 1).otherwise(0).alias("f"))
                              for name, p in checks])
                ).alias("x")
            ).select(F.lit(table).alias("table_name"), "x.check", "x.f")
            .groupBy("table_name", "check").agg(F.sum("f").cast("bigint").alias("n_failed"))
        )
        # one pass over the table sets aside every failing row with the names of the checks it fails
        failed = F.filter(F.array(*[F.when(p, F.lit(name)) for name, p in checks]), lambda x: x.isNotNull())
        flagged = raw.select(F.to_json(F.struct(*raw.columns)).alias("row"), failed.alias("_checks")).where(
            F.size("_checks") > 0
        )
        quarantine.append(flagged.select(
            F.lit(table).alias("table_name"), F.explode("_checks").alias("check"), "row",
            F.lit(1).cast("bigint").alias("n_rows"),
        ))
        grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        counts.append(grouped.agg(F.lit(table).alias("table_name"), F.lit("repeated_row").alias("check"),
                                  F.sum(F.col("_n") - 1).cast("bigint").alias("n_failed")))
        quarantine.append(_quarantine_rows(grouped.withColumn("_n", F.col("_n") - 1), table, "repeated_row", "_n"))

    churn = raws["churn"]
    per_person = churn.where(F.col("employee") > 0).groupBy("companyAlias", "employee").agg(
        F.bool_or(F.col("stillExists") == "true").alias("_t"),
        F.bool_or(F.col("stillExists") == "false").alias("_f"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_t") & F.col("_f"))
    counts.append(per_person.agg(F.lit("churn").alias("table_name"), F.lit("conflicting_status").alias("check"),
                                 F.sum("_n").cast("bigint").alias("n_failed")))
    conflicted = churn.alias("r").join(
        per_person.alias("p"),
        F.col("r.companyAlias").eqNullSafe(F.col("p.companyAlias")) & (F.col("r.employee") == F.col("p.employee")),
        "left_semi",
    )
    quarantine.append(_quarantine_rows(conflicted, "churn", "conflicting_status"))

    comments = raws["comments"]
    per_author = comments.where(F.col("commentId").isNotNull()).groupBy("commentId", "companyAlias", "employee").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_id = per_author.groupBy("commentId").agg(F.count(F.lit(1)).alias("_a"), F.sum("_n").alias("_n")).where(
        F.col("_a") > 1
    )
    counts.append(per_id.agg(F.lit("comments").alias("table_name"), F.lit("multi_author").alias("check"),
                             F.sum("_n").cast("bigint").alias("n_failed")))
    quarantine.append(_quarantine_rows(comments.join(per_id.select("commentId"), "commentId", "left_semi")
                                       .select(*comments.columns), "comments", "multi_author"))

    ci = raws["comment_interactions"]
    known = comments.select("commentId").where(F.col("commentId").isNotNull()).distinct()
    unknown = ci.where(F.col("commentId").isNotNull()).join(known, "commentId", "left_anti").select(*ci.columns)
    counts.append(unknown.agg(F.lit("comment_interactions").alias("table_name"),
                              F.lit("unknown_comment").alias("check"), F.count(F.lit(1)).alias("n_failed")))
    quarantine.append(_quarantine_rows(unknown, "comment_interactions", "unknown_comment"))

    found = counts[0]
    for c in counts[1:]:
        found = found.unionByName(c)
    seed = spark.range(1).select(
        F.explode(F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("check"))
                            for t, c in VALIDATION_CHECKS])).alias("x")
    ).select("x.table_name", "x.check", F.lit(0).cast("bigint").alias("n_failed"))
    if out_dir is not None:
        q = quarantine[0]
        for part in quarantine[1:]:
            q = q.unionByName(part)
        write_table(q, os.path.join(out_dir, "quarantine"))
        # every failing row is in the quarantine with its weight, so the
        # summary is read back from it instead of scanning the exports again
        found = spark.read.parquet(os.path.join(out_dir, "quarantine")).groupBy("table_name", "check").agg(
            F.sum("n_rows").cast("bigint").alias("n_failed")
        )
    summary = found.unionByName(seed).groupBy("table_name", "check").agg(
        F.coalesce(F.sum("n_failed"), F.lit(0)).cast("bigint").alias("n_failed")
    )
    if out_dir is not None:
        write_table(summary, os.path.join(out_dir, "report"))
        return spark.read.parquet(os.path.join(out_dir, "report"))
    return summary


def dedupe_comments(comments: DataFrame) -> DataFrame:
    """One whole row per non-NULL comment id (most likes, then dislikes, then smallest author), with n_copies."""
    copies = comments.where(F.col("comment_id").isNotNull()).groupBy("comment_id").agg(
        F.count(F.lit(1)).alias("n_copies")
    )
    kept = keep_comment_copy(comments)
    return kept.join(copies, "comment_id").select(
        "comment_id", "company", "employee", "likes", "dislikes", "txt", "comment_date", "n_copies"
    )


def dedupe_reactions(reactions: DataFrame) -> DataFrame:
    """One reaction per (company, employee, comment_id): liked true > false > NULL, then disliked likewise."""
    return kept_reaction_exact(reactions, ["company", "employee", "comment_id"]).select(
        "company", "employee", "comment_id", "liked", "disliked", "n_copies"
    )


def _status_rank():
    return (
        F.when(F.col("stillExists") == "false", F.lit(3))
        .when(F.col("stillExists") == "true", F.lit(2))
        .when(F.col("stillExists").isNotNull(), F.lit(1))
        .otherwise(F.lit(0))
    )


SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("employee", T.LongType()),
        T.StructField("stayed", T.BooleanType()),
        T.StructField("num_votes", T.LongType()),
        T.StructField("last_participation", T.TimestampType()),
        T.StructField("status_rank", T.IntegerType()),
    ]
)


def snapshot_rows(churn_raw: DataFrame) -> DataFrame:
    """Raw roster rows of valid persons in the person-table layout (with their status rank)."""
    return churn_raw.where(F.col("employee") > 0).select(
        F.col("companyAlias").alias("company"),
        F.col("employee"),
        F.when(F.col("stillExists") == "true", F.lit(True)).when(F.col("stillExists") == "false", F.lit(False))
        .alias("stayed"),
        F.col("numVotes").alias("num_votes"),
        F.col("lastParticipationDate").alias("last_participation"),
        _status_rank().alias("status_rank"),
    )


def merge_latest_state(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge person rows by key, keeping each key's latest known state.

    The kept row is the one with the latest last_participation (NULL
    earliest), then the highest status rank (quit, stayed, other text, NULL),
    then the larger num_votes (NULL smallest).  Picking a maximum is
    associative, commutative and idempotent, so any batch order or split, and
    any re-application, leaves the same table.
    """
    rows = batch if current is None else current.unionByName(batch)
    # One maximum per key over a struct of the ordering columns followed by
    # the payload: a NULL field sorts lowest, as the ordering requires.
    best = rows.groupBy("company", "employee").agg(
        F.max(F.struct("last_participation", "status_rank", "num_votes", "stayed")).alias("b")
    )
    return best.select(
        "company", "employee", F.col("b.stayed").alias("stayed"), F.col("b.num_votes").alias("num_votes"),
        F.col("b.last_participation").alias("last_participation"), F.col("b.status_rank").alias("status_rank"),
    )


def roster_snapshot_upsert(spark: SparkSession, churn_raw: DataFrame, table_path: str) -> DataFrame:
    """Merge a batch of raw roster rows into the stored person table at ``table_path``.

    Returns the new committed state (company, employee, stayed, num_votes,
    last_participation).
    """
    table = VersionedTable(spark, table_path)
    merged = merge_latest_state(table.read(SNAPSHOT_SCHEMA), snapshot_rows(churn_raw))
    table.commit(merged)
    return table.read(SNAPSHOT_SCHEMA).select("company", "employee", "stayed", "num_votes", "last_participation")


# ---------------------------------------------------------------------------
# Entry points over an export folder.  Jobs that must write take their output
# folder below the session's checkpoint folder.


def run_ingest_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_raw_tables(spark, base_dir, scratch_folder(spark, "ingest"))


def run_validate_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_raw_tables(spark, base_dir, scratch_folder(spark, "validation"))


def run_resolve_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    from pulsekit.sources.raw import load_tables

    target = os.path.join(scratch_folder(spark, "resolved-roster"), "roster")
    write_table(resolve_roster(load_tables(spark, base_dir).roster), target)
    return spark.read.parquet(target)


def run_dedupe_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    from pulsekit.sources.raw import load_tables

    target = os.path.join(scratch_folder(spark, "dedupe-comments"), "comments")
    write_table(dedupe_comments(load_tables(spark, base_dir).comments), target)
    return spark.read.parquet(target)


def run_dedupe_reactions(spark: SparkSession, base_dir: str) -> DataFrame:
    from pulsekit.sources.raw import load_tables

    target = os.path.join(scratch_folder(spark, "dedupe-reactions"), "reactions")
    write_table(dedupe_reactions(load_tables(spark, base_dir).reactions), target)
    return spark.read.parquet(target)


def run_roster_snapshot_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    churn = read_raw(spark, os.path.join(base_dir, "churn.parquet"), "churn")
    return roster_snapshot_upsert(spark, churn, os.path.join(scratch_folder(spark, "person-table"), "people"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

INGEST_SUMMARY_SQL = """
SELECT 'churn' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE stillExists IS NULL OR stillExists NOT IN ('true', 'false')) AS BIGINT) AS n_null_flags
FROM churn
UNION ALL SELECT 'votes', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM votes
UNION ALL SELECT 'comments', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM comments
UNION ALL SELECT 'comment_interactions', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE liked IS NULL OR liked NOT IN ('true', 'false')
                             OR disliked IS NULL OR disliked NOT IN ('true', 'false')) AS BIGINT)
FROM comment_interactions
"""

VALIDATION_SUMMARY_SQL = """
WITH
ch AS (SELECT * FROM churn), v AS (SELECT * FROM votes), c AS (SELECT * FROM comments),
i AS (SELECT * FROM comment_interactions),
conflict AS (
  SELECT companyAlias, employee, count(*) AS n FROM ch WHERE employee > 0 GROUP BY companyAlias, employee
  HAVING bool_or(stillExists = 'true') AND bool_or(stillExists = 'false')
),
authors AS (
  SELECT commentId, count(*) AS n FROM c WHERE commentId IS NOT NULL GROUP BY commentId
  HAVING count(DISTINCT (companyAlias, employee)) > 1
)
SELECT 'churn' AS table_name, 'bad_employee' AS "check",
       CAST(count(*) FILTER (WHERE employee IS NULL OR employee <= 0) AS BIGINT) AS n_failed FROM ch
UNION ALL SELECT 'churn', 'null_company', count(*) FILTER (WHERE companyAlias IS NULL) FROM ch
UNION ALL SELECT 'churn', 'bad_status',
  count(*) FILTER (WHERE stillExists IS NULL OR stillExists NOT IN ('true', 'false')) FROM ch
UNION ALL SELECT 'churn', 'null_num_votes', count(*) FILTER (WHERE numVotes IS NULL) FROM ch
UNION ALL SELECT 'churn', 'repeated_row', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM ch GROUP BY companyAlias, employee, numVotes, stillExists, lastParticipationDate)
UNION ALL SELECT 'churn', 'conflicting_status', coalesce(sum(n), 0) FROM conflict
UNION ALL SELECT 'votes', 'bad_employee', count(*) FILTER (WHERE employee IS NULL OR employee <= 0) FROM v
UNION ALL SELECT 'votes', 'bad_vote', count(*) FILTER (WHERE vote IS NULL OR vote NOT BETWEEN 1 AND 4) FROM v
UNION ALL SELECT 'votes', 'repeated_row', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM v GROUP BY companyAlias, employee, vote, voteDate)
UNION ALL SELECT 'comments', 'bad_employee', count(*) FILTER (WHERE employee IS NULL OR employee <= 0) FROM c
UNION ALL SELECT 'comments', 'null_counts', count(*) FILTER (WHERE likes IS NULL OR dislikes IS NULL) FROM c
UNION ALL SELECT 'comments', 'repeated_row', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM c GROUP BY companyAlias, employee, commentId, likes, dislikes, txt, commentDate)
UNION ALL SELECT 'comments', 'multi_author', coalesce(sum(n), 0) FROM authors
UNION ALL SELECT 'comment_interactions', 'bad_employee',
  count(*) FILTER (WHERE employee IS NULL OR employee <= 0) FROM i
UNION ALL SELECT 'comment_interactions', 'bad_flag',
  count(*) FILTER (WHERE liked IS NULL OR liked NOT IN ('true', 'false')
                   OR disliked IS NULL OR disliked NOT IN ('true', 'false')) FROM i
UNION ALL SELECT 'comment_interactions', 'both_or_neither',
  count(*) FILTER (WHERE (liked = 'true' AND disliked = 'true') OR (liked = 'false' AND disliked = 'false')) FROM i
UNION ALL SELECT 'comment_interactions', 'null_comment', count(*) FILTER (WHERE commentId IS NULL) FROM i
UNION ALL SELECT 'comment_interactions', 'repeated_row', coalesce(sum(n - 1), 0)
  FROM (SELECT count(*) AS n FROM i GROUP BY companyAlias, employee, commentId, liked, disliked)
UNION ALL SELECT 'comment_interactions', 'unknown_comment', count(*) FROM i
  WHERE commentId IS NOT NULL AND commentId NOT IN (SELECT commentId FROM c WHERE commentId IS NOT NULL)
"""

DEDUPED_COMMENTS_SQL = """
SELECT commentId AS comment_id, companyAlias AS company, employee, likes, dislikes, txt, commentDate AS comment_date,
       CAST(n_copies AS BIGINT) AS n_copies
FROM (
  SELECT *, count(*) OVER (PARTITION BY commentId) AS n_copies,
         row_number() OVER (PARTITION BY commentId ORDER BY likes DESC NULLS LAST, dislikes DESC NULLS LAST,
                            companyAlias ASC NULLS LAST, employee ASC NULLS LAST,
                            txt ASC NULLS LAST, commentDate ASC NULLS LAST) AS rn
  FROM comments WHERE commentId IS NOT NULL
) WHERE rn = 1
"""

RESOLVED_ROSTER_SQL = """
SELECT companyAlias AS company, employee,
       CASE WHEN bool_or(stillExists = 'false') THEN false WHEN bool_or(stillExists = 'true') THEN true END AS stayed,
       max(numVotes) AS num_votes, max(lastParticipationDate) AS last_participation,
       CAST(count(*) AS BIGINT) AS n_rows
FROM churn WHERE employee > 0 GROUP BY companyAlias, employee
"""

DEDUPED_REACTIONS_SQL = """
WITH r AS (
  SELECT companyAlias, employee, commentId,
         CASE WHEN liked = 'true' THEN true WHEN liked = 'false' THEN false END AS liked,
         CASE WHEN disliked = 'true' THEN true WHEN disliked = 'false' THEN false END AS disliked
  FROM comment_interactions
), k AS (
  SELECT *, count(*) OVER (PARTITION BY companyAlias, employee, commentId) AS n_copies,
         row_number() OVER (PARTITION BY companyAlias, employee, commentId
                            ORDER BY liked DESC NULLS LAST, disliked DESC NULLS LAST) AS rn
  FROM r
)
SELECT companyAlias AS company, employee, commentId AS comment_id, liked, disliked, CAST(n_copies AS BIGINT) AS n_copies
FROM k WHERE rn = 1
"""

PERSON_TABLE_SQL = """
WITH r AS (
  SELECT companyAlias, employee, numVotes, lastParticipationDate,
         CASE WHEN stillExists = 'true' THEN true WHEN stillExists = 'false' THEN false END AS stayed,
         CASE WHEN stillExists = 'false' THEN 3 WHEN stillExists = 'true' THEN 2
              WHEN stillExists IS NOT NULL THEN 1 ELSE 0 END AS status_rank
  FROM churn WHERE employee > 0
), k AS (
  SELECT *, row_number() OVER (PARTITION BY companyAlias, employee
                               ORDER BY lastParticipationDate DESC NULLS LAST, status_rank DESC,
                                        numVotes DESC NULLS LAST) AS rn
  FROM r
)
SELECT companyAlias AS company, employee, stayed, numVotes AS num_votes, lastParticipationDate AS last_participation
FROM k WHERE rn = 1
"""
