"""Readers for the four raw exports of the happiness app.

The exports keep the source's camel-case column names.  Each table is read by
column name with a declared schema, so extra columns in a file are ignored
and only the columns an analysis uses reach the Parquet scan (column pruning
happens because every reader returns a lazy DataFrame).

Normalization renames columns to snake case and converts types without
dropping, merging or reordering rows:

* status and reaction flags: exactly ``'true'`` -> true, exactly ``'false'`` ->
  false, any other text (``'TRUE'``, ``' true'``, NULL, ...) -> NULL;
* ids that cannot be read as integers become NULL (``try_cast``), so the
  validity filter ``employee > 0`` drops them instead of failing the job.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.functions.columns import flag_from_text

# File names of the four raw exports.
RAW_TABLES = ("churn", "votes", "comments", "comment_interactions")

# Declared schemas of the raw exports, the reaction log and the comments' votes, by raw column name.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "churn": T.StructType(
        [
            T.StructField("companyAlias", T.StringType()),
            T.StructField("employee", T.LongType()),
            T.StructField("numVotes", T.LongType()),
            T.StructField("stillExists", T.StringType()),
            T.StructField("lastParticipationDate", T.TimestampType()),
        ]
    ),
    "votes": T.StructType(
        [
            T.StructField("companyAlias", T.StringType()),
            T.StructField("employee", T.LongType()),
            T.StructField("vote", T.IntegerType()),
            T.StructField("voteDate", T.TimestampType()),
        ]
    ),
    "comments": T.StructType(
        [
            T.StructField("companyAlias", T.StringType()),
            T.StructField("employee", T.LongType()),
            T.StructField("commentId", T.StringType()),
            T.StructField("likes", T.LongType()),
            T.StructField("dislikes", T.LongType()),
            T.StructField("txt", T.StringType()),
            T.StructField("commentDate", T.TimestampType()),
        ]
    ),
    "comment_interactions": T.StructType(
        [
            T.StructField("companyAlias", T.StringType()),
            T.StructField("employee", T.LongType()),
            T.StructField("commentId", T.StringType()),
            T.StructField("liked", T.StringType()),
            T.StructField("disliked", T.StringType()),
        ]
    ),
    "reaction_log": T.StructType(
        [
            T.StructField("companyAlias", T.StringType()),
            T.StructField("employee", T.LongType()),
            T.StructField("commentId", T.StringType()),
            T.StructField("reactedAt", T.LongType()),
        ]
    ),
    "comment_votes": T.StructType(
        [
            T.StructField("companyAlias", T.StringType()),
            T.StructField("employee", T.LongType()),
            T.StructField("commentId", T.StringType()),
            T.StructField("voteDate", T.TimestampType()),
        ]
    ),
}


def read_raw(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw export with its declared schema.

    ``fmt`` is ``"parquet"`` (the default) or ``"csv"``: comma-separated text
    with a header row, in which quoted values may hold commas, line breaks and
    doubled quotes.  An empty value is NULL, a quoted empty one is an empty
    text.  Where a column's stored type is not the declared type it is
    converted with ``try_cast``, so a value that cannot be parsed becomes NULL
    instead of failing the read.  A missing column is NULL.
    """
    schema = RAW_SCHEMAS[table]
    if fmt == "parquet":
        stored = spark.read.parquet(path)
    elif fmt == "csv":
        empty = uuid.uuid4().hex  # the reader can't return an empty text itself
        stored = spark.read.options(header=True, multiLine=True, escape='"', lineSep="\n", emptyValue=empty).csv(path)
        stored = stored.select(*(F.when(F.col(f"`{c}`") != empty, F.col(f"`{c}`")).when(F.col(f"`{c}`") == empty, "").alias(c)
                                 for c in stored.columns))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    types = dict(zip(stored.columns, (f.dataType for f in stored.schema.fields)))

    def column(f: T.StructField):
        if f.name not in types:
            return F.lit(None).cast(f.dataType).alias(f.name)
        return F.col(f.name) if types[f.name] == f.dataType else F.col(f.name).try_cast(f.dataType).alias(f.name)

    return stored.select(*map(column, schema.fields))


def normalize_roster(churn: DataFrame) -> DataFrame:
    """churn -> company, employee, num_votes, stayed, last_participation_date."""
    return churn.select(
        F.col("companyAlias").alias("company"),
        F.col("employee").try_cast("bigint").alias("employee"),
        F.col("numVotes").try_cast("bigint").alias("num_votes"),
        flag_from_text("stillExists").alias("stayed"),
        F.col("lastParticipationDate").alias("last_participation_date"),
    )


def normalize_votes(votes: DataFrame) -> DataFrame:
    """votes -> company, employee, vote, vote_date."""
    return votes.select(
        F.col("companyAlias").alias("company"),
        F.col("employee").try_cast("bigint").alias("employee"),
        F.col("vote").try_cast("int").alias("vote"),
        F.col("voteDate").alias("vote_date"),
    )


def normalize_comments(comments: DataFrame) -> DataFrame:
    """comments -> company, employee, comment_id, likes, dislikes, txt, comment_date."""
    return comments.select(
        F.col("companyAlias").alias("company"),
        F.col("employee").try_cast("bigint").alias("employee"),
        F.col("commentId").alias("comment_id"),
        F.col("likes").try_cast("bigint").alias("likes"),
        F.col("dislikes").try_cast("bigint").alias("dislikes"),
        F.col("txt"),
        F.col("commentDate").alias("comment_date"),
    )


def normalize_reactions(interactions: DataFrame) -> DataFrame:
    """comment_interactions -> company, employee, comment_id, liked, disliked."""
    return interactions.select(
        F.col("companyAlias").alias("company"),
        F.col("employee").try_cast("bigint").alias("employee"),
        F.col("commentId").alias("comment_id"),
        flag_from_text("liked").alias("liked"),
        flag_from_text("disliked").alias("disliked"),
    )


def load_reaction_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """reaction_log -> company, employee, comment_id, reacted_at (whole seconds since 1970 UTC)."""
    log = read_raw(spark, os.path.join(base_dir, "reaction_log.parquet"), "reaction_log")
    return log.toDF("company", "employee", "comment_id", "reacted_at")


def load_comment_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """comment_votes -> company, employee, comment_id, vote_date (when the vote that the comment explains was cast)."""
    links = read_raw(spark, os.path.join(base_dir, "comment_votes.parquet"), "comment_votes")
    return links.toDF("company", "employee", "comment_id", "vote_date")


_NORMALIZERS = {
    "churn": normalize_roster,
    "votes": normalize_votes,
    "comments": normalize_comments,
    "comment_interactions": normalize_reactions,
}


def normalize(table: str, raw: DataFrame) -> DataFrame:
    """Normalize a raw export by its raw table name."""
    return _NORMALIZERS[table](raw)


@dataclass(frozen=True)
class Tables:
    """The four normalized tables of one export (lazy DataFrames)."""

    roster: DataFrame
    votes: DataFrame
    comments: DataFrame
    reactions: DataFrame


class StoredTables:
    """The four normalized tables of one export folder, each opened when it is first used."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self._source = spark, base_dir, fmt

    def _load(self, name: str) -> DataFrame:
        spark, base_dir, fmt = self._source
        ext = "parquet" if fmt == "parquet" else "csv"
        return normalize(name, read_raw(spark, os.path.join(base_dir, f"{name}.{ext}"), name, fmt))

    @cached_property
    def roster(self) -> DataFrame:
        return self._load("churn")

    @cached_property
    def votes(self) -> DataFrame:
        return self._load("votes")

    @cached_property
    def comments(self) -> DataFrame:
        return self._load("comments")

    @cached_property
    def reactions(self) -> DataFrame:
        return self._load("comment_interactions")


def load_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> StoredTables:
    """Read and normalize the four exports found in ``base_dir``.

    Files are expected as ``<base_dir>/<raw table name>.parquet`` (or ``.csv``).
    A table that is never used is never opened.
    """
    return StoredTables(spark, base_dir, fmt)
