"""Cohort operators: who a person is, which status they have, who took part.

Every operator takes and returns lazy DataFrames and triggers no action.
Key columns are parameters, so the operators also serve other entity/status
problems (customers who churned, subscribers who cancelled).

Scale notes
-----------
* Status resolution and distinct counts are grouped aggregations on the full
  person key, so partial (map-side) aggregation shrinks the data before the
  shuffle and a very large company does not land in a single task.
* Per-company results are computed from per-person rows, never by windowing
  raw activity over a company alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.columns import is_valid

PERSON = ("company", "employee")


def valid_rows(df: DataFrame, employee: str = "employee") -> DataFrame:
    """Rows of real people: employee > 0 (drops placeholders and NULL ids)."""
    return df.where(is_valid(employee))


def status_from_rows(flag: str = "stayed") -> tuple[Column, Column]:
    """Aggregates telling whether any row says quit / any row says stayed."""
    return (
        F.bool_or(F.col(flag) == F.lit(False)).alias("_any_quit"),
        F.bool_or(F.col(flag) == F.lit(True)).alias("_any_stay"),
    )


def quit_wins(any_quit: str = "_any_quit", any_stay: str = "_any_stay") -> Column:
    """One status per person: false (quit) if any row says quit, else true if any says stayed."""
    return F.when(F.col(any_quit), F.lit(False)).when(F.col(any_stay), F.lit(True))


def resolve_status(roster: DataFrame, keys: Sequence[str] = PERSON, flag: str = "stayed",
                   extra: Iterable[Column] = ()) -> DataFrame:
    """One row per key with one status (quit wins), plus optional extra aggregates.

    Persons whose rows carry no recognizable status get NULL.  The input is
    expected to be filtered already (validity, voter, company list).
    """
    return (
        roster.groupBy(*keys)
        .agg(*status_from_rows(flag), *extra)
        .withColumn(flag, quit_wins())
        .drop("_any_quit", "_any_stay")
    )


def persons(roster: DataFrame) -> DataFrame:
    """Valid persons of the roster with their resolved status (company, employee, stayed)."""
    return resolve_status(valid_rows(roster).select("company", "employee", "stayed"))


def keep_one(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one whole row per group: the first by ``order_by``.

    ``row_number() == 1`` is planned with a partial WindowGroupLimit before the
    shuffle, so even a group holding a large share of the rows reaches its
    final task already reduced to one row per map partition.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def comment_order() -> list[Column]:
    """Kept comment copy: most likes, then most dislikes, then smallest company and employee; NULLs last."""
    return [
        F.col("likes").desc_nulls_last(),
        F.col("dislikes").desc_nulls_last(),
        F.col("company").asc_nulls_last(),
        F.col("employee").asc_nulls_last(),
    ]


def keep_comment_copy(comments: DataFrame) -> DataFrame:
    """One whole row per non-NULL comment_id, chosen by ``comment_order()``.

    Copies that tie on the ordering can still differ in text or date; those
    ties are broken by the smallest text, then the earliest date, so the kept
    row is always the same.
    """
    order = comment_order() + [F.col(c).asc_nulls_last() for c in ("txt", "comment_date") if c in comments.columns]
    return keep_one(comments.where(F.col("comment_id").isNotNull()), ["comment_id"], order)


def comment_authors(comments: DataFrame) -> DataFrame:
    """The author (company, employee) of each comment id, from its kept copy."""
    return keep_comment_copy(comments.select("company", "employee", "comment_id", "likes", "dislikes")).select(
        "comment_id", F.col("company").alias("author_company"), F.col("employee").alias("author_employee")
    )


def kept_reaction_flags(reactions: DataFrame, keys: Sequence[str], near: Sequence[str] | None = None) -> DataFrame:
    """One reaction per group, preferring a like, then a dislike.

    Among a group's rows the kept one has liked = true if any row has it; among
    those candidates it has disliked = true if any of them has it.  Expressed
    as plain boolean aggregates over rows that were dealt out by group, or by
    the keys ``near`` alone, if the result is grouped by them next.
    Output: keys, liked (boolean), disliked (boolean), n_copies.
    """
    liked_true = F.coalesce(F.col("liked"), F.lit(False))
    disliked_true = F.coalesce(F.col("disliked"), F.lit(False))
    return (
        reactions.repartition(*(near or keys)).groupBy(*keys)
        .agg(
            F.bool_or(liked_true).alias("_lt"),
            F.bool_or(liked_true & disliked_true).alias("_lt_dt"),
            F.bool_or(disliked_true).alias("_dt"),
            F.count(F.lit(1)).alias("n_copies"),
        )
        .select(
            *keys,
            F.col("_lt").alias("liked"),
            F.when(F.col("_lt"), F.col("_lt_dt")).otherwise(F.col("_dt")).alias("disliked"),
            "n_copies",
        )
    )


def kept_reaction_exact(reactions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One reaction per group: liked true before false before NULL, then disliked likewise.

    The two flags are ranked (true 2, false 1, NULL 0) and packed into one
    integer whose maximum picks the kept row, so the choice is an ordinary
    hash aggregate.  Output: keys, liked, disliked (nullable booleans), n_copies.
    """

    def rank(c: str) -> Column:
        return F.when(F.col(c), F.lit(2)).when(~F.col(c), F.lit(1)).otherwise(F.lit(0))

    def unrank(r: Column) -> Column:
        return F.when(r == 2, F.lit(True)).when(r == 1, F.lit(False))

    best = (
        reactions.repartition(*keys).groupBy(*keys)
        .agg(F.max(rank("liked") * 3 + rank("disliked")).alias("_best"), F.count(F.lit(1)).alias("n_copies"))
    )
    return best.select(
        *keys,
        unrank(F.floor(F.col("_best") / 3)).alias("liked"),
        unrank(F.col("_best") % 3).alias("disliked"),
        "n_copies",
    )


def count_distinct_keys(df: DataFrame, keys: Sequence[str] = PERSON) -> DataFrame:
    """Number of distinct key tuples (NULL is an ordinary key value) as one row.

    The result is NULL, not 0, when there is no row: it is the sum of
    per-group counts.  Distinct first (partial aggregation), then a global count.
    """
    n = df.select(*keys).distinct().agg(F.count(F.lit(1)).alias("n"))
    return n.select(F.when(F.col("n") > 0, F.col("n")).cast("bigint").alias("n"))


def key_multiplicity(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How many rows each key tuple has (NULLs are ordinary values): keys, n_rows.

    Most keys are rare.  Rows are therefore dealt out by key before they are
    counted; a task that counts what it reads would hold as many keys as a
    large, well compressed file has rows.
    """
    return df.select(*keys).repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def cohort_sizes(people: DataFrame, group: str = "company", flag: str = "stayed") -> DataFrame:
    """Quit and staying headcounts per group from one-row-per-person input."""
    return people.groupBy(group).agg(
        F.count_if(F.col(flag) == F.lit(False)).alias("n_quit"),
        F.count_if(F.col(flag) == F.lit(True)).alias("n_stay"),
    )


def restrict_companies(df: DataFrame, companies, column: str = "company") -> DataFrame:
    """Keep rows whose company is in ``companies`` (a list of ids or a DataFrame with a ``company`` column).

    A DataFrame list becomes a left semi join; the optimizer broadcasts it at
    run time when it is small (its measured size is checked by AQE) and
    shuffles otherwise.
    """
    if isinstance(companies, DataFrame):
        sel = companies.select(F.col("company").alias(column)).distinct()
        return df.join(sel, on=column, how="left_semi")
    return df.where(F.col(column).isin(list(companies)))


def participants(voter_rows: DataFrame, activity: DataFrame, keys: Sequence[str] = PERSON, flag: str = "stayed") -> DataFrame:
    """Each voter once per status, with ``active``: whether they appear in ``activity``.

    ``voter_rows`` are roster rows (already filtered); status is read per row,
    not resolved, so a person with both a quit and a stay row comes twice.
    ``activity`` is any table with the key columns.  It is reduced to distinct
    keys before the left join, so the join cannot fan out.
    """
    voters = voter_rows.select(*keys, flag).distinct()
    active = activity.select(*keys).distinct().withColumn("active", F.lit(True))
    return voters.join(active, on=list(keys), how="left").withColumn("active", F.coalesce("active", F.lit(False)))


def funnel(voter_rows: DataFrame, activity: DataFrame, keys: Sequence[str] = PERSON,
           group: str = "company", flag: str = "stayed") -> DataFrame:
    """Per group and status: voters and the share of them with any activity.

    A person with both a quit and a stay row counts in both cohorts.  The
    counts are plain ``count_if`` over distinct rows (no Expand).
    """
    joined = participants(voter_rows, activity, keys, flag)
    is_active = F.col("active")
    quit = F.col(flag) == F.lit(False)
    stay = F.col(flag) == F.lit(True)
    out = joined.groupBy(group).agg(
        F.count_if(quit).alias("voters_quit"),
        F.count_if(stay).alias("voters_stay"),
        F.count_if(quit & is_active).alias("active_quit"),
        F.count_if(stay & is_active).alias("active_stay"),
    )
    return out.select(
        group,
        "voters_quit",
        "voters_stay",
        "active_quit",
        "active_stay",
        F.try_divide(F.lit(100.0) * F.col("active_quit"), F.col("voters_quit")).alias("pct_quit"),
        F.try_divide(F.lit(100.0) * F.col("active_stay"), F.col("voters_stay")).alias("pct_stay"),
    )
