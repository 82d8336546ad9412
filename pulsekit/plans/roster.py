"""Roster quality and churn: counts, duplicates, statuses and eligible companies.

A person is (company, employee); employee numbers restart in every company.
Ids of 0 or below are placeholders.  A person's status is resolved with
"quit wins": quit if any of their rows says quit, else stayed if any says
stayed, else none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.columns import is_valid, pct
from pulsekit.operators.cohorts import (
    cohort_sizes,
    count_distinct_keys,
    key_multiplicity,
    persons,
    resolve_status,
    valid_rows,
)
from pulsekit.sources.raw import load_tables


def company_count(roster: DataFrame) -> DataFrame:
    """Distinct non-NULL companies over all roster rows, whatever the id or status."""
    return roster.agg(F.count_distinct("company").alias("n_companies"))


def roster_row_count(roster: DataFrame) -> DataFrame:
    """Valid roster rows, repeats included; NULL when there is none."""
    n = valid_rows(roster).agg(F.count(F.lit(1)).alias("n"))
    return n.select(F.when(F.col("n") > 0, F.col("n")).cast("bigint").alias("n_rows"))


def employee_count(roster: DataFrame) -> DataFrame:
    """Distinct valid persons (a number counts once per company); NULL when none."""
    return count_distinct_keys(valid_rows(roster)).select(F.col("n").alias("n_employees"))


def duplicate_employees(roster: DataFrame) -> DataFrame:
    """Valid persons with more than one roster row, sorted by company, employee, n_rows."""
    return (
        key_multiplicity(valid_rows(roster), ["company", "employee"])
        .where(F.col("n_rows") > 1)
        .orderBy(F.col("company").asc_nulls_last(), F.col("employee").asc_nulls_last(), "n_rows")
    )


def quit_count(roster: DataFrame) -> DataFrame:
    """Distinct valid persons with any row saying quit, even if another says stayed."""
    quit_rows = valid_rows(roster).where(F.col("stayed") == F.lit(False))
    return count_distinct_keys(quit_rows).select(F.col("n").alias("n_employees"))


def status_by_company(roster: DataFrame) -> DataFrame:
    """Quit and staying headcounts for every company with a valid person."""
    return cohort_sizes(persons(roster))


def churn_rate(roster: DataFrame) -> DataFrame:
    """Quit persons, all valid persons and the churn percentage (one row)."""
    n = persons(roster).agg(
        F.count_if(F.col("stayed") == F.lit(False)).alias("n_quit"),
        F.count(F.lit(1)).alias("n_employees"),
    )
    return n.select("n_quit", "n_employees", pct("n_quit", "n_employees").alias("churn_pct"))


def eligible_companies(roster: DataFrame, min_per_status: int = 10) -> DataFrame:
    """Companies with at least ``min_per_status`` quit and as many staying persons."""
    return status_by_company(roster).where(
        (F.col("n_quit") >= min_per_status) & (F.col("n_stay") >= min_per_status)
    )


def status_share_by_company(roster: DataFrame, min_per_status: int = 10) -> DataFrame:
    """Quit and stay shares of the headcount in each eligible company."""
    e = eligible_companies(roster, min_per_status)
    total = F.col("n_quit") + F.col("n_stay")
    return e.select("company", pct("n_quit", total).alias("pct_quit"), pct("n_stay", total).alias("pct_stay"))


def companies_without_leavers(roster: DataFrame) -> DataFrame:
    """Companies with valid persons but no leaver, against all non-NULL companies.

    One pass: per company, whether it has a valid row and a valid quit row,
    then one global aggregate.
    """
    per_company = roster.groupBy("company").agg(
        F.bool_or(is_valid("employee")).alias("_has_valid"),
        F.bool_or(is_valid("employee") & (F.col("stayed") == F.lit(False))).alias("_has_quit"),
    )
    return per_company.agg(
        F.count_if(F.col("_has_valid") & ~F.coalesce(F.col("_has_quit"), F.lit(False))).alias("n_without_leavers"),
        F.count_if(F.col("company").isNotNull()).alias("n_companies"),
    )


def resolve_roster(roster: DataFrame) -> DataFrame:
    """The cleaned roster: one row per valid person.

    stayed is resolved with quit wins; num_votes is the largest stored counter,
    last_participation the latest date, n_rows the person's roster rows.
    """
    return resolve_status(
        valid_rows(roster),
        extra=[
            F.max("num_votes").alias("num_votes"),
            F.max("last_participation_date").alias("last_participation"),
            F.count(F.lit(1)).alias("n_rows"),
        ],
    ).select("company", "employee", "stayed", "num_votes", "last_participation", "n_rows")


def duplicate_profile(roster: DataFrame, comments: DataFrame, reactions: DataFrame) -> DataFrame:
    """How often keys repeat in the roster, comment and reaction tables.

    For each table and multiplicity m: the number of keys seen exactly m times
    and the surplus rows they cause.  Only valid rows; NULLs are key values.
    """
    keys = ["company", "employee", "comment_id"]
    return profile_of_counts(roster, key_multiplicity(valid_rows(comments), keys), key_multiplicity(valid_rows(reactions), keys))


def profile_of_counts(roster: DataFrame, comment_counts: DataFrame, reaction_counts: DataFrame) -> DataFrame:
    """``duplicate_profile`` from the n_rows of each comment and reaction key, for callers that have counted them."""

    def profile(name: str, counts: DataFrame) -> DataFrame:
        return counts.groupBy("n_rows").agg(F.count(F.lit(1)).alias("n_keys")).select(
            F.lit(name).alias("table_name"),
            "n_rows",
            "n_keys",
            (F.col("n_keys") * (F.col("n_rows") - 1)).alias("n_surplus"),
        )

    return (
        profile("churn", key_multiplicity(valid_rows(roster), ["company", "employee"]))
        .unionByName(profile("comments", comment_counts))
        .unionByName(profile("comment_interactions", reaction_counts))
    )


# ---------------------------------------------------------------------------
# Entry points over an export folder.


def run_company_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return company_count(load_tables(spark, base_dir).roster)


def run_roster_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster_row_count(load_tables(spark, base_dir).roster)


def run_employee_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return employee_count(load_tables(spark, base_dir).roster)


def run_duplicate_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_employees(load_tables(spark, base_dir).roster)


def run_quit_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return quit_count(load_tables(spark, base_dir).roster)


def run_status_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_by_company(load_tables(spark, base_dir).roster)


def run_churn_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn_rate(load_tables(spark, base_dir).roster)


def run_eligible_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return eligible_companies(load_tables(spark, base_dir).roster)


def run_status_share_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_share_by_company(load_tables(spark, base_dir).roster)


def run_companies_without_leavers(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies_without_leavers(load_tables(spark, base_dir).roster)


def run_duplicate_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return duplicate_profile(t.roster, t.comments, t.reactions)


# ---------------------------------------------------------------------------
# Independent statements of the same results in DuckDB SQL over the raw
# exports (views churn, votes, comments, comment_interactions).

# Person status with quit wins, over valid roster rows.
PERSON_STATUS_SQL = """
SELECT companyAlias AS company, employee,
       CASE WHEN bool_or(stillExists = 'false') THEN false
            WHEN bool_or(stillExists = 'true') THEN true END AS stayed
FROM churn WHERE employee > 0
GROUP BY companyAlias, employee
"""

COMPANY_COUNT_SQL = "SELECT CAST(count(DISTINCT companyAlias) AS BIGINT) AS n_companies FROM churn"

ROSTER_ROW_COUNT_SQL = """
SELECT CAST(sum(n) AS BIGINT) AS n_rows
FROM (SELECT companyAlias, count(*) AS n FROM churn WHERE employee > 0 GROUP BY companyAlias)
"""

EMPLOYEE_COUNT_SQL = """
SELECT CAST(sum(n) AS BIGINT) AS n_employees
FROM (SELECT companyAlias, count(DISTINCT employee) AS n FROM churn WHERE employee > 0 GROUP BY companyAlias)
"""

DUPLICATE_EMPLOYEES_SQL = """
SELECT companyAlias AS company, employee, CAST(count(*) AS BIGINT) AS n_rows
FROM churn WHERE employee > 0
GROUP BY companyAlias, employee HAVING count(*) > 1
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3
"""

QUIT_COUNT_SQL = """
SELECT CAST(sum(n) AS BIGINT) AS n_employees
FROM (SELECT companyAlias, count(DISTINCT employee) AS n FROM churn
      WHERE employee > 0 AND stillExists = 'false' GROUP BY companyAlias)
"""

STATUS_BY_COMPANY_SQL = f"""
SELECT company, CAST(count(*) FILTER (WHERE stayed = false) AS BIGINT) AS n_quit,
       CAST(count(*) FILTER (WHERE stayed = true) AS BIGINT) AS n_stay
FROM ({PERSON_STATUS_SQL}) GROUP BY company
"""

CHURN_RATE_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE stayed = false) AS BIGINT) AS n_quit,
       CAST(count(*) AS BIGINT) AS n_employees,
       100.0::DOUBLE * count(*) FILTER (WHERE stayed = false) / nullif(count(*), 0) AS churn_pct
FROM ({PERSON_STATUS_SQL})
"""

ELIGIBLE_COMPANIES_SQL = f"""
SELECT * FROM ({STATUS_BY_COMPANY_SQL}) WHERE n_quit >= 10 AND n_stay >= 10
"""

STATUS_SHARE_BY_COMPANY_SQL = f"""
SELECT company, 100.0::DOUBLE * n_quit / (n_quit + n_stay) AS pct_quit, 100.0::DOUBLE * n_stay / (n_quit + n_stay) AS pct_stay
FROM ({ELIGIBLE_COMPANIES_SQL})
"""

COMPANIES_WITHOUT_LEAVERS_SQL = f"""
SELECT CAST((SELECT count(*) FROM ({STATUS_BY_COMPANY_SQL}) WHERE n_quit = 0) AS BIGINT) AS n_without_leavers,
       CAST((SELECT count(DISTINCT companyAlias) FROM churn) AS BIGINT) AS n_companies
"""

DUPLICATE_PROFILE_SQL = """
WITH k AS (
  SELECT 'churn' AS table_name, count(*) AS m FROM churn WHERE employee > 0 GROUP BY companyAlias, employee
  UNION ALL
  SELECT 'comments', count(*) FROM comments WHERE employee > 0 GROUP BY companyAlias, employee, commentId
  UNION ALL
  SELECT 'comment_interactions', count(*) FROM comment_interactions WHERE employee > 0
  GROUP BY companyAlias, employee, commentId
)
SELECT table_name, CAST(m AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_keys,
       CAST(count(*) * (m - 1) AS BIGINT) AS n_surplus
FROM k GROUP BY table_name, m
"""
