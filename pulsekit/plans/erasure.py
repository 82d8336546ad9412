"""Storing the raw tables without the data of people who left long ago.

The job writes new tables that never held a row of those people, so nothing
of theirs is left in any file it made.  The tables it read stay as they are;
whoever owns them can drop them once the new ones are in use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.columns import is_valid
from pulsekit.operators.storage import write_table
from pulsekit.operators.timeline import MICROS_PER_DAY
from pulsekit.session import scratch_folder

#: Every table that holds data of single people.
TABLES = ("churn", "votes", "comments", "comment_interactions", "reaction_log", "comment_votes")
KEEP_DAYS = 365


def long_gone(churn: DataFrame, keep_days: int = KEEP_DAYS) -> DataFrame:
    """gone_company, gone_employee: people who quit and last took part over ``keep_days`` before the newest date in ``churn``."""
    taken_part = F.unix_micros(F.col("lastParticipationDate").cast("timestamp"))  # stored with or without a time zone
    newest = churn.agg(F.max(taken_part)).first()[0]
    people = churn.where(F.col("companyAlias").isNotNull() & is_valid()).groupBy(
        F.col("companyAlias").alias("gone_company"), F.col("employee").alias("gone_employee")).agg(
            F.bool_or(F.col("stillExists") == "false").alias("quit"), F.max(taken_part).alias("last"))
    return people.where(F.col("quit") & (F.col("last") < F.lit(newest) - keep_days * MICROS_PER_DAY)).drop("quit", "last")


def erase_former_employees(spark: SparkSession, base_dir: str, target: str, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Write all tables below ``base_dir`` to ``target`` without the rows of people who are long gone.

    All other rows stay as they are, repeats and rows without a person
    included.  Output, per table: table_name, n_rows, n_erased, n_kept.
    """
    gone = long_gone(spark.read.parquet(os.path.join(base_dir, "churn.parquet")), keep_days)
    counts = []
    for name in TABLES:
        rows = spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
        path = os.path.join(target, f"{name}.parquet")
        theirs = (F.col("companyAlias") == F.col("gone_company")) & (F.col("employee") == F.col("gone_employee"))
        write_table(rows.join(gone, theirs, "left_anti"), path)
        before, kept = rows.count(), spark.read.parquet(path).count()
        counts.append((name, before, before - kept, kept))
    return spark.createDataFrame(counts, "table_name string, n_rows long, n_erased long, n_kept long")


def run_erase_former_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return erase_former_employees(spark, base_dir, scratch_folder(spark, "without-former-employees"))


_COUNTS = """SELECT '{0}' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE g.e IS NOT NULL) AS n_erased,
       count(*) FILTER (WHERE g.e IS NULL) AS n_kept
FROM {0} t LEFT JOIN g ON t.companyAlias = g.c AND t.employee = g.e"""

ERASED_ROWS_SQL = f"""
WITH g AS (SELECT companyAlias AS c, employee AS e FROM churn WHERE companyAlias IS NOT NULL AND employee > 0 GROUP BY 1, 2
           HAVING bool_or(stillExists = 'false')
              AND max(lastParticipationDate) < (SELECT max(lastParticipationDate) FROM churn) - INTERVAL {KEEP_DAYS} DAY)
{" UNION ALL ".join(_COUNTS.format(name) for name in TABLES)}
"""
