"""Alerts for regular voters who fall silent, kept up to date from a stream of votes.

Votes can arrive weeks late, so no state expires by a timer.  The votes are
stored by month, and each micro-batch works out anew the months in which its
votes can raise or disprove an alert, or in which an alert has become due.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.functions.columns import clean_vote, utc_day
from pulsekit.operators.cohorts import PERSON
from pulsekit.operators.timeline import MICROS_PER_DAY
from pulsekit.session import scratch_folder
from pulsekit.sources.raw import RAW_SCHEMAS, normalize_votes
from pulsekit.streaming.upsert import KeyedTable, month_of, run_until_caught_up, stream_source, with_persisted

#: A regular voter cast at least REGULAR_VOTES votes in RECENT_DAYS days; SILENT_DAYS without a vote raise an alert.
REGULAR_VOTES = 8
RECENT_DAYS = 30
SILENT_DAYS = 14

ALERTS = "company string, employee long, last_vote timestamp, n_recent long, alert_at timestamp"


def silences(votes: DataFrame, latest: int) -> DataFrame:
    """Alerts due by ``latest`` (epoch microseconds), from the votes of each person.

    ``votes`` has company, employee, t (epoch microseconds) and n, the votes
    that a row stands for.  Of several rows with the same instant only the last
    can raise an alert, since the others are followed at once.  A person may
    fall silent, return and fall silent again.
    """
    person = Window.partitionBy(*PERSON).orderBy("t")
    silent = SILENT_DAYS * MICROS_PER_DAY
    # recent votes are all so far less the older ones: both sums only grow, however many votes a person has
    so_far = F.sum("n").over(person.rangeBetween(Window.unboundedPreceding, 0))
    older = F.sum("n").over(person.rangeBetween(Window.unboundedPreceding, -RECENT_DAYS * MICROS_PER_DAY - 1))
    found = votes.select(*PERSON, "t", (so_far - F.coalesce(older, F.lit(0))).alias("n_recent"),
                         F.lead("t").over(person).alias("next"))
    return found.where(
        (F.col("n_recent") >= REGULAR_VOTES) & (F.col("t") + silent <= latest)
        & (F.col("next").isNull() | (F.col("next") > F.col("t") + silent))
    ).select(*PERSON, F.timestamp_micros("t").alias("last_vote"), "n_recent",
             F.timestamp_micros(F.col("t") + silent).alias("alert_at"))


def _months(start: int, end: int) -> set[int]:
    """The months (yyyymm) from one instant to another, in epoch microseconds."""
    first, last = (datetime.fromtimestamp(t // 1_000_000, UTC) for t in (start, end))
    return {m // 12 * 100 + m % 12 + 1 for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)}


def _month_limits(month: int) -> tuple[int, int]:
    """The first and last microsecond of a month (yyyymm)."""
    start = datetime(month // 100, month % 100, 1, tzinfo=UTC)
    end = (start + timedelta(days=31)).replace(day=1)
    return int(start.timestamp()) * 1_000_000, int(end.timestamp()) * 1_000_000 - 1


def silence_alerts_stream(spark: SparkSession, source: str, work_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the alerts up to date from a stream of vote files; return the current ones.

    Tables under ``work_dir``: ``votes`` (the clean votes, by micro-batch; a row
    can stand for ``n`` votes of a person at one instant), ``alerts`` (the
    result) and ``_checkpoint``.  The alerts are
    those that all votes so far would give had they arrived in time: late
    votes withdraw the alerts they disprove and add those they cause.  An
    alert is due once anyone has voted ``SILENT_DAYS`` after the person's last
    vote.  Votes without a date are ignored.  A micro-batch that runs again
    after a failure leaves the same tables.
    """
    votes = KeyedTable(spark, os.path.join(work_dir, "votes"), [*PERSON, "t", "batch"], "month")
    alerts = KeyedTable(spark, os.path.join(work_dir, "alerts"), [*PERSON, "last_vote"], "month",
                        month_of(utc_day("last_vote")))

    def latest_stored() -> int | None:
        month = votes.last_partition()
        return None if month is None else votes.read([month]).agg(F.max("t")).first()[0]

    def apply(batch: DataFrame, batch_id: int) -> None:
        def go(new: DataFrame) -> None:
            touched = new.groupBy("month").agg(F.min("t").alias("first"), F.max("t").alias("last")).collect()
            if not touched:
                return
            before = latest_stored()
            latest = max([r["last"] for r in touched] + ([] if before is None else [before]))
            # an alert depends on votes up to RECENT_DAYS before its last vote and SILENT_DAYS after it
            changed = set().union(*(_months(r["first"] - SILENT_DAYS * MICROS_PER_DAY, r["last"] + RECENT_DAYS * MICROS_PER_DAY)
                                    for r in touched))
            if before is not None:  # alerts that have become due since the last micro-batch
                changed |= _months(before - SILENT_DAYS * MICROS_PER_DAY, latest - SILENT_DAYS * MICROS_PER_DAY)
            limits = [_month_limits(m) for m in changed]
            needed = set().union(*(_months(a - RECENT_DAYS * MICROS_PER_DAY, b + SILENT_DAYS * MICROS_PER_DAY) for a, b in limits))
            stored = votes.read(sorted(needed))
            known = new.where(F.col("month").isin(sorted(needed)))
            if stored is not None:
                known = known.unionByName(stored.where(F.col("batch") != batch_id))
            found = silences(known, latest).withColumn("month", month_of(utc_day("last_vote")))
            alerts.replace(found.where(F.col("month").isin(sorted(changed))), sorted(changed))
            votes.upsert(new)  # last, so that a second attempt still finds which alerts have become due

        with_persisted(batch.select("*", F.lit(1).cast("long").alias("n"), F.lit(batch_id).cast("long").alias("batch"),
                                    month_of(utc_day(F.timestamp_micros("t"))).alias("month")), go)

    reader = spark.readStream.schema(RAW_SCHEMAS["votes"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    clean = normalize_votes(reader.parquet(source)).where(clean_vote() & F.col("vote_date").isNotNull())
    run_until_caught_up(clean.select(*PERSON, F.unix_micros("vote_date").alias("t")).writeStream.option(
        "checkpointLocation", os.path.join(work_dir, "_checkpoint")).foreachBatch(apply))
    current = alerts.read()
    return spark.createDataFrame([], ALERTS) if current is None else current.drop("month")


def run_silence_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return silence_alerts_stream(spark, stream_source(base_dir, "votes"), scratch_folder(spark, "silence-alerts"))


# The final result as a DuckDB statement.
SILENCE_ALERTS_SQL = f"""
WITH v AS (SELECT companyAlias, employee, voteDate FROM votes
           WHERE companyAlias IS NOT NULL AND employee > 0 AND vote BETWEEN 1 AND 4 AND voteDate IS NOT NULL),
r AS (SELECT *, count(*) OVER (PARTITION BY companyAlias, employee ORDER BY voteDate
                               RANGE BETWEEN INTERVAL {RECENT_DAYS} DAY PRECEDING AND CURRENT ROW) AS n_recent,
             count(*) OVER (PARTITION BY companyAlias, employee ORDER BY voteDate
                            RANGE BETWEEN CURRENT ROW AND INTERVAL {SILENT_DAYS} DAY FOLLOWING)
             - count(*) OVER (PARTITION BY companyAlias, employee, voteDate) AS n_after FROM v)
SELECT DISTINCT companyAlias AS company, employee, voteDate AS last_vote, CAST(n_recent AS BIGINT) AS n_recent,
       voteDate + INTERVAL {SILENT_DAYS} DAY AS alert_at
FROM r WHERE n_recent >= {REGULAR_VOTES} AND n_after = 0 AND voteDate + INTERVAL {SILENT_DAYS} DAY <= (SELECT max(voteDate) FROM v)
"""
