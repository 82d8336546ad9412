"""Per-person time lines: runs of consecutive days, activity spells, survival curves.

Votes are first reduced to one row per person and UTC day (count, earliest
and latest instant).  Because the app's history spans a fixed period, a
person has at most a few thousand such rows whatever the data size, so the
per-person windows below sort bounded groups; the reduction itself is a
partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.columns import utc_day

MICROS_PER_DAY = 86400 * 1_000_000


def person_days(events: DataFrame, keys: Sequence[str], ts: str, value: str | None = None) -> DataFrame:
    """One row per key and UTC day: n, first_us, last_us (epoch microseconds) and optional value sum."""
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.min(F.unix_micros(F.col(ts))).alias("first_us"),
        F.max(F.unix_micros(F.col(ts))).alias("last_us"),
    ]
    if value is not None:
        aggs.append(F.sum(value).alias("value_sum"))
    return events.groupBy(*keys, utc_day(ts).alias("day")).agg(*aggs)


def day_runs(days: DataFrame, keys: Sequence[str], day: str = "day") -> DataFrame:
    """Consecutive-day runs per key (gaps and islands): keys, run_start, run_end, run_days."""
    w = Window.partitionBy(*keys).orderBy(day)
    islands = days.select(*keys, day, F.date_sub(F.col(day), F.row_number().over(w)).alias("_island"))
    return islands.groupBy(*keys, "_island").agg(
        F.min(day).alias("run_start"), F.max(day).alias("run_end"), F.count(F.lit(1)).alias("run_days")
    ).drop("_island")


def spells(days: DataFrame, keys: Sequence[str], max_gap_us: int) -> DataFrame:
    """Activity spells: a new spell starts where the gap to the previous activity exceeds ``max_gap_us``.

    Input: person_days rows.  Output: keys, spell (1-based), first_us, last_us, n.
    A gap can only open between two active days, so day rows suffice.
    """
    w = Window.partitionBy(*keys).orderBy("day")
    flagged = days.select(
        *keys, "day", "n", "first_us", "last_us",
        F.when(
            F.lag("last_us").over(w).isNull() | ((F.col("first_us") - F.lag("last_us").over(w)) > F.lit(max_gap_us)),
            F.lit(1),
        ).otherwise(F.lit(0)).alias("_start"),
    )
    numbered = flagged.withColumn(
        "spell", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "spell").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.sum("n").alias("n")
    )


def kaplan_meier(subjects: DataFrame, time: str, event: str) -> DataFrame:
    """Kaplan-Meier survival from one row per subject (a time and an event flag).

    Subjects are first counted per time value (a partial aggregation); the
    curve is then computed over those per-time rows, whose number is bounded
    by the range of the time axis (days of a fixed history), with an
    unpartitioned running window.  Output: time, n_at_risk, n_events,
    survival, one row per time with at least one event.
    """
    per_time = subjects.groupBy(time).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(event)).alias("n_events")
    )
    at_risk = per_time.withColumn(
        "n_at_risk",
        F.sum("_n").over(Window.orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    ev = at_risk.where(F.col("n_events") > 0).withColumn(
        "_factor", F.lit(1.0) - F.col("n_events") / F.col("n_at_risk")
    )
    running = Window.orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # running product as exp(running sum of logs); a factor of 0 (everyone at
    # risk had the event) ends the curve at 0 for all later times
    ended = F.max((F.col("_factor") <= F.lit(0.0)).cast("int")).over(running) > 0
    product = F.exp(F.sum(F.when(F.col("_factor") > 0, F.log("_factor"))).over(running))
    return ev.select(
        time,
        F.col("n_at_risk").cast("bigint").alias("n_at_risk"),
        F.col("n_events").cast("bigint").alias("n_events"),
        F.when(ended, F.lit(0.0)).otherwise(product).alias("survival"),
    )


def exact_median(values: DataFrame, group: str, value: str, width: float, copies: str | None = None) -> DataFrame:
    """group, n (values) and median (exact; the mean of the middle two if n is even) of a numeric column.

    ``copies`` names a column with the number of times that a row's value
    counts, if that isn't once.  NULLs don't count: a group of NULLs has n = 0
    and no median.  Values are counted in ranges of ``width`` first.  Only the
    ranges that hold the middle are looked at value by value, so no task sees a
    group's values whole.
    """
    times = F.lit(1) if copies is None else F.col(copies)
    counts = values.groupBy(group, F.col(value).alias("v")).agg(
        F.sum(F.when(F.col(value).isNotNull(), times).otherwise(0)).alias("n"))
    # every row has a range, so that the join below needs no filter and both of its sides share one count of the values
    counts = counts.withColumn("range", F.coalesce(F.floor(F.col("v") / width), F.lit(0)))
    run = Window.partitionBy(group).orderBy("range")
    ranges = counts.groupBy(group, "range").agg(F.sum("n").alias("in_range")).select(
        group, "range", (F.sum("in_range").over(run) - F.col("in_range")).alias("before"), "in_range",
        F.sum("in_range").over(Window.partitionBy(group)).alias("total"))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = ranges.where((F.col("before") < high) & (F.col("before") + F.col("in_range") >= low)).drop("in_range")
    found = counts.join(middle, [group, "range"])
    within = Window.partitionBy(group, "range").orderBy("v")
    found = found.withColumn("upto", F.col("before") + F.sum("n").over(within)).withColumn("after", F.col("upto") - F.col("n"))

    def at(rank):
        return F.max(F.when((F.col("after") < rank) & (F.col("upto") >= rank), F.col("v")))

    return found.groupBy(group).agg(F.max("total").alias("n"), ((at(low) + at(high)) / 2).alias("median"))
