"""Which behaviours tell who leaves next: a proportional hazards model with measures that change every month.

Each leaver is compared with the colleagues who were still there at that
moment.  Only companies and months with a leaver say anything.  There, people
who stay through the month are at risk at every exit, so they are summed once.
The leavers, who are few, get running sums over those who leave no earlier.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.operators.cohorts import PERSON, valid_rows
from pulsekit.plans.person_months import DRIVERS, stored_features
from pulsekit.session import checkpoint_root, scratch_folder
from pulsekit.sources.raw import load_tables

STRATUM = ("company", "month")
#: Newton steps end when no coefficient moves further than this, or after this many.
SETTLED, MOST_STEPS = 1e-9, 60


def _exits(features: DataFrame, roster: DataFrame) -> DataFrame:
    """``features`` with the exact moment of each exit; null for months in which the person stayed."""
    ends = valid_rows(roster).groupBy(*PERSON).agg(F.max(F.unix_micros("last_participation_date")).alias("exit"))
    left = features.where("left_in_month").join(ends, list(PERSON))
    stayed = features.where("NOT left_in_month").withColumn("exit", F.lit(None).cast("long"))
    return left.unionByName(stayed)


def _likelihood(rows: DataFrame, coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood with its gradient and information matrix.

    ``rows`` has company, month, exit and x, the array of standardised measures.
    """
    k = len(coefficients)
    pairs = list(combinations_with_replacement(range(k), 2))
    # the coefficients stay one array, so that every step runs the same generated code
    weighted = F.zip_with("x", F.array(*map(F.lit, coefficients.tolist())), lambda x, b: x * b)
    score = F.aggregate(weighted, F.lit(0.0), lambda total, x: total + x)
    rows = rows.withColumn("score", score).withColumn("w", F.exp("score"))
    terms = {"s": F.col("w")} | {f"s{i}": F.col("w") * F.col("x")[i] for i in range(k)} | {
        f"s{i}_{j}": F.col("w") * F.col("x")[i] * F.col("x")[j] for i, j in pairs}
    staying = rows.where("exit IS NULL").groupBy(*STRATUM).agg(*(F.sum(t).alias(f"{name}_all") for name, t in terms.items()))
    # people who leave at the same moment are at risk together
    later = Window.partitionBy(*STRATUM).orderBy(F.desc("exit")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    leaving = rows.where("exit IS NOT NULL").select(
        *STRATUM, "score", "x", *(F.sum(t).over(later).alias(name) for name, t in terms.items()))
    at_risk = leaving.join(staying, list(STRATUM), "left").select(
        "score", "x", *((F.col(name) + F.coalesce(f"{name}_all", F.lit(0.0))).alias(name) for name in terms))
    mean = [F.col(f"s{i}") / F.col("s") for i in range(k)]
    found = at_risk.agg(
        F.sum(F.col("score") - F.log("s")), *(F.sum(F.col("x")[i] - mean[i]) for i in range(k)),
        *(F.sum(F.col(f"s{i}_{j}") / F.col("s") - mean[i] * mean[j]) for i, j in pairs)).first()
    information = np.zeros((k, k))
    for (i, j), value in zip(pairs, found[1 + k:]):
        information[i, j] = information[j, i] = value
    return found[0], np.array(found[1:1 + k]), information


def _maximum(rows: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray] | None:
    """The coefficients that make the exits likeliest and the inverse information there, or None without a single maximum."""
    at = np.zeros(k)
    value, gradient, information = _likelihood(rows, at)
    for _ in range(MOST_STEPS):
        if np.linalg.cond(information) > 1e12:
            return None
        step = np.linalg.solve(information, gradient)
        while True:  # half a step where a whole one leads down
            new = _likelihood(rows, at + step)
            if new[0] >= value - 1e-9 * abs(value) or np.abs(step).max() < SETTLED:
                break
            step = step / 2
        at = at + step
        value, gradient, information = new
        if np.abs(step).max() < SETTLED:
            return at, np.linalg.inv(information)
    return None  # the coefficients grow without end


def leaving_hazard(features: DataFrame, roster: DataFrame) -> DataFrame:
    """Hazard ratio and standard error of each measure, one row per measure.

    ``features`` comes from ``person_month_features``.  A hazard ratio belongs
    to a step of one standard deviation over all rows; 1.2 means that the next
    to leave is a fifth likelier to be someone with the higher value.  A
    measure with a single value has nulls.  So have all of them if nobody left
    or if the exits have no single likeliest explanation.
    """
    spark = features.sparkSession
    checkpoint_root(spark)
    stats = features.agg(*(F.avg(c).alias(f"mean_{c}") for c in DRIVERS), *(F.stddev_pop(c).alias(f"sd_{c}") for c in DRIVERS),
                         *((F.min(c) < F.max(c)).alias(f"varies_{c}") for c in DRIVERS)).first()
    used = [c for c in DRIVERS if stats[f"varies_{c}"]]
    found = None
    if used:
        with_exit = features.where("left_in_month").select(*STRATUM).distinct()
        x = F.array(*((F.col(c) - stats[f"mean_{c}"]) / stats[f"sd_{c}"] for c in used))
        rows = _exits(features.join(with_exit, list(STRATUM), "left_semi"), roster).select(*STRATUM, "exit", x.alias("x"))
        rows = rows.checkpoint()
        if not rows.where("exit IS NOT NULL").isEmpty():
            found = _maximum(rows, len(used))
    ratios = {} if found is None else {
        c: (float(np.exp(b)), float(np.sqrt(v))) for c, b, v in zip(used, found[0], np.diag(found[1]))}
    return spark.createDataFrame([(c, *ratios.get(c, (None, None))) for c in DRIVERS],
                                 "measure string, hazard_ratio double, std_error double")


def run_leaving_hazard(spark: SparkSession, base_dir: str) -> DataFrame:
    features = stored_features(spark, base_dir, scratch_folder(spark, "leaving-hazard"))
    return leaving_hazard(features, load_tables(spark, base_dir).roster)
