"""When each company's happiness changed level: the cut of its history that explains the votes best.

Votes are counted per company and week first.  A company's cut is then found
from its weeks alone, of which no company has more than the app has run for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.columns import clean_vote, week_start
from pulsekit.sources.raw import load_tables

PERIODS = "company string, first_week date, last_week date, n_votes long, mean_vote double, change double"


def best_cut(n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """First positions of the periods that cost least.

    A period costs its squared deviations from its mean, plus ``penalty``.
    For each end, all starts of the last period are tried; what comes before
    was settled earlier.  The arrays hold sums per week.
    """
    n, total, squares = (np.r_[0, np.cumsum(a, dtype=np.int64)] for a in (n, total, squares))
    cost, start = np.zeros(len(n)), np.zeros(len(n), dtype=int)
    for end in range(1, len(n)):
        votes, s = n[end] - n[:end], total[end] - total[:end]
        # whole numbers up to the division, so that even periods cost exactly nothing
        own = (votes * (squares[end] - squares[:end]) - s * s) / votes
        tried = cost[:end] + own + penalty
        start[end] = tried.argmin()
        cost[end] = tried[start[end]]
    cuts, at = [], len(n) - 1
    while at:
        at = int(start[at])
        cuts.append(at)
    return cuts[::-1]


def _periods(penalty: float):
    def run(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week")
        cuts = best_cut(*(weeks[c].to_numpy() for c in ("n", "total", "squares")), penalty)
        first = weeks["week"].to_numpy()[cuts]
        last = weeks["week"].to_numpy()[[*(c - 1 for c in cuts[1:]), len(weeks) - 1]]
        n, total = (np.add.reduceat(weeks[c].to_numpy(), cuts) for c in ("n", "total"))
        mean = total / n
        change = pd.Series(mean).diff()
        return pd.DataFrame({"company": weeks["company"].iloc[0], "first_week": first, "last_week": last, "n_votes": n,
                             "mean_vote": mean, "change": change.astype(object).where(change.notna(), None)})

    return run


def mood_turning_points(votes: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Periods of steady mood for each company, cut where the mean vote changes.

    ``penalty`` is what another period has to save in squared deviations to be
    worth it: the higher, the fewer periods.  Output: company, first_week and
    last_week (Mondays), n_votes, mean_vote and change, the difference to the
    period before.
    """
    weekly = votes.where(clean_vote()).groupBy("company", week_start("vote_date").alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("vote").alias("total"), F.sum(F.col("vote") * F.col("vote")).alias("squares"))
    return weekly.groupBy("company").applyInPandas(_periods(penalty), PERIODS)


def run_mood_turning_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return mood_turning_points(load_tables(spark, base_dir).votes)
