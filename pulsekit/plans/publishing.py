"""Company results that can be published without giving away anything about a single person.

A person counts in two pairs of sums of their company: as quit or as staying,
and with their mean vote split between its distance from the lowest and from the
highest value.  In each pair they count for one in all, so little noise hides
whether they are there.  Headcount, quit rate and mean vote follow from the noisy
sums alone and give nothing further away.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.columns import clean_vote
from pulsekit.operators.cohorts import PERSON, persons
from pulsekit.operators.storage import path_exists, read_text, write_table, write_text
from pulsekit.session import checkpoint_root, scratch_folder
from pulsekit.sources.raw import load_tables

#: Mean votes are counted in thousandths, so that all sums and their noise are whole numbers.
UNIT = 1000


def _noise(secret: str, name: str, epsilon: float, largest: int) -> Column:
    """Two-sided geometric noise for a sum to which a person adds at most ``largest``.

    It follows from the secret, the company and its true sums.  So equal data
    get equal noise, but different data don't, and comparing two releases
    doesn't cancel it.
    """
    sums = (F.col(c).cast("string") for c in ("quit", "stay", "high", "low"))

    def geometric(part: str) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(secret), F.lit(name), F.lit(part), "company", *sums).cast("binary"), 256)
        uniform = (F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") + 1) / 2.0**52
        return F.floor(F.log(uniform) / F.lit(-epsilon / largest))

    return geometric("up") - geometric("down")


def company_sums(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """True sums of every company on the roster; not for publication.

    Output: company, quit and stay (people), high and low (thousandths of their
    mean votes' distance from 1 and from 4).
    """
    voted = votes.where(clean_vote()).groupBy(*PERSON).agg(F.avg("vote").alias("mean"))
    people = persons(roster).where("company IS NOT NULL AND stayed IS NOT NULL").join(voted, list(PERSON), "left")
    high = F.round((F.col("mean") - 1) / 3 * UNIT).cast("long")
    found = people.groupBy("company").agg(
        F.count_if(~F.col("stayed")).alias("quit"), F.count_if("stayed").alias("stay"),
        F.sum(high).alias("high"), F.sum(UNIT - high).alias("low"))
    return roster.where("company IS NOT NULL").select("company").distinct().join(found, "company", "left").na.fill(0)


def publishable_company_report(sums: DataFrame, secret: str, epsilon: float = 1.0) -> DataFrame:
    """One row per company with noisy n_people, pct_quit and mean_vote.

    ``sums`` comes from ``company_sums``.  Adding or removing one person with
    all their rows changes the probability of any result by at most a factor
    of e to the power ``epsilon``.  Every release of changed data costs as much
    again.  Whoever has ``secret`` can take the noise away: make it long and
    random, and don't publish it.
    """
    half = epsilon / 2
    largest = {"quit": 1, "stay": 1, "high": UNIT, "low": UNIT}
    noisy = sums.select("company", *((F.col(c) + _noise(secret, c, half, n)).alias(c) for c, n in largest.items()))

    def share(a: str, b: str, none: float) -> Column:
        """The part of a in a + b, within 0 and 1."""
        a, b = F.greatest(F.col(a), F.lit(0)), F.greatest(F.col(b), F.lit(0))
        return F.when(a + b > 0, a / (a + b)).otherwise(F.lit(none))

    return noisy.select(
        "company", F.greatest(F.col("quit") + F.col("stay"), F.lit(0)).cast("long").alias("n_people"),
        (100 * share("quit", "stay", 0.0)).alias("pct_quit"), (1 + 3 * share("high", "low", 0.5)).alias("mean_vote"))


def publish_company_report(spark: SparkSession, base_dir: str, out_dir: str, secret: str, epsilon: float = 1.0) -> DataFrame:
    """Write the noisy results to ``<out_dir>/published`` and the budget that they cost to ``<out_dir>/privacy_budget``."""
    t = load_tables(spark, base_dir)
    path = os.path.join(out_dir, "published")
    write_table(publishable_company_report(company_sums(t.roster, t.votes), secret, epsilon), path)
    spent = spark.createDataFrame([("published", epsilon)], "result string, epsilon double")
    write_table(spent, os.path.join(out_dir, "privacy_budget"))
    return spark.read.parquet(path)


def kept_secret(spark: SparkSession, path: str) -> str:
    """The secret stored at ``path``; a new one if there is none yet."""
    if not path_exists(spark, path):
        write_text(spark, path, secrets.token_hex(32))
    return read_text(spark, path)


def run_publishable_company_report(spark: SparkSession, base_dir: str) -> DataFrame:
    secret = kept_secret(spark, os.path.join(os.path.dirname(checkpoint_root(spark)), "pulsekit-publishing-secret"))
    return publish_company_report(spark, base_dir, scratch_folder(spark, "publishable"), secret)
