"""The whole turnover report as one job: every result written under its own name.

The raw exports are read and normalized once (written as analysis tables),
the company selections and each person's vote counts are computed once and
written first, and every analysis then reads those stored tables.  Each run writes to a folder of its
own and ends with a manifest of all results, so a rerun after a stop takes the
place of partial output without deleting anything.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators.storage import latest_run, new_run, write_table
from pulsekit.plans import engagement as E
from pulsekit.plans import roster as R
from pulsekit.plans import votes as V
from pulsekit.plans.ingest import ingest_raw_tables, load_ingested
from pulsekit.plans.scorecard import scorecard_of
from pulsekit.session import scratch_folder

# Which results hold the data behind the report's figures.
FIGURE_TABLES = {
    "company status shares": "status_share_by_company",
    "mean votes by company": "mean_vote_by_company",
    "vote distribution by status": "vote_distribution_overall",
    "vote to comment percentage": "vote_to_comment_funnel",
    "responses per comment": "comment_reception",
    "likes and dislikes per comment": "comment_reception_by_company",
    "vote to reaction percentage": "vote_to_reaction_funnel",
    "responses by employee": "reaction_summary",
}

REPORT_RESULTS = (
    "company_count", "roster_row_count", "employee_count", "duplicate_employees", "quit_count",
    "status_by_company", "mean_vote_by_company", "vote_distribution_by_company", "vote_distribution_overall",
    "commenter_count", "vote_to_comment_funnel", "comment_multiplicity", "comment_reception", "reactor_count",
    "vote_to_reaction_funnel", "reacted_comment_count", "reaction_multiplicity", "reaction_summary", "churn_rate",
    "eligible_companies", "status_share_by_company", "mean_vote_overall", "vote_share_gap", "participation_rates",
    "duplicate_profile", "comment_cohort", "reaction_cohort", "comment_reception_by_company",
    "companies_without_leavers", "turnover_scorecard",
)


def turnover_report(spark: SparkSession, base_dir: str, out_dir: str, min_per_status: int = 10,
                    parallel_jobs: int = 4) -> DataFrame:
    """Run every analysis of the report with default parameters and write each result.

    The company selections and vote counts are written first; the other
    results, which only read stored tables, run as up to ``parallel_jobs``
    concurrent Spark jobs.  The profile of repeated keys and the scorecard come last, from stored results.

    Output: result_name, n_rows (rows written), one row per result; also
    written as ``_manifest`` beside the results.  ``report_folder`` tells where
    the latest complete run below ``out_dir`` is.
    """
    out_dir = new_run(spark, out_dir)
    inputs = os.path.join(out_dir, "_inputs")
    ingest_raw_tables(spark, base_dir, inputs)
    t = load_ingested(spark, inputs)
    k = min_per_status
    counts: dict[str, int] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(out_dir, name)
        write_table(df, path)
        stored = spark.read.parquet(path)
        counts[name] = stored.count()
        return stored

    eligible = save("eligible_companies", R.eligible_companies(t.roster, k))
    c_cohort = save("comment_cohort", E.comment_cohort(t.roster, t.comments, k))
    r_cohort = save("reaction_cohort", E.reaction_cohort(t.roster, t.reactions, k))
    write_table(V.eligible_people_votes(t.roster, t.votes, k), os.path.join(inputs, "people_votes"))
    counted = spark.read.parquet(os.path.join(inputs, "people_votes"))
    # The remaining results are independent Spark jobs; submitting a few at a
    # time keeps the executors busy while small jobs schedule and commit.
    jobs = [
        ("company_count", lambda: R.company_count(t.roster)),
        ("roster_row_count", lambda: R.roster_row_count(t.roster)),
        ("employee_count", lambda: R.employee_count(t.roster)),
        ("duplicate_employees", lambda: R.duplicate_employees(t.roster)),
        ("quit_count", lambda: R.quit_count(t.roster)),
        ("status_by_company", lambda: R.status_by_company(t.roster)),
        ("churn_rate", lambda: R.churn_rate(t.roster)),
        ("status_share_by_company", lambda: R.status_share_by_company(t.roster, k)),
        ("companies_without_leavers", lambda: R.companies_without_leavers(t.roster)),
        ("mean_vote_by_company", lambda: V.mean_vote_by_company(t.roster, t.votes, k, people_votes=counted)),
        ("vote_distribution_by_company", lambda: V.vote_distribution_by_company(t.roster, t.votes, k, people_votes=counted)),
        ("vote_distribution_overall", lambda: V.vote_distribution_overall(t.roster, t.votes, k, people_votes=counted)),
        ("mean_vote_overall", lambda: V.mean_vote_overall(t.roster, t.votes, k, people_votes=counted)),
        ("vote_share_gap", lambda: V.vote_share_gap(t.roster, t.votes, k, people_votes=counted)),
        ("commenter_count", lambda: E.commenter_count(t.comments)),
        ("reactor_count", lambda: E.reactor_count(t.reactions)),
        ("comment_multiplicity", lambda: E.comment_multiplicity(t.comments)),
        ("reaction_multiplicity", lambda: E.reaction_multiplicity(t.reactions)),
        ("vote_to_comment_funnel", lambda: E.vote_to_comment_funnel(t.roster, t.comments, eligible)),
        ("vote_to_reaction_funnel", lambda: E.vote_to_reaction_funnel(t.roster, t.reactions, eligible)),
        ("comment_reception", lambda: E.comment_reception(t.roster, t.comments, c_cohort)),
        ("comment_reception_by_company", lambda: E.comment_reception_by_company(t.roster, t.comments, c_cohort)),
        ("reacted_comment_count", lambda: E.reacted_comment_count(t.reactions, r_cohort)),
        ("reaction_summary", lambda: E.reaction_summary(t.roster, t.reactions, r_cohort)),
        ("participation_rates", lambda: E.participation_rates(t.roster, t.comments, t.reactions)),
    ]
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        for f in [pool.submit(lambda n=n, build=build: save(n, build())) for n, build in jobs]:
            f.result()
    save("duplicate_profile", R.profile_of_counts(
        t.roster, *(spark.read.parquet(os.path.join(out_dir, n)) for n in ("comment_multiplicity", "reaction_multiplicity"))))
    save("turnover_scorecard", scorecard_of(*(spark.read.parquet(os.path.join(out_dir, n)) for n in (
        "mean_vote_overall", "vote_to_comment_funnel", "vote_to_reaction_funnel", "comment_reception", "reaction_summary"))))
    manifest = spark.createDataFrame([(n, counts[n]) for n in REPORT_RESULTS], "result_name string, n_rows bigint")
    write_table(manifest.coalesce(1), os.path.join(out_dir, "_manifest"))
    return spark.read.parquet(os.path.join(out_dir, "_manifest"))


def report_folder(spark: SparkSession, out_dir: str) -> str | None:
    """The folder with the results of the latest complete run, each under its own name."""
    return latest_run(spark, out_dir, "_manifest")


def run_turnover_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return turnover_report(spark, base_dir, scratch_folder(spark, "turnover-report"))
