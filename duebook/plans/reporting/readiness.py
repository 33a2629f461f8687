"""Readiness checks that determine which runs can start and which can be published."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.conditions import fill_null
from duebook.operators.columns import require_columns
from duebook.operators.delinquency import in_pool, compute_resolution_status
from duebook.operators.runs import filter_by_run_dates
from duebook.plans.reporting.publishing import quarantine_unclassified
from duebook.policy import STANDARD_POLICY, Policy
from duebook.session import run_concurrently
from duebook.sources.manifest import get_manifest_dates, deduplicate_manifest
from duebook.sources.sinks import replace_dates, write_edition
from duebook.sources.tables import read_tables
from duebook.workspace import new_scratch_path

PUBLISHED, REFUSED = "published", "refused"


def manifest_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each manifest date to its seven paths and report whether its run can start.

    ``complete`` is true when no path is blank. ``prior_rows`` is the number of prior-report rows
    delivered for the date.
    """
    manifest, prior = read_tables(spark, data_dir, "run_manifest", "prior_report")
    prior_counts = (
        prior.groupBy("run_date")
        .agg(F.count("*").alias("prior_rows"))
        .select(F.col("run_date").cast("string").alias("drr_for_date"), "prior_rows")
    )
    entries = deduplicate_manifest(manifest).join(prior_counts, "drr_for_date", "left")
    return entries.withColumn("prior_rows", fill_null("prior_rows", 0))


def evaluate_run_readiness(
    prior: DataFrame, manifest: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return each run's ``decision``: refused if not in the manifest or a loan has no opening DPD."""
    is_ready = F.col("in_manifest") & (F.col("missing_dpd_rows") == 0)
    return (
        require_columns(prior, ["run_date", "colend_ratio", "opn_dpd"])
        .groupBy("run_date")
        .agg(
            F.count_if(in_pool(policy)).alias("book_rows"),
            F.count_if(in_pool(policy) & F.col("opn_dpd").isNull()).alias(
                "missing_dpd_rows"
            ),
        )
        .withColumn("in_manifest", F.col("run_date").isin(get_manifest_dates(manifest)))
        .withColumn("decision", F.when(is_ready, PUBLISHED).otherwise(REFUSED))
    )


def strict_publish_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Publish statuses only for runs that pass validation, and return the decision for every run.

    All runs are validated before any status is written. A refused run publishes nothing, has its
    previously published statuses removed and does not block other runs. Its invalid rows are
    quarantined, and all decisions are persisted.
    """
    output_dir = output_dir or new_scratch_path(spark, "gate")
    manifest, prior, par = read_tables(
        spark, data_dir, "run_manifest", "prior_report", "par_lines"
    )
    decisions = write_edition(
        evaluate_run_readiness(prior, manifest, policy), f"{output_dir}/decisions"
    )
    decision_by_date = dict(decisions.select("run_date", "decision").collect())
    ready_dates = [
        run_date
        for run_date, decision in decision_by_date.items()
        if decision == PUBLISHED
    ]

    statuses = compute_resolution_status(
        filter_by_run_dates(prior, ready_dates),
        filter_by_run_dates(par, ready_dates),
        policy,
    )
    writes = [
        partial(
            replace_dates, statuses, f"{output_dir}/statuses", list(decision_by_date)
        ),
        partial(
            quarantine_unclassified, prior, output_dir, list(decision_by_date), policy
        ),
    ]
    published = run_concurrently(spark, writes)[0]
    published_counts = published.groupBy("run_date").agg(
        F.count("*").alias("published_rows")
    )
    summary = decisions.join(published_counts, "run_date", "left")
    return summary.withColumn("published_rows", fill_null("published_rows", 0))
