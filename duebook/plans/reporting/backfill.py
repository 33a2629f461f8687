"""Report backfills and corrections to previously published dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.numbers import money_total
from duebook.operators.columns import union_feeds
from duebook.operators.eligibility import TOTAL_COLUMNS
from duebook.operators.runs import date_array, filter_by_run_dates
from duebook.plans.reporting.publishing import (
    publish_report,
    read_published_reports,
    withdraw_report,
)
from duebook.policy import STANDARD_POLICY, Policy
from duebook.sources.manifest import get_manifest_dates
from duebook.sources.storage import SharedPath
from duebook.sources.tables import read_payment_feeds, read_status_feeds, read_table
from duebook.workspace import materialize, new_scratch_path

DATES_PER_PASS = 8


def publish_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_dates: Sequence[date],
    policy: Policy = STANDARD_POLICY,
) -> None:
    """Publish several runs in one query plan, so the undated lists are read only once."""
    status_feeds = read_status_feeds(spark, data_dir, run_dates)
    publish_report(
        status_feeds, read_payment_feeds(spark, data_dir, run_dates), output_dir, policy
    )


def publish_next_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    dates_per_pass: int = DATES_PER_PASS,
    policy: Policy = STANDARD_POLICY,
) -> list[date]:
    """Publish one batch of the earliest pending manifest dates and return the remaining dates.

    A date is checkpointed under ``<output_dir>/finished`` only after its report is complete, so an
    interrupted date is fully reprocessed in the next batch.
    """
    checkpoint_dir = SharedPath(spark, f"{output_dir}/finished")
    completed = set(checkpoint_dir.names())
    manifest_dates = get_manifest_dates(read_table(spark, data_dir, "run_manifest"))
    pending = [day for day in manifest_dates if day.isoformat() not in completed]
    batch = pending[: max(dates_per_pass, 1)]
    if batch:
        publish_dates(spark, data_dir, output_dir, batch, policy)
    for day in batch:
        (checkpoint_dir / day.isoformat()).create("published")
    return pending[len(batch) :]


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates_per_pass: int = DATES_PER_PASS,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Backfill the report for every date in the manifest and return all published reports.

    Dates are processed in batches whose only shared state is the checkpoint of completed dates,
    so restarting an interrupted job is equivalent to running its next batch.
    """
    output_dir = output_dir or new_scratch_path(spark, "backfill")
    while publish_next_dates(spark, data_dir, output_dir, dates_per_pass, policy):
        continue
    return read_published_reports(spark, output_dir)


def published_totals(
    spark: SparkSession, output_dir: str, run_dates: Sequence[date]
) -> DataFrame:
    """Return the published row count and collection totals for each of ``run_dates``, or 0 if none.

    The result is materialized, so it does not change when a date is later overwritten.
    """
    reports = filter_by_run_dates(read_published_reports(spark, output_dir), run_dates)
    date_spine = spark.range(1).select(
        F.explode(date_array(run_dates)).alias("run_date")
    )
    totals = (
        union_feeds(reports.withColumn("is_row", F.lit(True)), date_spine)
        .groupBy("run_date")
        .agg(
            F.count("is_row").alias("report_rows"),
            *[money_total(name).alias(name) for name in TOTAL_COLUMNS],
        )
    )
    return materialize(totals, "published-totals")


def correct_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    rerun: Sequence[date] = (),
    withdraw: Sequence[date] = (),
    also_show: Sequence[date] = (),
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Rerun some published dates to pick up late-arriving data, and withdraw others.

    Files for all other dates are untouched. Returns the published row count and collection totals
    for each given date, with ``first_emi_collected`` holding the value before the correction.
    """
    run_dates = sorted({*rerun, *withdraw, *also_show})
    original_totals = published_totals(spark, output_dir, run_dates)
    if rerun:
        publish_dates(spark, data_dir, output_dir, rerun, policy)
    for day in withdraw:
        withdraw_report(spark, output_dir, day)
    original_emi = original_totals.select(
        "run_date", F.col("emi_collected").alias("first_emi_collected")
    )
    return published_totals(spark, output_dir, run_dates).join(original_emi, "run_date")
