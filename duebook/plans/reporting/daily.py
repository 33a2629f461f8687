"""The end-to-end daily report job and its three individual stages."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import adjustments, delinquency, eligibility
from duebook.operators.runs import LOAN_KEY, get_run_dates
from duebook.plans.reporting.publishing import (
    publish_report,
    quarantine_unclassified,
    build_quarantine_writes,
)
from duebook.policy import DEFAULT_RUN_DATE, STANDARD_POLICY, Policy
from duebook.session import run_concurrently
from duebook.sources.landing import read_landed_feeds
from duebook.sources.sinks import quarantine
from duebook.sources.tables import read_payment_feeds, read_status_feeds, read_tables
from duebook.workspace import new_scratch_path


def daily_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Publish one day's resolution report and return it as stored.

    Each loan of the book gets its projected month-end status, adjusted for cash in hand and
    manual overrides, next to the money collected on it. Newly bounced loans are appended. The
    run's partition of ``<output_dir>/report`` is replaced, so a rerun changes nothing.
    """
    status_feeds = read_status_feeds(spark, data_dir, [run_date])
    payment_feeds = read_payment_feeds(spark, data_dir, [run_date])
    output_dir = output_dir or new_scratch_path(spark, "daily-report")
    return publish_report(status_feeds, payment_feeds, output_dir, policy).drop(
        "run_date"
    )


def daily_report_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    policy: Policy = STANDARD_POLICY,
    quarantine_unreadable: bool = False,
) -> DataFrame:
    """Publish one day's report from the CSV, Parquet and xlsx files listed in the manifest.

    ``data_dir`` is a landing directory as described in :mod:`duebook.sources.landing`. An unlisted
    date, a missing path or column, an unknown file extension or a corrupt file fails the run.
    Unparseable late days or payment dates also fail it, unless ``quarantine_unreadable`` is set.
    """
    output_dir = output_dir or new_scratch_path(spark, "daily-report")
    quarantine_rows = partial(
        quarantine, output_dir=output_dir, name="landed_rows", run_dates=[run_date]
    )
    status_feeds, payment_feeds = read_landed_feeds(
        spark,
        data_dir,
        run_date,
        policy,
        quarantine_rows if quarantine_unreadable else None,
    )
    return publish_report(status_feeds, payment_feeds, output_dir, policy).drop(
        "run_date"
    )


def resolution_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Project every loan of every run to month end, and classify its status and roll category.

    Loans without an opening DPD are quarantined instead of classified.
    """
    prior, par_lines = read_tables(spark, data_dir, "prior_report", "par_lines")
    statuses = delinquency.compute_resolution_status(prior, par_lines, policy)
    output_dir = output_dir or new_scratch_path(spark, "statuses")
    quarantine_unclassified(prior, output_dir, get_run_dates(prior), policy)
    return statuses.select(
        *LOAN_KEY,
        "coll_cat",
        "risk_cat",
        "opn_dpd",
        "current_dpd",
        "new_opening",
        "cih_reso",
        "reso_rate",
    )


def adjusted_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Apply cash notices, removals, manual overrides and new bounces to every run's statuses.

    Loans without an opening DPD and spreadsheet rows without a parseable date are quarantined.
    """
    feeds = read_status_feeds(spark, data_dir)
    statuses = adjustments.adjusted_status(feeds, policy)
    output_dir = output_dir or new_scratch_path(spark, "statuses")
    run_concurrently(spark, build_quarantine_writes(feeds, output_dir, policy))
    return statuses.select(
        *LOAN_KEY, "reso_rate", "cih_reso", "cih_flag", "cih_date", "cih_amt"
    )


def collected_totals(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Sum the eligible instalment and charge amounts from both payment feeds per run and loan."""
    return eligibility.collected_totals(read_payment_feeds(spark, data_dir), policy)
