"""Write reports and quarantine the input rows excluded from them."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import report
from duebook.operators.adjustments import StatusFeeds, filter_unparseable_dates
from duebook.operators.delinquency import filter_missing_opening_dpd
from duebook.operators.eligibility import PaymentFeeds
from duebook.policy import STANDARD_POLICY, Policy
from duebook.session import run_concurrently
from duebook.sources.schemas import empty_table
from duebook.sources.sinks import (
    quarantine,
    read_table_or_empty,
    replace_dates,
    write_report_partition,
)


def publish_report(
    status_feeds: StatusFeeds,
    payment_feeds: PaymentFeeds,
    output_dir: str,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Overwrite the reports and quarantined rows for the runs covered by the feeds.

    Returns the stored reports with their ``run_date``. The plan is built first, so a missing
    column fails the job before anything is written.
    """
    reports = report.daily_report(status_feeds, payment_feeds, policy)
    return write_reports(reports, status_feeds, output_dir, policy)


def write_reports(
    reports: DataFrame,
    feeds: StatusFeeds,
    output_dir: str,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write ``reports``, quarantine invalid rows from ``feeds`` and return the stored reports."""
    report_write = partial(
        replace_dates, reports, _report_path(output_dir), feeds.run_dates
    )
    writes = [report_write, *build_quarantine_writes(feeds, output_dir, policy)]
    return run_concurrently(reports.sparkSession, writes)[0]


def withdraw_report(spark: SparkSession, output_dir: str, run_date: date) -> None:
    """Overwrite one run's partition with an empty report."""
    empty_report = empty_table(spark, report.REPORT_SCHEMA)
    write_report_partition(empty_report, _report_path(output_dir), run_date)


def read_published_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all published report rows with their ``run_date``."""
    schema = {"run_date": "date", **report.REPORT_SCHEMA}
    return read_table_or_empty(spark, _report_path(output_dir), schema)


def quarantine_unclassified(
    prior: DataFrame,
    output_dir: str,
    run_dates: Sequence[date],
    policy: Policy = STANDARD_POLICY,
) -> None:
    """Quarantine in-pool rows that cannot be classified because their opening DPD is missing."""
    quarantine(
        filter_missing_opening_dpd(prior, policy),
        output_dir,
        "missing_opening_dpd",
        run_dates,
    )


def build_quarantine_writes(
    feeds: StatusFeeds, output_dir: str, policy: Policy = STANDARD_POLICY
) -> list[Callable[[], None]]:
    """Return independent writes that quarantine unclassifiable loans and undated sheet entries."""
    undated_overrides = filter_unparseable_dates(
        feeds.manual_overrides, "override_date"
    )
    undated_removals = filter_unparseable_dates(feeds.cih_removals, "cih_date")
    return [
        partial(
            quarantine_unclassified,
            feeds.prior_report,
            output_dir,
            feeds.run_dates,
            policy,
        ),
        partial(quarantine, undated_overrides, output_dir, "undated_overrides"),
        partial(quarantine, undated_removals, output_dir, "undated_removals"),
    ]


def _report_path(output_dir: str) -> str:
    return f"{output_dir}/report"
