"""Views of the final steps, which combine statuses and collections into a stored report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import report
from duebook.operators.adjustments import adjusted_status
from duebook.operators.delinquency import filter_book
from duebook.operators.eligibility import collected_totals
from duebook.operators.runs import LOAN_KEY, filter_by_run_dates, get_run_dates
from duebook.plans.reporting.daily import daily_report
from duebook.policy import DEFAULT_RUN_DATE
from duebook.sources.sinks import (
    read_table_or_empty,
    replace_dates,
    write_report_partition,
)
from duebook.sources.storage import SharedPath
from duebook.sources.tables import read_payment_feeds, read_status_feeds, read_table
from duebook.workspace import new_scratch_path


def final_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's adjusted status and final reported status."""
    statuses = report.with_final_status(
        adjusted_status(read_status_feeds(spark, data_dir))
    )
    return statuses.select(*LOAN_KEY, "cih_reso", "reso_status")


def book_with_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's instalment and collection totals."""
    feeds = read_payment_feeds(spark, data_dir)
    book = filter_book(feeds.prior_report).select(*LOAN_KEY, "emi")
    return report.attach_collections(book, collected_totals(feeds))


def report_in_contract_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish the report for ``run_date`` and return it sorted for export."""
    return report.sort_report(daily_report(spark, data_dir, output_dir, run_date))


def archived_books(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each run's input loan book, partitioned by run date, and return the archive.

    Existing partitions are not overwritten, except for the latest run, which may still change.
    """
    path = f"{output_dir or new_scratch_path(spark, 'archive')}/books"
    book = filter_book(read_table(spark, data_dir, "prior_report"))
    run_dates = get_run_dates(book)
    existing_partitions = SharedPath(spark, path).names()
    replace_dates(
        book,
        path,
        [day for day in run_dates[:-1] if f"run_date={day}" not in existing_partitions],
    )
    for latest_date in run_dates[-1:]:
        write_report_partition(
            filter_by_run_dates(book, [latest_date]), path, latest_date
        )
    return read_table_or_empty(spark, path, dict(book.dtypes))
