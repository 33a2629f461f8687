"""Downstream outputs of the daily report: the CSV export and the next run's opening book."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.conditions import holds
from duebook.functions.dates import parse_mixed_date
from duebook.operators.adjustments import build_adjusted_book, find_new_bounces
from duebook.operators.columns import union_feeds
from duebook.operators.delinquency import in_pool
from duebook.operators.eligibility import TOTAL_COLUMNS
from duebook.operators.joins import lookup_join
from duebook.operators.ordering import with_running_total
from duebook.operators.report import REPORT_SCHEMA, sort_report
from duebook.operators.runs import LOAN_KEY
from duebook.plans.reporting.daily import daily_report
from duebook.plans.reporting.publishing import quarantine_unclassified
from duebook.policy import DEFAULT_RUN_DATE, STANDARD_POLICY, Policy
from duebook.session import run_concurrently
from duebook.sources.csv_files import read_csv
from duebook.sources.schemas import TABLE_SCHEMAS, to_ddl
from duebook.sources.sinks import export_csv, write_report_partition
from duebook.sources.tables import read_status_feeds
from duebook.workspace import new_scratch_path

# Keep each exported file small enough to open in a spreadsheet.
ROWS_PER_FILE = 1_000_000
# Spark's per-task file counter is padded to three digits, so name ordering breaks at 1,000 files.
_FILES_PER_TASK = 10
_DATES_AS_TEXT = ("cih_date", "bounced_date")


def report_sorted_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rows_per_file: int = ROWS_PER_FILE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Publish a day's report and export it as CSV files sorted by contract.

    Any existing export for the date is overwritten. Returns each exported record's ``line_no``
    across the files in filename order, with its contract and collection totals.
    """
    output_dir = output_dir or new_scratch_path(spark, "export")
    report = daily_report(spark, data_dir, output_dir, run_date, policy=policy)
    num_partitions = 1 + report.count() // (rows_per_file * _FILES_PER_TASK)
    path = export_csv(
        sort_report(report, num_partitions),
        f"{output_dir}/export",
        run_date,
        rows_per_file,
    )
    return read_export(spark, path).select("line_no", "contract_id", *TOTAL_COLUMNS)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report and add ``line_no``, the row number across files in filename order."""
    records = read_csv(spark, path, to_ddl(REPORT_SCHEMA)).withColumns(
        {
            "file": F.col("_metadata.file_name"),
            "position": F.monotonically_increasing_id(),
        }
    )
    numbered = with_running_total(
        records, [], F.col("file"), "position", F.lit(1), "line_no"
    )
    return numbered.select("line_no", *REPORT_SCHEMA)


def roll_forward(
    book: DataFrame, prior: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Union each run's adjusted book with its out-of-pool loans, using the prior report schema.

    Every row of a contract gets its latest bounce date. Rows duplicated by the run's joins are
    deduplicated, so duplicates do not compound from day to day.
    """
    carried_columns = [
        name for name in TABLE_SCHEMAS["prior_report"] if name != "bounced_date"
    ]
    out_of_pool = prior.filter(~holds(in_pool(policy))).withColumn(
        "cih_date", parse_mixed_date("cih_date")
    )
    loans = union_feeds(
        book.select(*carried_columns), out_of_pool.select(*carried_columns)
    )
    latest_bounces = (
        prior.select(*LOAN_KEY, parse_mixed_date("bounced_date").alias("bounced_date"))
        .dropna()
        .groupBy(*LOAN_KEY)
        .agg(F.max("bounced_date").alias("bounced_date"))
    )
    distinct_loans = loans.dropna(subset=["contract_id"]).distinct()
    return _cast_date_columns(
        "string", lookup_join(distinct_loans, latest_bounces, LOAN_KEY)
    )


def next_day_book(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write the prior report for the day after ``run_date`` and return it with its dates parsed.

    It is written with the input table's schema, so ``output_dir`` may be the same as ``data_dir``.
    Loans that the run added from bounces have no opening values to carry forward, so they are
    written to ``<output_dir>/bounce_additions`` for manual completion.
    """
    output_dir = output_dir or new_scratch_path(spark, "next-day")
    feeds = read_status_feeds(spark, data_dir, [run_date])
    prior = feeds.prior_report
    next_run_date = run_date + timedelta(days=1)
    book = roll_forward(build_adjusted_book(feeds, policy), prior, policy)
    new_bounces = find_new_bounces(feeds.bounces, prior, policy).dropna().distinct()
    writes = [
        partial(
            write_report_partition,
            book,
            f"{output_dir}/prior_report.parquet",
            next_run_date,
        ),
        partial(
            write_report_partition,
            new_bounces,
            f"{output_dir}/bounce_additions",
            next_run_date,
        ),
        partial(quarantine_unclassified, prior, output_dir, [run_date], policy),
    ]
    return _cast_date_columns("date", run_concurrently(spark, writes)[0])


def _cast_date_columns(dtype: str, book: DataFrame) -> DataFrame:
    return book.withColumns({name: F.col(name).cast(dtype) for name in _DATES_AS_TEXT})
