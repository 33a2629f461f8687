"""Readers for the input tables, stored as Parquet under one directory."""

from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.adjustments import StatusFeeds
from duebook.operators.eligibility import PaymentFeeds
from duebook.operators.runs import filter_by_run_dates, get_run_dates
from duebook.session import force_skew_join_optimization, run_concurrently
from duebook.sources.parquet import read_common_columns
from duebook.sources.schemas import TABLE_SCHEMAS

STATUS_TABLES = tuple(
    field.name for field in fields(StatusFeeds) if field.name in TABLE_SCHEMAS
)
PAYMENT_TABLES = tuple(field.name for field in fields(PaymentFeeds))


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, with its declared column types.

    A column missing from any file is omitted rather than read as null, so the first operator that
    needs it fails. ``run_dates`` filters only tables that have a ``run_date`` column.
    """
    force_skew_join_optimization(spark)
    schema = TABLE_SCHEMAS[name]
    df = read_common_columns(spark, f"{data_dir}/{name}.parquet", run_dates)
    if df.dtypes != list(schema.items()):
        available_columns = [column for column in schema if column in df.columns]
        df = df.select(
            [F.col(column).cast(schema[column]) for column in available_columns]
        )
    if run_dates is not None and "run_date" in schema:
        df = filter_by_run_dates(df, run_dates)
    return df


def read_tables(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    run_dates: Sequence[date] | None = None,
) -> list[DataFrame]:
    """Read several tables, listing their files and reading Parquet footers concurrently."""
    read_tasks = [
        partial(read_table, spark, data_dir, name, run_dates) for name in names
    ]
    return run_concurrently(spark, read_tasks)


def read_status_feeds(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] | None = None
) -> StatusFeeds:
    """Read the tables used to compute statuses for ``run_dates`` (default: all runs)."""
    tables = read_tables(spark, data_dir, *STATUS_TABLES, run_dates=run_dates)
    tables_by_name = dict(zip(STATUS_TABLES, tables))
    if run_dates is None:
        run_dates = get_run_dates(tables_by_name["prior_report"])
    return StatusFeeds(run_dates, **tables_by_name)


def read_payment_feeds(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] | None = None
) -> PaymentFeeds:
    """Read the tables used to compute collections for ``run_dates`` (default: all runs)."""
    return PaymentFeeds(
        *read_tables(spark, data_dir, *PAYMENT_TABLES, run_dates=run_dates)
    )
