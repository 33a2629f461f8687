"""Aggregate daily snapshots to one row per contract and calendar month."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.buckets import bucket_or_current
from duebook.functions.conditions import fill_null
from duebook.functions.dates import month_start
from duebook.functions.numbers import MONEY
from duebook.operators.columns import require_columns
from duebook.operators.runs import LOAN_KEY, get_run_dates


def monthly_openings(prior: DataFrame) -> DataFrame:
    """Return each contract's maximum ``opn_dpd`` and ``opn_pos`` per ``month``, with its ``bucket``."""
    return (
        _filter_valid_openings(prior)
        .groupBy("contract_id", month_start("run_date").alias("month"))
        .agg(
            F.max("opn_dpd").alias("opn_dpd"),
            fill_null(F.max("opn_pos"), 0).cast(MONEY).alias("opn_pos"),
        )
        .withColumn("bucket", bucket_or_current("opn_dpd"))
    )


def get_observed_months(prior: DataFrame) -> list[date]:
    """Return the months covered by :func:`monthly_openings`, in ascending order."""
    return sorted(
        {day.replace(day=1) for day in get_run_dates(_filter_valid_openings(prior))}
    )


def adjacent_month_value(name: str, offset: int) -> Column:
    """Return a column's value in the previous (-1) or next (1) month; null if the contract is absent."""
    window = Window.partitionBy("contract_id").orderBy("month")
    is_adjacent = F.lead("month", offset).over(window) == F.add_months("month", offset)
    return F.when(is_adjacent, F.lead(name, offset).over(window))


def attach_next_bucket(loans: DataFrame, prior: DataFrame) -> DataFrame:
    """Add ``next_bucket``, the next month's opening bucket, to a table with one row per run and loan."""
    next_openings = monthly_openings(prior).select(
        "contract_id",
        F.add_months("month", -1).alias("month"),
        F.col("bucket").alias("next_bucket"),
    )
    loans_with_month = loans.withColumn("month", month_start("run_date"))
    return loans_with_month.join(next_openings, ["contract_id", "month"], "left").drop(
        "month"
    )


def _filter_valid_openings(prior: DataFrame) -> DataFrame:
    return require_columns(prior, [*LOAN_KEY, "opn_dpd"]).dropna(
        subset=["contract_id", "opn_dpd"]
    )
