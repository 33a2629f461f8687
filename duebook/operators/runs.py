"""Helpers for listing, filtering and pairing run dates.

There is at most one run per day, so the list of run dates stays small regardless of the number of
loans. This makes it safe to collect to the driver and to broadcast.
"""

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.columns import project_columns, require_columns

LOAN_KEY = ("run_date", "contract_id")


def get_run_dates(df: DataFrame) -> list[date]:
    """Return the distinct run dates in ascending order."""
    rows = project_columns(df, ["run_date"]).distinct().collect()
    return sorted(row.run_date for row in rows)


def filter_by_run_dates(df: DataFrame, run_dates: Iterable[date]) -> DataFrame:
    """Keep rows for the given run dates; the predicate is pushed down to the scan."""
    return require_columns(df, ["run_date"]).filter(
        F.col("run_date").isin(list(run_dates))
    )


def date_array(run_dates: Sequence[date]) -> Column:
    """Return the run dates as an array literal."""
    return F.lit([day.isoformat() for day in run_dates]).cast("array<date>")


def run_number(run_dates: Sequence[date]) -> Column:
    """Return the 1-based index of a row's ``run_date`` in ``run_dates``."""
    return F.array_position(date_array(run_dates), F.col("run_date")).cast("int")


def build_calendar_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[date]]
) -> DataFrame:
    """Build a lookup table that maps run dates to each other, with a broadcast hint."""
    schema = pa.schema([(name, pa.date32()) for name in columns])
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    return F.broadcast(spark.createDataFrame(table))


def expand_to_run_pairs(df: DataFrame, pairs: Sequence[tuple[date, date]]) -> DataFrame:
    """Emit each row once for every ``(previous run, run)`` pair that includes its run date.

    The result has ``run_date`` set to the later run, plus ``previous_run_date`` and ``is_newer``.
    A single aggregation can then compare both runs, whereas a self-join would scan the table twice.
    """
    pair_lookup = build_calendar_table(
        df.sparkSession,
        ["delivered_for", "previous_run_date", "run_date"],
        [(day, *pair) for pair in pairs for day in pair],
    )
    return (
        filter_by_run_dates(df, sorted({day for pair in pairs for day in pair}))
        .withColumnRenamed("run_date", "delivered_for")
        .join(pair_lookup, "delivered_for")
        .withColumn("is_newer", F.col("delivered_for") == F.col("run_date"))
        .drop("delivered_for")
    )
