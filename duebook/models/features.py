"""Point-in-time features for each loan and run date."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.conditions import fill_null
from duebook.functions.text import says_yes
from duebook.operators.delinquency import (
    adjust_long_month,
    compute_current_dpd,
    project_dpd,
)
from duebook.operators.joins import distinct_keys
from duebook.operators.runs import LOAN_KEY
from duebook.sources.tables import read_tables


def read_history(
    spark: SparkSession, data_dir: str, run_date: date, *table_names: str
) -> list[DataFrame]:
    """Read dated tables up to and including ``run_date`` to prevent leakage of future data."""
    tables = read_tables(spark, data_dir, *table_names)
    return [df.filter(F.col("run_date") <= run_date) for df in tables]


def deduplicate_loans_by_run(prior: DataFrame) -> DataFrame:
    """Return one row per run and contract, taking each column's maximum across duplicates."""
    max_exprs = [
        F.max(name).alias(name) for name in ("opn_dpd", "emi", "opn_pos", "current_pos")
    ]
    return (
        prior.dropna(subset=["contract_id"])
        .groupBy(*LOAN_KEY)
        .agg(*max_exprs, F.bool_or(says_yes("cih_flag")).alias("has_cash"))
    )


def with_arrears(loans: DataFrame, par_lines: DataFrame) -> DataFrame:
    """Add ``current_dpd`` and the projected ``new_opening``."""
    joined = loans.join(compute_current_dpd(par_lines), list(LOAN_KEY), "left")
    return adjust_long_month(project_dpd(joined.fillna({"current_dpd": 0})))


def with_bounces(loans: DataFrame, bounces: DataFrame) -> DataFrame:
    """Add ``bounced_now``: whether the run's bounce feed lists the loan, with any status."""
    bounced = distinct_keys(bounces, LOAN_KEY).withColumn("bounced_now", F.lit(True))
    return loans.join(bounced, list(LOAN_KEY), "left").fillna({"bounced_now": False})


def cumulative_mean(column: Column) -> Column:
    """Return the mean of a column over the contract's runs up to and including the current one."""
    return F.avg(column.cast("double")).over(
        Window.partitionBy("contract_id").orderBy("run_date")
    )


def previous_run_value(column: Column) -> Column:
    """Return the column's value from the contract's previous run."""
    return F.lag(column).over(Window.partitionBy("contract_id").orderBy("run_date"))


def log_scale(column: Column | str) -> Column:
    """Return ``ln(1 + column)``, treating negative and null values as 0."""
    return F.log1p(F.greatest(column, F.lit(0)))


def with_features(loans: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add feature columns as doubles, filling nulls with 0."""
    numeric_features = {
        name: fill_null(expr.cast("double"), 0.0) for name, expr in features.items()
    }
    return loans.withColumns(numeric_features)
