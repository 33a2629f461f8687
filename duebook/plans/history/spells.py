"""Delinquency spell durations and vintage curves for monthly cohorts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.conditions import fill_null, first_match, holds
from duebook.functions.dates import month_start
from duebook.functions.numbers import ratio
from duebook.operators.months import (
    adjacent_month_value,
    monthly_openings,
    get_observed_months,
)
from duebook.operators.runs import get_run_dates
from duebook.sources.tables import read_table

CURED = "cured"


def build_spells(prior: DataFrame) -> DataFrame:
    """Group each contract's consecutive delinquent months into spells.

    Each spell has an ``outcome`` and a flag for whether its start was observed.
    """
    latest_month = max(get_observed_months(prior), default=date.max)
    month_window = Window.partitionBy("contract_id").orderBy("month")
    dpd_before = F.col("dpd_before")
    dpd_after = F.col("dpd_after")
    outcome = first_match(
        [(F.bool_or(dpd_after <= 0), CURED), (F.max("month") == latest_month, "open")],
        "left",
    )
    return (
        monthly_openings(prior)
        .withColumns(
            {
                "dpd_before": adjacent_month_value("opn_dpd", -1),
                "dpd_after": adjacent_month_value("opn_dpd", 1),
            }
        )
        .filter(F.col("opn_dpd") > 0)
        .withColumn("spell_no", F.count_if(~holds(dpd_before > 0)).over(month_window))
        .groupBy("contract_id", "spell_no")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            F.count("*").cast("int").alias("spell_months"),
            F.max("opn_dpd").alias("peak_dpd"),
            outcome.alias("outcome"),
            holds(F.bool_or(dpd_before <= 0)).alias("start_seen"),
        )
        .drop("spell_no")
    )


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's delinquency spells with outcome ``cured``, ``open`` or ``left``."""
    return build_spells(read_table(spark, data_dir, "prior_report")).drop("start_seen")


def cure_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of newly delinquent loans that are still delinquent after each month.

    Uses the Kaplan-Meier estimator: a right-censored spell counts as at risk only for the
    months after which its state is known.
    """
    duration_counts = (
        build_spells(read_table(spark, data_dir, "prior_report"))
        .filter(F.col("start_seen"))
        .groupBy("spell_months", (F.col("outcome") == CURED).alias("is_cured"))
        .count()
    )
    is_last_month = F.col("spell_months") == F.col("month_no")
    is_cured = F.col("is_cured")
    life_table = (
        duration_counts.withColumn(
            "month_no", F.explode(F.sequence(F.lit(1), "spell_months"))
        )
        .groupBy("month_no")
        .agg(
            _sum_counts_where(~is_last_month | is_cured).alias("at_risk"),
            _sum_counts_where(is_last_month & is_cured).alias("cured"),
            _sum_counts_where(is_last_month & ~is_cured).alias("censored"),
        )
    )
    # The unpartitioned window is small: one row per month of the longest spell.
    survival_rate = 1 - fill_null(ratio("cured", "at_risk"), 0)
    return life_table.withColumn(
        "still_delinquent", F.product(survival_rate).over(Window.orderBy("month_no"))
    )


def entry_cohort_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans ever over 30 or 90 days past due, by monthly cohort and months on book."""
    prior = read_table(spark, data_dir, "prior_report").dropna(subset=["contract_id"])
    latest_run = max(get_run_dates(prior), default=date.max)
    month = month_start("run_date")

    # Pre-aggregate contracts with identical histories before exploding by month.
    history_counts = (
        prior.groupBy("contract_id")
        .agg(
            F.sort_array(F.collect_set(month)).alias("months"),
            F.min(F.when(F.col("opn_dpd") > 30, month)).alias("first_over_30"),
            F.min(F.when(F.col("opn_dpd") > 90, month)).alias("first_over_90"),
        )
        .groupBy("months", "first_over_30", "first_over_90")
        .count()
        .withColumn("cohort_month", F.array_min("months"))
    )
    cohort_age = F.months_between(month_start(F.lit(latest_run)), "cohort_month").cast(
        "int"
    )
    as_of_month = F.add_months("cohort_month", "months_on_book")
    return (
        history_counts.withColumn(
            "months_on_book", F.explode(F.sequence(F.lit(0), cohort_age))
        )
        .groupBy("cohort_month", "months_on_book")
        .agg(
            F.sum("count").alias("contracts"),
            _sum_counts_where(F.array_contains("months", as_of_month)).alias("present"),
            _sum_counts_where(F.col("first_over_30") <= as_of_month).alias(
                "ever_over_30"
            ),
            _sum_counts_where(F.col("first_over_90") <= as_of_month).alias(
                "ever_over_90"
            ),
        )
        .withColumn("rate_over_30", ratio("ever_over_30", "contracts"))
    )


def _sum_counts_where(condition: Column) -> Column:
    """Return an aggregate expression that sums ``count`` over rows matching ``condition``."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
