"""Observed roll rates between delinquency buckets, and forecasts based on them.

Spark aggregates the portfolio into a 9x9 transition matrix; only that matrix is solved on the driver.
"""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.buckets import WORST_BUCKET, bucket_or_current
from duebook.functions.conditions import fill_null
from duebook.functions.numbers import ratio
from duebook.operators.delinquency import UNRESOLVED, compute_resolution_status
from duebook.operators.months import (
    attach_next_bucket,
    adjacent_month_value,
    monthly_openings,
    get_observed_months,
)
from duebook.operators.runs import LOAN_KEY
from duebook.policy import STANDARD_POLICY, Policy
from duebook.sources.tables import read_table, read_tables

EXITED_STATE = -1
STATES = range(EXITED_STATE, WORST_BUCKET + 1)


def count_bucket_transitions(prior: DataFrame, months: Sequence[date]) -> DataFrame:
    """Count contracts for each month-over-month bucket transition.

    Months with no following month in ``months`` are skipped, as all their loans would appear to exit.
    """
    start_months = [
        month for month in months if (month + timedelta(31)).replace(day=1) in months
    ]
    return (
        monthly_openings(prior)
        .withColumn(
            "to_bucket", fill_null(adjacent_month_value("bucket", 1), EXITED_STATE)
        )
        .filter(F.col("month").isin(start_months))
        .withColumnsRenamed({"month": "month_start", "bucket": "from_bucket"})
        .groupBy("month_start", "from_bucket", "to_bucket")
        .agg(F.count("*").alias("contracts"))
    )


def build_transition_matrix(transition_counts: DataFrame) -> np.ndarray:
    """Build the pooled monthly transition matrix over ``STATES``.

    States with no observed outgoing transitions are treated as absorbing.
    """
    counts = np.zeros((len(STATES), len(STATES)))
    pooled_counts = (
        transition_counts.groupBy("from_bucket", "to_bucket").sum("contracts").collect()
    )
    for from_bucket, to_bucket, contracts in pooled_counts:
        counts[STATES.index(from_bucket), STATES.index(to_bucket)] = contracts
    counts += np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


def compute_default_probabilities(transitions: np.ndarray) -> np.ndarray:
    """Solve a linear system for each state's probability of ever reaching default (the last state).

    States that cannot reach default are fixed at 0 first, so the system has a unique solution.
    """
    size = len(transitions)
    can_default = np.linalg.matrix_power(
        (transitions > 0) | np.eye(size, dtype=bool), size
    )[:, -1]
    transient_states = np.flatnonzero(can_default[:-1])
    transient_matrix = transitions[np.ix_(transient_states, transient_states)]
    probabilities = np.eye(size)[-1]
    probabilities[transient_states] = np.linalg.solve(
        np.eye(len(transient_states)) - transient_matrix,
        transitions[transient_states, -1],
    )
    return probabilities.clip(0, 1)


def realized_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed roll rates between the opening buckets of consecutive months.

    Bucket -1 means the contract has exited the report.
    """
    prior = read_table(spark, data_dir, "prior_report")
    from_bucket_total = F.sum("contracts").over(
        Window.partitionBy("month_start", "from_bucket")
    )
    transition_counts = count_bucket_transitions(prior, get_observed_months(prior))
    return transition_counts.withColumn(
        "roll_rate", ratio("contracts", from_bucket_total)
    )


def bucket_exposure_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 12
) -> DataFrame:
    """Forecast contracts and principal per bucket by applying the observed roll rates monthly.

    The forecast starts from the latest month and assumes no new loans or repayments.
    """
    prior = read_table(spark, data_dir, "prior_report")
    months = get_observed_months(prior)
    transitions = build_transition_matrix(count_bucket_transitions(prior, months))
    probabilities = [
        {
            "origin": from_bucket,
            "months_ahead": step,
            "bucket": to_bucket,
            "chance": float(prob),
        }
        for step in range(horizon + 1)
        for from_bucket, row in zip(STATES, np.linalg.matrix_power(transitions, step))
        for to_bucket, prob in zip(STATES, row)
    ]
    opening_exposure = (
        _get_latest_openings(prior, months)
        .groupBy(F.col("bucket").alias("origin"))
        .agg(F.count("*").alias("contracts"), F.sum("opn_pos").alias("pos"))
    )

    def expected_value(name: str) -> Column:
        return F.sum(fill_null(name, 0).cast("double") * F.col("chance")).alias(
            f"expected_{name}"
        )

    return (
        spark.createDataFrame(pa.Table.from_pylist(probabilities))
        .join(opening_exposure, "origin", "left")
        .groupBy(F.col("months_ahead").cast("int"), F.col("bucket").cast("int"))
        .agg(expected_value("contracts"), expected_value("pos"))
    )


def eventual_default_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each active contract's probability of exceeding 180 days past due before exiting."""
    prior = read_table(spark, data_dir, "prior_report")
    months = get_observed_months(prior)
    state_probs = compute_default_probabilities(
        build_transition_matrix(count_bucket_transitions(prior, months))
    )
    default_prob = F.get(F.lit(state_probs.tolist()), F.col("bucket") - EXITED_STATE)
    return _get_latest_openings(prior, months).select(
        "contract_id",
        "bucket",
        "opn_pos",
        default_prob.alias("default_chance"),
        (default_prob * F.col("opn_pos").cast("double")).alias("expected_default_pos"),
    )


def projection_backtest(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Backtest each run's unresolved predictions against the next month's opening buckets."""
    prior, par = read_tables(spark, data_dir, "prior_report", "par_lines")
    predictions = (
        compute_resolution_status(prior, par, policy)
        .groupBy(*LOAN_KEY)
        .agg(
            F.bool_or(F.col("cih_reso") == UNRESOLVED).alias("flagged"),
            bucket_or_current(F.max("opn_dpd")).alias("bucket"),
        )
    )
    flagged = F.col("flagged")
    worsened = F.col("next_bucket") > F.col("bucket")
    true_positives = F.count_if(flagged & worsened)
    return (
        attach_next_bucket(predictions, prior)
        .filter(F.col("next_bucket").isNotNull())
        .groupBy("run_date")
        .agg(
            true_positives.alias("hits"),
            F.count_if(flagged & ~worsened).alias("false_alarms"),
            F.count_if(~flagged & worsened).alias("misses"),
            F.count_if(~flagged & ~worsened).alias("quiet"),
            ratio(true_positives, F.count_if(flagged)).alias("precision_rate"),
            ratio(true_positives, F.count_if(worsened)).alias("recall_rate"),
        )
    )


def _get_latest_openings(prior: DataFrame, months: Sequence[date]) -> DataFrame:
    return monthly_openings(
        prior.filter(F.col("run_date") >= max(months, default=date.max))
    )
