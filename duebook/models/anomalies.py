"""Rank payments by how anomalous they are relative to their contract's other payments.

Each contract has a profile of its payment amounts, modes and times of day. Scoring is
leave-one-out: a payment is excluded from the contract profile it is scored against. Profiles are
shrunk toward the portfolio-wide profile, which is the only baseline for contracts without history.

Profiles consist only of sums and counts, so fitting needs only aggregations and scoring only joins,
regardless of how many payments a single contract has.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.conditions import fill_null, first_match
from duebook.functions.numbers import MONEY_TOTAL, clamp
from duebook.functions.text import is_auto_debit, tidy_mode
from duebook.operators.joins import lookup_join
from duebook.operators.ordering import compute_descending_ranks
from duebook.operators.payments import get_all_receipts
from duebook.sources.sinks import write_edition
from duebook.sources.tables import read_tables
from duebook.workspace import materialize, new_scratch_path

# Weight of the portfolio-wide prior, as a pseudo-count of a contract's own payments.
_PRIOR_PAYMENTS = 3
# Contracts differ most in their typical amount, so amounts use a weaker prior.
_PRIOR_AMOUNTS = 1
_TIME_OF_DAY_BINS = 4
# Log-amount deviations are modelled as Student's t, with a scale of at least ten percent.
_DEGREES_OF_FREEDOM = 8
_MIN_VARIANCE = 0.01
# Deviations are clipped to this range during fitting so that outliers do not inflate the variance.
_USUAL_DEVIATIONS = (math.log(1 / 100), math.log(4))
_RANK_BUCKET_WIDTH = 0.01

_RECEIPT_COLUMNS = (
    "feed",
    "contract_id",
    "payment_ref",
    "posted_at",
    "payment_mode",
    "amount",
)


def deduplicate_receipts(
    payments: DataFrame, hybrid_events: DataFrame, prior: DataFrame
) -> DataFrame:
    """Deduplicate receipts from both feeds across all extracts and add each contract's ``emi``."""
    emi_by_contract = (
        prior.filter(F.col("emi") > 0)
        .groupBy("contract_id")
        .agg(F.max("emi").alias("emi"))
    )
    mode = F.when(is_auto_debit("payment_mode"), "auto debit").otherwise(
        tidy_mode("payment_mode")
    )
    receipts = (
        get_all_receipts(payments, hybrid_events)
        .filter(F.col("contract_id").isNotNull() & (F.col("worth") > 0))
        .withColumns({"payment_mode": mode, "amount": F.col("worth").cast(MONEY_TOTAL)})
        .select(*_RECEIPT_COLUMNS)
        .distinct()
    )
    return lookup_join(receipts, emi_by_contract, ["contract_id"])


def add_receipt_features(receipts: DataFrame) -> DataFrame:
    """Add the ``size``, ``deviation``, ``mode`` and ``timing`` features used to build profiles.

    ``size`` is the log ratio of the amount to the instalment, or to the portfolio's geometric mean
    payment if there is no instalment. ``deviation`` is ``size`` minus the contract's leave-one-out
    mean size, which is shrunk toward one instalment. ``timing`` is null if ``posted_at`` is null.
    """
    (mean_log_amount,) = receipts.agg(F.round(F.avg(F.log("amount")), 6)).first()
    with_size = receipts.withColumn(
        "size", F.log("amount") - fill_null(F.log("emi"), mean_log_amount)
    )
    totals = with_size.groupBy("contract_id").agg(
        F.sum("size").alias("sizes"), F.count("*").alias("n")
    )
    expected_size = (F.col("sizes") - F.col("size")) / (F.col("n") - 1 + _PRIOR_AMOUNTS)
    features = {
        "deviation": F.col("size") - expected_size,
        "mode": fill_null("payment_mode", ""),
        "timing": F.floor(F.hour("posted_at") * _TIME_OF_DAY_BINS / 24),
    }
    return (
        lookup_join(with_size, totals, ["contract_id"])
        .withColumns(features)
        .drop("sizes", "n")
    )


def build_contract_profiles(features_df: DataFrame) -> DataFrame:
    """Aggregate the payment count, mean size and profile feature sums for each contract."""
    sums = [F.sum(feature).alias(name) for name, feature in _profile_features().items()]
    return features_df.groupBy("contract_id").agg(
        F.count("*").alias("payments"), F.avg("size").alias("mean_size"), *sums
    )


def compute_mode_frequencies(features_df: DataFrame) -> DataFrame:
    """Count payments by contract and mode, and add each mode's portfolio-wide count."""
    counts = features_df.groupBy("contract_id", "mode").agg(
        F.count("*").alias("own_uses")
    )
    return lookup_join(
        counts,
        counts.groupBy("mode").agg(F.sum("own_uses").alias("book_uses")),
        ["mode"],
    )


def score_receipts(
    features_df: DataFrame, profiles: DataFrame, mode_counts: DataFrame
) -> DataFrame:
    """Compute amount, mode and timing surprisals in nats, their sum and the ``main_reason``."""
    features = _profile_features()
    totals = profiles.agg(
        *[F.sum(name).alias(name) for name in [*features, "payments"]]
    ).first()

    def smoothed_mean(leave_one_out_sum: Column, portfolio_sum: Column) -> Column:
        prior = portfolio_sum * _PRIOR_PAYMENTS / F.lit(totals.payments)
        return (leave_one_out_sum + prior) / (F.col("payments") - 1 + _PRIOR_PAYMENTS)

    expected = {
        name: smoothed_mean(F.col(name) - value, F.lit(totals[name]))
        for name, value in features.items()
    }
    timing_cases = [
        (F.col("timing") == i, expected[f"timing_{i}"])
        for i in range(_TIME_OF_DAY_BINS)
    ]
    surprisals = {
        "amount": _size_surprisal(expected),
        "mode": F.log(1 / smoothed_mean(F.col("own_uses") - 1, F.col("book_uses"))),
        "timing": F.log(1 / first_match(timing_cases, 1)),
    }
    scores = [
        F.round(value, 4).alias(f"{reason}_surprise")
        for reason, value in surprisals.items()
    ]
    with_profiles = lookup_join(features_df, profiles, ["contract_id"])
    scored = lookup_join(with_profiles, mode_counts, ["contract_id", "mode"]).select(
        *_RECEIPT_COLUMNS, *scores
    )
    by_reason = {reason: F.col(f"{reason}_surprise") for reason in surprisals}
    max_score = F.greatest(*by_reason.values())
    main_reason = first_match(
        [(value == max_score, reason) for reason, value in by_reason.items()]
    )
    return scored.withColumns(
        {
            "anomaly_score": F.round(sum(by_reason.values()), 4),
            "main_reason": main_reason,
        }
    )


def payment_anomaly_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank receipts from both feeds for review by descending anomaly score."""
    output_dir = output_dir or new_scratch_path(spark, "anomalies")
    tables = read_tables(spark, data_dir, "payments", "hybrid_events", "prior_report")
    receipts = materialize(deduplicate_receipts(*tables), "receipts")
    features_df = materialize(add_receipt_features(receipts), "described-receipts")
    profiles = write_edition(
        build_contract_profiles(features_df), f"{output_dir}/payment_profiles"
    )
    mode_counts = write_edition(
        compute_mode_frequencies(features_df), f"{output_dir}/payment_modes"
    )
    scores = score_receipts(features_df, profiles, mode_counts)
    saved_scores = write_edition(scores, f"{output_dir}/anomaly_scores")
    ranks = compute_descending_ranks(
        saved_scores, "anomaly_score", _RANK_BUCKET_WIDTH, "review_rank"
    )
    return lookup_join(saved_scores, ranks, ["anomaly_score"]).select(
        "review_rank", *saved_scores.columns
    )


def _profile_features() -> dict[str, Column]:
    """Return the features a profile sums: one-sided squared deviations and one-hot time bins."""
    lower_bound, upper_bound = _USUAL_DEVIATIONS
    timing = F.col("timing")
    return {
        "spread_above": clamp("deviation", 0.0, upper_bound) ** 2,
        "spread_below": clamp("deviation", lower_bound, 0.0) ** 2,
        **{
            f"timing_{i}": timing.eqNullSafe(i).cast("int")
            for i in range(_TIME_OF_DAY_BINS)
        },
    }


def _size_surprisal(expected: Mapping[str, Column]) -> Column:
    """Compute size surprisal with a variance per side, as underpayments outnumber overpayments."""
    deviation = F.col("deviation")
    semivariance = F.when(deviation > 0, expected["spread_above"]).otherwise(
        expected["spread_below"]
    )
    variance = F.greatest(2 * semivariance, F.lit(_MIN_VARIANCE))
    return (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p(deviation**2 / variance / _DEGREES_OF_FREEDOM)
    )
