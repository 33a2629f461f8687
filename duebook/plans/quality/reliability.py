"""Upstream reliability checks: old-payment list accuracy and booking delays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.conditions import first_match
from duebook.functions.dates import days_between
from duebook.functions.numbers import money_total, ratio
from duebook.functions.text import normalize_id
from duebook.operators.eligibility import union_old_payment_keys
from duebook.operators.joins import flag_matching_keys
from duebook.operators.payments import get_all_receipts, build_ledger
from duebook.sources.tables import read_tables


def old_payment_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the old-payment lists, whose entries exempt every payment they match.

    An entry is ``shared`` if it exempts payments of several contracts, ``exact`` if of at most
    one, ``case_or_space`` if it matches only after normalization, and otherwise ``unused``.
    """
    payments, hybrid, *old_payment_lists = read_tables(
        spark, data_dir, "payments", "hybrid_events", "ots_normal", "ots_hybrid"
    )
    join_key = ["feed", "payment_ref"]
    normalized_key = ["feed", "tidy_ref"]
    normalized_ref = normalize_id("payment_ref", strip=True)
    entries = (
        union_old_payment_keys(*old_payment_lists)
        .dropna()
        .groupBy(*join_key)
        .agg(F.count("*").alias("entries"), normalized_ref.alias("tidy_ref"))
    )
    ref_counts = (
        build_ledger(payments, hybrid)
        .groupBy(*join_key)
        .agg(
            F.count("*").alias("payment_rows"),
            F.count_distinct("contract_id").alias("contracts"),
        )
    )
    normalized = ref_counts.withColumn("tidy_ref", normalized_ref)
    match_status = first_match(
        [
            (F.col("contracts") > 1, "shared"),
            (F.col("payment_rows") > 0, "exact"),
            (F.col("nearly_matches"), "case_or_space"),
        ],
        "unused",
    )
    return (
        flag_matching_keys(
            entries.join(ref_counts, join_key, "left"),
            normalized,
            normalized_key,
            "nearly_matches",
        )
        .fillna(0, ["payment_rows", "contracts"])
        .select(
            *join_key,
            "entries",
            "payment_rows",
            "contracts",
            match_status.alias("verdict")
        )
    )


def booking_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days between receipt and booking for each feed.

    ``booked_share`` is the cumulative share of receipts booked within that delay, which indicates
    how long a published report is worth rerunning. Receipts are deduplicated across extracts.
    """
    receipts = get_all_receipts(
        *read_tables(spark, data_dir, "payments", "hybrid_events")
    )
    delay = days_between(F.col("posted_at").cast("date"), "received_on").alias(
        "delay_days"
    )
    # Window partitions stay small: one row per day of delay.
    window = Window.partitionBy("feed")
    booked_share = ratio(
        F.sum("receipts").over(window.orderBy("delay_days")),
        F.sum("receipts").over(window),
    )
    return (
        receipts.filter(F.col("worth") > 0)
        .dropna(subset=["received_on", "posted_at"])
        .select(
            "feed", "contract_id", "payment_ref", "received_on", "posted_at", "worth"
        )
        .distinct()
        .groupBy("feed", delay)
        .agg(F.count("*").alias("receipts"), money_total("worth").alias("amount"))
        .withColumn("booked_share", booked_share)
    )
