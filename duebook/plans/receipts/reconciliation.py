"""Reconciliation of payments against cash notices, bounces and principal, and across feeds.

Payments are heavily skewed towards the suspense contract, so one side of every join is first
reduced to distinct keys, days or totals. No join has raw rows on both sides.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.conditions import fill_null, first_match
from duebook.functions.dates import days_between, parse_mixed_date, same_month
from duebook.functions.numbers import MONEY, MONEY_TOTAL, money_total
from duebook.functions.text import normalize_id, says_yes
from duebook.operators.joins import semi_join, lookup_join
from duebook.operators.payments import get_all_receipts, filter_receipts, payment_worth
from duebook.operators.runs import LOAN_KEY
from duebook.policy import STANDARD_POLICY, Policy
from duebook.sources.tables import read_tables


def cash_notice_reconciliation(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Check that the cash reported by branches was posted to a payment feed within a week.

    A notice is ``posted`` if its exact amount was posted, ``pending`` while its posting window is
    still open, ``other_amount`` if only different amounts were posted, and otherwise ``missing``.
    """
    notices, payments, hybrid = read_tables(
        spark, data_dir, "cih_notices", "payments", "hybrid_events"
    )
    flagged_notices = (
        notices.filter(says_yes("cih_flag"))
        .withColumn("contract_id", normalize_id("contract_id"))
        .select(*LOAN_KEY, "transaction_date", "notice_amount")
        .dropna()
        .distinct()
    )
    postings = get_all_receipts(payments, hybrid).select(
        *LOAN_KEY,
        F.col("worth").try_cast(MONEY).alias("notice_amount"),
        F.col("posted_at").cast("date").alias("day"),
    )
    amount_key = [*LOAN_KEY, "notice_amount"]
    dates_by_amount = (
        semi_join(postings, flagged_notices, LOAN_KEY)
        .groupBy(*amount_key)
        .agg(F.collect_set("day").alias("exact_days"))
    )
    dates_by_loan = (
        dates_by_amount.select(*LOAN_KEY, F.explode_outer("exact_days").alias("day"))
        .groupBy(*LOAN_KEY)
        .agg(F.collect_set("day").alias("any_days"))
    )

    def in_posting_window(day: Column) -> Column:
        return days_between(day, "transaction_date").between(
            0, policy.cash_posting_days
        )

    status = first_match(
        [
            (F.col("posted_on").isNotNull(), "posted"),
            (
                days_between("run_date", "transaction_date")
                <= policy.cash_posting_days,
                "pending",
            ),
            (F.exists("any_days", in_posting_window), "other_amount"),
        ],
        "missing",
    )
    return (
        lookup_join(
            lookup_join(flagged_notices, dates_by_amount, amount_key),
            dates_by_loan,
            LOAN_KEY,
        )
        .withColumn("posted_on", F.array_min(F.filter("exact_days", in_posting_window)))
        .select(*flagged_notices.columns, status.alias("status"), "posted_on")
    )


def bounce_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recovery time and amount for each loan whose debit bounced in the run's month."""
    prior, payments, hybrid = read_tables(
        spark, data_dir, "prior_report", "payments", "hybrid_events"
    )
    bounces = (
        prior.select(*LOAN_KEY, parse_mixed_date("bounced_date").alias("bounced_date"))
        .filter(
            F.col("contract_id").isNotNull() & same_month("bounced_date", "run_date")
        )
        .distinct()
    )
    feeds = [
        semi_join(feed, bounces, LOAN_KEY).distinct() for feed in (payments, hybrid)
    ]
    daily_totals = (
        get_all_receipts(*feeds)
        .filter(F.col("worth") > 0)
        .groupBy(*LOAN_KEY, "received_on")
        .agg(F.count("*").alias("receipts"), F.sum("worth").alias("worth"))
    )
    after_bounce = F.col("received_on") >= F.col("bounced_date")
    first_receipt_date = F.min(F.when(after_bounce, F.col("received_on")))
    return (
        bounces.join(daily_totals, list(LOAN_KEY), "left")
        .groupBy(*LOAN_KEY, "bounced_date")
        .agg(
            first_receipt_date.alias("first_receipt_date"),
            days_between(first_receipt_date, "bounced_date").alias("days_to_recover"),
            F.sum(F.when(after_bounce, F.col("receipts")).otherwise(0)).alias(
                "receipts"
            ),
            money_total("worth", after_bounce).alias("recovered"),
        )
    )


def cross_feed_double_postings(
    spark: SparkSession, data_dir: str, max_days_apart: int = 2
) -> DataFrame:
    """Find likely duplicate receipts across the two feeds: same loan and amount, nearby dates.

    Hybrid rows are counted per day and exploded to the surrounding dates, which turns the range
    join into an equi-join with only a few matches per payment.
    """
    payments, hybrid = read_tables(spark, data_dir, "payments", "hybrid_events")
    normal_receipts = payments.dropna(subset=["transaction_id"]).select(
        *LOAN_KEY,
        "transaction_id",
        payment_worth().try_cast(MONEY).alias("amount"),
        parse_mixed_date("receipt_date").alias("received_on"),
    )
    day_offsets = F.sequence(F.lit(-max_days_apart), F.lit(max_days_apart))
    hybrid_candidates = (
        filter_receipts(hybrid)
        .filter(F.col("amount") > 0)
        .distinct()
        .groupBy(*LOAN_KEY, "amount", parse_mixed_date("event_date").alias("event_on"))
        .agg(F.count("*").alias("hybrid_rows"))
        .withColumn("shift", F.explode(day_offsets))
        .withColumn("received_on", F.date_add("event_on", "shift"))
    )
    receipt_key = [*LOAN_KEY, "transaction_id", "amount"]
    return (
        lookup_join(
            normal_receipts,
            hybrid_candidates,
            [*LOAN_KEY, "amount", "received_on"],
            "inner",
        )
        .groupBy(*receipt_key, "event_on", "hybrid_rows")
        .agg(F.min(F.abs("shift")).alias("days_apart"))
        .groupBy(*receipt_key)
        .agg(
            F.sum("hybrid_rows").alias("hybrid_rows"),
            F.min("days_apart").alias("days_apart"),
        )
    )


def principal_reconciliation(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Find own-pool loans whose principal reduction this month differs from the principal posted."""
    prior, payments = read_tables(spark, data_dir, "prior_report", "payments")
    principal_reductions = (
        prior.filter(F.col("colend_ratio") == policy.own_pool)
        .dropna(subset=["contract_id", "opn_pos", "current_pos"])
        .groupBy(*LOAN_KEY)
        .agg(
            F.max(F.col("opn_pos") - F.col("current_pos"))
            .cast(MONEY_TOTAL)
            .alias("pos_drop")
        )
    )
    postings = (
        payments.filter(
            same_month("posted_at", "run_date") & (F.col("principal_paid") != 0)
        )
        .distinct()
        .groupBy(*LOAN_KEY)
        .agg(F.sum("principal_paid").alias("principal_posted"))
    )
    principal_posted = fill_null("principal_posted", 0).cast(MONEY_TOTAL)
    difference = (F.col("pos_drop") - principal_posted).cast(MONEY_TOTAL)
    return (
        principal_reductions.join(postings, list(LOAN_KEY), "left")
        .withColumns({"principal_posted": principal_posted, "difference": difference})
        .filter(F.col("difference") != 0)
    )
