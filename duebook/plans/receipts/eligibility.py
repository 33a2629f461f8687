"""Payment eligibility audits: whether each payment counts, by which rule, and if it is reported."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.conditions import fill_null
from duebook.functions.numbers import (
    MONEY_TOTAL,
    null_safe_sum,
    clamp,
    money_total,
    ratio,
)
from duebook.operators.adjustments import select_flagged_bounces
from duebook.operators.columns import union_feeds
from duebook.operators.delinquency import filter_pool, in_book
from duebook.operators.eligibility import (
    AUTO_DEBIT,
    COUNTED,
    OTS_EXEMPT,
    PRE_BOUNCE,
    TOTAL_COLUMNS,
    PaymentFeeds,
    collected_totals,
    enrich_payments_weighted,
    filter_ots_tagged,
    apply_eligibility_rules_untagged,
    union_old_payment_keys,
    tag_ots,
    verdict,
    weighted_amount,
)
from duebook.operators.joins import repeat_rows
from duebook.operators.payments import (
    INSTALMENT_AMOUNT_COLUMNS,
    build_ledger,
    screen_payments,
)
from duebook.operators.runs import LOAN_KEY
from duebook.policy import STANDARD_POLICY, Policy
from duebook.sources.sinks import rebalance_by_run, write_edition
from duebook.sources.tables import read_payment_feeds, read_table, read_tables
from duebook.workspace import new_scratch_path


def ots_tagged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each payment feed that match its old-payment (OTS) list."""
    payments, hybrid, *ots_lists = read_tables(
        spark, data_dir, "payments", "hybrid_events", "ots_normal", "ots_hybrid"
    )
    tagged = tag_ots(build_ledger(payments, hybrid), union_old_payment_keys(*ots_lists))
    return filter_ots_tagged(tagged).select(
        "feed",
        *LOAN_KEY,
        F.col("payment_ref").alias("ots_key"),
        "payment_mode",
        "emi_amount",
        "lpp_amount",
    )


def payment_eligibility(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write an audit table with the rule that determined each payment's eligibility."""
    payment_lines = _get_lines_with_eligibility(
        read_payment_feeds(spark, data_dir), policy
    )
    verdicts = repeat_rows(payment_lines, "copies").select(
        "feed",
        *LOAN_KEY,
        "payment_ref",
        "emi_amount",
        "lpp_amount",
        verdict().alias("verdict"),
    )
    output_dir = output_dir or new_scratch_path(spark, "eligibility")
    return write_edition(
        rebalance_by_run(verdicts), f"{output_dir}/payment_verdicts", ["run_date"]
    )


def exclusion_waterfall(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Reconcile each feed's gross instalment amount to the counted amount, by exclusion step.

    ``gross - lost_to_nulls + added_by_repeats`` equals the sum of the four columns after them.
    """
    feeds = read_payment_feeds(spark, data_dir)
    group_keys = ["run_date", "feed"]
    gross_amount = null_safe_sum(*INSTALMENT_AMOUNT_COLUMNS, "amount")
    gross_totals = (
        build_ledger(feeds.payments, feeds.hybrid_events)
        .groupBy(*group_keys)
        .agg(
            money_total(gross_amount).alias("gross"),
            money_total(gross_amount, F.isnull("emi_amount")).alias("lost_to_nulls"),
        )
    )

    def sum_where(condition: Column) -> Column:
        return money_total("money", condition)

    verdict_col = F.col("verdict")
    verdict_totals = (
        _get_lines_with_eligibility(feeds, policy)
        .groupBy(*group_keys, verdict().alias("verdict"))
        .agg(F.sum(weighted_amount("emi_amount")).alias("money"))
        .groupBy(*group_keys)
        .agg(
            money_total("money").alias("judged"),
            sum_where(
                ~verdict_col.isin(AUTO_DEBIT, PRE_BOUNCE, COUNTED, OTS_EXEMPT)
            ).alias("filtered"),
            sum_where(verdict_col == AUTO_DEBIT).alias("auto_debit"),
            sum_where(verdict_col == PRE_BOUNCE).alias("pre_bounce"),
            sum_where(verdict_col.isin(COUNTED, OTS_EXEMPT)).alias("counted"),
        )
    )
    added_by_repeats = F.col("judged") - F.col("gross") + F.col("lost_to_nulls")
    return gross_totals.join(verdict_totals, group_keys).select(
        *gross_totals.columns,
        added_by_repeats.cast(MONEY_TOTAL).alias("added_by_repeats"),
        "filtered",
        "auto_debit",
        "pre_bounce",
        "counted",
    )


def unreported_collections(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return eligible collections for contracts that are missing from the report."""
    feeds = read_payment_feeds(spark, data_dir)
    prior_loans = feeds.prior_report.select(
        *LOAN_KEY, in_book(policy).alias("reported")
    )
    bounced_loans = select_flagged_bounces(
        read_table(spark, data_dir, "bounces"), policy
    )
    contracts = (
        union_feeds(prior_loans, bounced_loans.withColumn("reported", F.lit(True)))
        .groupBy(*LOAN_KEY)
        .agg(F.bool_or(fill_null("reported", False)).alias("reported"))
    )
    reason = F.when(F.isnull("reported"), "unknown_contract").otherwise("outside_book")
    return (
        collected_totals(feeds, policy)
        .join(contracts, list(LOAN_KEY), "left")
        .filter(~fill_null("reported", False))
        .select(*LOAN_KEY, *TOTAL_COLUMNS, reason.alias("reason"))
    )


def collection_efficiency(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compare instalment amounts collected with instalments due, per run and bucket.

    Each loan's contribution to the efficiency is capped at its own instalment, so one prepayment
    cannot mask loans that paid nothing.
    """
    feeds = read_payment_feeds(spark, data_dir)
    loans = (
        filter_pool(feeds.prior_report, policy)
        .filter(F.col("contract_id").isNotNull() & (F.col("emi") > 0))
        .groupBy(*LOAN_KEY)
        .agg(F.max("emi").alias("emi"), F.max("coll_cat").alias("coll_cat"))
    )
    collected = fill_null("emi_collected", 0)
    return (
        loans.join(collected_totals(feeds, policy), list(LOAN_KEY), "left")
        .groupBy("run_date", "coll_cat")
        .agg(
            F.count("*").alias("loans"),
            F.count_if(collected >= F.col("emi")).alias("paid_in_full"),
            money_total("emi").alias("emi_due"),
            money_total(collected).alias("emi_collected"),
            money_total(clamp(collected, 0, F.col("emi"))).alias("capped_collected"),
        )
        .withColumn("efficiency", ratio("capped_collected", "emi_due"))
    )


def _get_lines_with_eligibility(feeds: PaymentFeeds, policy: Policy) -> DataFrame:
    ledger = screen_payments(build_ledger(feeds.payments, feeds.hybrid_events), policy)
    enriched = enrich_payments_weighted(ledger, feeds.prior_report)
    return apply_eligibility_rules_untagged(
        enriched, union_old_payment_keys(feeds.ots_normal, feeds.ots_hybrid), policy
    )
