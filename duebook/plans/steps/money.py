"""Views of the payment ledger after each step in computing a loan's collections."""

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.dates import days_between
from duebook.operators import eligibility, payments
from duebook.operators.joins import distinct_keys
from duebook.sources.tables import read_payment_feeds, read_table, read_tables


def payments_from_run_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal payments dated in or after their run month."""
    return payments.filter_from_run_month(read_table(spark, data_dir, "payments"))


def payments_without_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal payments, excluding balance transfers."""
    return payments.filter_payment_mode(read_table(spark, data_dir, "payments"))


def payments_without_relief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal payments, excluding interest relief."""
    return payments.filter_narration(read_table(spark, data_dir, "payments"))


def ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows from both feeds, with amounts split into instalment and charges."""
    feeds = read_tables(spark, data_dir, "payments", "hybrid_events")
    return payments.build_ledger(*feeds).select(*payments.LEDGER_LINE_COLUMNS)


def old_payment_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate the two old-payment lists."""
    old_payment_keys = eligibility.union_old_payment_keys(
        *read_tables(spark, data_dir, "ots_normal", "ots_hybrid")
    )
    return distinct_keys(old_payment_keys, ["feed", "payment_ref"])


def lines_with_old_payment_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate lines, flagging those that appear in an old-payment list."""
    feeds = read_tables(spark, data_dir, "payments", "hybrid_events")
    candidates = payments.get_candidate_payments(*feeds).select(
        *payments.LEDGER_LINE_COLUMNS
    )
    return eligibility.tag_ots(candidates, old_payment_list(spark, data_dir))


def lines_with_loan_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich candidate lines with the bucket, cash date and bounce date used by eligibility rules."""
    prior = read_table(spark, data_dir, "prior_report")
    return eligibility.enrich_payments(
        lines_with_old_payment_tag(spark, data_dir), prior
    )


def days_from_receipt_to_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate lines with the number of days from receipt to the loan's bounce date."""
    lines = lines_with_loan_state(spark, data_dir)
    return lines.withColumn(
        "days_to_bounce", days_between("bounced_date", "received_on")
    )


def lines_after_auto_debit_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate lines with auto-debits on deeply delinquent loans flagged as excluded."""
    return eligibility.exclude_auto_debit(lines_with_loan_state(spark, data_dir))


def lines_after_pre_bounce_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate lines with pre-bounce payments also flagged as excluded."""
    return eligibility.exclude_pre_bounce(lines_after_auto_debit_rule(spark, data_dir))


def lines_after_old_payment_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate lines, flagging those that count after the old-payment exemption."""
    return eligibility.apply_ots_exemption(lines_after_pre_bounce_rule(spark, data_dir))


def counted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger lines included in the collection totals."""
    return eligibility.filter_counted(lines_after_old_payment_rule(spark, data_dir))


def normal_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collection totals for the normal feed only."""
    return eligibility.sum_normal_collections(_load_counted_payments(spark, data_dir))


def hybrid_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collection totals for the hybrid feed only."""
    return eligibility.sum_hybrid_collections(_load_counted_payments(spark, data_dir))


def combined_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the collection totals of the normal and hybrid feeds."""
    counted = _load_counted_payments(spark, data_dir)
    feed_totals = eligibility.sum_normal_collections(
        counted
    ), eligibility.sum_hybrid_collections(counted)
    return eligibility.combine_totals(*feed_totals)


def _load_counted_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = read_payment_feeds(spark, data_dir)
    return eligibility.get_counted_payments(
        payments.get_candidate_payments(feeds.payments, feeds.hybrid_events),
        eligibility.union_old_payment_keys(feeds.ots_normal, feeds.ots_hybrid),
        feeds.prior_report,
    )
