"""Event-time streaming aggregations of payments: hourly, sliding 7-day and session windows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.conditions import holds
from duebook.functions.dates import month_start
from duebook.functions.numbers import MONEY_TOTAL, money_total, ratio
from duebook.functions.text import equals_ci, is_auto_debit, tidy_mode
from duebook.operators.columns import union_feeds
from duebook.operators.payments import BOUNCE_EVENT, RECEIPT_EVENT, payment_worth
from duebook.session import cached
from duebook.sources.versioned import VersionedTable
from duebook.streaming.runner import (
    process_deduplicated_batches,
    aggregate_incrementally,
    stream_table,
)
from duebook.workspace import new_scratch_path

SESSION_GAP_MINUTES = 30

_HOURLY_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "payment_mode": "string",
    "receipts": "bigint",
    "amount": MONEY_TOTAL,
    "reversals": "bigint",
}
_WEEKLY_SCHEMA = {
    "window_start": "date",
    "debits": "bigint",
    "bounced": "bigint",
    "bounced_amount": MONEY_TOTAL,
}
_SESSION_SCHEMA = {
    "contract_id": "string",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "receipts": "bigint",
    "amount": MONEY_TOTAL,
}


def maintain_hourly_receipts(payments: DataFrame, output_dir: str) -> DataFrame:
    """Incrementally aggregate deduplicated receipts by hour and payment mode."""
    receipts = payments.dropna(subset=["posted_at"]).select(
        "transaction_id",
        "posted_at",
        tidy_mode("payment_mode").alias("payment_mode"),
        payment_worth().alias("worth"),
    )

    def aggregate_by_hour(batch_df: DataFrame) -> DataFrame:
        hour_start = F.window("posted_at", "1 hour").start.alias("hour_start")
        return batch_df.groupBy(hour_start, "payment_mode").agg(
            F.count("*").alias("receipts"),
            money_total("worth").alias("amount"),
            F.count_if(F.col("worth") < 0).alias("reversals"),
        )

    table = VersionedTable(
        payments.sparkSession, f"{output_dir}/hourly_receipts", _HOURLY_SCHEMA
    )
    return aggregate_incrementally(
        receipts, table, aggregate_by_hour, ["hour_start", "payment_mode"]
    )


def stream_hourly_receipts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream receipt counts and amounts by posting hour and payment mode."""
    payments = stream_table(spark, data_dir, "payments")
    return maintain_hourly_receipts(
        payments, output_dir or new_scratch_path(spark, "hourly-receipts")
    )


def maintain_bounce_rates(hybrid_events: DataFrame, output_dir: str) -> DataFrame:
    """Incrementally compute bounce rates of deduplicated auto-debits over sliding 7-day windows."""
    is_bounced = equals_ci("event_type", BOUNCE_EVENT)
    is_debit_attempt = is_auto_debit("payment_mode") & (
        is_bounced | equals_ci("event_type", RECEIPT_EVENT)
    )
    debits = (
        hybrid_events.filter(is_debit_attempt)
        .dropna(subset=["posted_at"])
        .drop("run_date")
    )

    def aggregate_by_window(batch_df: DataFrame) -> DataFrame:
        window_start = (
            F.window("posted_at", "7 days", "1 day")
            .start.cast("date")
            .alias("window_start")
        )
        return batch_df.groupBy(window_start).agg(
            F.count("*").alias("debits"),
            F.count_if(is_bounced).alias("bounced"),
            money_total("amount", is_bounced).alias("bounced_amount"),
        )

    table = VersionedTable(
        hybrid_events.sparkSession, f"{output_dir}/weekly_debits", _WEEKLY_SCHEMA
    )
    weekly_debits = aggregate_incrementally(
        debits, table, aggregate_by_window, ["window_start"]
    )
    return weekly_debits.withColumn("bounce_rate", ratio("bounced", "debits"))


def stream_sliding_bounce_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the auto-debit bounce rate of co-lent loans over a 7-day window that slides daily."""
    hybrid_events = stream_table(spark, data_dir, "hybrid_events")
    return maintain_bounce_rates(
        hybrid_events, output_dir or new_scratch_path(spark, "bounce-rates")
    )


def build_partial_sessions(receipts: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each contract's receipts into tumbling windows of ``gap_minutes``.

    Receipts in one window are never further apart than the gap, so they belong to the same
    session. This limits the later sort to one row per window, however many payments a contract has.
    """
    window_start = F.window("posted_at", f"{gap_minutes} minutes").start.alias("slot")
    return (
        receipts.groupBy("contract_id", window_start)
        .agg(
            F.min("posted_at").alias("session_start"),
            F.max("posted_at").alias("session_end"),
            F.count("*").alias("receipts"),
            money_total("worth").alias("amount"),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each contract's full or partial sessions that are at most ``gap_minutes`` apart."""
    contract_window = Window.partitionBy("contract_id").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        contract_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        F.col("session_start") - _minute_interval(gap_minutes) <= max_previous_end
    )
    return (
        sessions.withColumn("opens", ~holds(is_within_gap))
        .withColumn("session_no", F.count_if("opens").over(contract_window))
        .groupBy("contract_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("receipts").alias("receipts"),
            money_total("amount").alias("amount"),
        )
        .drop("session_no")
    )


def maintain_payment_sessions(
    payments: DataFrame, output_dir: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge each new receipt of a payments stream into its contract's stored sessions."""
    receipts = payments.dropna(subset=["contract_id", "posted_at"]).select(
        "contract_id", "transaction_id", "posted_at", payment_worth().alias("worth")
    )
    path = f"{output_dir}/payment_sessions"
    table = VersionedTable(
        payments.sparkSession, path, _SESSION_SCHEMA, month_start("session_end")
    )

    def merge_batch(change_id: str, batch_df: DataFrame) -> None:
        with cached(build_partial_sessions(batch_df, gap_minutes)) as partial_sessions:
            # Sessions that ended more than the gap before the batch's first receipt cannot change.
            cutoff = partial_sessions.agg(
                F.min("session_start") - _minute_interval(gap_minutes)
            ).scalar()
            affected_months = table.periods_of(
                table.read().filter(F.col("session_end") >= cutoff)
            )
            table.merge(
                change_id,
                lambda existing: merge_sessions(
                    union_feeds(existing, partial_sessions), gap_minutes
                ),
                affected_months,
            )

    return process_deduplicated_batches(receipts, table, merge_batch)


def stream_payment_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each contract's partial payments using a 30-minute inactivity gap."""
    payments = stream_table(spark, data_dir, "payments")
    return maintain_payment_sessions(
        payments, output_dir or new_scratch_path(spark, "payment-sessions")
    )


def _minute_interval(minutes: int) -> Column:
    return F.make_dt_interval(mins=F.lit(minutes))
