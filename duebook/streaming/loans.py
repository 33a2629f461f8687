"""Streaming jobs for days past due (DPD), instalment alerts and cash confirmations."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.conditions import fill_null
from duebook.functions.dates import month_start, same_month
from duebook.functions.numbers import MONEY, MONEY_TOTAL
from duebook.functions.text import says_yes
from duebook.operators.columns import union_feeds
from duebook.operators.delinquency import compute_current_dpd
from duebook.operators.joins import anti_join, semi_join, lookup_join
from duebook.operators.ordering import with_running_total
from duebook.operators.payments import instalment_paid_amount
from duebook.operators.runs import LOAN_KEY, filter_by_run_dates, get_run_dates
from duebook.policy import STANDARD_POLICY, Policy
from duebook.session import cached
from duebook.sources.tables import read_table
from duebook.sources.versioned import VersionedTable
from duebook.streaming.runner import (
    process_available_batches,
    recompute_changed_keys,
    stream_table,
)
from duebook.workspace import new_scratch_path

CONTRACT_BUCKETS = 32

_LOAN_SCHEMA = {"run_date": "date", "contract_id": "string"}
_DPD_SCHEMA = {
    "contract_id": "string",
    "last_run_date": "date",
    "current_dpd": "int",
    "previous_dpd": "int",
    "peak_dpd": "int",
    "runs": "array<struct<run_date: date, current_dpd: int>>",
}
_POSTING_TOTALS_SCHEMA = {
    **_LOAN_SCHEMA,
    "emi": MONEY,
    "posted_at": "timestamp_ntz",
    "worth": MONEY_TOTAL,
}
_ALERT_SCHEMA = {
    **_LOAN_SCHEMA,
    "emi": MONEY,
    "met_at": "timestamp_ntz",
    "paid_by_then": MONEY_TOTAL,
}
_CASH_DAY_SCHEMA = {
    "transaction_id": "string",
    "day": "date",
    "announced": "boolean",
    "first_posted_at": "timestamp_ntz",
    "confirmed_at": "timestamp_ntz",
}


def dpd_standing(dpd_df: DataFrame) -> DataFrame:
    """Compute each contract's latest, previous and peak DPD from partial maxima per run.

    ``runs`` retains only the maxima needed to merge late data: the two latest runs and the peak.
    Because a null DPD counts as 0, all runs are retained until one has a non-null DPD of 0 or more.
    """
    per_run_df = dpd_df.groupBy(*LOAN_KEY).agg(
        F.max("current_dpd").alias("current_dpd")
    )
    # Each contract's collected list is bounded to one entry per run.
    newest_first = F.sort_array(
        F.collect_list(F.struct("run_date", "current_dpd")), asc=False
    )
    runs = F.col("runs")
    raw_dpds = F.col("runs.current_dpd")
    filled_dpds = F.transform(raw_dpds, lambda dpd: fill_null(dpd, 0))
    peak_run = F.get(
        runs, F.array_position(raw_dpds, F.array_max(raw_dpds)).cast("int") - 1
    )
    retained_runs = F.array_union(F.slice(runs, 1, 2), F.array(peak_run))
    return (
        per_run_df.groupBy("contract_id")
        .agg(newest_first.alias("runs"))
        .select(
            "contract_id",
            runs[0].run_date.alias("last_run_date"),
            filled_dpds[0].alias("current_dpd"),
            F.get(filled_dpds, 1).alias("previous_dpd"),
            F.array_max(filled_dpds).alias("peak_dpd"),
            F.when(peak_run.current_dpd >= 0, retained_runs)
            .otherwise(runs)
            .alias("runs"),
        )
    )


def upsert_current_dpd(
    par_lines: DataFrame, output_dir: str, buckets: int = CONTRACT_BUCKETS
) -> DataFrame:
    """Upsert the DPD summary for the contracts in each micro-batch of arrears lines.

    The table holds one row per contract regardless of the number of runs, and a batch rewrites
    only the hash buckets of its contracts. ``buckets`` applies only when the table is created.
    """
    table = VersionedTable(
        par_lines.sparkSession, f"{output_dir}/dpd_standing", _DPD_SCHEMA
    )
    metadata = {"buckets": buckets} | table.notes()
    table = replace(
        table, period=F.pmod(F.xxhash64("contract_id"), metadata["buckets"])
    )

    def process_batch(commit_id: str, batch_df: DataFrame) -> None:
        with cached(compute_current_dpd(batch_df)) as updates:

            def upsert(existing: DataFrame) -> DataFrame:
                matched = semi_join(existing, updates, ["contract_id"])
                facts = union_feeds(
                    matched.select("contract_id", F.inline("runs")), updates
                )
                merged = union_feeds(
                    anti_join(existing, updates, ["contract_id"]), dpd_standing(facts)
                )
                return merged.withColumn("bucket", table.period).hint(
                    "rebalance", "bucket"
                )

            table.merge(commit_id, upsert, table.periods_of(updates), metadata)

    arrears_df = par_lines.select(*LOAN_KEY, "total_late_days", "ageing_for_par")
    return process_available_batches(arrears_df, table, process_batch).drop("runs")


def stream_current_dpd(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = CONTRACT_BUCKETS,
) -> DataFrame:
    """Maintain each contract's latest, previous and peak DPD from the stream of arrears lines."""
    par_lines = stream_table(spark, data_dir, "par_lines")
    return upsert_current_dpd(
        par_lines, output_dir or new_scratch_path(spark, "current-dpd"), buckets
    )


def first_met(instants: DataFrame) -> DataFrame:
    """Find when each loan's running total of ``worth`` first reaches its ``emi``."""
    hour_bucket = F.dayofmonth("posted_at") * 24 + F.hour("posted_at")
    return (
        with_running_total(
            instants, LOAN_KEY, hour_bucket, "posted_at", "worth", "paid"
        )
        .filter(F.col("paid") >= F.col("emi"))
        .groupBy(*LOAN_KEY, "emi")
        .agg(
            F.min("posted_at").alias("met_at"),
            F.min_by("paid", "posted_at").alias("paid_by_then"),
        )
    )


def maintain_instalment_alerts(
    payments: DataFrame, prior: DataFrame, output_dir: str
) -> DataFrame:
    """Maintain an alert for each loan whose instalment is met; a late reversal can retract it."""
    spark = payments.sparkSession
    month_payments = payments.filter(same_month("posted_at", "run_date")).select(
        *LOAN_KEY, "posted_at", instalment_paid_amount().alias("worth")
    )

    def sum_by_timestamp(batch_df: DataFrame) -> DataFrame:
        instalments = (
            filter_by_run_dates(prior, get_run_dates(batch_df))
            .filter(F.col("emi") > 0)
            .groupBy(*LOAN_KEY)
            .agg(F.max("emi").alias("emi"))
        )
        net_amounts = batch_df.groupBy(*LOAN_KEY, "posted_at").agg(
            F.sum("worth").alias("worth")
        )
        return lookup_join(net_amounts, instalments, LOAN_KEY, "inner")

    make_table = partial(VersionedTable, spark, period=F.col("run_date"))
    facts = make_table(f"{output_dir}/paid_instants", _POSTING_TOTALS_SCHEMA)
    alerts = make_table(f"{output_dir}/instalment_alerts", _ALERT_SCHEMA)
    return recompute_changed_keys(
        month_payments, sum_by_timestamp, facts, first_met, alerts, LOAN_KEY
    )


def stream_instalment_met(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record an alert when a loan's payments in the run month first reach its instalment."""
    payments = stream_table(spark, data_dir, "payments")
    prior = read_table(spark, data_dir, "prior_report")
    return maintain_instalment_alerts(
        payments, prior, output_dir or new_scratch_path(spark, "alerts")
    )


def aggregate_daily_cash_events(events: DataFrame) -> DataFrame:
    """Aggregate the cash notice flag and earliest timestamps per transaction and day."""
    min_timestamps = [
        F.min(name).alias(name) for name in events.columns if name.endswith("_at")
    ]
    announced = F.bool_or("announced").alias("announced")
    return events.groupBy("transaction_id", "day").agg(announced, *min_timestamps)


def merge_cash_confirmations(
    existing: DataFrame, updates: DataFrame, posting_days: int
) -> DataFrame:
    """Merge daily events and confirm each notice by its first posting within ``posting_days``."""
    daily_df = aggregate_daily_cash_events(union_feeds(existing, updates))
    transaction_window = Window.partitionBy("transaction_id").orderBy(
        F.unix_date("day")
    )
    posting_window = transaction_window.rangeBetween(0, posting_days)
    confirmed_at = F.least(
        "confirmed_at", F.min("first_posted_at").over(posting_window)
    )
    return daily_df.withColumn("confirmed_at", F.when(F.col("announced"), confirmed_at))


def maintain_cash_confirmations(
    notices: DataFrame,
    payments: DataFrame,
    output_dir: str,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Match a stream of cash notices with a stream of payments, regardless of arrival order.

    Both are stored in one table keyed by transaction and day. A stream-stream join would have to
    hold every payment in its state, and could not emit a notice that stays unconfirmed.
    """
    notice_events = notices.filter(says_yes("cih_flag")).select(
        "transaction_id",
        F.col("transaction_date").alias("day"),
        F.lit(True).alias("announced"),
    )
    posting_events = payments.select(
        "transaction_id",
        F.col("posted_at").cast("date").alias("day"),
        F.col("posted_at").alias("first_posted_at"),
    )
    events = union_feeds(notice_events, posting_events).dropna(
        subset=["transaction_id", "day"]
    )
    path = f"{output_dir}/cash_days"
    posting_days = policy.cash_posting_days
    table = VersionedTable(
        notices.sparkSession, path, _CASH_DAY_SCHEMA, month_start("day")
    )

    def process_batch(commit_id: str, batch_df: DataFrame) -> None:
        with cached(aggregate_daily_cash_events(batch_df)) as updates:
            offset = F.explode(
                F.sequence(F.lit(-posting_days), F.lit(posting_days))
            ).alias("shift")
            offsets_df = updates.select("day").distinct().select("day", offset)
            months = table.periods_of(
                offsets_df.select(F.date_add("day", "shift").alias("day"))
            )
            table.merge(
                commit_id,
                lambda existing: merge_cash_confirmations(
                    existing, updates, posting_days
                ),
                months,
            )

    return (
        process_available_batches(events, table, process_batch)
        .filter(F.col("announced"))
        .select(
            "transaction_id", F.col("day").alias("transaction_date"), "confirmed_at"
        )
        .withColumn("confirmed", F.col("confirmed_at").isNotNull())
    )


def stream_cash_confirmation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Confirm cash notices against the payment stream, flagging cash not posted within a week."""
    notices = stream_table(spark, data_dir, "cih_notices")
    payments = stream_table(spark, data_dir, "payments")
    output_dir = output_dir or new_scratch_path(spark, "cash-confirmations")
    return maintain_cash_confirmations(notices, payments, output_dir, policy)
