"""Streaming jobs that deduplicate payments and maintain collection totals."""

from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.numbers import MONEY
from duebook.operators.columns import union_feeds
from duebook.operators.eligibility import (
    PaymentFeeds,
    combine_totals,
    eligible_totals,
    count_loan_states,
    union_old_payment_keys,
)
from duebook.operators.joins import distinct_keys
from duebook.operators.payments import LEDGER_LINE_COLUMNS, get_candidate_payments
from duebook.operators.runs import filter_by_run_dates
from duebook.policy import STANDARD_POLICY, Policy
from duebook.session import cached
from duebook.sources.tables import read_tables
from duebook.sources.versioned import VersionedTable
from duebook.streaming.runner import (
    process_available_batches,
    process_deduplicated_batches,
    stream_table,
)
from duebook.workspace import new_scratch_path

_TOTALS_SCHEMA = {
    "run_date": "date",
    "contract_id": "string",
    "emi_collected": MONEY,
    "lpp_collected": MONEY,
}


def maintain_payment_versions(payments: DataFrame, output_dir: str) -> DataFrame:
    """Append each payment version once, deduplicating across extracts."""
    versions = payments.drop("run_date")
    path = f"{output_dir}/payment_versions"
    table = VersionedTable(payments.sparkSession, path, dict(versions.dtypes))
    return process_deduplicated_batches(versions, table, table.append)


def stream_payment_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate overlapping payment extracts into a table with one row per payment version."""
    payments = stream_table(spark, data_dir, "payments")
    return maintain_payment_versions(
        payments, output_dir or new_scratch_path(spark, "payment-versions")
    )


def maintain_collected_totals(
    feeds: PaymentFeeds, output_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add each micro-batch's eligible amounts to the stored totals; both payment feeds are streams.

    Each batch is evaluated with the same operators as the daily run. It reads the prior report and
    rewrites totals only for its own run dates. The old-payment keys and each run's loan states are
    computed and cached once per stream start.
    """
    path = f"{output_dir}/collected_totals"
    table = VersionedTable(
        feeds.payments.sparkSession, path, _TOTALS_SCHEMA, F.col("run_date")
    )
    old_payment_keys = union_old_payment_keys(feeds.ots_normal, feeds.ots_hybrid)
    old_payments = distinct_keys(old_payment_keys, old_payment_keys.columns)
    candidates = get_candidate_payments(feeds.payments, feeds.hybrid_events, policy)
    exit_stack, state_cache = ExitStack(), {}

    def get_loan_states(run_dates: frozenset[date]) -> DataFrame:
        if uncached_dates := run_dates.difference(*state_cache):
            states = count_loan_states(
                filter_by_run_dates(feeds.prior_report, uncached_dates)
            )
            state_cache[uncached_dates] = exit_stack.enter_context(cached(states))
        return filter_by_run_dates(
            union_feeds(
                *[state_cache[dates] for dates in state_cache if dates & run_dates]
            ),
            run_dates,
        )

    def process_batch(commit_id: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            if run_dates := table.periods_of(batch_df):
                states = get_loan_states(frozenset(map(date.fromisoformat, run_dates)))
                batch_totals = eligible_totals(batch_df, old_payments, states, policy)
                table.merge(
                    commit_id,
                    lambda existing: combine_totals(existing, batch_totals),
                    run_dates,
                )

    with exit_stack, cached(old_payments):
        return process_available_batches(
            candidates.select(*LEDGER_LINE_COLUMNS), table, process_batch
        )


def stream_collected_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Maintain each loan's eligible collection totals from both payment streams."""
    feeds = PaymentFeeds(
        stream_table(spark, data_dir, "payments"),
        stream_table(spark, data_dir, "hybrid_events"),
        *read_tables(spark, data_dir, "ots_normal", "ots_hybrid", "prior_report"),
    )
    return maintain_collected_totals(
        feeds, output_dir or new_scratch_path(spark, "live-totals"), policy
    )
