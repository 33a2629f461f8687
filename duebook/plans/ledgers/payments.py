"""Payment ledgers and change detection between overlapping extracts."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.conditions import first_match
from duebook.functions.dates import month_start
from duebook.functions.numbers import MONEY_TOTAL
from duebook.functions.text import is_auto_debit
from duebook.operators.columns import project_columns, union_feeds
from duebook.operators.joins import distinct_keys, anti_join, semi_join, lookup_join
from duebook.operators.payments import build_ledger, filter_receipts, payment_worth
from duebook.operators.runs import (
    LOAN_KEY,
    expand_to_run_pairs,
    filter_by_run_dates,
    get_run_dates,
)
from duebook.plans.ledgers.deliveries import (
    commit_runs,
    get_committed_runs,
    get_pending_runs,
    compute_run_fingerprints,
)
from duebook.sources.schemas import TABLE_SCHEMAS
from duebook.sources.sinks import quarantine, write_edition
from duebook.sources.tables import read_table, read_tables
from duebook.sources.versioned import VersionedTable
from duebook.workspace import materialize, new_scratch_path

_PAYMENT_COLUMNS = list(TABLE_SCHEMAS["payments"])
_TRANSACTION_KEY = ["transaction_id"]


def unified_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write receipts from both feeds to one typed ledger, partitioned by run date and feed."""
    payments, hybrid = read_tables(spark, data_dir, "payments", "hybrid_events")
    ledger = build_ledger(payments, filter_receipts(hybrid)).select(
        "feed",
        *LOAN_KEY,
        "transaction_id",
        "received_on",
        F.lower("payment_mode").alias("payment_mode"),
        is_auto_debit("payment_mode").alias("is_auto_debit"),
        "emi_amount",
        "lpp_amount",
    )
    output_dir = output_dir or new_scratch_path(spark, "unified-ledger")
    return write_edition(ledger, f"{output_dir}/unified_ledger", ["run_date", "feed"])


def open_payment_ledger(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Open the persistent ledger, partitioned by the month each transaction was first delivered.

    An extract looks back only a few weeks, so older partitions are not rewritten.
    """
    schema = {**TABLE_SCHEMAS["payments"], "first_run_date": "date"}
    partition_month = month_start("first_run_date")
    return VersionedTable(
        spark, f"{output_dir}/payment_ledger", schema, partition_month
    )


def upsert_transaction_lines(existing: DataFrame, extract: DataFrame) -> DataFrame:
    """Upsert the lines of each transaction in ``extract``, unless its existing lines are newer."""
    incoming = extract.withColumn("first_run_date", F.col("run_date"))
    # Later runs take precedence; within the same run, incoming lines replace existing ones.
    precedence = F.unix_date("run_date") * 2
    lines = union_feeds(
        existing.withColumn("precedence", precedence),
        incoming.withColumn("precedence", precedence + 1),
    )
    transactions = lines.groupBy("transaction_id").agg(
        F.max("precedence").alias("winner"),
        F.min("first_run_date").alias("first_run_date"),
    )
    return (
        lookup_join(lines.drop("first_run_date"), transactions, ["transaction_id"])
        .filter(F.col("precedence") >= F.col("winner"))
        .drop("precedence", "winner")
        .distinct()
    )


def find_withdrawn_transactions(
    existing: DataFrame, extracts: DataFrame, changed_runs: list[date]
) -> DataFrame:
    """Return ids of existing transactions missing from a redelivery of their first or latest run."""
    run_date = F.explode(F.array("run_date", "first_run_date")).alias("run_date")
    expected_keys = filter_by_run_dates(
        existing.select("transaction_id", run_date), changed_runs
    )
    return distinct_keys(
        anti_join(expected_keys, extracts, expected_keys.columns), _TRANSACTION_KEY
    )


def merge_extracts(ledger: VersionedTable, payments: DataFrame) -> None:
    """Merge all new and changed extracts into the ledger in a single commit.

    Only affected transactions are re-aggregated, and only their monthly partitions are rewritten.
    Transactions withdrawn by a corrected extract are recomputed from all extracts.
    """
    committed = get_committed_runs(ledger)
    pending = get_pending_runs(ledger, compute_run_fingerprints(payments))
    if not pending:
        return
    valid_payments = project_columns(payments, _PAYMENT_COLUMNS).dropna(
        subset=_TRANSACTION_KEY
    )
    extracts = filter_by_run_dates(valid_payments, pending)
    changed_runs = [day for day in pending if day in committed]
    withdrawn_keys = materialize(
        find_withdrawn_transactions(ledger.read(), extracts, changed_runs), "withdrawn"
    )
    affected_keys = materialize(
        distinct_keys(union_feeds(extracts, withdrawn_keys), _TRANSACTION_KEY), "named"
    )
    if not withdrawn_keys.isEmpty():
        extracts = union_feeds(
            extracts, semi_join(valid_payments, withdrawn_keys, _TRANSACTION_KEY)
        )

    def apply_extracts(existing: DataFrame) -> DataFrame:
        matched = anti_join(
            semi_join(existing, affected_keys, _TRANSACTION_KEY),
            withdrawn_keys,
            _TRANSACTION_KEY,
        )
        unaffected = anti_join(existing, affected_keys, _TRANSACTION_KEY)
        return union_feeds(unaffected, upsert_transaction_lines(matched, extracts))

    affected_months = ledger.periods_of(
        semi_join(ledger.read(), affected_keys, _TRANSACTION_KEY)
    )
    commit_runs(ledger, committed | pending, apply_extracts, affected_months)


def payment_ledger_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the payment extracts into a ledger of each transaction's latest lines.

    A rerun processes new or changed extracts. Rows without a transaction id cannot be matched
    to later updates and are quarantined.
    """
    output_dir = output_dir or new_scratch_path(spark, "payment-ledger")
    payments = read_table(spark, data_dir, "payments")
    ledger = open_payment_ledger(spark, output_dir)
    quarantine(
        payments.filter(F.isnull("transaction_id")),
        output_dir,
        "missing_transaction_id",
    )
    merge_extracts(ledger, payments)
    return ledger.read().select(
        "transaction_id",
        "run_date",
        "first_run_date",
        "contract_id",
        "payment_mode",
        "payment_date",
        "principal_paid",
        "interest_paid",
        "excess",
        "charges_paid",
        "posted_at",
    )


def find_restatements(payments: DataFrame) -> DataFrame:
    """Return transactions whose set of rows differs from the previous extract in the same month."""
    run_pairs = [
        (earlier, later)
        for earlier, later in pairwise(get_run_dates(payments))
        if earlier.replace(day=1) == later.replace(day=1)
    ]
    valid_payments = project_columns(payments, _PAYMENT_COLUMNS).dropna(
        subset=["transaction_id"]
    )
    in_old, in_new = F.col("in_old"), F.col("in_new")
    change_type = first_match(
        [(F.isnull("old_amount"), "added"), (F.isnull("new_amount"), "withdrawn")],
        "changed",
    )
    keys = ["run_date", "transaction_id", "previous_run_date"]
    return (
        expand_to_run_pairs(valid_payments, run_pairs)
        .groupBy(*_PAYMENT_COLUMNS, "previous_run_date")
        .agg(
            F.bool_or(~F.col("is_newer")).alias("in_old"),
            F.bool_or("is_newer").alias("in_new"),
        )
        .groupBy(*keys)
        .agg(
            F.bool_or(in_old != in_new).alias("differs"),
            F.sum(F.when(in_old, payment_worth()))
            .cast(MONEY_TOTAL)
            .alias("old_amount"),
            F.sum(F.when(in_new, payment_worth()))
            .cast(MONEY_TOTAL)
            .alias("new_amount"),
        )
        .filter(F.col("differs"))
        .select(*keys, change_type.alias("change_type"), "old_amount", "new_amount")
    )


def extract_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transactions added, withdrawn or changed between a month's successive extracts."""
    return find_restatements(read_table(spark, data_dir, "payments"))
