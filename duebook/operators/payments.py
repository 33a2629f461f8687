"""Combine the two payment feeds into one ledger so that each rule is defined only once.

The normal feed contains the lender's own transactions and the hybrid feed the ledger events of
co-lent loans. All operators are filters or projections, so they also work on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.conditions import first_match, holds
from duebook.functions.dates import month_start, parse_mixed_date
from duebook.functions.numbers import MONEY, null_safe_sum
from duebook.functions.text import contains_ci, equals_ci
from duebook.operators.columns import (
    derive_columns,
    filter_equals_ci,
    require_columns,
    union_feeds,
)
from duebook.operators.runs import LOAN_KEY
from duebook.policy import STANDARD_POLICY, Policy

NORMAL_FEED, HYBRID_FEED = "normal", "hybrid"

# Hybrid feed event types: payment received, failed debit and reversed receipt.
RECEIPT_EVENT = "transaction"
BOUNCE_EVENT = "bounce"
REVERSAL_EVENT = "reversal"

INSTALMENT_AMOUNT_COLUMNS = ("principal_paid", "interest_paid", "excess")
PAYMENT_AMOUNT_COLUMNS = (*INSTALMENT_AMOUNT_COLUMNS, "charges_paid")

# Ledger columns required by the eligibility rules.
LEDGER_LINE_COLUMNS = (
    "feed",
    *LOAN_KEY,
    "payment_ref",
    "payment_mode",
    "received_on",
    "emi_amount",
    "lpp_amount",
)

# Payment key and receipt date columns for each feed.
PAYMENT_KEYS = {NORMAL_FEED: "transaction_id", HYBRID_FEED: "narration"}
_RECEIPT_DATE_COLUMNS = {NORMAL_FEED: "receipt_date", HYBRID_FEED: "event_date"}


def payment_worth() -> Column:
    """Return the total amount of a normal-feed payment, treating null components as 0."""
    return null_safe_sum(*PAYMENT_AMOUNT_COLUMNS)


def instalment_paid_amount() -> Column:
    """Return the amount of a normal-feed payment excluding charges, treating null components as 0."""
    return null_safe_sum(*INSTALMENT_AMOUNT_COLUMNS)


def filter_from_run_month(payments: DataFrame) -> DataFrame:
    """Keep payments dated in or after the run month; null dates are dropped."""
    return require_columns(payments, ["run_date", "payment_date"]).filter(
        _is_in_or_after_run_month()
    )


def filter_payment_mode(
    payments: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Drop balance transfers, which close a loan without a collection; null modes are kept."""
    return require_columns(payments, ["payment_mode"]).filter(~_is_transfer(policy))


def filter_narration(
    payments: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Drop interest relief credits, which the borrower did not pay; null narrations are kept."""
    return require_columns(payments, ["narration"]).filter(~_is_relief(policy))


def filter_receipts(hybrid: DataFrame) -> DataFrame:
    """Filter the hybrid feed to receipt events."""
    return filter_equals_ci(hybrid, "event_type", RECEIPT_EVENT)


def split_payment(df: DataFrame, feed: str) -> DataFrame:
    """Split each payment into ``emi_amount`` for instalments and ``lpp_amount`` for charges.

    For the normal feed, ``emi_amount`` is null if any instalment component is null. The hybrid
    feed has no charges.
    """
    if feed == HYBRID_FEED:
        df = require_columns(df, ["amount"])
        instalment, charges = F.col("amount"), F.lit(None)
    else:
        df = require_columns(df, PAYMENT_AMOUNT_COLUMNS)
        principal, interest, excess, charges = map(F.col, PAYMENT_AMOUNT_COLUMNS)
        instalment = principal + interest + excess
    return df.withColumns(
        {"emi_amount": instalment.cast(MONEY), "lpp_amount": charges.cast(MONEY)}
    )


def build_ledger(payments: DataFrame, hybrid: DataFrame) -> DataFrame:
    """Union both feeds, adding ``feed``, ``payment_ref``, ``received_on`` and the split amounts."""
    return union_feeds(
        _to_ledger_lines(payments, NORMAL_FEED), _to_ledger_lines(hybrid, HYBRID_FEED)
    )


def get_candidate_payments(
    payments: DataFrame, hybrid: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the ledger lines that pass the row-level filters, which do not depend on loan state."""
    normal = filter_narration(
        filter_payment_mode(filter_from_run_month(payments), policy), policy
    )
    return build_ledger(normal, filter_receipts(hybrid)).filter(
        F.col("contract_id").isNotNull()
    )


def screen_payments(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``screened_out``, the reason :func:`get_candidate_payments` would drop the line, or null.

    Call this before any join to avoid shuffling long narrations.
    """
    is_normal_feed = F.col("feed") == NORMAL_FEED
    reason = first_match(
        [
            (
                ~is_normal_feed & ~holds(equals_ci("event_type", RECEIPT_EVENT)),
                "not_transaction",
            ),
            (is_normal_feed & ~holds(_is_in_or_after_run_month()), "out_of_month"),
            (is_normal_feed & _is_transfer(policy), "balance_transfer"),
            (is_normal_feed & _is_relief(policy), "relief_credit"),
            (F.col("contract_id").isNull(), "no_contract"),
        ]
    )
    return ledger.withColumn("screened_out", reason)


def get_all_receipts(payments: DataFrame, hybrid: DataFrame) -> DataFrame:
    """Return receipts from both feeds, eligible or not, as ledger lines with the total in ``worth``."""
    ledger = build_ledger(payments, filter_receipts(hybrid))
    total_amount = F.when(F.col("feed") == NORMAL_FEED, payment_worth()).otherwise(
        F.col("amount")
    )
    return ledger.withColumn("worth", total_amount)


def _to_ledger_lines(df: DataFrame, feed: str) -> DataFrame:
    key_col = PAYMENT_KEYS[feed]
    date_col = _RECEIPT_DATE_COLUMNS[feed]
    lines = require_columns(df, [*LOAN_KEY, "payment_mode", key_col, date_col])
    return derive_columns(
        split_payment(lines, feed),
        {
            "feed": feed,
            "payment_ref": F.col(key_col),
            "received_on": parse_mixed_date(date_col),
        },
    )


def _is_in_or_after_run_month() -> Column:
    return F.col("payment_date") >= month_start("run_date")


def _is_transfer(policy: Policy) -> Column:
    return F.col("payment_mode").eqNullSafe(policy.transfer_mode)


def _is_relief(policy: Policy) -> Column:
    return contains_ci("narration", policy.relief_wording)
