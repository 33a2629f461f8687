"""Eligibility rules that determine which payments count as collections, based on loan state.

The operators take ledger lines from :mod:`duebook.operators.payments`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.buckets import CURRENT_LABEL
from duebook.functions.conditions import first_match
from duebook.functions.dates import days_between, parse_mixed_date
from duebook.functions.numbers import MONEY, money_total
from duebook.functions.text import is_auto_debit
from duebook.operators.columns import (
    ensure_column,
    project_columns,
    require_columns,
    union_feeds,
)
from duebook.operators.joins import (
    distinct_keys,
    lookup_join,
    flag_matching_keys,
    repeat_rows,
)
from duebook.operators.payments import (
    HYBRID_FEED,
    NORMAL_FEED,
    PAYMENT_KEYS,
    get_candidate_payments,
)
from duebook.operators.runs import LOAN_KEY
from duebook.policy import STANDARD_POLICY, Policy

COUNTED, OTS_EXEMPT = "counted", "ots_exempt"
AUTO_DEBIT = "auto_debit"
PRE_BOUNCE = "pre_bounce"
TOTAL_COLUMNS = ("emi_collected", "lpp_collected")

_PAYMENT_KEY = ("feed", "payment_ref")


@dataclass(frozen=True)
class PaymentFeeds:
    """Input tables for computing collection totals."""

    payments: DataFrame
    hybrid_events: DataFrame
    ots_normal: DataFrame
    ots_hybrid: DataFrame
    prior_report: DataFrame


def union_old_payment_keys(ots_normal: DataFrame, ots_hybrid: DataFrame) -> DataFrame:
    """Union both old-payment (OTS) lists into one table of ``feed`` and ``payment_ref``.

    If a list has a ``run_date`` column, it is kept and each entry applies only to that run.
    """

    def select_keys(ots_df: DataFrame, feed: str) -> DataFrame:
        run_key = _optional_run_date_key(ots_df)
        keys = project_columns(ots_df, [*run_key, PAYMENT_KEYS[feed]]).toDF(
            *run_key, "payment_ref"
        )
        return keys.withColumn("feed", F.lit(feed))

    return union_feeds(
        select_keys(ots_normal, NORMAL_FEED), select_keys(ots_hybrid, HYBRID_FEED)
    )


def tag_ots(ledger: DataFrame, old_payments: DataFrame) -> DataFrame:
    """Add ``is_ots``, true for lines with an exact match in their feed's old-payment list."""
    return flag_matching_keys(
        ledger, old_payments, _old_payment_join_keys(old_payments), "is_ots"
    )


def filter_ots_tagged(ledger: DataFrame) -> DataFrame:
    """Keep the lines flagged by :func:`tag_ots`."""
    return ledger.filter(F.col("is_ots"))


def enrich_payments(ledger: DataFrame, prior: DataFrame) -> DataFrame:
    """Left join each line to every prior-report row of its loan, regardless of pool.

    Adds the previous day's bucket, cash date and bounce date for the eligibility rules. Unmatched
    lines are returned once, with nulls.
    """
    return repeat_rows(enrich_payments_weighted(ledger, prior), "copies")


def enrich_payments_weighted(ledger: DataFrame, prior: DataFrame) -> DataFrame:
    """Like :func:`enrich_payments`, but collapse identical matches into one row with a ``copies`` count.

    Aggregations use this with :func:`weighted_amount` to avoid join fan-out on heavily duplicated loans.
    """
    return lookup_join(ledger, count_loan_states(prior), LOAN_KEY)


def count_loan_states(prior: DataFrame) -> DataFrame:
    """Return each loan's distinct prior-report states, with the row count of each in ``copies``."""
    states = require_columns(prior, [*LOAN_KEY, "coll_cat", "cih_date", "bounced_date"])
    return states.groupBy(
        *LOAN_KEY,
        "coll_cat",
        parse_mixed_date("cih_date").alias("cih_date"),
        parse_mixed_date("bounced_date").alias("bounced_date"),
    ).agg(F.count("*").alias("copies"))


def weighted_amount(column: str) -> Column:
    """Multiply an amount column by ``copies``, treating a null count as 1."""
    return F.when(F.col("copies") > 1, F.col(column) * F.col("copies")).otherwise(
        F.col(column)
    )


def exclude_auto_debit(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Exclude auto-debits on severely delinquent loans with no cash date, as no collector was involved."""
    severe_without_cash = (
        F.col("coll_cat").isin(*policy.deep_labels) & F.col("cih_date").isNull()
    )
    return _mark_excluded(
        ledger, severe_without_cash & is_auto_debit("payment_mode"), AUTO_DEBIT
    )


def exclude_pre_bounce(ledger: DataFrame) -> DataFrame:
    """Exclude payments on current loans received before the bounce date, as they cured no arrears."""
    is_pre_bounce = days_between("bounced_date", "received_on") > 0
    return _mark_excluded(
        ledger, (F.col("coll_cat") == CURRENT_LABEL) & is_pre_bounce, PRE_BOUNCE
    )


def apply_ots_exemption(ledger: DataFrame) -> DataFrame:
    """Add ``counted``, true if the line has no exclusion or is on an old-payment list."""
    return ledger.withColumn("counted", F.col("exclusion").isNull() | F.col("is_ots"))


def apply_eligibility_rules(
    enriched: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Apply both exclusions and the old-payment exemption to tagged and enriched lines."""
    return apply_ots_exemption(exclude_pre_bounce(exclude_auto_debit(enriched, policy)))


def apply_eligibility_rules_untagged(
    enriched: DataFrame, old_payments: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Like :func:`apply_eligibility_rules`, but only excluded lines are looked up and can be ``is_ots``."""
    lines = exclude_pre_bounce(exclude_auto_debit(enriched, policy))
    is_excluded = F.col("exclusion").isNotNull()
    included = lines.filter(~is_excluded).withColumn("is_ots", F.lit(False))
    return apply_ots_exemption(
        union_feeds(included, tag_ots(lines.filter(is_excluded), old_payments))
    )


def verdict() -> Column:
    """Return the name of the deciding rule for a line, after screening and eligibility checks."""
    eligibility_reason = first_match(
        [(F.col("exclusion").isNull(), COUNTED), (F.col("is_ots"), OTS_EXEMPT)],
        F.col("exclusion"),
    )
    return F.coalesce("screened_out", eligibility_reason)


def filter_counted(ledger: DataFrame) -> DataFrame:
    """Keep the lines that the eligibility rules marked as ``counted``."""
    return ledger.filter(F.col("counted"))


def get_counted_payments(
    candidates: DataFrame,
    old_payments: DataFrame,
    prior: DataFrame,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return the eligible candidate lines, each with its ``copies`` count."""
    enriched = enrich_payments_weighted(tag_ots(candidates, old_payments), prior)
    return filter_counted(apply_eligibility_rules(enriched, policy))


def sum_collections(counted: DataFrame) -> DataFrame:
    """Sum instalment and charge amounts per run and loan; all-null amounts sum to 0."""
    return counted.groupBy(*LOAN_KEY).agg(
        money_total(weighted_amount("emi_amount"), dtype=MONEY).alias("emi_collected"),
        money_total(weighted_amount("lpp_amount"), dtype=MONEY).alias("lpp_collected"),
    )


def sum_normal_collections(counted: DataFrame) -> DataFrame:
    """Sum collections for the normal feed only."""
    return sum_collections(counted.filter(F.col("feed") == NORMAL_FEED))


def sum_hybrid_collections(counted: DataFrame) -> DataFrame:
    """Sum collections for the hybrid feed only, which has no charges."""
    return sum_collections(counted.filter(F.col("feed") == HYBRID_FEED)).drop(
        "lpp_collected"
    )


def combine_totals(*totals: DataFrame) -> DataFrame:
    """Sum partial totals, such as those from two feeds or successive batches."""
    sums = [money_total(name, dtype=MONEY).alias(name) for name in TOTAL_COLUMNS]
    return union_feeds(*totals).groupBy(*LOAN_KEY).agg(*sums)


def eligible_totals(
    candidates: DataFrame,
    old_payments: DataFrame,
    states: DataFrame,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Sum eligible payments per run and loan, using ``states`` from :func:`count_loan_states`.

    The ledger is shuffled once, by loan, and non-excluded lines are summed in that stage. Only the
    few excluded payments are joined to ``old_payments``, which should be deduplicated.
    """
    lines = exclude_pre_bounce(
        exclude_auto_debit(lookup_join(candidates, states, LOAN_KEY), policy)
    )
    is_excluded = F.col("exclusion").isNotNull()
    payment_key_cols = [
        F.when(is_excluded, F.col(name)).alias(name) for name in _PAYMENT_KEY
    ]
    amounts = lines.select(
        *LOAN_KEY,
        is_excluded.alias("excluded"),
        *payment_key_cols,
        weighted_amount("emi_amount").alias("emi_collected"),
        weighted_amount("lpp_amount").alias("lpp_collected"),
    )
    sums = [F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    excluded_totals = (
        amounts.filter("excluded").groupBy(*LOAN_KEY, *_PAYMENT_KEY).agg(*sums)
    )
    exempt = lookup_join(
        excluded_totals, old_payments, _old_payment_join_keys(old_payments), "left_semi"
    )
    # The second predicate drops no rows. Both branches must use the same columns to reuse the shuffle.
    counted = amounts.filter(~F.col("excluded") & F.coalesce(*_PAYMENT_KEY).isNull())
    return combine_totals(counted, exempt)


def collected_totals(
    feeds: PaymentFeeds, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Sum eligible payments from both feeds per run and loan."""
    candidates = get_candidate_payments(feeds.payments, feeds.hybrid_events, policy)
    ots_keys = union_old_payment_keys(feeds.ots_normal, feeds.ots_hybrid)
    # A broadcast join would put the full OTS lists, and both ledger branches, into every task.
    old_payments = distinct_keys(ots_keys, _old_payment_join_keys(ots_keys)).hint(
        "merge"
    )
    return eligible_totals(
        candidates, old_payments, count_loan_states(feeds.prior_report), policy
    )


def _optional_run_date_key(df: DataFrame) -> list[str]:
    return ["run_date"] if "run_date" in df.columns else []


def _old_payment_join_keys(old_payments: DataFrame) -> list[str]:
    return [*_optional_run_date_key(old_payments), *_PAYMENT_KEY]


def _mark_excluded(ledger: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Record ``reason`` in ``exclusion`` unless an earlier rule already excluded the line."""
    ledger = ensure_column(ledger, "exclusion", "string")
    return ledger.withColumn(
        "exclusion", F.coalesce("exclusion", F.when(condition, reason))
    )
