"""Project each loan's days past due (DPD) to month end and compute its resolution status.

Status rules are applied from the most general to the most specific. Each overrides the previous
ones and records its number in ``rule_no``. The rules are plain projections, so Spark fuses the
whole chain into the stage that joins the loan book to the arrears feed.
"""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.buckets import (
    BUCKET_UPPER_BOUNDS,
    CURRENT_LABEL,
    FIRST_LATE_LABEL,
    bucket_number,
)
from duebook.functions.conditions import fill_null, first_match, holds, override_when
from duebook.functions.dates import as_of_date, days_to_month_end, is_31_day_month
from duebook.operators.columns import require_columns
from duebook.operators.joins import lookup_join
from duebook.operators.ordering import skew_aware_sort
from duebook.operators.runs import LOAN_KEY
from duebook.policy import STANDARD_POLICY, Policy

# Status and roll category labels used in the report.
RESOLVED, UNRESOLVED = "RESO", "UNRESO"
NORMAL = "NORM"
STABLE = "STAB"
FLOWING = "FLOW"
ROLLING_BACK = "ROLLBACK"

# The arrears feed marks excluded rows with an ageing band of exactly one space.
EXCLUDED_AGEING_BAND = " "

PAR_DETAIL_COLUMNS = (
    "total_late_days",
    "installment_amount",
    "instalment_due_date",
    "ageing_of_days",
    "ageing_for_par",
)


class StatusRule(IntEnum):
    """Rules that determine a loan's status; a lower number takes precedence."""

    NOTHING_OVERDUE = 1
    DEEP_DELINQUENCY = 2
    EARLY_RISK = 3
    OPENED_CURRENT = 4
    WORSE_BUCKET = 5
    SAME_BUCKET = 6
    BETTER_BUCKET = 7


def in_pool(policy: Policy = STANDARD_POLICY) -> Column:
    """Return whether a prior-report row is in a reported funding pool; null if its pool is null."""
    return F.col("colend_ratio").isin(*policy.pools)


def in_book(policy: Policy = STANDARD_POLICY) -> Column:
    """Return whether a prior-report row is in a reported pool and has an opening DPD."""
    return in_pool(policy) & F.col("opn_dpd").isNotNull()


def filter_pool(prior: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Filter the prior report to the reported funding pools."""
    return require_columns(prior, ["colend_ratio"]).filter(in_pool(policy))


def filter_book(prior: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the loan book: rows in the reported pools that can be assigned a status."""
    return require_columns(prior, [*LOAN_KEY, "colend_ratio", "opn_dpd"]).filter(
        in_book(policy)
    )


def filter_missing_opening_dpd(
    prior: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return pool rows with a null opening DPD, which the rules would misclassify as resolved."""
    return filter_pool(prior, policy).filter(F.col("opn_dpd").isNull())


def filter_par_ageing(par: DataFrame) -> DataFrame:
    """Drop arrears rows with the excluded ageing band; null and empty bands are kept."""
    is_excluded = F.col("ageing_for_par").eqNullSafe(EXCLUDED_AGEING_BAND)
    return require_columns(par, ["ageing_for_par"]).filter(~is_excluded)


def filter_valid_arrears(par: DataFrame) -> DataFrame:
    """Keep arrears rows that have a contract ID and are not excluded by their ageing band."""
    arrears = require_columns(par, [*LOAN_KEY, "total_late_days"])
    return filter_par_ageing(arrears).filter(F.col("contract_id").isNotNull())


def select_most_overdue_rows(par: DataFrame) -> DataFrame:
    """Return the most overdue valid row per loan, breaking ties on the other detail columns.

    ``max`` supports map-side aggregation, whereas a ranking window would shuffle all of a loan's rows.
    """
    most_overdue = F.max(F.struct(*PAR_DETAIL_COLUMNS)).alias("worst")
    return (
        filter_valid_arrears(par)
        .groupBy(*LOAN_KEY)
        .agg(most_overdue)
        .select(*LOAN_KEY, "worst.*")
    )


def sort_by_late_days(par: DataFrame) -> DataFrame:
    """Sort arrears rows read from files by ``total_late_days`` descending, nulls last."""
    return skew_aware_sort(par, F.desc_nulls_last("total_late_days"))


def compute_current_dpd(par: DataFrame) -> DataFrame:
    """Compute ``current_dpd`` per loan as the maximum late days across its valid arrears rows."""
    max_dpd = F.max("total_late_days").alias("current_dpd")
    return filter_valid_arrears(par).groupBy(*LOAN_KEY).agg(max_dpd)


def attach_current_dpd(book: DataFrame, par: DataFrame) -> DataFrame:
    """Set ``current_dpd`` from the arrears feed, defaulting to 0 for unmatched loans."""
    joined = lookup_join(book.drop("current_dpd"), compute_current_dpd(par), LOAN_KEY)
    return joined.withColumn("current_dpd", fill_null("current_dpd", 0))


def project_dpd(book: DataFrame) -> DataFrame:
    """Add ``new_opening``, the projected month-end DPD assuming no further payments."""
    days_left = days_to_month_end(as_of_date("run_date"))
    return book.withColumn("new_opening", F.col("current_dpd") + days_left)


def adjust_long_month(book: DataFrame) -> DataFrame:
    """In 31-day months, subtract a day for loans that opened at a 30-day bucket's upper bound.

    Otherwise the length of the month alone would push them into the next bucket.
    """
    needs_adjustment = is_31_day_month("run_date") & F.col("opn_dpd").isin(
        *BUCKET_UPPER_BOUNDS
    )
    return book.withColumn(
        "new_opening", F.col("new_opening") - holds(needs_adjustment).cast("int")
    )


def projected_bucket_change() -> Column:
    """Return the projected bucket minus the opening bucket; null if either DPD is negative."""
    return bucket_number("new_opening") - bucket_number("opn_dpd")


def status_by_bucket() -> Column:
    """Return the status based on bucket change alone: unresolved only if the bucket worsens."""
    return F.when(projected_bucket_change() > 0, UNRESOLVED).otherwise(RESOLVED)


def is_severely_delinquent(policy: Policy = STANDARD_POLICY) -> Column:
    """Return whether a loan has a severe or restructured label and opened above the DPD threshold."""
    has_severe_label = F.col("coll_cat").isin(*policy.deep_labels)
    return has_severe_label & (F.col("opn_dpd") > policy.deep_after_days)


def is_loan_current() -> Column:
    """Return whether a loan's current DPD is 0."""
    return F.col("current_dpd") == 0


def resolve_by_bucket(book: DataFrame) -> DataFrame:
    """Set each loan's initial ``cih_reso`` and ``rule_no`` from its projected bucket change."""
    change = projected_bucket_change()
    rule = first_match(
        [
            (change > 0, StatusRule.WORSE_BUCKET.value),
            (change == 0, StatusRule.SAME_BUCKET.value),
        ],
        StatusRule.BETTER_BUCKET.value,
    )
    return book.withColumns({"cih_reso": status_by_bucket(), "rule_no": rule})


def resolve_current(book: DataFrame) -> DataFrame:
    """Mark loans labelled current as resolved only if their current DPD is 0."""
    opened_current = F.col("coll_cat") == CURRENT_LABEL
    return _override_status(
        book, StatusRule.OPENED_CURRENT, opened_current, is_loan_current()
    )


def resolve_early_risk(book: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Mark early-risk loans outside the first late bucket as resolved only if their current DPD is 0."""
    is_early_risk = F.col("risk_cat") == policy.early_risk_label
    condition = is_early_risk & ~F.col("coll_cat").eqNullSafe(FIRST_LATE_LABEL)
    return _override_status(book, StatusRule.EARLY_RISK, condition, is_loan_current())


def resolve_deep(book: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Resolve severely delinquent loans only if projected below the cut-off, as no worse bucket exists."""
    below_cutoff = F.col("new_opening") < policy.deep_cutoff_days
    return _override_status(
        book, StatusRule.DEEP_DELINQUENCY, is_severely_delinquent(policy), below_cutoff
    )


def classify_roll(book: DataFrame) -> DataFrame:
    """Add ``reso_rate``, the loan's roll category: flow, stable or rollback."""
    change = projected_bucket_change()
    category = first_match([(change > 0, FLOWING), (change == 0, STABLE)], ROLLING_BACK)
    return book.withColumn("reso_rate", category)


def resolve_zero_dpd(book: DataFrame) -> DataFrame:
    """Mark loans with a current DPD of 0 as resolved and normal, regardless of their labels."""
    resolved = _override_status(
        book, StatusRule.NOTHING_OVERDUE, is_loan_current(), F.lit(True)
    )
    return _override_roll_category(resolved, is_loan_current(), NORMAL)


def force_flow(book: DataFrame) -> DataFrame:
    """Set the roll category of unresolved loans to flow, even if their bucket improves."""
    return _override_roll_category(book, F.col("cih_reso") == UNRESOLVED, FLOWING)


def build_projected_book(
    prior: DataFrame, par: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the loan book with ``current_dpd`` and the projected month-end ``new_opening``."""
    return adjust_long_month(
        project_dpd(attach_current_dpd(filter_book(prior, policy), par))
    )


def compute_resolution_status(
    prior: DataFrame, par: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the projected book with ``cih_reso``, ``reso_rate`` and the deciding ``rule_no``."""
    return (
        build_projected_book(
            require_columns(prior, ["coll_cat", "risk_cat"]), par, policy
        )
        .transform(resolve_by_bucket)
        .transform(resolve_current)
        .transform(resolve_early_risk, policy)
        .transform(resolve_deep, policy)
        .transform(classify_roll)
        .transform(resolve_zero_dpd)
        .transform(force_flow)
    )


def _override_status(
    book: DataFrame, rule: StatusRule, condition: Column, is_resolved: Column
) -> DataFrame:
    status = F.when(is_resolved, RESOLVED).otherwise(UNRESOLVED)
    return book.withColumns(
        {
            "cih_reso": override_when("cih_reso", [(condition, status)]),
            "rule_no": override_when("rule_no", [(condition, rule.value)]),
        }
    )


def _override_roll_category(
    book: DataFrame, condition: Column, category: str
) -> DataFrame:
    return book.withColumn(
        "reso_rate", override_when("reso_rate", [(condition, category)])
    )
