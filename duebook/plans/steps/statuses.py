"""Views of the loan book after each step in computing a loan's status."""

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import adjustments, delinquency
from duebook.operators.columns import filter_equals_ci
from duebook.operators.joins import flag_matching_keys
from duebook.operators.runs import LOAN_KEY, get_run_dates
from duebook.policy import STANDARD_POLICY
from duebook.sources.tables import read_status_feeds, read_table, read_tables


def book_with_current_dpd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book with each loan's days past due (DPD) from the arrears feed."""
    prior, par = read_tables(spark, data_dir, "prior_report", "par_lines")
    book = delinquency.filter_book(prior).select(
        *LOAN_KEY, "coll_cat", "risk_cat", "opn_dpd"
    )
    return delinquency.attach_current_dpd(book, par)


def book_after_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book with DPD projected to month end."""
    return delinquency.project_dpd(book_with_current_dpd(spark, data_dir))


def book_after_long_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected book with DPD adjusted to exclude the 31st day of a month."""
    return delinquency.adjust_long_month(book_after_projection(spark, data_dir))


def status_after_bucket_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses derived by comparing delinquency buckets."""
    return delinquency.resolve_by_bucket(book_after_long_month(spark, data_dir))


def status_after_current_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses after requiring zero DPD to resolve loans labelled current."""
    return delinquency.resolve_current(status_after_bucket_rule(spark, data_dir))


def status_after_early_risk_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses after requiring zero DPD to resolve early-risk loans."""
    return delinquency.resolve_early_risk(status_after_current_rule(spark, data_dir))


def status_after_deep_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses after applying the DPD cutoff for deeply delinquent loans."""
    return delinquency.resolve_deep(status_after_early_risk_rule(spark, data_dir))


def status_with_roll_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses with the roll class derived by comparing delinquency buckets."""
    return delinquency.classify_roll(status_after_deep_rule(spark, data_dir))


def status_after_zero_dpd_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses after marking all zero-DPD loans as resolved and normal."""
    return delinquency.resolve_zero_dpd(status_with_roll_class(spark, data_dir))


def status_after_flow_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses and their deciding rule after classifying all unresolved loans as flow."""
    return delinquency.force_flow(status_after_zero_dpd_rule(spark, data_dir))


def prepared_cash_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cash notices prepared for joining to the book."""
    return adjustments.prepare_cih(read_table(spark, data_dir, "cih_notices"))


def book_with_cash_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classified book with the cash flag, date and amount from each loan's notices."""
    prior, par, notices = read_tables(
        spark, data_dir, "prior_report", "par_lines", "cih_notices"
    )
    book = adjustments.overlay_cih(
        delinquency.compute_resolution_status(prior, par), notices
    )
    return book.select(*LOAN_KEY, "cih_reso", "cih_flag", "cih_date", "cih_amt")


def status_after_cash_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses after marking unresolved loans that have cash in hand."""
    return adjustments.mark_cih(book_with_cash_notices(spark, data_dir))


def book_with_cash_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marked book with its cash columns overwritten for withdrawn notices."""
    prior, removals = read_tables(spark, data_dir, "prior_report", "cih_removals")
    book = status_after_cash_notices(spark, data_dir)
    return adjustments.overlay_cih_removal(book, removals, get_run_dates(prior))


def overrides_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per manual override and applicable run."""
    prior, overrides = read_tables(spark, data_dir, "prior_report", "manual_overrides")
    return adjustments.filter_override_window(
        overrides, "override_date", get_run_dates(prior)
    )


def book_on_control_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book, flagging loans that have an applicable manual override."""
    book = delinquency.filter_book(read_table(spark, data_dir, "prior_report")).select(
        *LOAN_KEY
    )
    return flag_matching_keys(
        book, overrides_in_window(spark, data_dir), LOAN_KEY, "is_overridden"
    )


def status_after_manual_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses after applying the control sheets, with the reason for any override."""
    book = adjustments.build_adjusted_book(read_status_feeds(spark, data_dir))
    return book.select(*LOAN_KEY, "cih_reso", "reso_rate", "reason")


def marked_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounces marked for inclusion in the report."""
    bounces = read_table(spark, data_dir, "bounces")
    return filter_equals_ci(bounces, "drr_status", STANDARD_POLICY.add_bounce_status)


def bounces_outside_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marked bounces with no matching loan in the book."""
    return adjustments.find_new_bounces(
        *read_tables(spark, data_dir, "bounces", "prior_report")
    )


def book_with_new_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input book with new loans from the bounce feed appended."""
    book = delinquency.filter_book(read_table(spark, data_dir, "prior_report"))
    return adjustments.append_bounces(book, bounces_outside_book(spark, data_dir))
