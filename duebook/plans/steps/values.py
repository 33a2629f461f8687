"""Views of individual raw values alongside their parsed or derived values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import buckets, conditions, dates, numbers, text
from duebook.operators.payments import PAYMENT_AMOUNT_COLUMNS, payment_worth
from duebook.operators.runs import LOAN_KEY
from duebook.policy import STANDARD_POLICY
from duebook.sources.tables import read_table


def notice_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cash notice's normalized join key, with and without trimming spaces."""
    return read_table(spark, data_dir, "cih_notices").select(
        *LOAN_KEY,
        text.normalize_id("contract_id").alias("matched_id"),
        text.normalize_id("contract_id", strip=True).alias("tidy_id"),
    )


def notice_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cash notice's raw and parsed amount."""
    notices = read_table(spark, data_dir, "cih_notices")
    return notices.select(
        *LOAN_KEY, "cih_amt", numbers.to_number("cih_amt").alias("amount")
    )


def override_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manual override with its date parsed as a timestamp."""
    overrides = read_table(spark, data_dir, "manual_overrides")
    return overrides.withColumn("entered_at", dates.parse_timestamp("override_date"))


def override_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid date range for manual entries, per loan and run."""
    window_start, window_end = dates.override_bounds("run_date")
    prior = read_table(spark, data_dir, "prior_report")
    return prior.select(
        *LOAN_KEY, window_start.alias("window_start"), window_end.alias("window_end")
    )


def auto_debit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's mode and whether it is an auto-debit."""
    is_auto_debit = text.is_auto_debit("payment_mode").alias("is_auto_debit")
    return read_table(spark, data_dir, "payments").select(
        *LOAN_KEY, "payment_mode", is_auto_debit
    )


def payment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each payment as reversal, suspense or its payment mode, in that order of precedence."""
    rules = [
        (F.col("contract_id") == STANDARD_POLICY.suspense_contract, "suspense"),
        (payment_worth() < 0, "reversal"),
    ]
    label = conditions.override_when("payment_mode", rules).alias("label")
    return read_table(spark, data_dir, "payments").select(
        *LOAN_KEY, "transaction_id", label
    )


def payment_parts_with_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's four amount columns, with nulls filled with 0."""
    amounts = [
        conditions.fill_null(name, 0).alias(name) for name in PAYMENT_AMOUNT_COLUMNS
    ]
    return read_table(spark, data_dir, "payments").select(
        *LOAN_KEY, "transaction_id", *amounts
    )


def receipt_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's raw and parsed receipt date."""
    received_on = dates.parse_mixed_date("receipt_date").alias("received_on")
    return read_table(spark, data_dir, "payments").select(
        *LOAN_KEY, "receipt_date", received_on
    )


def receipt_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's receipt date as an integer serial day, if the raw value is numeric."""
    serial_day = numbers.to_whole_days("receipt_date").alias("serial_day")
    return read_table(spark, data_dir, "payments").select(
        *LOAN_KEY, "receipt_date", serial_day
    )


def days_left_after_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days from each payment date to month end."""
    days_left = dates.days_to_month_end("payment_date").alias("days_left")
    return read_table(spark, data_dir, "payments").select(
        *LOAN_KEY, "payment_date", days_left
    )


def arrears_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the as-of date used to count each arrears line's late days."""
    as_of = dates.as_of_date("run_date")
    return read_table(spark, data_dir, "par_lines").select(
        *LOAN_KEY,
        as_of.alias("as_of"),
        F.year(as_of).alias("as_of_year"),
        F.month(as_of).alias("as_of_month"),
        F.dayofmonth(as_of).alias("as_of_day"),
    )


def long_month_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag arrears lines whose due date falls in a 31-day month."""
    in_long_month = dates.is_31_day_month("instalment_due_date").alias("in_long_month")
    par = read_table(spark, data_dir, "par_lines")
    return par.select(*LOAN_KEY, "instalment_due_date", in_long_month)


def opening_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's opening days past due and the corresponding bucket."""
    bucket = buckets.dpd_bucket("opn_dpd").alias("bucket")
    return read_table(spark, data_dir, "prior_report").select(
        *LOAN_KEY, "opn_dpd", bucket
    )


def label_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's bucket label and its ordinal, ranked from least to most delinquent."""
    ordinal = buckets.bucket_ordinal("coll_cat").alias("ordinal")
    return read_table(spark, data_dir, "prior_report").select(
        *LOAN_KEY, "coll_cat", ordinal
    )
