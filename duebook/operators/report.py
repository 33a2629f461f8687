"""Build the daily resolution report by joining loan statuses to collection totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.conditions import fill_null, override_when
from duebook.functions.numbers import MONEY
from duebook.operators.adjustments import CASH_IN_HAND, StatusFeeds, adjusted_status
from duebook.operators.columns import project_columns
from duebook.operators.delinquency import UNRESOLVED
from duebook.operators.eligibility import TOTAL_COLUMNS, PaymentFeeds, collected_totals
from duebook.operators.joins import lookup_join
from duebook.operators.ordering import skew_aware_sort
from duebook.operators.runs import LOAN_KEY
from duebook.policy import STANDARD_POLICY, Policy

# Report columns and their types, in the order that downstream consumers expect.
REPORT_SCHEMA = {
    "contract_id": "string",
    "coll_cat": "string",
    "risk_cat": "string",
    "reso_status": "string",
    "reso_rate": "string",
    "opn_dpd": "int",
    "current_dpd": "int",
    "current_pos": MONEY,
    "opn_pos": MONEY,
    "emi": MONEY,
    "installment_date": "date",
    "colend_ratio": "string",
    "cih_flag": "string",
    "cih_date": "date",
    "cih_amt": MONEY,
    "cih_reso": "string",
    "new_opening": "int",
    "emi_collected": MONEY,
    "lpp_collected": MONEY,
}


def attach_collections(statuses: DataFrame, totals: DataFrame) -> DataFrame:
    """Join a loan's full collection totals to each of its status rows, defaulting to 0."""
    filled_totals = {name: fill_null(name, 0).cast(MONEY) for name in TOTAL_COLUMNS}
    return lookup_join(statuses, totals, LOAN_KEY).withColumns(filled_totals)


def with_final_status(statuses: DataFrame) -> DataFrame:
    """Add ``reso_status``, treating loans with unposted cash in hand as unresolved."""
    is_unposted = F.col("cih_reso") == CASH_IN_HAND
    return statuses.withColumn(
        "reso_status", override_when("cih_reso", [(is_unposted, UNRESOLVED)])
    )


def daily_report(
    status_feeds: StatusFeeds,
    payment_feeds: PaymentFeeds,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Build the report for every run in the feeds, with ``run_date`` and the 19 report columns."""
    statuses = with_final_status(adjusted_status(status_feeds, policy))
    report = attach_collections(statuses, collected_totals(payment_feeds, policy))
    return project_columns(report, ["run_date", *REPORT_SCHEMA])


def sort_report(report: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Sort a report read from files by ``contract_id``, nulls last."""
    return skew_aware_sort(
        report, F.asc_nulls_last("contract_id"), tasks=num_partitions
    )
