"""Collector worklists: prioritized call lists and amounts to collect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.buckets import BUCKET_DAYS, BUCKET_UPPER_BOUNDS, bucket_number
from duebook.functions.numbers import money_total
from duebook.operators.adjustments import MANUALLY_UNRESOLVED, build_adjusted_book
from duebook.operators.delinquency import (
    UNRESOLVED,
    adjust_long_month,
    filter_valid_arrears,
    filter_book,
    project_dpd,
)
from duebook.operators.joins import lookup_join
from duebook.operators.ordering import top_n_per_group
from duebook.operators.runs import LOAN_KEY
from duebook.policy import STANDARD_POLICY, Policy
from duebook.sources.tables import read_status_feeds, read_tables


def collector_call_list(
    spark: SparkSession,
    data_dir: str,
    calls_per_bucket: int = 100,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """List each bucket's largest loans that are unresolved after cash notices and overrides."""
    candidates = (
        build_adjusted_book(read_status_feeds(spark, data_dir), policy)
        .filter(F.col("cih_reso").isin(UNRESOLVED, MANUALLY_UNRESOLVED))
        .dropna(subset=["contract_id", "current_pos"])
        .groupBy(*LOAN_KEY, "coll_cat", "current_dpd")
        .agg(F.max("current_pos").alias("current_pos"))
    )
    bucket_key = ["run_date", "coll_cat"]
    sort_order = [F.desc("current_pos"), "contract_id"]
    calls = top_n_per_group(
        candidates, bucket_key, sort_order, calls_per_bucket, "call_rank"
    )
    return calls.select(
        *bucket_key, "call_rank", "contract_id", "current_pos", "current_dpd"
    )


def amount_to_hold_bucket(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Count and sum the overdue instalments each loan must pay to stay in its opening bucket.

    Each instalment's DPD is projected to month end as if it were the loan's oldest instalment.
    Loans in the last bucket are excluded because it has no upper bound.
    """
    prior, par = read_tables(spark, data_dir, "prior_report", "par_lines")
    loans = (
        filter_book(prior, policy)
        .groupBy(*LOAN_KEY)
        .agg(F.max("opn_dpd").alias("opn_dpd"))
        .filter(F.col("opn_dpd").between(0, BUCKET_UPPER_BOUNDS[-1]))
        .withColumn("limit_days", bucket_number("opn_dpd") * BUCKET_DAYS)
    )
    overdue = filter_valid_arrears(par).filter(F.col("total_late_days") > 0).distinct()
    return (
        lookup_join(overdue, loans, LOAN_KEY, "inner")
        .withColumnRenamed("total_late_days", "current_dpd")
        .transform(project_dpd)
        .transform(adjust_long_month)
        .filter(F.col("new_opening") > F.col("limit_days"))
        .groupBy(*LOAN_KEY, "limit_days")
        .agg(
            F.count("*").alias("instalments"),
            money_total("installment_amount").alias("amount_needed"),
        )
    )
