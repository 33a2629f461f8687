"""Per-run portfolio summaries: resolution rates, projected roll rates and principal at risk."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.buckets import CURRENT_LABEL, dpd_bucket
from duebook.functions.conditions import fill_null, first_match
from duebook.functions.numbers import money_total, ratio
from duebook.operators.adjustments import (
    CASH_IN_HAND,
    MANUALLY_RESOLVED,
    build_adjusted_book,
)
from duebook.operators.delinquency import (
    RESOLVED,
    attach_current_dpd,
    is_loan_current,
    build_projected_book,
)
from duebook.operators.runs import LOAN_KEY
from duebook.policy import STANDARD_POLICY, Policy
from duebook.sources.tables import read_status_feeds, read_tables

RISK_THRESHOLDS = (0, 30, 60, 90, 180)


def resolution_summary(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Aggregate each run's final statuses by bucket, by pool and in total.

    The resolution rate is weighted by opening principal. Loans added from bounces have neither
    a status nor a principal and are excluded.
    """
    is_resolved = F.col("cih_reso").isin(RESOLVED, MANUALLY_RESOLVED)
    is_cash_in_hand = F.col("cih_reso") == CASH_IN_HAND
    summary_level = first_match(
        [
            (F.grouping("colend_ratio") == 1, "total"),
            (F.grouping("coll_cat") == 1, "pool"),
        ],
        "bucket",
    )
    keys = ["run_date", "colend_ratio", "coll_cat"]
    count_filters = {
        "report_rows": F.lit(True),
        "resolved_rows": is_resolved,
        "cash_rows": is_cash_in_hand,
    }
    sum_filters = {
        "opn_pos": F.lit(True),
        "resolved_pos": is_resolved,
        "cash_pos": is_cash_in_hand,
    }
    bucket_totals = (
        build_adjusted_book(read_status_feeds(spark, data_dir), policy)
        .groupBy(*keys)
        .agg(
            *[F.count_if(cond).alias(name) for name, cond in count_filters.items()],
            *[
                money_total("opn_pos", cond).alias(name)
                for name, cond in sum_filters.items()
            ],
        )
    )
    return (
        bucket_totals.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            summary_level.alias("summary_level"),
            *[F.sum(name).alias(name) for name in count_filters],
            *[money_total(name).alias(name) for name in sum_filters],
        )
        .select("run_date", "summary_level", *keys[1:], *count_filters, *sum_filters)
        .withColumn("resolution_rate", ratio("resolved_pos", "opn_pos"))
    )


def projected_roll_matrix(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute each run's projected roll rates between buckets, by loan count and principal.

    A loan with nothing overdue is projected to stay current. Negative DPD maps to ``unknown``.
    """
    prior, par = read_tables(spark, data_dir, "prior_report", "par_lines")
    closing_bucket = F.when(is_loan_current(), CURRENT_LABEL).otherwise(
        dpd_bucket("new_opening")
    )
    from_bucket_window = Window.partitionBy("run_date", "from_bucket")
    return (
        build_projected_book(prior, par, policy)
        .groupBy(
            "run_date",
            fill_null(dpd_bucket("opn_dpd"), "unknown").alias("from_bucket"),
            fill_null(closing_bucket, "unknown").alias("to_bucket"),
        )
        .agg(F.count("*").alias("book_rows"), money_total("opn_pos").alias("opn_pos"))
        .withColumns(
            {
                "row_share": ratio(
                    "book_rows", F.sum("book_rows").over(from_bucket_window)
                ),
                "pos_share": ratio(
                    "opn_pos", F.sum("opn_pos").over(from_bucket_window)
                ),
            }
        )
    )


def portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each pool's principal over 0, 30, 60, 90 and 180 days past due."""
    prior, par = read_tables(spark, data_dir, "prior_report", "par_lines")
    loans = (
        prior.dropna(subset=["contract_id"])
        .groupBy(*LOAN_KEY, "colend_ratio")
        .agg(F.max("current_pos").alias("exposure"))
    )
    threshold_aggs = [
        F.struct(
            F.lit(days).alias("threshold_days"),
            F.count_if(F.col("current_dpd") > days).alias("late_loans"),
            money_total("exposure", F.col("current_dpd") > days).alias("late_pos"),
        )
        for days in RISK_THRESHOLDS
    ]
    return (
        attach_current_dpd(loans, par)
        .groupBy("run_date", "colend_ratio")
        .agg(
            F.array(*threshold_aggs).alias("thresholds"),
            money_total("exposure").alias("total_pos"),
        )
        .select("run_date", "colend_ratio", F.inline("thresholds"), "total_pos")
        .withColumn("par_ratio", ratio("late_pos", "total_pos"))
    )
