"""Data quality profiling for the dated feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.conditions import fill_null
from duebook.functions.dates import mixed_date_form, parse_mixed_date
from duebook.functions.text import normalize_id
from duebook.operators.adjustments import filter_override_window, prepare_cih
from duebook.operators.columns import project_columns, require_columns, union_feeds
from duebook.operators.delinquency import in_book
from duebook.operators.runs import LOAN_KEY, get_run_dates
from duebook.policy import STANDARD_POLICY, Policy
from duebook.sources.tables import read_tables

DATED_TABLES = (
    "prior_report",
    "par_lines",
    "payments",
    "hybrid_events",
    "cih_notices",
    "bounces",
)
MIXED_DATE_COLUMNS = {
    "prior_report": ("cih_date", "bounced_date"),
    "payments": ("receipt_date",),
    "hybrid_events": ("event_date",),
}


def profile_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate rows and null, malformed and unknown contract ids per feed and run.

    All feeds are unioned and aggregated to one row per run and contract. That row shows whether
    the contract is in ``prior_report``, which avoids joining each feed to it.
    """
    distinct_rows = union_feeds(
        *[
            require_columns(df, LOAN_KEY)
            .groupBy(*df.columns)
            .count()
            .select(*LOAN_KEY, F.col("count").alias(name))
            for name, df in feeds.items()
        ]
    )
    feed_aggs = [
        F.struct(
            F.lit(name).alias("feed"),
            F.sum(name).alias("rows"),
            F.count(name).alias("kinds"),
        )
        for name in feeds
    ]
    contract_stats = distinct_rows.groupBy(*LOAN_KEY).agg(
        (F.count("prior_report") > 0).alias("known"),
        F.array(*feed_aggs).alias("per_feed"),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    contract_id = F.col("contract_id")
    is_malformed = (contract_id == "") | (
        contract_id != normalize_id(contract_id, strip=True)
    )
    return (
        contract_stats.select(*LOAN_KEY, "known", F.inline("per_feed"))
        .filter(F.col("kinds") > 0)
        .groupBy("feed", "run_date")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(contract_id.isNull()).alias("null_ids"),
            count_rows_where(is_malformed).alias("untidy_ids"),
            F.count(contract_id).alias("contracts"),
            count_rows_where(contract_id.isNotNull() & ~F.col("known")).alias(
                "unknown_rows"
            ),
            F.sum(F.col("rows") - F.col("kinds")).alias("surplus_copies"),
        )
    )


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every dated feed for duplicate rows and null, malformed and unknown contract ids."""
    return profile_feeds(
        dict(zip(DATED_TABLES, read_tables(spark, data_dir, *DATED_TABLES)))
    )


def duplicate_key_fanout(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Find contracts whose duplicate join keys will multiply their report rows or payments.

    Fan-out is computed by multiplying the row counts per key of each input, so the check is cheap
    even when the report's own joins would cause a row explosion.
    """
    prior, notices, removals = read_tables(
        spark, data_dir, "prior_report", "cih_notices", "cih_removals"
    )
    key_counts = (
        prior.dropna(subset=["contract_id"])
        .groupBy(*LOAN_KEY)
        .agg(
            F.count("*").alias("prior_rows"),
            F.count_if(in_book(policy)).alias("book_rows"),
        )
    )
    adjustments = {
        "notice_rows": prepare_cih(notices),
        "removal_rows": filter_override_window(
            removals, "cih_date", get_run_dates(prior)
        ),
    }
    report_rows = F.col("book_rows")
    for name, updates in adjustments.items():
        counts = updates.groupBy(*LOAN_KEY).agg(F.count("*").alias(name))
        key_counts = key_counts.join(counts, list(LOAN_KEY), "left").withColumn(
            name, fill_null(name, 0)
        )
        report_rows *= F.greatest(name, F.lit(1))
    has_duplicates = (F.col("prior_rows") > 1) | (F.col("report_rows") > 1)
    return key_counts.withColumn("report_rows", report_rows).filter(has_duplicates)


def mixed_date_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each distinct value is parsed in columns that mix text and serial dates."""
    tables = read_tables(spark, data_dir, *MIXED_DATE_COLUMNS)
    raw_values = [
        project_columns(df, [column])
        .toDF("raw_value")
        .withColumn("source_column", F.lit(f"{table}.{column}"))
        for (table, columns), df in zip(MIXED_DATE_COLUMNS.items(), tables)
        for column in columns
    ]
    return (
        union_feeds(*raw_values)
        .dropna()
        .groupBy("source_column", "raw_value")
        .agg(
            mixed_date_form("raw_value").alias("form"),
            parse_mixed_date("raw_value").alias("parsed_date"),
            F.count("*").alias("row_count"),
        )
    )
