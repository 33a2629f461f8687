"""Views of the input tables as they are located, filtered and reshaped."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators import columns, delinquency
from duebook.operators.ordering import get_first_row
from duebook.operators.runs import LOAN_KEY
from duebook.policy import DEFAULT_RUN_DATE
from duebook.sources.landing import DATED_FEEDS, OLD_PAYMENT_LISTS
from duebook.sources.manifest import resolve_manifest
from duebook.sources.tables import read_table, read_tables


def run_inputs(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the manifest path and row count of each input table for a run."""
    manifest_paths = resolve_manifest(
        read_table(spark, data_dir, "run_manifest"), run_date
    )
    table_paths = {
        name: manifest_paths[column] for name, (column, _) in DATED_FEEDS.items()
    }
    table_paths |= dict.fromkeys(OLD_PAYMENT_LISTS, manifest_paths["ots"])
    tables = read_tables(spark, data_dir, *table_paths, run_dates=[run_date])
    row_counts = [
        df.agg(F.lit(name), F.lit(path), F.count("*")).toDF(
            "table_name", "path", "row_count"
        )
        for (name, path), df in zip(table_paths.items(), tables)
    ]
    return columns.union_feeds(*row_counts)


def opening_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each loan's start-of-month position from the prior report."""
    prior = read_table(spark, data_dir, "prior_report")
    return columns.project_columns(prior, [*LOAN_KEY, "coll_cat", "opn_dpd", "opn_pos"])


def principal_repaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior report with the principal repaid on each loan this month."""
    repaid = F.col("opn_pos") - F.col("current_pos")
    return columns.derive_columns(
        read_table(spark, data_dir, "prior_report"), {"repaid": repaid}
    )


def pooled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the prior report to the reported funding pools."""
    return delinquency.filter_pool(read_table(spark, data_dir, "prior_report"))


def countable_par_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrears lines that are not flagged for exclusion."""
    return delinquency.filter_par_ageing(read_table(spark, data_dir, "par_lines"))


def par_lines_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the arrears feed from most to least overdue."""
    return delinquency.sort_by_late_days(read_table(spark, data_dir, "par_lines"))


def most_overdue_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single most overdue line in the entire arrears feed."""
    par = read_table(spark, data_dir, "par_lines")
    return get_first_row(par, F.desc_nulls_last("total_late_days"), *par.columns)


def payments_without_narration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the normal feed's free-text ``narration`` column, which may contain PII."""
    return columns.drop_columns(read_table(spark, data_dir, "payments"), ["narration"])


def hybrid_events_with_id_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ``transaction_id`` column that is missing from hybrid feed extracts."""
    hybrid = read_table(spark, data_dir, "hybrid_events")
    return columns.ensure_column(hybrid, "transaction_id", "string")


def stacked_payment_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both payment feeds by column name."""
    return columns.union_feeds(
        *read_tables(spark, data_dir, "payments", "hybrid_events")
    )


def prefixed_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the removals sheet's columns to avoid name collisions when joining to the book."""
    removals = read_table(spark, data_dir, "cih_removals")
    return columns.rename_columns(
        removals, {"date_of_request": "requested_on"}, prefix="removal_"
    )
