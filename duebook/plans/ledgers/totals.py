"""Incrementally maintain the collected totals table by merging each run's changes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.conditions import first_match
from duebook.functions.numbers import MONEY
from duebook.operators.eligibility import collected_totals
from duebook.policy import DEFAULT_RUN_DATE, STANDARD_POLICY, Policy
from duebook.sources.sinks import write_edition
from duebook.sources.tables import read_payment_feeds
from duebook.sources.versioned import VersionedTable
from duebook.workspace import new_scratch_path

TOTALS_SCHEMA = {
    "contract_id": "string",
    "emi_collected": MONEY,
    "lpp_collected": MONEY,
}


def build_change_log(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Compare two snapshots of the totals and return the inserts, updates and deletes."""
    old = old_totals.select(*TOTALS_SCHEMA).toDF("contract_id", "old_emi", "old_lpp")
    new = new_totals.select(*TOTALS_SCHEMA).toDF("contract_id", "new_emi", "new_lpp")
    has_changed = (F.col("old_emi") != F.col("new_emi")) | (
        F.col("old_lpp") != F.col("new_lpp")
    )
    action = first_match(
        [
            (F.isnull("old_emi"), "insert"),
            (F.isnull("new_emi"), "delete"),
            (has_changed, "update"),
        ]
    )
    return (
        old.join(new, "contract_id", "full")
        .withColumn("merge_action", action)
        .dropna(subset=["merge_action"])
        .select(
            "contract_id", "merge_action", "old_emi", "new_emi", "old_lpp", "new_lpp"
        )
    )


def apply_changes(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from :func:`build_change_log` to ``totals``."""
    non_deletes = changes.filter(F.col("merge_action") != "delete")
    upserts = non_deletes.select("contract_id", "new_emi", "new_lpp").toDF(
        *TOTALS_SCHEMA
    )
    return totals.join(changes, "contract_id", "left_anti").unionByName(upserts)


def refresh_totals(table: VersionedTable, totals: DataFrame, log_dir: str) -> DataFrame:
    """Update the table to match ``totals`` and return the change log written to ``log_dir``.

    The log is written before the merge commits. If the job fails in between, the next refresh
    reuses the refresh id and writes a new edition of the same log.
    """
    refresh_id = f"refresh-{table.version():06d}"
    changes = write_edition(
        build_change_log(table.read(), totals), f"{log_dir}/{refresh_id}"
    )
    table.merge(refresh_id, lambda stored_totals: apply_changes(stored_totals, changes))
    return changes


def incremental_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Refresh the stored collected totals for ``run_date`` and return the change log.

    If the table does not exist yet, it is initialized with the previous day's totals.
    """

    def compute_totals(day: date) -> DataFrame:
        return collected_totals(read_payment_feeds(spark, data_dir, [day]), policy)

    output_dir = output_dir or new_scratch_path(spark, "totals")
    table = VersionedTable(spark, f"{output_dir}/totals", TOTALS_SCHEMA)
    if not table.version():
        table.append("opening", compute_totals(run_date - timedelta(days=1)))
    return refresh_totals(
        table, compute_totals(run_date), f"{output_dir}/totals_changes"
    )
