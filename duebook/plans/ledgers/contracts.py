"""Contract master and SCD Type 2 bucket history, built from the daily report snapshots."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.conditions import holds
from duebook.functions.numbers import MONEY
from duebook.operators.columns import require_columns, union_feeds
from duebook.operators.runs import LOAN_KEY, date_array, filter_by_run_dates, run_number
from duebook.plans.ledgers.deliveries import (
    commit_runs,
    get_committed_runs,
    get_pending_runs,
    require_delivered,
    compute_run_fingerprints,
)
from duebook.sources.sinks import quarantine
from duebook.sources.tables import read_table
from duebook.sources.versioned import VersionedTable
from duebook.workspace import new_scratch_path

MASTER_SCHEMA = {
    "contract_id": "string",
    "first_run_date": "date",
    "last_run_date": "date",
    "runs_seen": "bigint",
    "opn_dpd": "int",
    "current_pos": MONEY,
    "peak_dpd": "int",
    "active": "boolean",
}
HISTORY_SCHEMA = {
    "contract_id": "string",
    "version_no": "int",
    "coll_cat": "string",
    "valid_from": "date",
    "valid_to": "date",
}


def updated_master(
    master: DataFrame, snapshots: DataFrame, latest_run: date
) -> DataFrame:
    """Merge snapshots from unprocessed runs into ``master`` with a single aggregation."""
    updates = snapshots.dropna(subset=["contract_id"]).select(
        *LOAN_KEY,
        F.col("run_date").alias("first_run_date"),
        F.col("run_date").alias("last_run_date"),
        F.lit(0).alias("runs_seen"),
        "opn_dpd",
        "current_pos",
        F.col("opn_dpd").alias("peak_dpd"),
    )
    return (
        union_feeds(master, updates)
        .groupBy("contract_id")
        .agg(
            F.min("first_run_date").alias("first_run_date"),
            F.max(F.struct("last_run_date", "opn_dpd", "current_pos")).alias("latest"),
            (F.max("runs_seen") + F.size(F.collect_set("run_date"))).alias("runs_seen"),
            F.max("peak_dpd").alias("peak_dpd"),
        )
        .select(
            "*",
            "latest.*",
            (F.col("latest.last_run_date") == latest_run).alias("active"),
        )
        .select(*MASTER_SCHEMA)
    )


def merge_snapshots(master: VersionedTable, prior: DataFrame) -> None:
    """Merge each new snapshot into the master; runs may arrive out of order.

    A merged snapshot cannot be reverted, so a changed snapshot triggers a full rebuild.
    """
    delivered = compute_run_fingerprints(
        require_columns(prior, [*LOAN_KEY, "opn_dpd", "current_pos"])
    )
    committed = get_committed_runs(master)
    pending = get_pending_runs(master, delivered)
    if committed.keys() & pending.keys():
        require_delivered(committed, delivered)
        rebuilt = updated_master(master.read(periods=()), prior, max(delivered))
        commit_runs(master, delivered, lambda _existing: rebuilt)
        return
    for run_date, fingerprint in pending.items():
        committed[run_date] = fingerprint
        snapshot = filter_by_run_dates(prior, [run_date])
        merge_fn = partial(
            updated_master, snapshots=snapshot, latest_run=max(committed)
        )
        commit_runs(master, committed, merge_fn)


def contract_master_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one current row per contract, marking contracts that exit the report as inactive.

    A rerun processes new or changed snapshots. Rows without a contract id are quarantined.
    """
    output_dir = output_dir or new_scratch_path(spark, "contract-master")
    prior = read_table(spark, data_dir, "prior_report")
    master = VersionedTable(spark, f"{output_dir}/contract_master", MASTER_SCHEMA)
    quarantine(prior.filter(F.isnull("contract_id")), output_dir, "missing_contract_id")
    merge_snapshots(master, prior)
    return master.read()


def build_bucket_versions(prior: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Build each contract's bucket label versions over consecutive ``run_dates`` in one pass.

    Snapshots are deduplicated first, so the windows process one row per contract and run.
    """
    run_window = Window.partitionBy("contract_id").orderBy("run_no")
    is_same_version = (F.lag("run_no").over(run_window) == F.col("run_no") - 1) & (
        F.lag("coll_cat").over(run_window).eqNullSafe(F.col("coll_cat"))
    )
    return (
        _get_worst_labels(prior, run_dates)
        .withColumn("run_no", run_number(run_dates))
        .withColumn("starts", ~holds(is_same_version))
        .withColumn("version_no", F.count_if("starts").over(run_window).cast("int"))
        .groupBy("contract_id", "version_no", "coll_cat")
        .agg(
            F.min("run_date").alias("valid_from"),
            F.try_element_at(date_array(run_dates), F.max("run_no") + 1).alias(
                "valid_to"
            ),
        )
    )


def extended_history(history: DataFrame, prior: DataFrame, run_date: date) -> DataFrame:
    """Merge the next run into the history, closing expired versions and opening new ones."""
    candidates = _get_worst_labels(prior, [run_date]).withColumnRenamed(
        "run_date", "valid_from"
    )
    version_window = Window.partitionBy("contract_id").orderBy("valid_from")
    version = F.struct("version_no", "coll_cat", "valid_to")
    prev_version = F.col("before")
    next_version = F.col("after")
    is_candidate = F.isnull("version_no")
    label = F.col("coll_cat")

    prev_is_open = prev_version.isNotNull() & prev_version.valid_to.isNull()
    extends_prev = prev_is_open & prev_version.coll_cat.eqNullSafe(label)
    stays_open = is_candidate | (
        next_version.isNotNull() & next_version.coll_cat.eqNullSafe(label)
    )
    return (
        union_feeds(history, candidates)
        .withColumn("before", F.lag(version).over(version_window))
        .withColumn("after", F.lead(version).over(version_window))
        .filter(~(is_candidate & extends_prev))
        .withColumns(
            {
                "version_no": F.coalesce(
                    "version_no", prev_version.version_no + 1, F.lit(1)
                ),
                "valid_to": F.coalesce(
                    "valid_to", F.when(~stays_open, F.lit(run_date))
                ),
            }
        )
        .select(*HISTORY_SCHEMA)
    )


def history_before(history: DataFrame, run_date: date) -> DataFrame:
    """Return the history rolled back to its state before ``run_date``."""
    valid_to = F.when(F.col("valid_to") < run_date, F.col("valid_to"))
    return history.filter(F.col("valid_from") < run_date).withColumn(
        "valid_to", valid_to
    )


def merge_bucket_history(history: VersionedTable, prior: DataFrame) -> None:
    """Merge runs in order, first rolling back to before any late-arriving or changed run."""
    delivered, committed = compute_run_fingerprints(prior), get_committed_runs(history)
    first_pending = min(get_pending_runs(history, delivered), default=date.max)
    if runs_to_replay := [day for day in committed if day >= first_pending]:
        require_delivered(runs_to_replay, delivered)
        committed = {
            day: fingerprint
            for day, fingerprint in committed.items()
            if day < first_pending
        }
        commit_runs(history, committed, partial(history_before, run_date=first_pending))
    if (backfill_runs := list(delivered)[:-1]) and not committed:
        committed = {day: delivered[day] for day in backfill_runs}
        commit_runs(
            history,
            committed,
            lambda _existing: build_bucket_versions(prior, backfill_runs),
        )
    for run_date, fingerprint in get_pending_runs(history, delivered).items():
        committed[run_date] = fingerprint
        commit_runs(
            history,
            committed,
            partial(extended_history, prior=prior, run_date=run_date),
        )


def bucket_history_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each contract's bucket label.

    An empty history is first backfilled through the second-to-last run. Later runs are merged one
    at a time. A contract's version closes when it is absent from a run; a new one opens if it returns.
    """
    output_dir = output_dir or new_scratch_path(spark, "bucket-history")
    prior = read_table(spark, data_dir, "prior_report")
    history = VersionedTable(spark, f"{output_dir}/bucket_history", HISTORY_SCHEMA)
    merge_bucket_history(history, prior)
    return history.read()


def _get_worst_labels(prior: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Deduplicate to one row per run and contract, keeping the worst bucket label."""
    snapshots = filter_by_run_dates(
        require_columns(prior, [*LOAN_KEY, "coll_cat"]), run_dates
    )
    valid_df = snapshots.dropna(subset=["contract_id"])
    return valid_df.groupBy(*LOAN_KEY).agg(F.max("coll_cat").alias("coll_cat"))
