"""Track which runs of a source table still need to be merged into a persistent table.

The notes of the table's latest commit store a fingerprint of the source files for each committed
run. Adding, replacing or removing a file later makes its run pending again.
"""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.errors import InputError
from duebook.sources.versioned import MergeFunction, VersionedTable

Fingerprints = Mapping[date, int]


def compute_run_fingerprints(source_df: DataFrame) -> Fingerprints:
    """Hash each run's file metadata, in run date order. No data column but ``run_date`` is read."""
    metadata = F.col("_metadata")
    file_hash = F.xxhash64(
        metadata.file_name, metadata.file_size, metadata.file_modification_time
    )
    file_hashes = source_df.select("run_date", file_hash.alias("version")).distinct()
    return dict(
        sorted(file_hashes.groupBy("run_date").agg(F.bit_xor("version")).collect())
    )


def get_committed_runs(table: VersionedTable) -> dict[date, int]:
    """Return the table's committed runs with their fingerprints at commit time."""
    return {
        date.fromisoformat(day): fingerprint
        for day, fingerprint in table.notes().items()
    }


def get_pending_runs(table: VersionedTable, delivered: Fingerprints) -> dict[date, int]:
    """Return the runs that are new or have changed since they were committed to the table."""
    committed = get_committed_runs(table)
    return {
        day: fingerprint
        for day, fingerprint in delivered.items()
        if committed.get(day) != fingerprint
    }


def require_delivered(run_dates: Iterable[date], delivered: Fingerprints) -> None:
    """Raise ``InputError`` if any run's input is missing, as reprocessing would lose its data."""
    if missing := sorted(day.isoformat() for day in run_dates if day not in delivered):
        raise InputError(
            f"late data needs these runs again, but their input is gone: {missing}"
        )


def commit_runs(
    table: VersionedTable,
    runs: Fingerprints,
    merge_fn: MergeFunction,
    periods: set[str] | None = None,
) -> None:
    """Apply ``merge_fn`` and atomically record ``runs`` as the full set of committed runs."""
    change_id = f"{table.version() + 1}-through-{max(runs, default='none')}"
    table.merge(
        change_id,
        merge_fn,
        periods,
        {day.isoformat(): fingerprint for day, fingerprint in runs.items()},
    )
