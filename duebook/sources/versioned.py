"""A versioned Parquet table with atomic, idempotent commits."""

import json
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from duebook.functions.conditions import fill_null
from duebook.sources.schemas import Schema, to_ddl, empty_table
from duebook.sources.storage import SharedPath

MergeFunction = Callable[[DataFrame], DataFrame]

_UNDATED_PARTITION = "undated"
_VERSION_GLOB = "[0-9]" * 10


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A single-writer target table for upserts and streaming writes.

    Each commit writes new directories under ``data/``, then a manifest under ``commits/`` that
    lists the active directories. Readers use the latest manifest, so an interrupted write leaves
    either the old or the new version. A commit ID already in the log is not applied again.

    ``period`` is the partition expression: a date or a bucket number. A merge rewrites only the
    affected partitions, so its cost scales with the change rather than the table's history.
    """

    spark: SparkSession
    path: str
    schema: Schema
    period: Column | None = None

    def changes(self) -> list[str]:
        """Return the IDs of all applied commits, oldest first."""
        return [
            manifest_name.partition("-")[2] for manifest_name in self._commits.names()
        ]

    def has(self, commit_id: str) -> bool:
        """Return whether ``commit_id`` has been applied."""
        return self._commits.last_name(f"{_VERSION_GLOB}-{commit_id}") is not None

    def version(self) -> int:
        """Return the number of commits applied so far."""
        return int((self._newest_name() or "0").partition("-")[0])

    def notes(self) -> dict:
        """Return the latest commit's metadata, such as the input it covers."""
        return self._newest_record()["notes"]

    def periods_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``, at most one per day or bucket."""
        if self.period is None:
            return {_UNDATED_PARTITION}
        return {name for (name,) in df.select(self._period_name).distinct().collect()}

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all); the result is empty before the first commit."""
        return self._read(_filter_folders_by_period(self._folders(), periods))

    def append(self, commit_id: str, df: DataFrame) -> None:
        """Append ``df`` unless ``commit_id`` has already been applied."""
        if not self.has(commit_id):
            self._commit(commit_id, df, kept=self._folders())

    def merge(
        self,
        commit_id: str,
        merge_fn: MergeFunction,
        periods: Collection[str] | None = None,
        metadata: dict | None = None,
    ) -> None:
        """Replace existing rows with ``merge_fn(rows)`` unless ``commit_id`` was already applied.

        Only the partitions in ``periods`` are passed to ``merge_fn`` and replaced. Any rows it
        returns for other partitions are appended to those partitions.
        """
        if not self.has(commit_id):
            folders = self._folders()
            affected = _filter_folders_by_period(folders, periods)
            self._commit(
                commit_id,
                merge_fn(self._read(affected)),
                set(folders) - set(affected),
                metadata,
            )

    def compact(self) -> None:
        """Compact each partition fragmented by appends into a single directory."""
        folder_counts = Counter(name.rpartition("=")[2] for name in self._folders())
        if fragmented := {
            period for period, count in folder_counts.items() if count > 1
        }:
            self.merge(
                f"compaction-{self.version()}", lambda df: df, fragmented, self.notes()
            )

    def superseded_folders(self) -> list[str]:
        """List inactive data directories, which can be deleted while no job is running."""
        root = SharedPath(self.spark, self.path)
        attempt_dirs = [f"data/{name}" for name in (root / "data").names()]
        written = {
            f"{folder}/{name}"
            for folder in attempt_dirs
            for name in (root / folder).names()
        }
        return [
            f"{self.path}/{folder}" for folder in sorted(written - set(self._folders()))
        ]

    @property
    def _commits(self) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/commits")

    @property
    def _period_name(self) -> Column:
        return fill_null(self.period.cast("string"), _UNDATED_PARTITION)

    def _newest_name(self) -> str | None:
        return self._commits.last_name(f"{_VERSION_GLOB}-*")

    def _newest_record(self) -> dict:
        name = self._newest_name()
        manifest = json.loads((self._commits / name).first_line()) if name else []
        # A commit without metadata stores its manifest as a plain list of directories.
        return (
            {"folders": manifest, "notes": {}}
            if isinstance(manifest, list)
            else manifest
        )

    def _folders(self) -> list[str]:
        return self._newest_record()["folders"]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)

    def _commit(
        self,
        commit_id: str,
        df: DataFrame,
        kept: Collection[str],
        metadata: dict | None = None,
    ) -> None:
        version = f"{self.version() + 1:010d}"
        attempt_dir = f"data/{version}-{uuid4().hex}"
        target = SharedPath(self.spark, f"{self.path}/{attempt_dir}")
        typed_df = df.selectExpr(
            *[
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.schema.items()
            ]
        )
        if self.period is None:
            typed_df.write.parquet(f"{target}/period={_UNDATED_PARTITION}")
        else:
            output_df = typed_df.withColumn("period", self._period_name)
            output_df.write.partitionBy("period").parquet(str(target))
        folders = sorted([*kept, *(f"{attempt_dir}/{name}" for name in target.names())])
        manifest = {"folders": folders, "notes": metadata} if metadata else folders
        (self._commits / f"{version}-{commit_id}").create(json.dumps(manifest))


def _filter_folders_by_period(
    folders: Sequence[str], periods: Collection[str] | None
) -> list[str]:
    return [
        name
        for name in folders
        if periods is None or name.rpartition("=")[2] in periods
    ]
