"""Tests for sinks, versioned tables and scratch directories."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from duebook.sources.sinks import (
    read_latest_version,
    read_table_or_empty,
    write_edition,
    write_report_partition,
)
from duebook.sources.versioned import VersionedTable
from duebook.workspace import new_scratch_path, temporary_folder
from tests.support import stopped_at, values

MONDAY = date(2024, 6, 24)
TUESDAY = date(2024, 6, 25)
SCHEMA = {"run_date": "date", "id": "bigint"}


def make_stub_session(conf):
    return SimpleNamespace(conf=conf)


def make_failing_df(spark):
    return spark.range(0, 9, 1, 1).filter(
        F.assert_true(F.col("id") < 5, "no good").isNull()
    )


def test_partition_is_fully_overwritten_even_by_empty_dataframe(spark, output_dir):
    write_report_partition(spark.range(3), output_dir, MONDAY)
    write_report_partition(spark.range(2), output_dir, TUESDAY)
    tuesday_files = sorted(Path(output_dir).glob("run_date=2024-06-25/*"))

    assert values(write_report_partition(spark.range(7, 8), output_dir, MONDAY)) == [7]
    assert values(write_report_partition(spark.range(0), output_dir, MONDAY)) == []
    assert values(read_table_or_empty(spark, output_dir, SCHEMA)) == [
        (TUESDAY, 0),
        (TUESDAY, 1),
    ]
    assert sorted(Path(output_dir).glob("run_date=2024-06-25/*")) == tuesday_files


def test_failed_write_raises_and_preserves_previous_report(spark, output_dir):
    write_report_partition(spark.range(1), output_dir, MONDAY)
    with pytest.raises(Exception, match="no good"):
        write_report_partition(make_failing_df(spark), output_dir, MONDAY)
    assert values(read_table_or_empty(spark, output_dir, SCHEMA)) == [(MONDAY, 0)]


def test_previous_versions_are_preserved_and_failed_version_is_skipped(
    spark, output_dir
):
    first_version_df = write_edition(spark.range(1), output_dir)
    write_edition(spark.range(2), output_dir)
    with pytest.raises(Exception, match="no good"):
        write_edition(make_failing_df(spark), output_dir)
    assert values(first_version_df) == [0]
    assert values(read_latest_version(spark, output_dir)) == [0, 1]


def test_changes_are_idempotent_and_visible_only_after_commit(spark, output_dir):
    table = VersionedTable(spark, output_dir, {"id": "bigint"})
    assert values(table.read()) == []
    table.append("first", spark.range(2))
    table.append("first", spark.range(2))

    def offset_ids(df):
        return df.withColumn("id", F.col("id") + 10)

    with stopped_at("second"):
        table.merge("second", offset_ids)
    assert values(table.read()) == [0, 1]
    table.merge("second", offset_ids)
    table.merge("second", offset_ids)
    assert values(table.read()) == [10, 11]
    assert table.changes() == ["first", "second"]


def test_merge_rewrites_only_affected_partitions(spark, output_dir):
    table = VersionedTable(spark, output_dir, SCHEMA, F.col("run_date"))
    run_dates = F.array(F.lit(MONDAY), F.lit(TUESDAY), F.lit(None))
    table.append("all", spark.range(1).withColumn("run_date", F.explode(run_dates)))
    original_files = set(table.read().inputFiles())

    monday_periods = table.periods_of(table.read().filter(F.col("run_date") == MONDAY))
    table.merge("clear monday", lambda df: df.limit(0), monday_periods)
    assert values(table.read()) == [(None, 0), (TUESDAY, 0)]
    assert set(table.read().inputFiles()) < original_files
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        f"period={MONDAY}"
    ]


def test_compaction_preserves_rows_and_commit_history(spark, output_dir):
    table = VersionedTable(spark, output_dir, SCHEMA, F.col("run_date"))
    for batch_id, day in enumerate([MONDAY, MONDAY, TUESDAY]):
        table.append(
            f"batch-{batch_id}", spark.range(1).withColumn("run_date", F.lit(day))
        )
    table.compact()
    table.compact()
    assert values(table.read()) == [(MONDAY, 0), (MONDAY, 0), (TUESDAY, 0)]
    assert table.version() == 4 and len(table.superseded_folders()) == 2
    assert table.has("batch-1") and not table.has("1")


def test_temporary_folder_is_deleted_on_context_exit(spark):
    with pytest.raises(KeyError), temporary_folder(spark, "trial") as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
        raise KeyError
    assert Path(folder).parent.exists() and not Path(folder).exists()


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_stub_session(
        {"spark.master": "yarn", "spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(session, "report").startswith(
        "hdfs:///shared/duebook/report-"
    )
    assert new_scratch_path(session, "report") != new_scratch_path(session, "report")


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert Path(
        new_scratch_path(make_stub_session({"spark.master": "local[2]"}), "report")
    ).is_absolute()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session({"spark.master": "yarn"}), "report")
