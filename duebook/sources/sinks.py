"""Output writers. A failed write always fails the job.

Only data belonging to a run date is ever overwritten, and only by republishing that date. A fully
rebuilt table is written as a new numbered version alongside its previous versions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.runs import filter_by_run_dates
from duebook.sources.schemas import Schema, to_ddl, empty_table
from duebook.sources.storage import SharedPath

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_table_or_empty(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a table in ``schema`` column order, or return an empty DataFrame if it is missing."""
    if not SharedPath(spark, path).exists():
        return empty_table(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def next_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory for the next version of a table or model, e.g. ``<path>/000003``."""
    versions = [
        int(name) for name in SharedPath(spark, path).names() if name.isdecimal()
    ]
    return f"{path}/{max(versions, default=0) + 1:06d}"


def read_latest_version(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table that has a ``_SUCCESS`` marker."""
    table_dir = SharedPath(spark, path)
    for name in reversed(table_dir.names()):
        if (table_dir / name / "_SUCCESS").exists():
            return spark.read.parquet(f"{path}/{name}")
    raise FileNotFoundError(f"{path} holds no complete edition")


def write_edition(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as the next version of the table at ``path`` and read them back."""
    version_path = next_version_path(rows.sparkSession, path)
    rows.write.partitionBy(*partition_by).parquet(version_path)
    return read_table_or_empty(rows.sparkSession, version_path, dict(rows.dtypes))


def rebalance_by_run(rows: DataFrame) -> DataFrame:
    """Rebalance rows by ``run_date`` before a write to avoid producing many small files.

    Unlike a plain repartition, this lets adaptive query execution split a large run across tasks.
    """
    return rows.hint("rebalance", "run_date")


def replace_dates(rows: DataFrame, path: str, run_dates: Sequence[date]) -> DataFrame:
    """Overwrite the given ``run_date`` partitions and read them back.

    The table is created if missing and other partitions are untouched. New files are staged first,
    so a job that fails during computation leaves the existing rows in place. Dynamic overwrite
    only replaces partitions that receive rows, so a requested partition whose old files remain
    after the write is truncated explicitly.
    """
    spark = rows.sparkSession
    partitions = [
        SharedPath(spark, f"{path}/run_date={day.isoformat()}") for day in run_dates
    ]
    old_files = [
        (folder, folder / name) for folder in partitions for name in folder.names()[:1]
    ]

    writer = filter_by_run_dates(rows, run_dates).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(
        path
    )

    for folder, old_file in old_files:
        if old_file.exists():
            rows.drop("run_date").limit(0).write.mode("overwrite").parquet(str(folder))
    return filter_by_run_dates(
        read_table_or_empty(spark, path, dict(rows.dtypes)), run_dates
    )


def write_report_partition(report: DataFrame, path: str, run_date: date) -> DataFrame:
    """Overwrite one run's partition with ``report`` and return that partition's rows."""
    dated_df = report.withColumn("run_date", F.lit(run_date))
    return replace_dates(dated_df, path, [run_date]).select(*report.columns)


def export_csv(rows: DataFrame, path: str, run_date: date, rows_per_file: int) -> str:
    """Overwrite one run's CSV export, preserving row order, and return its directory."""
    folder = f"{path}/{run_date.isoformat()}"
    rows.write.mode("overwrite").options(
        maxRecordsPerFile=rows_per_file, **CSV_DIALECT
    ).csv(folder)
    return folder


def quarantine(
    rows: DataFrame, output_dir: str, name: str, run_dates: Sequence[date] | None = None
) -> DataFrame:
    """Set rejected rows aside under ``<output_dir>/quarantine/<name>``, and return them as stored.

    They replace the rejects of ``run_dates`` if those are given, and are a new edition otherwise.
    """
    path = f"{output_dir}/quarantine/{name}"
    return (
        write_edition(rows, path)
        if run_dates is None
        else replace_dates(rows, path, run_dates)
    )
