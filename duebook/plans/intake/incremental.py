"""Incremental, exactly-once ingestion of bounce workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.text import file_suffix
from duebook.operators.columns import union_feeds
from duebook.operators.joins import anti_join, semi_join, lookup_join
from duebook.operators.runs import filter_by_run_dates, get_run_dates
from duebook.plans.intake.audit import with_digest
from duebook.session import cached
from duebook.sources.layouts import BOUNCES, UPLOAD_FEEDS
from duebook.sources.tables import read_table
from duebook.sources.uploads import decode_files
from duebook.sources.versioned import VersionedTable
from duebook.workspace import new_scratch_path

_FEED = "bounce"
_DEDUP_KEY = ("run_date", "suffix", "digest")
_ROW_SCHEMA = {
    "file_id": "bigint",
    "row_no": "int",
    "run_date": "date",
    **BOUNCES.schema,
}
_REJECT_SCHEMA = {
    "file_id": "bigint",
    "run_date": "date",
    "file_path": "string",
    "reason": "string",
}
_FILE_LOG_SCHEMA = {
    "file_id": "bigint",
    "received_at": "timestamp_ntz",
    "run_date": "date",
    "suffix": "string",
    "digest": "string",
    "is_original": "boolean",
    "load": "string",
}


def load_new_bounces(files: DataFrame, output_dir: str) -> DataFrame:
    """Append rows from unprocessed bounce uploads and return the full table.

    New files are first assigned a load id in the file log, and their rows are then committed
    under that id. If the job stops after a load is logged but before it is committed, the next
    call completes it.
    """
    spark = files.sparkSession
    file_log = VersionedTable(spark, f"{output_dir}/handled_files", _FILE_LOG_SCHEMA)
    rejects = VersionedTable(
        spark, f"{output_dir}/quarantine/bounce_files", _REJECT_SCHEMA
    )
    bounces = VersionedTable(spark, f"{output_dir}/bounces", _ROW_SCHEMA)
    uploads = files.filter(F.col("feed") == _FEED)

    _claim_new_files(uploads, file_log)
    committed = set(bounces.changes())
    for load_id in [name for name in file_log.changes() if name not in committed]:
        claimed = file_log.read().filter(
            (F.col("load") == load_id) & F.col("is_original")
        )
        originals = semi_join(
            filter_by_run_dates(uploads, get_run_dates(claimed)), claimed, ["file_id"]
        )
        decoded = decode_files(originals, {_FEED: UPLOAD_FEEDS[_FEED]})
        rejects.append(load_id, decoded.rejected())
        bounces.append(load_id, decoded.rows(_FEED))
    return bounces.read()


def ingest_bounces_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each new bounce workbook to the bounces table exactly once and return the table.

    Duplicate files within a run are skipped, keeping the earliest.
    """
    files = read_table(spark, data_dir, "feed_files")
    return load_new_bounces(files, output_dir or new_scratch_path(spark, "bounces"))


def _claim_new_files(uploads: DataFrame, file_log: VersionedTable) -> None:
    """Add new uploads to the file log, marking the first file per dedup key as the original."""
    logged_files = file_log.read()
    # Find runs with new files by id alone, so file content from other runs is never read.
    run_dates = get_run_dates(anti_join(uploads, logged_files, ["file_id"]))
    if not run_dates:
        return
    logged_files = filter_by_run_dates(logged_files, run_dates)
    new_uploads = anti_join(
        filter_by_run_dates(uploads, run_dates), logged_files, ["file_id"]
    )
    keyed_uploads = with_digest(new_uploads).withColumn(
        "suffix", file_suffix("file_path")
    )
    with cached(
        keyed_uploads.select("file_id", "received_at", *_DEDUP_KEY)
    ) as new_files:
        # An already logged file stays the original, even if a duplicate has an earlier received_at.
        candidates = union_feeds(
            logged_files.withColumn("is_new", F.lit(False)),
            new_files.withColumn("is_new", F.lit(True)),
        )
        original_id = F.min_by("file_id", F.struct("is_new", "received_at", "file_id"))
        originals = candidates.groupBy(*_DEDUP_KEY).agg(
            original_id.alias("original_id")
        )
        load_id = f"load-{len(file_log.changes()) + 1}"
        log_entries = lookup_join(new_files, originals, _DEDUP_KEY).withColumns(
            {
                "is_original": F.col("file_id") == F.col("original_id"),
                "load": F.lit(load_id),
            }
        )
        file_log.append(load_id, log_entries)
