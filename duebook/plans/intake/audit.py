"""Pre-run validation of uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.joins import lookup_join
from duebook.sources.layouts import UPLOAD_FEEDS
from duebook.sources.sinks import write_edition
from duebook.sources.tables import read_table
from duebook.sources.uploads import UPLOAD_ID_COLUMNS, validate_files
from duebook.workspace import materialize, new_scratch_path

DELIVERY_KEY = ("feed", "run_date", "digest")


def with_digest(files: DataFrame) -> DataFrame:
    """Add each file's SHA-256 ``digest`` to detect duplicates without shuffling file content."""
    return files.withColumn("digest", F.sha2("content", 256))


def audit_files(files: DataFrame) -> DataFrame:
    """Validate each file, count its rows and flag it if it duplicates a file with a lower id."""
    validated_files = validate_files(
        with_digest(files), UPLOAD_FEEDS, [*UPLOAD_ID_COLUMNS, "digest"]
    )
    return flag_resent_files(validated_files)


def flag_resent_files(validated_files: DataFrame) -> DataFrame:
    """Add a ``resent`` duplicate flag to validation results, which must include ``digest``."""
    results = materialize(validated_files, "verdicts")
    originals = results.groupBy(*DELIVERY_KEY).agg(
        F.min("file_id").alias("original_id")
    )
    is_resent = F.col("file_id") != F.col("original_id")
    return lookup_join(results, originals, DELIVERY_KEY).withColumn("resent", is_resent)


def file_intake_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log a validation result for every upload so that branches can resend invalid files.

    ``verdict`` is the first of ``unknown_feed``, ``bad_suffix``, ``unreadable``, ``missing_sheet``
    and ``missing_column`` that applies, or ``ok``.
    """
    output_dir = output_dir or new_scratch_path(spark, "intake")
    audit = audit_files(read_table(spark, data_dir, "feed_files"))
    intake_log = write_edition(audit, f"{output_dir}/intake_log")
    return intake_log.select("file_id", "feed", "verdict", "data_rows", "resent")
