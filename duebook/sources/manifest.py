"""Resolve each run's input files from the manually maintained manifest."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.errors import ManifestError
from duebook.operators.columns import require_columns
from duebook.operators.ordering import get_first_row
from duebook.operators.runs import get_run_dates

# The manifest's path columns: prior report, arrears, cash notices, bounces, normal payments,
# old-payment lists and hybrid events.
PATH_COLUMNS = (
    "input_drr",
    "par_report",
    "cih",
    "bounce_file",
    "payment",
    "ots",
    "hybd",
)


def get_manifest_dates(manifest_df: DataFrame) -> list[date]:
    """Return the manifest dates formatted exactly as ``yyyy-MM-dd``, in ascending order."""
    raw = require_columns(manifest_df, ["drr_for_date"])["drr_for_date"]
    parsed = raw.try_cast("date")
    is_valid = (parsed.cast("string") == raw) & F.year(parsed).between(
        date.min.year, date.max.year
    )
    return get_run_dates(manifest_df.filter(is_valid).select(parsed.alias("run_date")))


def resolve_manifest(manifest_df: DataFrame, run_date: date) -> dict[str, str]:
    """Return the seven input paths from the first manifest row for ``run_date``.

    Raises :class:`ManifestError` if no row matches or the first match has a blank path.
    """
    df = require_columns(manifest_df, ["row_no", "drr_for_date", *PATH_COLUMNS])
    entry = get_first_row(
        df.filter(F.col("drr_for_date") == run_date.isoformat()), "row_no"
    ).first()
    if entry is None:
        raise ManifestError(f"the manifest does not list {run_date}")
    if blank_cols := [name for name in PATH_COLUMNS if not entry[name]]:
        raise ManifestError(f"the manifest gives {run_date} no path for {blank_cols}")
    return {name: entry[name] for name in PATH_COLUMNS}


def deduplicate_manifest(manifest_df: DataFrame) -> DataFrame:
    """Keep the first row per raw date string, adding a duplicate count and a completeness flag."""
    df = require_columns(manifest_df, ["row_no", "drr_for_date", *PATH_COLUMNS])
    is_complete = F.forall(
        F.array(*PATH_COLUMNS), lambda path: path.isNotNull() & (path != "")
    )
    return (
        df.dropna(subset=["drr_for_date"])
        .groupBy("drr_for_date")
        .agg(
            F.min_by(F.struct("row_no", *PATH_COLUMNS), "row_no").alias("winner"),
            (F.count("*") - 1).alias("ignored_rows"),
        )
        .select("drr_for_date", "winner.*", "ignored_rows")
        .withColumn("complete", is_complete)
    )
