"""Load each feed's uploads into a typed table.

A file with the wrong extension, a missing sheet or header, or corrupt content yields no rows. It is
logged with its rejection reason under ``<output_dir>/quarantine`` and never fails the load.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import parse_mixed_date
from duebook.functions.text import normalize_id
from duebook.operators.adjustments import REMOVAL_SHEET, RESOLVE_SHEET, UNRESOLVE_SHEET
from duebook.operators.columns import rename_columns, union_feeds
from duebook.operators.payments import HYBRID_FEED, NORMAL_FEED, PAYMENT_KEYS
from duebook.session import run_concurrently
from duebook.sources import layouts
from duebook.sources.sinks import rebalance_by_run, quarantine, write_edition
from duebook.sources.tables import read_table
from duebook.sources.uploads import DecodedFiles, decode_files
from duebook.workspace import new_scratch_path

ROW_ID_COLUMNS = ("file_id", "row_no", "run_date")


def ingest_prior_by_suffix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded prior reports as CSV, Parquet or xlsx based on the file extension."""
    uploads = _decode_uploads(spark, data_dir, "prior")
    df = uploads.rows("prior").select(*ROW_ID_COLUMNS, *layouts.PRIOR_REPORT.schema)
    return _write_tables_and_rejects(uploads, {"prior_report": df}, output_dir).drop(
        "run_date"
    )


def ingest_hybrid_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV ledgers of co-lent loans, regardless of column order and line endings."""
    uploads = _decode_uploads(spark, data_dir, "hybrid")
    df = uploads.rows("hybrid").select(*ROW_ID_COLUMNS, *layouts.HYBRID_EVENTS.schema)
    return _write_tables_and_rejects(uploads, {"hybrid_events": df}, output_dir)


def ingest_cash_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load cash-in-hand workbooks, upper-casing ids and using the run date as the notice date.

    ``bad_amount`` flags notices whose amount is present but cannot be parsed.
    """
    uploads = _decode_uploads(spark, data_dir, "cih")
    df = uploads.rows("cih").select(
        *ROW_ID_COLUMNS,
        normalize_id("contract_id").alias("contract_id"),
        "cih_flag",
        "cih_amt",
        F.col("run_date").alias("cih_date"),
        (F.col("raw.cih_amt").isNotNull() & F.col("cih_amt").isNull()).alias(
            "bad_amount"
        ),
    )
    return _write_tables_and_rejects(uploads, {"cih_notices": df}, output_dir).drop(
        "run_date"
    )


def ingest_par_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load unpaid instalments from the first sheet of each arrears workbook."""
    uploads = _decode_uploads(spark, data_dir, "par")
    df = uploads.rows("par").select(*ROW_ID_COLUMNS, *layouts.PAR_LINES.schema)
    return _write_tables_and_rejects(uploads, {"par_lines": df}, output_dir).drop(
        "run_date"
    )


def ingest_payment_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load payment allocation workbooks, parsing ``sheet_date`` from the sheet name."""
    uploads = _decode_uploads(spark, data_dir, "payments")
    date_text = F.substr("sheet_name", F.lit(len(layouts.PAYMENTS.sheet_prefix) + 1))
    df = uploads.rows("payments").select(
        *ROW_ID_COLUMNS,
        parse_mixed_date(date_text).alias("sheet_date"),
        *layouts.PAYMENTS.schema,
    )
    return _write_tables_and_rejects(uploads, {"payments": df}, output_dir).drop(
        "run_date"
    )


def ingest_ots_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build both old-payment key lists from the two sheets of every exemption workbook."""
    uploads = _decode_uploads(spark, data_dir, "ots")

    def build_key_list(sheet_index: int, feed: str) -> DataFrame:
        return (
            uploads.rows("ots", sheet_index)
            .dropna(subset=[PAYMENT_KEYS[feed]])
            .groupBy(
                F.lit(feed).alias("ots_list"),
                F.col(PAYMENT_KEYS[feed]).alias("ots_key"),
            )
            .agg(
                F.count("*").alias("entries"), F.min("run_date").alias("first_run_date")
            )
        )

    key_lists = {
        "ots_normal": build_key_list(0, NORMAL_FEED),
        "ots_hybrid": build_key_list(1, HYBRID_FEED),
    }
    return _write_tables_and_rejects(uploads, key_lists, output_dir)


def ingest_control_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load exports of the three control sheets as raw strings, with blank cells as ``''``."""
    uploads = _decode_uploads(
        spark, data_dir, RESOLVE_SHEET, UNRESOLVE_SHEET, REMOVAL_SHEET
    )

    def read_entries(sheet: str, date_column: str, *extra_columns: str) -> DataFrame:
        df = rename_columns(
            uploads.rows(sheet), {"feed": "sheet", date_column: "entry_date"}
        )
        return df.select(
            *ROW_ID_COLUMNS, "sheet", "contract_id", "entry_date", *extra_columns
        ).fillna("")

    sheets = {
        RESOLVE_SHEET: read_entries(RESOLVE_SHEET, "override_date"),
        UNRESOLVE_SHEET: read_entries(UNRESOLVE_SHEET, "override_date"),
        REMOVAL_SHEET: read_entries(REMOVAL_SHEET, "cih_date", "cih_flag", "cih_amt"),
    }
    return _write_tables_and_rejects(uploads, sheets, output_dir).drop("run_date")


def _decode_uploads(spark: SparkSession, data_dir: str, *feeds: str) -> DecodedFiles:
    files = read_table(spark, data_dir, "feed_files")
    return decode_files(files, {feed: layouts.UPLOAD_FEEDS[feed] for feed in feeds})


def _write_tables_and_rejects(
    uploads: DecodedFiles, tables: Mapping[str, DataFrame], output_dir: str | None
) -> DataFrame:
    """Write the tables and the list of rejected files; return the union of the written tables."""
    spark = uploads.records.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "intake")

    def write(name: str) -> DataFrame:
        df, path = tables[name], f"{output_dir}/{name}"
        if "run_date" in df.columns:
            return write_edition(rebalance_by_run(df), path, ["run_date"])
        return write_edition(df, path)

    quarantine_name = "_".join([*uploads.feeds, "files"])
    write_rejects = partial(quarantine, uploads.rejected(), output_dir, quarantine_name)
    *written_dfs, _ = run_concurrently(
        spark, [*[partial(write, name) for name in tables], write_rejects]
    )
    return union_feeds(*written_dfs)
