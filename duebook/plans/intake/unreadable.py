"""Audit unparseable numbers and dates in uploaded files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.errors import InputError
from duebook.operators.columns import union_feeds
from duebook.policy import BRANCH_UPLOAD_POLICY, Policy
from duebook.session import run_concurrently
from duebook.sources.cells import CellValidator
from duebook.sources.layouts import UPLOAD_FEEDS
from duebook.sources.sinks import quarantine, write_edition
from duebook.sources.tables import read_table
from duebook.sources.uploads import DecodedFiles, decode_files
from duebook.workspace import new_scratch_path

_ROW_ID_COLUMNS = ("file_id", "row_no", "feed", "run_date")


def unreadable_cells(uploads: DecodedFiles, policy: Policy) -> DataFrame:
    """Return each non-empty numeric or date cell that fails to parse, with its ``outcome``."""
    cell_dfs = [
        CellValidator(layout, policy).unreadable_cells(df, _ROW_ID_COLUMNS)
        for layout, df in uploads.sheets()
        if layout.forms
    ]
    cell_key = ("file_id", "row_no", "column_name")
    return union_feeds(*cell_dfs).select(
        *cell_key, "feed", "run_date", "raw_value", "outcome", "recovered_date"
    )


def find_invalid_rows(uploads: DecodedFiles, policy: Policy) -> DataFrame:
    """Return the full rows whose unparseable cells would corrupt the report, each with a reason."""
    invalid_dfs = [
        CellValidator(layout, policy).quarantined_rows(df, _ROW_ID_COLUMNS)
        for layout, df in uploads.sheets()
        if layout.vital
    ]
    return union_feeds(*invalid_dfs)


def unreadable_cell_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    policy: Policy = BRANCH_UPLOAD_POLICY,
) -> DataFrame:
    """Log every unparseable number and date in valid uploads, and quarantine invalid rows.

    A cell is ``missing`` if it matches a policy null token (not applied to control sheets), and
    ``recovered`` if a policy date format parses it. Otherwise days past due, payment dates and
    control-sheet dates are ``quarantined`` with their row, and the rest are ``nulled``. With
    ``strict``, a quarantined cell fails the job after the log and the quarantine are written.
    """
    output_dir = output_dir or new_scratch_path(spark, "unreadable-cells")
    uploads = decode_files(read_table(spark, data_dir, "feed_files"), UPLOAD_FEEDS)
    writes = [
        partial(
            write_edition,
            unreadable_cells(uploads, policy),
            f"{output_dir}/unreadable_cells",
        ),
        partial(
            quarantine,
            find_invalid_rows(uploads, policy),
            output_dir,
            "unreadable_rows",
        ),
    ]
    cell_log, quarantined = run_concurrently(spark, writes)
    if strict and (row := quarantined.first()):
        raise InputError(f"file {row.file_id}, row {row.row_no}: {row.reason}")
    return cell_log
