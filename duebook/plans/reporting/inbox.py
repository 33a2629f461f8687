"""Pipeline from raw branch uploads to published reports.

Each upload is read and decoded once. Control sheets and old-payment lists retain the run date
they were uploaded for, so a single plan can publish any number of runs.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.errors import InputError
from duebook.functions.conditions import first_match
from duebook.operators import report
from duebook.operators.adjustments import (
    REMOVAL_SHEET,
    RESOLVE_SHEET,
    UNRESOLVE_SHEET,
    StatusFeeds,
)
from duebook.operators.columns import union_feeds
from duebook.operators.eligibility import PaymentFeeds
from duebook.operators.joins import flag_matching_keys
from duebook.operators.runs import LOAN_KEY, filter_by_run_dates, get_run_dates
from duebook.plans.intake.audit import flag_resent_files, with_digest
from duebook.plans.intake.unreadable import find_invalid_rows
from duebook.plans.reporting.publishing import write_reports
from duebook.policy import BRANCH_UPLOAD_POLICY, Policy
from duebook.session import run_concurrently
from duebook.sources.cells import CellValidator, parse_cell
from duebook.sources.decoding import OK
from duebook.sources.layouts import REQUIRED_FEEDS, UPLOAD_FEEDS
from duebook.sources.schemas import TABLE_SCHEMAS
from duebook.sources.sinks import quarantine, write_edition
from duebook.sources.tables import PAYMENT_TABLES, STATUS_TABLES, read_table
from duebook.sources.uploads import UPLOAD_ID_COLUMNS, DecodedFiles, decode_files
from duebook.workspace import materialize, new_scratch_path

RESENT = "resent"

# Maps each report input table to its source feeds and the sheet index to read from each.
_TABLE_SOURCES: Mapping[str, Mapping[str, int]] = {
    "prior_report": {"prior": 0},
    "par_lines": {"par": 0},
    "cih_notices": {"cih": 0},
    "cih_removals": {REMOVAL_SHEET: 0},
    "manual_overrides": {RESOLVE_SHEET: 0, UNRESOLVE_SHEET: 0},
    "bounces": {"bounce": 0},
    "payments": {"payments": 0},
    "hybrid_events": {"hybrid": 0},
    "ots_normal": {"ots": 0},
    "ots_hybrid": {"ots": 1},
}


def inbox_to_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    policy: Policy = BRANCH_UPLOAD_POLICY,
) -> DataFrame:
    """Publish a report for each run with complete uploads and return the stored reports.

    Invalid and re-sent files are quarantined, as are rows whose late days, payment date or
    control-sheet date cannot be parsed; ``in_doubt`` flags loans with a quarantined row. Runs
    missing a feed are listed in ``<output_dir>/incomplete_runs``. With ``strict``, runs with a
    quarantined row are not published, and the job fails after publishing the others.
    """
    files = read_table(spark, data_dir, "feed_files")
    return publish_uploads(
        files, output_dir or new_scratch_path(spark, "inbox"), strict, policy
    )


def publish_uploads(
    files: DataFrame,
    output_dir: str,
    strict: bool = False,
    policy: Policy = BRANCH_UPLOAD_POLICY,
) -> DataFrame:
    """Run the :func:`inbox_to_report` pipeline on any DataFrame of uploads, such as one day's."""
    spark = files.sparkSession
    decoded = decode_files(
        with_digest(files), UPLOAD_FEEDS, [*UPLOAD_ID_COLUMNS, "digest"]
    )
    reason = first_match(
        [(F.col("verdict") != OK, F.col("verdict")), (F.col("resent"), RESENT)]
    )
    file_results = flag_resent_files(decoded.verdicts()).select(
        *UPLOAD_ID_COLUMNS, reason.alias("reason")
    )
    all_dates = get_run_dates(file_results)
    rejected_files = quarantine(
        file_results.dropna(subset=["reason"]), output_dir, "inbox_files", all_dates
    )
    uploads = decoded.without(rejected_files)
    writes = [
        partial(
            quarantine,
            find_invalid_rows(uploads, policy),
            output_dir,
            "inbox_rows",
            all_dates,
        ),
        partial(
            write_edition,
            _find_incomplete_runs(file_results),
            f"{output_dir}/incomplete_runs",
        ),
    ]
    quarantined_rows, incomplete_runs = run_concurrently(spark, writes)
    complete_dates = set(all_dates).difference(get_run_dates(incomplete_runs))
    rejected_dates = complete_dates.intersection(
        get_run_dates(quarantined_rows) if strict else ()
    )
    run_dates = sorted(complete_dates - rejected_dates)

    # The report reads most tables more than once, so materialize them to avoid reparsing the text.
    def materialize_table(name: str) -> DataFrame:
        return materialize(
            filter_by_run_dates(_build_input_table(uploads, name, policy), run_dates),
            name,
        )

    loads = [partial(materialize_table, name) for name in _TABLE_SOURCES]
    tables = dict(zip(_TABLE_SOURCES, run_concurrently(spark, loads)))
    status_feeds = StatusFeeds(
        run_dates, **{name: tables[name] for name in STATUS_TABLES}
    )
    payment_feeds = PaymentFeeds(**{name: tables[name] for name in PAYMENT_TABLES})
    reports = report.daily_report(status_feeds, payment_feeds, policy)
    flagged_reports = flag_matching_keys(
        reports, quarantined_rows, LOAN_KEY, "in_doubt"
    )
    published = write_reports(flagged_reports, status_feeds, output_dir, policy)
    if rejected_dates:
        days = ", ".join(map(str, sorted(rejected_dates)))
        raise InputError(
            f"unreadable rows kept these runs from being published: {days}"
        )
    return published


def _find_incomplete_runs(file_results: DataFrame) -> DataFrame:
    """Return runs with no accepted file for a required feed, with their ``missing_feeds``."""
    accepted_feeds = F.collect_set(F.when(F.col("reason").isNull(), F.col("feed")))
    missing_feeds = F.array_except(F.lit(list(REQUIRED_FEEDS)), accepted_feeds).alias(
        "missing_feeds"
    )
    return (
        file_results.groupBy("run_date")
        .agg(missing_feeds)
        .filter(F.size("missing_feeds") > 0)
    )


def _build_input_table(uploads: DecodedFiles, name: str, policy: Policy) -> DataFrame:
    """Build a typed input table from valid rows. Blank cells in manual sheets become ``''``."""
    schema = TABLE_SCHEMAS[name]

    def parse_sheet(feed: str, sheet_index: int) -> DataFrame:
        layout = uploads.feeds[feed].layouts[sheet_index]
        validator = CellValidator(layout, policy)
        parsed_columns = [
            parse_cell(validator.cleaned(column), schema[column]).alias(column)
            for column in layout.schema
        ]
        df = validator.usable_rows(uploads.texts(feed, sheet_index)).select(
            "run_date", *parsed_columns
        )
        return (
            df.fillna("").withColumn("sheet", F.lit(feed)) if layout.hand_kept else df
        )

    return union_feeds(
        *[parse_sheet(*source) for source in _TABLE_SOURCES[name].items()]
    )
