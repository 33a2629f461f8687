"""Read the inputs for a single run from a landing directory.

The directory contains CSV exports of the manually maintained control sheets, including the
manifest that lists the other input files::

    control/manifest.csv
    control/manual_reso.csv
    control/manual_unreso.csv
    control/cih_removal.csv
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.errors import InputError
from duebook.operators.adjustments import (
    REMOVAL_SHEET,
    RESOLVE_SHEET,
    UNRESOLVE_SHEET,
    StatusFeeds,
)
from duebook.operators.columns import derive_columns, union_feeds
from duebook.operators.eligibility import PaymentFeeds
from duebook.policy import STANDARD_POLICY, Policy
from duebook.session import force_skew_join_optimization, run_concurrently
from duebook.sources import layouts
from duebook.sources.cells import CellValidator
from duebook.sources.files import scan_by_extension, scan_control_table
from duebook.sources.manifest import resolve_manifest
from duebook.sources.storage import SharedPath
from duebook.sources.tables import PAYMENT_TABLES, STATUS_TABLES
from duebook.workspace import materialize

# Maps each dated table to its manifest path column and file layout.
DATED_FEEDS = {
    "prior_report": ("input_drr", layouts.PRIOR_REPORT),
    "par_lines": ("par_report", layouts.PAR_LINES),
    "cih_notices": ("cih", layouts.CIH_NOTICES),
    "bounces": ("bounce_file", layouts.BOUNCES),
    "payments": ("payment", layouts.PAYMENTS),
    "hybrid_events": ("hybd", layouts.HYBRID_EVENTS),
}
OLD_PAYMENT_LISTS = {"ots_normal": layouts.OTS_NORMAL, "ots_hybrid": layouts.OTS_HYBRID}
CONTROL_SHEETS = {
    RESOLVE_SHEET: layouts.MANUAL_OVERRIDES,
    UNRESOLVE_SHEET: layouts.MANUAL_OVERRIDES,
    REMOVAL_SHEET: layouts.CIH_REMOVALS,
}


def control_sheet_path(root: str, sheet: str) -> str:
    """Return the path to a control sheet's CSV export."""
    return f"{root}/control/{sheet}.csv"


def read_landed_feeds(
    spark: SparkSession,
    root: str,
    run_date: date,
    policy: Policy = STANDARD_POLICY,
    quarantine_sink: Callable[[DataFrame], object] | None = None,
) -> tuple[StatusFeeds, PaymentFeeds]:
    """Look up a run in the manifest under ``root``, then read and parse all of its feeds.

    Rows with an unparseable value in a ``vital`` column go to ``quarantine_sink`` if it is
    provided; otherwise they fail the run.
    """
    force_skew_join_optimization(spark)
    sources = _locate_feeds(spark, root, run_date)
    scan = partial(
        scan_by_extension, spark, policy=policy, keep_raw=quarantine_sink is not None
    )
    scans = [partial(scan, *source) for source in sources.values()]
    tables = dict(zip(sources, run_concurrently(spark, scans)))
    if quarantine_sink:
        validators = {
            name: CellValidator(layout, policy) for name, (_, layout) in sources.items()
        }
        quarantined_dfs = [
            validator.quarantined_rows(
                derive_columns(tables[name], {"feed": name}), ["feed"]
            )
            for name, validator in validators.items()
            if validator.layout.vital
        ]
        quarantine_sink(
            union_feeds(*quarantined_dfs).withColumn("run_date", F.lit(run_date))
        )
        tables = {
            name: validators[name].usable_rows(df).drop("raw")
            for name, df in tables.items()
        }

    # The prior report is read three times downstream, so materialize it to avoid reparsing.
    tables["prior_report"] = materialize(tables["prior_report"], "prior-report")
    for name in DATED_FEEDS:
        tables[name] = derive_columns(tables[name], {"run_date": run_date})
    tables["cih_removals"] = tables[REMOVAL_SHEET]
    tables["manual_overrides"] = union_feeds(
        derive_columns(tables[RESOLVE_SHEET], {"sheet": RESOLVE_SHEET}),
        derive_columns(tables[UNRESOLVE_SHEET], {"sheet": UNRESOLVE_SHEET}),
    )
    return (
        StatusFeeds([run_date], **{name: tables[name] for name in STATUS_TABLES}),
        PaymentFeeds(**{name: tables[name] for name in PAYMENT_TABLES}),
    )


def _read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Read the manifest export, deriving ``row_no`` from line order if the column is missing."""
    df = scan_control_table(spark, control_sheet_path(root, "manifest"))
    has_row_no = "row_no" in df.columns
    row_no = (
        F.col("row_no").cast("bigint")
        if has_row_no
        else F.monotonically_increasing_id()
    )
    return df.withColumn("row_no", row_no)


def _locate_feeds(
    spark: SparkSession, root: str, run_date: date
) -> dict[str, tuple[str, layouts.Layout]]:
    relative_paths = resolve_manifest(_read_manifest(spark, root), run_date)
    paths = {column: f"{root}/{path}" for column, path in relative_paths.items()}
    if missing := [
        path for path in paths.values() if not SharedPath(spark, path).exists()
    ]:
        raise InputError(f"the manifest names paths that do not exist: {missing}")
    sources = {
        name: (paths[column], layout) for name, (column, layout) in DATED_FEEDS.items()
    }
    for name, layout in OLD_PAYMENT_LISTS.items():
        sources[name] = (_old_payment_path(spark, paths["ots"], name), layout)
    for name, layout in CONTROL_SHEETS.items():
        sources[name] = (control_sheet_path(root, name), layout)
    return sources


def _old_payment_path(spark: SparkSession, path: str, name: str) -> str:
    """Resolve an old-payment list to the shared workbook or to its own file under ``path``."""
    if path.endswith(".xlsx"):
        return path
    matches = [
        entry
        for entry in SharedPath(spark, path).names()
        if entry.startswith(f"{name}.")
    ]
    if len(matches) != 1:
        raise InputError(
            f"{path} must hold exactly one {name} file, but holds {matches}"
        )
    return f"{path}/{matches[0]}"
