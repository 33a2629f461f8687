"""Adjustments from outside the loan system: cash in hand (CIH), overrides and new bounces."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.conditions import override_when
from duebook.functions.dates import override_bounds, parse_mixed_date, parse_timestamp
from duebook.functions.numbers import to_number
from duebook.functions.text import equals_ci, normalize_id, says_yes
from duebook.operators.columns import filter_equals_ci, require_columns, union_feeds
from duebook.operators.delinquency import (
    RESOLVED,
    filter_book,
    compute_resolution_status,
)
from duebook.operators.joins import (
    anti_join,
    semi_join,
    sort_merge_lookup_join,
    apply_updates,
)
from duebook.operators.runs import LOAN_KEY, date_array
from duebook.policy import STANDARD_POLICY, Policy

# Status values used in the report. Manual statuses are lower case so that readers can spot them.
CASH_IN_HAND = "CIH"
MANUALLY_RESOLVED = "reso"
MANUALLY_UNRESOLVED = "unreso"

# Names of the three manually maintained control sheets.
RESOLVE_SHEET = "manual_reso"
UNRESOLVE_SHEET = "manual_unreso"
REMOVAL_SHEET = "cih_removal"


@dataclass(frozen=True)
class StatusFeeds:
    """The input tables that determine a loan's final status, and the run dates they cover."""

    run_dates: Sequence[date]
    prior_report: DataFrame
    par_lines: DataFrame
    cih_notices: DataFrame
    cih_removals: DataFrame
    manual_overrides: DataFrame
    bounces: DataFrame


def prepare_cih(notices: DataFrame) -> DataFrame:
    """Normalize IDs and parse amounts in CIH notices, and set ``cih_date`` to the run date."""
    return require_columns(notices, [*LOAN_KEY, "cih_flag", "cih_amt"]).select(
        "run_date",
        normalize_id("contract_id").alias("contract_id"),
        "cih_flag",
        F.col("run_date").alias("cih_date"),
        to_number("cih_amt").alias("cih_amt"),
    )


def overlay_cih(book: DataFrame, notices: DataFrame) -> DataFrame:
    """Update the carried-over CIH flag, date and amount, producing one row per matching notice."""
    validated = require_columns(book, ["cih_flag", "cih_date", "cih_amt"])
    parsed = validated.withColumn("cih_date", parse_mixed_date("cih_date"))
    return apply_updates(parsed, prepare_cih(notices), LOAN_KEY)


def mark_cih(book: DataFrame) -> DataFrame:
    """Mark an unresolved loan as ``CIH`` when its cash has been collected but not yet posted."""
    is_cih = says_yes("cih_flag") & ~equals_ci("cih_reso", RESOLVED)
    return book.withColumn(
        "cih_reso", override_when("cih_reso", [(is_cih, CASH_IN_HAND)])
    )


def filter_override_window(
    entries: DataFrame, date_column: str, run_dates: Sequence[date]
) -> DataFrame:
    """Explode each control-sheet entry into one row per ``run_date`` whose window contains it.

    The parsed date is added as ``entered_at``. Entries with an unparseable date are dropped.
    Entries that already have a ``run_date`` were delivered for that run and can only match it.
    """
    entered_at = F.col("entered_at")
    candidate_runs = date_array(run_dates)
    if "run_date" in entries.columns:
        candidate_runs = F.array_intersect(candidate_runs, F.array("run_date"))
    matching_runs = F.filter(
        candidate_runs, lambda run_date: entered_at.between(*override_bounds(run_date))
    )
    return (
        require_columns(entries, ["contract_id", date_column])
        .withColumn("entered_at", parse_timestamp(date_column))
        .withColumn("run_date", F.explode(matching_runs))
    )


def filter_unparseable_dates(entries: DataFrame, date_column: str) -> DataFrame:
    """Return control-sheet entries that can never apply because their date cannot be parsed."""
    return entries.filter(parse_timestamp(date_column).isNull())


def overlay_cih_removal(
    book: DataFrame, removals: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Update the CIH flag, date and amount, with one row per matching removal in the run's window.

    IDs are matched without normalization, and the status is unchanged.
    """
    entries = require_columns(removals, ["cih_flag", "cih_amt"])
    updates = filter_override_window(entries, "cih_date", run_dates).select(
        *LOAN_KEY,
        "cih_flag",
        F.col("entered_at").cast("date").alias("cih_date"),
        to_number("cih_amt").alias("cih_amt"),
    )
    return apply_updates(book, updates, LOAN_KEY)


def resolve_manual_overrides(
    overrides: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return one ``manual_status`` and ``reason`` per run and loan; ``unreso`` takes precedence."""
    entries = require_columns(overrides, ["sheet"]).filter(
        F.col("sheet").isin(RESOLVE_SHEET, UNRESOLVE_SHEET)
    )
    status = F.when(F.col("unreso_entries") > 0, MANUALLY_UNRESOLVED).otherwise(
        MANUALLY_RESOLVED
    )
    return (
        filter_override_window(entries, "override_date", run_dates)
        .groupBy(*LOAN_KEY)
        .agg(
            F.count_if(F.col("sheet") == RESOLVE_SHEET).alias("reso_entries"),
            F.count_if(F.col("sheet") == UNRESOLVE_SHEET).alias("unreso_entries"),
        )
        .withColumns(
            {"manual_status": status, "reason": F.concat(F.lit("manual "), status)}
        )
    )


def apply_manual(
    book: DataFrame, overrides: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Apply manual overrides to ``cih_reso`` and add a ``reason``; the roll class is unchanged."""
    manual_statuses = resolve_manual_overrides(overrides, run_dates).select(
        *LOAN_KEY, "manual_status", "reason"
    )
    return (
        sort_merge_lookup_join(book, manual_statuses, LOAN_KEY)
        .withColumn("cih_reso", F.coalesce("manual_status", "cih_reso"))
        .drop("manual_status")
    )


def select_flagged_bounces(
    bounces: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the loan key of each bounce flagged for the report, including duplicates."""
    validated = require_columns(bounces, LOAN_KEY)
    return filter_equals_ci(validated, "drr_status", policy.add_bounce_status).select(
        *LOAN_KEY
    )


def find_new_bounces(
    bounces: DataFrame, prior: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the flagged bounces whose loan is not in that run's loan book.

    The book is first semi-joined to the bounced loans. Its key columns compress so well compared
    with wide report rows that Spark would otherwise sort them all in very few tasks.
    """
    flagged = select_flagged_bounces(bounces, policy)
    # A shuffle hash join hashes the distinct bounced loans per partition, so the book needs no sort.
    existing_loans = semi_join(
        filter_book(prior, policy), flagged.hint("shuffle_hash"), LOAN_KEY
    )
    return anti_join(flagged, existing_loans, LOAN_KEY)


def append_bounces(book: DataFrame, new_bounces: DataFrame) -> DataFrame:
    """Append bounced loans to the loan book with only their key columns populated."""
    return union_feeds(book, new_bounces.select(*LOAN_KEY))


def build_adjusted_book(
    feeds: StatusFeeds, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Classify the loan book, then apply CIH notices, CIH removals and manual overrides.

    Removals are applied after the status is set, so a loan can show ``CIH`` with its flag cleared.
    """
    return (
        compute_resolution_status(feeds.prior_report, feeds.par_lines, policy)
        .transform(overlay_cih, feeds.cih_notices)
        .transform(mark_cih)
        .transform(overlay_cih_removal, feeds.cih_removals, feeds.run_dates)
        .transform(apply_manual, feeds.manual_overrides, feeds.run_dates)
    )


def adjusted_status(feeds: StatusFeeds, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the adjusted loan book with newly bounced loans appended."""
    new_bounces = find_new_bounces(feeds.bounces, feeds.prior_report, policy)
    return append_bounces(build_adjusted_book(feeds, policy), new_bounces)
