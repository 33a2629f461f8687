"""Chained daily runs, where each run's output is the next run's input.

A month's first run starts from the source prior report, and every other run from the previous
run's closing book. Months are therefore independent, and one query plan processes the next run of
every month: a history of any length takes at most 31 batches.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from duebook.errors import InputError
from duebook.operators.columns import project_columns, union_feeds
from duebook.operators.runs import (
    build_calendar_table,
    filter_by_run_dates,
    get_run_dates,
)
from duebook.plans.reporting.handover import roll_forward
from duebook.plans.reporting.publishing import publish_report, read_published_reports
from duebook.policy import STANDARD_POLICY, Policy
from duebook.sources.schemas import TABLE_SCHEMAS
from duebook.sources.sinks import read_table_or_empty, replace_dates
from duebook.sources.storage import SharedPath
from duebook.sources.tables import read_payment_feeds, read_status_feeds, read_table
from duebook.workspace import new_scratch_path

# Maps each run date, in ascending order, to the previous run date, or None for a month's first run.
PreviousRuns = Mapping[date, date | None]

_BOOK_SCHEMA = TABLE_SCHEMAS["prior_report"]


def daily_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rerun: Sequence[date] = (),
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Publish each run from the previous run's closing book and return all the reports.

    Cash flags and dates carry forward within a month; loans added from bounces do not. Each run's
    opening book is stored in ``<output_dir>/books``. On restart, the job processes only incomplete
    runs and those in ``rerun``, along with the later runs in the same month.
    """
    output_dir = output_dir or new_scratch_path(spark, "daily-cycle")
    previous_runs = _map_previous_runs(
        get_run_dates(read_table(spark, data_dir, "prior_report"))
    )
    if unknown := sorted(set(rerun) - set(previous_runs)):
        raise InputError(
            f"the prior report has no run on {', '.join(map(str, unknown))}"
        )

    checkpoint_dir = SharedPath(spark, f"{output_dir}/finished_runs")
    completed = (
        _read_checkpoint(checkpoint_dir).intersection(previous_runs).difference(rerun)
    )
    for run_date, prev_date in previous_runs.items():
        if prev_date and prev_date not in completed:
            completed.discard(run_date)

    # Remove runs from the checkpoint before reprocessing, so an interrupted rerun resumes normally.
    if _get_next_runs(previous_runs, completed):
        _write_checkpoint(checkpoint_dir, completed)
    while runs := _get_next_runs(previous_runs, completed):
        _publish_runs(spark, data_dir, output_dir, runs, policy)
        completed.update(runs)
        _write_checkpoint(checkpoint_dir, completed)
    return filter_by_run_dates(read_published_reports(spark, output_dir), previous_runs)


def _map_previous_runs(run_dates: Sequence[date]) -> PreviousRuns:
    return {
        run_date: (
            prev_date if prev_date and prev_date >= run_date.replace(day=1) else None
        )
        for prev_date, run_date in pairwise([None, *run_dates])
    }


def _get_next_runs(previous_runs: PreviousRuns, completed: set[date]) -> PreviousRuns:
    """Return the earliest pending run of each month."""
    return {
        run_date: prev_date
        for run_date, prev_date in previous_runs.items()
        if run_date not in completed and (prev_date is None or prev_date in completed)
    }


def _publish_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    runs: PreviousRuns,
    policy: Policy,
) -> None:
    """Write the opening books for ``runs``, then publish their reports from the stored books."""
    run_dates = list(runs)
    path = f"{output_dir}/books"
    status_feeds = read_status_feeds(spark, data_dir, run_dates)
    payment_feeds = read_payment_feeds(spark, data_dir, run_dates)
    source_books = filter_by_run_dates(
        status_feeds.prior_report, [day for day in run_dates if runs[day] is None]
    )
    books = project_columns(source_books, list(_BOOK_SCHEMA))
    if next_run_by_date := {
        prev_date: run_date for run_date, prev_date in runs.items() if prev_date
    }:
        previous_outputs = read_published_reports(
            spark, output_dir
        ), read_table_or_empty(spark, path, _BOOK_SCHEMA)
        books = union_feeds(
            books, _carry_forward_books(*previous_outputs, next_run_by_date, policy)
        )
    overrides = {"prior_report": replace_dates(books, path, run_dates)}
    publish_report(
        replace(status_feeds, **overrides),
        replace(payment_feeds, **overrides),
        output_dir,
        policy,
    )


def _carry_forward_books(
    reports: DataFrame,
    books: DataFrame,
    next_run_by_date: Mapping[date, date],
    policy: Policy,
) -> DataFrame:
    """Return the closing book of each run in ``next_run_by_date``, with its next run's date."""
    classified = filter_by_run_dates(reports, next_run_by_date).dropna(
        subset=["opn_dpd"]
    )
    closing_books = roll_forward(
        classified, filter_by_run_dates(books, next_run_by_date), policy
    )
    next_runs = build_calendar_table(
        books.sparkSession, ["origin", "run_date"], next_run_by_date.items()
    )
    return (
        closing_books.withColumnRenamed("run_date", "origin")
        .join(next_runs, "origin")
        .drop("origin")
    )


def _read_checkpoint(checkpoint_dir: SharedPath) -> set[date]:
    latest_file = checkpoint_dir.last_name("[0-9]*")
    iso_dates = (
        json.loads((checkpoint_dir / latest_file).first_line()) if latest_file else []
    )
    return set(map(date.fromisoformat, iso_dates))


def _write_checkpoint(checkpoint_dir: SharedPath, completed: set[date]) -> None:
    version = int(checkpoint_dir.last_name("[0-9]*") or 0) + 1
    (checkpoint_dir / f"{version:08d}").create(json.dumps(sorted(map(str, completed))))
