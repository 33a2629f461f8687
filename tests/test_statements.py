"""Tests that each job with a SQL equivalent returns the same result as its SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from duebook.catalog import jobs
from duebook.statements import render_statement, statement_files
from tests.support import (
    assert_matches_sql,
    assert_same_table,
    get_physical_plan,
    run_sql,
)

# Streaming jobs are compared with their SQL in separate tests, over multiple input batches.
BATCH_JOBS = sorted(
    name
    for name in set(jobs()) & set(statement_files())
    if not name.startswith("stream_")
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    """Return a future with the physical plan and result table for each selected job.

    Jobs this small spend most of their time waiting, so they run concurrently.
    """

    def run_job(name):
        result_df = jobs()[name](spark, odd_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    selected_tests = [
        test for test in request.session.items if "odd_results" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        job_names = [test.callspec.params["name"] for test in selected_tests]
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_sql_on_edge_case_tables(odd_results, odd_dir, name):
    plan, actual = odd_results[name].result()
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    assert_same_table(actual, run_sql(odd_dir, render_statement(name)))


@pytest.mark.parametrize(
    "name",
    [
        "daily_report",
        "strict_publish_gate",
        "linked_contract_groups",
        "stream_current_dpd",
    ],
)
def test_job_matches_sql_on_sample_tables(spark, medium_dir, name):
    assert_matches_sql(
        jobs()[name](spark, medium_dir), medium_dir, render_statement(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "adjusted_status",
        "report_sorted_export",
        "report_backfill",
        "strict_publish_gate",
        "bucket_history_versions",
        "bucket_exposure_forecast",
        "entry_cohort_curves",
        "oldest_first_allocation",
        "stream_payment_sessions",
    ],
)
def test_job_matches_sql_on_empty_tables(spark, inputs, name):
    assert_matches_sql(
        jobs()[name](spark, inputs.path), inputs.path, render_statement(name)
    )
