"""Physical plan checks for repeated scans of large tables and per-task memory use."""

import re

import pytest
from pyspark.sql import DataFrame

from duebook.operators import report
from duebook.plans.portfolio import summaries, worklists
from duebook.plans.reporting import daily
from duebook.plans.steps import output, statuses
from duebook.sources import parquet
from duebook.sources.tables import read_payment_feeds, read_status_feeds
from tests.support import RUN_DATE, get_physical_plan, values


@pytest.fixture
def book_dir(inputs) -> str:
    """Create three overdue loans, each with a cash notice, a cash removal and an override."""
    fields_by_table = {
        "prior_report": {"current_pos": 100, "opn_pos": 100},
        "par_lines": {"total_late_days": 70},
        "cih_notices": {"cih_flag": "Yes", "cih_amt": "10"},
        "cih_removals": {"cih_flag": "No", "cih_date": RUN_DATE},
        "manual_overrides": {"sheet": "manual_unreso", "override_date": RUN_DATE},
    }
    for table, fields in fields_by_table.items():
        inputs.add(table, *[{"contract_id": f"CL{i}", **fields} for i in range(3)])
    return inputs.path


def get_final_plan(df: DataFrame) -> str:
    assert df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "job, feeds",
    [
        (statuses.status_after_manual_overrides, 3),
        (statuses.book_with_cash_removals, 2),
        (output.final_statuses, 3),
        (daily.adjusted_status, 3),
        (worklists.collector_call_list, 3),
        (summaries.resolution_summary, 3),
        (statuses.book_with_cash_notices, 1),
        (statuses.status_after_cash_notices, 1),
    ],
)
def test_scans_loan_book_once_and_sort_merge_joins_each_feed(
    spark, book_dir, job, feeds
):
    plan = get_final_plan(job(spark, book_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*risk_cat#", plan)) == 1
    assert plan.count("SortMergeJoin") == feeds


@pytest.fixture
def ledger_dir(inputs, book_dir) -> str:
    """Add a 180+ DPD loan to the book with two auto-debits, one listed as an old payment."""
    inputs.add(
        "prior_report", {"contract_id": "CL9", "coll_cat": "G=180+", "opn_dpd": 200}
    )
    debit = {"contract_id": "CL9", "payment_mode": "NACH", "excess": 5}
    inputs.add(
        "payments",
        {**debit, "transaction_id": "T1"},
        {**debit, "transaction_id": "T2"},
        {},
    )
    inputs.add("ots_normal", {"transaction_id": "T1"})
    return inputs.path


def test_totals_use_sort_merge_join_for_old_payment_lists(spark, ledger_dir):
    plan = get_final_plan(daily.collected_totals(spark, ledger_dir))
    assert re.findall(r"(\w+Join) .*_table_payment_ref", plan) == ["SortMergeJoin"]


def test_report_scans_loan_book_once_and_sort_merge_joins_old_payment_lists(
    spark, ledger_dir
):
    feeds = [
        read(spark, ledger_dir, [RUN_DATE])
        for read in (read_status_feeds, read_payment_feeds)
    ]
    plan = get_final_plan(report.daily_report(*feeds))
    assert len(re.findall(r"FileScan parquet \[[^\]]*risk_cat#", plan)) == 1
    assert re.findall(r"(\w+Join) .*_table_payment_ref", plan) == ["SortMergeJoin"]


def test_sentinel_check_prunes_columns_when_scanning_timestamps(spark, ledger_dir):
    path = f"{ledger_dir}/payments.parquet"
    flagged_files_df = parquet._find_files_with_sentinels(
        spark, path, spark.read.parquet(path).schema, [RUN_DATE]
    )
    scans = re.findall(
        r"FileScan parquet \[([^\]]*)\]", get_physical_plan(flagged_files_df)
    )
    (timestamp_scan,) = [columns for columns in scans if "posted_at" in columns]
    assert "narration" not in timestamp_scan


@pytest.mark.parametrize("job", [output.final_statuses, daily.adjusted_status])
def test_semi_join_filters_loan_book_before_bounce_anti_join(
    spark, inputs, book_dir, job
):
    bounced_ids = ["CL0", "CL0", "CL7", "CL7", None]
    inputs.add(
        "bounces",
        *[
            {"contract_id": loan_id, "drr_status": "Add in DRR"}
            for loan_id in bounced_ids
        ],
    )
    result_df = job(spark, book_dir)
    assert values(result_df, "contract_id") == [None, "CL0", "CL1", "CL2", "CL7", "CL7"]
    anti_join_subplan = get_final_plan(result_df).rpartition("LeftAnti")[2]
    assert re.search(r"ShuffledHashJoin .* LeftSemi", anti_join_subplan)


def test_non_excluded_payments_are_aggregated_once(spark, inputs, ledger_dir):
    inputs.add(
        "payments", *[{"contract_id": "CL9", "payment_mode": "CASH", "excess": 7}] * 2
    )
    totals_df = daily.collected_totals(spark, ledger_dir)
    assert ("CL9", 19) in values(totals_df, "contract_id", "emi_collected")
    grouping_keys = re.findall(
        r"keys=\[([^\]]*)\], functions=\[partial_sum", get_final_plan(totals_df)
    )
    assert ["payment_ref" in keys for keys in grouping_keys] == [False, True]
