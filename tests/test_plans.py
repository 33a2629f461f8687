"""Tests that physical plans scale to a large loan book: skew handling, pruning and shuffles."""

import random
import re

import pytest
from pyspark.sql import functions as F

from duebook.operators import joins, ordering, report
from duebook.operators.eligibility import eligible_totals
from duebook.plans.portfolio.worklists import collector_call_list
from duebook.plans.quality.book import stratified_audit_sample
from duebook.plans.reporting.daily import collected_totals
from duebook.policy import STANDARD_POLICY
from duebook.sources.tables import read_payment_feeds, read_status_feeds, read_table
from duebook.statements import render_statement
from duebook.streaming import payments as payment_streams
from duebook.streaming.loans import stream_current_dpd
from tests.support import (
    RUN_DATE,
    assert_matches_sql,
    get_physical_plan,
    settings,
    values,
)

ROW_COUNT = 60_000


@pytest.fixture
def at_scale(spark):
    """Disable auto-broadcast and lower AQE thresholds so small tables behave like large ones."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, conf_overrides):
        yield


def make_skewed_df(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 2000)
    return spark.range(0, ROW_COUNT, 1, 12).select(
        key.alias("key"), F.xxhash64("id").alias("payload")
    )


def max_partition_size(df) -> int:
    stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("payload"), F.max("payload")
    )
    return max(size for _, size, _ in stats_df.collect())


@pytest.mark.parametrize("hot_key", [7, None])
def test_chained_lookups_split_hot_key(spark, at_scale, hot_key):
    df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(900).toDF("key")
    for flag_col in ("first", "second"):
        df = joins.flag_matching_keys(df, lookup_df, ["key"], flag_col)
    assert (
        max_partition_size(df.filter(F.col("first") == F.col("second"))) < ROW_COUNT / 6
    )


def test_skew_aware_join_splits_right_side_hot_key(spark, at_scale):
    book_df = spark.range(2500).toDF("key")
    joined_df = joins.skew_aware_left_join(book_df, make_skewed_df(spark, 7), ["key"])
    assert max_partition_size(joined_df) < ROW_COUNT / 6


@pytest.fixture
def loans(inputs):
    """Write skewed payments, a third on the suspense contract, and return the contract IDs."""
    contract_ids = [
        STANDARD_POLICY.suspense_contract if i % 3 == 0 else i for i in range(3000)
    ]
    for file_index in range(8):
        txn_ids = random.Random(file_index).sample(range(10**9), len(contract_ids))
        payments = [
            {"contract_id": contract_id, "transaction_id": txn_id, "excess": txn_id}
            for contract_id, txn_id in zip(contract_ids, txn_ids)
        ]
        inputs.add("payments", *payments)
    inputs.add(
        "prior_report",
        *[{"contract_id": contract_id} for contract_id in set(contract_ids)],
    )
    return contract_ids


def test_collected_totals_uses_skew_join_for_suspense_contract(
    spark, at_scale, inputs, loans
):
    totals_df = collected_totals(spark, inputs.path)
    assert len(totals_df.collect()) == len(set(loans))
    assert "SortMergeJoin(skew=true) [run_date" in get_physical_plan(totals_df)


def test_micro_batch_uses_skew_join_for_suspense_contract(
    spark, at_scale, inputs, loans, monkeypatch
):
    plans = []

    def eligible_totals_spy(*args):
        totals_df = eligible_totals(*args)
        totals_df.collect()
        plans.append(get_physical_plan(totals_df))
        return totals_df

    monkeypatch.setattr(payment_streams, "eligible_totals", eligible_totals_spy)
    assert payment_streams.stream_collected_totals(spark, inputs.path).count() == len(
        set(loans)
    )
    assert "SortMergeJoin(skew=true) [run_date" in plans[0]


def test_only_excluded_payments_are_joined_to_ots_lists(spark, at_scale, small_dir):
    totals_df = collected_totals(spark, small_dir)
    totals_df.collect()
    plan = get_physical_plan(totals_df).partition("== Initial Plan ==")[0]
    (ots_join_plan,) = re.findall(
        r"SortMergeJoin\S* \[feed#.*?SortMergeJoin", plan, re.DOTALL
    )
    assert re.search(r"Filter .*auto_debit.*pre_bounce", ots_join_plan)
    assert len(re.findall(r"FileScan.*/payments\.parquet", plan)) == 1


def test_building_report_triggers_no_spark_jobs(spark, small_dir):
    feeds = read_status_feeds(spark, small_dir, [RUN_DATE]), read_payment_feeds(
        spark, small_dir, [RUN_DATE]
    )
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "building the report")
    report.daily_report(*feeds)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tracker.getJobIdsForGroup("building") == []


def test_skew_aware_sort_splits_hot_key_across_files(spark, at_scale, tmp_path):
    ordering.skew_aware_sort(make_skewed_df(spark, 7), "key").write.parquet(
        str(tmp_path / "sorted")
    )
    counts_df = (
        spark.read.parquet(str(tmp_path / "sorted"))
        .groupBy("_metadata.file_name")
        .count()
    )
    assert counts_df.agg(F.max("count")).first()[0] < ROW_COUNT / 4


def test_report_prunes_scans_and_shuffles_loan_book_once(spark, at_scale, small_dir):
    feeds = read_status_feeds(spark, small_dir, [RUN_DATE]), read_payment_feeds(
        spark, small_dir, [RUN_DATE]
    )
    plan = get_physical_plan(report.daily_report(*feeds))

    dated_scans = [
        line for line in plan.splitlines() if "FileScan" in line and "run_date#" in line
    ]
    assert all("EqualTo(run_date,2024-06-24)" in scan for scan in dated_scans)
    assert (
        "posted_at" not in plan
        and "installment_amount" not in plan
        and "mail_from" not in plan
    )

    # The loan book is the leftmost input, so its branch of the plan ends at the first FileScan.
    book_branch = plan[: plan.index("FileScan")]
    assert len(re.findall(r"SortMergeJoin", book_branch)) == 5
    assert len(re.findall(r"Exchange", book_branch)) == 1


@pytest.mark.parametrize("job", [collector_call_list, stratified_audit_sample])
def test_top_n_applies_window_group_limit_before_shuffle(spark, small_dir, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(job(spark, small_dir))
    )


def test_table_partitioned_by_run_date_supports_pruning_and_streaming(
    spark, small_dir, tmp_path
):
    par_df = read_table(spark, small_dir, "par_lines")
    par_df.write.partitionBy("run_date").parquet(str(tmp_path / "par_lines.parquet"))

    run_df = read_table(spark, str(tmp_path), "par_lines", [RUN_DATE])
    assert re.search(
        r"PartitionFilters: \[[^\]]*run_date#\d+ = 2024-06-24",
        get_physical_plan(run_df),
    )
    assert values(run_df) == values(par_df.filter(F.col("run_date") == RUN_DATE))
    current_dpd_df = stream_current_dpd(spark, str(tmp_path))
    assert_matches_sql(
        current_dpd_df, small_dir, render_statement("stream_current_dpd")
    )
