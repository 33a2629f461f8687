"""Streaming results match batch results regardless of batching, arrival order and restarts."""

import os
import random
import time
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from duebook.errors import MissingColumnsError
from duebook.statements import render_statement
from duebook.streaming import loans, payments, windows
from duebook.streaming.runner import stream_table
from tests.support import assert_matches_sql, values

STREAMED_TABLES = {
    "stream_payment_dedup": ["payments"],
    "stream_collected_totals": ["payments", "hybrid_events"],
    "stream_hourly_receipts": ["payments"],
    "stream_sliding_bounce_rate": ["hybrid_events"],
    "stream_payment_sessions": ["payments"],
    "stream_cash_confirmation": ["payments", "cih_notices"],
    "stream_current_dpd": ["par_lines"],
    "stream_instalment_met": ["payments"],
    "stream_feed_readiness": ["feed_files"],
}


def test_file_with_missing_column_is_rejected_until_resent(spark, inputs, output_dir):
    inputs.add("payments", {"excess": 1})
    file = inputs.add("payments", {"excess": 70})
    original_table = pq.read_table(file)
    pq.write_table(original_table.drop_columns("excess"), file)
    with pytest.raises(MissingColumnsError, match=f"excess.*{file.name}"):
        payments.stream_payment_dedup(spark, inputs.path, output_dir)

    pq.write_table(original_table, file)
    versions = payments.stream_payment_dedup(spark, inputs.path, output_dir)
    assert values(versions, "excess") == [1, 70]


def test_empty_directory_and_single_file_pass_column_validation(
    spark, tmp_path, small_dir
):
    (tmp_path / "payments.parquet").mkdir()
    for input_dir in (tmp_path, small_dir):
        assert stream_table(spark, str(input_dir), "payments").isStreaming


def test_late_receipt_merges_sessions_across_month_boundary(spark, inputs, output_dir):
    def ingest_and_get_sessions(*timestamps):
        inputs.add("payments", *[{"posted_at": ts, "excess": 1} for ts in timestamps])
        sessions = windows.stream_payment_sessions(spark, inputs.path, output_dir)
        return values(sessions, "session_start", "session_end", "receipts")

    start = datetime(2024, 5, 31, 23, 40)
    end = datetime(2024, 6, 1, 0, 40)
    just_after_gap = datetime(2024, 6, 1, 1, 10, 0, 1)
    assert len(ingest_and_get_sessions(start, end, just_after_gap)) == 3
    merged_sessions = ingest_and_get_sessions(datetime(2024, 6, 1, 0, 10), end)
    assert merged_sessions == [(start, end, 3), (just_after_gap, just_after_gap, 1)]


def test_late_reversal_retracts_alert(spark, inputs, output_dir):
    def ingest_and_get_alerts(*postings):
        rows = [
            {"posted_at": datetime(2024, 6, day), "excess": amount}
            for day, amount in postings
        ]
        inputs.add("payments", *rows)
        alerts = loans.stream_instalment_met(spark, inputs.path, output_dir)
        return values(alerts, "met_at", "paid_by_then")

    inputs.add("prior_report", {"emi": 100})
    assert ingest_and_get_alerts((5, 60), (9, 60), (20, -90)) == [
        (datetime(2024, 6, 9), 120)
    ]
    assert ingest_and_get_alerts((9, -30)) == []


def test_late_record_can_lower_peak_dpd_defaulted_from_null(spark, inputs, output_dir):
    def ingest_and_get_dpd(*records):
        for run_date, days_late in records:
            inputs.add(
                "par_lines", {"run_date": run_date, "total_late_days": days_late}
            )
        return values(
            loans.stream_current_dpd(spark, inputs.path, output_dir).drop("contract_id")
        )

    may, june = date(2024, 5, 24), date(2024, 6, 24)
    assert ingest_and_get_dpd((june, None)) == [(june, 0, None, 0)]
    assert ingest_and_get_dpd((june, -5), (may, -2)) == [(june, -5, -2, -2)]


def test_cash_is_confirmed_across_month_boundary_in_any_arrival_order(
    spark, inputs, output_dir
):
    def add_notices(*txn_ids):
        notice = {"cih_flag": "Yes", "transaction_date": "2024-05-28"}
        inputs.add(
            "cih_notices", *[{**notice, "transaction_id": txn_id} for txn_id in txn_ids]
        )

    in_time = datetime(2024, 6, 4, 23, 59)
    too_late = datetime(2024, 6, 5)
    add_notices("announced first", "booked late")
    inputs.add("payments", {"transaction_id": "booked first", "posted_at": in_time})
    loans.stream_cash_confirmation(spark, inputs.path, output_dir)
    add_notices("booked first")
    loans.stream_cash_confirmation(spark, inputs.path, output_dir)
    inputs.add("payments", {"transaction_id": "announced first", "posted_at": in_time})
    inputs.add("payments", {"transaction_id": "booked late", "posted_at": too_late})

    notices = loans.stream_cash_confirmation(spark, inputs.path, output_dir)
    assert values(notices, "transaction_id", "confirmed_at") == [
        ("announced first", in_time),
        ("booked first", in_time),
        ("booked late", None),
    ]


def test_small_batch_rewrites_one_bucket_of_compacted_dpd_state(
    spark, inputs, output_dir
):
    history = [
        {
            "contract_id": loan_id,
            "run_date": date(2024, month, 24),
            "total_late_days": 20 - month,
        }
        for loan_id in range(30)
        for month in range(1, 7)
    ]
    inputs.add("par_lines", *history)
    old_files = set(
        loans.stream_current_dpd(spark, inputs.path, output_dir, buckets=4).inputFiles()
    )
    inputs.add(
        "par_lines", {"contract_id": 7, "run_date": "2024-03-24", "total_late_days": 50}
    )
    current_dpd = loans.stream_current_dpd(spark, inputs.path, output_dir)
    assert_matches_sql(current_dpd, inputs.path, render_statement("stream_current_dpd"))
    assert len(old_files) == 4 and len(old_files - set(current_dpd.inputFiles())) == 1
    assert {
        len(runs) for (runs,) in spark.read.parquet(*old_files).select("runs").collect()
    } == {3}


def test_dedup_state_stores_only_row_digests(spark, inputs, output_dir):
    versions = [{"narration": text} for text in (None, "", "null", "long " * 999)]
    for _ in range(2):
        inputs.add("payments", *versions, *versions)
        assert (
            payments.stream_payment_dedup(spark, inputs.path, output_dir).count() == 4
        )
    dedup_state = spark.read.parquet(
        f"{output_dir}/payment_versions/delivered/data/*/*/*"
    )
    assert dedup_state.columns == ["digest", "month"] and dedup_state.count() == 4
