"""Tests for the daily cycle, where one run's output is the next run's input."""

from datetime import date
from pathlib import Path

import pytest

from duebook.errors import InputError
from duebook.plans.reporting.cycle import daily_cycle
from tests.support import stopped_at, values

FIRST = date(2024, 6, 22)
SECOND = date(2024, 6, 30)
JULY = date(2024, 7, 1)
RESULT_COLUMNS = ("run_date", "contract_id", "opn_dpd", "cih_date", "emi_collected")


def test_loan_book_carries_over_within_month_and_interrupted_rerun_resumes(
    spark, inputs, output_dir
):
    opening_dpd = {FIRST: 200, SECOND: 1, JULY: 230}
    loans = [
        {"run_date": day, "opn_dpd": opening_dpd[day], "coll_cat": "G=180+"}
        for day in opening_dpd
    ]
    inputs.add("prior_report", *loans, loans[0])
    inputs.add("bounces", {"run_date": FIRST, "contract_id": "CL2"})
    # An auto-debit on a deeply delinquent loan counts only if the book has a cash-in-hand date.
    debit = {"payment_mode": "NACH", "amount": 50}
    inputs.add(
        "hybrid_events", {**debit, "run_date": SECOND}, {**debit, "run_date": JULY}
    )

    def build_expected_rows(cih_date: date | None, emi_collected: int) -> list[tuple]:
        return [
            *[(FIRST, "CL1", 200, cih_date, 0)] * 2,
            (FIRST, "CL2", None, None, 0),
            (SECOND, "CL1", 200, cih_date, emi_collected),
            (JULY, "CL1", 230, None, 0),
        ]

    def list_report_files(day: date | str) -> list[Path]:
        return sorted(Path(output_dir).glob(f"report/run_date={day}/*.parquet"))

    assert values(
        daily_cycle(spark, inputs.path, output_dir), *RESULT_COLUMNS
    ) == build_expected_rows(None, 0)
    july_files = list_report_files(JULY)

    inputs.add("cih_notices", {"run_date": FIRST, "cih_flag": "Yes"})
    with stopped_at("finished_runs/00000005", once_written=True):
        daily_cycle(spark, inputs.path, output_dir, rerun=[FIRST])
    assert values(
        daily_cycle(spark, inputs.path, output_dir), *RESULT_COLUMNS
    ) == build_expected_rows(FIRST, 50)
    assert list_report_files(JULY) == july_files

    all_files = list_report_files("*")
    daily_cycle(spark, inputs.path, output_dir)
    assert list_report_files("*") == all_files


def test_empty_input_returns_no_rows_and_rejects_rerun(spark, inputs):
    assert daily_cycle(spark, inputs.path).count() == 0
    with pytest.raises(InputError, match="no run on 2024-06-22"):
        daily_cycle(spark, inputs.path, rerun=[FIRST])
