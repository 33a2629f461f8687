"""Tests for report publishing, resumable backfills, corrections and exports."""

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from duebook.errors import MissingColumnsError, UnreadableDatesError
from duebook.operators.report import REPORT_SCHEMA
from duebook.plans.portfolio.arrears import par_late_days_ranking
from duebook.plans.quality.control_sheets import override_date_validation
from duebook.plans.reporting import backfill, daily, handover, readiness
from duebook.sources.schemas import TABLE_SCHEMAS
from duebook.sources.sinks import read_latest_version
from duebook.sources.tables import read_table
from tests.support import RUN_DATE, make_arrow_table, stopped_at, values

SATURDAY = date(2024, 6, 22)
SUNDAY = date(2024, 6, 23)
MONDAY = RUN_DATE


def add_three_runs(inputs):
    for day in (SATURDAY, SUNDAY, MONDAY):
        inputs.add("prior_report", {"run_date": day})
        inputs.add("payments", {"run_date": day, "excess": day.day})
    run_dates = [
        SATURDAY,
        SUNDAY,
        MONDAY,
        MONDAY,
        "2024-06-25",
        "2024-06-31",
        "2024-6-21",
        None,
    ]
    manifest_rows = [
        {"row_no": i, "drr_for_date": day} for i, day in enumerate(run_dates)
    ]
    inputs.add("run_manifest", *manifest_rows)


def report_files(output_dir, run_date):
    return sorted(Path(output_dir).glob(f"report/run_date={run_date}/*.parquet"))


def quarantined(spark, output_dir, name, *columns):
    return values(
        read_latest_version(spark, f"{output_dir}/quarantine/{name}"), *columns
    )


def read_quarantined_rows(spark, output_dir, *columns):
    return values(
        spark.read.parquet(f"{output_dir}/quarantine/missing_opening_dpd"), *columns
    )


def test_report_and_quarantine_writes_are_idempotent(spark, inputs, output_dir):
    null_dpd_loan = {"contract_id": "NO DPD", "opn_dpd": None}
    inputs.add(
        "prior_report", {}, null_dpd_loan, {**null_dpd_loan, "colend_ratio": "other"}
    )
    inputs.add("manual_overrides", {"sheet": "manual_reso", "override_date": "45467"})
    inputs.add("cih_removals", {"cih_date": "soon"}, {"cih_date": "2020-01-01"})
    for _ in range(2):
        assert values(
            daily.daily_report(spark, inputs.path, output_dir), "contract_id"
        ) == ["CL1"]
        assert read_quarantined_rows(spark, output_dir, "contract_id") == ["NO DPD"]
        assert quarantined(spark, output_dir, "undated_overrides", "override_date") == [
            "45467"
        ]
        assert quarantined(spark, output_dir, "undated_removals", "cih_date") == [
            "soon"
        ]
    assert pq.read_schema(report_files(output_dir, RUN_DATE)[0]).names == list(
        REPORT_SCHEMA
    )


@pytest.mark.parametrize(
    ("table", "column"),
    [("prior_report", "emi"), ("par_lines", "total_late_days"), ("payments", "excess")],
)
def test_missing_column_raises_before_any_write(
    spark, inputs, output_dir, table, column
):
    (file,) = Path(inputs.path, f"{table}.parquet").iterdir()
    pq.write_table(pq.read_table(file).drop_columns(column), file)
    with pytest.raises(MissingColumnsError, match=column):
        daily.daily_report(spark, inputs.path, output_dir)
    assert not Path(output_dir).exists()


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (daily.daily_report, "par_lines", "total_late_days"),
        (daily.resolution_status, "par_lines", "ageing_for_par"),
        (daily.adjusted_status, "bounces", "run_date"),
        (daily.collected_totals, "payments", "excess"),
    ],
)
def test_column_missing_only_from_later_file_raises(spark, inputs, job, table, column):
    inputs.add(table, {})
    invalid_table = make_arrow_table(table, [{}]).drop_columns(column)
    pq.write_table(invalid_table, Path(inputs.path, f"{table}.parquet", "last.parquet"))
    with pytest.raises(MissingColumnsError, match=column):
        job(spark, inputs.path)


def test_read_table_tolerates_extreme_value_and_invalid_file_from_other_run(
    spark, inputs
):
    inputs.add("par_lines", {"total_late_days": -(2**31)})
    invalid_table = make_arrow_table("par_lines", [{"run_date": SUNDAY}]).drop_columns(
        "total_late_days"
    )
    pq.write_table(
        invalid_table, Path(inputs.path, "par_lines.parquet", "last.parquet")
    )
    assert (
        "total_late_days"
        in read_table(spark, inputs.path, "par_lines", [MONDAY]).columns
    )
    assert (
        "total_late_days"
        not in read_table(spark, inputs.path, "par_lines", [SUNDAY]).columns
    )


def test_backfill_skips_completed_dates_and_reruns_incomplete_dates(
    spark, inputs, output_dir
):
    add_three_runs(inputs)
    with stopped_at(f"finished/{SUNDAY}"):
        backfill.report_backfill(spark, inputs.path, output_dir, dates_per_pass=2)
    saturday_files = report_files(output_dir, SATURDAY)
    (uncommitted_file,) = report_files(output_dir, SUNDAY)
    uncommitted_file.with_name("leftover.parquet").write_bytes(
        uncommitted_file.read_bytes()
    )

    reports_df = backfill.report_backfill(spark, inputs.path, output_dir)
    expected = [(SATURDAY, 22), (SUNDAY, 23), (MONDAY, 24)]
    assert values(reports_df, "run_date", "emi_collected") == expected
    assert report_files(output_dir, SATURDAY) == saturday_files


def test_correction_rewrites_only_requested_partitions(spark, inputs, output_dir):
    add_three_runs(inputs)
    backfill.report_backfill(spark, inputs.path, output_dir)
    sunday_files = report_files(output_dir, SUNDAY)
    inputs.add(
        "payments", *[{"run_date": day, "excess": 100} for day in (SUNDAY, MONDAY)]
    )

    totals_df = backfill.correct_reports(
        spark,
        inputs.path,
        output_dir,
        rerun=[MONDAY],
        withdraw=[SATURDAY],
        also_show=[SUNDAY],
    )
    assert values(totals_df) == [
        (SATURDAY, 0, 0, 0, 22),
        (SUNDAY, 1, 23, 0, 23),
        (MONDAY, 1, 124, 0, 24),
    ]
    assert report_files(output_dir, SUNDAY) == sunday_files


def test_publish_gate_publishes_only_valid_runs(spark, inputs, output_dir):
    add_three_runs(inputs)
    inputs.add(
        "prior_report",
        {"run_date": "2024-06-21"},
        {"run_date": SUNDAY, "opn_dpd": None},
        {"run_date": MONDAY, "opn_dpd": None, "colend_ratio": None},
    )
    assert values(readiness.strict_publish_gate(spark, inputs.path, output_dir)) == [
        (date(2024, 6, 21), 1, 0, False, "refused", 0),
        (SATURDAY, 1, 0, True, "published", 1),
        (SUNDAY, 2, 1, True, "refused", 0),
        (MONDAY, 1, 0, True, "published", 1),
    ]
    assert values(spark.read.parquet(f"{output_dir}/statuses"), "run_date") == [
        SATURDAY,
        MONDAY,
    ]
    assert read_quarantined_rows(spark, output_dir, "run_date") == [SUNDAY]

    inputs.add("prior_report", {"run_date": SATURDAY, "opn_dpd": None})
    readiness.strict_publish_gate(spark, inputs.path, output_dir)
    assert values(spark.read.parquet(f"{output_dir}/statuses"), "run_date") == [MONDAY]


def test_export_preserves_sort_order_across_files(spark, inputs, output_dir):
    ids = [
        " A",
        "A",
        "A",
        "A\N{NO-BREAK SPACE}",
        "B\n",
        "a",
        "\N{BANKNOTE WITH EURO SIGN}",
        None,
    ]
    inputs.add(
        "prior_report", *[{"contract_id": contract_id} for contract_id in reversed(ids)]
    )
    handover.report_sorted_export(spark, inputs.path, output_dir)
    export_df = handover.report_sorted_export(
        spark, inputs.path, output_dir, rows_per_file=3
    )
    assert values(export_df, "line_no", "contract_id") == list(enumerate(ids, 1))

    exported_ids = []
    for path in sorted(Path(output_dir).glob("export/2024-06-24/*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == list(REPORT_SCHEMA) and len(records) <= 3
        exported_ids += [record[0] or None for record in records]
    assert exported_ids == ids


def test_export_preserves_sort_order_with_over_1000_files(spark, inputs, output_dir):
    ids = [f"{i:04d}" for i in range(1005)]
    inputs.add("prior_report", *[{"contract_id": contract_id} for contract_id in ids])
    handover.report_sorted_export(spark, inputs.path, output_dir, rows_per_file=1)
    files = sorted(Path(output_dir).glob("export/2024-06-24/*.csv"))
    assert [file.read_text().splitlines()[1][:4] for file in files] == ids


def test_ranking_files_are_sorted_by_rank(spark, odd_dir, output_dir):
    ranking_df = par_late_days_ranking(spark, odd_dir, output_dir)
    files = sorted(Path(output_dir).glob("late_days_ranking/000001/*.parquet"))
    ranks = [
        rank for file in files for rank in pq.read_table(file)["late_rank"].to_pylist()
    ]
    assert ranks == values(ranking_df, "late_rank")


def test_next_day_book_is_valid_prior_report(spark, inputs, output_dir):
    inputs.add("prior_report", {"bounced_date": "45448"}, {"bounced_date": "6/1/2024"})
    inputs.add("cih_notices", {"cih_flag": "yes"})
    inputs.add("bounces", {"contract_id": "NEW"})
    for _ in range(2):
        handover.next_day_book(spark, inputs.path, output_dir)

    book_df = read_table(spark, output_dir, "prior_report")
    assert dict(book_df.dtypes) == TABLE_SCHEMAS["prior_report"]
    carried_forward = values(
        book_df, "run_date", "cih_flag", "cih_date", "bounced_date"
    )
    assert carried_forward == [(date(2024, 6, 25), "yes", "2024-06-24", "2024-06-05")]
    assert values(
        spark.read.parquet(f"{output_dir}/bounce_additions"), "contract_id"
    ) == ["NEW"]


def test_next_run_reads_book_written_to_input_table(spark, inputs, output_dir):
    (empty_file,) = Path(inputs.path, "prior_report.parquet").iterdir()
    partition_dir = empty_file.with_name(f"run_date={MONDAY}")
    partition_dir.mkdir()
    book = make_arrow_table(
        "prior_report", [{"cih_date": "45448", "bounced_date": "6/1/2024"}]
    )
    pq.write_table(
        book.drop_columns("run_date"), empty_file.rename(partition_dir / "book.parquet")
    )

    handover.next_day_book(spark, inputs.path, output_dir=inputs.path)
    report_df = daily.daily_report(spark, inputs.path, output_dir, date(2024, 6, 25))
    assert values(report_df, "contract_id", "cih_date") == [("CL1", date(2024, 6, 5))]


def test_strict_validation_rejects_unparseable_dates_but_allows_blanks(
    spark, inputs, output_dir
):
    inputs.add("cih_removals", {"cih_date": " "})
    validation_df = override_date_validation(
        spark, inputs.path, output_dir, strict=True
    )
    assert values(validation_df, "verdict") == ["blank"]

    inputs.add(
        "manual_overrides", {"sheet": "manual_reso", "override_date": "31/05/2024"}
    )
    with pytest.raises(UnreadableDatesError, match="31/05/2024"):
        override_date_validation(spark, inputs.path, output_dir, strict=True)
    assert quarantined(spark, output_dir, "unreadable_sheet_dates", "raw_date") == [
        "31/05/2024"
    ]
