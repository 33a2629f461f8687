"""End-to-end tests from uploads to reports. Invalid cells and corrupt files are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from duebook.errors import InputError
from duebook.plans.intake.unreadable import unreadable_cell_quarantine
from duebook.plans.reporting.inbox import inbox_to_report
from duebook.sources.layouts import REQUIRED_FEEDS, UPLOAD_FEEDS
from duebook.sources.sinks import read_latest_version
from tests.support import RUN_DATE, values, workbook
from tests.test_files import sheet
from tests.test_intake import to_csv_bytes

EARLIER = date(2024, 6, 23)
INCOMPLETE = date(2024, 6, 22)


def make_feed_upload(feed: str, *rows: dict, run_date: date = RUN_DATE) -> dict:
    """Build an upload with ``rows`` on each of the feed's sheets."""
    suffix = UPLOAD_FEEDS[feed].suffixes[0]
    sheets = {
        layout.sheet or f"{layout.sheet_prefix}1": sheet(layout, *rows)
        for layout in UPLOAD_FEEDS[feed].layouts
    }
    content = workbook(sheets) if suffix == "xlsx" else to_csv_bytes(*sheets.values())
    return {
        "feed": feed,
        "file_path": f"a.{suffix}",
        "content": content,
        "run_date": run_date,
    }


def make_run_uploads(run_date: date, **rows_by_feed: list[dict]) -> list[dict]:
    """Build one upload for each required feed and each additional feed in ``rows_by_feed``."""
    feeds = dict.fromkeys(REQUIRED_FEEDS, []) | rows_by_feed
    return [make_feed_upload(feed, *feeds[feed], run_date=run_date) for feed in feeds]


def add_uploads(inputs, *files: dict) -> None:
    inputs.add(
        "feed_files", *[{**file, "file_id": i} for i, file in enumerate(files, 1)]
    )


def test_logs_outcome_for_each_unreadable_cell(spark, inputs, output_dir):
    date_cases = [
        ("NA", "missing", None),
        (" NA", "quarantined", None),
        (" 13/06/2024 ", "recovered", date(2024, 6, 13)),
        ("05-jUN-2024", "recovered", date(2024, 6, 5)),
        ("2024-03-10T02:30:00", "recovered", date(2024, 3, 10)),
        ("31/06/2024", "quarantined", None),
        ("5-Jun-2024", "quarantined", None),
        ("13/06/0000", "quarantined", None),
        (" ", "quarantined", None),
    ]
    valid_rows = [{"payment_date": "03/06/2024"}, {"narration": "NA"}]
    invalid_row = {
        "contract_id": "CL9",
        "total_late_days": "x",
        "ageing_of_days": "13/06/2024",
    }
    add_uploads(
        inputs,
        make_feed_upload(
            "payments", *[{"payment_date": case[0]} for case in date_cases], *valid_rows
        ),
        make_feed_upload("par", invalid_row),
        make_feed_upload("par", invalid_row),
        make_feed_upload("cih_removal", {"cih_amt": "NA", "cih_date": "45453"}),
        {**make_feed_upload("par", invalid_row), "file_path": "a.txt"},
    )
    with pytest.raises(InputError, match="unreadable"):
        unreadable_cell_quarantine(spark, inputs.path, output_dir, strict=True)

    log_df = read_latest_version(spark, f"{output_dir}/unreadable_cells")
    assert values(log_df.drop("feed", "run_date")) == [
        *[
            (1, row_no, "payment_date", *case)
            for row_no, case in enumerate(date_cases, 1)
        ],
        (2, 1, "ageing_of_days", "13/06/2024", "nulled", None),
        (2, 1, "total_late_days", "x", "quarantined", None),
        (3, 1, "ageing_of_days", "13/06/2024", "nulled", None),
        (3, 1, "total_late_days", "x", "quarantined", None),
        (4, 1, "cih_amt", "NA", "nulled", None),
        (4, 1, "cih_date", "45453", "quarantined", None),
    ]
    rows = read_latest_version(
        spark, f"{output_dir}/quarantine/unreadable_rows"
    ).collect()
    assert sorted(row.file_id for row in rows) == [1] * 5 + [2, 3, 4]
    par_row = next(row for row in rows if row.file_id == 2)
    assert (
        par_row.reason == "unreadable total_late_days: x"
        and invalid_row.items() < par_row.cells.items()
    )


def test_each_complete_run_is_published_from_its_own_files(spark, inputs, output_dir):
    high_dpd_fields = {
        "colend_ratio": "LK",
        "coll_cat": "G=180+",
        "opn_dpd": 200,
        "risk_cat": "N/A",
    }
    loans = [
        {**high_dpd_fields, "contract_id": loan_id, "total_late_days": 210}
        for loan_id in ("CL1", "CL2")
    ]
    debit = {"contract_id": "CL1", "event_type": "Transaction", "payment_mode": "NACH"}
    old_debit = {**debit, "narration": "old", "amount": 70}
    common_feeds = {"prior": loans, "par": loans, "hybrid": [old_debit]}
    overrides = [
        {"contract_id": "CL1", "override_date": "10-Jun-2024"},
        {"contract_id": "CL2", "override_date": "2024-06-30T10:00:00"},
    ]
    add_uploads(
        inputs,
        *make_run_uploads(
            RUN_DATE, **common_feeds, ots=[old_debit], manual_reso=overrides
        ),
        make_feed_upload("par", {"contract_id": "CL2", "total_late_days": "see note"}),
        make_feed_upload(
            "cih_removal", {"contract_id": "CL2", "cih_date": "13/06/2024"}
        ),
        make_feed_upload("hybrid", old_debit),
        *make_run_uploads(EARLIER, **common_feeds),
        *make_run_uploads(INCOMPLETE, **common_feeds)[1:],
        {**make_feed_upload("bounce", run_date=INCOMPLETE), "content": b"cut off"},
    )

    with pytest.raises(InputError, match="published: 2024-06-24$"):
        inbox_to_report(spark, inputs.path, output_dir, strict=True)
    partition_dirs = Path(output_dir).glob("report/run_date=*")
    assert [path.name for path in partition_dirs] == [f"run_date={EARLIER}"]

    columns = (
        "run_date",
        "contract_id",
        "risk_cat",
        "cih_reso",
        "cih_flag",
        "emi_collected",
    )
    assert values(
        inbox_to_report(spark, inputs.path, output_dir), *columns, "in_doubt"
    ) == [
        (EARLIER, "CL1", None, "UNRESO", None, 0, False),
        (EARLIER, "CL2", None, "UNRESO", None, 0, False),
        (RUN_DATE, "CL1", None, "reso", None, 70, False),
        (RUN_DATE, "CL2", None, "UNRESO", "", 0, True),
    ]
    assert values(read_latest_version(spark, f"{output_dir}/incomplete_runs")) == [
        (INCOMPLETE, ["bounce"])
    ]
    rejected_df = spark.read.parquet(f"{output_dir}/quarantine/inbox_files")
    assert values(rejected_df, "feed", "reason") == [
        ("bounce", "unreadable"),
        ("hybrid", "resent"),
    ]


@pytest.mark.parametrize("job", [inbox_to_report, unreadable_cell_quarantine])
def test_empty_inbox_returns_no_rows(spark, inputs, job):
    assert job(spark, inputs.path).count() == 0
