"""Tests for reading feed files and building the daily report from a landing directory."""

import csv
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duebook.errors import (
    InputError,
    ManifestError,
    MissingColumnsError,
    UnknownSuffixError,
)
from duebook.plans.reporting.daily import daily_report_from_files
from duebook.policy import BRANCH_UPLOAD_POLICY, Policy
from duebook.sources import files, layouts
from duebook.sources.manifest import PATH_COLUMNS
from duebook.sources.sinks import export_csv, read_latest_version
from tests.support import RUN_DATE, settings, values, workbook

LANDING_PATHS = [
    "prior.csv",
    "par.xlsx",
    "cash.xlsx",
    "bounce.csv",
    "payments.xlsx",
    "old.xlsx",
    "hybrid.csv",
]


def sheet(layout, *rows):
    """Return a header row followed by the values of ``rows``, which use schema column names."""
    return [
        list(layout.headers),
        *[[row.get(name) for name in layout.schema] for row in rows],
    ]


def save_csv(path: Path, rows) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(rows)


def save_manifest(root: Path, *entries) -> None:
    save_csv(root / "control/manifest.csv", [["drr_for_date", *PATH_COLUMNS], *entries])


@pytest.fixture
def landing(tmp_path) -> Path:
    """Write feeds for a deeply delinquent loan whose debit counts only via an old-payment list."""
    loan = {
        "contract_id": "CL1",
        "colend_ratio": "80:20\N{NO-BREAK SPACE}",
        "coll_cat": "G=180+",
    }
    debit = {
        **loan,
        "payment_mode": "NACH",
        "payment_date": 45453,
        "narration": 'old, "debit"\n',
    }
    payment = dict(
        debit, transaction_id="T1", principal_paid=90, interest_paid=9, excess=1
    )
    missing_dpd_loan = {**loan, "contract_id": "CL3"}
    csv_files = {
        "prior.csv": sheet(
            layouts.PRIOR_REPORT, {**loan, "opn_dpd": "200.0"}, missing_dpd_loan
        ),
        "bounce.csv": sheet(
            layouts.BOUNCES, {"contract_id": "CL2", "drr_status": "ADD IN DRR"}
        ),
        "hybrid.csv": sheet(
            layouts.HYBRID_EVENTS,
            {**debit, "event_type": "Transaction", "amount": "1,000"},
        ),
        "control/manual_reso.csv": sheet(
            layouts.MANUAL_OVERRIDES, {**loan, "override_date": "?"}
        ),
        "control/manual_unreso.csv": sheet(layouts.MANUAL_OVERRIDES),
        "control/cih_removal.csv": sheet(layouts.CIH_REMOVALS),
    }
    workbooks = {
        "par.xlsx": {
            "Arrears": sheet(layouts.PAR_LINES, {**loan, "total_late_days": 210})
        },
        "cash.xlsx": {
            "CIH": sheet(layouts.CIH_NOTICES, {**loan, "cih_flag": "Yes", "cih_amt": 5})
        },
        "payments.xlsx": {
            "TransactionAllocation2024-06-22": sheet(layouts.PAYMENTS, payment)
        },
        "old.xlsx": {
            "old payment-HYBD": sheet(layouts.OTS_HYBRID, payment),
            "old payment-Normal pool": sheet(layouts.OTS_NORMAL, payment),
        },
    }
    for name, rows in csv_files.items():
        save_csv(tmp_path / name, rows)
    for name, sheets in workbooks.items():
        (tmp_path / name).write_bytes(workbook(sheets))
    return tmp_path


def test_report_from_csv_files_and_workbooks(spark, landing, output_dir):
    save_manifest(
        landing,
        ["6/24/2024"],
        [RUN_DATE, *LANDING_PATHS],
        [RUN_DATE, *["absent.csv"] * 7],
    )
    report_df = daily_report_from_files(spark, str(landing), output_dir, RUN_DATE)
    assert values(
        report_df, "contract_id", "new_opening", "cih_reso", "cih_amt", "emi_collected"
    ) == [
        ("CL1", 217, "CIH", 5, 1100),
        ("CL2", None, None, None, 0),
    ]
    assert (
        spark.read.parquet(f"{output_dir}/quarantine/missing_opening_dpd").count() == 1
    )
    assert (
        read_latest_version(spark, f"{output_dir}/quarantine/undated_overrides").count()
        == 1
    )


@pytest.mark.parametrize(
    ("entry", "error"),
    [
        ([date(2024, 6, 23), *LANDING_PATHS], ManifestError),
        ([RUN_DATE, "", *LANDING_PATHS[1:]], ManifestError),
        ([RUN_DATE, "absent.csv", *LANDING_PATHS[1:]], InputError),
        ([RUN_DATE, "control", *LANDING_PATHS[1:]], UnknownSuffixError),
        ([RUN_DATE, "bounce.csv", *LANDING_PATHS[1:]], MissingColumnsError),
    ],
)
def test_invalid_landing_dir_fails_without_publishing_output(
    spark, landing, output_dir, entry, error
):
    save_manifest(landing, entry)
    with pytest.raises(error):
        daily_report_from_files(spark, str(landing), output_dir, RUN_DATE)
    assert not Path(output_dir).exists()


def test_csv_round_trip_preserves_arbitrary_text(spark, output_dir):
    fragments = [
        "",
        " ",
        "a",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "NA",
        "\N{NO-BREAK SPACE}₹",
    ]
    texts = [None, *sorted({"".join(parts) for parts in product(fragments, repeat=3)})]
    source_df = spark.createDataFrame(
        pa.table({"DRR Status": texts[::-1], "Loan_ID": texts})
    )
    result_df = files.scan_csv(
        spark, export_csv(source_df, output_dir, RUN_DATE, 500), layouts.BOUNCES
    )
    assert values(result_df) == list(zip(texts, texts[::-1]))


def test_resolves_csv_headers_per_file(spark, tmp_path):
    utf8_bom = b"\xef\xbb\xbf"
    (tmp_path / "a.csv").write_bytes(
        utf8_bom + b'"loan_id",DRR STATUS\r\nA,Hold,extra\r\n\r\nB\r\n'
    )
    (tmp_path / "b.csv").write_bytes(
        b"Note,drr status,Loan_ID,loan_id\nx,Add,C,second\n"
    )
    df = files.scan_csv(spark, str(tmp_path), layouts.BOUNCES)
    assert values(df) == [("A", "Hold"), ("B", None), ("C", "Add")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_embedded_newlines_regardless_of_line_terminator(
    spark, tmp_path, line_end
):
    rows = [("a\nb", "c\r\nd"), ("e\r\nf", None), ("g", "h")]
    with (tmp_path / "bounce.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [layouts.BOUNCES.headers, *rows]
        )
    assert values(files.scan_csv(spark, str(tmp_path), layouts.BOUNCES)) == rows


def test_null_tokens_apply_only_when_configured(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Loan_ID,DRR Status\nNA,NAB\n")
    assert values(files.scan_csv(spark, str(tmp_path), layouts.BOUNCES)) == [
        ("NA", "NAB")
    ]
    policy = Policy(null_tokens=("NA",))
    assert values(files.scan_csv(spark, str(tmp_path), layouts.BOUNCES, policy)) == [
        (None, "NAB")
    ]


def test_report_uses_policy_date_formats_and_null_tokens(spark, landing, output_dir):
    save_manifest(landing, [RUN_DATE, *LANDING_PATHS])
    override = {"contract_id": "CL1", "override_date": "10-Jun-2024"}
    save_csv(
        landing / "control/manual_reso.csv", sheet(layouts.MANUAL_OVERRIDES, override)
    )
    payment = {
        "contract_id": "CL1",
        "principal_paid": 7,
        "interest_paid": 0,
        "excess": 0,
    }
    rows = sheet(
        layouts.PAYMENTS,
        *[{**payment, "payment_date": raw_date} for raw_date in ("10-Jun-2024", "NA")],
    )
    (landing / "payments.xlsx").write_bytes(workbook({"TransactionAllocation": rows}))

    policy = Policy(null_tokens=("NA",), date_formats=("dd-MMM-yyyy",))
    report_df = daily_report_from_files(
        spark, str(landing), output_dir, RUN_DATE, policy
    )
    assert values(report_df, "contract_id", "cih_reso", "emi_collected")[0] == (
        "CL1",
        "reso",
        1007,
    )


def test_extra_date_formats_and_null_tokens_preserve_valid_values(spark, tmp_path):
    overrides = [
        {"contract_id": "NA", "override_date": day}
        for day in ("03/06/2024", "13/06/2024")
    ]
    save_csv(tmp_path / "a.csv", sheet(layouts.MANUAL_OVERRIDES, *overrides))
    df = files.scan_csv(
        spark, str(tmp_path), layouts.MANUAL_OVERRIDES, BRANCH_UPLOAD_POLICY
    )
    assert values(df) == [("NA", "03/06/2024"), ("NA", "2024-06-13 00:00:00")]


def test_quarantines_unparseable_rows_when_enabled(spark, landing, output_dir):
    save_manifest(landing, [RUN_DATE, *LANDING_PATHS])
    par_lines = [
        {"contract_id": "CL1", "total_late_days": days} for days in (210, "see note")
    ]
    (landing / "par.xlsx").write_bytes(
        workbook({"Arrears": sheet(layouts.PAR_LINES, *par_lines)})
    )
    report_df = daily_report_from_files(
        spark, str(landing), output_dir, quarantine_unreadable=True
    )
    assert values(report_df, "contract_id", "current_dpd")[0] == ("CL1", 210)
    assert values(
        spark.read.parquet(f"{output_dir}/quarantine/landed_rows"), "feed", "reason"
    ) == [
        ("manual_reso", "unreadable override_date: ?"),
        ("par_lines", "unreadable total_late_days: see note"),
    ]


@pytest.mark.parametrize("layout", [layouts.PAR_LINES, layouts.PAYMENTS])
def test_unparseable_value_in_critical_column_raises(spark, tmp_path, layout):
    save_csv(
        tmp_path / "feed.csv", sheet(layout, dict.fromkeys(layout.vital, "see note"))
    )
    with pytest.raises(Exception, match=f"unreadable {layout.vital[0]}: see note"):
        files.scan_csv(spark, str(tmp_path), layout).collect()


# Deliberately malformed records.
@pytest.mark.parametrize(
    "records",
    [b'A,"open\nB,x\n', b'A,"x\ny","z""\n', b'5" pipe,"x\n', b"A,80:20\xa0\n"],
)
def test_malformed_csv_raises(spark, tmp_path, records):
    (tmp_path / "a b.csv").write_bytes(b"Loan_ID,DRR Status\n" + records)
    with pytest.raises(
        InputError, match="a b.csv (ends inside quotes|is empty or is not UTF-8)"
    ):
        files.scan_csv(spark, str(tmp_path), layouts.BOUNCES)


def test_reads_csv_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'Loan_ID,DRR Status\nA,Add\r\n5" pipe,Hold\n')
    (tmp_path / "b.csv").write_bytes(b'Loan_ID,DRR Status\n"B\r\nC",Add\r\n')
    df = files.scan_csv(spark, str(tmp_path), layouts.BOUNCES)
    assert values(df) == [('5" pipe', "Hold"), ("A", "Add"), ("B\r\nC", "Add")]


def test_csv_without_multiline_fields_is_split_across_partitions(spark, tmp_path):
    rows = [(f"{number:05d}", 'say "no", twice') for number in range(5000)]
    save_csv(tmp_path / "a.csv", [layouts.BOUNCES.headers, *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        df = files.scan_csv(spark, str(tmp_path), layouts.BOUNCES)
        assert df.rdd.getNumPartitions() > 5 and values(df) == rows


def test_parses_large_and_small_floating_point_amounts(spark, tmp_path):
    header, cells = sheet(layouts.HYBRID_EVENTS, {"amount": 12_500_000.0})
    columns = [
        pa.array([cell], pa.float64() if cell else pa.string()) for cell in cells
    ]
    pq.write_table(pa.table(columns, header), tmp_path / "a.parquet")
    xlsx_rows = [
        {"amount": Decimal(text), "narration": "1E3"} for text in ("1.25E+7", "7.1E-7")
    ]
    (tmp_path / "b.xlsx").write_bytes(
        workbook({"any": sheet(layouts.HYBRID_EVENTS, *xlsx_rows)})
    )

    def read_events(filename):
        df = files.scan_by_extension(
            spark, str(tmp_path / filename), layouts.HYBRID_EVENTS
        )
        return values(df, "amount", "narration")

    assert read_events("a.parquet") == [(12_500_000, None)]
    assert read_events("b.xlsx") == [(0, "1E3"), (12_500_000, "1E3")]


def test_column_missing_from_one_parquet_file_raises(spark, tmp_path):
    pq.write_table(
        pa.table({"Loan_ID": ["A"], "DRR Status": ["Add"]}), tmp_path / "a.parquet"
    )
    pq.write_table(pa.table({"Loan_ID": ["B"]}), tmp_path / "b c.parquet")
    with pytest.raises(MissingColumnsError, match="drr status"):
        files.scan_parquet(spark, str(tmp_path), layouts.BOUNCES)


def test_casts_parquet_string_columns_to_schema_types(spark, tmp_path):
    par_line = {"total_late_days": "-3.7", "instalment_due_date": "1"}
    header, cells = sheet(layouts.PAR_LINES, par_line)
    columns = [pa.array([cell], pa.string()) for cell in cells]
    pq.write_table(pa.table(columns, header), tmp_path / "par.parquet")
    df = files.scan_by_extension(
        spark, str(tmp_path / "par.parquet"), layouts.PAR_LINES
    )
    assert values(df, "total_late_days", "instalment_due_date") == [
        (-3, date(1899, 12, 31))
    ]


@pytest.mark.parametrize("path", ["prior.CSV", "prior.xlsb", "csv"])
def test_unknown_file_extension_raises(spark, path):
    with pytest.raises(UnknownSuffixError):
        files.scan_by_extension(spark, path, layouts.PRIOR_REPORT)


def test_invalid_workbook_fails_directory_scan(spark, tmp_path):
    (tmp_path / "good.xlsx").write_bytes(workbook({"Sheet1": sheet(layouts.BOUNCES)}))
    (tmp_path / "renamed.xlsx").write_bytes(workbook({"Copy": sheet(layouts.BOUNCES)}))
    with pytest.raises(InputError, match="renamed.xlsx: missing_sheet"):
        files.scan_workbooks(spark, str(tmp_path), layouts.BOUNCES)


def test_control_table_preserves_raw_strings(spark, tmp_path):
    save_csv(
        tmp_path / "sheet.csv",
        [["lender_id", "date"], ["007", None], [" NA", "1/2/2024"]],
    )
    control_df = files.scan_control_table(spark, str(tmp_path / "sheet.csv"))
    assert values(control_df, "lender_id", "date") == [(" NA", "1/2/2024"), ("007", "")]


def test_small_workbooks_are_coalesced_into_few_decoded_files(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    contract_ids = sorted(f"CL{number}" for number in range(10 * parallelism))
    for contract_id in contract_ids:
        content = workbook(
            {"Sheet1": sheet(layouts.BOUNCES, {"contract_id": contract_id})}
        )
        (tmp_path / f"{contract_id}.xlsx").write_bytes(content)
    bounces_df = files.scan_workbooks(spark, str(tmp_path), layouts.BOUNCES)
    assert values(bounces_df, "contract_id") == contract_ids
    assert len(bounces_df.inputFiles()) <= 2 * parallelism
