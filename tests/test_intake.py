"""Tests for ingesting branch uploads. The corrupt files are synthetic."""

import csv
import io
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duebook.plans.intake import loads
from duebook.plans.intake.audit import file_intake_audit
from duebook.plans.intake.incremental import ingest_bounces_incrementally
from duebook.sources import layouts
from duebook.sources.sinks import read_latest_version
from tests import plain_python
from tests.support import RUN_DATE, stopped_at, values, workbook

HYBRID_HEADER = b"contract_id,event_type,payment_mode,narration,event_date,amount\n"
BOUNCE_HEADER = ["Loan_ID", "DRR Status"]
NORMAL_LIST = "old payment-Normal pool"
HYBRID_LIST = "old payment-HYBD"


def to_csv_bytes(rows, encoding="utf-8", line_terminator="\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().encode(encoding)


def to_parquet_bytes(rows) -> bytes:
    buffer = io.BytesIO()
    columns = [pa.array(column, pa.string()) for column in zip(*rows[1:])]
    pq.write_table(pa.table(columns, rows[0]), buffer)
    return buffer.getvalue()


def add_uploads(inputs, *files):
    """Add ``(feed, file name, content)`` uploads with file IDs starting at 1."""
    columns = ("feed", "file_path", "content")
    rows = [dict(zip(columns, file), file_id=i) for i, file in enumerate(files, 1)]
    inputs.add("feed_files", *rows)


def test_audit_reports_validation_result_for_each_file(spark, inputs):
    bounce = workbook({"Sheet1": [BOUNCE_HEADER, ["A"], [], [None, "Hold"]]})
    cases = [
        (("bounce", "b.xlsx", bounce), "ok", 2, False),
        (("bounce", "b.XLSX", bounce), "bad_suffix", None, True),
        (("bounce", "xlsx", b"1"), "bad_suffix", None, False),
        (("Bounce", "b.xlsx", bounce), "unknown_feed", None, False),
        (("bounce", "b.xlsx", bounce[:-30]), "unreadable", None, False),
        (
            ("bounce", "b.xlsx", bounce.replace(b"Hold", b"Held")),
            "unreadable",
            None,
            False,
        ),
        (
            ("bounce", "b.xlsx", workbook({"sheet1": [BOUNCE_HEADER]})),
            "missing_sheet",
            None,
            False,
        ),
        (("bounce", "b.xlsx", workbook({"Sheet1": []})), "missing_column", None, False),
        (
            ("ots", "o.xlsx", workbook({NORMAL_LIST: [["Id"]]})),
            "missing_sheet",
            None,
            False,
        ),
        (("prior", "p.parquet", b"PAR1 and no more"), "unreadable", None, False),
        (("hybrid", "h.csv", b""), "unreadable", None, False),
        (("hybrid", "h.csv", b""), "unreadable", None, True),
        (("hybrid", "h.csv", HYBRID_HEADER.strip()), "ok", 0, False),
        (
            ("hybrid", "h.csv", HYBRID_HEADER + b',,,,,,surplus\n\n"",\nA 5" x'),
            "ok",
            1,
            False,
        ),
        (
            ("hybrid", "h.csv", HYBRID_HEADER + b'A\n"never closed\n'),
            "unreadable",
            None,
            False,
        ),
        (("hybrid", "h.csv", HYBRID_HEADER + b'A,"'), "unreadable", None, False),
        (
            ("hybrid", "h.csv", b"wrong\n" + b"A\n" * 9000 + b"\xff"),
            "unreadable",
            None,
            False,
        ),
        (("hybrid", "h.csv", b" " + HYBRID_HEADER), "missing_column", None, False),
        (("hybrid", "h.csv", b"\xef\xbb\xbf"), "missing_column", None, False),
        (("manual_reso", "m.csv", b"Lender_ID,date\n"), "missing_column", None, False),
    ]
    add_uploads(inputs, *[file for file, *_ in cases])
    audit_df = file_intake_audit(spark, inputs.path).drop("feed")
    assert values(audit_df) == [
        (file_id, *case[1:]) for file_id, case in enumerate(cases, 1)
    ]


def test_parsed_values_match_across_file_formats(spark, inputs, output_dir):
    layout = layouts.UPLOAD_FEEDS["prior"].layouts[0]
    raw_values = [
        ' a,\r\n"b" ',
        "45467.75",
        "1,200.005",
        None,
        "-3.7",
        "6/4/2024",
        "NA",
        "₹5",
        " ",
    ]
    num_columns = len(layout.headers)
    rows = [
        (raw_values * 4)[start : start + num_columns]
        for start in range(len(raw_values) + 1)
    ]
    header = [name.upper() for name in layout.headers]
    # Reverse the column order, add a blank row after the header, and duplicate a column name.
    cells = [
        [*header[::-1], "emi"],
        [None] * (num_columns + 1),
        *[[*row[::-1], "7"] for row in rows],
    ]
    valid_files = [
        ("p.csv", to_csv_bytes(cells)),
        ("p.csv", to_csv_bytes(cells, "utf-8-sig", "\r\n")),
        ("p.parquet", to_parquet_bytes(cells)),
        ("p.xlsx", workbook({"Notes": [["x"]], "DATA": cells})),
        ("p.xlsx", workbook({"DATA": cells}, shared_text=True)),
    ]
    invalid_files = [
        ("p.txt", to_csv_bytes(cells)),
        ("p.csv", to_csv_bytes(cells) + b'"cut off'),
    ]
    add_uploads(inputs, *[("prior", *file) for file in valid_files + invalid_files])

    parsers = {
        "string": lambda text: text,
        "int": plain_python.whole_days,
        "date": plain_python.mixed_date,
        "decimal(18,2)": plain_python.amount,
    }
    dtypes = layout.schema.values()
    assert values(loads.ingest_prior_by_suffix(spark, inputs.path, output_dir)) == [
        (file_id, row_no, *[parsers[dtype](text) for dtype, text in zip(dtypes, row)])
        for file_id in range(1, len(valid_files) + 1)
        for row_no, row in enumerate(rows, 1)
    ]
    quarantined_df = read_latest_version(spark, f"{output_dir}/quarantine/prior_files")
    assert values(quarantined_df, "file_id", "reason") == [
        (6, "bad_suffix"),
        (7, "unreadable"),
    ]


def test_large_hybrid_csv_loads_all_rows_without_truncating_narrations(spark, inputs):
    narration = "long \N{DEVANAGARI LETTER KA}\n" * 40_000
    rows = [
        ["A", "Bounce", None, narration, "45467", "1,5"],
        *[[i] for i in range(25_000)],
    ]
    add_uploads(inputs, ("hybrid", "h.csv", HYBRID_HEADER + to_csv_bytes(rows)))
    events = values(loads.ingest_hybrid_csv(spark, inputs.path))
    assert events[0] == (1, 1, RUN_DATE, "A", "Bounce", None, narration, RUN_DATE, 15)
    assert [(row[1], row[3]) for row in events[1:]] == [
        (i + 2, str(i)) for i in range(25_000)
    ]


def test_ingests_cash_workbooks(spark, inputs):
    header = ["totl_CIH/collx month ", " CL Contract ID", "cih_tag"]
    rows = [header, ["1,20,500", "cl1 ", "Yes"], ["nil", None, "y"], [None, "cl3"]]
    add_uploads(inputs, ("cih", "c.xlsx", workbook({"CIH": rows})))
    assert values(loads.ingest_cash_workbooks(spark, inputs.path)) == [
        (1, 1, "CL1 ", "Yes", 120500, RUN_DATE, False),
        (1, 2, None, "y", None, RUN_DATE, True),
        (1, 3, "CL3", None, None, RUN_DATE, False),
    ]


def test_arrears_are_read_from_first_sheet(spark, inputs):
    rows = [list(layouts.PAR_LINES.headers), ["CL1", 30.9, 12.5, 45467, -3.7, " "]]
    data_first = {"Any": rows, "Notes": [["x"]]}
    notes_first = {"Notes": [["x"]], "Any": rows}
    add_uploads(
        inputs,
        ("par", "p.xlsx", workbook(data_first)),
        ("par", "p.xlsx", workbook(notes_first)),
    )
    loaded_df = loads.ingest_par_workbooks(spark, inputs.path)
    assert values(loaded_df) == [(1, 1, "CL1", 30, 12.5, RUN_DATE, -3, " ")]


def test_payment_sheets_are_matched_by_prefix(spark, inputs):
    rows = [
        list(layouts.PAYMENTS.headers),
        ["T1", "CL1", "UPI", None, 45467, "?", 1, "", "x", 0],
    ]
    sheets = {
        "Notes": [],
        "TransactionAllocation 6/22/2024": rows,
        "TransactionAllocation": [],
    }
    undated = {"TransactionAllocation (2)": rows}
    add_uploads(
        inputs, *[("payments", "p.xlsx", workbook(file)) for file in (sheets, undated)]
    )
    payment = ("T1", "CL1", "UPI", None, RUN_DATE, None, 1, None, None, 0)
    assert values(loads.ingest_payment_workbooks(spark, inputs.path)) == [
        (1, 1, date(2024, 6, 22), *payment),
        (2, 1, None, *payment),
    ]


def test_ots_workbook_requires_both_sheets_to_be_valid(spark, inputs):
    normal_rows = [
        ["Note", "TRANSACTION ID"],
        [None, "T1"],
        ["blank"],
        [None, "T1"],
        [None, "t1 "],
    ]
    valid_workbook = workbook(
        {HYBRID_LIST: [["narration"], ["T1"]], NORMAL_LIST: normal_rows}
    )
    invalid_workbook = workbook(
        {NORMAL_LIST: normal_rows, HYBRID_LIST: [["wording"], ["T2"]]}
    )
    add_uploads(
        inputs, ("ots", "o.xlsx", valid_workbook), ("ots", "o.xlsx", invalid_workbook)
    )
    resent_file = {
        "file_id": 3,
        "feed": "ots",
        "file_path": "o.xlsx",
        "content": valid_workbook,
    }
    inputs.add("feed_files", {**resent_file, "run_date": "2024-05-24"})
    assert values(loads.ingest_ots_workbooks(spark, inputs.path)) == [
        ("hybrid", "T1", 2, date(2024, 5, 24)),
        ("normal", "T1", 4, date(2024, 5, 24)),
        ("normal", "t1 ", 2, date(2024, 5, 24)),
    ]


def test_control_sheets_are_loaded_as_raw_strings(spark, inputs):
    add_uploads(
        inputs,
        ("manual_reso", "m.csv", b"date,lender_id\nNA,007\n6/4/2024\n"),
        ("manual_unreso", "m.csv", b"Date,lender_id\nNA,007\n"),
        (
            "cih_removal",
            "r.csv",
            b"by,cih_date,cih_amount,cih_tag,lender_id\ndesk,,0,, cl1\n",
        ),
    )
    assert values(loads.ingest_control_sheets(spark, inputs.path)) == [
        (1, 1, "manual_reso", "007", "NA", None, None),
        (1, 2, "manual_reso", "", "6/4/2024", None, None),
        (3, 1, "cih_removal", " cl1", "", "", "0"),
    ]


@pytest.mark.parametrize("stop_at", [None, "handled_files", "bounce_files", "bounces"])
def test_bounce_workbooks_are_loaded_exactly_once(spark, inputs, output_dir, stop_at):
    def add_bounce_upload(file_id, hour, loan_id, **overrides):
        content = workbook({"Sheet1": [BOUNCE_HEADER, [loan_id], [loan_id]]})
        file = {
            "file_id": file_id,
            "feed": "bounce",
            "file_path": "b.xlsx",
            "content": content,
        }
        inputs.add(
            "feed_files", {**file, "received_at": f"2024-06-24 {hour}:00", **overrides}
        )

    def load():
        return ingest_bounces_incrementally(spark, inputs.path, output_dir)

    add_bounce_upload(1, 12, "A")
    add_bounce_upload(2, 11, "A")
    add_bounce_upload(3, 10, "A", file_path="b.txt")
    if stop_at:
        with stopped_at(f"{stop_at}/commits/0000000001-load-1"):
            load()
    else:
        assert values(load(), "file_id") == [2, 2]
    add_bounce_upload(4, 13, "A")
    add_bounce_upload(5, 13, "A", run_date="2024-06-30")
    add_bounce_upload(6, 14, "B")
    loaded_df = load()
    assert values(loaded_df, "file_id") == [2, 2, 5, 5, 6, 6]
    assert sorted(load().inputFiles()) == sorted(loaded_df.inputFiles())


def test_ingested_row_counts_match_audit_for_sample_uploads(spark, medium_dir):
    audit_df = file_intake_audit(spark, medium_dir).filter("data_rows > 0")
    loaders = {
        "prior": loads.ingest_prior_by_suffix,
        "cih": loads.ingest_cash_workbooks,
    }
    for feed, load in loaders.items():
        expected = values(
            audit_df.filter(audit_df.feed == feed), "file_id", "data_rows"
        )
        assert (
            expected
            and values(load(spark, medium_dir).groupBy("file_id").count()) == expected
        )
