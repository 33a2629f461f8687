"""Generate a fuzzed copy of the sample tables. All corruption is synthetic and for testing."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from duebook.sources.schemas import TABLE_SCHEMAS
from tests.support import make_arrow_table

_NON_NULLABLE_COLUMNS = {"run_date", "sheet"}
_PASSTHROUGH_TABLES = {"run_manifest", "feed_files"}

_EDGE_CASE_DATE_STRINGS = [
    "",
    " ",
    "0",
    "45467.75",
    " 6/3/2024",
    "2024-02-30",
    "2024-06-30 00:00:01",
    "1e3",
]
_EDGE_CASES_BY_COLUMN = {
    "contract_id": ["", " ", "cl0000000098", "CL0000000098", "CL000000009", "X"],
    "transaction_id": ["", "TX1"],
    "colend_ratio": ["", "80:20", "80:20\N{NO-BREAK SPACE}", "L K"],
    "coll_cat": ["", "H=OTR", "G=180+", "0=CURRENT", "g=180+"],
    "risk_cat": ["A=1-7"],
    "cih_flag": ["", "yes", "YES ", "Y"],
    "payment_mode": ["", " ", "PDC ", "xNaChx", "BT TRANSFER CASE"],
    "event_type": ["TRANSACTION", "transaction ", "BOUNCE"],
    "narration": [
        "",
        'a "b",\r\nc\\',
        "\N{DEVANAGARI LETTER KA}1",
        "cl0000000002.xCL0000000001",
    ],
    "ageing_for_par": ["", " ", "  "],
    **dict.fromkeys(
        ["cih_date", "bounced_date", "receipt_date", "event_date", "override_date"],
        _EDGE_CASE_DATE_STRINGS,
    ),
}
_EDGE_CASES_BY_TYPE = {
    "string": ["", "1,20,500.505", "-0.004", "nan"],
    "int": [-40, -1, 0, 1, 30, 31, 60, 83, 180, 181],
    "bigint": [0],
    "decimal(18,2)": [0, "-0.01", "-5000", "9999999.99"],
    "date": [date(2024, 5, 31), date(2024, 6, 1), date(2024, 6, 23), date(2024, 6, 24)],
    "timestamp_ntz": [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 5, 31, 23, 59, 59, 999999),
    ],
}


def write_fuzzed_tables(source_dir: str, target_dir: Path, seed: int = 0) -> None:
    """Copy the tables, injecting nulls, boundary values, duplicate rows and duplicate keys."""
    rng = random.Random(seed)
    for name in TABLE_SCHEMAS:
        rows = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        if name not in _PASSTHROUGH_TABLES:
            duplicate_key_rows = rng.choices(rows, k=len(rows) // 8)
            rows = [_fuzz_row(name, row, rng) for row in rows + duplicate_key_rows]
            rows += rng.choices(rows, k=len(rows) // 20)
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), target_dir / f"{name}.parquet")


def _fuzz_row(table_name: str, row: dict, rng: random.Random) -> dict:
    fuzzed_row = dict(row)
    for column, dtype in TABLE_SCHEMAS[table_name].items():
        if column not in _NON_NULLABLE_COLUMNS and rng.random() < 0.06:
            edge_case = rng.choice(
                _EDGE_CASES_BY_COLUMN.get(column) or _EDGE_CASES_BY_TYPE[dtype]
            )
            fuzzed_row[column] = rng.choice([edge_case, edge_case, None])
    return fuzzed_row
