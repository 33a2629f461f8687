"""Helpers for building small test inputs and comparing results."""

import io
import zipfile
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from duebook.sources.schemas import TABLE_SCHEMAS
from duebook.sources.storage import SharedPath

RUN_DATE = date(2024, 6, 24)

_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "binary": (pa.binary(), bytes),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    "decimal(18,2)": (pa.decimal128(18, 2), lambda value: Decimal(str(value))),
}

# Defaults for columns that a test row omits; columns not listed here default to null.
_DEFAULT_VALUES = {
    "run_date": RUN_DATE,
    "contract_id": "CL1",
    "colend_ratio": "LK",
    "coll_cat": "A=1-30",
    "opn_dpd": 20,
    "payment_date": "2024-06-10",
    "receipt_date": "2024-06-10",
    "event_date": "2024-06-10",
    "event_type": "Transaction",
    "principal_paid": 0,
    "interest_paid": 0,
    "excess": 0,
    "charges_paid": 0,
    "drr_status": "Add in DRR",
    "received_at": "2024-06-24 08:00:00",
}


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the named input table's schema."""
    columns = {}
    for column, dtype in TABLE_SCHEMAS[name].items():
        arrow_type, convert = _TYPES[dtype]
        values = [row.get(column, _DEFAULT_VALUES.get(column)) for row in rows]
        typed_values = [None if value is None else convert(value) for value in values]
        columns[column] = pa.array(typed_values, arrow_type)
    return pa.table(columns)


class InputFolder:
    """A directory of Parquet input tables, each initially empty."""

    def __init__(self, path: Path):
        self.path = str(path)
        for name in TABLE_SCHEMAS:
            (path / f"{name}.parquet").mkdir(parents=True)
            self.add(name)

    def add(self, name: str, *rows: Mapping) -> Path:
        """Append rows to a table as a new Parquet file and return its path."""
        file_path = Path(self.path, f"{name}.parquet", f"{uuid4().hex}.parquet")
        pq.write_table(make_arrow_table(name, rows), file_path)
        return file_path


def workbook(
    sheets: Mapping[str, Sequence[Sequence]], shared_text: bool = False
) -> bytes:
    """Build an XLSX file with parts numbered in reverse tab order, omitting ``None`` cells."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings, parts, sheets_xml = [], {}, ""
    rels_xml = f'<Relationship Id="text" Type="{rels_ns}/sharedStrings" Target="/xl/text.xml"/>'

    def render_cell(value, address: str) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text_xml = f'<t xml:space="preserve">{escape(value)}</t>'.replace(
            "\r", "_x000D_"
        )
        if not shared_text:
            return f'<c r="{address}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si><r>{text_xml}</r></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row: Sequence, row_number: int) -> str:
        cells = [
            render_cell(value, f"{chr(ord('A') + i)}{row_number}")
            for i, value in enumerate(row)
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    for sheet_id, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
        rows_xml = "".join(
            render_row(row, row_number) for row_number, row in enumerate(rows, 1)
        )
        parts[f"sheet{sheet_id}.xml"] = (
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="s{sheet_id}"/>'
        )
        rels_xml += f'<Relationship Id="s{sheet_id}" Type="{rels_ns}/worksheet" Target="sheet{sheet_id}.xml"/>'
    parts["workbook.xml"] = (
        f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    parts["text.xml"] = f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(f"xl/{name}"), xml)
    return buffer.getvalue()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if there is only one column."""
    selected_df = df.select(*columns) if columns else df
    sorted_rows = sorted(selected_df.collect(), key=_nulls_first_key)
    return [tuple(row) if len(row) > 1 else row[0] for row in sorted_rows]


def approx_rows(rows: Sequence[Sequence], tolerance: float = 1e-9) -> list[tuple]:
    """Wrap the floats in each row in ``pytest.approx``; other values compare exactly."""

    def approx_if_float(value):
        return (
            pytest.approx(value, tolerance, tolerance)
            if isinstance(value, float)
            else value
        )

    return [tuple(map(approx_if_float, row)) for row in rows]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match the DuckDB query result, ignoring row order."""
    assert_same_table(result_df.toArrow(), run_sql(data_dir, sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        list(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    if pa.float64() in actual.schema.types:
        expected_rows.sort(key=_nulls_first_key)
        assert sorted(actual_rows, key=_nulls_first_key) == approx_rows(expected_rows)
    else:
        assert Counter(actual_rows) == Counter(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, since ``explain`` only prints it."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark configs that the test session leaves at their defaults."""
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changed:
            spark.conf.unset(key)


@contextmanager
def stopped_at(record: str, once_written: bool = False) -> Iterator[None]:
    """Inject and expect a failure when the block creates a file whose path ends in ``record``."""
    original_create = SharedPath.create

    def create_or_fail(path: SharedPath, line: str) -> None:
        should_fail = str(path).endswith(record)
        if once_written or not should_fail:
            original_create(path, line)
        if should_fail:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SharedPath, "create", create_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _nulls_first_key(row: Sequence) -> list:
    return [(value is not None, value) for value in row]
