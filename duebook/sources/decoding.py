"""Decode file contents into rows of string cells inside a Spark task.

This is the only Python code the loan jobs run on executors; all type casting is left to Spark.
The module imports nothing else from the package, so it can be serialized with the task.
"""

import csv
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, islice, pairwise
from typing import NamedTuple
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

OK, UNREADABLE = "ok", "unreadable"
MISSING_SHEET = "missing_sheet"
MISSING_COLUMN = "missing_column"

Rows = Iterator[Sequence[str | None]]

_RECORD_TYPES = {
    "verdict": pa.string(),
    "sheet_no": pa.int32(),
    "sheet_name": pa.string(),
    "row_no": pa.int32(),
    "cells": pa.list_(pa.string()),
}
_RECORDS_PER_BATCH = 10_000
_CORRUPT_FILE_ERRORS = (
    csv.Error,
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    pa.ArrowNotImplementedError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
# Workbooks escape control characters and ambiguous underscores with sequences such as _x000D_.
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class SheetRequest(NamedTuple):
    """The sheet to read, as a regex matching its full name, and the columns to select."""

    name_pattern: str
    headers: Sequence[str]
    fold_case: bool
    fold_spaces: bool

    def positions(self, header_row: Sequence[str | None]) -> list[int] | None:
        """Return the first index of each required header, or ``None`` if any is missing."""
        found = [self._comparable(cell or "") for cell in header_row]
        required = [self._comparable(header) for header in self.headers]
        return (
            [found.index(header) for header in required]
            if set(required) <= set(found)
            else None
        )

    def _comparable(self, header: str) -> str:
        header = header.lower() if self.fold_case else header
        return header.strip(" ").replace(" ", "_") if self.fold_spaces else header


class _Sheet(NamedTuple):
    """A sheet whose ``read`` takes column indexes and yields batches of the projected data rows."""

    name: str | None
    header: Sequence[str | None]
    read: Callable[[Sequence[int]], Iterator[pa.ListArray]]


def decode_batches(
    requests: Mapping[str, Sequence[SheetRequest]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode ``(file, feed, suffix, refusal, content)`` batches into records tagged with ``file``.

    Rows are streamed in bounded batches, so a file's status (``verdict``) is emitted after its
    rows. A file with a ``refusal`` is not decoded and gets that reason as its status.
    """
    for batch in batches:
        file_metadata = batch.select(["feed", "suffix", "refusal"]).to_pylist()
        for index, (file, content) in enumerate(zip(file_metadata, batch["content"])):
            if file["refusal"]:
                decoded = [_build_record_batch(1, verdict=file["refusal"])]
            else:
                decoded = _iter_record_batches(
                    content.as_py(), file["suffix"], requests[file["feed"]]
                )
            for records in decoded:
                file_column = batch["file"].take(np.full(len(records), index))
                yield records.add_column(0, "file", file_column)


def _build_record_batch(size: int, **values) -> pa.RecordBatch:
    """Build a record batch from arrays and repeated scalars, filling omitted columns with null."""
    columns = {}
    for name, dtype in _RECORD_TYPES.items():
        value = values.get(name)
        is_array = isinstance(value, pa.Array)
        columns[name] = (
            value.cast(dtype) if is_array else pa.repeat(pa.scalar(value, dtype), size)
        )
    return pa.record_batch(columns)


def _iter_record_batches(
    content: bytes, suffix: str, requests: Sequence[SheetRequest]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of data rows, then a final record with the file's status and row count."""
    errors, row_count = set(), 0
    try:
        find_sheet = _make_sheet_finder(content, suffix)
        for sheet_no, request in enumerate(requests):
            sheet = find_sheet(request.name_pattern)
            if sheet is None:
                errors.add(MISSING_SHEET)
                continue
            positions = request.positions(sheet.header)
            if positions is None:
                errors.add(MISSING_COLUMN)
            sheet_info, start_row = {"sheet_no": sheet_no, "sheet_name": sheet.name}, 1
            # Read to the end even after a validation error, since corruption takes precedence.
            for cells in sheet.read(positions or [0]):
                if not errors:
                    row_nums = pa.array(np.arange(start_row, start_row + len(cells)))
                    yield _build_record_batch(
                        len(cells), **sheet_info, row_no=row_nums, cells=cells
                    )
                    start_row, row_count = start_row + len(cells), row_count + len(
                        cells
                    )
    except _CORRUPT_FILE_ERRORS:
        errors.add(UNREADABLE)
    ranked_errors = (
        err for err in (UNREADABLE, MISSING_SHEET, MISSING_COLUMN) if err in errors
    )
    yield _build_record_batch(1, verdict=next(ranked_errors, OK), row_no=row_count)


def _make_sheet_finder(content: bytes, suffix: str) -> Callable[[str], _Sheet | None]:
    """Return a sheet lookup function. CSV and Parquet files act as one sheet matching any name."""
    if not content:
        raise EOFError("the file has no bytes")
    if suffix == "xlsx":
        return _Workbook(content).find_sheet
    if suffix == "csv":
        return lambda _pattern: _build_text_sheet(None, _iter_csv_rows(content))
    return lambda _pattern: _build_parquet_sheet(content)


def _build_text_sheet(name: str | None, rows: Rows) -> _Sheet:
    header = next(rows, [])

    def read(positions: Sequence[int]) -> Iterator[pa.ListArray]:
        non_empty = (row for row in rows if any(row[: len(header)]))
        cells = (
            [row[i] or None if i < len(row) else None for i in positions]
            for row in non_empty
        )
        while chunk := list(islice(cells, _RECORDS_PER_BATCH)):
            yield pa.array(chunk, _RECORD_TYPES["cells"])

    return _Sheet(name, header, read)


def _iter_csv_rows(content: bytes) -> Rows:
    csv.field_size_limit(max(csv.field_size_limit(), len(content) + 1))
    lines = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="")
    # Append a sentinel newline, which parses as an empty row unless a quote is still open.
    for row, next_row in pairwise(chain(csv.reader(chain(lines, ["\n"])), [None])):
        if next_row is not None:
            yield row
        elif row:
            raise csv.Error("the file ends inside quotes")


def _build_parquet_sheet(content: bytes) -> _Sheet:
    """Build a sheet that forms rows in Arrow by concatenating and interleaving selected columns."""
    parquet_file = pq.ParquetFile(pa.BufferReader(content))

    def read(positions: Sequence[int]) -> Iterator[pa.ListArray]:
        for batch in parquet_file.iter_batches(_RECORDS_PER_BATCH, use_threads=False):
            string_columns = [column.cast(pa.string()) for column in batch.columns]
            columns = [
                pc.if_else(pc.equal(column, ""), None, column)
                for column in string_columns
            ]
            non_empty = np.flatnonzero(
                np.any([column.is_valid() for column in columns], axis=0)
            )
            indices = non_empty[:, None] + np.arange(len(positions)) * len(batch)
            cells = pa.concat_arrays([columns[i] for i in positions]).take(
                indices.ravel()
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(non_empty) + 1) * len(positions), cells
            )

    return _Sheet(None, parquet_file.schema_arrow.names, read)


class _Workbook:
    """Reader for the stored cell values of an xlsx file. Styles and formulas are ignored."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        rels = ElementTree.fromstring(self._archive.read("xl/_rels/workbook.xml.rels"))
        parts = {
            rel.attrib["Id"]: self._part_name(rel.attrib["Target"]) for rel in rels
        }
        workbook = ElementTree.fromstring(self._archive.read("xl/workbook.xml"))
        self._sheets = {
            sheet.attrib["name"]: self._archive.getinfo(parts[value])
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.attrib.items()
            if attribute.endswith("}id")
        }
        self._shared_text = [
            self._text(item)
            for rel in rels
            if rel.attrib["Type"].endswith("/sharedStrings")
            for item in self._elements(parts[rel.attrib["Id"]], "si")
        ]
        if corrupt_part := self._archive.testzip():
            raise zipfile.BadZipFile(corrupt_part)

    def find_sheet(self, pattern: str) -> _Sheet | None:
        """Return the first sheet in tab order whose name matches ``pattern``, or ``None``."""
        for name, part in self._sheets.items():
            if re.fullmatch(pattern, name, re.DOTALL):
                return _build_text_sheet(name, self._rows(part))
        return None

    def _rows(self, part: zipfile.ZipInfo) -> Rows:
        for row in self._elements(part, "row"):
            cells, column = {}, -1
            for cell in row:
                column = (
                    self._column_number(cell.get("r")) if cell.get("r") else column + 1
                )
                cells[column] = self._value(cell)
            yield [cells.get(i) for i in range(max(cells, default=-1) + 1)]

    def _value(self, cell: ElementTree.Element) -> str | None:
        for child in cell:
            if child.tag.endswith("}is"):
                return self._text(child)
            if child.tag.endswith("}v") and child.text:
                return (
                    self._shared_text[int(child.text)]
                    if cell.get("t") == "s"
                    else child.text
                )
        return None

    def _elements(
        self, part: str | zipfile.ZipInfo, tag: str
    ) -> Iterator[ElementTree.Element]:
        """Stream the elements with the given tag, clearing each after use to free memory."""
        with self._archive.open(part) as xml:
            for _, element in ElementTree.iterparse(xml):
                if element.tag.endswith("}" + tag):
                    yield element
                    element.clear()

    @staticmethod
    def _text(item: ElementTree.Element) -> str:
        runs = chain(item.iterfind("{*}t"), item.iterfind("{*}r/{*}t"))
        text = "".join(run.text or "" for run in runs)
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    @staticmethod
    def _column_number(address: str) -> int:
        number = 0
        for letter in address.rstrip("0123456789")[:3]:
            number = number * 26 + ord(letter) - ord("A") + 1
        return number - 1

    @staticmethod
    def _part_name(target: str) -> str:
        return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
