"""Round-trip tests for WARC archives. All pages and records are synthetic."""

import gzip
import json
import tracemalloc
import zlib
from hashlib import sha256

import pytest
from pyspark.errors import PythonException

from duebook.llm import warc
from tests.llm.support import collect_multiset, pages

COPIED, SMALL = "é" * 50, "s" * 99
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 100_000


def record(block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nNote: two\r\n lines\r\ncontent-length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_warc_records(spark, base_dir):
    warc.normalize_archives(spark, str(base_dir / "whole"), str(base_dir / "by record"))
    normalized_dir = str(base_dir / "by record")
    return warc.read_records(warc.read_index(spark, normalized_dir), normalized_dir)


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    expected = [
        (7, COPIED, "revisit", 3),
        (3, COPIED, "response", None),
        (3, COPIED, "response", None),
        (None, COPIED, "revisit", 3),
        (4, SMALL, "response", None),
        (5, SMALL, "response", None),
        (6, None, "response", None),
        (None, WARC_LIKE_PAYLOAD, "response", None),
    ]
    url = "http://example.org/\r\nPage-ID: 0"
    rows = [(page_id, url if page_id else None, body) for page_id, body, *_ in expected]
    warc.write_archives(pages(spark, rows), str(tmp_path / "whole"))
    result = collect_multiset(
        warc.resolve_captures(read_warc_records(spark, tmp_path)).drop("url")
    )
    payloads = [
        (page_id, (body or "").encode(), *rest) for page_id, body, *rest in expected
    ]
    assert sorted(result.elements(), key=str) == sorted(
        (
            (page_id, len(body), sha256(body).hexdigest(), *rest)
            for page_id, body, *rest in payloads
        ),
        key=str,
    )


def test_each_record_becomes_one_indexed_gzip_member(spark, tmp_path):
    blocks = [b"", bytes(range(256)) * 50, b"last\r\n\r\n"]
    (tmp_path / "whole").mkdir()
    (tmp_path / "whole/a b%20.warc.gz").write_bytes(
        gzip.compress(b"".join(map(record, blocks)))
    )
    read_warc_records(spark, tmp_path)
    mtimes = {
        file: file.stat().st_mtime_ns for file in (tmp_path / "by record").iterdir()
    }
    rerun_rows = read_warc_records(spark, tmp_path).orderBy("offset").collect()
    assert [bytes(row.payload) for row in rerun_rows] == blocks
    assert rerun_rows[0].headers["note"] == "two lines"
    assert all(file.stat().st_mtime_ns == mtime for file, mtime in mtimes.items())

    (index_path,) = (tmp_path / "by record").glob("*.jsonl")
    for entry, block in zip(
        map(json.loads, index_path.read_text().splitlines()), blocks, strict=True
    ):
        archive = (index_path.parent / entry["archive"]).read_bytes()
        member = archive[entry["offset"] :][: entry["length"]]
        decompressor = zlib.decompressobj(wbits=31)
        assert decompressor.decompress(member) == record(block)
        assert decompressor.eof and not decompressor.unused_data


def test_rewrites_large_record_with_bounded_memory(tmp_path):
    content = record(bytes(64 << 20)) + record(b"next")
    (tmp_path / "whole.gz").write_bytes(gzip.compress(content, 1))
    tracemalloc.start()
    try:
        record_count = warc._rewrite_archive(
            str(tmp_path / "whole.gz"), str(tmp_path), "members.gz"
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert record_count == 2 and peak_bytes < 16 << 20
    assert gzip.decompress((tmp_path / "members.gz").read_bytes()) == content


# Deliberately corrupted archives.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(record(b"abc"))[:-9],
        gzip.compress(record(b"abc")[:-5]),
        gzip.compress(b"<p>"),
    ],
    ids=["stream", "record", "format"],
)
def test_corrupt_archive_fails_without_publishing_output(spark, tmp_path, content):
    (tmp_path / "whole").mkdir()
    (tmp_path / "whole/cut.warc.gz").write_bytes(content)
    with pytest.raises(PythonException):
        read_warc_records(spark, tmp_path)
    assert not list((tmp_path / "by record").glob("[!_]*"))


def test_empty_input_returns_no_records(spark, tmp_path):
    warc.write_archives(pages(spark, []), str(tmp_path / "whole"))
    assert warc.resolve_captures(read_warc_records(spark, tmp_path)).isEmpty()
