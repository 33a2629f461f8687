"""Write, index and read web archives (WARC 1.1).

An archive gzipped as a single stream is not splittable: one task must read it from the start. The
normaliser decompresses it once, rewrites each record as a separate gzip member and lists the
members in a sidecar index. Records can then be fetched by offset and read in parallel.

Archives are streamed on the executors through PyArrow's file systems. The normaliser buffers only
a few megabytes at a time, regardless of record size.
"""

import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain, groupby
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.batches import TARGET_SLICE_BYTES
from duebook.llm.scratch import scratch_tables, materialize_result
from duebook.operators.joins import lookup_join

MIN_REVISIT_BYTES = 100

_RECORD_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_ARCHIVE_SUFFIX = ".warc.gz"
_INDEX_SUFFIX = ".index.jsonl"
_INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, record_id string, url string"
)
_RECORD_SCHEMA = (
    "archive string, offset bigint, headers map<string, string>, payload binary"
)
_RECORD_COLUMNS = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_READ_SPAN_BYTES = 4 << 20
_MAX_LINE_BYTES = 16 << 20
_GZIP_FRAMING = 16 + zlib.MAX_WBITS


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row to a new ``output_dir``, as one whole-file gzip stream per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest
    ``page_id`` becomes a response record and the rest become revisit records. Tied rows are all
    responses, and a row with a null id is never referenced. Null html is written as an empty
    payload; the header for a null id or URL is omitted.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    duplicate_digests = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    with scratch_tables(pages.sparkSession, "warc") as materialize:
        joined_df = lookup_join(
            captures, materialize(duplicate_digests, "repeated"), ["digest"]
        )
        records = joined_df.select(
            _format_record(captured_at or datetime.now(timezone.utc))
        )
        writer = records.write.option("zlib.compress.level", "BEST_SPEED")
        writer.text(output_dir, compression="gzip", lineSep=_RECORD_END)


def normalize_archives(
    spark: SparkSession, source_dir: str, target_dir: str
) -> DataFrame:
    """Rewrite each ``*.gz`` in ``source_dir`` with one gzip member per record and a sidecar index.

    Returns the ``source``, new ``archive`` and number of ``records`` for each archive. Files are
    written atomically under names derived from the source path, and the index is committed last,
    so retries and reruns skip completed archives. A truncated or malformed archive fails the job.
    """

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                name = hashlib.sha256(path.encode()).hexdigest()[:32] + _ARCHIVE_SUFFIX
                count = _count_indexed_records(
                    f"{target_dir}/{name}"
                ) or _rewrite_archive(path, target_dir, name)
                yield pa.record_batch(
                    {"source": [path], "archive": [name], "records": [count]}
                )

    paths = spark.read.load(source_dir, "binaryFile", pathGlobFilter="*.gz").select(
        "path"
    )
    manifest = paths.mapInArrow(
        normalize, "source string, archive string, records bigint"
    )
    return materialize_result(manifest, "normalized-archives")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the ``archive``, ``offset``, ``length``, ``record_id`` and ``url`` of every member."""
    index_glob = f"*{_INDEX_SUFFIX}"
    return spark.read.json(
        archive_dir, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=index_glob
    )


def read_records(index: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records in ``index`` as ``archive``, ``offset``, ``headers`` and ``payload``.

    Filter the index first to read a subset. Header names are lowercased, and the payload of
    an HTTP record is its body as stored.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        records, buffered_bytes = [], 0
        for record in _fetch_records(entries, archive_dir):
            records.append(record)
            buffered_bytes += record["length"] + len(record["payload"])
            if buffered_bytes >= TARGET_SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_COLUMNS)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_COLUMNS)

    return (
        index.select("archive", "offset", "length")
        .repartition(
            _estimate_read_partitions(index),
            "archive",
            F.floor(F.col("offset") / _READ_SPAN_BYTES),
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(fetch, _RECORD_SCHEMA)
    )


def resolve_captures(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``
    and ``url`` for each response or revisit record.

    Sizes and digests are computed from the payload bytes read. A revisit takes them from the
    response it references; they are null if that response is missing from ``records``.
    """
    headers = F.col("headers")
    summaries = records.select(
        headers["page-id"].try_cast("bigint").alias("page_id"),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "holder"
        ),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    is_capture = F.col("record_type").isin("response", "revisit")
    captures = materialize_result(summaries.filter(is_capture), "captures")
    is_response = F.col("record_type") == "response"
    response_metadata = F.min(
        F.struct("page_id", "payload_bytes", "payload_digest")
    ).alias("stored")
    responses = captures.filter(is_response).groupBy("holder").agg(response_metadata)
    return lookup_join(captures, responses, ["holder"]).select(
        "page_id",
        "stored.payload_bytes",
        "stored.payload_digest",
        "record_type",
        F.when(~is_response, F.col("stored.page_id")).alias("refers_to"),
        "url",
    )


def _estimate_read_partitions(index: DataFrame) -> int:
    """Estimate the partition count from the total compressed size of the records.

    Index rows are much smaller than their records, so Spark's own sizing would give too few tasks.
    """
    compressed_bytes = index.agg(F.sum("length")).first()[0] or 0
    return max(
        index.sparkSession.sparkContext.defaultParallelism,
        compressed_bytes // (32 << 20),
    )


def _format_record(captured_at: datetime) -> Column:
    """Serialize a row as a WARC record, excluding the record terminator."""
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    http_header = F.format_string(
        _HTTP_HEADER_TEMPLATE + _RECORD_END, F.length("payload")
    )
    block = F.concat(
        http_header, F.when(is_revisit, "").otherwise(F.col("payload").cast("string"))
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(
            F.coalesce(F.col("page_id").cast("string"), "url")
        ),
        "WARC-Date": F.lit(
            f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.regexp_replace(
            F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"))),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), block)


def _record_id(page_key: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    hex_digest = F.md5(F.concat_ws(" ", page_key.cast("string"), "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _count_indexed_records(archive_path: str) -> int:
    filesystem, fs_path = _resolve_filesystem(archive_path + _INDEX_SUFFIX)
    if not filesystem.get_file_info(fs_path).is_file:
        return 0
    with filesystem.open_input_stream(fs_path) as index:
        return sum(
            chunk.count(b"\n")
            for chunk in iter(lambda: index.read(TARGET_SLICE_BYTES), b"")
        )


def _rewrite_archive(path: str, target_dir: str, name: str) -> int:
    filesystem, fs_path = _resolve_filesystem(path)
    count = offset = 0
    with (
        _atomic_write(f"{target_dir}/{name}{_INDEX_SUFFIX}") as index,
        _atomic_write(f"{target_dir}/{name}") as archive,
        filesystem.open_input_stream(fs_path, compression=None) as compressed_stream,
    ):
        stream = gzip.GzipFile(fileobj=compressed_stream, mode="rb")
        while raw_header := _read_record_header(stream):
            headers = _parse_headers(raw_header)
            body_chunks = _read_record_body(
                stream, int(headers["content-length"]), f"record {count} of {path}"
            )
            length = _write_member(archive, chain([raw_header], body_chunks))
            entry = {
                "archive": name,
                "offset": offset,
                "length": length,
                "record_id": headers.get("warc-record-id"),
                "url": headers.get("warc-target-uri"),
            }
            index.write(json.dumps(entry).encode() + b"\n")
            count, offset = count + 1, offset + length
    return count


def _read_record_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including its trailing blank line, or empty bytes at EOF."""
    lines = []
    while line := stream.readline(_MAX_LINE_BYTES):
        if lines or line.strip():
            lines.append(line)
            if not lines[0].startswith(b"WARC/"):
                raise ValueError(f"a WARC record cannot start with {line[:40]!r}")
            if line == b"\r\n":
                return b"".join(lines)
    if lines:
        raise ValueError("the archive ends inside a record's header")
    return b""


def _read_record_body(
    stream: BinaryIO, size: int, record_label: str
) -> Iterator[bytes]:
    """Yield a content block of ``size`` bytes in chunks, followed by the record terminator."""
    while size > 0 and (chunk := stream.read(min(size, TARGET_SLICE_BYTES))):
        size -= len(chunk)
        yield chunk
    terminator = stream.read(len(_RECORD_END))
    if size or terminator != _RECORD_END.encode():
        raise ValueError(f"{record_label} does not end where its length says")
    yield terminator


def _write_member(archive: BinaryIO, chunks: Iterator[bytes]) -> int:
    """Write ``chunks`` as one gzip member and return its compressed length."""
    compressor = zlib.compressobj(wbits=_GZIP_FRAMING)
    length = sum(archive.write(compressor.compress(chunk)) for chunk in chunks)
    return length + archive.write(compressor.flush())


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _fetch_records(entries: Iterator[dict], archive_dir: str) -> Iterator[dict]:
    blank_line = _RECORD_END.encode()
    for name, members in groupby(entries, lambda entry: entry["archive"]):
        filesystem, fs_path = _resolve_filesystem(f"{archive_dir}/{name}")
        with filesystem.open_input_file(fs_path) as archive:
            buffer, buffer_start = b"", 0
            for entry in members:
                offset, end = entry["offset"], entry["offset"] + entry["length"]
                if end > buffer_start + len(buffer):
                    buffer = archive.read_at(
                        max(entry["length"], TARGET_SLICE_BYTES), offset
                    )
                    buffer_start = offset
                record = gzip.decompress(
                    buffer[offset - buffer_start : end - buffer_start]
                )
                raw_header, _, block = record.removesuffix(blank_line).partition(
                    blank_line
                )
                headers = _parse_headers(raw_header)
                is_http = headers.get("content-type", "").startswith("application/http")
                payload = block.partition(blank_line)[2] if is_http else block
                yield {**entry, "headers": list(headers.items()), "payload": payload}


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file that readers ignore, then rename it to ``path`` on success."""
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_{uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=TARGET_SLICE_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path, which is not URL-encoded, to a PyArrow file system and path."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        path.replace("s3a://", "s3://", 1).replace(" ", "%20")
    )
