"""Decode a table of binary files into typed rows and a validation result per file.

Workbooks and CSV files with quoted line breaks are not splittable, so parallelism is per file.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from duebook.functions.conditions import first_match
from duebook.functions.text import file_suffix
from duebook.operators.columns import require_columns
from duebook.operators.joins import lookup_join
from duebook.sources import decoding
from duebook.sources.cells import parse_cell
from duebook.sources.layouts import Feed, Layout
from duebook.workspace import materialize

UNKNOWN_FEED = "unknown_feed"
BAD_SUFFIX = "bad_suffix"
UPLOAD_ID_COLUMNS = ("file_id", "run_date", "feed", "file_path")

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(decoding)


@dataclass(frozen=True)
class DecodedFiles:
    """Rows and validation results for a set of files, decoded once and shared by all consumers."""

    feeds: Mapping[str, Feed]
    identity: Sequence[str]
    records: DataFrame
    left_out: DataFrame | None = None

    def verdicts(self) -> DataFrame:
        """Return each file's ``verdict`` and, if it is ``ok``, its ``data_rows`` count."""
        return _extract_verdicts(self.records, self.identity)

    def rejected(self) -> DataFrame:
        """Return the files that failed validation, with the ``reason``."""
        failed_df = self.verdicts().filter(F.col("verdict") != decoding.OK)
        return failed_df.select(*self.identity, F.col("verdict").alias("reason"))

    def without(self, excluded_df: DataFrame) -> "DecodedFiles":
        """Return a copy that omits rows of the given files, which must include all invalid ones."""
        return replace(self, left_out=excluded_df)

    def texts(self, feed: str, sheet_no: int = 0) -> DataFrame:
        """Return one sheet's rows from a feed's valid files, with cells as strings in ``raw``."""
        schema = self.feeds[feed].layouts[sheet_no].schema
        cells = [F.col("cells")[index].alias(name) for index, name in enumerate(schema)]
        sheet_df = self.records.filter(
            (F.col("feed") == feed) & (F.col("sheet_no") == sheet_no)
        )
        # A file can fail validation after some of its rows have already been decoded.
        file_key = self.identity[:1]
        excluded_df = self.rejected() if self.left_out is None else self.left_out
        return lookup_join(
            sheet_df, excluded_df.select(*file_key), file_key, "left_anti"
        ).select(*self.identity, "sheet_name", "row_no", F.struct(*cells).alias("raw"))

    def rows(self, feed: str, sheet_no: int = 0) -> DataFrame:
        """Return :meth:`texts` with an added typed column for each cell."""
        schema = self.feeds[feed].layouts[sheet_no].schema
        typed_cols = {
            name: parse_cell(F.col("raw")[name], dtype)
            for name, dtype in schema.items()
        }
        return self.texts(feed, sheet_no).withColumns(typed_cols)

    def sheets(self) -> Iterator[tuple[Layout, DataFrame]]:
        """Yield the layout and :meth:`texts` for every sheet of every feed."""
        for name, feed in self.feeds.items():
            for sheet_no, layout in enumerate(feed.layouts):
                yield layout, self.texts(name, sheet_no)


def decode_files(
    files: DataFrame,
    feeds: Mapping[str, Feed],
    id_cols: Sequence[str] = UPLOAD_ID_COLUMNS,
    num_partitions: int | None = None,
) -> DecodedFiles:
    """Decode the files of the given feeds.

    ``files`` must have ``feed``, ``file_path`` and ``content`` columns. ``id_cols`` are copied to
    every decoded record; they must start with a unique file key and include ``feed``. Records are
    partitioned by feed, so reading one feed does not scan the others.

    ``num_partitions`` defaults to one per input file, with a minimum of one per core.
    """
    feed_files = files.filter(F.col("feed").isin(*feeds))
    partition_by = ["feed"] if len(feeds) > 1 else []
    records = materialize(
        _decode_records(feed_files, feeds, id_cols, num_partitions),
        "decoded",
        partition_by,
    )
    return DecodedFiles(feeds, id_cols, records)


def validate_files(
    files: DataFrame, feeds: Mapping[str, Feed], id_cols: Sequence[str]
) -> DataFrame:
    """Return every file's validation result, regardless of feed, without materializing its rows."""
    return _extract_verdicts(_decode_records(files, feeds, id_cols), id_cols)


def _decode_records(
    files: DataFrame,
    feeds: Mapping[str, Feed],
    id_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Decode in one scan, nulling the content of files with an unknown feed or invalid suffix."""
    files = require_columns(files, [*id_cols, "feed", "file_path", "content"])
    feed = F.col("feed")
    suffix = file_suffix("file_path")
    rejection_reason = first_match(
        [
            (feed == name, F.when(~suffix.isin(*spec.suffixes), BAD_SUFFIX))
            for name, spec in feeds.items()
        ],
        UNKNOWN_FEED,
    )

    # Decoding costs far more per byte than shuffling, so repartition first to balance the load.
    num_partitions = num_partitions or len(files.inputFiles())
    num_tasks = max(files.sparkSession.sparkContext.defaultParallelism, num_partitions)
    input_df = files.select(
        F.struct(*id_cols).alias("file"),
        feed,
        suffix.alias("suffix"),
        rejection_reason.alias("refusal"),
        F.when(rejection_reason.isNull(), F.col("content")).alias("content"),
    ).repartition(num_tasks, F.col("file")[id_cols[0]])
    schema = (
        input_df.select("file")
        .schema.add("verdict", "string")
        .add("sheet_no", "integer")
        .add("sheet_name", "string")
        .add("row_no", "integer")
        .add("cells", ArrayType(StringType()))
    )
    requests = {
        name: [layout.request for layout in spec.layouts]
        for name, spec in feeds.items()
    }
    decoded_df = input_df.mapInArrow(partial(decoding.decode_batches, requests), schema)
    return decoded_df.select("file.*", *schema.names[1:])


def _extract_verdicts(records: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    row_count = F.when(F.col("verdict") == decoding.OK, F.col("row_no").cast("bigint"))
    trailer_records = records.filter(F.col("verdict").isNotNull())
    return trailer_records.select(*id_cols, "verdict", row_count.alias("data_rows"))
