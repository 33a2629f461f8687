"""Read a feed from a single file or a directory.

Columns are matched by header, never by position. Unlike branch upload ingestion, these readers
are for runs that require complete input. An invalid file fails the job, as does an unparseable
cell in one of the layout's ``vital`` columns. With ``keep_raw``, such cells become null instead
and each row keeps its original text in ``raw`` for validation by :class:`CellValidator`.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.errors import InputError, UnknownSuffixError
from duebook.functions.numbers import expand_scientific_notation
from duebook.operators.columns import (
    lowercase_headers,
    project_columns,
    snake_case,
    snake_case_headers,
    union_feeds,
)
from duebook.policy import STANDARD_POLICY, Policy
from duebook.sources.cells import QUARANTINED, CellValidator, parse_cell
from duebook.sources.csv_files import read_csv_by_header, deduplicate_headers
from duebook.sources.layouts import Feed, HeaderMatch, Layout
from duebook.sources.parquet import read_common_columns
from duebook.sources.uploads import decode_files


def scan_by_extension(
    spark: SparkSession,
    path: str,
    layout: Layout,
    policy: Policy = STANDARD_POLICY,
    keep_raw: bool = False,
) -> DataFrame:
    """Read a feed, choosing the reader by the case-sensitive extension of ``path``.

    All readers treat the policy's ``null_tokens`` as null and accept its ``date_formats``.
    """
    readers = {"csv": scan_csv, "parquet": scan_parquet, "xlsx": scan_workbooks}
    _, dot, suffix = path.rpartition(".")
    if not dot or suffix not in readers:
        raise UnknownSuffixError(f"{path} does not end in one of {sorted(readers)}")
    return readers[suffix](spark, path, layout, policy, keep_raw)


def scan_csv(
    spark: SparkSession,
    path: str,
    layout: Layout,
    policy: Policy = STANDARD_POLICY,
    keep_raw: bool = False,
) -> DataFrame:
    """Read a CSV feed whose column order may differ between files."""
    dfs = [_select_by_header(df, layout) for df in read_csv_by_header(spark, path)]
    return _cast_columns(union_feeds(*dfs), layout, policy, keep_raw)


def scan_parquet(
    spark: SparkSession,
    path: str,
    layout: Layout,
    policy: Policy = STANDARD_POLICY,
    keep_raw: bool = False,
) -> DataFrame:
    """Read a Parquet feed with string or typed columns named after the source headers."""
    df = _select_by_header(read_common_columns(spark, path), layout)
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return _cast_columns(df, layout, policy, keep_raw, float_cols)


def scan_workbooks(
    spark: SparkSession,
    path: str,
    layout: Layout,
    policy: Policy = STANDARD_POLICY,
    keep_raw: bool = False,
) -> DataFrame:
    """Read the layout's sheet from every xlsx workbook at a file path, directory or glob."""
    df = spark.read.format("binaryFile").load(path)
    files_df = df.select(
        F.col("path").alias("file_path"), F.lit("sheet").alias("feed"), "content"
    )
    feeds = {"sheet": Feed(("xlsx",), (layout,))}
    # The scan bin-packs workbooks by size, so small ones share a task and a decoded output file.
    decoded = decode_files(
        files_df, feeds, ["file_path", "feed"], df.rdd.getNumPartitions()
    )
    if rejected := decoded.rejected().first():
        raise InputError(f"{rejected.file_path}: {rejected.reason}")
    float_cols = [
        name
        for name, dtype in layout.schema.items()
        if dtype != "string" or name == "cih_amt"
    ]
    return _cast_columns(
        decoded.rows("sheet").select("raw.*"), layout, policy, keep_raw, float_cols
    )


def scan_control_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained sheet's CSV export as raw strings, with blank cells as ``''``."""
    return union_feeds(*read_csv_by_header(spark, path)).fillna("")


def _select_by_header(df: DataFrame, layout: Layout) -> DataFrame:
    """Select the layout's columns by source header and rename them to match its schema."""
    headers = list(layout.headers)
    if layout.match is HeaderMatch.ANY_CASE:
        df, headers = lowercase_headers(df), [header.lower() for header in headers]
    elif layout.match is HeaderMatch.SNAKE_CASE:
        df, headers = snake_case_headers(df), [snake_case(header) for header in headers]
    unique_headers_df = df.toDF(*deduplicate_headers(df.columns))
    return project_columns(unique_headers_df, headers).toDF(*layout.schema)


def _cast_columns(
    df: DataFrame,
    layout: Layout,
    policy: Policy,
    keep_raw: bool,
    float_cols: Collection[str] = (),
) -> DataFrame:
    """Cast columns to the layout's types, expanding scientific notation in ``float_cols``.

    Parse errors in manually maintained sheets never fail the read, since the run quarantines
    their undated entries.
    """
    validator = CellValidator(layout, policy)

    def cast_to_string(name: str, source_type: str) -> Column:
        text = F.col(name).cast("string")
        if source_type.startswith("timestamp"):
            text = F.substring_index(text, ".", 1)
        return (expand_scientific_notation(text) if name in float_cols else text).alias(
            name
        )

    def parse_column(name: str, source_type: str) -> Column:
        if source_type == layout.schema[name] != "string":
            return F.col(name)
        value = parse_cell(validator.cleaned(name), layout.schema[name])
        if keep_raw or layout.hand_kept or name not in layout.vital:
            return value
        parse_error = F.raise_error(validator.complaint(name))
        return F.coalesce(
            value, F.when(validator.outcome(name) == QUARANTINED, parse_error)
        )

    raw_df = df.withColumn(
        "raw", F.struct(*[cast_to_string(*column) for column in df.dtypes])
    )
    typed_df = raw_df.withColumns(
        {name: parse_column(name, dtype) for name, dtype in df.dtypes}
    )
    return typed_df if keep_raw else typed_df.drop("raw")
