"""Validate CSV files on the executors and read them as strings using each file's header."""

import csv
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from duebook.errors import InputError
from duebook.functions.conditions import holds, override_when
from duebook.functions.text import empty_to_null
from duebook.sources.sinks import CSV_DIALECT
from duebook.sources.storage import SharedPath

# A null marker that never occurs in the data distinguishes quoted empty fields from missing ones.
_UNUSED_NULL_SENTINEL = (
    "\N{OBJECT REPLACEMENT CHARACTER}null\N{OBJECT REPLACEMENT CHARACTER}"
)
# Match complete fields followed by an unclosed quoted field. Quotes in unquoted fields are literal.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with LF line endings, matching columns to ``schema`` by position.

    Files are splittable only if they have no quoted line breaks and ``multi_line`` is disabled.
    """
    options = {**CSV_DIALECT, "lineSep": "\n", "nullValue": _UNUSED_NULL_SENTINEL}
    return spark.read.schema(schema).options(**options, multiLine=multi_line).csv(paths)


def read_csv_by_header(spark: SparkSession, path: str) -> list[DataFrame]:
    """Return an all-string DataFrame per group of files with the same header and line format.

    By default, Spark applies one header to every file by position and ignores invalid bytes and
    unclosed quotes. A profiling pass finds each file's header, checks for these errors and detects
    multiline fields. Files without multiline fields can be split across tasks.
    """
    files = {
        file.rpartition("/")[2]: file for file in SharedPath(spark, path).data_files()
    }
    if not files:
        raise InputError(f"{path} holds no files")
    profiles = _collect_by_file(
        _profile_files(_read_lines_with_quote_state(spark, list(files.values())))
    )
    for name, file in files.items():
        if name not in profiles or not profiles[name].is_utf8:
            raise InputError(f"{file} is empty or is not UTF-8")
    multi_line_files = [
        file for name, file in files.items() if profiles[name].multi_line
    ]
    quote_states = (
        _collect_by_file(
            _resolve_quote_state(_read_lines_with_quote_state(spark, multi_line_files))
        )
        if multi_line_files
        else {}
    )
    files_by_format = defaultdict(list)
    for name, profile in sorted(profiles.items()):
        if name in quote_states and quote_states[name].ends_in_quotes:
            raise InputError(f"{files[name]} ends inside quotes")
        has_crlf = quote_states.get(name, profile).has_crlf
        files_by_format[profile.header, profile.multi_line, has_crlf].append(
            files[name]
        )
    return [_read_as_text(spark, paths, *fmt) for fmt, paths in files_by_format.items()]


def deduplicate_headers(names: Sequence[str]) -> list[str]:
    """Suffix repeated headers (ignoring case) with their position, leaving the first unchanged."""
    lowercase_names = [name.lower() for name in names]
    return [
        name if lowercase_names.index(lowercase_names[i]) == i else f"{name}#{i + 1}"
        for i, name in enumerate(names)
    ]


def _read_lines_with_quote_state(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read lines, flagging whether each ends inside quotes for both possible starting states."""
    line = F.col("value")
    has_quote = line.contains('"')
    return spark.read.text(files, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "position"
        ),
        line,
        line.endswith("\r").alias("ends_in_cr"),
        (has_quote & line.rlike(_UNCLOSED_QUOTE_PATTERN)).alias("opens"),
        (~has_quote | F.concat(F.lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN)).alias(
            "stays_open"
        ),
    )


def _profile_files(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("file").agg(
        F.make_valid_utf8(F.min_by("value", "position")).alias("header"),
        F.bool_and(F.is_valid_utf8("value")).alias("is_utf8"),
        F.bool_or("opens").alias("multi_line"),
        F.bool_or("ends_in_cr").alias("has_crlf"),
    )


def _resolve_quote_state(lines_df: DataFrame) -> DataFrame:
    """Return whether each file ends inside quotes and whether it has CRLF outside quoted fields.

    Each line preserves the quote state, toggles it, or sets it regardless of the previous state.
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    window = Window.partitionBy("file").orderBy("position")
    toggled = F.col("turned")
    in_quotes = F.col("inside")
    base_state = F.last(
        F.when(opens == stays_open, opens != toggled), ignorenulls=True
    ).over(window)
    return (
        lines_df.filter(opens | ~stays_open | F.col("ends_in_cr"))
        .withColumn("turned", F.count_if(opens & ~stays_open).over(window) % 2 == 1)
        .withColumn("inside", holds(base_state) != toggled)
        .groupBy("file")
        .agg(
            F.max_by(in_quotes, "position").alias("ends_in_quotes"),
            F.bool_or(F.col("ends_in_cr") & ~in_quotes).alias("has_crlf"),
        )
    )


def _collect_by_file(df: DataFrame) -> dict[str, Row]:
    return {unquote(row.file): row for row in df.collect()}


def _read_as_text(
    spark: SparkSession, files: list[str], header: str, multi_line: bool, has_crlf: bool
) -> DataFrame:
    names = deduplicate_headers(
        next(csv.reader([header.removeprefix("\N{BYTE ORDER MARK}")]))
    )
    if not names:
        raise InputError(f"{files[0]} has no header row")
    schema = StructType([StructField(name, StringType()) for name in names])
    df = read_csv(spark, files, schema, multi_line)
    return _strip_carriage_returns(df) if has_crlf else df


def _strip_carriage_returns(df: DataFrame) -> DataFrame:
    """Strip the CR of a CRLF line ending from each record's last field and drop blank lines.

    Spark's own CRLF detection would also rewrite line breaks inside quoted fields.
    """
    positional_df = df.toDF(*[f"cell_{i}" for i in range(len(df.columns))])
    cols = [F.col(name) for name in positional_df.columns]

    def strip_cr(i: int) -> Column:
        ends_line = (
            cols[i].endswith("\r") & F.coalesce(*cols[i + 1 :], F.lit(None)).isNull()
        )
        stripped = empty_to_null(F.left(cols[i], F.length(cols[i]) - 1))
        return override_when(cols[i], [(ends_line, stripped)])

    cleaned_cols = [strip_cr(i) for i in range(len(cols))]
    is_blank_line = cols[0].isNotNull() & cleaned_cols[0].isNull()
    return positional_df.filter(~is_blank_line).select(cleaned_cols).toDF(*df.columns)
