"""Read Parquet directories without assuming that all files have the same columns."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
)

from duebook.errors import MissingColumnsError

# SQL literals, by type, that fall outside the range of real data.
_SENTINEL_VALUES = {
    "string": "'\U0010ffff'",
    "tinyint": "-128",
    "smallint": "-32768",
    "int": "-2147483648",
    "bigint": "-9223372036854775807",
    "float": "-1E38",
    "double": "-1E308",
    "date": "'9999-12-30'",
    "timestamp": "'9999-12-30'",
    "timestamp_ntz": "'9999-12-30'",
}


def read_common_columns(
    spark: SparkSession, path: str, run_dates: Sequence[date] | None = None
) -> DataFrame:
    """Read a Parquet path, dropping columns missing from any file with rows for ``run_dates``.

    Spark infers the schema from one file and fills columns missing from other files with null.
    Dropping such a column instead makes the first operator that needs it fail.
    """
    df = spark.read.parquet(path)
    if len(df._jdf.inputFiles()) < 2:
        return df
    common_cols = {name.lower() for name in df.columns}
    for (file,) in _find_files_with_sentinels(
        spark, path, df.schema, run_dates
    ).collect():
        common_cols &= {
            name.lower() for name in _read_file_columns(spark, path, unquote(file))
        }
    return df.drop(*[name for name in df.columns if name.lower() not in common_cols])


def require_columns_in_every_file(
    spark: SparkSession, path: str, schema: StructType
) -> None:
    """Check that every non-empty file has the string, numeric and datetime columns of ``schema``.

    Raises :class:`MissingColumnsError` with the path of the first file that fails the check.
    """
    for (file,) in _find_files_with_sentinels(
        spark, path, schema, None
    ).toLocalIterator():
        file_cols = [
            name.lower() for name in _read_file_columns(spark, path, unquote(file))
        ]
        if missing := [name for name in schema.names if name.lower() not in file_cols]:
            raise MissingColumnsError(missing, file_cols, unquote(file))


def _find_files_with_sentinels(
    spark: SparkSession, path: str, schema: StructType, run_dates: Sequence[date] | None
) -> DataFrame:
    """Find files that may lack columns by using sentinels as the defaults for missing columns.

    Footer statistics rule out sentinels in complete files, so executors skip their data.
    Spark ignores statistics for ``timestamp_ntz`` columns, so those are scanned separately.
    """
    sentinels = {
        field.name: sql for field in schema if (sql := _sentinel_sql(field.dataType))
    }
    probe_fields = [
        StructField(name, schema[name].dataType, metadata={"EXISTS_DEFAULT": sql})
        for name, sql in sentinels.items()
    ]
    df = spark.read.schema(StructType(probe_fields)).parquet(path)
    is_missing = {
        name: F.col(f"`{name}`") == F.expr(sql) for name, sql in sentinels.items()
    }
    if run_dates is not None and "run_date" in is_missing:
        df = df.filter(
            F.col("run_date").try_cast("date").isin(*run_dates) | is_missing["run_date"]
        )
    data_cols = set(is_missing) - _get_partition_columns(df)
    ntz_cols = {
        name
        for name in data_cols
        if isinstance(schema[name].dataType, TimestampNTZType)
    }

    def find_files_missing(names: set[str]) -> DataFrame:
        any_missing = reduce(
            or_, [is_missing[name] for name in sorted(names)], F.lit(False)
        )
        return df.filter(any_missing).select("_metadata.file_path")

    return (
        find_files_missing(data_cols - ntz_cols)
        .union(find_files_missing(ntz_cols))
        .distinct()
    )


def _get_partition_columns(df: DataFrame) -> set[str]:
    """Return the partition columns, which block predicate pushdown if ORed with data columns."""
    files = df._jdf.inputFiles()
    directories = files[0].split("/")[:-1] if len(files) else []
    return {
        directory.partition("=")[0] for directory in directories if "=" in directory
    }


def _sentinel_sql(dtype: DataType) -> str | None:
    name = dtype.simpleString()
    if isinstance(dtype, DecimalType):
        return f"CAST('-0{'9' * (dtype.precision - dtype.scale)}.{'9' * dtype.scale}' AS {name})"
    return (
        f"CAST({_SENTINEL_VALUES[name]} AS {name})"
        if name in _SENTINEL_VALUES
        else None
    )


def _read_file_columns(spark: SparkSession, base_path: str, file: str) -> list[str]:
    return spark.read.option("basePath", base_path).parquet(file).columns
