"""Column operations that raise an error where Spark would silently ignore a missing column."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.errors import MissingColumnsError
from duebook.functions.text import equals_ci


def snake_case(header: str) -> str:
    """Trim and lower-case a header and replace each space with ``_``, preserving punctuation."""
    return header.strip(" ").lower().replace(" ", "_")


def lowercase_headers(rows: DataFrame) -> DataFrame:
    """Lower-case every column name, preserving spaces."""
    return rows.toDF(*[name.lower() for name in rows.columns])


def snake_case_headers(rows: DataFrame) -> DataFrame:
    """Apply :func:`snake_case` to every column name."""
    return rows.toDF(*[snake_case(name) for name in rows.columns])


def require_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``rows`` unchanged, or raise ``MissingColumnsError`` listing all missing columns."""
    available = rows.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise MissingColumnsError(missing, available)
    return rows


def project_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns in order by their literal names, which may contain dots and spaces."""
    quoted = ["`" + name.replace("`", "``") + "`" for name in names]
    return require_columns(rows, names).select(*quoted)


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the given columns, all of which must exist."""
    return require_columns(rows, names).drop(*names)


def rename_columns(
    rows: DataFrame, mapping: Mapping[str, str] | None = None, prefix: str = ""
) -> DataFrame:
    """Rename the columns in ``mapping``, which must exist, then prepend ``prefix`` to all names."""
    mapping = mapping or {}
    names = require_columns(rows, mapping).columns
    return rows.toDF(*[prefix + mapping.get(name, name) for name in names])


def derive_columns(rows: DataFrame, values: Mapping[str, Column | object]) -> DataFrame:
    """Add or replace columns in one step, each from an expression or a Python literal."""
    return rows.withColumns({name: F.lit(value) for name, value in values.items()})


def ensure_column(rows: DataFrame, name: str, dtype: str) -> DataFrame:
    """Add a null column of type ``dtype`` if the column does not already exist."""
    return (
        rows if name in rows.columns else rows.withColumn(name, F.lit(None).cast(dtype))
    )


def filter_equals_ci(rows: DataFrame, name: str, value: str) -> DataFrame:
    """Keep rows whose untrimmed column equals ``value`` case-insensitively; nulls never match."""
    return require_columns(rows, [name]).filter(equals_ci(name, value))


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), feeds
    )
