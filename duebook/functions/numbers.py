"""Parsing of manually entered numbers and exact decimal arithmetic for monetary amounts."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.conditions import ColumnOrName, as_column, fill_null

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

# Spark casts also accept exponents, tabs and "NaN", which are not valid numbers in these sheets.
_PLAIN_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_WITH_EXPONENT = r"\A[+-]?[0-9]+(\.[0-9]+)?[Ee][+-]?[0-9]+\z"


def to_number(column: ColumnOrName, strip_commas: bool = True) -> Column:
    """Parse a string as ``MONEY``, rounding half away from zero; return null if invalid."""
    text = F.trim(F.replace(column, F.lit(",")) if strip_commas else column)
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(MONEY))


def to_whole_days(column: ColumnOrName) -> Column:
    """Parse a day count, truncating toward zero; return null on invalid input or overflow."""
    text = F.trim(column)
    return F.when(text.rlike(_PLAIN_NUMBER), integer_part(text))


def expand_scientific_notation(text: Column) -> Column:
    """Expand values like ``1.25E7`` to at most 12 decimal places; leave other strings unchanged."""
    fixed_point = F.format_string("%.12f", text.try_cast("double"))
    trimmed = F.regexp_replace(fixed_point, r"\.?0+\z", "")
    return F.when(text.rlike(_WITH_EXPONENT), trimmed).otherwise(text)


def integer_part(number_text: Column) -> Column:
    """Extract the integer part of a numeric string without casting to floating point."""
    return F.substring_index(number_text, ".", 1).try_cast("int")


def null_safe_sum(*columns: ColumnOrName) -> Column:
    """Sum columns row-wise, treating nulls as 0."""
    return reduce(add, [fill_null(column, 0) for column in columns])


def money_total(
    column: ColumnOrName, condition: Column | None = None, dtype: str = MONEY_TOTAL
) -> Column:
    """Sum a column over a group, optionally filtered by ``condition``; return 0 if empty."""
    amounts = (
        as_column(column) if condition is None else F.when(condition, as_column(column))
    )
    return fill_null(F.sum(amounts), 0).cast(dtype)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def clamp(column: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp values to ``[low, high]``; nulls become ``low``."""
    return F.least(F.greatest(column, F.lit(low)), F.lit(high))
