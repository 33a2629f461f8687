"""Helpers for null handling and ordered CASE WHEN rules."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Rule = tuple[Column, Any]


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column if needed, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def fill_null(column: ColumnOrName, value: Any) -> Column:
    """Replace nulls with the literal ``value``."""
    return F.coalesce(column, F.lit(value))


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so it is safe to negate."""
    return fill_null(condition, False)


def first_match(rules: Sequence[Rule], default: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default``."""
    case_expr = F.when(*rules[0])
    for condition, value in rules[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def override_when(base: ColumnOrName, rules: Sequence[Rule]) -> Column:
    """Override ``base`` with ``(condition, value)`` rules; later rules take precedence."""
    return first_match(rules[::-1], as_column(base))
