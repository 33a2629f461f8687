"""String predicates and normalization for ids, flags, payment modes and narrations."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.conditions import ColumnOrName, as_column, fill_null, holds

# Source feed values for a post-dated cheque, a bank mandate and a true cash-in-hand flag.
CHEQUE_MODE = "pdc"
MANDATE_MODE = "nach"
TRUE_FLAG = "yes"


def normalize_id(column: ColumnOrName, strip: bool = False) -> Column:
    """Convert an id to an uppercase string, trimming spaces if ``strip`` is set."""
    text = as_column(column).cast("string")
    return F.upper(F.trim(text) if strip else text)


def equals_ci(column: ColumnOrName, value: str) -> Column:
    """Check for case-insensitive equality without trimming whitespace."""
    return F.lower(column) == value.lower()


def contains_ci(column: ColumnOrName, value: str) -> Column:
    """Check whether a string contains ``value``, ignoring case; return false for null."""
    return holds(F.lower(column).contains(value.lower()))


def is_blank(column: ColumnOrName) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return fill_null(F.trim(column), "") == ""


def empty_to_null(column: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(column, F.lit(""))


def says_yes(flag: ColumnOrName) -> Column:
    """Check whether a cash-in-hand flag equals ``yes``, ignoring case. ``Y`` does not match."""
    return holds(equals_ci(flag, TRUE_FLAG))


def is_auto_debit(mode: ColumnOrName) -> Column:
    """Check whether a payment mode is a post-dated cheque or any type of bank mandate."""
    return holds(equals_ci(mode, CHEQUE_MODE)) | contains_ci(mode, MANDATE_MODE)


def tidy_mode(mode: ColumnOrName) -> Column:
    """Trim and lowercase a payment mode for grouping; null or blank becomes ``unknown``."""
    return fill_null(empty_to_null(F.lower(F.trim(mode))), "unknown")


def wording(narration: ColumnOrName) -> Column:
    """Normalize a narration to a template: lowercase ASCII letters and mask numbers with ``#``."""
    masked = F.regexp_replace(narration, "[0-9]+", "#")
    return F.translate(masked, string.ascii_uppercase, string.ascii_lowercase)


def file_suffix(path: ColumnOrName) -> Column:
    """Return the extension after the last dot in a path, or an empty string if there is no dot."""
    return F.regexp_extract(path, r"\.([^.]*)\z", 1)
