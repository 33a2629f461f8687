"""Spreadsheet date parsing and month arithmetic for daily runs.

All functions use dates and ``timestamp_ntz``, so results are independent of the session time zone.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.conditions import ColumnOrName, as_column, first_match
from duebook.functions.numbers import integer_part
from duebook.functions.text import is_blank

# Spreadsheet serial dates count days from this epoch, up to a maximum of 9999-12-31.
SERIAL_EPOCH = "1899-12-30"
MAX_DATE_SERIAL = 2958465

_ISO = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_MONTH_FIRST = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_SERIAL = r"\A[0-9]+(\.[0-9]+)?\z"
_NO_DATE = r"\A(0+(\.0+)?)?\z"


def parse_formatted(column: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse to ``timestamp_ntz`` with the first matching Spark datetime pattern, or return null."""
    # Parse as UTC to avoid daylight-saving gaps in the session time zone.
    utc_text = F.concat(F.trim(column), F.lit(" Z"))
    parsed = F.coalesce(
        *[F.try_to_timestamp(utc_text, F.lit(f"{fmt} X")) for fmt in formats]
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(parsed), epoch)


def parse_timestamp(
    column: ColumnOrName, formats: Sequence[str] = (), strict: bool = False
) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy`` to ``timestamp_ntz``.

    Patterns in ``formats`` are tried first. Blank strings return null. Unparseable strings also
    return null, or fail the job if ``strict`` is set.
    """
    text = F.trim(column)
    iso_text = first_match(
        [
            (text.rlike(_ISO), text),
            (
                text.rlike(_MONTH_FIRST),
                F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2"),
            ),
        ]
    )
    parsed = iso_text.try_cast("timestamp_ntz")
    if formats:
        parsed = F.coalesce(parse_formatted(column, formats), parsed)
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("unreadable date: "), text))
    return F.when(~is_blank(column), F.coalesce(parsed, parse_error))


def parse_mixed_date(column: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse a date in ``formats``, a default format or spreadsheet serial form, or return null."""
    text = F.trim(column)
    serial = integer_part(text)
    serial_date = F.when(
        serial.between(1, MAX_DATE_SERIAL),
        F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial),
    )
    parsed = F.when(text.rlike(_SERIAL), serial_date).otherwise(
        parse_timestamp(column).cast("date")
    )
    return (
        F.coalesce(parse_formatted(column, formats).cast("date"), parsed)
        if formats
        else parsed
    )


def mixed_date_form(column: ColumnOrName) -> Column:
    """Detect the date format: ``serial``, ``iso``, ``month_first``, ``none`` or ``unreadable``."""
    text = F.trim(column)
    return first_match(
        [
            (text.isNull() | text.rlike(_NO_DATE), "none"),
            (parse_mixed_date(column).isNull(), "unreadable"),
            (text.rlike(_SERIAL), "serial"),
            (text.rlike(_ISO), "iso"),
        ],
        "month_first",
    )


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the signed number of days from ``start`` to ``end``, or null if either is null."""
    return F.datediff(end, start)


def days_to_month_end(day: ColumnOrName) -> Column:
    """Return the number of days left in the month after ``day`` (0 on the last day)."""
    return days_between(F.last_day(day), day)


def as_of_date(run_date: ColumnOrName) -> Column:
    """Return the as-of date of a run's extracts: the day before ``run_date``."""
    return F.date_sub(run_date, 1)


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(as_column(day).cast("date"), "month")


def same_month(day: ColumnOrName, other: ColumnOrName) -> Column:
    """Check whether two dates or timestamps are in the same calendar month."""
    return month_start(day) == month_start(other)


def is_31_day_month(day: ColumnOrName) -> Column:
    """Check whether the month of ``day`` has 31 days."""
    return F.dayofmonth(F.last_day(day)) == 31


def override_bounds(run_date: ColumnOrName) -> tuple[Column, Column]:
    """Return the inclusive start and end timestamps of a run's manual override window.

    The window ends at 00:00 on the first month-end date after ``run_date``, so a run on
    the last day of a month also covers the following month.
    """
    end_date = F.last_day(F.date_add(run_date, 1))
    return month_start(run_date).cast("timestamp_ntz"), end_date.cast("timestamp_ntz")
