"""Delinquency buckets: 30-day bands of days past due (DPD)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.conditions import ColumnOrName, as_column

# The lender's bucket labels, from least to most delinquent. A label's index is its bucket number.
BUCKET_LABELS = (
    "0=CURRENT",
    "A=1-30",
    "B=31-60",
    "C=61-90",
    "D=91-120",
    "E=121-150",
    "F=151-180",
    "G=180+",
)
CURRENT_LABEL, FIRST_LATE_LABEL = BUCKET_LABELS[:2]

# Restructured loans get this label regardless of days past due.
RESTRUCTURED_LABEL = "H=OTR"

WORST_BUCKET = len(BUCKET_LABELS) - 1
BUCKET_DAYS = 30
BUCKET_UPPER_BOUNDS = tuple(BUCKET_DAYS * bucket for bucket in range(1, WORST_BUCKET))


def bucket_number(days: ColumnOrName) -> Column:
    """Map days past due to a bucket number (0 to 7), or null if ``days`` is negative or null."""
    days = as_column(days)
    return F.when(
        days >= 0, F.least(F.ceil(days / BUCKET_DAYS), F.lit(WORST_BUCKET))
    ).cast("int")


def bucket_or_current(days: ColumnOrName) -> Column:
    """Like :func:`bucket_number`, but treat negative DPD (paid in advance) as current."""
    return F.when(as_column(days) < 0, 0).otherwise(bucket_number(days))


def dpd_bucket(days: ColumnOrName) -> Column:
    """Map days past due to a bucket label, or null if ``days`` is negative or null."""
    return F.get(F.lit(list(BUCKET_LABELS)), bucket_number(days))


def bucket_ordinal(label: ColumnOrName) -> Column:
    """Map a bucket label to its number, or null for other values such as the restructured label."""
    position = F.array_position(F.lit(list(BUCKET_LABELS)), as_column(label))
    return (F.nullif(position, F.lit(0)) - 1).cast("int")
