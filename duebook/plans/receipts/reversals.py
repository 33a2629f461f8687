"""LIFO matching of reversals to their original receipts.

A loan's receipts of the same amount form a stack: a receipt pushes and a reversal pops. Once each
event is assigned its stack height, a reversal matches the previous event at the same height. This
reduces matching to a running total and two windows, none of which partitions by loan alone.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.conditions import first_match, holds
from duebook.functions.text import equals_ci
from duebook.operators.columns import require_columns, union_feeds
from duebook.operators.joins import semi_join, lookup_join, repeat_rows
from duebook.operators.ordering import with_running_total
from duebook.operators.payments import RECEIPT_EVENT, REVERSAL_EVENT
from duebook.operators.runs import LOAN_KEY
from duebook.sources.tables import read_table
from duebook.workspace import materialize

MATCHED = "matched"
ALREADY_REVERSED = "already_reversed"
NO_RECEIPT = "no_receipt"

_STACK_KEY = (*LOAN_KEY, "worth")
_EVENT_KEY = (*_STACK_KEY, "posted_at", "is_reversal", "amount")


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each hybrid feed reversal to its original receipt, which the report still counts."""
    return match_reversals(read_table(spark, data_dir, "hybrid_events"))


def match_reversals(hybrid: DataFrame) -> DataFrame:
    """Return one row per distinct reversal, with its matched receipt's timestamp and a verdict.

    In posting order, each reversal matches the latest unmatched receipt with the same run, loan and
    absolute amount posted at or before it. Timestamp ties are broken in favour of negative
    reversals. The verdict is ``already_reversed`` if all candidate receipts are already matched,
    and ``no_receipt`` if there are none or the reversal lacks an id, amount or timestamp.
    """
    events = materialize(_count_distinct_events(hybrid), "reversal-events")
    first_receipts = (
        events.filter(~F.col("is_reversal"))
        .groupBy(*_STACK_KEY)
        .agg(F.min("posted_at").alias("first_receipt_at"))
    )
    paired = lookup_join(
        _pair_with_receipts(_with_stack_height(events.filter(_is_matchable()))),
        first_receipts,
        _STACK_KEY,
    )
    unmatchable = repeat_rows(events.filter(~_is_matchable()), "count")
    verdict_rules = [
        (F.col("receipt_at").isNotNull(), MATCHED),
        (F.col("first_receipt_at") <= F.col("posted_at"), ALREADY_REVERSED),
    ]
    return union_feeds(paired, unmatchable).select(
        *LOAN_KEY,
        "amount",
        F.col("posted_at").alias("reversed_at"),
        "receipt_at",
        first_match(verdict_rules, NO_RECEIPT).alias("verdict"),
    )


def _is_matchable() -> Column:
    has_required_fields = (
        F.col("contract_id").isNotNull() & F.col("posted_at").isNotNull()
    )
    return has_required_fields & holds(F.col("amount") != 0)


def _count_distinct_events(hybrid: DataFrame) -> DataFrame:
    """Return reversals and candidate receipts with a ``count`` of distinct rows per event key.

    Rows are deduplicated by their SHA-256 hash to avoid shuffling narrations.
    """
    df = require_columns(hybrid, [*LOAN_KEY, "event_type", "amount", "posted_at"])
    row_json = F.to_json(F.array(*[df[name].cast("string") for name in df.columns]))
    is_reversal = equals_ci("event_type", REVERSAL_EVENT)
    is_receipt = (
        equals_ci("event_type", RECEIPT_EVENT) & (F.col("amount") > 0) & _is_matchable()
    )
    events = df.withColumns(
        {
            "worth": F.abs("amount"),
            "is_reversal": is_reversal,
            "row": F.unhex(F.sha2(row_json, 256)),
        }
    )
    reversals = events.filter(is_reversal).select(*_EVENT_KEY, "row")
    receipts = semi_join(
        events.filter(is_receipt).select(*_EVENT_KEY, "row"), reversals, _STACK_KEY
    )
    return union_feeds(reversals, receipts).distinct().groupBy(*_EVENT_KEY).count()


def _with_stack_height(events: DataFrame) -> DataFrame:
    """Expand to one row per event, with its ``hour`` and the stack ``height`` it pushes or pops.

    The height can be negative: a reversal at a new minimum has no previous event to match.
    """
    hour = F.col("posted_at").cast("string").substr(1, len("yyyy-MM-dd HH"))
    sort_key = F.struct("posted_at", "is_reversal", "amount")
    delta = F.when(F.col("is_reversal"), -F.col("count")).otherwise(F.col("count"))
    running_totals = with_running_total(
        events, _STACK_KEY, hour, sort_key, delta, "left"
    )
    height = F.least("left", F.col("left") - delta) + F.col("copy")
    expanded = repeat_rows(
        running_totals.withColumn("copies", F.col("count")), "copies", number="copy"
    )
    return expanded.select(*_EVENT_KEY, hour.alias("hour"), height.alias("height"))


def _pair_with_receipts(events: DataFrame) -> DataFrame:
    """Return reversals with ``receipt_at``, the timestamp of the previous event at the same height.

    Events are matched within each hour first, which leaves at most two per height and hour.
    """
    base_window = Window.orderBy("posted_at", "is_reversal")
    hourly_window = base_window.partitionBy(*_STACK_KEY, "height", "hour")
    cross_hour_window = base_window.partitionBy(*_STACK_KEY, "height")
    prev_ts = F.lag("posted_at")
    next_ts = F.lead("posted_at")
    is_reversal = F.col("is_reversal")
    match_ts = F.when(is_reversal, prev_ts.over(hourly_window)).otherwise(
        next_ts.over(hourly_window)
    )
    hourly = events.withColumn("partner_at", match_ts)
    is_matched = F.isnotnull("partner_at")
    cross_hour = hourly.filter(~is_matched).withColumn(
        "partner_at", prev_ts.over(cross_hour_window)
    )
    reversals = union_feeds(hourly.filter(is_matched), cross_hour).filter(is_reversal)
    return reversals.select(*_EVENT_KEY, F.col("partner_at").alias("receipt_at"))
