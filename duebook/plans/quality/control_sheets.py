"""Validate the manual control sheets, where invalid entries otherwise silently fail to match."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.errors import UnreadableDatesError
from duebook.functions.conditions import fill_null, first_match
from duebook.functions.dates import override_bounds, parse_timestamp
from duebook.functions.text import is_blank, normalize_id
from duebook.operators.adjustments import REMOVAL_SHEET
from duebook.operators.columns import project_columns, union_feeds
from duebook.operators.joins import distinct_keys, lookup_join, flag_matching_keys
from duebook.operators.matching import find_one_edit_matches
from duebook.sources.sinks import quarantine
from duebook.sources.tables import read_tables
from duebook.workspace import new_scratch_path

MONTH_END_RUN = date(2024, 6, 30)


def union_sheet_entries(overrides: DataFrame, removals: DataFrame) -> DataFrame:
    """Union the three control sheets into ``sheet``, ``contract_id`` and ``raw_date`` columns."""
    columns = ("sheet", "contract_id", "raw_date")
    removals = removals.withColumn("sheet", F.lit(REMOVAL_SHEET))
    return union_feeds(
        project_columns(overrides, ["sheet", "contract_id", "override_date"]).toDF(
            *columns
        ),
        project_columns(removals, ["sheet", "contract_id", "cih_date"]).toDF(*columns),
    )


def diagnose_unmatched_ids(entries: DataFrame, prior: DataFrame) -> DataFrame:
    """Classify the entered ids that match no known contract, and suggest likely corrections."""
    known_ids = distinct_keys(prior, ["contract_id"])
    unmatched = (
        entries.dropna(subset=["contract_id"])
        .groupBy("contract_id")
        .agg(F.count("*").alias("entries"))
        .join(known_ids, "contract_id", "left_anti")
        .withColumn("cleaned", normalize_id("contract_id", strip=True))
    )
    fuzzy_matches = (
        find_one_edit_matches(unmatched.select("cleaned"), known_ids)
        .groupBy(F.col("typed").alias("cleaned"))
        .agg(F.count("*").alias("near_ids"), F.min("known").alias("first_near_id"))
    )
    flagged = flag_matching_keys(
        unmatched, known_ids.toDF("cleaned"), ["cleaned"], "is_known"
    )
    is_empty = F.col("cleaned") == ""
    is_known = F.col("is_known")
    fuzzy_match_count = fill_null("near_ids", 0)
    diagnosis_rules = [
        (is_empty, "blank"),
        (is_known, "case_or_space"),
        (fuzzy_match_count > 0, "typo"),
    ]
    suggestion = first_match(
        [(is_empty, None), (is_known, F.col("cleaned"))], F.col("first_near_id")
    )
    return lookup_join(flagged, fuzzy_matches, ["cleaned"]).select(
        F.col("contract_id").alias("typed_id"),
        "entries",
        first_match(diagnosis_rules, "unknown").alias("diagnosis"),
        first_match([(is_empty, 0), (is_known, 1)], fuzzy_match_count).alias(
            "candidates"
        ),
        suggestion.alias("suggested_id"),
    )


def unmatched_override_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched contract ids on the control sheets, and suggest likely corrections."""
    overrides, removals, prior = read_tables(
        spark, data_dir, "manual_overrides", "cih_removals", "prior_report"
    )
    return diagnose_unmatched_ids(union_sheet_entries(overrides, removals), prior)


def override_date_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = MONTH_END_RUN,
    strict: bool = False,
) -> DataFrame:
    """Parse each control-sheet entry's date and check it against the run's override window.

    Entries with unparseable dates are quarantined for correction. With ``strict`` they also fail
    the job, so that a run cannot proceed without them.
    """
    entries = union_sheet_entries(
        *read_tables(spark, data_dir, "manual_overrides", "cih_removals")
    )
    parsed_at = F.col("parsed_at")
    date_status = first_match(
        [
            (is_blank("raw_date"), "blank"),
            (parsed_at.isNull(), "unreadable"),
            (parsed_at.between(*override_bounds(F.lit(run_date))), "in_window"),
        ],
        "out_of_window",
    )
    parsed = entries.withColumn("parsed_at", parse_timestamp("raw_date"))
    classified = parsed.withColumn("verdict", date_status)

    output_dir = output_dir or new_scratch_path(spark, "sheet-dates")
    unparseable = classified.filter(F.col("verdict") == "unreadable")
    quarantine(unparseable, output_dir, "unreadable_sheet_dates")
    if strict and (example := unparseable.first()):
        raise UnreadableDatesError(
            f"{example.sheet} has dates such as {example.raw_date!r}; see {output_dir}/quarantine"
        )
    return classified
