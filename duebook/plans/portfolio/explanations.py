"""Loan status attribution and status changes between runs."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.conditions import first_match
from duebook.functions.numbers import money_total
from duebook.operators.adjustments import resolve_manual_overrides, find_new_bounces
from duebook.operators.delinquency import (
    RESOLVED,
    UNRESOLVED,
    filter_book,
    is_severely_delinquent,
    is_loan_current,
    build_projected_book,
    compute_resolution_status,
    status_by_bucket,
)
from duebook.operators.joins import distinct_keys
from duebook.operators.runs import LOAN_KEY, expand_to_run_pairs, get_run_dates
from duebook.policy import STANDARD_POLICY, Policy
from duebook.sources.tables import read_tables

DEEP_CUTOFFS = (30, 60, 90, 120, 150, 180)


def status_rule_attribution(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Count the statuses each rule set per run, and how many differ from the bucket-based status.

    Rules are numbered as in :class:`duebook.operators.delinquency.StatusRule`.
    """
    prior, par = read_tables(spark, data_dir, "prior_report", "par_lines")
    return (
        compute_resolution_status(prior, par, policy)
        .groupBy("run_date", "rule_no", "cih_reso")
        .agg(
            F.count("*").alias("book_rows"),
            money_total("opn_pos").alias("opn_pos"),
            F.count_if(F.col("cih_reso") != status_by_bucket()).alias(
                "overturned_rows"
            ),
        )
    )


def manual_override_reasons(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the audit trail of manual status overrides, flagging loans listed on both sheets."""
    prior, overrides = read_tables(spark, data_dir, "prior_report", "manual_overrides")
    resolved_overrides = resolve_manual_overrides(overrides, get_run_dates(prior))
    book_keys = distinct_keys(filter_book(prior, policy), LOAN_KEY)
    return resolved_overrides.join(book_keys, list(LOAN_KEY), "left_semi").select(
        *LOAN_KEY,
        F.col("manual_status").alias("cih_reso"),
        "reason",
        "reso_entries",
        "unreso_entries",
        (F.least("reso_entries", "unreso_entries") > 0).alias("on_both_sheets"),
    )


def new_bounce_additions(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """List the bounced loans that each run adds to the report, classified by origin.

    The origin is ``outside_book`` if the loan is in that run's prior report, ``seen_before`` if
    it was in an earlier one, and otherwise ``new``.
    """
    bounces, prior = read_tables(spark, data_dir, "bounces", "prior_report")
    new_bounces = (
        find_new_bounces(bounces.dropna(subset=["contract_id"]), prior, policy)
        .groupBy(*LOAN_KEY)
        .agg(F.count("*").alias("added_rows"))
    )
    # The collected set is bounded: at most one entry per calendar day for each contract.
    run_history = prior.groupBy("contract_id").agg(
        F.collect_set("run_date").alias("listed_on")
    )
    origin = first_match(
        [
            (F.array_contains("listed_on", F.col("run_date")), "outside_book"),
            (F.array_min("listed_on") < F.col("run_date"), "seen_before"),
        ],
        "new",
    )
    bounces_with_history = new_bounces.join(run_history, "contract_id", "left")
    return bounces_with_history.select(*LOAN_KEY, "added_rows", origin.alias("origin"))


def status_changes(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """List the contracts whose projected status changed since the previous run.

    A contract is unresolved if any of its rows is, and ``ABSENT`` if it is not in the run's book.
    """
    prior, par = read_tables(spark, data_dir, "prior_report", "par_lines")
    statuses = compute_resolution_status(
        prior.dropna(subset=["contract_id"]), par, policy
    )
    is_newer = F.col("is_newer")

    def aggregate_status(run_filter: Column) -> Column:
        any_unresolved = F.bool_or(F.when(run_filter, F.col("cih_reso") == UNRESOLVED))
        return first_match(
            [(any_unresolved, UNRESOLVED), (~any_unresolved, RESOLVED)], "ABSENT"
        )

    return (
        expand_to_run_pairs(statuses, list(pairwise(get_run_dates(prior))))
        .groupBy(*LOAN_KEY, "previous_run_date")
        .agg(
            aggregate_status(~is_newer).alias("old_status"),
            aggregate_status(is_newer).alias("new_status"),
            F.max(F.when(~is_newer, F.col("current_dpd"))).alias("old_dpd"),
            F.max(F.when(is_newer, F.col("current_dpd"))).alias("new_dpd"),
        )
        .filter(F.col("old_status") != F.col("new_status"))
    )


def deep_threshold_sensitivity(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Count the severely delinquent loans each run would resolve under alternative cut-offs."""
    prior, par = read_tables(spark, data_dir, "prior_report", "par_lines")

    def is_resolved(cutoff: int) -> Column:
        return is_loan_current() | (F.col("new_opening") < cutoff)

    baseline_count = F.count_if(is_resolved(policy.deep_cutoff_days))
    scenarios = [
        F.struct(
            F.lit(cutoff).alias("cutoff_days"),
            F.count("*").alias("deep_rows"),
            F.count_if(is_resolved(cutoff)).alias("resolved_rows"),
            money_total("opn_pos", is_resolved(cutoff)).alias("resolved_pos"),
            (F.count_if(is_resolved(cutoff)) - baseline_count).alias("extra_rows"),
        )
        for cutoff in DEEP_CUTOFFS
    ]
    return (
        build_projected_book(prior.filter(is_severely_delinquent(policy)), par, policy)
        .groupBy("run_date")
        .agg(F.array(*scenarios).alias("scenarios"))
        .select("run_date", F.inline("scenarios"))
    )
