"""Allocate payments to contracts and instalments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.conditions import first_match
from duebook.functions.numbers import MONEY, MONEY_TOTAL, clamp, money_total
from duebook.operators.components import connected_components
from duebook.operators.joins import semi_join, lookup_join
from duebook.operators.payments import instalment_paid_amount, payment_worth
from duebook.operators.runs import (
    LOAN_KEY,
    build_calendar_table,
    filter_by_run_dates,
    get_run_dates,
)
from duebook.policy import STANDARD_POLICY, Policy
from duebook.sources.tables import read_tables
from duebook.workspace import materialize

# Match a contract id in free text: "CL" (any case) and ten digits, as a standalone token.
_CONTRACT_ID_PATTERN = "(?<![A-Za-z0-9])[Cc][Ll][0-9]{10}(?![A-Za-z0-9])"


def extract_contract_ids(
    narration_col: str, policy: Policy = STANDARD_POLICY
) -> Column:
    """Extract the distinct contract ids from a narration, excluding the suspense contract."""
    matches = F.regexp_extract_all(
        F.coalesce(narration_col, F.lit("")), F.lit(_CONTRACT_ID_PATTERN), 0
    )
    ids = F.transform(matches, lambda contract_id: F.upper(contract_id))
    return F.sort_array(F.array_except(ids, F.lit([policy.suspense_contract])))


def suspense_reallocation(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Propose a target contract for each suspense payment, based on its narration.

    A contract is proposed only if exactly one of the extracted ids is in that run's prior report.
    """
    payments, prior = read_tables(spark, data_dir, "payments", "prior_report")
    suspense_rows = (
        payments.filter(F.col("contract_id") == policy.suspense_contract)
        .withColumn("mentioned", extract_contract_ids("narration", policy))
        .withColumn("hint", F.sha2(F.array_join("mentioned", ","), 256))
    )
    mentions = suspense_rows.select(
        "run_date", "hint", F.explode("mentioned").alias("contract_id")
    )
    known_ids = (
        semi_join(mentions.distinct(), prior, LOAN_KEY)
        .groupBy("run_date", "hint")
        .agg(F.count("*").alias("known_ids"), F.min("contract_id").alias("known_id"))
    )
    mention_count = F.size("mentioned")
    is_unique_match = F.col("known_ids") == 1
    match_status = first_match(
        [
            (mention_count == 0, "no_hint"),
            (F.isnull("known_ids"), "unknown"),
            (is_unique_match, "matched"),
        ],
        "ambiguous",
    )
    return lookup_join(suspense_rows, known_ids, ["run_date", "hint"]).select(
        "run_date",
        "transaction_id",
        payment_worth().cast(MONEY_TOTAL).alias("amount"),
        mention_count.alias("mentions"),
        match_status.alias("verdict"),
        F.when(is_unique_match, F.col("known_id")).alias("proposed_contract_id"),
    )


def allocate_oldest_first(par: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate payments made before the next run to each run's overdue instalments, oldest first.

    Amounts owed and paid are both converted to running totals by date. An instalment is cleared
    on the first day that cumulative payments cover the total owed up to and including it.
    """
    extract_dates = get_run_dates(payments)
    periods = [
        (run_date, min(later_dates))
        for run_date in get_run_dates(par)
        if (later_dates := [day for day in extract_dates if day > run_date])
    ]
    loan_window = Window.partitionBy(*LOAN_KEY)
    instalments = (
        filter_by_run_dates(par, [run_date for run_date, _ in periods])
        .dropna(subset=["contract_id", "instalment_due_date"])
        .filter((F.col("total_late_days") > 0) & (F.col("installment_amount") > 0))
        .groupBy(*LOAN_KEY, "instalment_due_date")
        .agg(F.max("installment_amount").alias("owed"))
        .withColumn(
            "owed_so_far",
            F.sum("owed").over(loan_window.orderBy("instalment_due_date")),
        )
    )
    paid_on = F.col("payment_date")
    receipts = (
        payments.filter(instalment_paid_amount() > 0)
        .withColumnRenamed("run_date", "extract")
        .join(
            build_calendar_table(par.sparkSession, ["run_date", "extract"], periods),
            "extract",
        )
        .filter((paid_on >= F.col("run_date")) & (paid_on < F.col("extract")))
        .distinct()
        .groupBy(*LOAN_KEY, "payment_date")
        .agg(F.sum(instalment_paid_amount()).alias("paid"))
        .withColumn("paid", F.sum("paid").over(loan_window.orderBy("payment_date")))
        .groupBy(*LOAN_KEY)
        # The collected list is bounded: at most one entry per day between two runs.
        .agg(
            F.max("paid").alias("paid"),
            F.collect_list(F.struct(paid_on, "paid")).alias("days"),
        )
    )
    available_amount = F.col("paid") - F.col("owed_so_far") + F.col("owed")
    fully_paid_days = F.filter("days", lambda day: day.paid >= F.col("owed_so_far"))
    return instalments.join(receipts, list(LOAN_KEY), "left").select(
        *LOAN_KEY,
        "instalment_due_date",
        "owed",
        clamp(available_amount, 0, F.col("owed")).cast(MONEY).alias("allocated"),
        F.array_min(fully_paid_days).payment_date.alias("cleared_on"),
    )


def oldest_first_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the payments received between two runs to each loan's instalments, oldest first."""
    return allocate_oldest_first(*read_tables(spark, data_dir, "par_lines", "payments"))


def linked_contract_groups(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Group contracts that are linked, directly or transitively, by shared transactions.

    Each contract gets an edge only to the smallest contract id in its transaction, which yields
    the same connected components as linking all pairs. ``group_pos`` is the group's total
    principal on the latest run.
    """
    payments, prior = read_tables(spark, data_dir, "payments", "prior_report")
    txn_key = ["run_date", "transaction_id"]
    lines = payments.filter(F.col("contract_id") != policy.suspense_contract)
    lines = lines.select(*txn_key, "contract_id").dropna()
    shared_txns = (
        lines.groupBy(*txn_key)
        .agg(
            F.min("contract_id").alias("first_id"),
            F.max("contract_id").alias("last_id"),
        )
        .filter(F.col("first_id") != F.col("last_id"))
    )
    edges = lookup_join(lines, shared_txns, txn_key, "inner").select(
        "contract_id", "first_id"
    )
    members = connected_components(edges).toDF("contract_id", "group_id")

    exposures = (
        filter_by_run_dates(prior, get_run_dates(prior)[-1:])
        .groupBy("contract_id")
        .agg(F.max("current_pos").alias("exposure"))
    )
    group_totals = (
        members.join(exposures, "contract_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"), money_total("exposure").alias("group_pos")
        )
    )
    return lookup_join(members, materialize(group_totals, "groups"), ["group_id"])
