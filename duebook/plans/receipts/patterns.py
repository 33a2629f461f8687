"""Payment analytics: daily collections, distinct payers, frequent narrations and outliers."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import as_of_date, days_between, month_start, same_month
from duebook.functions.numbers import MONEY_TOTAL, money_total
from duebook.functions.text import tidy_mode, wording
from duebook.operators.columns import union_feeds
from duebook.operators.joins import lookup_join
from duebook.operators.ordering import compute_exact_quantiles
from duebook.operators.payments import NORMAL_FEED, get_all_receipts, payment_worth
from duebook.policy import STANDARD_POLICY, Policy
from duebook.sources.tables import read_table, read_tables
from duebook.workspace import materialize

WEEK_DAYS = 7

# A theta sketch of 2**14 entries is exact up to that many payers, with 0.8 percent error above it.
_PAYER_SKETCH_BITS = 14

# Narrations are hash-partitioned across several frequent-item sketches so they merge in parallel.
# Tracking 6,000 items per sketch bounds each count's error at 0.05 percent of the total row count.
_NARRATION_SKETCH_COUNT = 16
_MAX_NARRATIONS_TRACKED = 6_000
_FREQUENT_SHARE_THRESHOLD = 0.0015


def daily_collection_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative receipt totals per run and feed for the month to date.

    Days without receipts are included, and no eligibility rules are applied.
    """
    receipts = get_all_receipts(
        *read_tables(spark, data_dir, "payments", "hybrid_events")
    )
    last_day = as_of_date("run_date")
    first_day = month_start(last_day)
    is_normal_feed = F.col("feed") == NORMAL_FEED
    day = F.when(is_normal_feed, F.col("payment_date")).otherwise(F.col("received_on"))
    # Group receipts outside the month under a null day, so their run still appears in the output.
    daily_totals = receipts.groupBy(
        "run_date", "feed", F.when(day.between(first_day, last_day), day).alias("day")
    ).agg(F.count("*").alias("receipts"), F.sum("worth").alias("worth"))

    age_days = days_between("calendar_day", "day")
    day_offsets = F.sequence(F.lit(0), days_between(last_day, first_day))
    return (
        daily_totals.withColumn("day_no", F.explode(day_offsets))
        .withColumn("calendar_day", F.date_add(first_day, F.col("day_no")))
        .groupBy("run_date", "feed", "calendar_day")
        .agg(
            F.sum(F.when(age_days == 0, F.col("receipts")).otherwise(0)).alias(
                "receipts"
            ),
            money_total("worth", age_days == 0).alias("amount"),
            money_total("worth", age_days >= 0).alias("month_to_date"),
            money_total("worth", age_days.between(0, WEEK_DAYS - 1)).alias(
                "last_7_days"
            ),
        )
    )


def payment_outliers(
    spark: SparkSession, data_dir: str, iqr_multiplier: int = 3
) -> DataFrame:
    """Find unusually large payments for their run and mode, such as misplaced decimal points.

    The upper fence is ``iqr_multiplier`` interquartile ranges above the exact third quartile.
    """
    payments = read_table(spark, data_dir, "payments").select(
        "run_date",
        "transaction_id",
        "contract_id",
        tidy_mode("payment_mode").alias("payment_mode"),
        payment_worth().cast(MONEY_TOTAL).alias("amount"),
    )
    positive_payments = payments.filter(F.col("amount") > 0)
    group_keys = ["run_date", "payment_mode"]
    probabilities = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    upper_fence = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    quartiles = compute_exact_quantiles(
        positive_payments, group_keys, "amount", probabilities
    )
    thresholds = quartiles.select(
        *group_keys, upper_fence.cast(MONEY_TOTAL).alias("upper_fence")
    )
    joined = lookup_join(
        positive_payments, materialize(thresholds, "fences"), group_keys, "inner"
    )
    return joined.filter(F.col("amount") > F.col("upper_fence"))


def approx_paying_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying contracts per day, trailing 7 days and month to date.

    Payments are scanned once into daily sketches, which are unioned for the longer windows.
    """
    daily_sketches = (
        read_table(spark, data_dir, "payments")
        .dropna(subset=["contract_id", "payment_date"])
        .filter(payment_worth() > 0)
        .groupBy(F.col("payment_date").alias("day"))
        .agg(
            F.theta_sketch_agg(F.xxhash64("contract_id"), _PAYER_SKETCH_BITS).alias(
                "payers"
            )
        )
    )
    age_days = F.col("age")
    in_month = same_month("day", "payment_date")

    def estimate_payers(in_window: Column) -> Column:
        sketches = F.when(in_window, F.col("payers"))
        return F.theta_sketch_estimate(F.theta_union_agg(sketches, _PAYER_SKETCH_BITS))

    max_age_days = F.greatest(
        days_between(F.last_day("day"), "day"), F.lit(WEEK_DAYS - 1)
    )
    return (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), max_age_days)))
        .withColumn("payment_date", F.date_add("day", age_days))
        .groupBy("payment_date")
        .agg(
            F.bool_or(age_days == 0).alias("has_payments"),
            estimate_payers(age_days == 0).alias("payers_day"),
            estimate_payers(age_days < WEEK_DAYS).alias("payers_7_days"),
            estimate_payers(in_month).alias("payers_month"),
        )
        .filter(F.col("has_payments"))
        .drop("has_payments")
    )


def approx_frequent_narrations(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Find frequent normalized narrations, to detect relief credits the exclusion rule misses.

    Includes every narration in more than 0.2 percent of rows, and none in under 0.1 percent.
    """
    feeds = read_tables(spark, data_dir, "payments", "hybrid_events")
    narrations = union_feeds(*[feed.select("narration") for feed in feeds]).dropna()
    top_narrations = F.call_function(
        "approx_top_k",
        F.col("wording"),
        F.lit(int(2 / _FREQUENT_SHARE_THRESHOLD)),
        F.lit(_MAX_NARRATIONS_TRACKED),
    )
    return (
        narrations.select(wording("narration").alias("wording"))
        .groupBy(F.pmod(F.xxhash64("wording"), F.lit(_NARRATION_SKETCH_COUNT)))
        .agg(top_narrations.alias("leaders"), F.count("*").alias("rows"))
        .agg(
            F.flatten(F.collect_list("leaders")).alias("leaders"),
            F.sum("rows").alias("rows"),
        )
        .select("rows", F.inline("leaders").alias("wording", "estimated_rows"))
        .filter(F.col("estimated_rows") > F.col("rows") * _FREQUENT_SHARE_THRESHOLD)
        .drop("rows")
        .withColumn(
            "caught_by_rule", F.col("wording").contains(policy.relief_wording.lower())
        )
    )
