"""Label validation and audit sampling for the prior report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.buckets import (
    RESTRUCTURED_LABEL,
    bucket_number,
    bucket_ordinal,
    dpd_bucket,
)
from duebook.functions.conditions import first_match, holds
from duebook.functions.numbers import money_total
from duebook.operators.columns import project_columns
from duebook.operators.delinquency import in_pool
from duebook.operators.ordering import top_n_per_group
from duebook.operators.runs import LOAN_KEY
from duebook.policy import STANDARD_POLICY, Policy
from duebook.sources.tables import read_table


def bucket_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows whose bucket label does not match their opening days past due.

    Restructured loans keep their own label regardless of DPD, so they are not checked.
    """
    prior = read_table(spark, data_dir, "prior_report")
    expected = bucket_number("opn_dpd")
    actual = bucket_ordinal("coll_cat")
    mismatch_type = first_match(
        [
            (expected.isNull(), "bad_dpd"),
            (actual.isNull(), "bad_label"),
            (actual < expected, "understated"),
            (actual > expected, "overstated"),
        ]
    )
    return (
        project_columns(prior, [*LOAN_KEY, "opn_dpd", "coll_cat"])
        .filter(~F.col("coll_cat").eqNullSafe(RESTRUCTURED_LABEL))
        .withColumns({"expected_cat": dpd_bucket("opn_dpd"), "problem": mismatch_type})
        .dropna(subset=["problem"])
    )


def pool_filter_audit(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Summarize loans and principal per funding pool, flagging pools that pass the pool filter.

    A ``near_miss`` is a pool that is excluded only because of its letter case or spacing.
    """

    def normalize(pool: Column) -> Column:
        return F.translate(F.upper(pool), " \N{NO-BREAK SPACE}", "")

    is_included = holds(in_pool(policy))
    normalized_match = normalize(F.col("colend_ratio")).isin(
        [normalize(F.lit(pool)) for pool in policy.pools]
    )
    return (
        read_table(spark, data_dir, "prior_report")
        .groupBy("run_date", "colend_ratio")
        .agg(
            is_included.alias("kept"),
            (~is_included & holds(normalized_match)).alias("near_miss"),
            F.count("*").alias("row_count"),
            F.count_distinct("contract_id").alias("contracts"),
            money_total("current_pos").alias("current_pos"),
        )
    )


def draw_audit_sample(prior: DataFrame, per_stratum: int, seed: int) -> DataFrame:
    """Sample up to ``per_stratum`` contracts from each run and bucket, with sampling weights.

    Selecting the contracts with the smallest seeded hashes gives a uniform sample without
    replacement that is independent of row order, partitioning and duplicates.
    """
    stratum = F.struct("run_date", "coll_cat").alias("stratum")
    population = (
        prior.dropna(subset=["contract_id"]).select(stratum, "contract_id").distinct()
    )
    stratum_sizes = population.groupBy("stratum").agg(
        F.count("*").alias("stratum_size")
    )
    row_hash = F.xxhash64(F.lit(seed), "stratum", "contract_id")
    sample = top_n_per_group(
        population, ["stratum"], [row_hash, "contract_id"], per_stratum, "draw"
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return sample.join(stratum_sizes, "stratum").select(
        "stratum.*", "contract_id", "stratum_size", weight.alias("sample_weight")
    )


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of contracts per bucket and run for manual audit."""
    return draw_audit_sample(
        read_table(spark, data_dir, "prior_report"), per_stratum, seed
    )
