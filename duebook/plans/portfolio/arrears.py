"""Reports built directly from the arrears feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.conditions import fill_null
from duebook.functions.numbers import money_total
from duebook.operators.delinquency import (
    filter_valid_arrears,
    filter_par_ageing,
    sort_by_late_days,
    select_most_overdue_rows,
)
from duebook.operators.joins import lookup_join
from duebook.operators.ordering import compute_descending_ranks, with_row_position
from duebook.operators.runs import LOAN_KEY
from duebook.sources.sinks import write_edition
from duebook.sources.tables import read_table
from duebook.workspace import materialize, new_scratch_path

AGEING_BANDS = ((1, 30), (31, 60), (61, 90), (91, 180))
PERCENTILES = (50, 75, 90, 95, 99)

_QUANTILE_ACCURACY = 2_000
_DAYS_PER_RANK_BLOCK = 65_536
_NULL_DAYS_SENTINEL = -(2**31) - 1


def worst_par_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most overdue instalment row per contract and run, with all its columns."""
    return select_most_overdue_rows(read_table(spark, data_dir, "par_lines"))


def par_late_days_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the full arrears feed by late days and write it from most to least overdue.

    Ties share a rank, and rows with null late days rank last. Ranks are computed from the row
    count of each distinct value, so no single task processes the whole feed.
    """
    par = read_table(spark, data_dir, "par_lines")
    late_days = fill_null(F.col("total_late_days").cast("bigint"), _NULL_DAYS_SENTINEL)
    lines = par.withColumn("lateness", late_days)
    ranks = compute_descending_ranks(
        lines, "lateness", _DAYS_PER_RANK_BLOCK, "late_rank"
    )
    ranked = lookup_join(
        with_row_position(lines), materialize(ranks, "ranks"), ["lateness"]
    )
    ordered = sort_by_late_days(ranked).select(
        "late_rank", *LOAN_KEY, "total_late_days", "installment_amount"
    )
    output_dir = output_dir or new_scratch_path(spark, "ranking")
    return write_edition(ordered, f"{output_dir}/late_days_ranking")


def overdue_ageing_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each contract's overdue amounts into one column per ageing band."""
    age = F.col("ageing_of_days")
    oldest_band_end = AGEING_BANDS[-1][1]
    bands = {
        f"amount_{low}_{high}": age.between(low, high) for low, high in AGEING_BANDS
    }
    bands[f"amount_over_{oldest_band_end}"] = age > oldest_band_end
    return (
        filter_valid_arrears(read_table(spark, data_dir, "par_lines"))
        .filter(age > 0)
        .distinct()
        .groupBy(*LOAN_KEY)
        .agg(
            F.count("*").alias("instalments"),
            *[
                money_total("installment_amount", cond).alias(name)
                for name, cond in bands.items()
            ],
            money_total("installment_amount").alias("total_overdue"),
            F.min("instalment_due_date").alias("oldest_due_date"),
        )
    )


def approx_late_day_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of late days per run, within 0.05% rank error."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.map_from_arrays(F.lit(list(PERCENTILES)), "quantiles")
    return (
        filter_par_ageing(read_table(spark, data_dir, "par_lines"))
        .dropna(subset=["total_late_days"])
        .groupBy("run_date")
        .agg(
            F.count("*").alias("line_count"),
            F.percentile_approx(
                "total_late_days", probabilities, _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .select(
            "run_date",
            "line_count",
            F.explode(quantiles).alias("percent_point", "late_days"),
        )
        .select("run_date", "percent_point", "line_count", "late_days")
    )
