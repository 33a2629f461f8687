"""Skew-aware sorting, ranking and running totals that never process a whole group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.conditions import ColumnOrName
from duebook.operators.joins import lookup_join
from duebook.workspace import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_POSITION_COLUMN = "_position"
_TOP_N_SALT_BUCKETS = 256
_BINS_PER_DOUBLING = 128


def get_first_row(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Return the first row by ``order_by``. Spark takes the top row per partition, avoiding a full sort."""
    return df.orderBy(*order_by).limit(1)


def with_row_position(df: DataFrame) -> DataFrame:
    """Add the row position that :func:`skew_aware_sort` uses as a tiebreaker, if not already present.

    ``df`` must be read directly from files so that positions are deterministic across task retries.
    """
    if _POSITION_COLUMN in df.columns:
        return df
    return df.withColumn(_POSITION_COLUMN, F.monotonically_increasing_id())


def skew_aware_sort(
    df: DataFrame, *order_by: ColumnOrName, tasks: int | None = None
) -> DataFrame:
    """Sort globally, spreading rows with a skewed sort key across multiple partitions.

    Ties are broken by row position, so ``df`` must come from files or :func:`with_row_position`.
    ``tasks`` sets the number of partitions; by default Spark chooses it.
    """
    indexed = with_row_position(df)
    keys = [*order_by, _POSITION_COLUMN]
    if tasks is None:
        return indexed.orderBy(*keys).drop(_POSITION_COLUMN)
    return (
        indexed.repartitionByRange(tasks, *keys)
        .sortWithinPartitions(*keys)
        .drop(_POSITION_COLUMN)
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit within each partition before the shuffle, but only up to its window
    group limit threshold. For larger limits, a salted first pass does the same pruning.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = take_top_n(
            df, *group_cols, F.pmod(F.xxhash64(*df.columns), F.lit(_TOP_N_SALT_BUCKETS))
        )
    return take_top_n(df, *group_cols)


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order_by: ColumnOrName,
    value_col: ColumnOrName,
    name: str,
) -> DataFrame:
    """Add the running sum of ``value_col`` within each group, including tied rows.

    ``block`` splits a group into contiguous ranges of ``order_by``, such as the hours of a
    timestamp. Each block is summed independently and then offset by the totals of the preceding
    blocks, so a window partition holds either one block or one row per block. ``group_cols``,
    ``block`` and ``value_col`` must not be null.
    """
    with_block = df.withColumn("_block", block)
    block_keys = [*group_cols, "_block"]
    offset_window = Window.partitionBy(*group_cols).orderBy("_block")
    offsets = (
        with_block.groupBy(*block_keys)
        .agg(F.sum(value_col).alias("_total"))
        .withColumn("_offset", F.sum("_total").over(offset_window) - F.col("_total"))
        .drop("_total")
    )
    block_running_sum = F.sum(value_col).over(
        Window.partitionBy(*block_keys).orderBy(order_by)
    )
    return (
        with_block.withColumn(name, block_running_sum)
        .join(offsets, block_keys)
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop("_block", "_offset")
    )


def compute_descending_ranks(
    df: DataFrame, key: str, block_width: float, name: str
) -> DataFrame:
    """Rank each non-null value of ``key`` as 1 plus the number of rows with a greater value.

    Only the distinct values are sorted, in blocks of ``block_width``.
    """
    counts = df.dropna(subset=[key]).groupBy(key).count()
    block = -F.floor(F.col(key) / block_width)
    cumulative_counts = with_running_total(
        counts, [], block, F.desc(key), "count", "_reached"
    )
    return cumulative_counts.select(
        key, (F.col("_reached") - F.col("count") + 1).alias(name)
    )


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return the value at rank ``ceil(n * p)`` in each group, for each named probability ``p``.

    Values must be positive. A histogram with narrow logarithmic bins locates the bin containing
    each rank. Only the distinct values in those bins are sorted, avoiding a full sort of any group.
    """
    binned = df.select(
        *group_cols,
        value_col,
        F.floor(F.log2(value_col) * _BINS_PER_DOUBLING).alias("_band")
    )
    bin_keys = [*group_cols, "_band"]
    target_bins = _find_quantile_bins(
        binned.groupBy(*bin_keys).count(), group_cols, probabilities
    )
    candidates = lookup_join(
        binned, materialize(target_bins, "quantile-bands"), bin_keys, "inner"
    )
    counts = candidates.groupBy(*group_cols, "_point", "_place", value_col).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols, "_point").orderBy(value_col)
    )
    quantiles = [
        F.min(F.when(F.col("_point") == name, F.col(value_col))).alias(name)
        for name in probabilities
    ]
    return (
        counts.withColumn("_reached", cumulative_count)
        .filter(F.col("_reached") >= F.col("_place"))
        .groupBy(*group_cols)
        .agg(*quantiles)
    )


def _find_quantile_bins(
    histogram: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Find the bin containing each quantile of each group, and the quantile's rank within that bin."""
    group_window = Window.partitionBy(*group_cols)
    cumulative_histogram = histogram.withColumns(
        {
            "_size": F.sum("count").over(group_window),
            "_before": F.sum("count").over(group_window.orderBy("_band"))
            - F.col("count"),
        }
    )
    ranks_in_bin = [
        F.ceil(F.col("_size") * probability.numerator / probability.denominator)
        - F.col("_before")
        for probability in probabilities.values()
    ]
    quantile_ranks = F.explode(
        F.map_from_arrays(F.lit(list(probabilities)), F.array(*ranks_in_bin))
    )
    return (
        cumulative_histogram.select(
            *group_cols, "_band", "count", quantile_ranks.alias("_point", "_place")
        )
        .filter(F.col("_place").between(1, F.col("count")))
        .drop("count")
    )
