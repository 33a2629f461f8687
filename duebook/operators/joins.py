"""Equi-joins that handle skewed join keys.

Null keys never match. Both sides grow with the loan book, so neither gets a broadcast hint; only
the small table of hot keys does.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.conditions import holds, override_when
from duebook.operators.columns import (
    drop_columns,
    project_columns,
    rename_columns,
    require_columns,
    union_feeds,
)

_COPIES_PER_STEP = 10_000
# Keys with more rows than this are hot, so even a billion rows have under 200,000 hot keys.
_HOT_KEY_ROW_THRESHOLD = 5_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle, which a table just aggregated by ``keys`` does not. Wrapping the lookup keys in
    a no-op expression forces a separate shuffle. ``df`` is still shuffled only once for any number
    of lookups and aggregations on the same keys.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    conditions = [
        F.col(key) == F.coalesce(key_aliases[key], key_aliases[key]) for key in keys
    ]
    joined = require_columns(df, keys).join(
        rename_columns(lookup_df, key_aliases), conditions, how
    )
    return joined.drop(*key_aliases.values())


def sort_merge_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run :func:`lookup_join` as a sort-merge join, so each task holds only its part of ``lookup_df``.

    Spark chooses a broadcast join by compressed size, but the hash table is many times larger. If
    ``df`` is sorted by ``keys`` anyway, the merge costs no more than a shuffle of ``lookup_df``.
    """
    return lookup_join(df, lookup_df.hint("merge"), keys, how)


def skew_aware_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to ``right``, which may have any number of rows per key.

    Spark cannot split skewed partitions on the right side of a left join, so the hot keys of
    ``right`` use an inner join, which can split both sides. Rows are filtered before the shuffle,
    so each is shuffled and sorted once even across chained fan-out joins. If there are no hot
    keys, AQE eliminates the inner join and ``left`` is also scanned only once.
    """
    left = require_columns(left, keys)
    is_hot = _is_hot_key(right, keys)
    return union_feeds(
        sort_merge_lookup_join(left.filter(~is_hot), right.filter(~is_hot), keys),
        sort_merge_lookup_join(
            left.filter(is_hot), right.filter(is_hot), keys, "inner"
        ),
    )


def repeat_rows(df: DataFrame, count_col: str, number: str | None = None) -> DataFrame:
    """Repeat each row ``count_col`` times (once if null) and drop that column.

    Rows are exploded in two steps to avoid building large arrays. If ``number`` is given, a column
    of that name holds the 1-based index of each copy.
    """
    count = F.coalesce(count_col, F.lit(1))
    chunk_offsets = F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_STEP))
    copy_indices = F.sequence(
        F.lit(1), F.least(count - F.col("_made"), F.lit(_COPIES_PER_STEP))
    )
    chunked = df.withColumn("_made", F.explode(chunk_offsets))
    repeated = chunked.withColumn("_copy", F.explode(copy_indices))
    if number:
        repeated = repeated.withColumn(number, F.col("_made") + F.col("_copy"))
    return repeated.drop(count_col, "_made", "_copy")


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct join keys, dropping those that contain a null as they never match."""
    return project_columns(df, keys).dropna().distinct()


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``lookup_df``."""
    return lookup_join(df, distinct_keys(lookup_df, keys), keys, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``lookup_df``."""
    return lookup_join(df, distinct_keys(lookup_df, keys), keys, "left_anti")


def flag_matching_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for keys in ``lookup_df``, which is deduplicated to avoid fan-out."""
    flagged_keys = distinct_keys(lookup_df, keys).withColumn(flag_col, F.lit(True))
    return lookup_join(df, flagged_keys, keys).withColumn(
        flag_col, holds(F.col(flag_col))
    )


def apply_updates(df: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite columns of ``df`` with the same-named columns of each matching update.

    Updates apply whenever the key matches, so a null in the update overwrites the existing value.
    A row that matches several updates is returned once per update.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    joined = skew_aware_left_join(
        df, updates.select(*keys, F.struct(*update_cols).alias("_update")), keys
    )
    update = F.col("_update")
    replacements = {
        name: override_when(name, [(update.isNotNull(), update[name])])
        for name in update_cols
    }
    return drop_columns(joined.withColumns(replacements), ["_update"])


def _is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return whether a row's key is a hot key in ``df``; false if the key contains a null.

    Uses an EXISTS subquery because Spark pushes it down to the scan, unlike a broadcast join.
    """
    counts = project_columns(df, keys).groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_keys = rename_columns(
        counts.filter(F.col("_rows") > _HOT_KEY_ROW_THRESHOLD), prefix="_crowded_"
    )
    conditions = [F.col(f"_crowded_{key}") == F.col(key).outer() for key in keys]
    # The alias hides the original key columns, which would otherwise shadow the outer references.
    return (
        F.broadcast(hot_keys).alias("crowded").filter(reduce(and_, conditions)).exists()
    )
