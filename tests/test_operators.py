"""Tests for the shared DataFrame operators, compared with brute-force results."""

import math
import random
from fractions import Fraction
from itertools import pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from duebook.errors import MissingColumnsError
from duebook.operators import columns, joins, ordering
from duebook.operators.components import connected_components
from duebook.operators.matching import find_one_edit_matches
from tests.support import settings, values


def table(spark, header: str, rows):
    return spark.createDataFrame(pa.table(list(zip(*rows)), header.split(",")))


def test_header_normalization(spark):
    df = table(spark, " CIH  Tag ,Totl CIH/Collx.Month", [(1, 2)])
    assert columns.lowercase_headers(df).columns == [
        " cih  tag ",
        "totl cih/collx.month",
    ]
    assert columns.snake_case_headers(df).columns == [
        "cih__tag",
        "totl_cih/collx.month",
    ]
    assert values(columns.project_columns(df, ["Totl CIH/Collx.Month"])) == [2]


@pytest.mark.parametrize(
    "operator", [columns.project_columns, columns.drop_columns, columns.rename_columns]
)
def test_error_lists_all_missing_columns(spark, operator):
    with pytest.raises(MissingColumnsError) as exc_info:
        operator(table(spark, "a", [(1,)]), {"a": "x", "b": "y", "c": "z"})
    assert exc_info.value.missing == ["b", "c"]


def test_ensure_column_preserves_existing_column(spark):
    df = columns.ensure_column(table(spark, "a", [(1,)]), "a", "string")
    assert values(columns.ensure_column(df, "b", "date")) == [(1, None)]


def test_lookup_joins_ignore_null_and_duplicate_lookup_keys(spark):
    df = table(spark, "key", [("a",), ("a",), ("b",), (None,)])
    lookup_df = table(spark, "key", [("a",), ("a",), (None,)])
    flagged_df = joins.flag_matching_keys(df, lookup_df, ["key"], "listed")
    assert values(flagged_df) == [(None, False), ("a", True), ("a", True), ("b", False)]
    assert values(joins.semi_join(df, lookup_df, ["key"])) == ["a", "a"]
    assert values(joins.anti_join(df, lookup_df, ["key"])) == [None, "b"]


def test_rows_are_repeated_by_their_count(spark):
    df = table(
        spark, "key,copies", [("a", None), ("b", 1), ("c", 10_000), ("d", 25_001)]
    )
    counts_df = joins.repeat_rows(df, "copies").groupBy("key").count()
    assert values(counts_df) == [("a", 1), ("b", 1), ("c", 10_000), ("d", 25_001)]


def test_skew_aware_join_matches_left_join(spark):
    left_df = table(spark, "key,x", [("a", 1), ("a", 1), ("b", 2), (None, 3)])
    right_df = table(
        spark, "key,y", [("a", 4), ("a", None), ("a", 4), (None, 5), ("c", 6)]
    )
    joined_df = joins.skew_aware_left_join(left_df, right_df, ["key"])
    assert values(joined_df) == values(left_df.join(right_df, "key", "left"))


def test_chained_skew_aware_joins_match_left_joins_on_hot_keys(spark):
    keys = ["day", "key"]
    rows = [(1, "a"), (1, "a"), (2, "a"), (1, "b"), (1, "c"), (1, None)]
    df = table(spark, "day,key", rows)

    def make_skewed_df(column: str, hot_key: str):
        hot_rows = [
            (1, key, i) for key in (hot_key, "unknown", None) for i in range(5_001)
        ]
        return table(
            spark, f"day,key,{column}", [*hot_rows, (2, "a", -1), (1, "b", None)]
        )

    x_df = make_skewed_df("x", "a")
    y_df = make_skewed_df("y", "b")
    joined_df = joins.skew_aware_left_join(
        joins.skew_aware_left_join(df, x_df, keys), y_df, keys
    )
    assert values(joined_df) == values(
        df.join(x_df, keys, "left").join(y_df, keys, "left")
    )


def test_running_total_includes_ties_and_crosses_blocks(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("ab"), rng.randrange(60), rng.randint(-9, 9)) for _ in range(300)
    ]
    df = table(spark, "key,at,x", rows)
    block = F.floor(F.col("at") / 7)
    assert values(
        ordering.with_running_total(df, ["key"], block, "at", "x", "sum")
    ) == sorted(
        (*row, sum(x for key, pos, x in rows if key == row[0] and pos <= row[1]))
        for row in rows
    )


def test_exact_quantiles_with_ties_close_values_and_small_groups(spark):
    rng = random.Random(2)
    groups = {
        "one": [5],
        "two": [1, 10**12],
        "tied": [7] * 50 + [8],
        "close": [10**9 + rng.randrange(99) for _ in range(201)],
        "wide": [rng.randint(1, 10**6) for _ in range(400)],
    }
    df = table(
        spark, "key,x", [(key, x) for key, group in groups.items() for x in group]
    )
    quantiles = {"low": Fraction(1, 4), "high": Fraction(3, 4), "top": Fraction(1)}
    assert values(
        ordering.compute_exact_quantiles(df, ["key"], "x", quantiles)
    ) == sorted(
        (
            key,
            *[sorted(group)[math.ceil(len(group) * q) - 1] for q in quantiles.values()],
        )
        for key, group in groups.items()
    )


@pytest.mark.parametrize("trimmed_up_to", ["1000", "2"])
def test_top_n_per_group_with_and_without_salting(spark, trimmed_up_to):
    df = table(spark, "key,x", [("a", x) for x in range(900)] + [(None, 1)])
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": trimmed_up_to}
    ):
        top_rows = values(
            ordering.top_n_per_group(df, ["key"], [F.desc("x")], 3, "place")
        )
    assert top_rows == [(None, 1, 1), ("a", 897, 3), ("a", 898, 2), ("a", 899, 1)]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain_edges = list(pairwise(rng.sample(range(150), 150)))
    star_edges = [(399, leaf) for leaf in range(200, 399)]
    random_edges = [
        (rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *chain_edges[:5], (700, 700)]

    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(nodes)) for node, nodes in components.items() if len(nodes) > 1
    )
    assert (
        values(connected_components(table(spark, "a,b", [*edges, (None, 701)])))
        == expected
    )


def test_one_edit_matches_on_all_short_strings(spark):
    alphabet = "a\N{EURO SIGN}\N{BANKNOTE WITH DOLLAR SIGN}"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]

    def generate_edits(text):
        edits = product(range(len(text) + 1), ["", *alphabet], [0, 1])
        return {
            text[:i] + char + text[i + num_deleted :] for i, char, num_deleted in edits
        } - {text}

    df = table(spark, "text", [(text,) for text in texts + texts])
    expected = sorted(
        (text, edit) for text in texts for edit in generate_edits(text) & set(texts)
    )
    assert values(find_one_edit_matches(df, df)) == expected
