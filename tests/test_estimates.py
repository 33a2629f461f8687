"""Tests for sketches, sampling and long-run default probabilities against exact results."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from duebook.plans.history.rolls import (
    compute_default_probabilities,
    eventual_default_odds,
)
from duebook.plans.portfolio.arrears import approx_late_day_quantiles
from duebook.plans.quality.book import draw_audit_sample, stratified_audit_sample
from duebook.plans.receipts.patterns import (
    approx_frequent_narrations,
    approx_paying_contracts,
)
from duebook.sources.tables import read_table
from duebook.statements import render_statement
from tests.support import approx_rows, run_sql, values


def test_estimates_distinct_payers_beyond_sketch_capacity(spark, inputs):
    payers_by_date = {
        date(2024, 5, 1): range(3),
        date(2024, 5, 25): range(30_000),
        date(2024, 5, 31): range(20_000, 70_000),
        date(2024, 6, 1): range(69_000, 71_000),
    }
    rows = [
        {"payment_date": day, "contract_id": payer or "", "excess": 1}
        for day, ids in payers_by_date.items()
        for payer in ids
    ]
    inputs.add("payments", *rows, {"excess": -1}, {"contract_id": None, "excess": 1})
    estimates = values(approx_paying_contracts(spark, inputs.path))

    def count_distinct_payers(start, end):
        return len(
            {
                payer
                for day in payers_by_date
                if start <= day <= end
                for payer in payers_by_date[day]
            }
        )

    assert [row[0] for row in estimates] == list(payers_by_date)
    for day, *counts in estimates:
        exact_counts = [
            count_distinct_payers(start, day)
            for start in (day, day - timedelta(6), day.replace(day=1))
        ]
        assert counts == pytest.approx(exact_counts, rel=0.05)
    inputs.add("payments", *rows[::-2])
    assert values(approx_paying_contracts(spark, inputs.path)) == estimates


def test_late_day_quantiles_are_within_rank_error(spark, inputs):
    late_days = np.sort(
        np.random.default_rng(0).exponential(5000, 30_000).astype(int) - 40
    )
    excluded_rows = [
        {"total_late_days": 10**6, "ageing_for_par": " "},
        {"total_late_days": None},
    ]
    inputs.add(
        "par_lines",
        *[{"total_late_days": days} for days in late_days],
        *excluded_rows * 999,
    )
    quantiles = values(approx_late_day_quantiles(spark, inputs.path).drop("run_date"))

    assert [row[:2] for row in quantiles] == [
        (percentile, 30_000) for percentile in (50, 75, 90, 95, 99)
    ]
    for percentile, _, days in quantiles:
        assert days in late_days
        assert (late_days < days).mean() <= percentile / 100 + 0.005
        assert (late_days <= days).mean() >= percentile / 100 - 0.005


def test_finds_frequent_narrations_when_cardinality_exceeds_sketch_capacity(
    spark, inputs
):
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    narrations = [str(number).translate(digits_to_letters) for number in range(150_000)]
    narrations += [f"UPI/{number}" for number in range(40_000)] + [
        "just too rare"
    ] * 180
    narrations += ["EX-GRATIA Interest Relief Fund 7", "ex gratia relief É", ""] * 400
    inputs.add(
        "payments",
        *[{"narration": text} for text in narrations[::2]],
        {"narration": None},
    )
    inputs.add("hybrid_events", *[{"narration": text} for text in narrations[1::2]])

    frequent_items = values(approx_frequent_narrations(spark, inputs.path))
    assert [(pattern, is_flagged) for pattern, _, is_flagged in frequent_items] == [
        ("", False),
        ("ex gratia relief É", False),
        ("ex-gratia interest relief fund #", True),
        ("upi/#", False),
    ]
    tolerance = 0.001 * len(narrations)
    assert [count for _, count, _ in frequent_items] == pytest.approx(
        [400, 400, 400, 40_000], abs=tolerance
    )


def test_audit_sample_has_exact_stratum_sizes_and_weights(spark, odd_dir):
    population_sql = "SELECT DISTINCT run_date, coll_cat, contract_id FROM prior_report"
    rows = run_sql(
        odd_dir, f"{population_sql} WHERE contract_id IS NOT NULL"
    ).to_pylist()
    population = {tuple(row.values()) for row in rows}
    stratum_sizes = Counter(member[:2] for member in population)

    sample = values(stratified_audit_sample(spark, odd_dir))
    sampled_keys = {row[:3] for row in sample}
    assert len(sampled_keys) == len(sample) and sampled_keys <= population
    assert Counter(row[:2] for row in sample) == {
        key: min(25, size) for key, size in stratum_sizes.items()
    }
    for *stratum, _, size, weight in sample:
        assert (
            size
            == stratum_sizes[tuple(stratum)]
            == pytest.approx(weight * min(25, size))
        )


def test_audit_sample_depends_on_seed_not_partitioning_or_duplicates(spark, odd_dir):
    prior_df = read_table(spark, odd_dir, "prior_report")
    sample = values(draw_audit_sample(prior_df, 5, seed=1))
    assert (
        values(draw_audit_sample(prior_df.union(prior_df).repartition(7), 5, seed=1))
        == sample
    )
    assert values(draw_audit_sample(prior_df, 5, seed=2)) != sample


def test_default_probabilities_with_closed_class_and_near_absorbing_state():
    transitions = np.array(
        [
            [1, 0, 0, 0, 0],
            [0, 0, 1, 0, 0],
            [0, 1, 0, 0, 0],
            [1e-6, 2e-6, 0, 1 - 4e-6, 1e-6],
            [0.5, 0, 0, 0.5, 0],
        ]
    )
    assert compute_default_probabilities(transitions) == pytest.approx(
        [0, 0, 0, 0.25, 1]
    )


def test_default_probabilities_match_limit_of_monthly_transitions(spark, odd_dir):
    transition_counts = np.zeros((9, 9))
    for transition in run_sql(
        odd_dir, render_statement("realized_roll_rates")
    ).to_pylist():
        transition_counts[
            transition["from_bucket"], transition["to_bucket"]
        ] += transition["contracts"]
    default_probs = np.zeros(9)
    for _ in range(20_000):
        default_probs = (
            transition_counts
            @ default_probs
            / np.maximum(transition_counts.sum(axis=1), 1)
        )
        default_probs[7] = 1

    latest_month_sql = f"SELECT * FROM ({render_statement('monthly_openings')}) QUALIFY month = max(month) OVER ()"
    expected = [
        (
            row["contract_id"],
            row["bucket"],
            row["opn_pos"],
            prob,
            prob * float(row["opn_pos"]),
        )
        for row in run_sql(
            odd_dir, f"{latest_month_sql} ORDER BY contract_id"
        ).to_pylist()
        for prob in [default_probs[row["bucket"]]]
    ]
    assert values(eventual_default_odds(spark, odd_dir)) == approx_rows(expected)
