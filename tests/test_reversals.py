"""Tests for matching reversals to receipts."""

import random
from collections import Counter
from datetime import datetime, timedelta
from operator import itemgetter

from duebook.plans.receipts.reversals import reversal_matching
from duebook.statements import render_statement
from tests.support import RUN_DATE, make_arrow_table, assert_same_table, run_sql


def brute_force_match_reversals(events: list[dict]) -> Counter:
    """Match each reversal to the latest eligible unmatched receipt by scanning all receipts."""
    deduplicated = list({tuple(event.values()): event for event in events}.values())
    deduplicated.sort(
        key=lambda event: (event["posted_at"] or datetime.min, event["amount"] or 0)
    )
    receipts, reversals = (
        [
            event
            for event in deduplicated
            if (event["event_type"] or "").lower() == event_type
        ]
        for event_type in ("transaction", "reversal")
    )
    matched_indices, row_counts = set(), Counter()
    get_fields = itemgetter("run_date", "contract_id", "amount", "posted_at")
    for run_date, contract_id, amount, ts in map(get_fields, reversals):
        candidates = [
            i
            for i, receipt in enumerate(receipts)
            if contract_id
            and amount
            and ts
            and receipt["posted_at"]
            and receipt["posted_at"] <= ts
            if (receipt["run_date"], receipt["contract_id"]) == (run_date, contract_id)
            if receipt["amount"] == abs(amount)
        ]
        outcome = None, "already_reversed" if candidates else "no_receipt"
        if unmatched_indices := [i for i in candidates if i not in matched_indices]:
            matched_indices.add(unmatched_indices[-1])
            outcome = receipts[unmatched_indices[-1]]["posted_at"], "matched"
        row_counts[(run_date, contract_id, amount, ts, *outcome)] += 1
    return row_counts


def test_reversal_matching_agrees_with_brute_force(spark, inputs):
    choice = random.Random(7).choice
    timestamps = [
        datetime(2024, 6, 3) + timedelta(minutes=17 * step) for step in range(30)
    ]
    events = [
        {
            "run_date": choice([RUN_DATE, RUN_DATE, "2024-06-23"]),
            "contract_id": choice(["CL1"] * 8 + ["cl1", "CL2", None]),
            "event_type": choice(
                ["Transaction", "Reversal"] * 5 + ["REVERSAL", "reversal ", None]
            ),
            "narration": choice(["a", "b", "", None]),
            "amount": choice([100] * 8 + [-100, 250, 0, None]),
            "posted_at": choice([*timestamps, None]),
        }
        for _ in range(1500)
    ]
    inputs.add("hybrid_events", *events, *events[:200])

    actual = reversal_matching(spark, inputs.path).toArrow()
    expected = brute_force_match_reversals(
        make_arrow_table("hybrid_events", events).to_pylist()
    )
    assert Counter(zip(*actual.to_pydict().values())) == expected
    assert {row[-1] for row in expected} == {
        "matched",
        "already_reversed",
        "no_receipt",
    }
    assert_same_table(
        actual, run_sql(inputs.path, render_statement("reversal_matching"))
    )
