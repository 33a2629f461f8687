"""Edge-case tests for reconciliation and allocation, with hand-computed expected results."""

from datetime import date

from duebook.plans.history.cash import cash_state_replay
from duebook.plans.quality.control_sheets import unmatched_override_ids
from duebook.plans.receipts import allocation, reconciliation
from duebook.policy import STANDARD_POLICY
from tests.support import values


def test_reconciles_cash_notices_against_postings(spark, inputs):
    notices = {
        "LAST DAY": ("2024-06-01", 50),
        "DAY AFTER": ("2024-06-01", 50),
        "STILL RUNNING": ("2024-06-17", 50),
        "NO AMOUNT": ("2024-06-01", 0),
    }
    for contract_id, (day, amount) in notices.items():
        notice = {"cih_flag": "YES", "transaction_date": day, "notice_amount": amount}
        inputs.add("cih_notices", {**notice, "contract_id": contract_id.lower()})
    inputs.add(
        "payments",
        {"contract_id": "LAST DAY", "posted_at": "2024-06-08 23:59:59", "excess": 50},
        {"contract_id": "DAY AFTER", "posted_at": "2024-06-09 00:00:00", "excess": 50},
        {
            "contract_id": "STILL RUNNING",
            "posted_at": "2024-06-18 00:00:00",
            "excess": 49,
        },
    )
    inputs.add(
        "hybrid_events",
        {"contract_id": "NO AMOUNT", "posted_at": "2024-06-01 00:00:00"},
    )

    reconciled_df = reconciliation.cash_notice_reconciliation(spark, inputs.path)
    assert values(reconciled_df, "contract_id", "status", "posted_on") == [
        ("DAY AFTER", "missing", None),
        ("LAST DAY", "posted", date(2024, 6, 8)),
        ("NO AMOUNT", "other_amount", None),
        ("STILL RUNNING", "pending", None),
    ]


def test_hybrid_row_counts_once_for_transaction_with_multiple_receipt_dates(
    spark, inputs
):
    for day in ("2024-06-09", "2024-06-10"):
        inputs.add(
            "payments", {"transaction_id": "T", "receipt_date": day, "excess": 7}
        )
    for day in (
        "2024-06-11",
        "2024-06-11",
        "6/11/2024",
        "2024-06-12",
        "2024-06-13",
        None,
    ):
        inputs.add("hybrid_events", {"event_date": day, "amount": 7})
    duplicates_df = reconciliation.cross_feed_double_postings(spark, inputs.path)
    assert values(duplicates_df, "hybrid_rows", "days_apart") == [(3, 1)]


def test_receipts_are_allocated_to_oldest_instalment_first(spark, inputs):
    par_line = {
        "run_date": "2024-05-24",
        "total_late_days": 9,
        "installment_amount": 100,
    }
    for month in (3, 4, 5):
        inputs.add(
            "par_lines", {**par_line, "instalment_due_date": date(2024, month, 5)}
        )
    receipts = [
        ("05-23", 999),
        ("05-24", 60),
        ("06-02", 70),
        ("06-02", 70),
        ("06-24", 999),
    ]
    for day, amount in [*receipts, ("06-03", -50)]:
        inputs.add(
            "payments", {"payment_date": f"2024-{day}", "principal_paid": amount}
        )

    allocated_df = allocation.oldest_first_allocation(spark, inputs.path)
    assert values(allocated_df, "instalment_due_date", "allocated", "cleared_on") == [
        (date(2024, 3, 5), 100, date(2024, 6, 2)),
        (date(2024, 4, 5), 30, None),
        (date(2024, 5, 5), 0, None),
    ]


def test_contract_ids_match_as_whole_tokens_anywhere_in_narration(spark, inputs):
    first_id = "CL0000000001"
    second_id = "CL0000000002"
    cases = {
        "words " * 5000 + first_id.lower(): (1, "matched", first_id),
        f"_{first_id}/{first_id},CL0000000009": (2, "matched", first_id),
        f"{first_id} {second_id}": (2, "ambiguous", None),
        "for CL0000000009": (1, "unknown", None),
        f"X{first_id} {first_id}3 {STANDARD_POLICY.suspense_contract}": (
            0,
            "no_hint",
            None,
        ),
        None: (0, "no_hint", None),
    }
    inputs.add("prior_report", {"contract_id": first_id}, {"contract_id": second_id})
    for i, narration in enumerate(cases):
        suspense_row = {
            "contract_id": STANDARD_POLICY.suspense_contract,
            "narration": narration,
        }
        inputs.add("payments", {**suspense_row, "transaction_id": i})
    proposals_df = allocation.suspense_reallocation(spark, inputs.path).drop(
        "run_date", "amount"
    )
    assert [row[1:] for row in values(proposals_df)] == list(cases.values())


def test_unmatched_override_ids_are_classified_by_cause(spark, inputs):
    cases = {
        "  ": ("blank", 0, None),
        " cl100": ("case_or_space", 1, "CL100"),
        "CL10": ("typo", 2, "CL100"),
        "CL1000": ("typo", 1, "CL100"),
        "LC100": ("unknown", 0, None),
        "a pasted remark " * 20_000: ("unknown", 0, None),
    }
    inputs.add("prior_report", {"contract_id": "CL100"}, {"contract_id": "CL101"})
    inputs.add(
        "cih_removals", *[{"contract_id": raw_id} for raw_id in [*cases, "CL101", None]]
    )
    unmatched_df = unmatched_override_ids(spark, inputs.path).drop("entries")
    assert {row[0]: row[1:] for row in values(unmatched_df)} == cases


def test_cash_flag_carries_forward_until_removed_or_loan_is_absent_from_run(
    spark, inputs
):
    run_dates = [date(2024, month, 24) for month in (1, 2, 3, 4)]
    inputs.add("prior_report", *[{"run_date": day} for day in run_dates])
    inputs.add("cih_notices", {"run_date": run_dates[0], "cih_flag": "yes"})
    inputs.add("cih_removals", {"cih_date": "2024-03-01", "cih_flag": "no"})
    for day in (run_dates[0], run_dates[2], run_dates[3]):
        inputs.add(
            "prior_report", {"run_date": day, "contract_id": "SKIPS", "cih_flag": "Yes"}
        )

    replayed = values(
        cash_state_replay(spark, inputs.path), "contract_id", "run_date", "days_held"
    )
    assert [days_held for *_, days_held in replayed] == [0, 31, None, None, 0, 0, 31]
