"""Tests for the daily run's business rules, with hand-computed expected results."""

from dataclasses import replace
from datetime import date

from duebook.plans.receipts.eligibility import payment_eligibility
from duebook.plans.reporting import daily
from duebook.policy import STANDARD_POLICY
from tests.support import RUN_DATE, values

# Inputs: run date, bucket label, risk label, opening DPD and late days.
# Expected: projected DPD, status and roll class.
STATUS_CASES = {
    "not on the arrears feed": (
        "2024-06-24",
        "0=CURRENT",
        None,
        0,
        None,
        7,
        "RESO",
        "NORM",
    ),
    "current label beats buckets": (
        "2024-06-24",
        "0=CURRENT",
        None,
        20,
        3,
        10,
        "UNRESO",
        "FLOW",
    ),
    "top of the bucket": ("2024-06-24", "A=1-30", None, 20, 23, 30, "RESO", "STAB"),
    "one day over": ("2024-06-24", "A=1-30", None, 20, 24, 31, "UNRESO", "FLOW"),
    "better bucket": ("2024-06-24", "C=61-90", None, 75, 10, 17, "RESO", "ROLLBACK"),
    "early risk in first bucket": (
        "2024-06-24",
        "A=1-30",
        "A=1-7",
        5,
        10,
        17,
        "RESO",
        "STAB",
    ),
    "early risk elsewhere": (
        "2024-06-24",
        "B=31-60",
        "A=1-7",
        45,
        10,
        17,
        "UNRESO",
        "FLOW",
    ),
    "early risk unlabelled": (
        "2024-06-24",
        None,
        "A=1-7",
        45,
        10,
        17,
        "UNRESO",
        "FLOW",
    ),
    "deep below the cut-off": (
        "2024-06-24",
        "G=180+",
        None,
        200,
        82,
        89,
        "RESO",
        "ROLLBACK",
    ),
    "deep at the cut-off": (
        "2024-06-24",
        "G=180+",
        None,
        200,
        83,
        90,
        "UNRESO",
        "FLOW",
    ),
    "deep beats early risk": (
        "2024-06-24",
        "G=180+",
        "A=1-7",
        200,
        10,
        17,
        "RESO",
        "ROLLBACK",
    ),
    "restructured but not deep": (
        "2024-06-24",
        "H=OTR",
        None,
        180,
        173,
        180,
        "RESO",
        "STAB",
    ),
    "181 is the last bucket": (
        "2024-06-24",
        "F=151-180",
        None,
        180,
        174,
        181,
        "UNRESO",
        "FLOW",
    ),
    "negative opening": ("2024-06-24", "A=1-30", None, -5, 10, 17, "RESO", "ROLLBACK"),
    "31st day forgiven": ("2024-07-24", "A=1-30", None, 30, 23, 30, "RESO", "STAB"),
    "31st day not forgiven": (
        "2024-07-24",
        "A=1-30",
        None,
        29,
        23,
        31,
        "UNRESO",
        "FLOW",
    ),
    "run on the first": ("2024-07-01", "A=1-30", None, 30, 0, -1, "RESO", "NORM"),
    "leap February": ("2024-02-24", "A=1-30", None, 30, 25, 31, "UNRESO", "FLOW"),
}

# Inputs: bucket label, cash date, bounce date, payment mode and whether the payment is on an OTS
# (old-payment) list. Expected: eligibility verdict. Every payment is received on 10 June.
PAYMENT_CASES = {
    "cheque on a deep loan": ("G=180+", None, None, "PDC", False, "auto_debit"),
    "mandate on a restructured loan": (
        "H=OTR",
        "0",
        None,
        "e-NACH",
        False,
        "auto_debit",
    ),
    "other cheque": ("G=180+", None, None, "PDC CHEQUE", False, "counted"),
    "no mode": ("G=180+", None, None, None, False, "counted"),
    "cash date": ("G=180+", "45448", None, "NACH", False, "counted"),
    "old debit": ("G=180+", None, None, "NACH", True, "ots_exempt"),
    "before the bounce": ("0=CURRENT", None, "6/11/2024", "CASH", False, "pre_bounce"),
    "day of the bounce": (
        "0=CURRENT",
        None,
        "2024-06-10 18:00:00",
        "CASH",
        False,
        "counted",
    ),
    "no bounce": ("0=CURRENT", None, None, "CASH", False, "counted"),
    "old and before the bounce": (
        "0=CURRENT",
        None,
        "2024-06-11",
        "CASH",
        True,
        "ots_exempt",
    ),
    "late loan that bounced": ("A=1-30", None, "2024-06-11", "NACH", True, "counted"),
    "no label": (None, None, None, "NACH", False, "counted"),
}


def add_unresolved_loans(inputs, *loans, run_date=RUN_DATE):
    """Add loans that the status rules classify as UNRESO and FLOW by default."""
    dated_loans = [{**loan, "run_date": run_date} for loan in loans]
    inputs.add("prior_report", *dated_loans)
    inputs.add("par_lines", *[{**loan, "total_late_days": 50} for loan in dated_loans])


def test_status_rules(spark, inputs):
    fields = ("run_date", "coll_cat", "risk_cat", "opn_dpd", "total_late_days")
    loans = [
        dict(zip(fields, case), contract_id=name) for name, case in STATUS_CASES.items()
    ]
    inputs.add("prior_report", *loans)
    inputs.add(
        "par_lines", *[loan for loan in loans if loan["total_late_days"] is not None]
    )

    status_df = daily.resolution_status(spark, inputs.path)
    actual = values(status_df, "contract_id", "new_opening", "cih_reso", "reso_rate")
    assert actual == sorted((name, *case[5:]) for name, case in STATUS_CASES.items())


def test_book_includes_only_exact_pool_matches_and_eligible_arrears(spark, inputs):
    pools = ["LK", "80:20\N{NO-BREAK SPACE}", "80:20", "lk", "LK ", None]
    for i, pool in enumerate(pools):
        inputs.add("prior_report", {"colend_ratio": pool, "opn_dpd": i})
    for ageing_band, late_days in {" ": 90, "  ": 7, None: 5}.items():
        inputs.add(
            "par_lines", {"ageing_for_par": ageing_band, "total_late_days": late_days}
        )
    status_df = daily.resolution_status(spark, inputs.path)
    assert values(status_df, "opn_dpd", "current_dpd") == [(0, 7), (1, 7)]


def test_policy_overrides_deep_delinquency_cutoff(spark, inputs):
    add_unresolved_loans(inputs, {"coll_cat": "G=180+", "opn_dpd": 200})
    strict_policy = replace(STANDARD_POLICY, deep_cutoff_days=30)
    assert values(daily.resolution_status(spark, inputs.path), "cih_reso") == ["RESO"]
    status_df = daily.resolution_status(spark, inputs.path, policy=strict_policy)
    assert values(status_df, "cih_reso") == ["UNRESO"]


def test_payment_rules_are_the_same_on_both_feeds(spark, inputs):
    fields = ("coll_cat", "cih_date", "bounced_date", "payment_mode", "is_old")
    rows = [
        dict(zip(fields, case), contract_id=name, transaction_id=name, narration=name)
        for name, case in PAYMENT_CASES.items()
    ]
    for table in ("prior_report", "payments", "hybrid_events"):
        inputs.add(table, *rows)
    for table in ("ots_normal", "ots_hybrid"):
        inputs.add(table, *[row for row in rows + rows if row["is_old"]])

    verdicts = values(payment_eligibility(spark, inputs.path), "contract_id", "verdict")
    assert verdicts == sorted(
        2 * [(name, case[-1]) for name, case in PAYMENT_CASES.items()]
    )


def test_collected_totals(spark, inputs):
    paid = {"principal_paid": 100, "interest_paid": 10, "excess": 1, "charges_paid": 5}
    inputs.add(
        "payments",
        {**paid, "contract_id": "both feeds"},
        {**paid, "contract_id": "missing part", "excess": None},
        {**paid, "contract_id": "listed twice"},
        {**paid, "contract_id": "post-dated", "payment_date": "2025-01-01"},
        {
            **paid,
            "contract_id": "last month",
            "payment_date": "2024-05-31",
            "transaction_id": "T",
        },
        {**paid, "contract_id": "transfer", "payment_mode": "BT TRANSFER CASE"},
        {
            **paid,
            "contract_id": "relief",
            "narration": "under EX-GRATIA interest relief fund",
        },
        {**paid, "contract_id": None},
    )
    inputs.add("ots_normal", {"transaction_id": "T"}, {"transaction_id": None})
    inputs.add("hybrid_events", {"contract_id": "both feeds", "amount": 40})
    inputs.add(
        "prior_report", *2 * [{"contract_id": "listed twice", "colend_ratio": "other"}]
    )

    assert values(daily.collected_totals(spark, inputs.path).drop("run_date")) == [
        ("both feeds", 151, 5),
        ("listed twice", 222, 10),
        ("missing part", 0, 5),
        ("post-dated", 111, 5),
    ]


def test_cash_notices_and_removals(spark, inputs):
    prior_cash_state = {"cih_flag": "Yes", "cih_date": "45448", "cih_amt": 9}
    add_unresolved_loans(
        inputs,
        {"contract_id": "NOTICED"},
        {"contract_id": "REMOVED"},
        {"contract_id": "CARRIED", **prior_cash_state},
        {"contract_id": "ERASED", **prior_cash_state},
    )
    inputs.add(
        "cih_notices",
        {"contract_id": "noticed", "cih_flag": "Yes", "cih_amt": "1,200"},
        {"contract_id": "REMOVED", "cih_flag": "yes"},
        {"contract_id": "ERASED"},
        {"contract_id": "CARRIED", "run_date": "2024-06-23"},
    )
    inputs.add(
        "cih_removals",
        {
            "contract_id": "REMOVED",
            "cih_flag": "no",
            "cih_amt": "0",
            "cih_date": "6/3/2024",
        },
        {"contract_id": "noticed", "cih_flag": "no", "cih_date": "6/3/2024"},
        {"contract_id": "CARRIED", "cih_flag": "no", "cih_date": "2024-06-30 00:00:01"},
    )
    assert values(
        daily.adjusted_status(spark, inputs.path).drop("run_date", "reso_rate")
    ) == [
        ("CARRIED", "CIH", "Yes", date(2024, 6, 5), 9),
        ("ERASED", "UNRESO", None, RUN_DATE, None),
        ("NOTICED", "CIH", "Yes", RUN_DATE, 1200),
        ("REMOVED", "CIH", "no", date(2024, 6, 3), 0),
    ]


def test_manual_overrides(spark, inputs):
    loans = [{"contract_id": name} for name in ("BOTH", "JULY", "MISTYPED")]
    add_unresolved_loans(inputs, *loans, run_date="2024-06-29")
    add_unresolved_loans(inputs, {"contract_id": "JULY"}, run_date="2024-06-30")
    inputs.add(
        "manual_overrides",
        {
            "contract_id": "BOTH",
            "sheet": "manual_unreso",
            "override_date": "2024-06-01",
        },
        {"contract_id": "BOTH", "sheet": "manual_reso", "override_date": "2024-06-20"},
        {"contract_id": "JULY", "sheet": "manual_reso", "override_date": "2024-07-15"},
        {
            "contract_id": "mistyped",
            "sheet": "manual_reso",
            "override_date": "2024-06-20",
        },
    )
    status_df = daily.adjusted_status(spark, inputs.path)
    assert values(status_df, "run_date", "contract_id", "cih_reso", "reso_rate") == [
        (date(2024, 6, 29), "BOTH", "unreso", "FLOW"),
        (date(2024, 6, 29), "JULY", "UNRESO", "FLOW"),
        (date(2024, 6, 29), "MISTYPED", "UNRESO", "FLOW"),
        (date(2024, 6, 30), "JULY", "reso", "FLOW"),
    ]


def test_report_repeats_totals_and_appends_bounces(spark, inputs):
    add_unresolved_loans(inputs, {})
    inputs.add("cih_notices", {"cih_flag": "yes"}, {"cih_flag": "no"})
    inputs.add(
        "bounces",
        {},
        {"contract_id": "NEW"},
        {"contract_id": "HELD", "drr_status": "Hold"},
    )
    inputs.add(
        "payments", {"principal_paid": 70}, {"contract_id": "UNKNOWN", "excess": 1}
    )

    report_df = daily.daily_report(spark, inputs.path)
    assert values(
        report_df, "contract_id", "cih_reso", "reso_status", "opn_dpd", "emi_collected"
    ) == [
        ("CL1", "CIH", "UNRESO", 20, 70),
        ("CL1", "UNRESO", "UNRESO", 20, 70),
        ("NEW", None, None, None, 0),
    ]
