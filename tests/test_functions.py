"""Edge case tests for column expressions."""

import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duebook.functions import buckets, conditions, dates, numbers, text
from tests import plain_python

RAW_VALUES = [
    *[
        "45467",
        "45467.75",
        "0",
        "0.5",
        "1",
        "2958465.9",
        "2958466",
        "000045467",
        "+45467",
    ],
    *[
        "2024-06-24",
        "2024-02-29 23:59:59",
        "2023-02-29",
        "2024-06-24 24:00:00",
        "0000-01-01",
    ],
    *[
        "2024-03-10 02:30:00",
        "2024-06-24 10:00:60",
        "2024-06-24T10:00:00",
        "1582-10-10",
    ],
    *["6/24/2024", "06/04/2024", "31/05/2024", "6/24/24", "2024-6-4", "2024-06-24\n"],
    *[
        "1,20,500",
        "-3.7",
        "2.675",
        "-0.005",
        "1e3",
        "NaN",
        "1200/-",
        ".5",
        "5.",
        "\t5",
        "",
        " ",
    ],
    *[
        "9999999999999999.994",
        "9999999999999999.995",
        "2147483647.9",
        "2147483648",
        "9" * 60,
    ],
    *[
        "0." + "9" * 60,
        "\N{DEVANAGARI DIGIT ONE}",
        "\N{NO-BREAK SPACE}5",
        "today",
        "epoch",
    ],
]


def evaluate(spark, function, cases):
    """Apply a column function to each case and return a dict of input to result."""
    df = spark.createDataFrame(pa.table({"value": list(cases)}))
    return dict(df.select("value", function("value")).collect())


def generate_fuzzed_values(count: int) -> set[str | None]:
    """Return None, ``RAW_VALUES`` and random single-character mutations of those values."""
    rng = random.Random(0)
    samples = {None, *RAW_VALUES}
    while len(samples) < count:
        value = rng.choice(RAW_VALUES)
        pos = rng.randrange(len(value) + 1)
        char = rng.choice(["", *"0123456789 ,.-+/:"])
        samples.add(value[:pos] + char + value[pos + rng.randrange(2) :])
    return samples


@pytest.mark.parametrize(
    ("function", "second_opinion"),
    [
        (dates.parse_timestamp, plain_python.sheet_time),
        (dates.parse_mixed_date, plain_python.mixed_date),
        (numbers.to_number, plain_python.amount),
        (numbers.to_whole_days, plain_python.whole_days),
    ],
)
def test_parsers_match_python_reference_implementation(spark, function, second_opinion):
    cases = generate_fuzzed_values(5000)
    assert evaluate(spark, function, cases) == {
        case: second_opinion(case) for case in cases
    }


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            dates.parse_mixed_date,
            {"45467.75": date(2024, 6, 24), " 6/4/2024 ": date(2024, 6, 4), "0": None},
        ),
        (
            dates.mixed_date_form,
            {
                "1": "serial",
                "2024-06-24": "iso",
                "6/4/2024": "month_first",
                "00.0": "none",
            }
            | {" ": "none", "0.5": "unreadable", "2024-02-30": "unreadable"},
        ),
        (numbers.to_number, {" 1,20,500.505": Decimal("120500.51"), "nil": None}),
        (
            lambda column: numbers.to_number(column, strip_commas=False),
            {"1,200": None, "12": 12},
        ),
        (numbers.to_whole_days, {"30.9": 30, "-3.7": -3}),
        (dates.days_to_month_end, {date(2024, 2, 23): 6, date(2024, 12, 31): 0}),
        (dates.as_of_date, {date(2024, 3, 1): date(2024, 2, 29)}),
        (dates.is_31_day_month, {date(2024, 7, 1): True, date(2024, 6, 30): False}),
        (
            lambda column: F.array(*dates.override_bounds(column)),
            {
                date(2024, 6, 29): [datetime(2024, 6, 1), datetime(2024, 6, 30)],
                date(2024, 6, 30): [datetime(2024, 6, 1), datetime(2024, 7, 31)],
            },
        ),
        (
            buckets.dpd_bucket,
            {
                None: None,
                -1: None,
                0: "0=CURRENT",
                1: "A=1-30",
                30: "A=1-30",
                31: "B=31-60",
            }
            | {180: "F=151-180", 181: "G=180+", 2**31 - 1: "G=180+"},
        ),
        (buckets.bucket_or_current, {-5: 0, 61: 3, None: None}),
        (
            buckets.bucket_ordinal,
            {"0=CURRENT": 0, "G=180+": 7, "H=OTR": None, "a=1-30": None},
        ),
        (
            text.is_auto_debit,
            {
                "PDC": True,
                "e-NACH": True,
                "PDC ": False,
                "PDC CHEQUE": False,
                None: False,
            },
        ),
        (text.says_yes, {"YES": True, "Y": False, "yes ": False, None: False}),
        (text.tidy_mode, {" NEFT ": "neft", " ": "unknown", None: "unknown"}),
        (text.normalize_id, {" cl1": " CL1", None: None}),
        (text.wording, {"UPI/0042 \N{GREEK CAPITAL LETTER OMEGA}7": "upi/# Ω#"}),
        (text.file_suffix, {"a.v1.CSV": "CSV", "csv": "", "a.": ""}),
    ],
)
def test_known_values(spark, function, expected):
    assert evaluate(spark, function, expected) == expected


def test_strict_timestamp_parsing_allows_blanks_and_rejects_invalid_values(spark):
    def parse_strict(column):
        return dates.parse_timestamp(column, strict=True)

    expected = {" ": None, None: None, "6/4/2024": datetime(2024, 6, 4)}
    assert evaluate(spark, parse_strict, expected) == expected
    with pytest.raises(PySparkException, match="unreadable date: pending"):
        evaluate(spark, parse_strict, ["pending"])


def test_override_when_applies_last_match_and_ignores_null_conditions(spark):
    def assign_label(column):
        rules = [(F.col(column) > 0, "late"), (F.col(column) > 90, "very late")]
        return conditions.override_when(F.lit("fine"), rules)

    expected = {None: "fine", 0: "fine", 5: "late", 91: "very late"}
    assert evaluate(spark, assign_label, expected) == expected


def test_custom_formats_take_precedence_and_ignore_session_time_zone(spark):
    formats = ["dd-MMM-yyyy", "yyyy-MM-dd'T'HH:mm:ss", "d/M/yyyy"]
    timestamp_cases = {
        " 24-Jun-2024": datetime(2024, 6, 24),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "06/04/2024": datetime(2024, 4, 6),
        "2024-06-24": datetime(2024, 6, 24),
        "31-Jun-2024": None,
    }
    assert (
        evaluate(
            spark,
            lambda column: dates.parse_timestamp(column, formats),
            timestamp_cases,
        )
        == timestamp_cases
    )
    date_cases = {
        "24-Jun-2024": date(2024, 6, 24),
        "45467": date(2024, 6, 24),
        "soon": None,
    }
    assert (
        evaluate(
            spark, lambda column: dates.parse_mixed_date(column, formats), date_cases
        )
        == date_cases
    )
