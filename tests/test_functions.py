"""Unit tests for column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from procurelens.functions import gstin, numbers, parsing, periods, text
from procurelens.policy import DEFAULT_POLICY, Policy, Weights
from tests.builders import GSTIN, OTHER_GSTIN


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression over the `value` column against an {input: expected} dict."""

    def assert_results(expression, cases: dict, data_type: str = "string") -> None:
        result_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        ).select("value", expression)
        assert dict(result_df.collect()) == cases

    return assert_results


def test_only_exact_null_markers_parse_as_null(check):
    unchanged = {value: value for value in ("na", " NA", "NA ", " ", "-None", "0")}
    check(
        parsing.read_text("value"),
        dict.fromkeys([None, "", "NA", "#N/A N/A", "-1.#QNAN", "-nan"]) | unchanged,
    )


def test_read_date_accepts_only_valid_iso_dates(check):
    invalid = [
        "2023-02-29",
        "2024",
        "2024-1-5",
        "05-01-2024",
        "2024-05-01T10:00",
        "2024-05-01\n",
        "0000-01-01",
    ]
    valid = {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    check(parsing.read_date("value"), dict.fromkeys([*invalid, None]) | valid)


def test_read_number_rejects_malformed_and_out_of_range_values(check):
    invalid = [
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        "1,000",
        "१२",
        "\t1",
        "1\n",
        ".",
        "1e",
        None,
    ]
    invalid += ["1e15", "-1000000000000000", "1e999"]
    valid = {
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "2E3": 2000.0,
        "0000000000000000007": 7.0,
        "9.9e14": 9.9e14,
    }
    check(parsing.read_number("value"), dict.fromkeys(invalid) | valid)


def test_read_amount_rounds_half_away_from_zero_without_float_error(check):
    cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999999999999999999999999": "1.00",
        "1005e-3": "1.01",
        "999999999999999.99": "999999999999999.99",
        "0e50": "0",
        "1e-999999999": "0",
    }
    check(
        parsing.read_amount("value"),
        {raw: Decimal(amount) for raw, amount in cases.items()} | {"1e15": None},
    )


def test_read_whole_number_accepts_only_integers_in_int_range(check):
    cases = {"30.0": 30, "3e1": 30, "-5": -5, "30.5": None, "3e9": None, "Net 30": None}
    check(parsing.read_whole_number("value"), cases)


def test_scores_round_half_up_despite_float_error(check):
    cases = {74.14999999999999: 74.2, 74.1499: 74.1, 0.25: 0.3, None: None}
    check(numbers.round_score(col("value")), cases, "double")


def test_clip_preserves_null(check):
    check(
        numbers.clip(col("value"), 0, 100),
        {-30.0: 0.0, 50.0: 50.0, 101.0: 100.0, None: None},
        "double",
    )


def test_share_exceeds_is_exact_and_handles_negative_totals(check):
    cases = {
        Decimal(100): False,
        Decimal("99.99"): True,
        Decimal(0): False,
        Decimal(-100): False,
    }
    check(
        numbers.share_exceeds(lit(Decimal(35)), col("value"), 35),
        cases,
        "decimal(18,2)",
    )


def test_format_rupees_rounds_half_to_even(check):
    cases = {
        "1234568.50": "₹1,234,568",
        "1234569.50": "₹1,234,570",
        "0": "₹0",
        "-0.40": "₹-0",
        "-1234": "₹-1,234",
    }
    check(
        text.format_rupees("value"),
        {Decimal(raw): formatted for raw, formatted in cases.items()} | {None: None},
        "decimal(18,2)",
    )


def test_normalize_invoice_number(check):
    cases = {
        "ab/24/007 ": "AB247",
        "000": "0",
        "A100-00": "A1000",
        "é01é02": "12",
        "--": "",
    }
    check(text.normalize_invoice_number("value"), cases)


def test_gstins_are_normalized_before_format_validation(check):
    valid = [GSTIN, f"\t {GSTIN.lower()}\N{NBSP}\N{EM SPACE}", f"{GSTIN}\n"]
    invalid = [
        None,
        GSTIN[:14],
        GSTIN + "A",
        "41ABCDE1234FAZA",
        "४१ABCDE1234F1ZA",
        "41ABCDE 1234F1ZA",
    ]
    expression = gstin.is_well_formed(gstin.normalize_gstin(col("value")))
    check(expression, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))


def test_check_character(check):
    check(
        gstin.compute_check_character(col("value")),
        {GSTIN: "A", OTHER_GSTIN: "A", "41ABCDE1235F1ZA": "9"},
    )


def test_tax_calendar(check):
    year_starts = {
        date(2025, 3, 31): date(2024, 4, 1),
        date(2024, 5, 31): date(2024, 4, 1),
    }
    year_starts[date(2025, 4, 1)] = date(2025, 4, 1)
    check(periods.financial_year_start("value"), year_starts, "date")
    check(
        periods.filing_due_date("value"),
        {date(2024, 12, 31): date(2025, 1, 11)},
        "date",
    )
    assert periods.previous_year_start(date(2025, 3, 31)) == date(2023, 4, 1)
    assert periods.previous_year_start(date(2025, 4, 1)) == date(2024, 4, 1)


def test_policy_is_read_from_json():
    policy = Policy.from_json(
        '{"weights": {"payment": 0.3, "delivery": 0.25}, "paid_statuses": ["Paid", "Late"]}'
    )
    assert policy == Policy(
        weights=Weights(0.3, 0.25, 0.25, 0.2), paid_statuses=("Paid", "Late")
    )
    assert Policy.from_json("{}") == DEFAULT_POLICY


@pytest.mark.parametrize(
    "fields", ['{"weights": {"gst": 0.5}}', '{"tier_floors": [60, 75, 90]}']
)
def test_rejects_invalid_policy(fields):
    with pytest.raises(ValueError):
        Policy.from_json(fields)
