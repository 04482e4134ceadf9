"""Test scores, tiers and ranks against hand-calculated values."""

from __future__ import annotations

import pytest

from procurelens.books import Books
from procurelens.operators import scoring
from procurelens.policy import Policy, Weights
from tests.builders import make_delivery, make_filing, make_invoice, make_vendor
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([("Paid", False, False)] * 2, 100),
        ([("Paid", True, False)] * 2, 40),
        ([("Paid", True, True)] * 2, 0),
        ([("Late", True, False), ("paid", True, False)], 100),
        (
            [
                ("Paid", True, False),
                ("Paid", False, False),
                ("Pending", False, True),
                (None, False, False),
            ],
            60,
        ),
    ],
)
def test_payment_score(spark, rows, expected):
    schema = (
        "vendor_id string, status string, is_late_payment boolean, is_overdue boolean"
    )
    invoices_df = spark.createDataFrame([("V1", *row) for row in rows], schema)
    assert scoring.payment_score(invoices_df).first().payment_score == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(True, 100.0)] * 2, 100),
        ([(False, 100.0)] * 2, 40),
        ([(True, 80.0)] * 2, 92),
        ([(False, None)], 40),
        ([(False, 300.0)], 100),
    ],
)
def test_delivery_score(spark, rows, expected):
    schema = "vendor_id string, on_time boolean, fill_rate_pct double"
    deliveries_df = spark.createDataFrame([("V1", *row) for row in rows], schema)
    assert scoring.delivery_score(
        deliveries_df
    ).first().delivery_score == pytest.approx(expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(5.0, 0.0)] * 2, 100),
        ([(4.5, 8.0), (4.8, 9.0)], 69.6),
        ([(None, None)], 72),
        ([(0.0, 20.0)], 0),
    ],
)
def test_quality_score(spark, rows, expected):
    schema = "vendor_id string, quality_score double, defect_rate_pct double"
    deliveries_df = spark.createDataFrame([("V1", *row) for row in rows], schema)
    assert scoring.quality_score(deliveries_df).first().quality_score == pytest.approx(
        expected
    )


def test_tier_lower_bounds_are_inclusive(spark):
    schema = ", ".join(f"{name} double" for name in scoring.DIMENSIONS)
    scores_df = spark.createDataFrame(
        [(score,) * 4 for score in (89.95, 89.94, 75.0, 60.0, 59.9)], schema
    )
    assert_same_rows(
        scoring.add_score_and_tier(scores_df).select("composite_score", "tier"),
        [
            (90.0, "Excellent"),
            (89.9, "Good"),
            (75.0, "Good"),
            (60.0, "Average"),
            (59.9, "Poor"),
        ],
    )


@pytest.fixture
def folder(exports):
    return exports(
        vendors=[
            make_vendor(None),
            make_vendor("idle"),
            make_vendor("good"),
            make_vendor("unfiled"),
        ],
        invoices=[
            make_invoice("I1", "good"),
            make_invoice("I2", "unfiled"),
            make_invoice("I3", "stranger"),
            make_invoice("I4", None),
        ],
        gstr2a=[make_filing("I1"), make_filing("I4")],
        deliveries=[make_delivery("good"), make_delivery(None)],
    )


def test_scorecard_has_one_row_per_vendor_master_record(spark, folder):
    assert_same_rows(
        Books(spark, folder).scorecard.drop("vendor_name", "category", "state"),
        [
            (1, "good", 100.0, 100.0, 100.0, 100.0, 100.0, "Excellent"),
            (2, "unfiled", 100.0, 50.0, 50.0, 0.0, 52.5, "Poor"),
            (3, "idle", 50.0, 50.0, 50.0, 50.0, 50.0, "Poor"),
            (4, None, 50.0, 50.0, 50.0, 50.0, 50.0, "Poor"),
        ],
    )


def test_scorecard_uses_custom_policy(spark, folder):
    policy = Policy(
        weights=Weights(0.5, 0.5, 0, 0), neutral_score=20, tier_floors=(99, 60, 20)
    )
    assert_same_rows(
        Books(spark, folder, policy=policy).scores.select(
            "vendor_id", "composite_score", "tier"
        ),
        [
            ("good", 100.0, "Excellent"),
            ("unfiled", 60.0, "Good"),
            ("idle", 20.0, "Average"),
            (None, 20.0, "Average"),
        ],
    )
