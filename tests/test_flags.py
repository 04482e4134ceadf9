"""Test that each risk rule triggers just beyond its threshold, but not at the threshold itself."""

from __future__ import annotations

from decimal import Decimal

import pytest

from procurelens.operators import flags
from procurelens.plans.dashboard import flag_report, scorecard_filter
from procurelens.plans.risk import risk_flags
from tests.builders import make_vendor
from tests.comparison import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("rule", "column", "silent", "firing", "expected"),
    [
        (
            flags.low_score,
            "composite_score double",
            60.0,
            59.9,
            ("Low composite score", "High", "Score: 59.9"),
        ),
        (
            lambda: flags.low_score(46),
            "composite_score double",
            46.0,
            45.0,
            ("Low composite score", "High", "Score: 45.0"),
        ),
        (
            flags.poor_delivery,
            "delivery_score double",
            65.0,
            0.0,
            ("Poor delivery performance", "Medium", "Delivery score: 0.0"),
        ),
        (
            flags.low_gst_compliance,
            "gst_score double",
            70.0,
            69.9,
            ("Low GST compliance", "Medium", "GST score: 69.9"),
        ),
        (
            flags.itc_at_risk,
            "itc_at_risk decimal(28,2)",
            Decimal(10000),
            Decimal("10000.01"),
            ("ITC at risk", "High", "₹10,000 ITC at risk"),
        ),
    ],
)
def test_threshold_rules(spark, rule, column, silent, firing, expected):
    rows = [("on", "A", silent), ("past", None, firing), ("unknown", "C", None)]
    df = spark.createDataFrame(rows, f"vendor_id string, vendor_name string, {column}")
    assert collect_rows(flags.apply_flag_rules(df, rule())) == [
        ("past", None, *expected)
    ]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([15, 20, 15, 15, 15, 15, 5], []),
        (
            [15, "20.05", 15, 15, 15, 15, "4.95"],
            [("V1, V0", "Top 2 vendors = 35.1% of total spend")],
        ),
        ([7], [("V0", "Top 2 vendors = 100.0% of total spend")]),
        ([5, -5], []),
        ([], []),
    ],
)
def test_spend_concentration(spark, amounts, expected):
    rows = [(f"V{n}", Decimal(amount)) for n, amount in enumerate(amounts)]
    flags_df = flags.flag_spend_concentration(
        spark.createDataFrame(rows, "vendor_id string, spend decimal(28,2)")
    )
    assert flags_df.columns == [
        "vendor_id",
        "vendor_name",
        "flag",
        "severity",
        "detail",
    ]
    assert collect_rows(flags_df.select("vendor_id", "detail")) == expected


def test_inactive_vendor_without_gstin_triggers_four_rules(spark, exports):
    folder = exports(vendors=[make_vendor(gstin=None)])
    details = [
        "Score: 50.0",
        "Delivery score: 50.0",
        "GST score: 50.0",
        "GSTIN failed format check",
    ]
    assert_same_rows(
        risk_flags(spark, folder).select("detail"), [(detail,) for detail in details]
    )
    medium_flags_df = flag_report(spark, folder, severity="Medium").select(
        "position", "flag"
    )
    assert_same_rows(
        medium_flags_df, [(1, "Low GST compliance"), (2, "Poor delivery performance")]
    )


def test_scorecard_filter_preserves_overall_rank(spark, exports):
    folder = exports(
        vendors=[make_vendor("A", category=None), make_vendor("B", category="Zinc")]
    )
    filtered_df = scorecard_filter(
        spark, folder, views=[("Zinc", "Poor", 50), ("All", "All", 50.1), ()]
    )
    assert_same_rows(filtered_df.select("setting", "rank"), [(1, 2), (3, 1), (3, 2)])
