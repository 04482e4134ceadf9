"""Test that reports use the folder's policy unless an explicit argument overrides it."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from procurelens.plans import risk, spend
from tests.builders import make_delivery, make_invoice, make_vendor


@pytest.fixture
def folder(exports) -> str:
    """Export one vendor with all the spend, a perfect delivery, no filings and an invoice paid after 19 days."""
    return exports(
        vendors=[make_vendor(payment_terms_days=None)],
        invoices=[make_invoice()],
        deliveries=[make_delivery()],
    )


def write_policy(folder: str, **fields) -> None:
    Path(folder, "policy.json").write_text(json.dumps(fields))


@pytest.mark.parametrize(
    ("report", "field", "firing", "silent"),
    [
        (risk.flag_low_score, "min_composite_score", 81, 80),
        (risk.flag_poor_delivery, "min_delivery_score", 101, 0),
        (risk.flag_itc_at_risk, "max_itc_at_risk", 179, 180),
    ],
)
def test_rule_uses_policy_threshold_unless_overridden(
    spark, folder, report, field, firing, silent
):
    write_policy(folder, **{field: firing})
    assert report(spark, folder).count() == 1
    assert report(spark, folder, threshold=silent).isEmpty()


def test_lenient_policy_suppresses_flags_raised_by_default(spark, folder):
    write_policy(folder, min_gst_score=0, max_concentration_pct=100)
    assert risk.flag_low_gst_compliance(spark, folder).isEmpty()
    assert risk.flag_spend_concentration(spark, folder).isEmpty()
    for report in (spend.top_spend_vendors, spend.category_concentration):
        assert not report(spark, folder).first().is_concentrated
    assert (
        spend.top_spend_vendors(spark, folder, threshold_pct=99).first().is_concentrated
    )


def test_flat_late_payment_threshold_comes_from_policy(spark, folder):
    write_policy(folder, late_after_days=15)
    result = spend.late_payments_by_terms(spark, folder).first()
    assert (result.terms_days, result.late_flat_count, result.avg_days_over_terms) == (
        15,
        1,
        4,
    )
