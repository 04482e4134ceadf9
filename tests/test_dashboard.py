"""Test dashboard tables and statements against hand-computed values on a small dataset.

| vendor | category  | payment | delivery | quality | GST | composite | tier      |
|--------|-----------|---------|----------|---------|-----|-----------|-----------|
| A      | Packaging | 100     | 100      | 100     | 100 | 100       | Excellent |
| B      | packaging | 80      | 70       | 100     | 0   | 66        | Average   |
| C      | Packaging | 50      | 50       | 50      | 50  | 50        | Poor      |
| null   | null      | 50      | 50       | 50      | 50  | 50        | Poor      |
"""

from __future__ import annotations

from datetime import date

import pytest

from procurelens.plans import (
    audits,
    credit,
    dashboard,
    data_quality,
    reconciliation,
    risk,
    scores,
    spend,
)
from tests.builders import (
    GSTIN,
    make_delivery,
    make_filing,
    make_invoice,
    make_vendor,
    write_exports,
)
from tests.comparison import assert_same_rows, collect_rows

MARCH_31 = date(2024, 3, 31)
APRIL = date(2024, 4, 1)
MAY = date(2024, 5, 1)
MISSING = "Missing in GSTR-2A"
INACTIVE_VENDOR_FLAGS = "Low GST compliance: GST score: 50.0; Poor delivery performance: Delivery score: 50.0"


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_exports(
        tmp_path_factory.mktemp("small"),
        vendors=[
            make_vendor("A", gstin=f" {GSTIN.lower()} "),
            make_vendor("B", category="packaging"),
            make_vendor("C", gstin=" 41abc"),
            make_vendor("C", category="Only in a repeat"),
            make_vendor(None, category="NA", gstin=None),
        ],
        invoices=[
            make_invoice("I1", "A", gst_amount=100, total_amount=1_200_000),
            make_invoice(
                "I2",
                "B",
                gst_amount=100,
                total_amount=200_000,
                invoice_date=MARCH_31,
                payment_date="2024-04-30",
            ),
            make_invoice(
                "I3",
                "B",
                gst_amount="10000.50",
                total_amount=None,
                payment_date=None,
                due_date="2025-03-31",
            ),
            make_invoice(
                "I4", "a ", gst_amount=-20, total_amount=-400_000, invoice_date=APRIL
            ),
            make_invoice(
                "I5", None, gst_amount=None, total_amount=500_000, invoice_date=None
            ),
            make_invoice("I1", "repeat"),
        ],
        gstr2a=[make_filing("I1", gst_amount=101), make_filing("I2", gst_amount=105)],
        deliveries=[
            make_delivery("A"),
            make_delivery("A"),
            make_delivery("B"),
            make_delivery("B", actual_date=None),
            make_delivery(None),
        ],
    )


EXPECTED = {
    dashboard.overview_kpis: [(4, 66.5, 40.0, 0.2, 80.0)],
    dashboard.category_scores: [(1, "Packaging", 75.0), (2, "packaging", 66.0)],
    dashboard.distinct_categories: [(1, "Packaging"), (2, "packaging")],
    dashboard.recon_status_counts: [(1, MISSING, 3), (2, "Matched", 2)],
    dashboard.recon_detail: [
        (1, "I3", "Firm B", MAY, 10000.5, None, MISSING, 10000.5),
        (2, "I2", "Firm B", MARCH_31, 100.0, 105.0, "Matched", 0.0),
        (3, "I1", "Firm A", MAY, 100.0, 101.0, "Matched", 0.0),
        (4, "I4", None, APRIL, -20.0, None, MISSING, -20.0),
        (5, "I5", None, None, None, None, MISSING, None),
    ],
    dashboard.itc_report: [
        ("A", "Firm A", 1, 1, "100.0%", "₹100", "₹0"),
        ("B", "Firm B", 2, 1, "50.0%", "₹10,100", "₹10,000"),
        ("a ", None, 1, 0, "0.0%", "₹-20", "₹-20"),
        (None, None, 1, 0, "0.0%", None, None),
    ],
    dashboard.flag_counts: [(5, 6, 11)],
    spend.vendor_spend: [
        ("A", 1.2e6, 1e6, 120.0),
        ("B", 2e5, 1e6, 20.0),
        ("a ", -4e5, 1e6, -40.0),
    ],
    spend.alternative_vendors: [
        ("C", "Packaging", "North", 50.0, 0.0, 1, "A", 100.0),
        (None, None, "North", 50.0, 0.0, None, None, None),
    ],
    spend.payment_day_quantiles: [
        ("Packaging", 1, 19, 19, 19),
        ("packaging", 1, 30, 30, 30),
        (None, 1, 49, 49, 49),
    ],
    data_quality.invalid_gstin_report: [
        ("C", "Firm C", "41ABC", 2),
        (None, "Firm None", None, 2),
    ],
    data_quality.ingest_metrics: [(5, 1, 5, 0.8)],
    data_quality.unknown_vendor_references: [
        ("a ", 1, 0, -4e5, "A"),
        (None, 1, 1, 5e5, None),
    ],
    reconciliation.match_rule_disagreements: [
        ("I2", "B", 100.0, 105.0, False, "Matched")
    ],
    scores.quarterly_scorecard: [
        ("B", date(2024, 1, 1), 100.0, 50.0, 50.0, 0.0, 52.5, "Poor", 1, None),
        ("A", APRIL, 100.0, 100.0, 100.0, 100.0, 100.0, "Excellent", 1, None),
        ("B", APRIL, 60.0, 70.0, 100.0, 0.0, 61.0, "Average", 2, 8.5),
    ],
    scores.tier_migration: [
        (date(2024, 1, 1), "Inactive", "Poor", 1, 1.0),
        (APRIL, "Inactive", "Excellent", 1, 1.0),
        (APRIL, "Poor", "Average", 1, 1.0),
    ],
    credit.monthly_itc_statement: [
        (date(2024, 3, 1), 1, 100.0, 100.0, 0.0, 0.0, 0.0, 0.0),
        (APRIL, 1, -20.0, 0.0, 0.0, -20.0, 0.0, -20.0),
        (MAY, 2, 10100.5, 100.0, 0.0, 10000.5, 0.0, 9980.5),
        (None, 1, 0.0, 0.0, 0.0, 0.0, 0.0, None),
    ],
    credit.itc_by_state_and_category: [
        ("state_category", "North", "Packaging", 1, 1, 1.2e6, 100.0, 0.0),
        ("state_category", "North", "packaging", 2, 1, 2e5, 10100.5, 10000.5),
        ("state", "North", None, 3, 2, 1.4e6, 10200.5, 10000.5),
        ("category", None, "Packaging", 1, 1, 1.2e6, 100.0, 0.0),
        ("category", None, "packaging", 2, 1, 2e5, 10100.5, 10000.5),
        *(
            (grain, None, None, 2, 0, 1e5, -20.0, -20.0)
            for grain in ("state_category", "state", "category")
        ),
        ("total", None, None, 5, 2, 1.5e6, 10180.5, 9980.5),
    ],
    credit.itc_claim_deadlines: [
        ("B", date(2025, 11, 30), 1, 10000.5, 244, "Open"),
        ("a ", date(2025, 11, 30), 1, -20.0, 244, "Open"),
        (None, None, 1, 0.0, None, "Undated"),
    ],
}


@pytest.mark.parametrize("report", EXPECTED)
def test_report_returns_expected_rows(spark, folder, report):
    assert_same_rows(report(spark, folder), EXPECTED[report])


def test_recon_by_exposure_sorts_credit_notes_and_nulls_last(
    spark, folder, as_on_a_cluster
):
    rows = reconciliation.recon_by_exposure(spark, folder).collect()
    assert [row.invoice_id for row in rows] == ["I3", "I2", "I1", "I4", "I5"]


def test_weight_scenarios_change_composite_score_and_tier(spark, folder):
    assert_same_rows(
        scores.weight_sensitivity(spark, folder).filter(
            "vendor_id = 'B' OR vendor_id IS NULL AND scenario = 'equal'"
        ),
        [
            ("standard", "B", 66.0, "Average", 2, 0),
            ("equal", "B", 62.5, "Average", 2, 0),
            ("operations", "B", 76.0, "Good", 2, 0),
            ("compliance", "B", 50.0, "Poor", 2, 0),
            ("equal", None, 50.0, "Poor", 4, 0),
        ],
    )


def test_risk_digest_lists_high_severity_first_and_excludes_flags_without_vendor(
    spark, folder
):
    vendor_b_flags = (
        "ITC at risk: ₹10,000 ITC at risk; Low GST compliance: GST score: 0.0"
    )
    vendor_c_flags = f"Invalid GSTIN: GSTIN 41ABC failed format check; Low composite score: Score: 50.0; {INACTIVE_VENDOR_FLAGS}"
    assert_same_rows(
        risk.vendor_risk_digest(spark, folder),
        [
            ("B", "Firm B", "High", 2, vendor_b_flags, 66.0, "Average", 2e5, 10000.5),
            ("C", "Firm C", "High", 4, vendor_c_flags, 50.0, "Poor", None, None),
        ],
    )


def test_first_digit_audit_reports_small_samples_and_totals_without_leading_digit(
    spark, folder
):
    audit_df = audits.first_digit_audit(spark, folder).select(
        "category", "digit", "share", "is_small_sample", "without_digit"
    )
    rows = collect_rows(audit_df)
    assert len(rows) == 27
    uncategorized_rows = [(None, 4, 0.5, True, 0), (None, 5, 0.5, True, 0)]
    categorized_rows = [("Packaging", 1, 1.0, True, 0), ("packaging", 2, 1.0, True, 1)]
    assert_same_rows(
        [row for row in rows if row[2]], categorized_rows + uncategorized_rows
    )
