"""Test boundary conditions of the audit, credit and payables reports against hand-calculated values."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from procurelens.plans import (
    audits,
    changes,
    credit,
    data_quality,
    reconciliation,
    scores,
    spend,
)
from procurelens.policy import YEAR_END
from procurelens.sources.store import TableStore
from procurelens.sources.tables import QUARANTINED_INVOICES
from tests.builders import (
    GSTIN,
    OTHER_GSTIN,
    make_delivery,
    make_filing,
    make_invoice,
    make_vendor,
    make_vendor_update,
)
from tests.comparison import assert_same_rows


def test_invalid_row_is_quarantined_once_with_original_columns(
    spark, exports, tmp_path
):
    rows = [
        make_invoice("I1"),
        make_invoice("I1", due_date="soon", gst_rate="18%"),
        make_invoice("NA"),
        make_invoice("I2", due_date="NA"),
    ]
    errors_df = data_quality.invoice_quarantine(
        spark, exports(invoices=rows), str(tmp_path)
    )
    assert_same_rows(
        errors_df,
        [
            (2, "invoice_id", "repeated_id", "I1"),
            (2, "due_date", "unreadable_date", "soon"),
            (2, "gst_rate", "unreadable_number", "18%"),
            (3, "invoice_id", "missing_id", "NA"),
        ],
    )
    quarantined_df = TableStore(spark, str(tmp_path)).read(QUARANTINED_INVOICES)
    assert_same_rows(
        quarantined_df.selectExpr("line_no", "po_number", "size(problems)"),
        [(2, "PO-I1", 3), (3, "PO-NA", 1)],
    )


def test_arithmetic_check_has_one_rupee_tolerance(spark, exports):
    rows = [
        make_invoice("within", gst_amount=181, total_amount=1182),
        make_invoice("beyond", total_amount="1181.01"),
        make_invoice(
            "half a paisa",
            taxable_amount="-0.10",
            gst_rate=5,
            gst_amount=1,
            total_amount=None,
        ),
    ]
    errors_df = audits.invoice_arithmetic_check(spark, exports(invoices=rows))
    assert_same_rows(
        errors_df.select("invoice_id", "check_name", "expected_amount"),
        [("beyond", "total", 1180.0), ("half a paisa", "gst", -0.01)],
    )


def test_flags_duplicate_billing_within_30_days_of_previous_invoice(spark, exports):
    invoice_dates = {
        "first": "2024-01-01",
        "same day": "2024-01-01",
        "day 30": "2024-01-31",
        "31 days on": "2024-03-02",
    }
    folder = exports(
        invoices=[
            make_invoice(invoice_id, invoice_date=day, po_number="PO")
            for invoice_id, day in invoice_dates.items()
        ]
    )
    suspects_df = audits.duplicate_billing_suspects(spark, folder).select(
        "invoice_id", "earlier_invoice_id", "days_apart"
    )
    assert_same_rows(
        suspects_df, [("same day", "first", 0), ("day 30", "same day", 30)]
    )


def test_flags_outliers_beyond_10_median_absolute_deviations(spark, exports):
    totals = [90, 99, 99, 99, 99, 101, 101, 101, 101, "110.01"]
    folder = exports(
        invoices=[
            make_invoice(invoice_id, total_amount=amount)
            for invoice_id, amount in enumerate(totals)
        ]
    )
    assert_same_rows(
        audits.invoice_amount_outliers(spark, folder), [("9", "V1", 110.01, 100.0, 1.0)]
    )


def test_links_vendors_transitively_by_pan_and_email(spark, exports):
    vendors = [
        make_vendor("A"),
        make_vendor("B", gstin="42" + GSTIN[2:], contact_email="desk@firm.example"),
        make_vendor("C", gstin=OTHER_GSTIN, contact_email=" DESK@firm.example"),
        make_vendor("D", gstin=GSTIN[:14], contact_email="not given"),
        make_vendor("E", gstin=None, contact_email="not given"),
    ]
    groups_df = audits.linked_vendor_groups(
        spark, exports(vendors=vendors, invoices=[make_invoice("I1", "C")])
    )
    assert_same_rows(
        groups_df,
        [
            *((vendor_id, "A", 3, 1180.0) for vendor_id in "ABC"),
            ("D", "D", 1, 0.0),
            ("E", "E", 1, 0.0),
        ],
    )


def test_reconciliation_distinguishes_suppliers_with_same_invoice_number(
    spark, exports
):
    folder = exports(
        vendors=[make_vendor()],
        invoices=[make_invoice()],
        gstr2a=[make_filing(supplier_gstin=OTHER_GSTIN), make_filing()],
    )
    reconciled_df = reconciliation.two_way_reconciliation(spark, folder).select(
        "filing_line_no", "match_status"
    )
    assert_same_rows(reconciled_df, [(1, "GSTR-2A only"), (2, "Matched")])


def test_non_filing_streak_spans_months_without_invoices_and_ends_at_filing(
    spark, exports
):
    rows = [
        make_invoice(month, invoice_date=date(2024, month, 15))
        for month in (1, 4, 5, 6)
    ]
    streaks_df = reconciliation.non_filing_streaks(
        spark, exports(invoices=rows, gstr2a=[make_filing(5)])
    )
    assert_same_rows(
        streaks_df, [("V1", date(2024, 1, 1), date(2024, 4, 1), 2, 2, 360.0, False)]
    )


def test_itc_exposure_ends_in_filing_month(spark, exports):
    exposure_df = credit.itc_exposure_at_month_ends(
        spark, exports(invoices=[make_invoice()], gstr2a=[make_filing()])
    )
    assert_same_rows(
        exposure_df.filter("month_end BETWEEN '2024-04-01' AND '2024-06-30'"),
        [
            (date(2024, 4, 30), 0, 0, 0, 0.0),
            (date(2024, 5, 31), 1, 0, 1, 180.0),
            (date(2024, 6, 30), 1, 1, 0, 0.0),
        ],
    )


def test_payment_on_day_180_avoids_itc_reversal(spark, exports):
    payment_dates = {
        "day 180": "2024-10-28",
        "day 181": "2024-10-29",
        "next year": "2025-04-01",
    }
    rows = [
        make_invoice(invoice_id, payment_date=day)
        for invoice_id, day in payment_dates.items()
    ]
    reversals_df = credit.itc_reversal_unpaid(
        spark,
        exports(
            invoices=rows,
            gstr2a=[make_filing(invoice_id) for invoice_id in payment_dates],
        ),
    )
    expected = [("day 181", date(2024, 10, 29)), ("next year", None)]
    assert_same_rows(reversals_df.select("invoice_id", "reclaim_date"), expected)


def test_itc_lapses_after_november_following_fiscal_year_end(spark, exports):
    folder = exports(
        invoices=[
            make_invoice(day, invoice_date=day)
            for day in ("2023-03-31", "2024-03-31", "2024-04-01")
        ]
    )
    deadlines_df = credit.itc_claim_deadlines(
        spark, folder, as_of=date(2024, 11, 30)
    ).select("days_left", "urgency")
    assert_same_rows(deadlines_df, [(-366, "Lapsed"), (0, "Urgent"), (365, "Open")])


def test_gst_is_held_only_when_filing_is_overdue(spark, exports):
    folder = exports(invoices=[make_invoice(payment_date=None)])
    assert spend.payment_holds(spark, folder, as_of=date(2024, 6, 11)).isEmpty()
    holds_df = spend.payment_holds(spark, folder, as_of=date(2024, 6, 12)).select(
        "hold_amount", "pay_amount"
    )
    assert_same_rows(holds_df, [(180.0, 1000.0)])


def test_pareto_class_uses_cumulative_share_of_larger_vendors(spark, exports):
    rows = [
        make_invoice(name, name, total_amount=amount)
        for name, amount in {"X": 80, "Y": 15, "Z": 5, "N": -9}.items()
    ]
    classes_df = spend.spend_pareto(spark, exports(invoices=rows)).select(
        "vendor_id", "spend_class"
    )
    assert_same_rows(classes_df, [("X", "A"), ("Y", "B"), ("Z", "C")])


def test_rolling_delivery_window_spans_90_days(spark, exports):
    folder = exports(
        deliveries=[
            make_delivery(promised_date=day)
            for day in ("2024-01-01", "2024-03-30", "2024-03-31")
        ]
    )
    counts_df = scores.rolling_delivery_performance(spark, folder).select(
        "promised_date", "delivery_count"
    )
    assert_same_rows(
        counts_df,
        [(date(2024, 1, 1), 1), (date(2024, 3, 30), 2), (date(2024, 3, 31), 2)],
    )


def test_new_payment_terms_apply_from_effective_date(spark, exports):
    folder = exports(
        vendors=[make_vendor()],
        vendor_updates=[
            make_vendor_update(1, "2024-05-01", make_vendor(payment_terms_days=15))
        ],
        invoices=[
            make_invoice("before", invoice_date="2024-04-30"),
            make_invoice("on"),
            make_invoice("undated", invoice_date=None),
        ],
    )
    result_df = changes.invoice_vendor_as_of(spark, folder).select(
        "invoice_id", "version_no", "is_late_by_terms"
    )
    assert_same_rows(
        result_df, [("before", 1, False), ("on", 2, True), ("undated", None, False)]
    )


def test_only_latest_filing_from_same_supplier_amends_invoice(spark, exports):
    histories = {
        "cleared": [90, 95, 180],
        "reopened": [180, None],
        "still near": [180, 181],
        "reused": [180],
    }
    filings = [
        make_filing(invoice_id, gst_amount=gst)
        for invoice_id, amounts in histories.items()
        for gst in amounts
    ]
    filings.append(make_filing("reused", supplier_gstin=OTHER_GSTIN, gst_amount=1))
    folder = exports(
        vendors=[make_vendor()],
        invoices=[make_invoice(invoice_id) for invoice_id in histories],
        gstr2a=filings,
    )
    effects_df = reconciliation.amended_filing_effects(spark, folder)
    assert_same_rows(
        effects_df.select("invoice_id", "first_status", "last_status", "risk_change"),
        [
            ("cleared", "Amount Mismatch", "Matched", -180.0),
            ("reopened", "Matched", "Missing in GSTR-2A", 180.0),
        ],
    )


def test_withholding_threshold_aggregates_vendors_with_same_pan(spark, exports):
    purchases = [
        ("head office", "2024-03-31", 5_000_000),
        ("head office", "2024-04-01", 3_000_000),
        ("branch", "2024-06-01", 2_500_000),
        ("branch", "2024-07-01", -100_000),
        ("unknown", "2024-05-01", 5_000_100),
    ]
    folder = exports(
        vendors=[
            make_vendor("head office"),
            make_vendor("branch", gstin="43" + GSTIN[2:]),
        ],
        invoices=[
            make_invoice(day, vendor_id, invoice_date=day, taxable_amount=amount)
            for vendor_id, day, amount in purchases
        ],
    )
    assert_same_rows(
        spend.purchase_tax_withholding(spark, folder),
        [
            (GSTIN[2:12], None, date(2024, 4, 1), 5_400_000.0, date(2024, 6, 1), 400.0),
            (None, "unknown", date(2024, 4, 1), 5_000_100.0, date(2024, 5, 1), 5.0),
        ],
    )


def test_claim_deadline_totals_match_itc_summary_per_vendor(spark, awkward_folder):
    reports = (credit.itc_claim_deadlines, reconciliation.itc_summary)
    totals = (
        report(spark, awkward_folder).groupBy("vendor_id").sum("itc_at_risk").collect()
        for report in reports
    )
    deadline_totals, summary_totals = (
        {vendor_id: round(risk, 2) for vendor_id, risk in rows if risk}
        for rows in totals
    )
    assert deadline_totals == pytest.approx(summary_totals)


def test_quality_profile_distinguishes_missing_from_unparseable_values(spark, exports):
    values = [
        ("2024-02-29", "1e14"),
        ("2023-02-29", "1e15"),
        ("NA", None),
        ("2024-02-29", " 1e14"),
    ]
    folder = exports(
        invoices=[make_invoice(due_date=day, gst_rate=rate) for day, rate in values]
    )
    profile = {
        row[:2]: row[2:]
        for row in data_quality.feed_quality_profile(spark, folder).collect()
    }
    assert len(profile) == 39 and profile["vendors", "gstin"] == (0, 0, 0, 0)
    assert (profile["invoices", "due_date"], profile["invoices", "gst_rate"]) == (
        (4, 1, 1, 2),
        (4, 1, 1, 3),
    )


def test_duplicate_key_audit_counts_distinct_rows(spark, exports):
    rows = [make_invoice("I1"), make_invoice("i1"), make_invoice("I1", status="Late")]
    rows += [
        make_invoice(null_value, po_number=null_value) for null_value in ("NA", None)
    ]
    duplicates_df = data_quality.duplicate_key_audit(spark, exports(invoices=rows))
    assert_same_rows(
        duplicates_df, [("invoices", "I1", 2, 2, 1, 3), ("invoices", None, 2, 1, 4, 5)]
    )


def test_unbooked_filings_are_aggregated_per_supplier_and_matched_by_normalized_number(
    spark, exports
):
    reformatted_filing = make_filing(
        "ab/24/007 ",
        supplier_gstin=GSTIN.lower(),
        gst_amount=None,
        invoice_date="2024-04-30",
    )
    filings = [
        make_filing("I1"),
        reformatted_filing,
        make_filing(None),
        make_filing("--"),
        make_filing("AB247", supplier_gstin=None),
    ]
    invoices = [make_invoice(invoice_id) for invoice_id in ("I1", "AB-24-7", "//")]
    folder = exports(
        vendors=[make_vendor("V1"), make_vendor("V2")],
        invoices=invoices,
        gstr2a=filings,
    )
    assert_same_rows(
        reconciliation.filings_not_in_books(spark, folder),
        [
            (GSTIN, "V1", 3, 360.0, date(2024, 4, 30)),
            (None, None, 1, 180.0, date(2024, 5, 1)),
        ],
    )
    matches_df = reconciliation.invoice_number_near_matches(spark, folder)
    assert_same_rows(
        matches_df, [("AB-24-7", "ab/24/007 ", "V1", "AB247", 180.0, None)]
    )


def test_filing_is_late_from_12th_of_following_month(spark, exports):
    filing_dates = ["2024-06-11", "2024-06-12", "2024-04-30", "2024-05-01", None]
    folder = exports(
        gstr2a=[
            make_filing(invoice_id, filing_date=day)
            for invoice_id, day in enumerate(filing_dates)
        ]
    )
    assert_same_rows(
        reconciliation.filing_timeliness(spark, folder),
        [(GSTIN, 4, 1, 180.0, 20.5, 42)],
    )


def test_aging_bucket_bounds_are_inclusive(spark, exports):
    due_dates = [
        *(YEAR_END - timedelta(age) for age in (-1, 0, 30, 31, 60, 61, 90, 91)),
        None,
    ]
    rows = [
        make_invoice(n, None, due_date=day, payment_date=None, total_amount=2**n)
        for n, day in enumerate(due_dates)
    ]
    aging_df = spend.payables_aging(
        spark, exports(invoices=[*rows, make_invoice("paid")])
    )
    assert_same_rows(aging_df, [(None, 9, 511.0, 1.0, 6.0, 24.0, 96.0, 128.0, 256.0)])


def test_invoice_is_open_from_invoice_date_until_day_before_payment(spark, exports):
    rows = [
        make_invoice("three days", due_date="2024-05-03", payment_date="2024-05-04"),
        make_invoice("paid at once", payment_date="2024-05-01"),
        make_invoice("undated", invoice_date=None, payment_date=None),
    ]
    balances = spend.daily_open_payables(spark, exports(invoices=rows)).collect()
    expected = [
        (date(2024, 5, day), 1, 1180.0, int(day == 3), 1180.0 * (day == 3))
        for day in (1, 2, 3)
    ]
    assert len(balances) == 731
    assert_same_rows([row for row in balances if row.open_count], expected)


def test_purchase_order_gets_first_matching_status(spark, exports):
    invoices = [
        make_invoice(n, po_number=order)
        for n, order in enumerate(["full", "full", "short", "waiting", "bare", None])
    ]
    deliveries = [
        make_delivery(po_number="full", quantity_delivered=90),
        make_delivery(po_number="full", quantity_delivered="109.9999995"),
        make_delivery(po_number="short", quantity_delivered="99.99999"),
        make_delivery(po_number="waiting", actual_date=None, quantity_delivered=None),
        make_delivery(po_number="gift"),
    ]
    orders_df = audits.invoice_delivery_match(
        spark, exports(invoices=invoices, deliveries=deliveries)
    )
    assert_same_rows(
        orders_df.select(
            "po_number", "billed_amount", "delivery_count", "match_status"
        ),
        [
            ("full", 2360.0, 2, "Complete"),
            ("short", 1180.0, 1, "Short"),
            ("waiting", 1180.0, 1, "Undelivered"),
            ("bare", 1180.0, 0, "No receipt"),
            ("gift", 0.0, 1, "Not billed"),
        ],
    )


def test_gstin_checksum_is_computed_from_first_14_characters(spark, exports):
    # 4 + 2 + 10 + 22 + 12 + 26 + 14 + 2 + 2 + 6 + 4 + 30 + 1 + (1 + 34) = 170; adding 10 (A) gives a multiple of 36.
    invalid_gstin = GSTIN[:14] + "B"
    vendors = [
        make_vendor("right"),
        make_vendor("V1", gstin=invalid_gstin),
        make_vendor(None, gstin=invalid_gstin),
        make_vendor("cut", gstin="41"),
    ]
    failures_df = audits.gstin_checksum_audit(
        spark,
        exports(vendors=vendors, invoices=[make_invoice(), make_invoice("I2", None)]),
    )
    assert_same_rows(
        failures_df,
        [("V1", invalid_gstin, "A", 1, 180.0), (None, invalid_gstin, "A", 0, 0.0)],
    )


def test_first_digit_audit_handles_fractional_and_negative_totals(spark, exports):
    folder = exports(
        invoices=[
            make_invoice(amount, total_amount=amount)
            for amount in ("0.09", "9.99", -900, 10, 0)
        ]
    )
    digits_df = audits.first_digit_audit(spark, folder, min_invoices=4).filter(
        "invoice_count > 0"
    )
    assert_same_rows(
        digits_df.select("digit", "share", "is_small_sample"),
        [(1, 0.25, False), (9, 0.75, False)],
    )
