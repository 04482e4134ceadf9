"""Test the cleaning rules for the invoice, vendor, GSTR-2A and delivery tables."""

from __future__ import annotations

from datetime import date

from procurelens.books import Books
from procurelens.policy import Policy
from tests.builders import make_delivery, make_filing, make_invoice, make_vendor
from tests.comparison import assert_same_rows


def test_deduplication_keeps_entire_first_row_per_key(spark, exports):
    rows = [
        make_invoice("A", line_no=9, gst_amount=1),
        make_invoice("A", line_no=2, gst_amount=None),
        make_invoice("a", line_no=3),
        make_invoice("A ", line_no=4),
        make_invoice("NULL", line_no=5),
        make_invoice(None, line_no=6),
    ]
    deduplicated_df = Books(spark, exports(invoices=rows)).invoices.select(
        "invoice_id", "line_no", "gst_amount"
    )
    assert_same_rows(
        deduplicated_df, [("A", 2, None), ("a", 3, 180), ("A ", 4, 180), (None, 5, 180)]
    )


def test_later_duplicate_does_not_update_vendor_or_filing(spark, exports):
    filings = [make_filing(supplier_gstin=" x "), make_filing(gst_amount=1)]
    books = Books(
        spark, exports(vendors=[make_vendor(gstin=None), make_vendor()], gstr2a=filings)
    )
    assert_same_rows(books.vendors.select("gstin", "gstin_valid"), [(None, False)])
    assert_same_rows(
        books.gstr2a.select("supplier_gstin", "gst_amount"), [(" x ", 180)]
    )


def test_payment_flags(spark, exports):
    rows = [
        make_invoice("paid on day 30", payment_date="2024-05-31"),
        make_invoice("paid on day 31", payment_date="2024-06-01"),
        make_invoice("advance", payment_date="2024-04-29"),
        make_invoice("due today", payment_date=None, due_date="2024-07-01"),
        make_invoice("due tomorrow", payment_date=None, due_date="2024-07-02"),
        make_invoice("no due date", payment_date=None, due_date=None),
        make_invoice("unreadable payment", payment_date="soon"),
    ]
    invoices_df = Books(spark, exports(invoices=rows), as_of=date(2024, 7, 1)).invoices
    assert_same_rows(
        invoices_df.select(
            "invoice_id", "days_to_payment", "is_late_payment", "is_overdue"
        ),
        [
            ("paid on day 30", 30, False, False),
            ("paid on day 31", 31, True, False),
            ("advance", -2, False, False),
            ("due today", None, False, True),
            ("due tomorrow", None, False, False),
            ("no due date", None, False, False),
            ("unreadable payment", None, False, True),
        ],
    )


def test_late_payment_threshold_is_configured_by_policy(spark, exports):
    books = Books(
        spark, exports(invoices=[make_invoice()]), policy=Policy(late_after_days=18)
    )
    assert books.invoices.first().is_late_payment


def test_delivery_cleaning_keeps_duplicates_and_computes_metrics(spark, exports):
    rows = [
        make_delivery(quantity_delivered=1, quantity_ordered=32),
        make_delivery(quantity_delivered=1, quantity_ordered=32),
        make_delivery(quantity_delivered=110, actual_date="2024-05-11"),
        make_delivery(
            quantity_delivered=5, quantity_ordered=0, actual_date="2024-05-01"
        ),
        make_delivery(quantity_delivered=None, actual_date=None),
        make_delivery(quantity_ordered="1e-320"),
    ]
    assert_same_rows(
        Books(spark, exports(deliveries=rows)).deliveries.select(
            "delivery_delay_days", "on_time", "fill_rate_pct"
        ),
        [
            (0, True, 3.12),
            (0, True, 3.12),
            (1, False, 110.0),
            (-9, True, None),
            (None, False, None),
            (0, True, None),
        ],
    )
