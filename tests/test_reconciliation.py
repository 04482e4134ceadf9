"""Test boundary cases of the GST match rules used for scoring and reconciliation."""

from __future__ import annotations

from procurelens.books import Books
from procurelens.operators import reconciliation
from procurelens.operators.reconciliation import (
    GSTIN_INVALID,
    MATCHED,
    MISMATCH,
    MISSING,
)
from procurelens.operators.scoring import is_filed_as_booked
from procurelens.policy import Policy
from tests.builders import make_filing, make_invoice, make_vendor
from tests.comparison import assert_same_rows

NOT_FILED = object()

# Inputs: vendor ID, booked GST, filed GST. Expected: scoring match, reconciliation status, ITC at risk.
CASES = [
    ("V1", 1000, 1010, True, MATCHED, 0),
    ("V1", 1000, "1010.01", False, MATCHED, 0),
    ("V1", 1000, 1050, False, MATCHED, 0),
    ("V1", 1000, "1050.01", False, MISMATCH, 1000),
    ("V1", "0.60", "0.63", False, MATCHED, 0),
    ("V1", 1_000_000, 1_005_000, True, MATCHED, 0),
    ("V1", 1_000_000, 1_005_001, True, MISMATCH, 1_000_000),
    ("V1", 0, 0, False, MATCHED, 0),
    ("V1", 0, 5001, False, MISMATCH, 0),
    ("V1", -1000, -2000, True, MATCHED, 0),
    ("V1", -1000, NOT_FILED, False, MISSING, -1000),
    ("V1", None, 100, False, MATCHED, 0),
    ("V1", None, NOT_FILED, False, MISSING, None),
    ("V1", 1000, None, False, MISSING, 1000),
    ("malformed", 1000, 1000, True, GSTIN_INVALID, 1000),
    ("malformed", 1000, NOT_FILED, False, GSTIN_INVALID, 1000),
    ("stranger", 1000, 1000, True, MATCHED, 0),
]


def test_recon_status_and_itc_at_risk(spark, exports):
    folder = exports(
        vendors=[make_vendor("V1"), make_vendor("malformed", gstin="41")],
        invoices=[
            make_invoice(n, case[0], gst_amount=case[1]) for n, case in enumerate(CASES)
        ],
        gstr2a=[
            make_filing(n, gst_amount=case[2])
            for n, case in enumerate(CASES)
            if case[2] is not NOT_FILED
        ],
    )
    recon_df = Books(spark, folder).gst_recon.select(
        "invoice_id", is_filed_as_booked(), "recon_status", "itc_risk_amount"
    )
    assert_same_rows(recon_df, [(str(n), *case[3:]) for n, case in enumerate(CASES)])


def test_null_join_keys_do_not_match(spark, exports):
    folder = exports(
        vendors=[make_vendor(None, gstin="41")],
        invoices=[make_invoice(None, None)],
        gstr2a=[make_filing(None)],
    )
    assert_same_rows(
        Books(spark, folder).gst_recon.select("gstin_valid", "recon_status"),
        [(None, MISSING)],
    )


def test_reconciliation_uses_policy_tolerances(spark, exports):
    folder = exports(invoices=[make_invoice()], gstr2a=[make_filing(gst_amount=181)])
    for policy in (Policy(mismatch_amount=0.99), Policy(mismatch_ratio=0.005)):
        assert (
            Books(spark, folder, policy=policy).gst_recon.first().recon_status
            == MISMATCH
        )


def test_itc_summary_matches_aggregated_reconciliation(spark, awkward_folder):
    books = Books(spark, awkward_folder)
    assert_same_rows(books.itc_summary, reconciliation.itc_summary(books.gst_recon))
