"""Reports on the reconciliation of invoices with filings, its intermediate steps, and unmatched records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.books import open_books
from procurelens.operators import filings, reconciliation
from procurelens.operators.pairing import pair_open_items
from procurelens.plans.output import to_report
from procurelens.sources.exports import read_export
from procurelens.sources.feeds import GSTR2A


def gst_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each booked invoice against supplier filings and report the input tax credit (ITC) at risk."""
    return to_report(open_books(spark, folder).gst_recon)


def itc_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize ITC claimed, ITC at risk and the invoice match rate per vendor."""
    return to_report(open_books(spark, folder).itc_summary)


def invoices_with_filed_gst(spark: SparkSession, folder: str) -> DataFrame:
    """Return each invoice's booked GST and the GST filed under its invoice number."""
    books = open_books(spark, folder)
    joined_df = reconciliation.with_filing(books.invoices, books.gstr2a)
    return to_report(
        joined_df.select("invoice_id", "vendor_id", "gst_amount", "gst_2a_amount")
    )


def invoices_with_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each invoice with its vendor's name and GSTIN."""
    books = open_books(spark, folder)
    return to_report(
        reconciliation.with_vendor(
            books.invoices.select(*reconciliation.BOOK_COLUMNS), books.vendors
        )
    )


def recon_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each invoice joined to its vendor and filing, without the reconciliation status or ITC at risk."""
    return gst_reconciliation(spark, folder).drop("recon_status", "itc_risk_amount")


def recon_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each invoice's reconciliation status and the three columns that determine it."""
    recon_df = gst_reconciliation(spark, folder)
    return recon_df.select(
        "invoice_id", "gstin_valid", "gst_amount", "gst_2a_amount", "recon_status"
    )


def itc_risk_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ITC at risk for each invoice, based on its reconciliation status."""
    return gst_reconciliation(spark, folder).select(
        "invoice_id", "gst_amount", "recon_status", "itc_risk_amount"
    )


def recon_by_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full reconciliation, sorted by largest ITC at risk and then by oldest invoice."""
    return to_report(
        open_books(spark, folder).gst_recon.orderBy(
            *reconciliation.exposure_sort_order()
        )
    )


def match_rule_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices that cause a vendor's GST score to differ from its match rate."""
    books = open_books(spark, folder)
    return to_report(
        filings.find_match_rule_disagreements(books.gst_recon, books.policy)
    )


def two_way_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile invoices and filings in both directions, matching on supplier GSTIN and invoice number."""
    books = open_books(spark, folder)
    raw_filings = read_export(spark, folder, GSTR2A)
    return to_report(
        filings.reconcile_two_way(
            books.invoices, raw_filings, books.vendors, books.policy
        )
    )


def amended_filing_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices cleared or put at risk by later supplier amendments, which the reconciliation ignores."""
    books = open_books(spark, folder)
    raw_filings = read_export(spark, folder, GSTR2A)
    return to_report(
        filings.find_amendment_effects(
            books.invoices, raw_filings, books.vendors, books.policy
        )
    )


def filings_not_in_books(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize unclaimed ITC per supplier, from filings with no matching booked invoice."""
    books = open_books(spark, folder)
    return to_report(
        filings.summarize_unclaimed_filings(books.invoices, books.gstr2a, books.vendors)
    )


def invoice_number_near_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmatched invoices that match a filing once invoice numbers are normalized."""
    return to_report(
        filings.match_normalized_invoice_numbers(_open_items(spark, folder))
    )


def unmatched_invoice_pairing(
    spark: SparkSession, folder: str, max_amount_gap: float = 1, max_day_gap: int = 7
) -> DataFrame:
    """Pair unmatched invoices one-to-one with the same supplier's unmatched filings by amount and date."""
    return to_report(
        pair_open_items(_open_items(spark, folder), max_amount_gap, max_day_gap)
    )


def filing_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how promptly each supplier files its invoices."""
    return to_report(
        filings.summarize_filing_timeliness(open_books(spark, folder).gstr2a)
    )


def non_filing_streaks(
    spark: SparkSession, folder: str, min_months: int = 2
) -> DataFrame:
    """Find streaks of months in which a vendor issued invoices but filed none."""
    books = open_books(spark, folder)
    return to_report(
        filings.find_non_filing_streaks(books.invoices, books.gstr2a, min_months)
    )


def _open_items(spark: SparkSession, folder: str) -> filings.OpenItems:
    books = open_books(spark, folder)
    return filings.find_open_items(books.invoices, books.gstr2a, books.vendors)
