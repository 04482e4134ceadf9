"""Audit reports for purchase invoices and the vendor master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.books import open_books
from procurelens.operators import audits
from procurelens.operators.linkage import group_linked_vendors
from procurelens.operators.similarity import find_similar_names
from procurelens.plans.output import to_report


def invoice_arithmetic_check(
    spark: SparkSession, folder: str, tolerance: float = 1
) -> DataFrame:
    """Find invoices whose GST doesn't match the rate, or whose total doesn't match its components."""
    return to_report(
        audits.find_arithmetic_errors(open_books(spark, folder).invoices, tolerance)
    )


def gstin_checksum_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find GSTINs that pass the format check but fail the checksum, with the input tax credit affected."""
    books = open_books(spark, folder)
    return to_report(audits.find_checksum_failures(books.vendors, books.invoices))


def duplicate_billing_suspects(
    spark: SparkSession, folder: str, max_days_apart: int = 30
) -> DataFrame:
    """Find suspected duplicate invoices entered under different invoice IDs."""
    return to_report(
        audits.find_duplicate_invoices(
            open_books(spark, folder).invoices, max_days_apart
        )
    )


def invoice_amount_outliers(
    spark: SparkSession, folder: str, max_deviations: float = 10
) -> DataFrame:
    """Find invoices whose total is an outlier for their vendor."""
    return to_report(
        audits.find_amount_outliers(open_books(spark, folder).invoices, max_deviations)
    )


def first_digit_audit(
    spark: SparkSession, folder: str, min_invoices: int = 100
) -> DataFrame:
    """Compare the leading digits of each category's invoice totals against Benford's law."""
    books = open_books(spark, folder)
    return audits.compute_benford_deviations(
        books.invoices, books.vendors, min_invoices
    )


def invoice_delivery_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match invoices to goods receipts by purchase order."""
    books = open_books(spark, folder)
    return to_report(audits.match_purchase_orders(books.invoices, books.deliveries))


def audit_sample(
    spark: SparkSession, folder: str, per_status: int = 200, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of invoices, stratified by reconciliation status."""
    return to_report(
        audits.stratified_sample(open_books(spark, folder).gst_recon, per_status, seed)
    )


def linked_vendor_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group vendor records into firms by shared tax accounts and addresses, with each firm's spend."""
    books = open_books(spark, folder)
    return to_report(group_linked_vendors(books.vendors, books.spend))


def similar_vendor_names(
    spark: SparkSession, folder: str, threshold: float = 0.8
) -> DataFrame:
    """Find possible duplicate vendor records by fuzzy name matching."""
    return find_similar_names(open_books(spark, folder).vendors, threshold)
