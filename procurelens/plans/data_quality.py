"""Data quality reports for upstream feed producers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from procurelens.books import open_books
from procurelens.operators import data_quality, reports
from procurelens.operators.keyed import union_by_name
from procurelens.plans.output import to_report
from procurelens.policy import YEAR_END
from procurelens.sources import uploads
from procurelens.sources.checkpoints import new_working_folder
from procurelens.sources.exports import read_export
from procurelens.sources.feeds import FEEDS, INVOICES
from procurelens.sources.store import TableStore
from procurelens.sources.tables import QUARANTINED_INVOICES


def schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return each uploaded CSV file's missing required columns, or its record count if none are missing."""
    return uploads.validate_uploads(uploads.read_uploads(spark, folder))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the required fields from every valid uploaded CSV file, using each file's own header."""
    return uploads.scan_uploads(uploads.read_uploads(spark, folder))


def ingest_metrics(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return ingestion metrics: overdue invoices and the on-time delivery rate."""
    books = open_books(spark, folder, as_of)
    return reports.ingest_metrics(books.invoices, books.deliveries)


def invalid_gstin_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find vendors whose GSTIN fails the format check."""
    return reports.invalid_gstin_report(open_books(spark, folder).vendors)


def feed_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing, unparseable and distinct values per feed and column."""
    return union_by_name(
        *(
            data_quality.profile_columns(read_export(spark, folder, feed), feed)
            for feed in FEEDS
        )
    )


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys and report whether keeping the first row discarded conflicting values."""
    return union_by_name(
        *(
            data_quality.find_duplicate_keys(read_export(spark, folder, feed), feed)
            for feed in FEEDS
            if feed.key
        )
    )


def invoice_quarantine(
    spark: SparkSession, folder: str, quarantine_folder: str | None = None
) -> DataFrame:
    """Quarantine invalid invoice rows, in a working folder by default, and return their validation errors."""
    store = TableStore(
        spark, quarantine_folder or new_working_folder(spark, "quarantine")
    )
    store.write(
        QUARANTINED_INVOICES,
        data_quality.quarantine(read_export(spark, folder, INVOICES), INVOICES),
    )
    return store.read(QUARANTINED_INVOICES).select("line_no", inline("problems"))


def unknown_vendor_references(spark: SparkSession, folder: str) -> DataFrame:
    """Report invoices and deliveries excluded from the scorecard because their vendor is not in the master."""
    books = open_books(spark, folder)
    return to_report(
        data_quality.find_unknown_vendors(
            books.vendors, books.invoices, books.deliveries
        )
    )
