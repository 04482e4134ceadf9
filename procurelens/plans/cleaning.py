"""Reports on the cleaned tables, and on individual cleaning steps for tracing a value back to its raw export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from procurelens.books import open_books
from procurelens.functions.parsing import (
    ColumnParser,
    read_amount,
    read_date,
    read_number,
    read_text,
)
from procurelens.operators.cleaning import deduplicate_by_key
from procurelens.operators.data_quality import count_parsed_values
from procurelens.operators.keyed import union_by_name
from procurelens.plans.output import to_report
from procurelens.policy import YEAR_END
from procurelens.sources.checkpoints import new_working_folder
from procurelens.sources.exports import read_export
from procurelens.sources.feeds import FEEDS, INVOICES
from procurelens.sources.store import TableStore
from procurelens.sources.tables import get_clean_table


def clean_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vendor master: one typed row per vendor, with its GSTIN validated."""
    return open_books(spark, folder).vendors


def clean_invoices(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return one typed row per invoice, with overdue and late payment flags."""
    return to_report(open_books(spark, folder, as_of).invoices)


def clean_gstr2a(spark: SparkSession, folder: str) -> DataFrame:
    """Return the supplier filings: one typed row per invoice number."""
    return to_report(open_books(spark, folder).gstr2a)


def clean_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed goods receipts with delay, on-time flag and fill rate."""
    return open_books(spark, folder).deliveries


def exported_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw invoice export, unmodified."""
    return read_export(spark, folder, INVOICES)


def stored_invoices(
    spark: SparkSession, folder: str, processed_folder: str | None = None
) -> DataFrame:
    """Write the cleaned invoices, to a working folder by default, and read them back."""
    store = TableStore(
        spark, processed_folder or new_working_folder(spark, "processed")
    )
    store.write(get_clean_table(INVOICES), open_books(spark, folder).invoices)
    return to_report(store.read(get_clean_table(INVOICES)))


def first_invoice_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated raw invoice rows, before type conversion."""
    return deduplicate_by_key(
        exported_invoices(spark, folder).withColumn(
            INVOICES.key, read_text(INVOICES.key)
        ),
        INVOICES,
    )


def date_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw string in the feeds' date columns, with its parsed date and count."""
    return _profile_parsed_values(spark, folder, read_date)


def number_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw string in the feeds' amount and measure columns, with its parsed value and count."""
    return _profile_parsed_values(spark, folder, read_amount, read_number)


def gstin_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vendor's normalized GSTIN and whether its format is valid."""
    return clean_vendors(spark, folder).select("vendor_id", "gstin", "gstin_valid")


def days_to_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of days from invoice date to payment for each invoice."""
    return clean_invoices(spark, folder).select(
        "invoice_id", "invoice_date", "payment_date", "days_to_payment"
    )


def overdue_invoices(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return whether each invoice is unpaid and past its due date."""
    return clean_invoices(spark, folder, as_of).select(
        "invoice_id", "due_date", "payment_date", "is_overdue"
    )


def late_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each invoice's days to payment exceed the fixed late payment threshold."""
    return clean_invoices(spark, folder).select(
        "invoice_id", "days_to_payment", "is_late_payment"
    )


def delivery_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery's delay and on-time flag."""
    deliveries = clean_deliveries(spark, folder)
    return deliveries.select(
        "delivery_id", "promised_date", "actual_date", "delivery_delay_days", "on_time"
    )


def fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery's quantity as a percentage of the quantity ordered."""
    deliveries = clean_deliveries(spark, folder)
    return deliveries.select(
        "delivery_id", "quantity_ordered", "quantity_delivered", "fill_rate_pct"
    )


def _profile_parsed_values(
    spark: SparkSession, folder: str, *parsers: ColumnParser
) -> DataFrame:
    feed_parsers = [
        (feed, parser)
        for feed in FEEDS
        for parser in parsers
        if parser in feed.columns.values()
    ]
    return union_by_name(
        *(
            to_report(
                count_parsed_values(read_export(spark, folder, feed), feed, parser)
            )
            for feed, parser in feed_parsers
        )
    )
