"""Reports that preview the effect of change feeds on the exported tables.

Each report writes the tables it needs to a working folder, runs the job that merges the changes
into them, and reads back the result. This shows a load's effect without modifying a processed folder.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from procurelens.books import Books, open_books
from procurelens.jobs import refresh
from procurelens.jobs.changes import apply_changes
from procurelens.jobs.history import merge_vendor_updates
from procurelens.jobs.running import run_concurrently
from procurelens.operators import history
from procurelens.operators.keyed import join_null_safe
from procurelens.plans.output import to_report
from procurelens.policy import NEXT_MONTH_END, YEAR_END
from procurelens.sources import feeds
from procurelens.sources.checkpoints import new_working_folder
from procurelens.sources.exports import read_changes
from procurelens.sources.store import TableStore
from procurelens.sources.tables import (
    DELIVERIES,
    GST_RECON,
    GSTR2A,
    INVOICES,
    RISK_FLAG_CHANGES,
    SCORECARD,
    VENDOR_HISTORY,
    VENDORS,
    Table,
)


def invoice_upsert(
    spark: SparkSession, folder: str, merged_on: date = NEXT_MONTH_END
) -> DataFrame:
    """Return the stored invoices after merging inserts, updates and cancellations."""
    books = open_books(spark, folder)
    store = _create_working_store(books, INVOICES)
    apply_changes(
        store,
        merged_on,
        invoice_changes=read_changes(spark, folder, feeds.INVOICES),
        policy=books.policy,
    )
    return to_report(store.read(INVOICES).drop("line_no", "changed_at"))


def filing_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored GSTR-2A table after merging late, amended and withdrawn filings."""
    books = open_books(spark, folder)
    store = _create_working_store(books, GSTR2A)
    apply_changes(
        store, books.as_of, filing_changes=read_changes(spark, folder, feeds.GSTR2A)
    )
    return to_report(store.read(GSTR2A).drop("line_no", "changed_at"))


def incremental_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Apply both change feeds and return the reconciliation with each invoice's previous status and risk amount."""
    books = open_books(spark, folder)
    store = _create_working_store(books, VENDORS, INVOICES, GSTR2A)
    refresh.refresh_reconciliation(store, books.policy)
    previous = store.read(GST_RECON).selectExpr(
        "invoice_id",
        "recon_status AS previous_status",
        "itc_risk_amount AS previous_risk_amount",
    )
    _apply_change_feeds(books, store, books.as_of)
    current = store.read(GST_RECON).select(
        "invoice_id",
        "vendor_id",
        "gst_amount",
        "gst_2a_amount",
        "recon_status",
        "itc_risk_amount",
    )
    return to_report(join_null_safe(current, previous, GST_RECON.key))


def incremental_scorecard(
    spark: SparkSession,
    folder: str,
    exported_on: date = YEAR_END,
    merged_on: date = NEXT_MONTH_END,
) -> DataFrame:
    """Apply both change feeds and return the scorecard with each vendor's previous score, tier and rank."""
    books = open_books(spark, folder, exported_on)
    store = _create_working_store(books, VENDORS, INVOICES, GSTR2A, DELIVERIES)
    refresh.refresh_scorecard(store, books.policy)
    previous = store.read(SCORECARD).selectExpr(
        "vendor_id",
        "composite_score AS previous_score",
        "tier AS previous_tier",
        "rank AS previous_rank",
    )
    _apply_change_feeds(books, store, merged_on)
    current = store.read(SCORECARD).selectExpr(
        "* EXCEPT (rank, vendor_name, category, state)", "rank"
    )
    return join_null_safe(current, previous, SCORECARD.key)


def risk_flag_changes(
    spark: SparkSession,
    folder: str,
    exported_on: date = YEAR_END,
    merged_on: date = NEXT_MONTH_END,
) -> DataFrame:
    """Apply both change feeds and return the risk flags raised or cleared, since only these warrant an alert."""
    books = open_books(spark, folder, exported_on)
    store = _create_working_store(books, VENDORS, INVOICES, GSTR2A, DELIVERIES)
    refresh.refresh_derived_tables(store, books.policy)
    _apply_change_feeds(books, store, merged_on)
    return store.read(RISK_FLAG_CHANGES).drop("as_of")


def vendor_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored vendor history (SCD Type 2) after merging vendor updates."""
    store = _create_working_store(open_books(spark, folder), VENDORS)
    merge_vendor_updates(store, read_changes(spark, folder, feeds.VENDORS))
    return store.read(VENDOR_HISTORY)


def invoice_vendor_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each invoice against its vendor's GSTIN and payment terms as of the invoice date."""
    books = open_books(spark, folder)
    records = history.vendor_records(
        books.vendors, read_changes(spark, folder, feeds.VENDORS)
    )
    return history.join_vendor_versions(
        books.invoices, history.build_vendor_versions(records), books.policy
    )


def _create_working_store(books: Books, *tables: Table) -> TableStore:
    store = TableStore(books.spark, new_working_folder(books.spark, "processed"))
    run_concurrently(
        books.spark,
        (partial(store.write, table, getattr(books, table.name)) for table in tables),
    )
    return store


def _apply_change_feeds(books: Books, store: TableStore, as_of: date) -> None:
    change_dfs = (
        read_changes(books.spark, books.folder, feed)
        for feed in (feeds.INVOICES, feeds.GSTR2A)
    )
    apply_changes(store, as_of, *change_dfs, policy=books.policy)
