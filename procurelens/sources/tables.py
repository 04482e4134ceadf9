"""Definitions of all tables in a processed folder and their primary keys."""

from __future__ import annotations

from typing import NamedTuple

from procurelens.sources.feeds import Feed


class Table(NamedTuple):
    """A stored table. Tables without a `key` are only overwritten or appended to."""

    name: str
    key: tuple[str, ...] = ()


# Written by a full refresh and patched by incremental loads.
VENDORS = Table("vendors", ("vendor_id",))
INVOICES = Table("invoices", ("invoice_id",))
GSTR2A = Table("gstr2a", ("invoice_number",))
DELIVERIES = Table("deliveries")
SCORECARD = Table("scorecard", ("vendor_id",))
GST_RECON = Table("gst_recon", ("invoice_id",))
ITC_SUMMARY = Table("itc_summary", ("vendor_id",))
RISK_FLAGS = Table("risk_flags", ("flag", "vendor_id"))
CLEAN_TABLES = (VENDORS, INVOICES, GSTR2A, DELIVERIES)
# Maps each derived table to its upstream dependencies.
DERIVED_TABLES = {
    SCORECARD: CLEAN_TABLES,
    GST_RECON: (INVOICES, GSTR2A, VENDORS),
    ITC_SUMMARY: (GST_RECON,),
    RISK_FLAGS: (SCORECARD, VENDORS, ITC_SUMMARY, INVOICES),
}
CORE_TABLES = (*CLEAN_TABLES, *DERIVED_TABLES)

# Flags raised or cleared by each incremental load, used for alerting.
RISK_FLAG_CHANGES = Table("risk_flag_changes", ("as_of", "flag", "vendor_id"))
# Raw invoice rows that were dropped or had values nulled during cleaning, to be fixed at the source.
QUARANTINED_INVOICES = Table("quarantined_invoices")

VENDOR_HISTORY = Table("vendor_history", ("vendor_id", "version_no"))
# All effective-dated vendor records, including no-op updates, which a backdated change can make relevant.
VENDOR_RECORDS = Table("vendor_records", ("vendor_id", "effective_date"))

# Maintained by the streaming jobs.
LIVE_INVOICES = Table("live_invoices")
LIVE_GST_RECON = Table("live_gst_recon", ("invoice_id",))
LIVE_DELIVERY_SCORES = Table("live_delivery_scores", ("vendor_id",))
WEEKLY_SPEND = Table("weekly_spend", ("week_start", "category"))
ITC_ALERTS = Table("itc_alerts")
# Running total of input tax credit (ITC) at risk per vendor, up to the batch that triggered its alert.
ITC_RUNNING_TOTALS = Table("itc_running_totals", ("vendor_id",))
OPEN_PAYABLES = Table("open_payables", ("vendor_id",))
# Each unpaid invoice's contribution to its vendor's balance, stored so that a later change can reverse it.
OPEN_INVOICES = Table("open_invoices", ("invoice_id",))

TABLES = {
    table.name: table for table in list(vars().values()) if isinstance(table, Table)
}


def get_clean_table(feed: Feed) -> Table:
    """Return the table that stores a feed's cleaned data."""
    return TABLES[feed.name]
