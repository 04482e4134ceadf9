"""Rebuild the processed folder. Each step reads stored tables and overwrites its outputs, so it can run on its own."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count_if, desc_nulls_last

from procurelens.books import StoredBooks
from procurelens.functions.numbers import total
from procurelens.jobs.ingest import ingest_feeds
from procurelens.jobs.running import Metrics, run_concurrently, write_with_metrics
from procurelens.operators import flags, reconciliation, scoring
from procurelens.operators.spend import compute_vendor_spend
from procurelens.policy import DEFAULT_POLICY, TIERS, Policy
from procurelens.sources.store import TableStore
from procurelens.sources.tables import (
    CORE_TABLES,
    DELIVERIES,
    DERIVED_TABLES,
    GST_RECON,
    GSTR2A,
    INVOICES,
    ITC_SUMMARY,
    RISK_FLAGS,
    SCORECARD,
    VENDORS,
)

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The stored books, with the names of the initially missing tables and the rebuilt tables."""

    books: StoredBooks
    absent: list[str]
    rebuilt: list[str]


def full_refresh(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
    *,
    date_format: str | None = None,
    buckets: int | None = None,
) -> dict[str, Metrics]:
    """Rebuild all eight stored tables from a batch of four CSV feeds and return metrics per table.

    A missing, unreadable or incomplete feed raises `IncompleteBatchError` and leaves the folder unchanged, because
    downstream steps would otherwise mix stale and fresh tables.
    """
    reports = ingest_feeds(
        spark,
        raw_folder,
        processed_folder,
        as_of,
        policy,
        require_all=True,
        date_format=date_format,
        buckets=buckets,
    )
    ingest_metrics = {
        report.feed: {"rows": report.rows_stored, **report.health} for report in reports
    }
    return ingest_metrics | refresh_derived_tables(
        TableStore(spark, processed_folder), policy
    )


def load_or_refresh(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
    *,
    date_format: str | None = None,
    buckets: int | None = None,
) -> LoadResult:
    """Load the stored books for reporting, running a full refresh first if any table is missing or partially written.

    A complete folder is left unchanged regardless of age; stale tables only trigger a warning.
    """
    store = TableStore(spark, processed_folder)
    missing = [table.name for table in CORE_TABLES if not store.exists(table)]
    rebuilt = []
    if missing:
        log.info("refreshing, since these tables are absent: %s", ", ".join(missing))
        options = {"date_format": date_format, "buckets": buckets}
        rebuilt = list(
            full_refresh(spark, raw_folder, processed_folder, as_of, policy, **options)
        )
    elif stale := find_stale_tables(store):
        log.warning(
            "these tables are older than their inputs and need a refresh: %s",
            ", ".join(stale),
        )
    return LoadResult(
        StoredBooks(spark, processed_folder, as_of, policy), missing, rebuilt
    )


def find_stale_tables(store: TableStore) -> list[str]:
    """List derived tables with newer or stale inputs, e.g. after an interrupted refresh. All core tables must exist."""
    write_times = {table: store.written_at(table) for table in CORE_TABLES}
    stale = []
    for table, inputs in DERIVED_TABLES.items():
        if any(
            source in stale or write_times[source] > write_times[table]
            for source in inputs
        ):
            stale.append(table)
    return [table.name for table in stale]


def refresh_derived_tables(
    store: TableStore, policy: Policy = DEFAULT_POLICY
) -> dict[str, Metrics]:
    """Refresh the scorecard and reconciliation concurrently, then refresh the risk flags."""
    steps = (
        partial(step, store, policy)
        for step in (refresh_scorecard, refresh_reconciliation)
    )
    scorecard_metrics, recon_metrics = run_concurrently(store.spark, steps)
    return scorecard_metrics | recon_metrics | refresh_flags(store, policy)


def refresh_scorecard(
    store: TableStore, policy: Policy = DEFAULT_POLICY
) -> dict[str, Metrics]:
    """Rebuild `scorecard` from the four clean tables and return vendor counts per tier."""
    scorecard = scoring.build_scorecard(
        *map(store.read, (VENDORS, INVOICES, GSTR2A, DELIVERIES)), policy
    )
    tier_counts = {tier: count_if(col("tier") == tier) for tier in TIERS}
    return {
        SCORECARD.name: write_with_metrics(store, SCORECARD, scorecard, **tier_counts)
    }


def refresh_reconciliation(
    store: TableStore, policy: Policy = DEFAULT_POLICY
) -> dict[str, Metrics]:
    """Rebuild `gst_recon` and `itc_summary`, sorted by descending risk, and return status counts and ITC at risk."""
    recon = reconciliation.reconcile(
        *map(store.read, (INVOICES, GSTR2A, VENDORS)), policy
    )
    status_counts = {
        status: count_if(reconciliation.has_status(status))
        for status in reconciliation.STATUSES
    }
    sorted_recon = recon.orderBy(*reconciliation.exposure_sort_order())
    metrics = write_with_metrics(
        store,
        GST_RECON,
        sorted_recon,
        **status_counts,
        itc_at_risk=total("itc_risk_amount"),
    )
    summary = reconciliation.itc_summary(store.read(GST_RECON))
    summary = summary.orderBy(
        desc_nulls_last("itc_at_risk"), asc_nulls_last("vendor_id")
    )
    return {
        GST_RECON.name: metrics,
        ITC_SUMMARY.name: write_with_metrics(store, ITC_SUMMARY, summary),
    }


def refresh_flags(
    store: TableStore, policy: Policy = DEFAULT_POLICY
) -> dict[str, Metrics]:
    """Rebuild `risk_flags`, highest severity first, and return flag counts per severity."""
    spend = compute_vendor_spend(store.read(INVOICES))
    flags_df = flags.risk_flags(
        *map(store.read, (SCORECARD, VENDORS, ITC_SUMMARY)), spend, policy
    )
    severity_counts = {
        severity: count_if(col("severity") == severity) for severity in flags.SEVERITIES
    }
    return {
        RISK_FLAGS.name: write_with_metrics(
            store,
            RISK_FLAGS,
            flags_df.orderBy(*flags.severity_sort_order()),
            **severity_counts,
        )
    }
