"""Read, validate, clean and store a batch of CSV feeds."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from procurelens.jobs.running import Metrics, run_concurrently, write_with_metrics
from procurelens.operators.cleaning import clean_feed
from procurelens.policy import DEFAULT_POLICY, Policy
from procurelens.sources.csv_feeds import (
    FeedRecords,
    UnreadableFeedError,
    fixed_splits,
    read_feed,
)
from procurelens.sources.feeds import DELIVERIES, FEEDS, GSTR2A, INVOICES, VENDORS, Feed
from procurelens.sources.store import AS_OF, TableStore
from procurelens.sources.tables import get_clean_table

log = logging.getLogger(__name__)

STORED = "stored"
MISSING_FILE = "missing_file"
MISSING_COLUMNS = "missing_columns"
UNREADABLE = "unreadable"

# Data quality metrics reported for each clean table.
_QUALITY_METRICS = {
    VENDORS: {"invalid_gstins": "count_if(NOT gstin_valid)"},
    INVOICES: {"overdue": "count_if(is_overdue)"},
    GSTR2A: {},
    DELIVERIES: {"on_time_rate": "avg(int(on_time))"},
}


@dataclass(frozen=True)
class FeedReport:
    """Ingestion status and metrics for one feed in a batch."""

    feed: str
    status: str
    missing_columns: tuple[str, ...] = ()
    rows_read: int | None = None
    rows_stored: int | None = None
    health: Metrics = field(default_factory=dict)
    reason: str = ""

    def __str__(self) -> str:
        return f"{self.feed}: {self.status} {self.reason or ','.join(self.missing_columns)}".rstrip()


class IncompleteBatchError(Exception):
    """Raised when all four feeds are required but one is missing, unreadable or lacks required columns."""

    def __init__(self, faults: list[FeedReport]):
        super().__init__("; ".join(map(str, faults)))
        self.faults = faults


def ingest_feeds(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
    *,
    require_all: bool = False,
    date_format: str | None = None,
    buckets: int | None = None,
) -> list[FeedReport]:
    """Overwrite the clean table of each valid feed in a batch and return reports for all four feeds.

    A feed that is missing, unreadable or lacks required columns is skipped, leaving its existing table unchanged.
    With `require_all`, such a feed raises `IncompleteBatchError` before anything is written.

    Dates may use `yyyy-MM-dd` or the optional `date_format`, a Spark pattern such as `dd/MM/yyyy`.

    With `buckets`, invoices and filings are stored in that many buckets by invoice number, so
    downstream joins between them avoid a shuffle.
    """
    store = TableStore(spark, processed_folder)

    def ingest_feed(feed: Feed, records: FeedRecords | FeedReport) -> FeedReport:
        if isinstance(records, FeedReport):
            return records
        raw = records.rows if feed.key else records.rows.drop("line_no")
        normalized = feed.with_iso_dates(raw, date_format) if date_format else raw
        # Bucketing requires a shuffle by key anyway.
        clean = clean_feed(feed, normalized, as_of, policy, in_place=not buckets)
        write = partial(_store_feed, store, feed, clean, as_of, buckets)
        metrics, rows_read = (
            run_concurrently(spark, [write, records.count])
            if feed.key
            else (write(), None)
        )
        rows_stored = metrics.pop("rows")
        return FeedReport(
            feed.name, STORED, (), rows_read or rows_stored, rows_stored, metrics
        )

    with fixed_splits(spark):
        read_results = run_concurrently(
            spark, (partial(_open_feed, spark, raw_folder, feed) for feed in FEEDS)
        )
        faults = [result for result in read_results if isinstance(result, FeedReport)]
        for fault in faults:
            log.error("skipping %s", fault)
        if faults and require_all:
            raise IncompleteBatchError(faults)
        return run_concurrently(
            spark,
            (
                partial(ingest_feed, feed, result)
                for feed, result in zip(FEEDS, read_results)
            ),
        )


def _open_feed(
    spark: SparkSession, raw_folder: str, feed: Feed
) -> FeedRecords | FeedReport:
    """Read and validate a feed, returning its records or a failure report."""
    try:
        records = read_feed(spark, raw_folder, feed)
    except UnreadableFeedError as error:
        return FeedReport(feed.name, UNREADABLE, reason=str(error))
    if records is None:
        return FeedReport(feed.name, MISSING_FILE)
    missing = feed.missing_columns(records.rows.columns)
    return (
        FeedReport(feed.name, MISSING_COLUMNS, tuple(missing)) if missing else records
    )


def _store_feed(
    store: TableStore, feed: Feed, clean: DataFrame, as_of: date, buckets: int | None
) -> Metrics:
    table = get_clean_table(feed)
    quality_exprs = {name: expr(sql) for name, sql in _QUALITY_METRICS[feed].items()}
    is_bucketable = feed in (INVOICES, GSTR2A)
    metrics = write_with_metrics(
        store, table, clean, buckets if is_bucketable else None, **quality_exprs
    )
    if feed is INVOICES:
        store.note(table, AS_OF, as_of.isoformat())
    if metrics.get("invalid_gstins"):
        _warn_of_invalid_gstins(store.read(table), metrics["invalid_gstins"])
    return metrics


def _warn_of_invalid_gstins(vendors: DataFrame, count: int) -> None:
    examples = [
        row.vendor_id
        for row in vendors.filter("NOT gstin_valid").select("vendor_id").take(10)
    ]
    log.warning(
        "%d vendors have an invalid GSTIN, such as %s; invalid_gstin_report lists them all",
        count,
        examples,
    )
