"""Incrementally apply a batch of invoice and filing changes to the processed folder, writing only affected rows."""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from procurelens.jobs.running import run_concurrently
from procurelens.operators import cleaning, flags, reconciliation, scoring
from procurelens.operators.keyed import union_by_name
from procurelens.operators.patches import (
    to_upsert_patch,
    difference,
    get_latest_changes,
    get_upserted_rows,
    filter_newer_changes,
    apply_patch,
    filter_by_keys,
)
from procurelens.operators.spend import compute_vendor_spend
from procurelens.policy import DEFAULT_POLICY, Policy
from procurelens.sources import feeds
from procurelens.sources.checkpoints import materialize, materialize_as_parquet
from procurelens.sources.store import AS_OF, TableStore
from procurelens.sources.tables import (
    CORE_TABLES,
    GST_RECON,
    GSTR2A,
    INVOICES,
    ITC_SUMMARY,
    RISK_FLAG_CHANGES,
    RISK_FLAGS,
    SCORECARD,
    VENDOR_HISTORY,
    VENDOR_RECORDS,
    VENDORS,
    Table,
    get_clean_table,
)


def apply_changes(
    store: TableStore,
    as_of: date,
    invoice_changes: DataFrame | None = None,
    filing_changes: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Merge raw changes into `invoices` and `gstr2a`, and update every existing derived table to `as_of`.

    Each change is either a full row or, with `is_deleted` set, a key-only tombstone. For each key, the change with
    the latest `changed_at`, then the highest `change_no`, wins across all loads since the last full refresh. Loads
    can therefore be replayed, overlap or arrive out of order, and a stale change never restores a deleted row.

    The two source tables are written last, so retrying an interrupted run detects the same changes.
    Retry it before applying the next load.
    """
    load = _prepare_change_batch(store, as_of, invoice_changes, filing_changes, policy)
    if store.exists(GST_RECON) or store.exists(SCORECARD):
        touched = _find_affected_records(load)
        if store.exists(GST_RECON):
            _update_reconciliation(load, touched)
        updaters = {ITC_SUMMARY: _update_itc_summary, SCORECARD: _update_scorecard}
        run_concurrently(
            store.spark,
            (
                partial(updaters[table], load, touched)
                for table in updaters
                if store.exists(table)
            ),
        )
    if store.exists(RISK_FLAGS):
        _update_flags(load)
    for table, patch in load.patches.items():
        store.upsert(table, patch)
    if INVOICES in load.patches:
        store.note(INVOICES, AS_OF, as_of.isoformat())


def compact_tables(store: TableStore) -> list[str]:
    """Compact all change and vendor update patches into their base tables, and return the compacted table names.

    After compaction, any Parquet reader sees current rows and reads no longer incur merge-on-read overhead.
    Run this between loads, once the patches are a significant fraction of their tables.
    """
    tables = (*CORE_TABLES, RISK_FLAG_CHANGES, VENDOR_HISTORY, VENDOR_RECORDS)
    had_patches = run_concurrently(
        store.spark, (partial(store.compact, table) for table in tables)
    )
    return [
        table.name for table, was_compacted in zip(tables, had_patches) if was_compacted
    ]


class _ChangeBatch(NamedTuple):
    """The pending source table patches for one incremental load."""

    store: TableStore
    as_of: date
    policy: Policy
    patches: dict[Table, DataFrame]

    def applied_to(self, table: Table, subset: DataFrame | None = None) -> DataFrame:
        """Return a source table, or a subset of its rows, with the pending patch applied."""
        patch = self.patches.get(table)
        if subset is None:
            return self.store.read(table, pending=patch)
        return subset if patch is None else apply_patch(subset, patch, table.key)


class _AffectedRecords(NamedTuple):
    """The post-load state of invoices affected by invoice or filing changes, and their old and new vendor ids."""

    invoices: DataFrame
    vendor_ids: DataFrame


def _prepare_change_batch(
    store: TableStore,
    as_of: date,
    invoice_changes: DataFrame | None,
    filing_changes: DataFrame | None,
    policy: Policy,
) -> _ChangeBatch:
    builders = {}
    if filing_changes is not None:
        builders[GSTR2A] = partial(_build_filing_patch, store, filing_changes)
    if invoice_changes is not None or store.exists(INVOICES):
        builders[INVOICES] = partial(
            _build_invoice_patch, store, invoice_changes, as_of, policy
        )
    return _ChangeBatch(
        store,
        as_of,
        policy,
        dict(zip(builders, run_concurrently(store.spark, builders.values()))),
    )


def _build_filing_patch(store: TableStore, raw_changes: DataFrame) -> DataFrame:
    """Build a patch with the latest unapplied change for each filing."""
    return materialize_as_parquet(
        get_latest_changes(
            _filter_new_changes(store, feeds.GSTR2A, raw_changes), GSTR2A.key
        )
    )


def _build_invoice_patch(
    store: TableStore, raw_changes: DataFrame | None, as_of: date, policy: Policy
) -> DataFrame:
    """Build a patch with the latest unapplied change per invoice, plus invoices whose overdue status has changed."""
    if raw_changes is None:
        raw_changes = store.spark.createDataFrame(
            [], feeds.INVOICES.change_schema
        ).limit(0)
    unpaid = store.read(INVOICES).filter("payment_date IS NULL")
    overdue_changed = unpaid.filter(col("is_overdue") != cleaning.is_overdue(as_of))
    # A stored row is unversioned or older than any new change, so it is only selected if its key has no new change.
    latest_changes = get_latest_changes(
        union_by_name(
            _filter_new_changes(store, feeds.INVOICES, raw_changes),
            to_upsert_patch(overdue_changed),
        ),
        INVOICES.key,
    )
    return materialize_as_parquet(
        cleaning.with_payment_metrics(latest_changes, as_of, policy)
    )


def _filter_new_changes(
    store: TableStore, feed: feeds.Feed, raw_changes: DataFrame
) -> DataFrame:
    """Parse raw changes and drop those already applied or superseded by an earlier load."""
    changes = feed.typed(
        raw_changes.select("change_no", "changed_at", "is_deleted", *feed.columns)
    )
    changes = changes.dropna(subset=[feed.key])
    applied_versions = store.versions(get_clean_table(feed))
    return (
        changes
        if applied_versions is None
        else filter_newer_changes(
            get_latest_changes(changes, [feed.key]), applied_versions, feed.key
        )
    )


def _find_affected_records(load: _ChangeBatch) -> _AffectedRecords:
    invoice_ids = union_by_name(
        *(
            patch.select(*table.key).toDF("invoice_id")
            for table, patch in load.patches.items()
        )
    )
    stored_invoices = load.store.read(INVOICES).select(*reconciliation.BOOK_COLUMNS)
    invoices_before = materialize_as_parquet(
        stored_invoices.join(invoice_ids, "invoice_id", "left_semi")
    )
    invoices_after = load.applied_to(INVOICES, invoices_before)
    vendor_ids = union_by_name(
        invoices_before, get_upserted_rows(load.patches[INVOICES])
    ).select("vendor_id")
    return _AffectedRecords(
        invoices_after, materialize_as_parquet(vendor_ids.distinct())
    )


def _update_reconciliation(load: _ChangeBatch, touched: _AffectedRecords) -> None:
    """Recompute the reconciliation for the affected invoices."""
    store = load.store
    invoice_numbers = touched.invoices.selectExpr("invoice_id AS invoice_number")
    filings = load.applied_to(
        GSTR2A, store.read(GSTR2A).join(invoice_numbers, "invoice_number", "left_semi")
    )
    reconciled = reconciliation.reconcile(
        touched.invoices, filings, store.read(VENDORS), load.policy
    )
    tombstones = (
        load.patches[INVOICES].filter("is_deleted").select("invoice_id", "is_deleted")
    )
    store.upsert(GST_RECON, union_by_name(to_upsert_patch(reconciled), tombstones))


def _update_itc_summary(load: _ChangeBatch, touched: _AffectedRecords) -> None:
    """Re-aggregate the reconciled invoices of the affected vendors.

    Vendors are filtered after aggregation so that a skewed vendor's invoices are never shuffled to a single task.
    When the vendor ids are small enough to broadcast, Spark pushes the filter down to the scan automatically.
    """
    store = load.store
    before = filter_by_keys(store.read(ITC_SUMMARY), touched.vendor_ids)
    after = filter_by_keys(
        reconciliation.itc_summary(store.read(GST_RECON)), touched.vendor_ids
    )
    store.upsert(ITC_SUMMARY, difference(before, after, ITC_SUMMARY.key))


def _update_scorecard(load: _ChangeBatch, touched: _AffectedRecords) -> None:
    """Recompute invoice-based scores for the affected vendors and re-rank all vendors. Deliveries are not read."""
    stored = load.store.read(SCORECARD)
    rescored = _compute_invoice_dimensions(load, touched.vendor_ids).select(
        "vendor_id", "payment_score", "gst_score"
    )
    unaffected, stale = (
        stored.join(touched.vendor_ids, "vendor_id", how)
        for how in ("left_anti", "left_semi")
    )
    dimensions = union_by_name(
        unaffected,
        stale.drop("payment_score", "gst_score").join(rescored, "vendor_id", "left"),
    )
    scorecard = scoring.rank_vendors(
        scoring.add_score_and_tier(dimensions.drop("rank"), load.policy)
    )
    load.store.upsert(SCORECARD, difference(stored, scorecard, SCORECARD.key))


def _compute_invoice_dimensions(load: _ChangeBatch, vendor_ids: DataFrame) -> DataFrame:
    """Compute post-load payment and compliance scores for `vendor_ids`, filtering as in `_update_itc_summary`.

    A stored reconciliation already has every invoice's filed amount, so using it avoids rejoining all filings.
    """
    invoices = load.applied_to(INVOICES)
    if not load.store.exists(GST_RECON):
        dimensions = scoring.compute_invoice_dimensions(
            invoices, load.applied_to(GSTR2A), policy=load.policy
        )
        return filter_by_keys(dimensions, vendor_ids)
    payment = scoring.payment_score(invoices, load.policy)
    compliance = (
        load.store.read(GST_RECON)
        .groupBy("vendor_id")
        .agg(*scoring.gst_measures(load.policy))
    )
    return filter_by_keys(payment, vendor_ids).join(
        filter_by_keys(compliance, vendor_ids), "vendor_id"
    )


def _update_flags(load: _ChangeBatch) -> None:
    """Record raised and cleared flags before updating the stored flags that they were compared against."""
    store = load.store
    stored = load.store.read(RISK_FLAGS)
    inputs = (
        *map(store.read, (SCORECARD, VENDORS, ITC_SUMMARY)),
        compute_vendor_spend(load.applied_to(INVOICES)),
    )
    current = materialize(flags.risk_flags(*inputs, load.policy))
    flag_changes = flags.detect_flag_changes(stored, current).withColumn(
        "as_of", lit(load.as_of)
    )
    store.upsert(RISK_FLAG_CHANGES, to_upsert_patch(flag_changes))
    store.upsert(RISK_FLAGS, difference(stored, current, RISK_FLAGS.key))
