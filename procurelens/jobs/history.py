"""Maintain an effective-dated (SCD Type 2) history of the vendor master."""

from __future__ import annotations

from pyspark.sql import DataFrame

from procurelens.operators.history import (
    RECORD_KEY,
    get_latest_records,
    build_baseline_records,
    vendor_records,
    build_vendor_versions,
)
from procurelens.operators.keyed import union_by_name
from procurelens.operators.patches import difference, apply_patch, filter_by_keys
from procurelens.sources.checkpoints import materialize_as_parquet
from procurelens.sources.store import TableStore
from procurelens.sources.tables import VENDOR_HISTORY, VENDOR_RECORDS, VENDORS


def merge_vendor_updates(store: TableStore, raw_updates: DataFrame) -> None:
    """Merge a batch of vendor updates and the stored vendor master into `vendor_history`.

    Only vendors with a new or changed record are processed. All their versions are rebuilt, so a backdated
    change corrects the periods already stored. The vendor records are written last, which makes an interrupted
    run safe to retry.
    """
    vendors = store.read(VENDORS)
    if not store.exists(VENDOR_RECORDS):
        store.write(
            VENDOR_HISTORY, build_vendor_versions(build_baseline_records(vendors))
        )
        store.write(VENDOR_RECORDS, build_baseline_records(vendors))

    existing = store.read(VENDOR_RECORDS)
    incoming = vendor_records(vendors, raw_updates)
    prior_updates = existing.filter("effective_date IS NOT NULL")
    patch = materialize_as_parquet(
        difference(
            existing,
            get_latest_records(union_by_name(prior_updates, incoming)),
            RECORD_KEY,
        )
    )
    vendor_ids = patch.select("vendor_id")
    versions = build_vendor_versions(
        filter_by_keys(apply_patch(existing, patch, RECORD_KEY), vendor_ids)
    )
    stored_versions = filter_by_keys(store.read(VENDOR_HISTORY), vendor_ids)
    store.upsert(
        VENDOR_HISTORY, difference(stored_versions, versions, VENDOR_HISTORY.key)
    )
    store.upsert(VENDOR_RECORDS, patch)
