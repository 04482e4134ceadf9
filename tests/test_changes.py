"""Test that incremental loads match a full refresh regardless of batching, retries or interruptions."""

from __future__ import annotations

import shutil
from datetime import date

import pytest

from procurelens.books import Books
from procurelens.jobs.changes import apply_changes, compact_tables
from procurelens.jobs.history import merge_vendor_updates
from procurelens.jobs.refresh import refresh_derived_tables
from procurelens.plans import changes
from procurelens.plans.sql import load_report_sql
from procurelens.policy import NEXT_MONTH_END
from procurelens.sources import feeds
from procurelens.sources.exports import read_changes
from procurelens.sources.store import TableStore
from procurelens.sources.tables import (
    CLEAN_TABLES,
    GST_RECON,
    INVOICES,
    ITC_SUMMARY,
    RISK_FLAGS,
    VENDOR_HISTORY,
    VENDOR_RECORDS,
    VENDORS,
)
from tests.builders import make_change, make_invoice, make_vendor, make_vendor_update
from tests.comparison import assert_same_rows, run_sql
from tests.interruptions import Interrupted, FailingStore


@pytest.fixture(scope="module")
def refreshed_folder(spark, awkward_folder, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("refreshed")))
    for table in CLEAN_TABLES:
        store.write(table, getattr(Books(spark, awkward_folder), table.name))
    refresh_derived_tables(store)
    return store.folder


@pytest.fixture
def loads(spark, awkward_folder, refreshed_folder, store):
    shutil.copytree(refreshed_folder, store.folder)
    return [
        read_changes(spark, awkward_folder, feed)
        for feed in (feeds.INVOICES, feeds.GSTR2A)
    ]


@pytest.mark.parametrize("is_compacted", [False, True])
def test_stale_change_does_not_restore_deleted_invoice(
    spark, exports, store, is_compacted
):
    updates = [
        make_change(1, 9, {"invoice_id": "I1"}, is_deleted=True),
        make_change(2, 8, make_invoice()),
        make_change(3, 9, make_invoice()),
    ]
    folder = exports(invoices=[make_invoice()], invoice_updates=updates)
    store.write(INVOICES, Books(spark, folder).invoices)
    counts = []
    for change_no in (1, 2, 3):
        apply_changes(
            store,
            NEXT_MONTH_END,
            read_changes(spark, folder, feeds.INVOICES).filter(
                f"change_no = {change_no}"
            ),
        )
        if is_compacted:
            assert compact_tables(store) == ["invoices"]
        counts.append(store.read(INVOICES).count())
    assert counts == [0, 0, 1]


def test_backdated_update_corrects_validity_periods(spark, exports, store):
    updates = [
        make_vendor_update(1, "2024-06-01", make_vendor(payment_terms_days=30)),
        make_vendor_update(2, "2024-03-01", make_vendor(payment_terms_days=60)),
        make_vendor_update(3, "2024-03-01", make_vendor(payment_terms_days=30)),
    ]
    folder = exports(vendors=[make_vendor()], vendor_updates=updates)
    store.write(VENDORS, Books(spark, folder).vendors)
    march = date(2024, 3, 1)
    june = date(2024, 6, 1)
    single_period = [(1, None, None, 30)]
    split_periods = [(1, None, march, 30), (2, march, june, 60), (3, june, None, 30)]
    for change_no, expected in enumerate(
        [single_period, split_periods, single_period], 1
    ):
        merge_vendor_updates(
            store,
            read_changes(spark, folder, feeds.VENDORS).filter(
                f"change_no = {change_no}"
            ),
        )
        history_df = store.read(VENDOR_HISTORY).select(
            "version_no", "valid_from", "valid_to", "payment_terms_days"
        )
        assert_same_rows(history_df, expected)


def test_vendor_history_is_correct_after_overlapping_and_interrupted_loads(
    spark, awkward_folder, store
):
    store.write(VENDORS, Books(spark, awkward_folder).vendors)
    updates_df = read_changes(spark, awkward_folder, feeds.VENDORS)
    merge_vendor_updates(store, updates_df.filter("change_no > 30"))
    with pytest.raises(Interrupted):
        merge_vendor_updates(
            FailingStore(store, VENDOR_RECORDS), updates_df.filter("change_no < 40")
        )
    merge_vendor_updates(store, updates_df.filter("change_no < 40"))
    assert_same_rows(
        store.read(VENDOR_HISTORY),
        run_sql(load_report_sql(changes.vendor_history), awkward_folder)[1],
    )
