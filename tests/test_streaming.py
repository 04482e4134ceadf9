"""Test that streaming output matches batch output across restarts and micro-batch replays."""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from procurelens.books import Books
from procurelens.functions.numbers import round_score, total
from procurelens.operators import scoring
from procurelens.plans.changes import invoice_upsert
from procurelens.plans.output import to_report
from procurelens.policy import NEXT_MONTH_END, YEAR_END
from procurelens.sources.store import TableStore
from procurelens.sources.tables import (
    GSTR2A,
    INVOICES,
    ITC_ALERTS,
    ITC_RUNNING_TOTALS,
    LIVE_DELIVERY_SCORES,
    LIVE_GST_RECON,
    LIVE_INVOICES,
    OPEN_PAYABLES,
    VENDORS,
    WEEKLY_SPEND,
)
from procurelens.streaming import deliveries, invoices, payables, reconciliation
from procurelens.streaming.batches import FileStreamSource
from tests.builders import to_arrow_table, make_change, read_exported_rows, make_invoice
from tests.comparison import assert_same_rows
from tests.interruptions import FailingStore


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def books(spark, awkward_folder, store) -> Books:
    books = Books(spark, awkward_folder)
    store.fold_every = 2
    for table in (VENDORS, INVOICES, GSTR2A):
        store.write(table, getattr(books, table.name))
    return books


def write_inbox_file(
    source: FileStreamSource,
    feed_name: str,
    file_index: int,
    rows: list[dict],
    backdate_days: int = 0,
) -> None:
    path = Path(source.folder, f"{file_index}.parquet")
    path.parent.mkdir(exist_ok=True)
    pq.write_table(to_arrow_table(feed_name, rows), path)
    os.utime(path, (10**9 + file_index - backdate_days * 86_400,) * 2)


@pytest.fixture
def replay(store: TableStore, awkward_folder, tmp_path):
    """Return a runner that streams each feed as three files, restarting the query after the second.

    The second micro-batch's commit is deleted after its output is written, which forces a replay.
    The third file arrives for the restarted query, with a modification time 30 days before the others.
    """

    def run_stream(start_query: Callable, *feed_names: str, **options) -> None:
        sources = [
            FileStreamSource(str(tmp_path / feed_name), files_per_batch=1)
            for feed_name in feed_names
        ]
        for file_indices, backdate_days in (([0, 1], 0), ([2], 30)):
            for feed_name, source in zip(feed_names, sources):
                rows = read_exported_rows(awkward_folder, feed_name)
                for file_index in file_indices:
                    batch_rows = rows[
                        file_index * len(rows) // 3 : (file_index + 1) * len(rows) // 3
                    ]
                    write_inbox_file(
                        source, feed_name, file_index, batch_rows, backdate_days
                    )
            for commit_file in Path(store.folder).glob("_streams/*/commits/*1*"):
                commit_file.unlink()
            start_query(store, *sources, **options).awaitTermination()

    return run_stream


def test_clean_invoices(store, books, replay):
    replay(invoices.ingest_invoices, "invoices", as_of=YEAR_END)
    assert_same_rows(store.read(LIVE_INVOICES), books.invoices)


def test_reconciliation(store, books, replay):
    replay(reconciliation.reconcile_continuously, "invoices", "gstr2a")
    live_df = store.read(LIVE_GST_RECON)
    assert_same_rows(live_df, books.gst_recon.select(*live_df.columns))


def test_delivery_scores(store, books, replay):
    replay(deliveries.score_deliveries, "deliveries")
    delivery_score = round_score(col("delivery_score"))
    quality_score = round_score(col("quality_score"))
    scores_df = scoring.compute_delivery_dimensions(books.deliveries)
    expected_df = scores_df.select(
        "vendor_id",
        "delivery_count",
        delivery_score,
        quality_score,
        delivery_score < 65,
    )
    assert_same_rows(store.read(LIVE_DELIVERY_SCORES), expected_df)


def test_weekly_spend(store, books, replay):
    replay(invoices.track_weekly_spend, "invoices")
    expected_df = (
        books.invoices.filter("invoice_date IS NOT NULL")
        .join(books.vendors, "vendor_id", "left")
        .groupBy(expr("invoice_date - weekday(invoice_date)"), "category")
        .agg(count("*"), total("total_amount"), total("gst_amount"))
    )
    assert_same_rows(store.read(WEEKLY_SPEND), expected_df)


def test_itc_alerts(store, books, replay):
    replay(invoices.alert_on_itc_at_risk, "invoices")
    vendor_window = Window.partitionBy("vendor_id").orderBy("line_no")
    expected_df = (
        books.gst_recon.filter("vendor_id IS NOT NULL")
        .join(
            books.invoices.selectExpr("invoice_id AS id", "line_no"),
            expr("id <=> invoice_id"),
        )
        .withColumns(
            {
                "seen": count("*").over(vendor_window),
                "risk": F.sum("itc_risk_amount").over(vendor_window),
            }
        )
        .filter("risk > 10000")
        .groupBy("vendor_id")
        .agg(F.min(struct("line_no", "invoice_id", "seen", "risk")).alias("first"))
    )
    assert_same_rows(store.read(ITC_ALERTS), expected_df.select("vendor_id", "first.*"))


def test_alert_is_raised_once_despite_credit_notes_and_crash(store, books, tmp_path):
    source = FileStreamSource(str(tmp_path / "inbox"), files_per_batch=1)
    for file_index, amounts in enumerate([[10_000], [1, -9_000], [9_500]]):
        rows = [
            make_invoice(f"N{n}", "new", gst_amount=gst, line_no=n)
            for n, gst in enumerate(amounts, 2 * file_index)
        ]
        write_inbox_file(source, "invoices", file_index, rows)
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        invoices.alert_on_itc_at_risk(
            FailingStore(store, ITC_RUNNING_TOTALS, 1), source
        ).awaitTermination()
    invoices.alert_on_itc_at_risk(store, source).awaitTermination()
    assert_same_rows(store.read(ITC_ALERTS), [("new", 2, "N2", 2, 10_001)])


def test_open_payables(spark, store, books, replay):
    replay(payables.track_open_payables, "invoice_updates", as_of=NEXT_MONTH_END)
    is_overdue = col("is_overdue")
    expected_df = (
        invoice_upsert(spark, books.folder)
        .filter("payment_date IS NULL")
        .groupBy("vendor_id")
        .agg(
            count("*"),
            total("total_amount"),
            count_if(is_overdue),
            total("total_amount", where=is_overdue),
        )
    )
    assert_same_rows(to_report(store.read(OPEN_PAYABLES)), expected_df)


def test_vendor_without_open_invoices_is_removed_from_payables(
    spark, exports, store, tmp_path
):
    unpaid = [
        make_invoice("I1", "pays", payment_date=None),
        make_invoice("I2", "wrong", payment_date=None),
    ]
    store.write(INVOICES, Books(spark, exports(invoices=unpaid)).invoices)
    source = FileStreamSource(str(tmp_path / "inbox"), files_per_batch=1)
    paid = make_invoice("I1", "pays")
    reassigned = unpaid[1] | {"vendor_id": None}
    write_inbox_file(
        source,
        "invoice_updates",
        0,
        [make_change(1, 5, paid), make_change(2, 5, reassigned)],
    )
    write_inbox_file(source, "invoice_updates", 1, [make_change(3, 4, unpaid[0])])
    payables.track_open_payables(store, source, NEXT_MONTH_END).awaitTermination()
    assert_same_rows(store.read(OPEN_PAYABLES), [(None, 1, 1180, 1, 1180)])


def test_invoices_become_overdue_when_stream_restarts_with_later_as_of_date(
    spark, exports, store, tmp_path
):
    store.write(
        INVOICES,
        Books(
            spark, exports(invoices=[make_invoice("I1", "quiet", payment_date=None)])
        ).invoices,
    )
    source = FileStreamSource(str(tmp_path / "inbox"))
    for run_index, as_of in enumerate([date(2024, 5, 30), date(2024, 5, 31)]):
        write_inbox_file(
            source,
            "invoice_updates",
            run_index,
            [make_change(run_index, 5, make_invoice("I2", "other"))],
        )
        payables.track_open_payables(store, source, as_of).awaitTermination()
        assert_same_rows(
            store.read(OPEN_PAYABLES), [("quiet", 1, 1180, run_index, 1180 * run_index)]
        )
