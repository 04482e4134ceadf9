"""Test CSV ingestion and the refresh of stored tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from procurelens.books import Books, RecomputedBooks, StoredBooks, open_books
from procurelens.jobs.ingest import IncompleteBatchError, ingest_feeds
from procurelens.jobs.refresh import full_refresh, load_or_refresh, find_stale_tables
from procurelens.plans import cleaning, dashboard, risk, scores, spend
from procurelens.policy import NEXT_MONTH_END, YEAR_END
from procurelens.sources.csv_feeds import read_feed
from procurelens.sources.feeds import DELIVERIES, FEEDS, GSTR2A, INVOICES, VENDORS
from procurelens.sources.tables import CORE_TABLES, SCORECARD, get_clean_table
from tests.builders import (
    make_delivery,
    read_exported_rows,
    make_filing,
    make_invoice,
    make_vendor,
    write_csv_file,
    write_csv_feeds,
)
from tests.comparison import assert_same_rows

SMALL_INPUT_BATCH = {
    VENDORS: [make_vendor()],
    INVOICES: [make_invoice(), make_invoice()],
    GSTR2A: [make_filing()],
    DELIVERIES: [make_delivery()],
}


def get_modification_times(folder: str) -> dict:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


@pytest.fixture(scope="module")
def refreshed(spark, awkward_folder, tmp_path_factory):
    """Write the edge-case dataset to CSV, run a full refresh, and return the output folder and metrics."""
    folder = tmp_path_factory.mktemp("refresh")
    input_folder = write_csv_feeds(
        folder / "raw",
        {feed: read_exported_rows(awkward_folder, feed.name) for feed in FEEDS},
    )
    return str(folder / "processed"), full_refresh(
        spark, input_folder, str(folder / "processed"), YEAR_END
    )


@pytest.mark.parametrize("name", [table.name for table in CORE_TABLES])
def test_stored_tables_match_tables_computed_from_exports(
    spark, awkward_folder, refreshed, name
):
    processed_folder, metrics = refreshed
    stored_df = getattr(StoredBooks(spark, processed_folder), name)
    expected_df = getattr(Books(spark, awkward_folder), name)
    assert stored_df.dtypes == expected_df.dtypes
    assert_same_rows(stored_df.drop("line_no"), expected_df.drop("line_no"))
    assert metrics[name]["rows"] == stored_df.count()


@pytest.mark.parametrize(
    "report", [dashboard.overview_kpis, risk.vendor_risk_digest, spend.spend_pareto]
)
def test_reports_on_processed_folder_match_exports(
    spark, awkward_folder, refreshed, report
):
    assert_same_rows(report(spark, refreshed[0]), report(spark, awkward_folder))


def test_refresh_metrics_match_dashboard(spark, refreshed):
    processed_folder, metrics = refreshed
    for _, tier, vendor_count in dashboard.tier_distribution(
        spark, processed_folder
    ).collect():
        assert metrics["scorecard"][tier] == vendor_count
    assert (
        float(metrics["gst_recon"]["itc_at_risk"])
        == dashboard.recon_kpis(spark, processed_folder).first().itc_at_risk
    )


@pytest.mark.parametrize(
    ("table", "column", "key"),
    [
        ("scorecard", "rank", int),
        (
            "gst_recon",
            "itc_risk_amount",
            lambda amount: (amount is None, -(amount or 0)),
        ),
        ("itc_summary", "itc_at_risk", lambda amount: (amount is None, -(amount or 0))),
        ("risk_flags", "severity", ["High", "Medium"].index),
    ],
)
def test_output_files_are_sorted_by_priority(refreshed, table, column, key):
    files = sorted(Path(refreshed[0], f"{table}.parquet").glob("part-*"))
    values = [
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    ]
    assert values and values == sorted(values, key=key)


def test_malformed_batch_does_not_corrupt_tables(spark, store, tmp_path):
    ingest_feeds(
        spark,
        write_csv_feeds(tmp_path / "sound", SMALL_INPUT_BATCH),
        store.folder,
        YEAR_END,
    )
    malformed_folder = tmp_path / "faulty"
    header = [*reversed(VENDORS.columns), "the.note", "line_no"]
    write_csv_file(
        malformed_folder / "vendors.csv",
        header,
        [make_vendor("V9", gstin="41") | {"the.note": "x", "line_no": "z"}],
    )
    write_csv_file(
        malformed_folder / "invoices.csv",
        [name for name in INVOICES.columns if "gst" not in name],
        [],
    )
    (malformed_folder / "gstr2a.csv").mkdir()
    ragged_lines = [
        "\N{BOM}" + ",".join(DELIVERIES.columns),
        "short,V1",
        "",
        "long," * 12,
    ]
    (malformed_folder / "deliveries.csv").write_bytes(
        "\r\n".join(ragged_lines).encode()
    )

    reports = ingest_feeds(spark, str(malformed_folder), store.folder, YEAR_END)

    assert [
        (report.status, report.missing_columns, report.rows_read) for report in reports
    ] == [
        ("stored", (), 1),
        ("missing_columns", ("gst_amount", "gst_rate"), None),
        ("missing_file", (), None),
        ("stored", (), 2),
    ]
    assert reports[0].health == {"invalid_gstins": 1}
    vendors_df, invoices_df, filings_df, deliveries_df = (
        store.read(get_clean_table(feed)) for feed in FEEDS
    )
    assert_same_rows(
        vendors_df.select("line_no", "vendor_id", "`the.note`", "source_line_no"),
        [(1, "V9", "x", "z")],
    )
    assert invoices_df.count() == filings_df.count() == 1
    assert_same_rows(
        deliveries_df.select("delivery_id", "po_number"),
        [("short", None), ("long", "long")],
    )

    mtimes_before = get_modification_times(store.folder)
    with pytest.raises(IncompleteBatchError, match="gstr2a: missing_file"):
        full_refresh(spark, str(malformed_folder), store.folder, YEAR_END)
    assert get_modification_times(store.folder) == mtimes_before


def test_load_or_refresh_rebuilds_only_when_tables_are_missing(
    spark, store, tmp_path, caplog
):
    input_folder = write_csv_feeds(tmp_path / "raw", SMALL_INPUT_BATCH)
    assert len(load_or_refresh(spark, input_folder, store.folder, YEAR_END).absent) == 8
    assert find_stale_tables(store) == []

    ingest_feeds(
        spark,
        write_csv_feeds(tmp_path / "receipts only", {DELIVERIES: []}),
        store.folder,
        YEAR_END,
    )
    mtimes_before = get_modification_times(store.folder)
    assert load_or_refresh(spark, input_folder, store.folder, YEAR_END).rebuilt == []
    assert "need a refresh: scorecard, risk_flags" in caplog.text
    assert get_modification_times(store.folder) == mtimes_before

    Path(store.path(SCORECARD), "_SUCCESS").unlink()
    result = load_or_refresh(spark, input_folder, store.folder, YEAR_END)
    assert (result.absent, len(result.rebuilt)) == (["scorecard"], 8)
    assert result.books.invoices.count() == result.books.scorecard.count() == 1


def test_lines_are_numbered_across_files_and_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for part, invoice_ids in enumerate(
        [range(1, 4), range(0), range(4, 200), range(200, 210)]
    ):
        write_csv_file(
            tmp_path / "invoices.csv" / f"{part}.csv",
            list(INVOICES.columns),
            [make_invoice(n) for n in invoice_ids],
        )
    numbered_df, row_count = read_feed(spark, str(tmp_path), INVOICES)
    assert row_count == 209
    assert_same_rows(
        numbered_df.select("line_no", "invoice_id"),
        [(n, str(n)) for n in range(1, 210)],
    )


@pytest.mark.parametrize(
    "report",
    [cleaning.overdue_invoices, scores.vendor_scorecard, dashboard.flag_report],
)
def test_processed_folder_matches_exports_for_different_as_of_date(
    spark, awkward_folder, refreshed, report
):
    as_of = date(2024, 6, 30)
    expected_rows = report(spark, awkward_folder, as_of=as_of).collect()
    assert set(expected_rows) != set(report(spark, refreshed[0]).collect())
    assert_same_rows(report(spark, refreshed[0], as_of=as_of), expected_rows)


def test_stored_scores_are_reused_only_for_their_as_of_date(spark, refreshed):
    books_types = [
        type(open_books(spark, refreshed[0], as_of))
        for as_of in (None, YEAR_END, NEXT_MONTH_END)
    ]
    assert books_types == [StoredBooks, StoredBooks, RecomputedBooks]


def test_stored_invoice_survives_in_place_overwrite_and_becomes_overdue(
    spark, exports, store
):
    cleaning.stored_invoices(
        spark,
        exports(invoices=[make_invoice(payment_date=None, due_date="2025-04-30")]),
        store.folder,
    )
    assert cleaning.stored_invoices(spark, store.folder, store.folder).count() == 1
    rows = [
        cleaning.overdue_invoices(spark, store.folder, as_of).first()
        for as_of in (YEAR_END, NEXT_MONTH_END)
    ]
    assert [row.is_overdue for row in rows] == [False, True]
