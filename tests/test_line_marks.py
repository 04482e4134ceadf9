"""Test deduplication that keeps the first line per key without shuffling full rows."""

from __future__ import annotations

import pytest

from procurelens.jobs.ingest import ingest_feeds
from procurelens.operators.keyed import keep_first
from procurelens.operators.line_marks import (
    deduplicate_by_line_order,
    split_by_line_numbers,
)
from procurelens.policy import YEAR_END
from procurelens.sources.csv_feeds import feed_path, read_feed, write_csv
from procurelens.sources.feeds import DELIVERIES, GSTR2A, INVOICES, VENDORS
from procurelens.sources.store import TableStore
from procurelens.sources.tables import get_clean_table
from tests.builders import (
    make_delivery,
    make_filing,
    make_invoice,
    make_vendor,
    write_csv_feeds,
)
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("broadcast_blocks", [0, 100])
@pytest.mark.parametrize(
    "key", ["id", "(id + 1) DIV 64", "if(id % 3 = 0, NULL, hash(id) % 9000)"]
)
def test_line_order_deduplication_matches_window_deduplication(
    spark, plan_of, key, broadcast_blocks
):
    line_no_expr = "if(id < 69000, id, id + 10000000000) AS line_no"
    df = spark.range(70_000).selectExpr(
        line_no_expr, f"string({key}) AS key", "id AS block", "1 AS words", "2 AS marks"
    )
    deduplicated_df = deduplicate_by_line_order(df, "key", broadcast_blocks)
    assert ("Broadcast" in plan_of(deduplicated_df)) == bool(broadcast_blocks)
    assert sorted(deduplicated_df.collect()) == sorted(
        keep_first(df, ["key"], ["line_no"]).collect()
    )


def test_ingest_writes_rows_without_shuffle(
    spark, store, plan_of, monkeypatch, tmp_path
):
    row_by_feed = {
        VENDORS: make_vendor(),
        INVOICES: make_invoice(),
        GSTR2A: make_filing(),
        DELIVERIES: make_delivery(),
    }
    raw_dir = write_csv_feeds(
        tmp_path / "raw", {feed: [row, row] for feed, row in row_by_feed.items()}
    )
    written_dfs, original_write = [], TableStore.write
    monkeypatch.setattr(
        TableStore,
        "write",
        lambda *args: written_dfs.append(args[2]) or original_write(*args),
    )
    assert [
        report.rows_stored
        for report in ingest_feeds(spark, raw_dir, store.folder, YEAR_END)
    ] == [1, 1, 1, 2]
    assert [plan_of(df).count("Exchange hashpartitioning") for df in written_dfs] == [
        0,
        0,
        0,
        0,
    ]


def test_ingest_handles_multiline_values_without_shuffle(
    spark, store, plan_of, monkeypatch, tmp_path
):
    # Synthetic PO numbers with embedded newlines and delimiters.
    orders = [(1, "P\n\n1"), (1, "P2"), (2, "P,3"), (2, "P\n4"), (3, "P5")]
    invoices = [
        make_invoice(invoice_id, po_number=po_number)
        for invoice_id, po_number in orders
    ]
    deliveries = [make_delivery(po_number=po_number) for _, po_number in orders]
    raw_dir = write_csv_feeds(
        tmp_path / "raw", {INVOICES: invoices, DELIVERIES: deliveries}
    )
    written_dfs, original_write = [], TableStore.write
    monkeypatch.setattr(
        TableStore,
        "write",
        lambda *args: written_dfs.append(args[2]) or original_write(*args),
    )
    assert [
        report.rows_read
        for report in ingest_feeds(spark, raw_dir, store.folder, YEAR_END)
    ] == [None, 5, None, 5]
    stored_df = store.read(get_clean_table(INVOICES)).select("line_no", "po_number")
    assert_same_rows(stored_df, [(1, "P\n\n1"), (5, "P,3"), (8, "P5")])
    assert_same_rows(
        store.read(get_clean_table(DELIVERIES)).select("po_number"),
        [(po_number,) for _, po_number in orders],
    )
    assert [plan_of(df).count("Exchange hashpartitioning") for df in written_dfs] == [
        0,
        0,
    ]


@pytest.mark.parametrize("broadcast_blocks", [0, 100])
def test_split_assigns_each_line_to_exactly_one_output(spark, broadcast_blocks):
    line_numbers = range(-70, 100_000, 7)
    df = spark.range(line_numbers.start, line_numbers.stop, line_numbers.step).toDF(
        "line_no"
    )
    matched_df, unmatched_df = split_by_line_numbers(
        df, spark.range(0, 40_000, 3).toDF("line_no"), broadcast_blocks
    )
    assert sorted(row.line_no for row in matched_df.collect()) == [
        n for n in line_numbers if n in range(0, 40_000, 3)
    ]
    assert sorted(row.line_no for row in unmatched_df.collect()) == [
        n for n in line_numbers if n not in range(0, 40_000, 3)
    ]


def test_gzip_output_limits_records_per_file_and_preserves_row_order(spark, tmp_path):
    df = spark.range(1, 25, numPartitions=2).toDF("invoice_id")
    write_csv(df, feed_path(str(tmp_path), INVOICES), gzip_every=5)
    assert len(list(tmp_path.glob("invoices.csv/*.gz"))) == 6
    assert_same_rows(
        read_feed(spark, str(tmp_path), INVOICES).rows,
        [(n, str(n)) for n in range(1, 25)],
    )
