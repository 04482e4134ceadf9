"""Test one-to-one pairing against a brute-force greedy match over all sorted candidates."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from procurelens.books import Books
from procurelens.operators import pairing
from procurelens.operators.filings import OpenItems, find_open_items
from procurelens.operators.pairing import pair_open_items
from tests.comparison import assert_same_rows

COLUMNS = "gstin string, gst_amount decimal(18,2), invoice_date date"


def brute_force_pairs(items: OpenItems) -> list[tuple]:
    filings_by_gstin = {}
    for filing in items.filings.dropna(
        subset=["gstin", "gst_amount", "invoice_date"]
    ).collect():
        filings_by_gstin.setdefault(filing.gstin, []).append(filing)
    candidates = sorted(
        (
            abs(invoice.gst_amount - filing.gst_amount),
            abs((invoice.invoice_date - filing.invoice_date).days),
            invoice.invoice_id,
            filing.invoice_number,
            invoice.vendor_id,
        )
        for invoice in items.invoices.dropna(
            subset=["gst_amount", "invoice_date"]
        ).collect()
        for filing in filings_by_gstin.get(invoice.gstin, [])
    )
    pairs = []
    matched_invoices = set()
    matched_filings = set()
    for amount_gap, day_gap, invoice_id, invoice_number, vendor_id in candidates:
        if (
            amount_gap <= 1
            and day_gap <= 7
            and invoice_id not in matched_invoices
            and invoice_number not in matched_filings
        ):
            matched_invoices.add(invoice_id)
            matched_filings.add(invoice_number)
            pairs.append((invoice_id, invoice_number, vendor_id, amount_gap, day_gap))
    return pairs


def make_open_items(spark, invoices: list[tuple], filings: list[tuple]) -> OpenItems:
    return OpenItems(
        spark.createDataFrame(
            [("V1", *row) for row in invoices],
            f"vendor_id string, invoice_id string, {COLUMNS}",
        ),
        spark.createDataFrame(filings, f"invoice_number string, {COLUMNS}"),
    )


def make_open_items_with_ties(spark, seed: int, count: int) -> OpenItems:
    """Generate items from a few amounts near zero and dates near the Unix epoch, so most candidates tie."""
    rng = random.Random(seed)
    amounts = [
        None,
        *(
            Decimal(paise) / 100
            for paise in (-150, -100, -50, 0, 0, 0, 50, 100, 101, 201)
        ),
    ]

    def make_rows(prefix: str) -> list[tuple]:
        return [
            (
                f"{prefix}{number}",
                rng.choice(["A"] * 8 + ["B", None]),
                rng.choice(amounts),
                date(1970, 1, 1) + timedelta(rng.choice([-8, -7, -1, 0, 1, 7, 15])),
            )
            for number in rng.sample(range(1000), count)
        ]

    return make_open_items(spark, make_rows("I"), make_rows("F"))


def test_pairing_matches_brute_force_on_sample_data(spark, sample_folder):
    books = Books(spark, sample_folder("sf0.01"))
    items = find_open_items(books.invoices, books.gstr2a, books.vendors)
    assert_same_rows(pair_open_items(items), brute_force_pairs(items))


@pytest.mark.parametrize(
    ("seed", "count", "max_task_items"),
    [(1, 400, 10_000), (2, 60, 10_000), (3, 150, 60), (4, 40, 0)],
)
def test_task_and_join_strategies_break_ties_identically(
    spark, seed, count, max_task_items
):
    items = make_open_items_with_ties(spark, seed, count)
    assert_same_rows(
        pair_open_items(items, max_task_items=max_task_items), brute_force_pairs(items)
    )


def test_pairs_many_identical_invoices_without_enumerating_candidates(spark):
    base_df = spark.range(60_000).selectExpr(
        "format_string('%06d', id) AS id", "'A' AS gstin", "5.00 AS gst_amount"
    )
    items = OpenItems(
        base_df.selectExpr(
            "*",
            "id AS invoice_id",
            "'V1' AS vendor_id",
            "DATE '2024-05-01' AS invoice_date",
        ),
        base_df.selectExpr(
            "*", "id AS invoice_number", "DATE '2024-05-03' AS invoice_date"
        ),
    )
    assert (
        pair_open_items(items)
        .filter("invoice_id = invoice_number AND day_gap = 2")
        .count()
        == 60_000
    )


@pytest.mark.parametrize("filing_days", [[1, 3, 5], [7]])
def test_pairs_interleaved_and_imbalanced_queues(spark, filing_days):
    rng = random.Random(6)
    start_date = date(2024, 5, 1)
    invoices = [
        (f"I{n}", "A", Decimal(5), start_date + timedelta(rng.choice([0, 2, 4, 6])))
        for n in range(700)
    ]
    filings = [
        (f"F{n}", "A", Decimal(5), start_date + timedelta(rng.choice(filing_days)))
        for n in range(8 ** len(filing_days))
    ]
    items = make_open_items(spark, invoices, filings)
    assert_same_rows(
        pair_open_items(items, max_task_items=400), brute_force_pairs(items)
    )


def test_large_supplier_with_many_tied_chains_takes_two_passes(spark, caplog):
    def make_rows(prefix: str, first_day: int) -> list[tuple]:
        steps = [(chain, step) for chain in range(40) for step in range(4)]
        return [
            (
                f"{prefix}{c:02d}{s}",
                "A",
                Decimal(5 * c),
                date(2024, 5, first_day + 2 * s),
            )
            for c, s in steps
        ]

    items = make_open_items(spark, make_rows("I", 1), make_rows("F", 2))
    with caplog.at_level("INFO", "procurelens.operators.pairing"):
        assert_same_rows(
            pair_open_items(items, max_task_items=8), brute_force_pairs(items)
        )
    assert "in 2 passes" in caplog.text


def test_unambiguous_pairs_skip_python_workers(spark, monkeypatch):
    def make_rows(prefix: str, *amounts: int) -> list[tuple]:
        return [
            (f"{prefix}{n}", "A", Decimal(amount), date(2024, 5, 1))
            for n, amount in enumerate(amounts)
        ]

    task_inputs = []
    pair_in_tasks = pairing._pair_in_tasks
    monkeypatch.setattr(
        pairing,
        "_pair_in_tasks",
        lambda df, tolerance: task_inputs.append(df) or pair_in_tasks(df, tolerance),
    )
    items = make_open_items(
        spark, make_rows("I", 10, 20, 30, 30), make_rows("F", 11, 25, 30)
    )
    assert_same_rows(pair_open_items(items), brute_force_pairs(items))
    assert sorted(row.id for df in task_inputs for row in df.collect()) == [
        "F2",
        "I2",
        "I3",
    ]


def test_oversized_connected_tied_chains_take_three_passes(spark, caplog):
    def make_rows(prefix: str, first_day: int) -> list[tuple]:
        steps = [(chain, step) for chain in range(12) for step in range(12)]
        return [
            (
                f"{prefix}{s:02d}{c:02d}",
                "A",
                Decimal(c) / 2,
                date(2024, 5, first_day + 2 * s),
            )
            for c, s in steps
        ]

    items = make_open_items(spark, make_rows("I", 1), make_rows("F", 2))
    with caplog.at_level("INFO", "procurelens.operators.pairing"):
        assert_same_rows(
            pair_open_items(items, max_task_items=8), brute_force_pairs(items)
        )
    assert "in 3 passes" in caplog.text
