"""Test approximate distinct counts and stratified sampling against exact counts."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest

from procurelens.books import Books
from procurelens.operators.audits import stratified_sample
from procurelens.plans.spend import approx_active_counts
from tests.builders import make_invoice
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("source", ["sample", "awkward", "nameless", "empty"])
def test_approx_active_counts_are_within_five_percent(
    spark, exports, sample_folder, awkward_folder, source
):
    folders = {"sample": sample_folder("sf0.01"), "awkward": awkward_folder}
    folder = folders.get(source) or exports(
        invoices=[make_invoice("I1", None, po_number=None)] * (source == "nameless")
    )
    rows_by_period = defaultdict(list)
    for row in (
        Books(spark, folder).invoices.filter("invoice_date IS NOT NULL").collect()
    ):
        day = row.invoice_date
        financial_year_start = date(day.year - (day.month < 4), 4, 1)
        for period in [
            ("month", day.replace(day=1)),
            ("year", financial_year_start),
            ("total", None),
        ]:
            rows_by_period[period].append(row)

    estimates = approx_active_counts(spark, folder).collect()
    assert len(estimates) == len(rows_by_period)
    for grain, period_start, invoice_count, *approx_counts in estimates:
        assert invoice_count == len(rows_by_period[grain, period_start])
        for estimate, column in zip(approx_counts, ("vendor_id", "po_number")):
            assert estimate == pytest.approx(
                len(
                    {row[column] for row in rows_by_period[grain, period_start]}
                    - {None}
                ),
                rel=0.05,
            )


def test_stratified_sample_is_uniform_and_deterministic(spark, sample_folder):
    recon_df = Books(spark, sample_folder("sf0.01")).gst_recon
    sample = stratified_sample(recon_df).collect()
    strata = defaultdict(list)
    for row in recon_df.filter("invoice_id IS NOT NULL").collect():
        strata[row.recon_status].append(row)

    for status, rows in strata.items():
        sampled_by_id = {
            row.invoice_id: row for row in sample if row.recon_status == status
        }
        assert len(sampled_by_id) == 200
        assert {
            (row.stratum_size, row.sample_weight) for row in sampled_by_id.values()
        } == {(len(rows), len(rows) / 200)}
        for sort_key in (
            lambda row: row.invoice_id,
            lambda row: (row.gst_amount is None, row.gst_amount or 0),
        ):
            assert (
                70
                <= sum(
                    row.invoice_id in sampled_by_id
                    for row in sorted(rows, key=sort_key)[: len(rows) // 2]
                )
                <= 130
            )
    assert_same_rows(stratified_sample(recon_df.repartition(7)), sample)
    assert set(stratified_sample(recon_df, seed=1).collect()) != set(sample)


def test_small_stratum_is_fully_sampled(spark, exports):
    recon_df = Books(
        spark,
        exports(
            invoices=[
                make_invoice("I1"),
                make_invoice("I2", gst_amount=None),
                make_invoice(None),
            ]
        ),
    ).gst_recon
    sample_df = stratified_sample(recon_df).select(
        "invoice_id", "stratum_size", "sample_weight"
    )
    assert_same_rows(sample_df, [("I1", 2, 1.0), ("I2", 2, 1.0)])
