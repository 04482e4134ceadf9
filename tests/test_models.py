"""Test models against simple baselines on held-out data, and on datasets with little or no training data."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, trunc, when

from procurelens.books import Books
from procurelens.models.forecast import forecast_spend
from procurelens.models.lapses import predict_missed_deliveries, predict_missing_filings
from procurelens.models.payment_days import predict_payment_days
from procurelens.models.segments import segment_vendors
from procurelens.operators.scoring import DIMENSIONS
from procurelens.plans import predictions
from procurelens.plans.predictions import LAST_QUARTER, SECOND_HALF
from procurelens.policy import YEAR_END
from tests.builders import make_delivery, make_filing, make_invoice, make_vendor
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def sample(spark, sample_folder) -> Books:
    return Books(spark, sample_folder("sf0.01"))


@pytest.fixture(scope="module")
def awkward(spark, awkward_folder) -> Books:
    return Books(spark, awkward_folder)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def per_vendor_baseline(train_df, held_out: pd.DataFrame, statistic: str) -> pd.Series:
    train_pdf = train_df.toPandas().set_axis(["vendor_id", "value"], axis=1)
    return held_out.vendor_id.map(
        train_pdf.groupby("vendor_id").value.agg(statistic)
    ).fillna(train_pdf.value.agg(statistic))


def test_missing_filing_auc_is_comparable_to_vendor_rate_baseline(spark, sample):
    held_out = (
        predictions.missing_filing_model(spark, sample.folder)
        .where("year(invoice_date) = 2024")
        .toPandas()
    )
    history_df = sample.gst_recon.where(col("invoice_date") < SECOND_HALF)
    train_df = history_df.selectExpr("vendor_id", "gst_2a_amount IS NULL")
    baseline_auc = roc_auc(
        held_out.is_unfiled, per_vendor_baseline(train_df, held_out, "mean")
    )
    assert roc_auc(held_out.is_unfiled, held_out.probability) >= baseline_auc - 0.01


def test_missed_delivery_auc_is_comparable_to_vendor_rate_baseline(spark, sample):
    predictions_df = predictions.late_delivery_model(spark, sample.folder)
    held_out = predictions_df.where(col("promised_date") <= YEAR_END).toPandas()
    train_df = sample.deliveries.where(col("promised_date") < SECOND_HALF).selectExpr(
        "vendor_id", "NOT on_time"
    )
    baseline_auc = roc_auc(
        held_out.is_missed, per_vendor_baseline(train_df, held_out, "mean")
    )
    assert roc_auc(held_out.is_missed, held_out.probability) >= baseline_auc - 0.01
    assert held_out.probability.mean() == pytest.approx(
        held_out.is_missed.mean(), abs=0.05
    )


def test_payment_days_mae_is_comparable_to_vendor_median_baseline(spark, sample):
    held_out = (
        predictions.payment_days_model(spark, sample.folder)
        .dropna(subset="days_to_payment")
        .toPandas()
    )
    train_df = sample.invoices.where(
        (col("invoice_date") < SECOND_HALF) & (col("payment_date") < SECOND_HALF)
    )
    baseline = per_vendor_baseline(
        train_df.select("vendor_id", "days_to_payment"), held_out, "median"
    )
    actual = held_out.days_to_payment
    assert (actual - held_out.predicted_days).abs().mean() <= 1.02 * (
        actual - baseline
    ).abs().mean()


def test_spend_forecast_outperforms_prior_year_mean(spark, sample_folder):
    books = Books(spark, sample_folder("sf0.1"))
    prior_year_df = books.invoices.where("year(invoice_date) = 2024").join(
        books.vendors, "vendor_id", "left"
    )
    monthly_means = dict(
        prior_year_df.groupBy("category")
        .agg(expr("double(sum(total_amount)) / 12"))
        .collect()
    )
    rows = predictions.spend_forecast(spark, books.folder).collect()
    error = sum(abs(row.actual_spend - row.forecast_spend) for row in rows)
    assert error < 0.8 * sum(
        abs(row.actual_spend - monthly_means.get(row.category, 0)) for row in rows
    )


def test_cash_forecast_covers_open_invoices_and_outperforms_due_date_baseline(
    spark, sample
):
    as_of = date(2024, 12, 1)
    open_invoices_df = sample.invoices.where(
        f"coalesce(invoice_date <= '{as_of}', true) AND NOT coalesce(payment_date <= '{as_of}', false)"
    )
    paid_counts = dict(
        open_invoices_df.groupBy(trunc("payment_date", "week")).count().collect()
    )
    due_counts = dict(
        open_invoices_df.groupBy(trunc("due_date", "week")).count().collect()
    )
    rows = predictions.cash_needs_forecast(spark, sample.folder, as_of).collect()
    forecast_counts = {row.week_start: row.invoice_count for row in rows}
    weeks = [as_of + timedelta(days=1, weeks=n) for n in range(10)]
    error, baseline_error = (
        sum(abs(counts.get(w, 0) - paid_counts.get(w, 0)) for w in weeks)
        for counts in (forecast_counts, due_counts)
    )
    count, amount = open_invoices_df.selectExpr(
        "count(*)", "double(sum(total_amount))"
    ).first()
    assert sum(row.invoice_count for row in rows) == count
    assert sum(row.expected_amount for row in rows) == pytest.approx(amount, abs=0.001)
    assert error < baseline_error


def test_cash_forecast_labels_stale_and_undated_invoices(spark, exports):
    unpaid_fields = {"payment_date": None, "invoice_date": "2025-01-01"}
    overdue_invoices = [
        make_invoice(None, due_date="2025-03-01", **unpaid_fields),
        make_invoice("31 days", due_date="2025-02-28", **unpaid_fields),
    ]
    folder = exports(
        invoices=[*overdue_invoices, make_invoice(payment_date=None, invoice_date=None)]
    )
    undated_row = (None, "Undated", 1)
    with_cutoff_df, no_cutoff_df = (
        predictions.cash_needs_forecast(spark, folder, stale_days=days)
        for days in (30, None)
    )
    assert_same_rows(
        with_cutoff_df.drop("expected_amount"),
        [(YEAR_END, "Expected", 1), (None, "Stale", 1), undated_row],
    )
    assert_same_rows(
        no_cutoff_df.drop("expected_amount"), [(YEAR_END, "Expected", 2), undated_row]
    )


def test_payment_model_learns_long_delays_on_one_day_terms(spark, exports):
    rng, rows = random.Random(4), []
    for invoice_id in range(2400):
        invoice_date = SECOND_HALF + timedelta(
            rng.choice([-200, 20]) + rng.randrange(99)
        )
        vendor_index = invoice_id % 40
        due_date = invoice_date + timedelta(1 if vendor_index < 15 else 40)
        payment_date = invoice_date + timedelta(rng.randint(43, 47))
        rows.append(
            make_invoice(
                invoice_id,
                f"V{vendor_index}",
                invoice_date=invoice_date,
                due_date=due_date,
                payment_date=payment_date,
            )
        )
    books = Books(spark, exports(invoices=rows))
    held_out = predictions.payment_days_model(spark, books.folder).toPandas()
    train_df = books.invoices.where(col("payment_date") < SECOND_HALF).select(
        "vendor_id", "days_to_payment"
    )
    actual = held_out.days_to_payment
    baseline = per_vendor_baseline(train_df, held_out, "median")
    assert (actual - held_out.predicted_days).abs().mean() <= 1.15 * (
        actual - baseline
    ).abs().mean()


def test_filing_model_has_no_data_leakage(awkward):
    held_out = awkward.invoices.where(col("invoice_date") >= SECOND_HALF).selectExpr(
        "invoice_id AS invoice_number"
    )
    input_dfs = (
        awkward.gstr2a,
        awkward.gstr2a.join(held_out, "invoice_number", "left_anti"),
    )
    original_df, perturbed_df = (
        predict_missing_filings(awkward.invoices, df, awkward.vendors, SECOND_HALF)
        for df in input_dfs
    )
    assert (
        original_df.where("probability BETWEEN 0 AND 1").count()
        == held_out.dropna().count()
    )
    assert_same_rows(original_df.drop("is_unfiled"), perturbed_df.drop("is_unfiled"))


def test_delivery_model_has_no_data_leakage(awkward):
    is_held_out = col("promised_date") >= SECOND_HALF
    input_dfs = (
        awkward.deliveries,
        awkward.deliveries.withColumn("on_time", col("on_time") | is_held_out),
    )
    original_df, perturbed_df = (
        predict_missed_deliveries(df, awkward.vendors, SECOND_HALF) for df in input_dfs
    )
    assert (
        original_df.where("probability BETWEEN 0 AND 1").count()
        == awkward.deliveries.where(is_held_out).count()
    )
    assert_same_rows(original_df.drop("is_missed"), perturbed_df.drop("is_missed"))


def test_payment_model_has_no_data_leakage(awkward):
    is_held_out = col("invoice_date") >= SECOND_HALF
    prepaid_df = awkward.invoices.withColumns(
        {
            "payment_date": when(is_held_out, lit(date(2024, 1, 1))).otherwise(
                col("payment_date")
            ),
            "days_to_payment": when(is_held_out, -300).otherwise(
                col("days_to_payment")
            ),
        }
    )
    original_df, perturbed_df = (
        predict_payment_days(df, awkward.vendors, SECOND_HALF)
        for df in (awkward.invoices, prepaid_df)
    )
    assert np.isfinite(original_df.toPandas().predicted_days).all()
    assert_same_rows(
        original_df.drop("days_to_payment"), perturbed_df.drop("days_to_payment")
    )


def test_spend_forecast_has_no_data_leakage(awkward):
    input_dfs = (
        awkward.invoices,
        awkward.invoices.where(col("invoice_date") < LAST_QUARTER),
    )
    original_df, perturbed_df = (
        forecast_spend(df, awkward.vendors, LAST_QUARTER) for df in input_dfs
    )
    assert (
        original_df.where("forecast_spend >= 0").count()
        == 3 * original_df.select("category").distinct().count()
    )
    assert_same_rows(
        original_df.drop("actual_spend"), perturbed_df.drop("actual_spend")
    )


def test_spend_forecast_uses_mean_for_short_history(spark, exports):
    amounts_by_date = {"2024-11-05": 100, "2024-12-05": 300}
    folder = exports(
        invoices=[
            make_invoice(day, invoice_date=day, total_amount=amount)
            for day, amount in amounts_by_date.items()
        ]
    )
    assert [
        row.forecast_spend
        for row in predictions.spend_forecast(spark, folder).collect()
    ] == [200] * 3


def test_models_handle_cold_start(spark, exports):
    new_invoice = make_invoice(vendor_id=None, invoice_date="2025-01-05", due_date=None)
    folder = exports(
        invoices=[new_invoice],
        deliveries=[make_delivery(None, promised_date="2025-01-05")],
    )
    assert predictions.missing_filing_model(spark, folder).first().probability == 0.5
    assert predictions.late_delivery_model(spark, folder).first().probability == 0.5
    assert predictions.payment_days_model(spark, folder).first().predicted_days == 30
    assert predictions.invoice_anomaly_scores(spark, folder).first().anomaly_score == 0
    assert predictions.spend_forecast(spark, folder).isEmpty()
    assert predictions.vendor_segments(spark, folder).isEmpty()


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_segments_converge_with_inertia_no_higher_than_tiers(request, source):
    scores_df = request.getfixturevalue(source).scores
    segments_df = segment_vendors(scores_df)
    segments_pdf = segments_df.toPandas()
    scores_pdf = scores_df.toPandas()
    feature_cols = list(DIMENSIONS)
    centroids = segments_pdf.groupby("segment")[feature_cols].mean()
    distances = np.linalg.norm(
        segments_pdf[feature_cols].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3, 4] and len(segments_pdf) == len(
        scores_pdf
    )
    assert np.allclose(
        segments_pdf.distance, distances[segments_pdf.index, segments_pdf.segment]
    )
    assert (segments_pdf.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    tier_residuals = scores_pdf[feature_cols] - scores_pdf.groupby("tier")[
        feature_cols
    ].transform("mean")
    assert (segments_pdf.distance**2).sum() <= (tier_residuals**2).sum().sum()
    assert_same_rows(segment_vendors(scores_df.repartition(5)), segments_df)


def test_segment_count_does_not_exceed_distinct_points(spark, exports):
    folder = exports(
        vendors=[make_vendor("V1"), make_vendor("V2"), make_vendor(None)],
        invoices=[make_invoice()],
    )
    rows = predictions.vendor_segments(spark, folder).collect()
    assert {(row.segment, row.distance) for row in rows} == {(0, 0), (1, 0)}


def test_injected_anomalies_rank_highest(spark, exports):
    rng = random.Random(2)
    invoices, filings, deliveries = [], [], []

    def add_transaction(
        invoice_id: str,
        amount: int = 0,
        filing_overrides: dict | None = None,
        quantity_delivered: int = 100,
        **invoice_overrides,
    ) -> None:
        amount = amount or 100 * rng.randint(80, 120)
        invoice_date = date(2024, 1, 1) + timedelta(rng.randrange(300))
        amounts = {
            "taxable_amount": amount,
            "gst_amount": amount * 18 // 100,
            "total_amount": amount * 118 // 100,
        }
        dates = {
            "invoice_date": invoice_date,
            "payment_date": invoice_date + timedelta(rng.randint(27, 33)),
        }
        invoices.append(
            make_invoice(
                invoice_id,
                f"V{rng.randrange(5)}",
                **(amounts | dates | invoice_overrides),
            )
        )
        filings.append(make_filing(invoice_id, **(amounts | (filing_overrides or {}))))
        deliveries.append(
            make_delivery(
                invoices[-1]["vendor_id"],
                po_number=f"PO-{invoice_id}",
                quantity_delivered=quantity_delivered,
            )
        )

    for n in range(400):
        add_transaction(f"ordinary {n}")
    add_transaction("unusual_amount", amount=5_000_000)
    add_transaction("wrong_total", amount=10_000, total_amount=12_800)
    add_transaction("paid_early", invoice_date="2024-06-01", payment_date="2024-05-01")
    add_transaction("not_filed", filing_overrides={"gst_amount": None})
    add_transaction("filed_differently", filing_overrides={"gst_amount": 9})
    add_transaction("not_received", quantity_delivered=10)
    add_transaction(
        "everything",
        amount=9_000_000,
        filing_overrides={"gst_amount": None},
        quantity_delivered=0,
        payment_date="2023-01-01",
    )
    vendors = [make_vendor(f"V{n}") for n in range(5)]
    folder = exports(
        vendors=vendors, invoices=invoices, gstr2a=filings, deliveries=deliveries
    )

    top_anomaly, *other_anomalies, top_inlier = (
        predictions.invoice_anomaly_scores(spark, folder)
        .orderBy("anomaly_rank")
        .take(8)
    )
    assert top_anomaly.invoice_id == "everything"
    assert all(row.main_reason == row.invoice_id for row in other_anomalies)
    assert top_inlier.anomaly_score < other_anomalies[-1].anomaly_score


def test_anomaly_signal_does_not_saturate(spark, exports):
    rows = [
        make_invoice(f"{po_number} {n}", po_number=po_number)
        for po_number, count in [("A", 70), ("B", 700)]
        for n in range(count)
    ]
    scores_df = predictions.invoice_anomaly_scores(
        spark, exports(invoices=[make_invoice("C"), *rows])
    )
    signal_by_po = dict(
        scores_df.selectExpr("left(invoice_id, 1)", "billed_again").distinct().collect()
    )
    assert signal_by_po["C"] < signal_by_po["A"] < signal_by_po["B"]
