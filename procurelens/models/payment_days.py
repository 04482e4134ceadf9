"""Predict invoice days to payment for cash planning."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    expr,
    greatest,
    lit,
    trunc,
    when,
)

from procurelens.functions.numbers import total
from procurelens.operators.keyed import join_dimension, union_by_name
from procurelens.policy import DEFAULT_POLICY
from procurelens.sources.checkpoints import materialize


def predict_payment_days(
    invoices: DataFrame, vendors: DataFrame, cutoff: date
) -> DataFrame:
    """Return `predicted_days` for invoices with an id dated on or after `cutoff`, fitted on those dated and paid before it."""
    predictions = _with_predicted_days(
        invoices.dropna(subset=["invoice_id", "invoice_date"]), vendors, cutoff
    )
    return predictions.filter(col("invoice_date") >= lit(cutoff)).select(
        "invoice_id", "vendor_id", "invoice_date", "days_to_payment", "predicted_days"
    )


def forecast_cash_needs(
    invoices: DataFrame, vendors: DataFrame, as_of: date, stale_days: int | None = 30
) -> DataFrame:
    """Aggregate the invoices open on `as_of` by `outlook` and expected payment week.

    An `Expected` invoice past its predicted payment date is assumed to be paid the day after `as_of`. Invoices
    more than `stale_days` past that date are rarely paid soon and are marked `Stale`; pass None to disable this.
    `Stale` and `Undated` invoices have a null week.
    """
    today = lit(as_of)
    tomorrow = as_of + timedelta(days=1)
    expected_date = date_add("invoice_date", F.round("predicted_days").try_cast("int"))
    is_stale = datediff(today, expected_date) > lit(stale_days)
    outlook = (
        when(expected_date.isNull(), "Undated")
        .when(is_stale, "Stale")
        .otherwise("Expected")
    )
    week = when(
        outlook == "Expected", trunc(greatest(expected_date, lit(tomorrow)), "week")
    )
    is_open = (coalesce("invoice_date", today) <= today) & (
        coalesce("payment_date", lit(tomorrow)) > today
    )
    return (
        _with_predicted_days(invoices, vendors, tomorrow)
        .filter(is_open)
        .groupBy(week.alias("week_start"), outlook.alias("outlook"))
        .agg(
            count("*").alias("invoice_count"),
            total("total_amount").alias("expected_amount"),
        )
    )


def _with_predicted_days(
    invoices: DataFrame, vendors: DataFrame, cutoff: date
) -> DataFrame:
    """Add `predicted_days`: the invoice's credit period scaled by its vendor's `pace`.

    `pace` is the median of days to payment as a percentage of the credit period. The median minimises
    absolute error, and a percentage stays valid when payment terms change. Both durations are whole days,
    so each exact median is computed from a frequency table bounded by the date range.

    The global median is added to each vendor as one pseudo-observation. This stabilises short histories
    and, unlike a weighted mean, does not bias vendors with a consistent history.
    """
    credit_days_sql = f"""CASE WHEN due_date > invoice_date THEN datediff(due_date, invoice_date)
                           WHEN payment_terms_days > 0 THEN payment_terms_days
                           ELSE {DEFAULT_POLICY.late_after_days} END AS credit_days"""
    enriched = materialize(
        join_dimension(
            invoices, vendors.select("vendor_id", "payment_terms_days"), "vendor_id"
        ).selectExpr(
            "invoice_id",
            "vendor_id",
            "invoice_date",
            "payment_date",
            "days_to_payment",
            "total_amount",
            credit_days_sql,
        )
    )
    pace_counts = (
        enriched.filter(
            (col("invoice_date") < lit(cutoff)) & (col("payment_date") < lit(cutoff))
        )
        .groupBy(
            "vendor_id", expr("rint(100D * days_to_payment / credit_days) AS pace")
        )
        .agg(count("*").alias("payments"))
    )
    median = expr("percentile(pace, 0.5, payments)")
    global_median = lit(pace_counts.agg(coalesce(median, lit(100.0))).first()[0])
    priors = (
        pace_counts.select("vendor_id")
        .distinct()
        .withColumns({"pace": global_median, "payments": lit(1)})
    )
    vendor_medians = (
        union_by_name(pace_counts, priors)
        .groupBy("vendor_id")
        .agg(median.alias("pace"))
    )
    prediction = coalesce("pace", global_median) * col("credit_days") / 100
    return (
        join_dimension(enriched, vendor_medians, "vendor_id")
        .withColumn("predicted_days", prediction)
        .drop("pace", "credit_days")
    )
