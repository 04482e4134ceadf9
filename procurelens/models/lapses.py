"""Predict the probability of a vendor lapse: an unfiled invoice or a missed delivery date.

Both models are logistic regressions on vendor history and attributes of the record itself.
Records are bucketed into quarters counted back from the cutoff, and history features use only earlier
quarters. This keeps training consistent with inference and prevents target leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    expr,
    floor,
    least,
    lit,
    log,
    when,
)

from procurelens.operators.keyed import join_dimension
from procurelens.operators.reconciliation import with_filing
from procurelens.sources.checkpoints import materialize, materialize_as_parquet

_QUARTER_DAYS = 91
# A vendor's lapses within a quarter are correlated, so cap the total sample weight per vendor and quarter.
_QUARTER_WEIGHT = 30
# Prior weights, in records, for smoothing a rate towards that of a broader group.
_VENDOR_PRIOR_WEIGHT = 4
_CATEGORY_PRIOR_WEIGHT = 5000


class _ModelSpec(NamedTuple):
    """A model's date column, label column and feature expressions.

    Features may reference `long_run` and `recent`, the log odds of the vendor's lapse rate over all earlier
    quarters and over the previous quarter.
    """

    day: str
    outcome: str
    inputs: Sequence[str]


# Omit `recent`: vendors stop filing for a few months and then resume, so the previous quarter is misleading.
_MISSING_FILING_SPEC = _ModelSpec(
    "invoice_date", "is_unfiled", ["long_run", "gstin_valid <=> false"]
)
_MISSED_DELIVERY_SPEC = _ModelSpec(
    "promised_date",
    "is_missed",
    [
        "long_run",
        "recent - long_run",
        "log1p(abs(coalesce(quantity_ordered, 0)))",
        *(f"month(promised_date) = {month}" for month in range(1, 13)),
    ],
)


def predict_missing_filings(
    invoices: DataFrame, filings: DataFrame, vendors: DataFrame, cutoff: date
) -> DataFrame:
    """Train on invoices dated before `cutoff`; return `is_unfiled` and its `probability` for those on or after it."""
    records = with_filing(
        invoices.dropna(subset=["invoice_id", "invoice_date"]), filings
    ).selectExpr(
        "invoice_id", "vendor_id", "invoice_date", "gst_2a_amount IS NULL AS is_unfiled"
    )
    return _fit_and_predict(records, _MISSING_FILING_SPEC, vendors, cutoff)


def predict_missed_deliveries(
    deliveries: DataFrame, vendors: DataFrame, cutoff: date
) -> DataFrame:
    """Train on deliveries promised before `cutoff`; return `is_missed` and its `probability` for those on or after it."""
    records = deliveries.filter("promised_date IS NOT NULL").selectExpr(
        "delivery_id",
        "vendor_id",
        "promised_date",
        "NOT on_time AS is_missed",
        "quantity_ordered",
    )
    return _fit_and_predict(records, _MISSED_DELIVERY_SPEC, vendors, cutoff).drop(
        "quantity_ordered"
    )


def _fit_and_predict(
    records: DataFrame, spec: _ModelSpec, vendors: DataFrame, cutoff: date
) -> DataFrame:
    output_cols = records.columns
    quarter = least(floor(datediff(spec.day, lit(cutoff)) / _QUARTER_DAYS), lit(0))
    label = when(quarter < 0, col(spec.outcome).cast("int"))
    records = materialize_as_parquet(
        records.withColumns({"quarter": quarter, "label": label})
    )
    label_count, lapse_count = records.selectExpr(
        "count(label)", "count_if(label = 1)"
    ).first()
    base_rate = lit((lapse_count + 1) / (label_count + 2))
    if lapse_count in (0, label_count):
        return records.filter("label IS NULL").select(
            *output_cols, base_rate.alias("probability")
        )

    examples = (
        join_dimension(
            records,
            materialize_as_parquet(
                _compute_vendor_lapse_rates(records, vendors, base_rate)
            ),
            "vendor_id",
            "quarter",
        )
        .withColumns(
            {
                rate: _log_odds(coalesce(rate, base_rate))
                for rate in ("long_run", "recent")
            }
        )
        .fillna({"weight": 1.0})
    )
    feature_exprs = [f"double({expression})" for expression in spec.inputs]
    features = array_to_vector(array(*map(expr, feature_exprs)))
    training = examples.filter("label IS NOT NULL").withColumn("features", features)
    model = LogisticRegression(
        weightCol="weight", regParam=10 / label_count, maxIter=30, tol=1e-5
    ).fit(training)

    # Score with a SQL expression to avoid shipping the model object to the executors.
    terms = (
        f"{coef!r}D * {feature}"
        for coef, feature in zip(model.coefficients.toArray().tolist(), feature_exprs)
    )
    probability = expr(
        f"round(1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)}))), 6)"
    )
    return examples.filter("label IS NULL").select(
        *output_cols, probability.alias("probability")
    )


def _compute_vendor_lapse_rates(
    records: DataFrame, vendors: DataFrame, base_rate: Column
) -> DataFrame:
    """Compute the sample `weight` and the `long_run` and `recent` lapse rates per vendor and quarter.

    The recent rate is smoothed towards the long-run rate, which is smoothed towards the vendor's category rate.
    """
    weight = least(lit(1.0), _QUARTER_WEIGHT / count("*"))
    vendor_counts = materialize(
        records.groupBy("vendor_id", "quarter")
        .agg(
            weight.alias("weight"),
            (weight * count("label")).alias("known"),
            (weight * F.sum("label")).alias("lapses"),
        )
        .join(
            vendors.select("vendor_id", "category", "gstin_valid"), "vendor_id", "left"
        )
    )
    category_rates = (
        vendor_counts.groupBy("category", "quarter")
        .agg(F.sum("known").alias("known"), F.sum("lapses").alias("lapses"))
        .select(
            "category",
            "quarter",
            _smoothed_historical_rate(
                "category", base_rate, _CATEGORY_PRIOR_WEIGHT
            ).alias("usual"),
        )
    )
    long_run = _smoothed_historical_rate(
        "vendor_id", coalesce("usual", base_rate), _VENDOR_PRIOR_WEIGHT
    )
    recent = _smoothed_historical_rate(
        "vendor_id", long_run, _VENDOR_PRIOR_WEIGHT, first_quarter=-1
    )
    return join_dimension(vendor_counts, category_rates, "category", "quarter").select(
        "vendor_id",
        "quarter",
        "weight",
        "gstin_valid",
        long_run.alias("long_run"),
        recent.alias("recent"),
    )


def _smoothed_historical_rate(
    key: str,
    prior: Column,
    prior_weight: int,
    first_quarter: int = Window.unboundedPreceding,
) -> Column:
    history_window = (
        Window.partitionBy(key).orderBy("quarter").rangeBetween(first_quarter, -1)
    )
    lapse_count, label_count = (
        coalesce(F.sum(name).over(history_window), lit(0))
        for name in ("lapses", "known")
    )
    return (lapse_count + prior_weight * prior) / (label_count + prior_weight)


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
