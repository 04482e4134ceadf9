"""Forecast monthly spend per category from its recent level and seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    months_between,
    trunc,
    when,
)

from procurelens.functions.numbers import total
from procurelens.sources.checkpoints import materialize

# Prior weight, in invoices, for smoothing a category's seasonality towards the overall seasonality.
_PRIOR_INVOICES = 50_000


def forecast_spend(
    invoices: DataFrame, vendors: DataFrame, first_month: date, months: int = 3
) -> DataFrame:
    """Return monthly `forecast_spend` and `actual_spend` from `first_month` for each category with earlier invoices.

    The forecast is the category's mean monthly spend over the previous year times a seasonal index for the same
    month of that year. The index uses invoice counts, since a few very large invoices make spend too noisy.
    If the history does not reach back to that month, no seasonal adjustment is applied.
    """
    if first_month.day != 1 or not 1 <= months <= 12:
        raise ValueError(
            "a forecast starts on the first of a month and covers 1 to 12 months"
        )
    month_offset = months_between(
        trunc("invoice_date", "month"), lit(first_month)
    ).cast("int")
    monthly_totals = materialize(
        invoices.filter("invoice_date IS NOT NULL")
        .groupBy("vendor_id", month_offset.alias("ahead"))
        .agg(count("*").alias("invoices"), F.sum("total_amount").alias("spend"))
        .join(vendors.select("vendor_id", "category"), "vendor_id", "left")
        .groupBy("category", "ahead")
        .agg(F.sum("invoices").alias("invoices"), total("spend").alias("spend"))
    )
    is_last_year = col("ahead").between(-12, -1)
    step = col("step")
    monthly_counts = dict(
        monthly_totals.filter(is_last_year).groupBy("ahead").sum("invoices").collect()
    )
    history_months = -min(monthly_counts, default=-1)
    overall_share = get(
        lit(
            [
                monthly_counts.get(n - 12, 0) / max(sum(monthly_counts.values()), 1)
                for n in range(months)
            ]
        ),
        step,
    )

    same_month_count = total("invoices", where=col("ahead") == step - 12)
    share = (same_month_count + _PRIOR_INVOICES * overall_share) / (
        total("invoices", where=is_last_year) + _PRIOR_INVOICES
    )
    seasonal_index = when(
        step >= 12 - history_months, share * history_months
    ).otherwise(1)
    level = (
        greatest(total("spend", where=is_last_year).cast("double"), lit(0))
        / history_months
    )
    return (
        monthly_totals.withColumn("step", explode(lit(list(range(months)))))
        .groupBy("category", "step")
        .agg(
            total("spend", where=col("ahead") == step).alias("actual_spend"),
            (level * seasonal_index).alias("forecast_spend"),
            expr("min(ahead) < 0 AS has_history"),
        )
        .filter("has_history")
        .withColumn("forecast_month", add_months(lit(first_month), step))
        .select("category", "forecast_month", "actual_spend", "forecast_spend")
    )
