"""Vendor score trends over time and sensitivity to scoring weights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from procurelens.operators import scoring
from procurelens.operators.ordering import add_row_number
from procurelens.policy import DEFAULT_POLICY, Policy, Weights

# Alternative weights for payment, delivery, quality and GST compliance.
SCENARIOS = {
    "equal": Weights(0.25, 0.25, 0.25, 0.25),
    "operations": Weights(0.10, 0.40, 0.40, 0.10),
    "compliance": Weights(0.20, 0.20, 0.20, 0.40),
}


def compute_quarterly_scores(
    vendors: DataFrame,
    invoices: DataFrame,
    filings: DataFrame,
    deliveries: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each known vendor's scores and tier for every calendar quarter with an invoice or promised delivery."""
    invoice_scores = scoring.compute_invoice_dimensions(
        invoices, filings, _quarter_start("invoice_date"), policy=policy
    )
    delivery_scores = scoring.compute_delivery_dimensions(
        deliveries, _quarter_start("promised_date")
    )
    dimensions = (
        invoice_scores.join(delivery_scores, ["vendor_id", "quarter_start"], "full")
        .filter("quarter_start IS NOT NULL")
        .join(vendors, "vendor_id", "left_semi")
        .select("vendor_id", "quarter_start", *scoring.DIMENSIONS)
    )
    return scoring.add_score_and_tier(dimensions, policy)


def build_quarterly_scorecard(scores: DataFrame) -> DataFrame:
    """Add the quarterly rank and quarter-over-quarter score change to the output of `compute_quarterly_scores`."""
    score_change = F.round(
        col("composite_score") - _previous_quarter_value("composite_score"), 1
    )
    with_change = scores.withColumn("score_change", score_change)
    ranked = add_row_number(
        with_change, "quarter_rank", scoring.rank_sort_order(), within=["quarter_start"]
    )
    return ranked.select(*scores.columns, "quarter_rank", "score_change")


def tier_migration(scores: DataFrame) -> DataFrame:
    """Count vendors per quarter-over-quarter tier transition, given the output of `compute_quarterly_scores`."""
    transitions = scores.select(
        "quarter_start",
        coalesce(_previous_quarter_value("tier"), lit("Inactive")).alias("from_tier"),
        col("tier").alias("to_tier"),
    )
    vendor_count = count("*")
    share = vendor_count / F.sum(vendor_count).over(
        Window.partitionBy("quarter_start", "from_tier")
    )
    return transitions.groupBy(*transitions.columns).agg(
        vendor_count.alias("vendor_count"), share.alias("share")
    )


def weight_sensitivity(
    scores: DataFrame,
    scenarios: Mapping[str, Weights] = SCENARIOS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each vendor's score, tier and rank under the policy's `standard` weights and under each scenario.

    A positive `rank_change` means that the vendor ranks better than under the standard weights.
    """
    scenario_scores = [
        struct(
            lit(name).alias("scenario"),
            scoring.weighted_composite_score(weights).alias("composite_score"),
        )
        for name, weights in {**scenarios, "standard": policy.weights}.items()
    ]
    rescored = scores.select("vendor_id", inline(array(*scenario_scores)))
    standard_rank = expr("max(if(scenario = 'standard', rank, NULL))").over(
        Window.partitionBy("vendor_id")
    )
    return add_row_number(
        rescored, "rank", scoring.rank_sort_order(), within=["scenario"]
    ).select(
        "scenario",
        "vendor_id",
        "composite_score",
        scoring.tier(col("composite_score"), policy).alias("tier"),
        "rank",
        (standard_rank - col("rank")).alias("rank_change"),
    )


def rolling_delivery_scores(deliveries: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute the delivery score per vendor and promised date over the trailing `window_days` days.

    The window runs over daily totals, so a vendor's partition has at most one row per calendar day.
    """
    daily_totals = deliveries.groupBy("vendor_id", "promised_date").agg(
        count("*").alias("deliveries"),
        count_if("on_time").alias("punctual"),
        F.sum("fill_rate_pct").alias("fill_sum"),
        count("fill_rate_pct").alias("fills"),
    )
    window = (
        Window.partitionBy("vendor_id")
        .orderBy(unix_date("promised_date"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_sums = {
        name: F.sum(name).over(window)
        for name in ("deliveries", "punctual", "fill_sum", "fills")
    }
    measures = scoring.delivery_measures_from(
        expr("punctual / deliveries"), try_divide("fill_sum", "fills")
    )
    return (
        daily_totals.dropna(subset=["vendor_id", "promised_date"])
        .withColumns(rolling_sums)
        .select(
            "vendor_id",
            "promised_date",
            col("deliveries").alias("delivery_count"),
            *measures,
        )
    )


def _quarter_start(date_column: str) -> Column:
    return trunc(date_column, "quarter").alias("quarter_start")


def _previous_quarter_value(column: str) -> Column:
    window = Window.partitionBy("vendor_id").orderBy("quarter_start")
    is_consecutive = lag("quarter_start").over(window) == add_months(
        "quarter_start", -3
    )
    return when(is_consecutive, lag(column).over(window))
