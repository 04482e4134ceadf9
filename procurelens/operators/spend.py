"""Spend analysis: spend per vendor and vendor concentration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    row_number,
    trunc,
    when,
)

from procurelens.functions.numbers import decimal_literal, percent, share_exceeds, total
from procurelens.functions.periods import financial_year_start
from procurelens.operators.keyed import join_null_safe, join_dimension
from procurelens.operators.ordering import top_n_per_group, add_running_totals
from procurelens.operators.scoring import rank_sort_order
from procurelens.policy import DEFAULT_POLICY, TIERS
from procurelens.sources.checkpoints import materialize

# 2^14 registers per HyperLogLog sketch give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def spend_measure() -> Column:
    """Return the spend aggregate, which covers invoices of every status, including credit notes."""
    return total("total_amount").alias("spend")


def compute_vendor_spend(invoices: DataFrame) -> DataFrame:
    """Sum `spend` per vendor, including vendors missing from the master. Null vendor IDs are excluded."""
    return (
        invoices.filter("vendor_id IS NOT NULL")
        .groupBy("vendor_id")
        .agg(spend_measure())
    )


def add_spend_shares(spend: DataFrame) -> DataFrame:
    """Add `total_spend` across all vendors and each vendor's `share_pct` of it."""
    with_total = spend.withColumn("total_spend", spend.agg(F.sum("spend")).scalar())
    return with_total.withColumn("share_pct", percent(col("spend"), col("total_spend")))


def top_spend_vendors(
    spend: DataFrame,
    top_n: int = DEFAULT_POLICY.concentration_vendors,
    threshold_pct: float = DEFAULT_POLICY.max_concentration_pct,
) -> DataFrame:
    """Return the `top_n` vendors by spend, their combined share of the total, and whether it exceeds the threshold."""
    window = Window.orderBy(*_spend_sort_order())
    top_n_spend = F.sum("spend").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    total_spend = col("total_spend")
    return (
        add_spend_shares(spend)
        .orderBy(*_spend_sort_order())
        .limit(top_n)
        .select(
            row_number().over(window).alias("position"),
            "vendor_id",
            "spend",
            percent(top_n_spend, total_spend).alias("concentration_pct"),
            share_exceeds(top_n_spend, total_spend, threshold_pct).alias(
                "is_concentrated"
            ),
        )
    )


def assign_pareto_classes(
    spend: DataFrame, scores: DataFrame, a_pct: float = 80, b_pct: float = 95
) -> DataFrame:
    """Assign an ABC class to each vendor with positive spend, and join its tier.

    A vendor is class A if higher-ranked vendors account for less than `a_pct` of total spend,
    B if they account for less than `b_pct`, and C otherwise.
    """
    positive_spend = materialize(spend.filter("spend > 0"))
    ranked = add_running_totals(
        positive_spend,
        {"spend_rank": lit(1), "so_far": col("spend")},
        _spend_sort_order(),
    )
    ranked = ranked.withColumn(
        "everything", positive_spend.agg(F.sum("spend")).scalar()
    )
    preceding_spend_x100 = expr("(so_far - spend) * 100")
    total_spend = col("everything")
    spend_class = when(
        preceding_spend_x100 < total_spend * decimal_literal(a_pct), "A"
    ).when(preceding_spend_x100 < total_spend * decimal_literal(b_pct), "B")
    return ranked.join(scores.select("vendor_id", "tier"), "vendor_id", "left").select(
        "vendor_id",
        "spend",
        "spend_rank",
        percent(col("so_far"), total_spend).alias("cumulative_share_pct"),
        spend_class.otherwise("C").alias("spend_class"),
        "tier",
    )


def category_concentration(
    spend: DataFrame,
    vendors: DataFrame,
    threshold_pct: float = DEFAULT_POLICY.max_concentration_pct,
) -> DataFrame:
    """Compute the top two vendors' spend share and the Herfindahl-Hirschman index (`hhi`) per category.

    Only vendors with positive spend are included. Unknown vendors are grouped under the null category.
    """
    positive_spend = spend.filter("spend > 0").join(
        vendors.select("vendor_id", "category"), "vendor_id", "left"
    )
    category_totals = positive_spend.groupBy("category").agg(
        count("*").alias("vendor_count"),
        F.sum("spend").alias("spend"),
        F.sum(F.pow("spend", 2)).alias("squares"),
    )
    top_vendors = (
        positive_spend.withColumn(
            "place",
            row_number().over(
                Window.partitionBy("category").orderBy(*_spend_sort_order())
            ),
        )
        .filter("place <= 2")
        .groupBy("category")
        .agg(
            min_by("vendor_id", "place").alias("top_vendor_id"),
            F.sum("spend").alias("top_two"),
        )
    )
    top_two_spend = col("top_two")
    category_spend = col("spend")
    return join_null_safe(category_totals, top_vendors, ["category"]).select(
        "category",
        "vendor_count",
        "spend",
        "top_vendor_id",
        percent(top_two_spend, category_spend).alias("top_two_share_pct"),
        expr("10000 * (squares / pow(spend, 2))").alias("hhi"),
        share_exceeds(top_two_spend, category_spend, threshold_pct).alias(
            "is_concentrated"
        ),
    )


def find_alternative_vendors(
    scores: DataFrame, vendors: DataFrame, spend: DataFrame, per_vendor: int = 3
) -> DataFrame:
    """Return each lowest-tier vendor with its spend (0 if none) and the best alternatives in its category and state.

    An alternative must be in one of the top two tiers and have a valid GSTIN. A vendor with no alternatives
    keeps one row with nulls, so that the supplier dependency stays visible.
    """
    market_keys = ["category", "state"]
    eligible = scores.filter(col("tier").isin(*TIERS[:2])).join(
        vendors.filter("gstin_valid"), "vendor_id", "left_semi"
    )
    alternatives = top_n_per_group(
        eligible, per_vendor, "choice", rank_sort_order(), within=market_keys
    ).selectExpr(
        *market_keys,
        "choice",
        "vendor_id AS alternative_id",
        "composite_score AS alternative_score",
    )
    lowest_tier = (
        scores.filter(col("tier") == TIERS[-1])
        .join(spend, "vendor_id", "left")
        .fillna({"spend": 0})
    )
    return join_dimension(
        lowest_tier.select("vendor_id", *market_keys, "composite_score", "spend"),
        alternatives,
        *market_keys,
    )


def estimate_active_counts(invoices: DataFrame) -> DataFrame:
    """Estimate distinct counts of invoiced vendors and purchase orders per month, per financial year and overall.

    HyperLogLog sketches are built once at monthly grain, then merged for the longer periods.
    """
    monthly_sketches = (
        invoices.filter("invoice_date IS NOT NULL")
        .groupBy(trunc("invoice_date", "month").alias("month"))
        .agg(
            count("*").alias("invoices"),
            hll_sketch_agg("vendor_id", _SKETCH_BITS).alias("vendors"),
            hll_sketch_agg("po_number", _SKETCH_BITS).alias("orders"),
        )
        .withColumn("year", financial_year_start("month"))
    )
    return (
        monthly_sketches.selectExpr(
            "*",
            "stack(3, 'month', month, 'year', year, 'total', NULL) AS (grain, period_start)",
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("invoices").alias("invoice_count"),
            hll_sketch_estimate(hll_union_agg("vendors")).alias("vendor_estimate"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("order_estimate"),
        )
    )


def _spend_sort_order() -> list[Column]:
    return [desc("spend"), asc("vendor_id")]
