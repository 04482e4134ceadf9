"""KPIs and reports for the procurement dashboard.

`scores` is the scorecard with or without `rank`, so reports that don't need it avoid the cost of ranking.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
)

from procurelens.functions.numbers import percent, round_score, total
from procurelens.functions.text import format_one_decimal, format_rupees
from procurelens.operators.flags import HIGH, MEDIUM, severity_sort_order
from procurelens.operators.keyed import combine_summaries
from procurelens.operators.ordering import add_row_number
from procurelens.operators.reconciliation import (
    MATCHED,
    MISMATCH,
    MISSING,
    exposure_sort_order,
    count_invoices,
    has_status,
)
from procurelens.operators.scoring import DIMENSIONS, rank_sort_order
from procurelens.policy import TIERS

NO_FILTER = "All"
CRORE = 10_000_000

# Maps scorecard columns to their display headings.
DISPLAY_HEADINGS = {
    "vendor_name": "Vendor",
    "category": "Category",
    "state": "State",
    "composite_score": "Score",
    "payment_score": "Payment",
    "delivery_score": "Delivery",
    "quality_score": "Quality",
    "gst_score": "GST",
    "tier": "Tier",
}


class ScorecardView(NamedTuple):
    """Vendor filters for the scorecard. `All` disables the category or tier filter."""

    category: str = NO_FILTER
    tier: str = NO_FILTER
    min_score: float = 0


def overview_kpis(
    scores: DataFrame,
    itc_summary: DataFrame,
    invoice_amounts: DataFrame,
    delivery_totals: DataFrame,
) -> DataFrame:
    """Return one row with the vendor count, mean score, match rate, spend in crore and on-time rate.

    `invoice_amounts` holds either invoices or subtotals of their `total_amount`. `delivery_totals` holds
    subtotals of `delivery_count` and `on_time_count`.
    """
    match_rate = percent(F.sum("matched_count"), F.sum("total_invoices"))
    return combine_summaries(
        scores.agg(
            count("*").alias("total_vendors"),
            round_score(avg("composite_score")).alias("avg_score"),
        ),
        itc_summary.agg(round_score(match_rate).alias("gst_match_rate_pct")),
        invoice_amounts.agg(
            round_score(total("total_amount").cast("double") / CRORE).alias(
                "total_spend_crore"
            )
        ),
        delivery_totals.agg(
            round_score(percent(F.sum("on_time_count"), F.sum("delivery_count"))).alias(
                "on_time_pct"
            )
        ),
    )


def ingest_metrics(invoices: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row with the invoice, overdue invoice and delivery counts and the on-time delivery rate."""
    return combine_summaries(
        invoices.selectExpr(
            "count(*) AS invoice_count", "count_if(is_overdue) AS overdue_count"
        ),
        deliveries.selectExpr(
            "count(*) AS delivery_count", "avg(int(on_time)) AS on_time_rate"
        ),
    )


def invalid_gstin_report(vendors: DataFrame) -> DataFrame:
    """Return vendors with a missing or malformed GSTIN, with their total count on every row."""
    invalid = vendors.filter("NOT gstin_valid").select(
        "vendor_id", "vendor_name", "gstin"
    )
    return invalid.withColumn("invalid_count", invalid.agg(count("*")).scalar())


def tier_distribution(scores: DataFrame) -> DataFrame:
    """Count vendors per tier, best tier first. Empty tiers have a count of 0."""
    stack_args = ", ".join(
        f"{position}, '{tier}', count_if(tier = '{tier}')"
        for position, tier in enumerate(TIERS, 1)
    )
    return scores.selectExpr(
        f"stack({len(TIERS)}, {stack_args}) AS (position, tier, vendor_count)"
    )


def category_scores(scores: DataFrame) -> DataFrame:
    """Rank categories by their vendors' mean composite score, highest first.

    Scores are summed as decimals to avoid floating-point error, so equal means tie and sort alphabetically.
    """
    avg_expr = "cast(sum(cast(composite_score AS decimal(4,1))) AS decimal(24,9)) / cast(count(*) AS decimal(12,0))"
    avg_scores = (
        scores.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(expr(avg_expr).alias("avg_score"))
    )
    return add_row_number(avg_scores, "position", [desc("avg_score"), "category"])


def distinct_categories(vendors: DataFrame) -> DataFrame:
    """Return the distinct non-null vendor categories, numbered in ascending order."""
    return add_row_number(
        vendors.select("category").dropna().distinct(), "position", ["category"]
    )


def filter_scorecard(
    scorecard: DataFrame, view: ScorecardView = ScorecardView()
) -> DataFrame:
    """Filter the scorecard by `view` and apply display headings, preserving each vendor's overall rank."""
    condition = col("composite_score") >= view.min_score
    for name, filter_value in (("category", view.category), ("tier", view.tier)):
        if filter_value != NO_FILTER:
            condition &= col(name) == filter_value
    return scorecard.filter(condition).selectExpr(
        "rank", *(f"{name} AS {heading}" for name, heading in DISPLAY_HEADINGS.items())
    )


def top_vendors(scores: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` highest-scoring vendors with their dimension scores. Only these rows are ranked."""
    rank = (
        row_number().over(Window.orderBy(*rank_sort_order())).cast("long").alias("rank")
    )
    top_scores = scores.orderBy(*rank_sort_order()).limit(top_n)
    return top_scores.select(
        rank, "vendor_id", "vendor_name", *DIMENSIONS, "composite_score", "tier"
    )


def recon_kpis(recon: DataFrame) -> DataFrame:
    """Return one row with matched, mismatched and missing counts and total ITC at risk (including invalid GSTINs)."""
    return recon.agg(
        count_invoices(recon, has_status(MATCHED)).alias("matched_count"),
        count_invoices(recon, has_status(MISMATCH)).alias("mismatch_count"),
        count_invoices(recon, has_status(MISSING)).alias("missing_count"),
        total("itc_risk_amount").alias("itc_at_risk"),
    )


def recon_status_counts(recon: DataFrame) -> DataFrame:
    """Count invoices for each status present (at most four), most frequent first."""
    counts = recon.groupBy("recon_status").agg(
        count_invoices(recon).alias("invoice_count")
    )
    position = row_number().over(Window.orderBy(desc("invoice_count"), "recon_status"))
    return counts.select(position.alias("position"), "*")


def recon_detail(recon: DataFrame) -> DataFrame:
    """Return all reconciled invoices numbered for review, largest ITC at risk first."""
    details = recon.select(
        "invoice_id",
        "vendor_name",
        "invoice_date",
        "gst_amount",
        "gst_2a_amount",
        "recon_status",
        "itc_risk_amount",
    )
    return add_row_number(details, "position", exposure_sort_order())


def itc_report(itc_summary: DataFrame) -> DataFrame:
    """Format the ITC summary's match rate and amounts for display."""
    return itc_summary.select(
        "vendor_id",
        "vendor_name",
        "total_invoices",
        "matched_count",
        concat(format_one_decimal(col("match_rate")), lit("%")).alias("match_rate"),
        format_rupees("itc_claimed").alias("itc_claimed"),
        format_rupees("itc_at_risk").alias("itc_at_risk"),
    )


def flag_counts(flags: DataFrame) -> DataFrame:
    """Return one row with the high-severity, medium-severity and total flag counts."""
    return flags.agg(
        count_if(col("severity") == HIGH).alias("high_count"),
        count_if(col("severity") == MEDIUM).alias("medium_count"),
        count("*").alias("total_count"),
    )


def flag_report(flags: DataFrame, severity: str | None = None) -> DataFrame:
    """Return flags numbered from most to least severe, optionally filtered by `severity`."""
    filtered = flags if severity is None else flags.filter(col("severity") == severity)
    numbered = add_row_number(filtered, "position", severity_sort_order())
    return numbered.select("position", "severity", "flag", "vendor_name", "detail")
