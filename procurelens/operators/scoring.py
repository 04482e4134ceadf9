"""Vendor scoring from 0 to 100 on payment, delivery, quality and GST compliance.

Each scoring dimension is a list of aggregate expressions, so one pass over a fact table can compute
several dimensions: per vendor, per vendor and quarter, or in a stream. Fact tables are aggregated
before they are joined to the vendor master.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    when,
)

from procurelens.functions.numbers import clip, decimal_literal, percent, round_score
from procurelens.operators.ordering import add_row_number
from procurelens.operators.reconciliation import with_filing
from procurelens.policy import DEFAULT_POLICY, TIERS, Policy, Weights

VENDOR_LABELS = ("vendor_id", "vendor_name", "category", "state")
DIMENSIONS = ("payment_score", "delivery_score", "quality_score", "gst_score")

# Defaults used when the fill rate, quality rating or defect rate is null for all of a vendor's deliveries.
DEFAULT_FILL_RATE = 100.0
DEFAULT_QUALITY_MARK = 3.0
DEFAULT_DEFECT_RATE = 0.0


def payment_measures(policy: Policy = DEFAULT_POLICY) -> list[Column]:
    """Return payment aggregates over invoices. Late payments deduct up to 60 points, overdue invoices up to 40."""
    late_if_paid = when(
        col("status").isin(*policy.paid_statuses), expr("int(is_late_payment)")
    )
    late_rate = coalesce(avg(late_if_paid), lit(0.0))
    overdue_rate = expr("avg(int(is_overdue))")
    score = clip(100 - 60 * late_rate - 40 * overdue_rate, 0, 100)
    return [
        late_rate.alias("late_rate"),
        overdue_rate.alias("overdue_rate"),
        score.alias("payment_score"),
    ]


def gst_measures(policy: Policy = DEFAULT_POLICY) -> list[Column]:
    """Return GST aggregates over invoices joined to filings. The score is the percentage that match their filing."""
    invoice_count = count("*")
    matched_count = count_if(is_filed_as_booked(policy))
    score = percent(matched_count, invoice_count)
    return [
        invoice_count.alias("total_invoices"),
        matched_count.alias("matched_count"),
        score.alias("gst_score"),
    ]


def delivery_measures() -> list[Column]:
    """Return aggregates over deliveries: `on_time_rate`, `avg_fill_rate` and `delivery_score`."""
    return delivery_measures_from(expr("avg(int(on_time))"), avg("fill_rate_pct"))


def delivery_measures_from(
    on_time_rate: Column, mean_fill_rate: Column
) -> list[Column]:
    """Build delivery measures from on-time rate (60 points) and fill rate (40). Over-delivery can offset lateness."""
    fill_rate = coalesce(mean_fill_rate, lit(DEFAULT_FILL_RATE))
    score = clip(60 * on_time_rate + 40 * fill_rate / 100, 0, 100)
    return [
        on_time_rate.alias("on_time_rate"),
        fill_rate.alias("avg_fill_rate"),
        score.alias("delivery_score"),
    ]


def quality_measures() -> list[Column]:
    """Return quality aggregates over deliveries.

    The rating out of 5 contributes up to 70 points. The other 30 are reduced by 3 for each 1% of defects.
    """
    avg_rating = coalesce(avg("quality_score"), lit(DEFAULT_QUALITY_MARK))
    avg_defect_rate = coalesce(avg("defect_rate_pct"), lit(DEFAULT_DEFECT_RATE))
    score = clip(70 * avg_rating / 5 + 30 * (1 - avg_defect_rate / 10), 0, 100)
    return [
        avg_rating.alias("avg_quality"),
        avg_defect_rate.alias("avg_defect"),
        score.alias("quality_score"),
    ]


def is_filed_as_booked(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether the filed GST's difference relative to the booked GST is within the scoring tolerance.

    This is stricter than the reconciliation and ignores GSTIN validity. A booked amount of 0 never matches,
    and a credit note, whose ratio is negative, matches any filing.
    """
    booked = col("gst_amount")
    abs_diff = F.abs(booked - col("gst_2a_amount"))
    within_tolerance = when(
        booked > 0, abs_diff <= booked * decimal_literal(policy.score_match_ratio)
    ).when(booked < 0, abs_diff.isNotNull())
    return coalesce(within_tolerance, lit(False))


def payment_score(invoices: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute the unrounded payment score for each vendor with invoices."""
    return invoices.groupBy("vendor_id").agg(*payment_measures(policy))


def gst_score(
    invoices: DataFrame, filings: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the unrounded GST compliance score for each vendor with invoices."""
    return (
        with_filing(invoices, filings).groupBy("vendor_id").agg(*gst_measures(policy))
    )


def delivery_score(deliveries: DataFrame) -> DataFrame:
    """Compute the unrounded delivery score for each vendor with deliveries."""
    return deliveries.groupBy("vendor_id").agg(*delivery_measures())


def quality_score(deliveries: DataFrame) -> DataFrame:
    """Compute the unrounded quality score for each vendor with deliveries."""
    return deliveries.groupBy("vendor_id").agg(*quality_measures())


def compute_invoice_dimensions(
    invoices: DataFrame,
    filings: DataFrame,
    *group_cols: Column,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the payment and GST compliance scores in one pass, grouped by vendor and `group_cols`."""
    measures = [*payment_measures(policy), *gst_measures(policy)]
    return (
        with_filing(invoices, filings).groupBy("vendor_id", *group_cols).agg(*measures)
    )


def compute_delivery_dimensions(
    deliveries: DataFrame, *group_cols: Column
) -> DataFrame:
    """Compute the delivery and quality scores in one pass, grouped by vendor and `group_cols`."""
    counts = [
        count("*").alias("delivery_count"),
        count_if("on_time").alias("on_time_count"),
    ]
    return deliveries.groupBy("vendor_id", *group_cols).agg(
        *counts, *delivery_measures(), *quality_measures()
    )


def join_vendor_dimensions(
    vendors: DataFrame, invoice_scores: DataFrame, delivery_scores: DataFrame
) -> DataFrame:
    """Left join the four unrounded dimension scores to the vendor master. Scores are null where there is no data.

    The aggregates are already partitioned by vendor, so they use a sort-merge join instead of a broadcast.
    """
    return (
        vendors.select(*VENDOR_LABELS)
        .join(invoice_scores.hint("merge"), "vendor_id", "left")
        .join(delivery_scores.hint("merge"), "vendor_id", "left")
        .select(*VENDOR_LABELS, *DIMENSIONS)
    )


def add_score_and_tier(
    dimension_scores: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Round the dimension scores, filling nulls with the neutral score, and add `composite_score` and `tier`."""
    neutral_score = lit(float(policy.neutral_score))
    return (
        dimension_scores.withColumns(
            {name: round_score(coalesce(name, neutral_score)) for name in DIMENSIONS}
        )
        .withColumn("composite_score", weighted_composite_score(policy.weights))
        .withColumn("tier", tier(col("composite_score"), policy))
    )


def weighted_composite_score(weights: Weights) -> Column:
    """Return the weighted sum of the four rounded dimension scores, rounded again."""
    terms = (
        f"{float(weight)!r}D * {name}"
        for weight, name in zip(astuple(weights), DIMENSIONS)
    )
    return round_score(expr(" + ".join(terms)))


def tier(score: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the highest tier whose threshold the composite score meets."""
    tier_cases = (
        when(score >= min_score, name)
        for name, min_score in zip(TIERS, policy.tier_floors)
    )
    return coalesce(*tier_cases, lit(TIERS[-1]))


def rank_sort_order() -> list[Column]:
    """Return the sort order for ranking: composite score descending, with ties broken by vendor id."""
    return [desc("composite_score"), asc_nulls_last("vendor_id")]


def rank_vendors(scores: DataFrame) -> DataFrame:
    """Add `rank` as the first column, numbered from 1 without gaps or ties."""
    return add_row_number(scores, "rank", rank_sort_order())


def build_scorecard(
    vendors: DataFrame,
    invoices: DataFrame,
    filings: DataFrame,
    deliveries: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Score, tier and rank every vendor in the vendor master from the four cleaned tables."""
    invoice_scores = compute_invoice_dimensions(invoices, filings, policy=policy)
    return rank_vendors(
        add_score_and_tier(
            join_vendor_dimensions(
                vendors, invoice_scores, compute_delivery_dimensions(deliveries)
            ),
            policy,
        )
    )
