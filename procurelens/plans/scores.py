"""Reports on the vendor scorecard, its intermediate steps, and score trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from procurelens.books import open_books
from procurelens.operators import scoring, trends
from procurelens.operators.reconciliation import with_filing
from procurelens.plans.output import to_report
from procurelens.policy import YEAR_END


def vendor_scorecard(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Score each vendor on payment, delivery, quality and GST compliance, and assign a tier and rank."""
    return open_books(spark, folder, as_of).scorecard


def payment_score(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Compute each vendor's payment score from its late and overdue rates."""
    books = open_books(spark, folder, as_of)
    return scoring.payment_score(books.invoices, books.policy)


def delivery_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vendor's delivery score from its on-time rate and mean fill rate."""
    return scoring.delivery_score(open_books(spark, folder).deliveries)


def quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vendor's quality score from its inspection scores and defect rates."""
    return scoring.quality_score(open_books(spark, folder).deliveries)


def gst_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vendor's GST compliance score: the share of its invoices filed as booked."""
    books = open_books(spark, folder)
    return scoring.gst_score(books.invoices, books.gstr2a, books.policy)


def payment_rates(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return each vendor's late payment rate and overdue invoice rate."""
    return payment_score(spark, folder, as_of).drop("payment_score")


def gst_tolerance_match(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each invoice matches its filing within the tolerance used for the GST compliance score."""
    books = open_books(spark, folder)
    is_matched = scoring.is_filed_as_booked(books.policy).alias("gst_matched")
    joined_df = with_filing(books.invoices, books.gstr2a)
    return to_report(
        joined_df.select(
            "invoice_id", "vendor_id", "gst_amount", "gst_2a_amount", is_matched
        )
    )


def vendor_dimensions(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return each vendor's four unrounded dimension scores, with null where there are no records to score."""
    return open_books(spark, folder, as_of).dimensions


def composite_score(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return each vendor's rounded dimension scores and their weighted sum."""
    return open_books(spark, folder, as_of).scores.select(
        "vendor_id", *scoring.DIMENSIONS, "composite_score"
    )


def vendor_tier(spark: SparkSession, folder: str, as_of: date = YEAR_END) -> DataFrame:
    """Return each vendor's composite score and tier."""
    return open_books(spark, folder, as_of).scores.select(
        "vendor_id", "composite_score", "tier"
    )


def vendor_rank(spark: SparkSession, folder: str, as_of: date = YEAR_END) -> DataFrame:
    """Return each vendor's composite score and overall rank."""
    return vendor_scorecard(spark, folder, as_of).select(
        "rank", "vendor_id", "composite_score"
    )


def quarterly_scorecard(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Score and rank vendors per quarter to show which are improving or declining."""
    return trends.build_quarterly_scorecard(_quarterly_scores(spark, folder, as_of))


def tier_migration(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Count vendor tier transitions from each quarter to the next."""
    return trends.tier_migration(_quarterly_scores(spark, folder, as_of))


def weight_sensitivity(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Compare each vendor's score, tier and rank under the standard weights and three alternative weightings."""
    books = open_books(spark, folder, as_of)
    return trends.weight_sensitivity(books.scores, policy=books.policy)


def rolling_delivery_performance(
    spark: SparkSession, folder: str, window_days: int = 90
) -> DataFrame:
    """Compute each vendor's delivery score over a trailing window of `window_days` days."""
    return trends.rolling_delivery_scores(
        open_books(spark, folder).deliveries, window_days
    )


def _quarterly_scores(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    books = open_books(spark, folder, as_of)
    return trends.compute_quarterly_scores(
        books.vendors, books.invoices, books.gstr2a, books.deliveries, books.policy
    )
