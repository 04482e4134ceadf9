"""Datasets for the procurement dashboard's KPI tiles, charts and lists."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from procurelens.books import open_books
from procurelens.operators import reports
from procurelens.operators.keyed import union_by_name
from procurelens.operators.reports import ScorecardView
from procurelens.plans.output import to_report
from procurelens.policy import YEAR_END

SAVED_VIEWS = (
    ScorecardView(),
    ScorecardView(category="Packaging", min_score=60),
    ScorecardView(tier="Good", min_score=80),
)


def overview_kpis(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return the overview KPIs: vendor count, mean score, match rate, total spend and on-time rate."""
    books = open_books(spark, folder, as_of).shared()
    return reports.overview_kpis(
        books.scores, books.itc_summary, books.billed, books.delivered
    )


def tier_distribution(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Count vendors per tier, ordered from best tier to worst."""
    return reports.tier_distribution(open_books(spark, folder, as_of).scores)


def category_scores(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Rank purchasing categories by their vendors' mean composite score."""
    return to_report(reports.category_scores(open_books(spark, folder, as_of).scores))


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct categories available as scorecard filters."""
    return reports.distinct_categories(open_books(spark, folder).vendors)


def scorecard_filter(
    spark: SparkSession,
    folder: str,
    views: Sequence[Sequence] = SAVED_VIEWS,
    as_of: date = YEAR_END,
) -> DataFrame:
    """Filter the scorecard by each view (category, tier, minimum score); `setting` is the 1-based view index."""
    scorecard = open_books(spark, folder, as_of).scorecard
    filtered_dfs = (
        reports.filter_scorecard(scorecard, ScorecardView(*view)) for view in views
    )
    return union_by_name(
        *(
            df.select(lit(index).alias("setting"), "*")
            for index, df in enumerate(filtered_dfs, 1)
        )
    )


def top_vendors(
    spark: SparkSession, folder: str, top_n: int = 10, as_of: date = YEAR_END
) -> DataFrame:
    """Return the `top_n` vendors by score, with their score breakdown."""
    return reports.top_vendors(open_books(spark, folder, as_of).scores, top_n)


def recon_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reconciliation summary counts and total input tax credit (ITC) at risk."""
    return to_report(reports.recon_kpis(open_books(spark, folder).recon_subtotals()))


def recon_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count invoices per reconciliation status, most frequent first."""
    return reports.recon_status_counts(open_books(spark, folder).recon_subtotals())


def recon_detail(spark: SparkSession, folder: str) -> DataFrame:
    """List all reconciled invoices for review, sorted by ITC at risk descending."""
    return to_report(reports.recon_detail(open_books(spark, folder).gst_recon))


def itc_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vendor's claimed and at-risk ITC, formatted for display."""
    return reports.itc_report(open_books(spark, folder).itc_summary)


def flag_counts(spark: SparkSession, folder: str, as_of: date = YEAR_END) -> DataFrame:
    """Count risk flags by severity."""
    return reports.flag_counts(open_books(spark, folder, as_of).risk_flags)


def flag_report(
    spark: SparkSession,
    folder: str,
    severity: str | None = None,
    as_of: date = YEAR_END,
) -> DataFrame:
    """List risk flags for review, most severe first, optionally filtered by `severity`."""
    return reports.flag_report(open_books(spark, folder, as_of).risk_flags, severity)
