"""Vendor spend and accounts payable reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from procurelens.books import open_books
from procurelens.functions.periods import previous_year_start
from procurelens.operators import payables, spend, withholding
from procurelens.plans.output import to_report
from procurelens.policy import YEAR_END
from procurelens.sources.checkpoints import materialize


def vendor_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vendor's spend and its share of total spend."""
    return to_report(spend.add_spend_shares(open_books(spark, folder).spend))


def top_spend_vendors(
    spark: SparkSession,
    folder: str,
    top_n: int | None = None,
    threshold_pct: float | None = None,
) -> DataFrame:
    """Return the top vendors by spend and whether their share exceeds the threshold (the policy limit by default)."""
    books = open_books(
        spark, folder, concentration_vendors=top_n, max_concentration_pct=threshold_pct
    )
    policy = books.policy
    return to_report(
        spend.top_spend_vendors(
            books.spend, policy.concentration_vendors, policy.max_concentration_pct
        )
    )


def spend_pareto(spark: SparkSession, folder: str, as_of: date = YEAR_END) -> DataFrame:
    """Classify vendors as A, B or C by cumulative spend, and include their tier."""
    books = open_books(spark, folder, as_of).shared()
    return to_report(spend.assign_pareto_classes(books.spend, books.scores))


def category_concentration(
    spark: SparkSession, folder: str, threshold_pct: float | None = None
) -> DataFrame:
    """Identify categories whose spend is concentrated among a few vendors."""
    books = open_books(spark, folder, max_concentration_pct=threshold_pct)
    return to_report(
        spend.category_concentration(
            books.spend, books.vendors, books.policy.max_concentration_pct
        )
    )


def alternative_vendors(
    spark: SparkSession, folder: str, per_vendor: int = 3, as_of: date = YEAR_END
) -> DataFrame:
    """Find the best alternatives in the same category and state for each poorly rated vendor."""
    books = open_books(spark, folder, as_of).shared()
    return to_report(
        spend.find_alternative_vendors(
            materialize(books.scores), books.vendors, books.spend, per_vendor
        )
    )


def approx_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of invoiced vendors and orders per month, per financial year and overall."""
    return spend.estimate_active_counts(open_books(spark, folder).invoices)


def payables_aging(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return each vendor's outstanding balance by aging bucket."""
    return to_report(payables.compute_aging(open_books(spark, folder).invoices, as_of))


def daily_open_payables(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return daily outstanding and overdue balances for the current and previous financial years."""
    invoices = open_books(spark, folder).invoices
    return to_report(
        payables.daily_open_payables(invoices, previous_year_start(as_of), as_of)
    )


def payment_holds(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Find unpaid invoices whose GST payment should be put on hold because the ITC is at risk."""
    books = open_books(spark, folder)
    return to_report(
        payables.find_payment_holds(
            books.invoices, books.gstr2a, books.vendors, as_of, books.policy
        )
    )


def purchase_tax_withholding(
    spark: SparkSession, folder: str, threshold: float = withholding.THRESHOLD
) -> DataFrame:
    """Compute the income tax to withhold on purchases per seller and financial year, and when withholding starts."""
    books = open_books(spark, folder)
    return to_report(
        withholding.compute_withholding_due(books.invoices, books.vendors, threshold)
    )


def late_payments_by_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Compare late payment counts under each vendor's payment terms and under the policy's fixed limit."""
    books = open_books(spark, folder)
    return payables.count_late_payments_by_terms(
        books.invoices, books.vendors, books.policy
    )


def payment_day_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median and upper quantiles of days to payment per category."""
    books = open_books(spark, folder)
    return payables.compute_payment_day_quantiles(books.invoices, books.vendors)
