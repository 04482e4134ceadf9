"""Model outputs. Models trained up to a cutoff date return predictions from that date on, with actual outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from procurelens.books import open_books
from procurelens.models import anomalies, forecast, lapses, payment_days, segments
from procurelens.plans.output import to_report
from procurelens.policy import YEAR_END

# Start dates of the second half and the last quarter of the financial year ending on YEAR_END.
SECOND_HALF = date(YEAR_END.year - 1, 10, 1)
LAST_QUARTER = date(YEAR_END.year, 1, 1)


def missing_filing_model(
    spark: SparkSession, folder: str, cutoff: date = SECOND_HALF
) -> DataFrame:
    """Predict the probability, at booking time, that the supplier will not file an invoice."""
    books = open_books(spark, folder)
    return lapses.predict_missing_filings(
        books.invoices, books.gstr2a, books.vendors, cutoff
    )


def late_delivery_model(
    spark: SparkSession, folder: str, cutoff: date = SECOND_HALF
) -> DataFrame:
    """Predict the probability that an order will miss its promised delivery date."""
    books = open_books(spark, folder)
    return lapses.predict_missed_deliveries(books.deliveries, books.vendors, cutoff)


def payment_days_model(
    spark: SparkSession, folder: str, cutoff: date = SECOND_HALF
) -> DataFrame:
    """Predict days to payment for each invoice."""
    books = open_books(spark, folder)
    return payment_days.predict_payment_days(books.invoices, books.vendors, cutoff)


def cash_needs_forecast(
    spark: SparkSession,
    folder: str,
    as_of: date = YEAR_END,
    stale_days: int | None = 30,
) -> DataFrame:
    """Forecast weekly cash outflow for open invoices, reporting stale and undated amounts separately."""
    books = open_books(spark, folder)
    return to_report(
        payment_days.forecast_cash_needs(
            books.invoices, books.vendors, as_of, stale_days
        )
    )


def spend_forecast(
    spark: SparkSession, folder: str, first_month: date = LAST_QUARTER, months: int = 3
) -> DataFrame:
    """Forecast monthly spend per category, one quarter ahead by default."""
    books = open_books(spark, folder)
    return to_report(
        forecast.forecast_spend(books.invoices, books.vendors, first_month, months)
    )


def vendor_segments(
    spark: SparkSession, folder: str, num_segments: int = 5, as_of: date = YEAR_END
) -> DataFrame:
    """Cluster vendors by their four dimension scores."""
    return segments.segment_vendors(
        open_books(spark, folder, as_of).scores, num_segments
    )


def invoice_anomaly_scores(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Rank invoices for fraud review by anomalies in their amounts, timing, filings and deliveries."""
    books = open_books(spark, folder)
    return to_report(
        anomalies.score_invoices(
            books.invoices, books.gstr2a, books.vendors, books.deliveries, as_of
        )
    )
