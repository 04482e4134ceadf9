"""Risk flag reports: all six rules combined, each rule individually, and a digest for alerting.

Thresholds default to the values in the data folder's policy.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from procurelens.books import open_books
from procurelens.operators import flags
from procurelens.operators.ordering import add_row_number
from procurelens.plans.output import to_report
from procurelens.policy import YEAR_END


def risk_flags(spark: SparkSession, folder: str, as_of: date = YEAR_END) -> DataFrame:
    """Return the flags from all six rules, covering scores, GSTINs, ITC at risk and spend concentration."""
    return open_books(spark, folder, as_of).risk_flags


def flags_by_severity(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return the flags with their vendor IDs and a `position` row number, most severe first."""
    return add_row_number(
        risk_flags(spark, folder, as_of), "position", flags.severity_sort_order()
    )


def vendor_risk_digest(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Build one alert record per flagged vendor, with its flags, score, spend and ITC at risk."""
    books = open_books(spark, folder, as_of).shared()
    return to_report(
        flags.build_risk_digest(
            books.risk_flags, books.scores, books.spend, books.itc_summary
        )
    )


def flag_low_score(
    spark: SparkSession,
    folder: str,
    threshold: float | None = None,
    as_of: date = YEAR_END,
) -> DataFrame:
    """Flag vendors whose composite score is below the threshold."""
    books = open_books(spark, folder, as_of, min_composite_score=threshold)
    return flags.apply_flag_rules(
        books.scores, flags.low_score(books.policy.min_composite_score)
    )


def flag_poor_delivery(
    spark: SparkSession, folder: str, threshold: float | None = None
) -> DataFrame:
    """Flag vendors whose delivery score is below the threshold."""
    books = open_books(spark, folder, min_delivery_score=threshold)
    return flags.apply_flag_rules(
        books.scores, flags.poor_delivery(books.policy.min_delivery_score)
    )


def flag_low_gst_compliance(
    spark: SparkSession, folder: str, threshold: float | None = None
) -> DataFrame:
    """Flag vendors whose GST score is below the threshold."""
    books = open_books(spark, folder, min_gst_score=threshold)
    return flags.apply_flag_rules(
        books.scores, flags.low_gst_compliance(books.policy.min_gst_score)
    )


def flag_invalid_gstin(spark: SparkSession, folder: str) -> DataFrame:
    """Flag vendors whose GSTIN is missing or malformed."""
    return flags.apply_flag_rules(
        open_books(spark, folder).vendors, flags.invalid_gstin_rule()
    )


def flag_itc_at_risk(
    spark: SparkSession, folder: str, threshold: float | None = None
) -> DataFrame:
    """Flag vendors whose ITC at risk exceeds the threshold, in rupees."""
    books = open_books(spark, folder, max_itc_at_risk=threshold)
    return flags.apply_flag_rules(
        books.itc_summary, flags.itc_at_risk(books.policy.max_itc_at_risk)
    )


def flag_spend_concentration(
    spark: SparkSession,
    folder: str,
    top_n: int | None = None,
    threshold_pct: float | None = None,
) -> DataFrame:
    """Return a single flag if the top vendors' combined share of total spend exceeds the threshold."""
    books = open_books(
        spark, folder, concentration_vendors=top_n, max_concentration_pct=threshold_pct
    )
    policy = books.policy
    return flags.flag_spend_concentration(
        books.spend, policy.concentration_vendors, policy.max_concentration_pct
    )
