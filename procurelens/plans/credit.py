"""Input tax credit (ITC) reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from procurelens.books import open_books
from procurelens.functions.periods import previous_year_start
from procurelens.operators import credit
from procurelens.plans.output import to_report
from procurelens.policy import YEAR_END


def monthly_itc_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize ITC claimed, ITC at risk by cause, and financial year-to-date risk per tax month."""
    return to_report(
        credit.build_monthly_statement(
            open_books(spark, folder).recon_subtotals("invoice_date")
        )
    )


def itc_by_state_and_category(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize spend and ITC at risk by vendor state and category, with subtotals."""
    books = open_books(spark, folder)
    return to_report(
        credit.summarize_by_state_and_category(books.recon_subtotals(), books.vendors)
    )


def itc_exposure_at_month_ends(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Compute point-in-time ITC at risk for each month end of the current and previous financial years."""
    recon = open_books(spark, folder).recon_subtotals(
        "invoice_date", "supplier_filing_date"
    )
    return to_report(
        credit.compute_month_end_exposure(recon, previous_year_start(as_of), as_of)
    )


def itc_reversal_unpaid(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Find matched invoices whose ITC must be reversed because the supplier wasn't paid within 180 days."""
    books = open_books(spark, folder)
    return to_report(
        credit.find_non_payment_reversals(
            books.invoices, books.gstr2a, books.vendors, as_of, books.policy
        )
    )


def itc_claim_deadlines(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Summarize each vendor's ITC at risk by claim deadline, after which it lapses permanently."""
    return to_report(
        credit.summarize_claim_deadlines(
            open_books(spark, folder).recon_subtotals("invoice_date"), as_of
        )
    )
