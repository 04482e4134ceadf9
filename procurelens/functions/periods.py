"""Tax calendar helpers. India's financial year starts on 1 April."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    last_day,
    lit,
    make_date,
    trunc,
    year,
)

# Suppliers must file a month's invoices by this day of the next month.
FILING_DUE_DAY = 11


def financial_year_start(date_col: Column | str) -> Column:
    """Return the start (1 April) of the financial year containing the given date."""
    return add_months(trunc(add_months(date_col, -3), "year"), 3)


def previous_year_start(as_of: date) -> date:
    """Return the start of the financial year before the one containing `as_of`."""
    return date(as_of.year - (1 if as_of.month >= 4 else 2), 4, 1)


def claim_deadline(invoice_date: Column | str) -> Column:
    """Return the deadline for claiming an invoice's tax credit: 30 November after its financial year ends."""
    return make_date(year(financial_year_start(invoice_date)) + 1, lit(11), lit(30))


def filing_due_date(invoice_date: Column | str) -> Column:
    """Return the last date on which the supplier can file an invoice on time."""
    return date_add(last_day(invoice_date), FILING_DUE_DAY)
