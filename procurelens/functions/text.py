"""Display formatting and string normalization for matching."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_number,
    lit,
    regexp_replace,
    translate,
    trim,
)


def ascii_upper(text: Column | str) -> Column:
    """Convert a-z to uppercase, leaving all other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    """Convert A-Z to lowercase, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def format_rupees(amount: Column | str) -> Column:
    """Format an amount as whole rupees with thousands separators, rounding half to even: `₹1,234,568`."""
    return concat(lit("₹"), format_number(amount, 0))


def format_one_decimal(value: Column) -> Column:
    """Format an already rounded value with exactly one decimal place and no thousands separators: `45.0`."""
    return value.cast("decimal(38,1)").cast("string")


def normalize_invoice_number(number: Column | str) -> Column:
    """Uppercase an invoice number and strip separators and leading zeros: `ab/24/007` becomes `AB247`."""
    return ascii_upper(
        regexp_replace(number, "(?<![0-9])0+(?=[0-9])|[^A-Za-z0-9]+", "")
    )


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to lowercase ASCII alphanumeric tokens separated by single spaces."""
    return trim(regexp_replace(ascii_lower(name), "[^a-z0-9]+", " "))
