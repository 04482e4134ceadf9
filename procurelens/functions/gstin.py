"""Normalization and validation of the GSTIN, India's 15-character GST taxpayer id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    floor,
    lit,
    pmod,
    regexp_replace,
    sequence,
    substring,
    upper,
    when,
)

from procurelens.functions.text import ascii_upper

# State code, ten-character Permanent Account Number (PAN), registration number, a literal Z, check character.
GSTIN_FORMAT = r"^[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][0-9]Z[A-Z0-9]\z"


def normalize_gstin(gstin: Column) -> Column:
    """Trim Unicode whitespace and convert to uppercase.

    Unicode case tables take seconds to load on each executor, so they are only used for non-ASCII values.
    """
    stripped = regexp_replace(gstin, r"(?U)^\s++|(?<!\s)\s++\z", "")
    return when(gstin.rlike(r"(?U)[^\p{ASCII}\s]"), upper(stripped)).otherwise(
        ascii_upper(stripped)
    )


def is_well_formed(gstin: Column) -> Column:
    """Check the format of a normalized GSTIN, returning false for null. The check character is not verified."""
    return coalesce(gstin.rlike(GSTIN_FORMAT), lit(False))


def holder(gstin: Column) -> Column:
    """Extract the holder's PAN from a GSTIN. All registrations of a firm share the same PAN."""
    return substring(gstin, 3, 10)


def compute_check_character(gstin: Column) -> Column:
    """Compute the expected check character of a well-formed GSTIN using the Luhn mod 36 algorithm."""

    def add_weighted_digit(acc: Column, position: Column) -> Column:
        product = conv(substring(gstin, position, 1), 36, 10).try_cast("long") * (
            2 - position % 2
        )
        return acc + floor(product / 36) + product % 36

    digit_sum = aggregate(
        sequence(lit(1), lit(14)), lit(0).cast("long"), add_weighted_digit
    )
    return conv(pmod(-digit_sum, lit(36)).cast("string"), 10, 36)
