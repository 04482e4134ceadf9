"""Rounding, totals and exact comparisons."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, try_divide, when


def decimal_literal(number: float) -> Column:
    """Convert a threshold to a decimal literal so that floating-point error cannot affect boundary comparisons."""
    return lit(Decimal(str(number)))


def round_score(value: Column) -> Column:
    """Round half up to one decimal place, first rounding to nine so that 74.14999999999999 is treated as 74.15."""
    return F.round(F.round(value, 9), 1)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null values in rows matching `where`, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def percent(part: Column, whole: Column) -> Column:
    """Return `part` as an unrounded percentage of `whole`, or null if `whole` is 0."""
    return try_divide((part * 100).cast("double"), whole.cast("double"))


def share_exceeds(part: Column, whole: Column, threshold_pct: float) -> Column:
    """Check, without division, whether `part` exceeds `threshold_pct` percent of `whole`; false if `whole` is 0."""
    margin = part * 100 - whole * decimal_literal(threshold_pct)
    return signum(margin) * signum(whole) > 0
