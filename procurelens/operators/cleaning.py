"""Build clean tables from raw feeds: cast types, deduplicate by key and add derived columns.

Extra columns pass through. Casting happens before the shuffle because typed values are smaller than strings.
`in_place` only affects which data is shuffled; see `deduplicate_by_key`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, isnull, lit, when

from procurelens.functions.gstin import is_well_formed, normalize_gstin
from procurelens.operators.keyed import keep_first
from procurelens.operators.line_marks import deduplicate_by_line_order
from procurelens.policy import DEFAULT_POLICY, Policy
from procurelens.sources.feeds import DELIVERIES, GSTR2A, INVOICES, VENDORS, Feed


def clean_vendors(raw: DataFrame, *, in_place: bool = False) -> DataFrame:
    """Keep the first row per vendor, then normalise and validate its GSTIN."""
    return with_gstin_validation(
        deduplicate_by_key(VENDORS.typed(raw), VENDORS, in_place)
    )


def clean_invoices(
    raw: DataFrame,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
    *,
    in_place: bool = False,
) -> DataFrame:
    """Keep the first row per invoice and add payment metrics for the `as_of` date."""
    return with_payment_metrics(
        deduplicate_by_key(INVOICES.typed(raw), INVOICES, in_place), as_of, policy
    )


def clean_gstr2a(raw: DataFrame, *, in_place: bool = False) -> DataFrame:
    """Keep the first filing per invoice number, even if a later one amends it or comes from another supplier."""
    return deduplicate_by_key(GSTR2A.typed(raw), GSTR2A, in_place)


def clean_deliveries(raw: DataFrame) -> DataFrame:
    """Return every goods receipt, including duplicates, with its delay, on-time flag and fill rate.

    An undelivered order is not on time. The fill rate is an uncapped percentage, rounded half to
    even to two decimal places, and null where nothing was ordered.
    """
    delay = datediff("actual_date", "promised_date")
    fill_rate = expr(
        "rint(try_divide(quantity_delivered, quantity_ordered) * 100 * 100) / 100"
    )
    return DELIVERIES.typed(raw).withColumns(
        {
            "delivery_delay_days": delay,
            "on_time": coalesce(delay <= 0, lit(False)),
            "fill_rate_pct": when(F.abs(fill_rate) < float("inf"), fill_rate),
        }
    )


def clean_feed(
    feed: Feed,
    raw: DataFrame,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
    *,
    in_place: bool = False,
) -> DataFrame:
    """Clean any of the four feeds by dispatching to its cleaning function."""
    if feed is INVOICES:
        return clean_invoices(raw, as_of, policy, in_place=in_place)
    if feed is DELIVERIES:
        return clean_deliveries(raw)
    return {VENDORS: clean_vendors, GSTR2A: clean_gstr2a}[feed](raw, in_place=in_place)


def deduplicate_by_key(df: DataFrame, feed: Feed, in_place: bool = False) -> DataFrame:
    """Keep the first row per feed key, in line order. Keys are compared exactly, and null keys form one group.

    By default the output is partitioned by key, which benefits a downstream join. Use `in_place` when writing
    directly to storage: it scans the feed twice but shuffles only keys and line numbers.
    """
    return (
        deduplicate_by_line_order(df, feed.key)
        if in_place
        else keep_first(df, [feed.key], ["line_no"])
    )


def with_gstin_validation(vendors: DataFrame) -> DataFrame:
    """Normalise `gstin` and add `gstin_valid`."""
    gstin = col("gstin")
    return vendors.withColumn("gstin", normalize_gstin(gstin)).withColumn(
        "gstin_valid", is_well_formed(gstin)
    )


def with_payment_metrics(
    invoices: DataFrame, as_of: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add `days_to_payment`, `is_overdue` and `is_late_payment`. The flags ignore `status` and vendor terms."""
    days_to_payment = datediff("payment_date", "invoice_date")
    return invoices.withColumns(
        {
            "days_to_payment": days_to_payment,
            "is_overdue": is_overdue(as_of),
            "is_late_payment": coalesce(
                days_to_payment > policy.late_after_days, lit(False)
            ),
        }
    )


def is_overdue(as_of: date) -> Column:
    """Return a non-null boolean column that is true for unpaid invoices due on or before `as_of`."""
    return isnull("payment_date") & coalesce(col("due_date") <= lit(as_of), lit(False))
