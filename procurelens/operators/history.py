"""Vendor master history (SCD Type 2) and as-of joins of invoices to vendor versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from procurelens.operators.cleaning import with_gstin_validation
from procurelens.operators.keyed import keep_first, join_dimension, union_by_name
from procurelens.policy import DEFAULT_POLICY, Policy
from procurelens.sources.checkpoints import materialize
from procurelens.sources.feeds import VENDORS

# A change to any of these starts a new version.
TRACKED_COLUMNS = (
    "vendor_name",
    "category",
    "gstin",
    "gstin_valid",
    "state",
    "payment_terms_days",
)
RECORD_KEY = ("vendor_id", "effective_date")


def build_baseline_records(vendors: DataFrame) -> DataFrame:
    """Convert the cleaned vendor master to history records whose null effective date means valid from the start."""
    return _to_history_records(
        vendors.selectExpr(
            "*", "date(NULL) AS effective_date", "bigint(NULL) AS change_no"
        )
    )


def vendor_records(vendors: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Union the baseline records with the effective-dated updates, cleaned in the same way as the master."""
    return union_by_name(
        build_baseline_records(vendors),
        _to_history_records(with_gstin_validation(VENDORS.typed(raw_updates))),
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record, by `change_no`, for each vendor and effective date."""
    return keep_first(records, RECORD_KEY, [desc("change_no")])


def build_vendor_versions(records: DataFrame) -> DataFrame:
    """Build numbered versions, each valid from its effective date until the next, dropping unchanged records.

    After `get_latest_records` a vendor has at most one row per calendar day, which bounds the window partitions.
    """
    window = Window.partitionBy("vendor_id").orderBy(asc_nulls_first("effective_date"))
    tracked_values = struct(*TRACKED_COLUMNS)
    return (
        get_latest_records(records)
        .withColumn(
            "is_repeat", tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .filter("NOT is_repeat")
        .select(
            "vendor_id",
            row_number().over(window).alias("version_no"),
            col("effective_date").alias("valid_from"),
            lead("effective_date").over(window).alias("valid_to"),
            *TRACKED_COLUMNS,
        )
    )


def join_vendor_versions(
    invoices: DataFrame, versions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Join each invoice to its vendor's GSTIN and payment terms as of the invoice date.

    Versions are forward-filled over each vendor's invoice dates, then joined to invoices on vendor
    and date. A range join would compare every invoice with every version of its vendor.
    """
    keys = ["vendor_id", "invoice_date"]
    invoices = materialize(invoices.select("invoice_id", *keys, "days_to_payment"))
    version_starts = versions.selectExpr(
        "vendor_id",
        "valid_from AS invoice_date",
        "struct(version_no, gstin, gstin_valid, payment_terms_days) AS version",
    )
    invoice_dates = (
        invoices.select(*keys).dropna().distinct().withColumn("is_billed", lit(True))
    )
    fill_window = Window.partitionBy("vendor_id").orderBy(
        asc_nulls_first("invoice_date")
    )
    daily_versions = (
        union_by_name(version_starts, invoice_dates)
        .withColumn("version", F.max("version").over(fill_window))
        .filter("is_billed")
        .select(*keys, "version")
    )
    terms_days = coalesce("version.payment_terms_days", lit(policy.late_after_days))
    is_late = coalesce(col("days_to_payment") > terms_days, lit(False))
    return join_dimension(invoices, daily_versions, *keys).select(
        "invoice_id", *keys, "version.*", is_late.alias("is_late_by_terms")
    )


def _to_history_records(df: DataFrame) -> DataFrame:
    return df.filter("vendor_id IS NOT NULL").select(
        *RECORD_KEY, "change_no", *TRACKED_COLUMNS
    )
