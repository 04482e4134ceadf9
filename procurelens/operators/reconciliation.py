"""Reconciliation of the purchase register with GSTR-2A, the list of invoices that suppliers filed.

The buyer may reclaim an invoice's GST as input tax credit (ITC) only if the supplier has a valid
GSTIN and the filed amount is within tolerance. Otherwise the whole credit is at risk, not just the difference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    last_day,
    lit,
    when,
)

from procurelens.functions.numbers import decimal_literal, percent, round_score, total
from procurelens.operators.keyed import join_dimension
from procurelens.policy import DEFAULT_POLICY, Policy

# Reconciliation statuses in order of precedence; an invoice gets the first that applies.
GSTIN_INVALID = "GSTIN Invalid"
MISSING = "Missing in GSTR-2A"
MISMATCH = "Amount Mismatch"
MATCHED = "Matched"
STATUSES = (GSTIN_INVALID, MISSING, MISMATCH, MATCHED)

BOOK_COLUMNS = (
    "invoice_id",
    "vendor_id",
    "invoice_date",
    "gst_amount",
    "total_amount",
    "status",
)
VENDOR_COLUMNS = ("vendor_name", "gstin", "gstin_valid")
FILING_COLUMNS = ("gst_2a_amount", "filing_status", "supplier_filing_date")


def reconcile(
    invoices: DataFrame,
    filings: DataFrame,
    vendors: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per invoice with its vendor, filing, `recon_status` and `itc_risk_amount`.

    Filings are joined first, because freshly cleaned invoices and filings are both partitioned by
    invoice number already.
    """
    enriched = with_vendor(
        with_filing(invoices.select(*BOOK_COLUMNS), filings), vendors
    )
    return classify_invoices(
        enriched.select(*BOOK_COLUMNS, *VENDOR_COLUMNS, *FILING_COLUMNS), policy
    )


def reconcile_subtotals(
    invoices: DataFrame,
    filings: DataFrame,
    vendors: DataFrame,
    date_cols: Sequence[str],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate the reconciliation by vendor, status and the month end of each column in `date_cols`.

    Each row has an `invoice_count` and summed amounts under their original column names. Reports that need
    no finer grain can use this instead of `reconcile` to avoid shuffling individual invoices by vendor.
    """
    month_ends = (last_day(name).alias(name) for name in date_cols)
    subtotals = (
        with_filing(invoices.select(*BOOK_COLUMNS), filings)
        .groupBy(
            "vendor_id", _status_by_filing(policy).alias("recon_status"), *month_ends
        )
        .agg(
            count("*").alias("invoice_count"),
            *(F.sum(name).alias(name) for name in ("gst_amount", "total_amount")),
        )
    )
    return _with_recon_status(with_vendor(subtotals, vendors), col("recon_status"))


def count_invoices(recon: DataFrame, where: Column | None = None) -> Column:
    """Return an aggregate expression that counts invoices in the output of `reconcile` or `reconcile_subtotals`."""
    return total("invoice_count" if "invoice_count" in recon.columns else lit(1), where)


def with_filing(invoices: DataFrame, filings: DataFrame) -> DataFrame:
    """Left join filings on `invoice_id` = `invoice_number`, regardless of which supplier filed them."""
    filing_details = filings.selectExpr(
        "invoice_number AS invoice_id",
        "gst_amount AS gst_2a_amount",
        "filing_status",
        "filing_date AS supplier_filing_date",
    )
    return invoices.join(filing_details, "invoice_id", "left")


def with_vendor(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add the vendor's name and GSTIN, which are null for vendors missing from the vendor master."""
    return join_dimension(
        invoices.drop(*VENDOR_COLUMNS),
        vendors.select("vendor_id", *VENDOR_COLUMNS),
        "vendor_id",
    )


def classify_invoices(
    invoices: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add `recon_status` and `itc_risk_amount`. An unknown vendor does not count as an invalid GSTIN."""
    return _with_recon_status(invoices, _status_by_filing(policy))


def amounts_differ(
    booked: Column, filed: Column, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Check whether the difference exceeds the absolute tolerance or, if `booked` is positive, the relative one."""
    abs_diff = F.abs(booked - filed)
    return (abs_diff > decimal_literal(policy.mismatch_amount)) | (
        (booked > 0) & (abs_diff > booked * decimal_literal(policy.mismatch_ratio))
    )


def has_status(status: str) -> Column:
    """Check whether a reconciled invoice has the given status."""
    return col("recon_status") == status


def exposure_sort_order() -> list[Column]:
    """Return the sort order for reviewing reconciled invoices: largest ITC at risk first, then oldest."""
    return [
        desc_nulls_last("itc_risk_amount"),
        asc_nulls_last("invoice_date"),
        asc_nulls_last("invoice_id"),
    ]


def itc_summary(recon: DataFrame) -> DataFrame:
    """Compute ITC claimed, ITC at risk and match rate per invoiced vendor, including unknown vendors."""
    totals = recon.groupBy("vendor_id", "vendor_name").agg(
        count("*").alias("total_invoices"),
        F.sum("gst_amount").alias("itc_claimed"),
        F.sum("itc_risk_amount").alias("itc_at_risk"),
        count_if(has_status(MATCHED)).alias("matched_count"),
    )
    return _with_match_rate(totals)


def credit_measures(policy: Policy = DEFAULT_POLICY) -> list[Column]:
    """Return ITC aggregates over the output of `with_filing`, assuming the vendor's GSTIN is valid."""
    is_matched = _status_by_filing(policy) == MATCHED
    return [
        count("*").alias("invoice_count"),
        count_if(is_matched).alias("agreeing_count"),
        F.sum("gst_amount").alias("itc_claimed"),
        F.sum(_risk(is_matched)).alias("itc_unconfirmed"),
    ]


def itc_summary_from_totals(totals: DataFrame) -> DataFrame:
    """Compute `itc_summary` from per-vendor `credit_measures` joined with `VENDOR_COLUMNS`.

    GSTIN validity is the same for all of a vendor's invoices, so the vendor master can be joined after
    aggregation, which avoids shuffling individual invoices by vendor.
    """
    summary = totals.selectExpr(
        "vendor_id",
        "vendor_name",
        "invoice_count AS total_invoices",
        "itc_claimed",
        "if(NOT gstin_valid, itc_claimed, itc_unconfirmed) AS itc_at_risk",
        "if(NOT gstin_valid, 0, agreeing_count) AS matched_count",
    )
    return _with_match_rate(summary)


def _status_by_filing(policy: Policy) -> Column:
    booked = col("gst_amount")
    filed = col("gst_2a_amount")
    return (
        when(filed.isNull(), MISSING)
        .when(amounts_differ(booked, filed, policy), MISMATCH)
        .otherwise(MATCHED)
    )


def _with_recon_status(df: DataFrame, status_by_filing: Column) -> DataFrame:
    status = when(~col("gstin_valid"), GSTIN_INVALID).otherwise(status_by_filing)
    return df.withColumn("recon_status", status).withColumn(
        "itc_risk_amount", _risk(has_status(MATCHED))
    )


def _risk(is_matched: Column) -> Column:
    return when(is_matched, 0).otherwise(col("gst_amount"))


def _with_match_rate(summary: DataFrame) -> DataFrame:
    return summary.withColumn(
        "match_rate", round_score(percent(col("matched_count"), col("total_invoices")))
    )
