"""Supplier filing analysis beyond the main reconciliation: two-way matching, amendments, open items and timeliness."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lead,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)

from procurelens.functions.gstin import normalize_gstin
from procurelens.functions.numbers import total
from procurelens.functions.periods import filing_due_date
from procurelens.functions.text import normalize_invoice_number
from procurelens.operators.keyed import keep_first, join_dimension, skew_join
from procurelens.operators.reconciliation import (
    MATCHED,
    MISMATCH,
    amounts_differ,
    classify_invoices,
    has_status,
    with_filing,
    with_vendor,
)
from procurelens.operators.scoring import is_filed_as_booked
from procurelens.policy import DEFAULT_POLICY, Policy
from procurelens.sources.checkpoints import materialize
from procurelens.sources.feeds import GSTR2A


class OpenItems(NamedTuple):
    """Invoices and filings left unmatched by invoice number, both with the supplier's `gstin`."""

    invoices: DataFrame
    filings: DataFrame


def find_match_rule_disagreements(
    recon: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find invoices that count as matched for the GST score or for the reconciliation, but not for both."""
    return (
        recon.withColumn("gst_matched", is_filed_as_booked(policy))
        .filter(col("gst_matched") != has_status(MATCHED))
        .select(
            "invoice_id",
            "vendor_id",
            "gst_amount",
            "gst_2a_amount",
            "gst_matched",
            "recon_status",
        )
    )


def reconcile_two_way(
    invoices: DataFrame,
    raw_filings: DataFrame,
    vendors: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Reconcile invoices and filings with a full outer join on supplier GSTIN and invoice number.

    Takes raw filings because cleaning keeps only one filing when two suppliers use the same invoice number.
    """
    join_keys = ["supplier_gstin", "invoice_number"]
    booked = with_vendor(invoices, vendors).selectExpr(
        "line_no AS book_line_no",
        "gstin AS supplier_gstin",
        "invoice_id AS invoice_number",
        "gst_amount AS booked_gst",
    )
    filed = keep_first(
        _normalize_supplier_gstin(GSTR2A.typed(raw_filings)), join_keys, ["line_no"]
    ).selectExpr("line_no AS filing_line_no", *join_keys, "gst_amount AS filed_gst")
    status = (
        when(isnull("filing_line_no"), "Books only")
        .when(isnull("book_line_no"), "GSTR-2A only")
        .when(isnull("booked_gst") | isnull("filed_gst"), "Amount Unknown")
        .when(amounts_differ(col("booked_gst"), col("filed_gst"), policy), MISMATCH)
        .otherwise(MATCHED)
    )
    return booked.join(filed, join_keys, "full").select(
        "book_line_no",
        "filing_line_no",
        *join_keys,
        "booked_gst",
        "filed_gst",
        status.alias("match_status"),
    )


def find_amendment_effects(
    invoices: DataFrame,
    raw_filings: DataFrame,
    vendors: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find invoices whose status would change if the supplier's last filing were used instead of its first.

    Takes raw filings because cleaning keeps only the first. A filing of the same number by another
    supplier is not an amendment. Only the few amended invoices are joined to the vendor master.
    """
    by_supplier = (
        _normalize_supplier_gstin(GSTR2A.typed(raw_filings))
        .groupBy(col("invoice_number").alias("invoice_id"), "supplier_gstin")
        .agg(
            F.min("line_no").alias("first_line"),
            min_by("gst_amount", "line_no").alias("first_filed_gst"),
            max_by("gst_amount", "line_no").alias("last_filed_gst"),
        )
    )
    amended = keep_first(by_supplier, ["invoice_id"], ["first_line"]).filter(
        "NOT first_filed_gst <=> last_filed_gst"
    )
    df = with_vendor(invoices.join(amended, "invoice_id"), vendors)
    for version in ("first", "last"):
        classified = classify_invoices(
            df.withColumn("gst_2a_amount", col(f"{version}_filed_gst")), policy
        )
        df = classified.withColumnsRenamed(
            {"recon_status": f"{version}_status", "itc_risk_amount": f"{version}_risk"}
        )
    return df.filter("first_status != last_status").selectExpr(
        "invoice_id",
        "vendor_id",
        "gst_amount",
        "first_filed_gst",
        "last_filed_gst",
        "first_status",
        "last_status",
        "last_risk - first_risk AS risk_change",
    )


def summarize_unclaimed_filings(
    invoices: DataFrame, filings: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Summarize filed ITC with no booked invoice per supplier GSTIN, with the vendor registered under that GSTIN."""
    unbooked = filings.join(
        invoices.selectExpr("invoice_id AS invoice_number"),
        "invoice_number",
        "left_anti",
    )
    totals = (
        _normalize_supplier_gstin(unbooked)
        .groupBy("supplier_gstin")
        .agg(
            count("*").alias("filing_count"),
            total("gst_amount").alias("unclaimed_gst"),
            F.min("invoice_date").alias("oldest_invoice_date"),
        )
    )
    vendor_lookup = vendors.groupBy(col("gstin").alias("supplier_gstin")).agg(
        F.min("vendor_id").alias("vendor_id")
    )
    return totals.join(vendor_lookup, "supplier_gstin", "left").select(
        "supplier_gstin",
        "vendor_id",
        "filing_count",
        "unclaimed_gst",
        "oldest_invoice_date",
    )


def find_open_items(
    invoices: DataFrame, filings: DataFrame, vendors: DataFrame
) -> OpenItems:
    """Find invoices and filings with no exact match on invoice number, using a single full outer join."""
    booked = invoices.filter("invoice_id IS NOT NULL").select(
        "invoice_id", struct("vendor_id", "invoice_date", "gst_amount").alias("booked")
    )
    filed = filings.filter("invoice_number IS NOT NULL").select(
        "invoice_number",
        struct("supplier_gstin", "invoice_date", "gst_amount").alias("filed"),
    )
    joined = booked.join(filed, expr("invoice_id = invoice_number"), "full")
    unmatched = materialize(
        joined.filter("invoice_id IS NULL OR invoice_number IS NULL")
    )
    open_invoices = unmatched.filter("invoice_id IS NOT NULL").select(
        "invoice_id", "booked.*"
    )
    open_filings = unmatched.filter("invoice_number IS NOT NULL").select(
        "invoice_number", "filed.*"
    )
    return OpenItems(
        join_dimension(
            open_invoices, vendors.select("vendor_id", "gstin"), "vendor_id"
        ),
        _normalize_supplier_gstin(open_filings).withColumnRenamed(
            "supplier_gstin", "gstin"
        ),
    )


def match_normalized_invoice_numbers(open_items: OpenItems) -> DataFrame:
    """Match each supplier's open invoices and filings whose numbers differ only in case, separators or zeros."""
    booked = open_items.invoices.withColumn(
        "canonical_number", normalize_invoice_number("invoice_id")
    )
    filed = open_items.filings.select(
        "gstin",
        "invoice_number",
        normalize_invoice_number("invoice_number").alias("canonical_number"),
        col("gst_amount").alias("filed_gst"),
    )
    join_inputs = (
        materialize(df.filter("canonical_number != ''")) for df in (booked, filed)
    )
    return skew_join(*join_inputs, "gstin", "canonical_number").selectExpr(
        "invoice_id",
        "invoice_number",
        "vendor_id",
        "canonical_number",
        "gst_amount AS booked_gst",
        "filed_gst",
    )


def summarize_filing_timeliness(filings: DataFrame) -> DataFrame:
    """Summarize late filings and the median and maximum invoice-to-filing lag in days per supplier GSTIN.

    The exact median is computed from a histogram of lags, whose size is bounded by the date range.
    """
    is_late = col("filing_date") > filing_due_date("invoice_date")
    lag_histogram = (
        filings.dropna(subset=["supplier_gstin", "invoice_date", "filing_date"])
        .groupBy(
            "supplier_gstin", datediff("filing_date", "invoice_date").alias("lag_days")
        )
        .agg(
            count("*").alias("filings"),
            count_if(is_late).alias("late"),
            total("gst_amount", where=is_late).alias("late_gst"),
        )
    )
    return (
        _normalize_supplier_gstin(lag_histogram)
        .groupBy("supplier_gstin")
        .agg(
            F.sum("filings").alias("filing_count"),
            F.sum("late").alias("late_count"),
            F.sum("late_gst").alias("late_gst"),
            expr("percentile(lag_days, 0.5, filings)").alias("median_lag_days"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )


def find_non_filing_streaks(
    invoices: DataFrame, filings: DataFrame, min_months: int = 2
) -> DataFrame:
    """Find streaks of months in which a vendor invoiced but filed nothing. Months without invoices are skipped."""
    vendor_months = (
        with_filing(invoices.dropna(subset=["vendor_id", "invoice_date"]), filings)
        .groupBy("vendor_id", trunc("invoice_date", "month").alias("month"))
        .agg(
            count("*").alias("invoices"),
            total("gst_amount").alias("gst"),
            expr("count(gst_2a_amount) > 0").alias("has_filing"),
        )
    )
    window = Window.partitionBy("vendor_id").orderBy("month")
    # Gaps and islands: all months in a streak share the same running count of filed months.
    streak_columns = {
        "streak": count_if("has_filing").over(window),
        "is_latest": lead("month").over(window).isNull(),
    }
    return (
        vendor_months.withColumns(streak_columns)
        .filter("NOT has_filing")
        .groupBy("vendor_id", "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").alias("lapsed_months"),
            F.sum("invoices").alias("invoice_count"),
            F.sum("gst").alias("unfiled_gst"),
            bool_or("is_latest").alias("is_ongoing"),
        )
        .filter(col("lapsed_months") >= min_months)
        .drop("streak")
    )


def _normalize_supplier_gstin(filings: DataFrame) -> DataFrame:
    return filings.withColumn("supplier_gstin", normalize_gstin(col("supplier_gstin")))
