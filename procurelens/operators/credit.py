"""Input tax credit (ITC) reports for the tax team, built on the reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    expr,
    greatest,
    isnotnull,
    last_day,
    lit,
    trunc,
    when,
)

from procurelens.functions.numbers import total
from procurelens.functions.periods import claim_deadline, financial_year_start
from procurelens.operators.keyed import union_by_name
from procurelens.operators.reconciliation import (
    GSTIN_INVALID,
    MATCHED,
    MISMATCH,
    MISSING,
    classify_invoices,
    count_invoices,
    has_status,
    with_filing,
    with_vendor,
)
from procurelens.operators.timelines import compute_daily_balances
from procurelens.policy import DEFAULT_POLICY, Policy

# ITC must be reversed if the supplier is not paid within this many days of the invoice date.
PAYMENT_LIMIT_DAYS = 180


def build_monthly_statement(recon: DataFrame) -> DataFrame:
    """Summarize ITC per tax month: claimed, safe, at risk by cause, and at risk for the financial year to date."""
    monthly_totals = recon.groupBy(
        trunc("invoice_date", "month").alias("tax_month")
    ).agg(
        count_invoices(recon).alias("invoice_count"),
        total("gst_amount").alias("itc_claimed"),
        total("gst_amount", where=has_status(MATCHED)).alias("itc_safe"),
        total("itc_risk_amount", where=has_status(GSTIN_INVALID)).alias(
            "risk_invalid_gstin"
        ),
        total("itc_risk_amount", where=has_status(MISSING)).alias("risk_missing"),
        total("itc_risk_amount", where=has_status(MISMATCH)).alias("risk_mismatch"),
    )
    ytd_window = Window.partitionBy(financial_year_start("tax_month")).orderBy(
        "tax_month"
    )
    ytd_risk = expr("sum(risk_invalid_gstin + risk_missing + risk_mismatch)").over(
        ytd_window
    )
    return monthly_totals.withColumn(
        "risk_year_to_date", when(isnotnull("tax_month"), ytd_risk)
    )


def summarize_by_state_and_category(recon: DataFrame, vendors: DataFrame) -> DataFrame:
    """Aggregate spend and ITC by vendor state and category; `grain` distinguishes subtotals from null values.

    Invoices are pre-aggregated per vendor before being joined to the vendor master and rolled up to four grains.
    """
    measures = {
        "invoice_count": count_invoices(recon),
        "matched_count": count_invoices(recon, has_status(MATCHED)),
        "spend": F.sum("total_amount"),
        "itc_claimed": F.sum("gst_amount"),
        "itc_at_risk": F.sum("itc_risk_amount"),
    }
    grains_sql = """stack(4, 'state_category', state, category, 'state', state, NULL,
                         'category', NULL, category, 'total', NULL, NULL) AS (grain, state, category)"""
    stacked_totals = (
        recon.groupBy("vendor_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(vendors.select("vendor_id", "state", "category"), "vendor_id", "left")
        .selectExpr(grains_sql, *measures)
    )
    total_placeholder = recon.sparkSession.sql("SELECT 'total' AS grain")
    return (
        union_by_name(stacked_totals, total_placeholder)
        .groupBy("grain", "state", "category")
        .agg(*(total(name).alias(name) for name in measures))
    )


def compute_month_end_exposure(
    recon: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute point-in-time reconciliation totals at each month end, using only the filings made by then.

    An invoice is at risk from its invoice date. Once it has also been filed, it no longer counts as
    missing and, if the filing matches, is no longer at risk.
    """
    has_valid_gstin = ~has_status(GSTIN_INVALID)
    is_filed = (
        has_valid_gstin & ~has_status(MISSING) & isnotnull("supplier_filing_date")
    )
    filed_on = when(
        is_filed, last_day(greatest("invoice_date", "supplier_filing_date"))
    )
    cohorts = (
        recon.filter("invoice_date IS NOT NULL")
        .groupBy(
            last_day("invoice_date").alias("booked_on"), filed_on.alias("filed_on")
        )
        .agg(
            count_invoices(recon).alias("invoices"),
            count_invoices(recon, has_valid_gstin).alias("awaited"),
            count_invoices(recon, has_status(MATCHED)).alias("matched"),
            total("gst_amount").alias("gst"),
            total("gst_amount", where=has_status(MATCHED)).alias("matched_gst"),
        )
    )
    deltas = cohorts.selectExpr(
        """stack(2, booked_on, invoices, 0L, awaited, gst, filed_on, 0L, matched, -awaited, -matched_gst)
           AS (day, invoice_count, matched_count, missing_count, itc_at_risk)"""
    )
    balances = compute_daily_balances(deltas, deltas.columns[1:], start_date, end_date)
    return balances.filter("day = last_day(day)").withColumnRenamed("day", "month_end")


def find_non_payment_reversals(
    invoices: DataFrame,
    filings: DataFrame,
    vendors: DataFrame,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find matched invoices due for ITC reversal for non-payment by `as_of`, with the reclaim date if since paid.

    The payment limit filter is highly selective, so it is applied before any join.
    """
    as_of_col = lit(as_of)
    overdue = (
        invoices.withColumn(
            "reversal_date", date_add("invoice_date", PAYMENT_LIMIT_DAYS + 1)
        )
        .filter(
            "gst_amount > 0 AND (payment_date IS NULL OR payment_date >= reversal_date)"
        )
        .filter(col("reversal_date") <= as_of_col)
    )
    return (
        classify_invoices(with_vendor(with_filing(overdue, filings), vendors), policy)
        .filter(has_status(MATCHED))
        .select(
            "invoice_id",
            "vendor_id",
            "invoice_date",
            "reversal_date",
            col("gst_amount").alias("reversed_gst"),
            when(col("payment_date") <= as_of_col, col("payment_date")).alias(
                "reclaim_date"
            ),
        )
    )


def summarize_claim_deadlines(
    recon: DataFrame, as_of: date, urgent_days: int = 90
) -> DataFrame:
    """Summarize ITC at risk by vendor and claim deadline, after which unresolved credit lapses permanently.

    All unmatched invoices are included, so a vendor's rows sum to its ITC at risk: credit notes are netted,
    and invoices without a date are reported as `Undated` with a null deadline.
    """
    days_left = datediff("claim_deadline", lit(as_of))
    urgency = (
        when(days_left < 0, "Lapsed")
        .when(days_left <= urgent_days, "Urgent")
        .otherwise("Open")
    )
    return (
        recon.filter(~has_status(MATCHED))
        .groupBy("vendor_id", claim_deadline("invoice_date").alias("claim_deadline"))
        .agg(
            count_invoices(recon).alias("invoice_count"),
            total("itc_risk_amount").alias("itc_at_risk"),
        )
        .withColumns(
            {
                "days_left": days_left,
                "urgency": when(days_left.isNull(), "Undated").otherwise(urgency),
            }
        )
    )
