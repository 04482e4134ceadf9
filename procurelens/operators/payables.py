"""Accounts payable balances and payment timeliness. An invoice is open until it has a payment date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from procurelens.functions.numbers import total
from procurelens.functions.periods import filing_due_date
from procurelens.operators.reconciliation import (
    MISSING,
    classify_invoices,
    has_status,
    with_filing,
    with_vendor,
)
from procurelens.operators.timelines import compute_daily_balances
from procurelens.policy import DEFAULT_POLICY, Policy


def compute_aging(invoices: DataFrame, as_of: date) -> DataFrame:
    """Split each vendor's open amount into aging buckets by days overdue on `as_of`."""
    days_overdue = datediff(lit(as_of), "due_date")
    aging_buckets = {
        "not_due": days_overdue < 0,
        "overdue_0_30": days_overdue.between(0, 30),
        "overdue_31_60": days_overdue.between(31, 60),
        "overdue_61_90": days_overdue.between(61, 90),
        "overdue_over_90": days_overdue > 90,
        "no_due_date": days_overdue.isNull(),
    }
    return (
        invoices.filter("payment_date IS NULL")
        .groupBy("vendor_id")
        .agg(
            count("*").alias("open_count"),
            total("total_amount").alias("open_amount"),
            *(
                total("total_amount", where=condition).alias(bucket)
                for bucket, condition in aging_buckets.items()
            ),
        )
    )


def daily_open_payables(
    invoices: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the daily count and amount of open invoices, and of the overdue subset, over a date range."""
    overdue_from = when(isnotnull("due_date"), greatest("invoice_date", "due_date"))
    intervals = (
        invoices.filter("invoice_date IS NOT NULL")
        .withColumn("overdue_from", overdue_from)
        .selectExpr(
            "stack(2, invoice_date, false, overdue_from, true) AS (starts, overdue)",
            "payment_date AS ends",
            "total_amount",
        )
        .filter("starts IS NOT NULL AND (ends IS NULL OR starts < ends)")
    )
    deltas = intervals.selectExpr(
        "overdue",
        "stack(2, starts, 1, total_amount, ends, -1, -total_amount) AS (day, invoices, amount)",
    ).selectExpr(
        "day",
        "if(overdue, 0, invoices) AS open_count",
        "if(overdue, 0, amount) AS open_amount",
        "if(overdue, invoices, 0) AS overdue_count",
        "if(overdue, amount, 0) AS overdue_amount",
    )
    balances = compute_daily_balances(deltas, deltas.columns[1:], start_date, end_date)
    return balances.withColumnRenamed("day", "balance_date")


def find_payment_holds(
    invoices: DataFrame,
    filings: DataFrame,
    vendors: DataFrame,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find open invoices whose GST should be withheld until the supplier resolves the input tax credit risk.

    An unfiled invoice is held only once its filing is overdue. A hold never exceeds the invoice total.
    """
    unpaid = invoices.filter(
        "payment_date IS NULL AND gst_amount > 0 AND total_amount > 0"
    )
    within_filing_deadline = coalesce(
        filing_due_date("invoice_date") >= lit(as_of), lit(False)
    )
    hold_amount = least("itc_risk_amount", "total_amount")
    return (
        classify_invoices(with_vendor(with_filing(unpaid, filings), vendors), policy)
        .filter((hold_amount > 0) & ~(has_status(MISSING) & within_filing_deadline))
        .select(
            "invoice_id",
            "vendor_id",
            "due_date",
            "recon_status",
            hold_amount.alias("hold_amount"),
            (col("total_amount") - hold_amount).alias("pay_amount"),
        )
    )


def count_late_payments_by_terms(
    invoices: DataFrame, vendors: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count late payments per vendor, against both the policy's flat limit and the vendor's payment terms.

    Vendors with unknown terms default to the flat limit.
    """
    days_to_payment = col("days_to_payment")
    flat_limit = lit(policy.late_after_days)
    days_over_terms = days_to_payment - col("terms_days").cast("long")
    late_count = total("invoices", where=days_over_terms > 0)
    total_days_late = total(
        days_over_terms * col("invoices"), where=days_over_terms > 0
    )
    return (
        _payment_day_counts(invoices, vendors)
        .withColumn("terms_days", coalesce("payment_terms_days", flat_limit))
        .groupBy("vendor_id", "terms_days")
        .agg(
            F.sum("invoices").alias("paid_count"),
            total("invoices", where=days_to_payment > flat_limit).alias(
                "late_flat_count"
            ),
            late_count.alias("late_by_terms_count"),
            try_divide(total_days_late, late_count).alias("avg_days_over_terms"),
        )
    )


def compute_payment_day_quantiles(
    invoices: DataFrame, vendors: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of days to payment for the paid invoices in each category.

    Days are integers in a narrow range, so a histogram is as compact as a quantile sketch
    and gives exact results.
    """
    category_window = Window.partitionBy("category")
    paid_count = F.sum(F.sum("invoices"))
    cumulative_counts = (
        _payment_day_counts(invoices, vendors)
        .groupBy("category", "days_to_payment")
        .agg(
            paid_count.over(category_window.orderBy("days_to_payment")).alias("so_far"),
            paid_count.over(category_window).alias("paid_count"),
        )
    )
    quantile_template = "min(days_to_payment) FILTER (WHERE 100 * so_far >= {0:d} * paid_count) AS p{0:d}_days"
    return cumulative_counts.groupBy("category", "paid_count").agg(
        *(expr(quantile_template.format(pct)) for pct in percentiles)
    )


def _payment_day_counts(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    return (
        invoices.filter("days_to_payment IS NOT NULL")
        .groupBy("vendor_id", "days_to_payment")
        .agg(count("*").alias("invoices"))
        .join(
            vendors.select("vendor_id", "category", "payment_terms_days"),
            "vendor_id",
            "left",
        )
    )
