"""Audit checks on the clean tables: arithmetic errors, checksum failures, duplicates, outliers and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from procurelens.functions.gstin import compute_check_character
from procurelens.functions.numbers import decimal_literal, total
from procurelens.operators.keyed import join_dimension, union_by_name
from procurelens.operators.ordering import (
    compute_exact_medians,
    top_n_per_group,
    line_block,
    with_previous_value,
)
from procurelens.sources.checkpoints import materialize

# Tolerance for floating-point error when comparing summed quantities.
_QUANTITY_TOLERANCE = 1e-6


def find_arithmetic_errors(invoices: DataFrame, tolerance: float = 1) -> DataFrame:
    """Return one row per invoice and failed check: `gst` (taxable amount times rate) or `total` (taxable plus GST)."""
    # Rupees times a percentage gives paise. No single decimal type fits every rate, so large rates use a lower scale.
    gst_paise_sql = """coalesce(round(taxable_amount * try_cast(gst_rate AS decimal(19,15))),
                        round(taxable_amount * try_cast(gst_rate AS decimal(19,3))))"""
    checks_sql = f"""stack(2, 'gst', gst_amount, cast({gst_paise_sql} * 0.01 AS decimal(36,2)),
                          'total', total_amount, cast(taxable_amount + gst_amount AS decimal(36,2)))
                 AS (check_name, booked_amount, expected_amount)"""
    return (
        invoices.selectExpr("invoice_id", "vendor_id", checks_sql)
        .withColumn("difference", expr("booked_amount - expected_amount"))
        .filter(F.abs("difference") > decimal_literal(tolerance))
    )


def find_checksum_failures(vendors: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return well-formed GSTINs with an invalid check character, and the tax credit claimed under each."""
    failures = (
        vendors.filter("gstin_valid")
        .select(
            "vendor_id",
            "gstin",
            compute_check_character(col("gstin")).alias("expected_check"),
        )
        .filter("right(gstin, 1) != expected_check")
    )
    claims = invoices.groupBy("vendor_id").agg(
        count("*").alias("invoices"), F.sum("gst_amount").alias("gst")
    )
    return failures.join(claims, "vendor_id", "left").selectExpr(
        *failures.columns,
        "coalesce(invoices, 0) AS invoice_count",
        "coalesce(gst, 0) AS itc_claimed",
    )


def find_duplicate_invoices(invoices: DataFrame, max_days_apart: int = 30) -> DataFrame:
    """Return invoices within `max_days_apart` of an earlier one with the same vendor, purchase order and positive total."""
    candidates = invoices.dropna(
        subset=["invoice_id", "vendor_id", "po_number", "invoice_date"]
    ).filter("total_amount > 0")
    with_previous = with_previous_value(
        candidates,
        expr(
            "struct(invoice_date, line_no, invoice_id, payment_date IS NOT NULL AS is_paid)"
        ),
        within=["vendor_id", "po_number", "total_amount"],
        slice_by=struct("invoice_date", line_block()),
    )
    return with_previous.selectExpr(
        "invoice_id",
        "previous.invoice_id AS earlier_invoice_id",
        "vendor_id",
        "po_number",
        "total_amount",
        "datediff(invoice_date, previous.invoice_date) AS days_apart",
        "payment_date IS NOT NULL AND previous.is_paid AS both_paid",
    ).filter(col("days_apart") <= max_days_apart)


def find_amount_outliers(
    invoices: DataFrame, max_deviations: float = 10, min_invoices: int = 10
) -> DataFrame:
    """Return invoices whose total is over `max_deviations` median absolute deviations from their vendor's median.

    Only positive totals are considered. Vendors with fewer than `min_invoices` of them, or with a median
    absolute deviation (MAD) of zero, are skipped.
    """
    candidates = invoices.filter("vendor_id IS NOT NULL AND total_amount > 0")
    candidates = materialize(
        candidates.select("invoice_id", "vendor_id", "total_amount")
    )
    amount_counts = candidates.groupBy("vendor_id", "total_amount").count()
    medians = materialize(
        compute_exact_medians(amount_counts, "vendor_id", col("total_amount"))
        .filter(col("row_count") >= min_invoices)
        .selectExpr("vendor_id", "median AS median_amount")
    )
    abs_deviation = expr("abs(total_amount - median_amount)")
    vendor_mads = (
        compute_exact_medians(
            join_dimension(amount_counts, medians, "vendor_id", how="inner"),
            "vendor_id",
            abs_deviation,
        )
        .filter("median > 0")
        .selectExpr("vendor_id", "median AS median_deviation")
    )
    with_stats = join_dimension(
        candidates, medians.join(vendor_mads, "vendor_id"), "vendor_id", how="inner"
    )
    return with_stats.filter(
        abs_deviation > col("median_deviation") * decimal_literal(max_deviations)
    )


def compute_benford_deviations(
    invoices: DataFrame, vendors: DataFrame, min_invoices: int = 100
) -> DataFrame:
    """Compare invoice totals with Benford's law, returning one row per category and first significant digit.

    Fabricated or split amounts show up as a digit with a large `z_score`. The score is unreliable for categories
    flagged `is_small_sample`, which have fewer than `min_invoices` usable totals. Totals of any magnitude and sign
    are included. Zero and null totals have no significant digit and are counted per category in `without_digit`.
    """
    leading_digit = expr("int(left(string(floor(abs(total_amount) * 100)), 1))").alias(
        "digit"
    )
    counts = (
        invoices.groupBy("vendor_id", leading_digit)
        .count()
        .join(vendors.select("vendor_id", "category"), "vendor_id", "left")
        .groupBy("category")
        .agg(
            F.sum("count").alias("all_invoices"),
            total("count", where=col("digit") > 0).alias("all_digits"),
            array(
                *(total("count", where=col("digit") == n) for n in range(1, 10))
            ).alias("per_digit"),
        )
    )
    return counts.selectExpr(
        "*", "posexplode(per_digit) AS (place, invoice_count)"
    ).selectExpr(
        "category",
        "place + 1 AS digit",
        "invoice_count",
        "try_divide(invoice_count, all_digits) AS share",
        "log10(1 + 1 / digit) AS expected_share",
        "(share - expected_share) * sqrt(all_digits / (expected_share * (1 - expected_share))) AS z_score",
        f"all_digits < {min_invoices:d} AS is_small_sample",
        "all_invoices - all_digits AS without_digit",
    )


def match_purchase_orders(invoices: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return billed and received totals with a `match_status` for each vendor and purchase order.

    The tables are unioned and aggregated once to avoid join fan-out on orders with several invoices and receipts.
    """
    po_keys = ["vendor_id", "po_number"]
    combined = union_by_name(
        invoices.selectExpr(*po_keys, "total_amount", "true AS is_invoice"),
        deliveries.selectExpr(
            *po_keys,
            "quantity_ordered",
            "quantity_delivered",
            "actual_date",
            "true AS is_receipt",
        ),
    )
    status_sql = f"""CASE WHEN invoice_count = 0 THEN 'Not billed'
                      WHEN delivery_count = 0 THEN 'No receipt'
                      WHEN arrivals = 0 THEN 'Undelivered'
                      WHEN quantity_ordered - quantity_delivered > {_QUANTITY_TOLERANCE} THEN 'Short'
                      ELSE 'Complete' END"""
    return (
        combined.dropna(subset=po_keys)
        .groupBy(*po_keys)
        .agg(
            count("is_invoice").alias("invoice_count"),
            total("total_amount").alias("billed_amount"),
            count("is_receipt").alias("delivery_count"),
            total("quantity_ordered").alias("quantity_ordered"),
            total("quantity_delivered").alias("quantity_delivered"),
            count("actual_date").alias("arrivals"),
        )
        .withColumn("match_status", expr(status_sql))
        .drop("arrivals")
    )


def stratified_sample(
    recon: DataFrame, per_status: int = 200, seed: int = 0
) -> DataFrame:
    """Return a random sample of `per_status` invoices from each reconciliation status, with sampling weights.

    Invoices with the lowest seeded hash of their id are selected, so the sample is reproducible regardless
    of partitioning or row order. There are only four statuses, so the stratum sizes can be broadcast.
    """
    output_cols = [
        "invoice_id",
        "vendor_id",
        "recon_status",
        "gst_amount",
        "itc_risk_amount",
    ]
    population = materialize(
        recon.filter("invoice_id IS NOT NULL").select(*output_cols)
    )
    strata = population.groupBy("recon_status").agg(count("*").alias("stratum_size"))
    hash_order = [xxhash64(lit(seed), "invoice_id"), "invoice_id"]
    weight = col("stratum_size") / least("stratum_size", lit(per_status))
    return (
        top_n_per_group(
            population, per_status, "draw", hash_order, within=["recon_status"]
        )
        .join(broadcast(strata), "recon_status")
        .select(*output_cols, "stratum_size", weight.alias("sample_weight"))
    )
