"""Income tax that a buyer must withhold on large purchases (TDS under section 194Q).

Withholding applies once a financial year's purchases from one seller, before GST, exceed a threshold. Sellers are
identified by tax account, so vendor records that are each below the threshold can exceed it in aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, when

from procurelens.functions.gstin import holder
from procurelens.functions.numbers import decimal_literal, total
from procurelens.functions.periods import financial_year_start

# The threshold (fifty lakh rupees) and the withholding rates on the excess, with and without a known tax account.
THRESHOLD = 5_000_000
RATE = 0.001
RATE_WITHOUT_TAX_ACCOUNT = 0.05


def compute_withholding_due(
    invoices: DataFrame, vendors: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the tax due for each seller and year above the threshold, with the date it was first exceeded.

    A vendor without a valid GSTIN has no known `tax_account` and is treated as a separate seller, keyed by
    `vendor_id`. The running total uses daily totals, so each seller-year partition has at most 366 rows.
    """
    tax_accounts = vendors.filter("gstin_valid").select(
        "vendor_id", holder(col("gstin")).alias("tax_account")
    )
    seller_year_keys = ["tax_account", "vendor_id", "year_start"]
    running_total = F.sum(F.sum("purchases")).over(
        Window.partitionBy(*seller_year_keys).orderBy("invoice_date")
    )
    ytd_purchases = (
        invoices.dropna(subset=["vendor_id", "invoice_date"])
        .groupBy("vendor_id", "invoice_date")
        .agg(total("taxable_amount").alias("purchases"))
        .join(tax_accounts, "vendor_id", "left")
        .withColumn("vendor_id", when(isnull("tax_account"), col("vendor_id")))
        .withColumn("year_start", financial_year_start("invoice_date"))
        .groupBy(*seller_year_keys, "invoice_date")
        .agg(running_total.alias("so_far"))
    )
    limit = decimal_literal(threshold)
    rate = when(
        isnull("tax_account"), decimal_literal(RATE_WITHOUT_TAX_ACCOUNT)
    ).otherwise(decimal_literal(RATE))
    return (
        ytd_purchases.groupBy(*seller_year_keys)
        .agg(
            max_by("so_far", "invoice_date").alias("purchases"),
            F.min(when(col("so_far") > limit, col("invoice_date"))).alias("passed_on"),
        )
        .filter(col("purchases") > limit)
        .withColumn("tax_to_withhold", F.round((col("purchases") - limit) * rate, 2))
    )
