"""Rank invoices for fraud review by an unsupervised anomaly score.

Each invoice gets several signals that are 0 in the normal case. A signal's surprisal is the negative
log of the fraction of invoices on which it is at least as strong, and the score is the sum of the
surprisals (after Li et al., "ECOD", 2022). This needs no labels, puts the signals on a common scale,
down-weights errors that are common in the dataset, and shows which signal contributed most.
"""

from __future__ import annotations

import math
import sys
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    expr,
    greatest,
    least,
    lit,
    log1p,
    log2,
    nullifzero,
    posexplode,
    when,
)

from procurelens.functions.periods import filing_due_date
from procurelens.operators.keyed import join_dimension
from procurelens.operators.ordering import add_row_number
from procurelens.operators.reconciliation import with_filing
from procurelens.sources.checkpoints import materialize, materialize_as_parquet

# SQL expression for each signal's strength, scaled so that a difference of 1 is meaningful.
SIGNALS = {
    "unusual_amount": "4 * abs(log_amount - usual_log_amount) / log_amount_spread - 4",
    "wrong_total": "log2(abs(total_amount - taxable_amount - gst_amount))",
    "wrong_gst": "log2(abs(gst_amount - taxable_amount * gst_rate / 100))",
    "paid_early": "20 * (usual_days - days_to_payment) / greatest(usual_days, 10) - 4",
    "billed_before_onboarding": "log2(2 * datediff(onboarded_date, invoice_date))",
    "not_filed": "if(is_filing_due AND gst_2a_amount IS NULL, 1 + 20 * filed_share, 0)",
    "filed_differently": "log2(100 * try_divide(abs(gst_amount - gst_2a_amount), abs(gst_amount)))",
    "not_received": "20 * (1 - coalesce(received_share, 0))",
    "billed_again": "like_bills - 1",
}
# Levels are linear up to this strength and logarithmic above it, which keeps cardinality low without a cap.
_LINEAR_LEVELS, _LEVELS_PER_DOUBLING = 32, 16


def score_invoices(
    invoices: DataFrame,
    filings: DataFrame,
    vendors: DataFrame,
    deliveries: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return every invoice with its `anomaly_rank`, `anomaly_score`, `main_reason` and per-signal surprisals."""
    output_cols = ["invoice_id", "vendor_id", "invoice_date", "total_amount"]
    strengths = (coalesce(expr(signal), lit(0)) for signal in SIGNALS.values())
    levels = array(*(_bucketize_strength(strength) for strength in strengths))
    enriched = _enrich_invoices(invoices, filings, vendors, deliveries, as_of)
    bucketized = materialize(enriched.select(*output_cols, levels.alias("levels")))
    max_surprisal = nullifzero(greatest(*SIGNALS))
    scored = bucketized.select(*output_cols, *_compute_surprisals(bucketized)).select(
        *output_cols,
        expr(" + ".join(SIGNALS)).alias("anomaly_score"),
        coalesce(*(when(col(name) == max_surprisal, name) for name in SIGNALS)).alias(
            "main_reason"
        ),
        *SIGNALS,
    )
    sort_order = [
        desc("anomaly_score"),
        desc_nulls_last("total_amount"),
        asc_nulls_last("invoice_id"),
    ]
    return add_row_number(scored, "anomaly_rank", sort_order)


def _enrich_invoices(
    invoices: DataFrame,
    filings: DataFrame,
    vendors: DataFrame,
    deliveries: DataFrame,
    as_of: date,
) -> DataFrame:
    """Join each invoice to its filing, vendor statistics and purchase order aggregates."""
    po_keys = ["vendor_id", "po_number"]
    amount_cols = [
        "taxable_amount",
        "gst_rate",
        "gst_amount",
        "total_amount",
        "gst_2a_amount",
    ]
    invoice_facts = materialize_as_parquet(
        with_filing(invoices, filings).select(
            "invoice_id",
            *po_keys,
            *amount_cols,
            "invoice_date",
            "days_to_payment",
            log1p(F.abs("total_amount")).alias("log_amount"),
            (filing_due_date("invoice_date") < lit(as_of)).alias("is_filing_due"),
        )
    )
    vendor_stats = (
        invoice_facts.groupBy("vendor_id")
        .agg(
            avg("log_amount").alias("usual_log_amount"),
            expr(
                "sqrt(var_pop(log_amount) + try_divide(1, count(log_amount))) AS log_amount_spread"
            ),
            avg("days_to_payment").alias("usual_days"),
            expr(
                "avg(if(is_filing_due, int(gst_2a_amount IS NOT NULL), NULL)) AS filed_share"
            ),
        )
        .join(vendors.select("vendor_id", "onboarded_date"), "vendor_id", "left")
    )
    received_share_sql = "coalesce(try_divide(sum(quantity_delivered), sum(quantity_ordered)), sign(count(actual_date)))"
    receipts = deliveries.groupBy(*po_keys).agg(
        expr(received_share_sql).alias("received_share")
    )
    duplicates = (
        invoice_facts.groupBy(*po_keys, "total_amount")
        .agg(F.count("*").alias("like_bills"))
        .filter("like_bills > 1")
    )
    with_po_stats = join_dimension(
        join_dimension(invoice_facts, receipts, *po_keys),
        duplicates,
        *po_keys,
        "total_amount",
    )
    return join_dimension(with_po_stats, vendor_stats, "vendor_id")


def _bucketize_strength(strength: Column) -> Column:
    strength = least(
        greatest(strength.cast("double"), lit(0.0)), lit(sys.float_info.max)
    )
    log_levels = _LEVELS_PER_DOUBLING * log2(
        greatest(strength / _LINEAR_LEVELS, lit(1.0))
    )
    return (least(strength, lit(_LINEAR_LEVELS)) + log_levels).cast("int")


def _compute_surprisals(bucketized: DataFrame) -> list[Column]:
    """Return one surprisal column per signal, using a lookup table built from the histogram of its levels."""
    histograms = [{} for _ in SIGNALS]
    for signal_index, level, count in (
        bucketized.select(posexplode("levels")).groupBy("pos", "col").count().collect()
    ):
        histograms[signal_index][level] = count
    columns = []
    for signal_index, (name, histogram) in enumerate(zip(SIGNALS, histograms)):
        reversed_counts = (
            histogram.get(level, 0)
            for level in range(max(histogram, default=0), -1, -1)
        )
        tail_counts = [max(count, 1) for count in accumulate(reversed_counts)][::-1]
        surprisals = (math.log(tail_counts[0] / count) for count in tail_counts)
        columns.append(
            expr(
                f"array({', '.join(f'{value!r}D' for value in surprisals)})[levels[{signal_index}]] AS {name}"
            )
        )
    return columns
