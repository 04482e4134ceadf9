"""Streaming job that reconciles invoices and filings arriving on separate streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from procurelens.operators.keyed import union_by_name
from procurelens.operators.patches import to_upsert_patch
from procurelens.operators.reconciliation import classify_invoices, with_vendor
from procurelens.policy import DEFAULT_POLICY, Policy
from procurelens.sources.feeds import GSTR2A, INVOICES
from procurelens.sources.store import TableStore
from procurelens.sources.tables import LIVE_GST_RECON, VENDORS
from procurelens.streaming.batches import FileStreamSource, start


def reconcile_continuously(
    store: TableStore,
    invoice_inbox: FileStreamSource,
    filing_inbox: FileStreamSource,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Classify each invoice in `live_gst_recon` on arrival, and reclassify it when its filing arrives.

    A stream-stream outer join would not emit an unmatched invoice until the watermark passed. Instead, both streams
    feed one aggregation, which keeps the first invoice and first filing per invoice number in state indefinitely.
    """
    invoice_stream = INVOICES.typed(
        invoice_inbox.read(store.spark, INVOICES.raw_schema)
    ).select(
        "invoice_id",
        struct("line_no", "vendor_id", "invoice_date", "gst_amount").alias("booked"),
    )
    filing_stream = GSTR2A.typed(
        filing_inbox.read(store.spark, GSTR2A.raw_schema)
    ).selectExpr(
        "invoice_number AS invoice_id",
        "struct(line_no, gst_amount AS gst_2a_amount) AS filed",
    )
    first_records = (
        union_by_name(invoice_stream, filing_stream.filter("invoice_id IS NOT NULL"))
        .groupBy("invoice_id")
        .agg(F.min("booked").alias("booked"), F.min("filed").alias("filed"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        invoices = batch_df.filter("booked IS NOT NULL").select(
            "invoice_id", "booked.*", "filed.gst_2a_amount"
        )
        reconciled_df = classify_invoices(
            with_vendor(invoices, store.read(VENDORS)), policy
        )
        output_df = reconciled_df.select(
            *invoices.columns, "recon_status", "itc_risk_amount"
        ).drop("line_no")
        store.upsert(LIVE_GST_RECON, to_upsert_patch(output_df), batch_id)

    return start(first_records, store, LIVE_GST_RECON, write_batch, every)
