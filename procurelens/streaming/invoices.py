"""Streaming jobs for invoice exports: ingestion, weekly spend, and alerts on input tax credit (ITC) at risk.

Files must arrive in `line_no` order. As in a batch run, rows are deduplicated by invoice id, keeping the first.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from procurelens.functions.numbers import decimal_literal, total
from procurelens.operators.cleaning import with_payment_metrics
from procurelens.operators.keyed import join_dimension
from procurelens.operators.ordering import line_block, add_running_totals
from procurelens.operators.patches import to_upsert_patch
from procurelens.operators.reconciliation import (
    classify_invoices,
    with_filing,
    with_vendor,
)
from procurelens.policy import DEFAULT_POLICY, Policy
from procurelens.sources.checkpoints import materialize_as_parquet, new_working_folder
from procurelens.sources.feeds import INVOICES
from procurelens.sources.store import TableStore
from procurelens.sources.tables import (
    GSTR2A,
    ITC_ALERTS,
    ITC_RUNNING_TOTALS,
    LIVE_INVOICES,
    VENDORS,
    WEEKLY_SPEND,
)
from procurelens.streaming.batches import (
    FileStreamSource,
    add_to_stored_totals,
    get_first_seen_rows,
    start,
    track_key_counts,
)

_RUNNING_TOTALS_SCHEMA = "vendor_id string, invoices_seen bigint, itc_at_risk decimal(28,2), is_alerted boolean"


def ingest_invoices(
    store: TableStore,
    inbox: FileStreamSource,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Clean each new invoice and append it to `live_invoices`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(
            LIVE_INVOICES,
            with_payment_metrics(
                get_first_seen_rows(batch_df, INVOICES.key), as_of, policy
            ),
            batch_id,
        )

    return start(
        _read_invoice_stream(store, inbox, *INVOICES.columns),
        store,
        LIVE_INVOICES,
        write_batch,
        every,
    )


def track_weekly_spend(
    store: TableStore, inbox: FileStreamSource, every: str | None = None
) -> StreamingQuery:
    """Maintain `weekly_spend` by week (Monday to Sunday) and category, looked up in the stored vendors table.

    Late-arriving invoices are counted in the week of their invoice date.
    """
    scratch_folder = new_working_folder(store.spark, "batch")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        vendor_spend = (
            get_first_seen_rows(batch_df, INVOICES.key)
            .filter("invoice_date IS NOT NULL")
            .groupBy("vendor_id", trunc("invoice_date", "week").alias("week_start"))
            .agg(
                count("*").alias("invoice_count"),
                total("total_amount").alias("spend"),
                total("gst_amount").alias("itc_claimed"),
            )
        )
        deltas = vendor_spend.join(
            store.read(VENDORS).select("vendor_id", "category"), "vendor_id", "left"
        ).select(*WEEKLY_SPEND.key, "invoice_count", "spend", "itc_claimed")
        store.upsert(
            WEEKLY_SPEND,
            to_upsert_patch(
                add_to_stored_totals(
                    store, WEEKLY_SPEND, deltas, batch_id, scratch_folder
                )
            ),
            batch_id,
        )

    invoice_stream = _read_invoice_stream(
        store,
        inbox,
        "invoice_id",
        "vendor_id",
        "invoice_date",
        "total_amount",
        "gst_amount",
    )
    return start(invoice_stream, store, WEEKLY_SPEND, write_batch, every)


def alert_on_itc_at_risk(
    store: TableStore,
    inbox: FileStreamSource,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Append a row to `itc_alerts` for the first invoice that takes a vendor's ITC at risk over the threshold.

    Invoices are reconciled against the stored vendors and filings. Each vendor triggers at most one alert, even if
    credit notes bring it back under the threshold, so its later invoices are filtered out before reconciliation.
    """
    scratch_folder = new_working_folder(store.spark, "batch")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_invoices = materialize_as_parquet(
            get_first_seen_rows(batch_df, INVOICES.key).filter("vendor_id IS NOT NULL"),
            f"{scratch_folder}/new",
        )
        prior_totals = store.spark.createDataFrame([], _RUNNING_TOTALS_SCHEMA).limit(0)
        if store.exists(ITC_RUNNING_TOTALS, before=batch_id):
            prior_totals = store.read(ITC_RUNNING_TOTALS, before=batch_id)
        prior_totals, vendors = (
            df.join(new_invoices, "vendor_id", "left_semi")
            for df in (prior_totals, store.read(VENDORS))
        )
        filings = store.read(GSTR2A).join(
            new_invoices, expr("invoice_number = invoice_id"), "left_semi"
        )
        unalerted_invoices = join_dimension(
            new_invoices, prior_totals, "vendor_id"
        ).filter("is_alerted IS NOT TRUE")
        invoice_risks = classify_invoices(
            with_vendor(with_filing(unalerted_invoices, filings), vendors), policy
        ).selectExpr(
            "vendor_id",
            "line_no",
            "invoice_id",
            "invoices_seen",
            "itc_at_risk",
            "coalesce(itc_risk_amount, 0) AS risk",
        )
        totals = _update_running_totals(
            materialize_as_parquet(invoice_risks, f"{scratch_folder}/risks"),
            policy.max_itc_at_risk,
        )
        totals = materialize_as_parquet(totals, f"{scratch_folder}/totals")
        store.append(
            ITC_ALERTS,
            totals.filter("alert IS NOT NULL").select("vendor_id", "alert.*"),
            batch_id,
        )
        store.upsert(
            ITC_RUNNING_TOTALS, to_upsert_patch(totals.drop("alert")), batch_id
        )

    invoice_stream = _read_invoice_stream(
        store, inbox, "invoice_id", "vendor_id", "gst_amount"
    )
    return start(invoice_stream, store, ITC_ALERTS, write_batch, every)


def _update_running_totals(invoice_risks: DataFrame, threshold: float) -> DataFrame:
    """Return updated totals for each vendor in a batch, with an `alert` for its first threshold breach, if any.

    Each row of `invoice_risks` holds an invoice's `risk` and any totals that its vendor had before the batch.
    """
    increments = {"new_invoices": lit(1), "new_risk": col("risk")}
    running_totals = add_running_totals(
        invoice_risks, increments, ["line_no"], ["vendor_id"], slice_by=line_block()
    ).selectExpr(
        "vendor_id",
        "line_no",
        "invoice_id",
        "coalesce(invoices_seen, 0) + new_invoices AS invoices_seen",
        "cast(coalesce(itc_at_risk, 0) + new_risk AS decimal(28,2)) AS itc_at_risk",
    )
    exceeds_threshold = col("itc_at_risk") > decimal_literal(threshold)
    alert_details = struct("line_no", "invoice_id", "invoices_seen", "itc_at_risk")
    return running_totals.groupBy("vendor_id").agg(
        F.max("invoices_seen").alias("invoices_seen"),
        max_by("itc_at_risk", "invoices_seen").alias("itc_at_risk"),
        bool_or(exceeds_threshold).alias("is_alerted"),
        F.min(when(exceeds_threshold, alert_details)).alias("alert"),
    )


def _read_invoice_stream(
    store: TableStore, inbox: FileStreamSource, *columns: str
) -> DataFrame:
    invoices = INVOICES.typed(inbox.read(store.spark, INVOICES.raw_schema))
    return track_key_counts(invoices.select("line_no", *columns), INVOICES.key)
