"""Streaming job that maintains each vendor's unpaid balance from the invoice change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.streaming import StreamingQuery

from procurelens.functions.numbers import total
from procurelens.operators.cleaning import is_overdue
from procurelens.operators.keyed import union_by_name
from procurelens.operators.patches import to_upsert_patch, get_upserted_rows
from procurelens.sources import feeds
from procurelens.sources.checkpoints import materialize_as_parquet, new_working_folder
from procurelens.sources.store import TableStore
from procurelens.sources.tables import INVOICES, OPEN_INVOICES, OPEN_PAYABLES
from procurelens.streaming.batches import FileStreamSource, add_to_stored_totals, start

_PAYABLE_COLUMNS = ("vendor_id", "total_amount", "due_date", "payment_date")


def track_open_payables(
    store: TableStore, inbox: FileStreamSource, as_of: date, every: str | None = None
) -> StreamingQuery:
    """Maintain `open_payables`, initialized from the stored invoices. Vendors with no open invoices have no row.

    The state holds the latest change per invoice, so duplicate and stale changes have no effect.
    Overdue status is evaluated at `as_of`. If the stream resumes with a later date, the next batch refreshes it.
    """
    overdue_condition = is_overdue(as_of)
    invoice_columns = [
        "invoice_id",
        *_PAYABLE_COLUMNS,
        overdue_condition.alias("is_overdue"),
    ]
    is_first_run = not store.exists(OPEN_PAYABLES)
    if is_first_run:
        store.write(
            OPEN_INVOICES,
            store.read(INVOICES)
            .filter("payment_date IS NULL")
            .select(*invoice_columns),
        )
        initial_invoices = store.read(OPEN_INVOICES)
        store.write(
            OPEN_PAYABLES,
            _compute_balance_deltas(
                opened=initial_invoices, closed=initial_invoices.limit(0)
            ),
        )

    latest_changes = (
        feeds.INVOICES.typed(inbox.read(store.spark, feeds.INVOICES.change_schema))
        .filter("invoice_id IS NOT NULL")
        .groupBy("invoice_id")
        .agg(
            F.max(
                struct("changed_at", "change_no", "is_deleted", *_PAYABLE_COLUMNS)
            ).alias("newest")
        )
        .select("invoice_id", "newest.*")
        .select(
            *invoice_columns,
            expr("is_deleted OR payment_date IS NOT NULL AS is_deleted"),
        )
    )
    scratch_folder, overdue_refreshed = (
        new_working_folder(store.spark, "batch"),
        is_first_run,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal overdue_refreshed
        patch, stored_invoices = materialize_as_parquet(
            batch_df, f"{scratch_folder}/patch"
        ), store.read(OPEN_INVOICES, before=batch_id)
        if not overdue_refreshed:
            newly_overdue = stored_invoices.filter(
                col("is_overdue") != overdue_condition
            ).join(patch, "invoice_id", "left_anti")
            patch, overdue_refreshed = (
                union_by_name(
                    patch, to_upsert_patch(newly_overdue.select(*invoice_columns))
                ),
                True,
            )
        deltas = _compute_balance_deltas(
            opened=get_upserted_rows(patch),
            closed=stored_invoices.join(patch, "invoice_id", "left_semi"),
        )
        balances = add_to_stored_totals(
            store, OPEN_PAYABLES, deltas, batch_id, f"{scratch_folder}/moves"
        )
        store.upsert(
            OPEN_PAYABLES,
            balances.withColumn("is_deleted", expr("open_count = 0")),
            batch_id,
        )
        store.upsert(OPEN_INVOICES, patch, batch_id)

    return start(latest_changes, store, OPEN_PAYABLES, write_batch, every)


def _compute_balance_deltas(opened: DataFrame, closed: DataFrame) -> DataFrame:
    signed_entries = union_by_name(
        opened.selectExpr("vendor_id", "is_overdue", "1 AS invoices", "total_amount"),
        closed.selectExpr(
            "vendor_id", "is_overdue", "-1 AS invoices", "-total_amount AS total_amount"
        ),
    )
    overdue_condition = col("is_overdue")
    return signed_entries.groupBy("vendor_id").agg(
        total("invoices").alias("open_count"),
        total("total_amount").alias("open_amount"),
        total("invoices", where=overdue_condition).alias("overdue_count"),
        total("total_amount", where=overdue_condition).alias("overdue_amount"),
    )
