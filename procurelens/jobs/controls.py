"""Control totals for reconciling a run's stored tables against the source system or another run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from procurelens.jobs.running import run_concurrently
from procurelens.operators.keyed import union_by_name
from procurelens.sources import tables
from procurelens.sources.store import TableStore

CONTROL_TOTALS = {
    tables.VENDORS: "count_if(gstin_valid)",
    tables.INVOICES: "sum(total_amount)",
    tables.GSTR2A: "sum(gst_amount)",
    tables.DELIVERIES: "count_if(on_time)",
    tables.SCORECARD: "sum(cast(composite_score AS decimal(4,1)))",
    tables.GST_RECON: "sum(itc_risk_amount)",
    tables.ITC_SUMMARY: "sum(itc_claimed)",
    tables.RISK_FLAGS: "count_if(severity = 'High')",
}


def compute_control_totals(store: TableStore) -> DataFrame:
    """Compute the `row_count` and `control_total` of each of the eight core tables in the store."""

    def summarize_table(table: tables.Table) -> DataFrame:
        return store.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"double(coalesce({CONTROL_TOTALS[table]}, 0)) AS control_total",
        )

    return union_by_name(
        *run_concurrently(
            store.spark, (partial(summarize_table, table) for table in CONTROL_TOTALS)
        )
    )
