"""Read Parquet exports: `raw_<feed>.parquet` for raw rows and `<subject>_updates.parquet` for change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.sources.feeds import GSTR2A, INVOICES, VENDORS, Feed

_CHANGE_EXPORTS = {
    VENDORS: "vendor_updates",
    INVOICES: "invoice_updates",
    GSTR2A: "gstr2a_updates",
}


def read_export(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's raw rows. The schema is explicit, so no file is opened until the plan runs."""
    return spark.read.schema(feed.raw_schema).parquet(
        f"{folder}/raw_{feed.name}.parquet"
    )


def read_changes(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read the raw change records captured after a feed was exported."""
    return spark.read.parquet(f"{folder}/{_CHANGE_EXPORTS[feed]}.parquet")
