"""Shared streaming utilities: the file source, query startup and micro-batch helpers.

Each stream writes only the rows that a batch changed, under the batch id, and reads its own tables
as they were before that id. Batches are therefore idempotent: a replay after a restart rewrites the same rows.
No watermark is set, because invoices and filings must be processed however late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from procurelens.operators.keyed import union_by_name
from procurelens.operators.patches import filter_by_keys
from procurelens.session import temporary_settings
from procurelens.sources.checkpoints import materialize_as_parquet
from procurelens.sources.store import TableStore
from procurelens.sources.tables import Table

# State has one entry per invoice, so keep it on disk with RocksDB. Session settings override these defaults.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default Spark skips files a week older than the newest one, and moved or synced files keep their timestamps.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class FileStreamSource:
    """A landing folder of Parquet exports, read oldest first and up to `files_per_batch` at a time.

    All files are processed, regardless of modification time.
    """

    folder: str
    files_per_batch: int = 1000

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the folder as a streaming DataFrame."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": _MAX_FILE_AGE,
        }
        return spark.readStream.schema(schema).options(**options).parquet(self.folder)


def start(
    updates: DataFrame,
    store: TableStore,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start or resume the streaming query that maintains `table`, checkpointing in the store's folder.

    `every` is a trigger interval such as `"5 minutes"`. If None, the query processes all available files and stops.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, but the joins within a batch need it to handle skew.
        with temporary_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}, override=True
        ):
            write_batch(batch_df, batch_id)

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.folder}/_streams/{table.name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(run_batch)
    )
    with temporary_settings(store.spark, _STATE_SETTINGS):
        return writer.start()


def track_key_counts(df: DataFrame, key: str) -> DataFrame:
    """Union the incoming rows with a running count per key, for deduplication by `get_first_seen_rows`.

    Unlike `dropDuplicates`, this allows keeping the earliest row in a batch and partially aggregates hot keys
    before the shuffle. The state holds one count per key and no rows.
    """
    return union_by_name(
        df.select(key, struct("*").alias("row")),
        df.groupBy(key).agg(count("*").alias("ever")),
    )


def get_first_seen_rows(batch_df: DataFrame, key: str) -> DataFrame:
    """Return the earliest row for each previously unseen key in a micro-batch from `track_key_counts`."""
    return (
        batch_df.groupBy(key)
        .agg(
            min_by("row", "row.line_no").alias("first"),
            expr("count(row) = max(ever) AS is_new"),
        )
        .filter("is_new")
        .select("first.*")
    )


def add_to_stored_totals(
    store: TableStore,
    table: Table,
    deltas: DataFrame,
    batch_id: int,
    scratch_folder: str,
) -> DataFrame:
    """Return updated totals for the keys in `deltas`: the stored totals before this batch plus the deltas.

    The deltas are first materialized in `scratch_folder` so that Spark knows their size. When they are small,
    it filters the table by their keys during the scan, so only the matching rows are shuffled.
    """
    combined_df = deltas
    if store.exists(table, before=batch_id):
        deltas = materialize_as_parquet(deltas, scratch_folder)
        combined_df = union_by_name(
            deltas,
            filter_by_keys(
                store.read(table, before=batch_id), deltas.select(*table.key)
            ),
        )
    sum_exprs = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in deltas.dtypes
        if name not in table.key
    )
    return combined_df.groupBy(*table.key).agg(*sum_exprs)
