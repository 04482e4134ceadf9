"""Streaming job that updates delivery and quality scores as goods receipts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from procurelens.functions.numbers import round_score
from procurelens.operators.cleaning import clean_deliveries
from procurelens.operators.flags import poor_delivery
from procurelens.operators.patches import to_upsert_patch
from procurelens.operators.scoring import compute_delivery_dimensions
from procurelens.policy import DEFAULT_POLICY, Policy
from procurelens.sources.feeds import DELIVERIES
from procurelens.sources.store import TableStore
from procurelens.sources.tables import LIVE_DELIVERY_SCORES
from procurelens.streaming.batches import FileStreamSource, start


def score_deliveries(
    store: TableStore,
    inbox: FileStreamSource,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert delivery and quality scores into `live_delivery_scores`. The state holds a few sums per vendor."""
    deliveries = clean_deliveries(inbox.read(store.spark, DELIVERIES.raw_schema))
    rounded_scores = (
        round_score(col(name)).alias(name)
        for name in ("delivery_score", "quality_score")
    )
    scores = (
        compute_delivery_dimensions(deliveries)
        .select("vendor_id", "delivery_count", *rounded_scores)
        .withColumn("poor_delivery", poor_delivery(policy.min_delivery_score).fires)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.upsert(LIVE_DELIVERY_SCORES, to_upsert_patch(batch_df), batch_id)

    return start(scores, store, LIVE_DELIVERY_SCORES, write_batch, every)
