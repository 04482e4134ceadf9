"""Spark session configuration. These settings affect performance only, not results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Let AQE split join partitions skewed by a high-volume vendor; see `operators.keyed.join_dimension`.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With thousands of partitions Spark records only average block sizes, which would hide that skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reports share their cleaning stages, so keep the compiled code for those in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If `master` is omitted, the spark-submit value is used."""
    builder = SparkSession.builder.appName("procurelens").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str], override: bool = False
) -> Iterator[None]:
    """Apply Spark settings and restore them on exit. Keys that are already set change only if `override` is true."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    applied_keys = [key for key in values if override or previous_values[key] is None]
    for key in applied_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in applied_keys:
            if previous_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_values[key])
