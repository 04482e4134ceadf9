"""Shared job helpers for concurrent execution and write metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from procurelens.sources.store import TableStore
from procurelens.sources.tables import Table

log = logging.getLogger(__name__)

Result = TypeVar("Result")
Metrics = dict[str, object]


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def write_with_metrics(
    store: TableStore,
    table: Table,
    rows: DataFrame,
    buckets: int | None = None,
    **metrics: Column,
) -> Metrics:
    """Overwrite a table, then log and return the row count (`rows`) and other metrics observed during the write."""
    observation = Observation()
    metric_exprs = (
        expr.alias(name) for name, expr in {"rows": count("*"), **metrics}.items()
    )
    store.write(table, rows.observe(observation, *metric_exprs), buckets)
    observed = observation.get
    log.info(
        "stored %s: %s",
        table.name,
        ", ".join(f"{name}={value}" for name, value in observed.items()),
    )
    return observed
