"""Materialize intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and truncate its lineage, so that multiple branches or passes can reuse the result."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet and read it back, giving the planner accurate size statistics.

    A checkpoint from `materialize` inherits the size estimate of its source plan. When a small subset of a large
    table is joined back to it, Spark needs the actual size to broadcast the subset and avoid shuffling the table.
    In iterative joins the estimates also multiply, until big-integer arithmetic dominates planning time.

    Streaming jobs reuse one `path` from `new_working_folder` for every batch so that files don't accumulate.
    """
    path = path or new_working_folder(df.sparkSession, "rows")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_working_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder for a run's intermediate tables."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="procurelens-"))
    return sc.getCheckpointDir()
