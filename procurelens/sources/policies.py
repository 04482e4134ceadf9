"""Per-folder policy configuration, so that all jobs and reports on a folder apply the same rules."""

from __future__ import annotations

from pyspark.sql import SparkSession

from procurelens.policy import DEFAULT_POLICY, Policy
from procurelens.sources import files


def read_policy(spark: SparkSession, folder: str) -> Policy:
    """Load a folder's `policy.json`, or return the default policy if the file does not exist."""
    path = f"{folder}/policy.json"
    if not files.exists(spark, path):
        return DEFAULT_POLICY
    return Policy.from_json(
        "".join(row.value for row in spark.read.text(path, wholetext=True).take(1))
    )
