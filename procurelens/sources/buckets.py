"""Read and write Parquet folders bucketed by a join key, so that joins on that key avoid a shuffle.

Spark tracks bucketing only in its catalog, so each folder is temporarily registered as an external
table while it is written or opened, and a marker file stores the bucket count.
Other readers see a plain Parquet folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from procurelens.sources import files

_BUCKET_MARKER_PREFIX = "_BUCKETS_"


def write_bucketed(
    df: DataFrame, folder: str, key: str, num_buckets: int, codec: str
) -> None:
    """Overwrite `folder` with one Parquet file per bucket, sorted by `key`."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, key)
        .write.bucketBy(num_buckets, key)
        .sortBy(key)
        .option("compression", codec)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name,
            format="parquet",
            mode="overwrite",
            path=files.qualify_path(spark, folder),
        )
    if files.has_data(spark, folder):
        files.touch(spark, f"{folder}/{_BUCKET_MARKER_PREFIX}{num_buckets}")
    else:
        # Spark writes no files for empty buckets, but an empty table needs one to preserve its schema.
        spark.createDataFrame([], df.schema).limit(0).write.mode("append").parquet(
            folder
        )


def get_bucket_count(spark: SparkSession, folder: str) -> int | None:
    """Return the folder's bucket count, or None if it is not bucketed."""
    marker = next(
        files.list_names_descending(spark, folder, _BUCKET_MARKER_PREFIX), None
    )
    return int(marker.removeprefix(_BUCKET_MARKER_PREFIX)) if marker else None


def read_bucketed(
    spark: SparkSession, folder: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a folder written by `write_bucketed`, exposing its bucketing on `key` to the planner."""
    location = (
        files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"""
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. An external table's files and DataFrames stay valid."""
    table_name = f"procurelens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
