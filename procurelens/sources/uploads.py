"""Parsing of uploaded CSV files stored as table rows: `file_id`, `feed`, `file_name` and the full `content`.

Each upload has its own header, which Spark's CSV reader can't handle in a single scan. Records and fields
are therefore extracted with regular expressions inside the JVM, and a malformed file does not affect the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    expr,
    inline,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    when,
)

from procurelens.functions.csv_syntax import RECORD, split_fields
from procurelens.functions.parsing import read_text
from procurelens.sources.feeds import FEEDS


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the uploads table from an export folder."""
    schema = "file_id bigint, feed string, file_name string, content string"
    return spark.read.schema(schema).parquet(f"{folder}/feed_files.parquet")


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return each upload's status: `unknown_feed`, `empty`, `missing_columns` (with the column names) or `ok`."""
    return _with_header(uploads).select(
        "file_id",
        "feed",
        "file_name",
        "status",
        expr(
            "CASE status WHEN 'missing_columns' THEN array_join(absent, ',') END"
        ).alias("missing_columns"),
        when(col("status") == "ok", size(_extract_records()) - 1)
        .cast("long")
        .alias("row_count"),
    )


def scan_uploads(uploads: DataFrame) -> DataFrame:
    """Explode each `ok` upload into one row per data record and required column, with the unquoted field value.

    The value is null if the record has too few fields or the field holds a null marker.
    """
    positions_expr = "transform(required, name -> struct(name AS column_name, array_position(header, name) AS place))"
    return (
        _with_header(uploads)
        .filter("status = 'ok'")
        .select("file_id", "feed", "content", expr(positions_expr).alias("places"))
        .select(
            "file_id",
            "feed",
            "places",
            posexplode(_extract_records()).alias("record_no", "record"),
        )
        .filter("record_no > 0")
        .withColumn("fields", split_fields(col("record")))
        .select("file_id", "feed", "record_no", "fields", inline("places"))
        .withColumn("field", expr("get(fields, int(place) - 1)"))
        .select(
            "file_id",
            "feed",
            col("record_no").cast("long"),
            "column_name",
            read_text("field").alias("field_value"),
        )
    )


def _with_header(uploads: DataFrame) -> DataFrame:
    required_columns = coalesce(
        *(when(col("feed") == feed.name, lit(list(feed.columns))) for feed in FEEDS)
    )
    status_expr = """CASE WHEN required IS NULL THEN 'unknown_feed'
                     WHEN first_record = '' THEN 'empty'
                     WHEN size(absent) > 0 THEN 'missing_columns'
                     ELSE 'ok' END"""
    return (
        uploads.withColumns(
            {
                "required": required_columns,
                "first_record": regexp_extract("content", RECORD, 1),
            }
        )
        .withColumn("header", split_fields(col("first_record")))
        .withColumn("absent", sort_array(array_except("required", "header")))
        .withColumn("status", expr(status_expr))
    )


def _extract_records() -> Column:
    return regexp_extract_all("content", lit(RECORD), 1)
