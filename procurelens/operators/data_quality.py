"""Data quality reports on values nulled by cleaning, dropped rows and orphaned vendor IDs."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    trim,
    when,
)

from procurelens.functions.numbers import total
from procurelens.functions.parsing import (
    ColumnParser,
    read_date,
    read_number,
    read_text,
)
from procurelens.functions.text import ascii_upper
from procurelens.operators.keyed import join_dimension, union_by_name
from procurelens.sources.feeds import Feed


def profile_columns(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count the missing, unparseable and distinct values in each required column of a raw feed.

    Rows are pre-aggregated by value, so each distinct string is parsed only once.
    """
    columns = list(feed.columns)
    date_columns = [
        name for name, parser in feed.columns.items() if parser is read_date
    ]
    numeric_columns = [
        name
        for name, parser in feed.columns.items()
        if parser not in (read_date, read_text)
    ]
    unpivoted = raw_df.unpivot([], columns, "column_name", "value").withColumn(
        "copies", lit(1)
    )
    # Add zero-count rows so that an empty feed still reports every column.
    placeholders = raw_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(columns)).alias("column_name"), lit(0).alias("copies")
    )
    column_name = col("column_name")
    is_present = read_text("value").isNotNull()
    is_unparseable = (column_name.isin(date_columns) & read_date("value").isNull()) | (
        column_name.isin(numeric_columns) & read_number("value").isNull()
    )
    return (
        union_by_name(unpivoted, placeholders)
        .groupBy("column_name", "value")
        .agg(F.sum("copies").alias("copies"))
        .groupBy(lit(feed.name).alias("feed"), "column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            total("copies", where=~is_present).alias("missing_count"),
            total("copies", where=is_present & is_unparseable).alias(
                "unreadable_count"
            ),
            count_if(is_present).alias("distinct_count"),
        )
    )


def count_parsed_values(
    raw_df: DataFrame, feed: Feed, parser: ColumnParser
) -> DataFrame:
    """Return each distinct raw string in the columns that use `parser`, with its parsed `value` and row count."""
    columns = [
        name for name, column_parser in feed.columns.items() if column_parser is parser
    ]
    return (
        raw_df.unpivot([], columns, "column_name", "raw_value")
        .groupBy(lit(feed.name).alias("feed"), "column_name", "raw_value")
        .agg(parser("raw_value").alias("value"), count("*").alias("row_count"))
    )


def quarantine(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the full raw rows of a keyed feed that cleaning drops or partly nulls, with a `problems` array.

    Each entry holds the `column_name`, the `reason` and the original `raw_value`.
    """
    duplicate_keys = (
        raw_df.groupBy(read_text(feed.key).alias(feed.key))
        .agg(F.min("line_no").alias("_first_line"), count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    checks = [
        (feed.key, "missing_id", read_text(feed.key).isNull()),
        (feed.key, "repeated_id", expr("line_no > _first_line")),
    ]
    for name, parser in feed.columns.items():
        if parser is not read_text:
            reason = "unreadable_date" if parser is read_date else "unreadable_number"
            checks.append(
                (name, reason, read_text(name).isNotNull() & parser(name).isNull())
            )
    return (
        join_dimension(raw_df, duplicate_keys, feed.key)
        .filter(reduce(operator.or_, (condition for _, _, condition in checks)))
        .withColumn(
            "problems",
            array_compact(array(*(_issue_struct(*check) for check in checks))),
        )
        .drop("_first_line", "_copies")
    )


def find_duplicate_keys(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Find duplicate keys in a raw feed. A `version_count` of 1 means the duplicates are identical and harmless."""
    versions = raw_df.groupBy(
        *(read_text(name).alias(name) for name in feed.columns)
    ).agg(
        count("*").alias("copies"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )
    return (
        versions.groupBy(lit(feed.name).alias("feed"), col(feed.key).alias("key_value"))
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            F.min("first_line").alias("kept_line_no"),
            F.max("last_line").alias("last_line_no"),
        )
        .filter("row_count > 1")
    )


def find_unknown_vendors(
    vendors: DataFrame, invoices: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Find referenced vendor IDs missing from the master, and suggest a match ignoring case and surrounding spaces."""
    references = union_by_name(
        invoices.selectExpr("vendor_id", "total_amount", "true AS is_invoice"),
        deliveries.selectExpr("vendor_id", "true AS is_delivery"),
    )
    vendor_totals = references.groupBy("vendor_id").agg(
        count("is_invoice").alias("invoice_count"),
        count("is_delivery").alias("delivery_count"),
        total("total_amount").alias("spend"),
    )
    normalized_id = ascii_upper(trim("vendor_id"))
    candidates = vendors.groupBy(normalized_id.alias("loose_id")).agg(
        F.min("vendor_id").alias("likely_vendor_id")
    )
    unknown_vendors = vendor_totals.join(vendors, "vendor_id", "left_anti").withColumn(
        "loose_id", normalized_id
    )
    return join_dimension(unknown_vendors, candidates, "loose_id").drop("loose_id")


def _issue_struct(column_name: str, reason: str, condition: Column) -> Column:
    fields = f"'column_name', '{column_name}', 'reason', '{reason}', 'raw_value', {column_name}"
    return when(condition, expr(f"named_struct({fields})"))
