"""Shared helpers for reading documents, building their keys and joining operator results back to them.

A `doc_id` may be null or duplicated, so documents use a composite key of id and text hash.
Rows with the same key are treated as one document and get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr, struct, xxhash64

from procurelens.operators.keyed import join_null_safe

DOCUMENT_KEY = ("doc_id", "text_hash")
WHITE_SPACE = " \t\n\v\f\r"
# Maximum size of the broadcast Bloom filter, in 64-bit words.
_BLOOM_FILTER_WORDS = 1 << 21


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table (`documents`, `benchmark` or `pages`) from a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def doc_id() -> Column:
    """Return the `doc_id` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def key_columns() -> list[Column]:
    """Return the column expressions for `DOCUMENT_KEY`."""
    return [doc_id(), xxhash64("text").alias("text_hash")]


def key_order() -> list[Column]:
    """Return the document sort order: ascending id with nulls last, breaking ties by text hash."""
    return [asc_nulls_last(name) for name in DOCUMENT_KEY]


def nest_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select the key and nest the input columns in a `row` struct to avoid name clashes with intermediate columns."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Nest the documents with `nest_rows_with_key` and left join `results` on the document key."""
    return join_null_safe(nest_rows_with_key(docs), results, DOCUMENT_KEY)


def select_texts_by_key(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Inner join `texts` to `keys` on the document key, prefiltering to avoid shuffling unmatched texts.

    Each text hash in `keys` sets one bit in a bounded Bloom filter, which is broadcast and applied at the scan.
    False positives increase as the filter fills, but the subsequent join is exact.
    """
    word_index = f"shiftright(text_hash, 6) & {_BLOOM_FILTER_WORDS - 1}"
    bit_mask = "shiftleft(1L, int(text_hash & 63))"
    bloom_filter = keys.groupBy(expr(word_index).alias("word")).agg(
        expr(f"bit_or({bit_mask}) AS bits")
    )
    candidates = texts.join(
        broadcast(bloom_filter),
        expr(f"word = ({word_index}) AND (bits & {bit_mask}) != 0"),
        "left_semi",
    )
    return join_null_safe(candidates, keys, DOCUMENT_KEY, "inner")
