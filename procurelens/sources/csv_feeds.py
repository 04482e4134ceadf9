"""Read and write CSV feeds. Each `<feed>.csv` is a single file or a folder of files with the same header.

Spark's CSV reader can split a file across tasks only if no value contains a line break, and its single-line and
multiline modes handle line endings differently. Feeds are therefore read as text lines, which are always
splittable, and parsed the same way regardless of size.

A first pass summarizes each *chunk* of lines: its line count and which record, if any, is still open at its end.
Chaining these summaries gives each task its line numbers and whether it starts inside a quoted field.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    last,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from procurelens.functions.csv_syntax import (
    split_fields,
    has_unclosed_quote,
    continues_quoted_field,
)
from procurelens.operators.keyed import union_by_name
from procurelens.operators.line_marks import split_by_line_numbers
from procurelens.session import temporary_settings
from procurelens.sources import files
from procurelens.sources.checkpoints import materialize_as_parquet
from procurelens.sources.feeds import Feed

# Metadata columns that the jobs add to a feed's rows.
_RESERVED_COLUMNS = ("line_no", "change_no", "changed_at", "is_deleted", "_place")
_CHUNK_KEY = ["file", "split", "part"]
_CHUNK_OFFSETS_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(
        [*_CHUNK_KEY[1:], "first", "last", "shift", "header_no", "open_no"], pa.int64()
    )
)
# Sentinel used in a chunk summary for a record that started in an earlier chunk.
_STARTS_IN_EARLIER_CHUNK = -1


class UnreadableFeedError(Exception):
    """Raised when a feed's files cannot be read without losing or misaligning values."""


class FeedRecords(NamedTuple):
    """A feed's records, with the record count if the first pass could determine it."""

    rows: DataFrame
    known_count: int | None

    def count(self) -> int:
        """Return the record count, running a Spark job only if it is not already known."""
        return self.rows.count() if self.known_count is None else self.known_count


def feed_path(raw_folder: str, feed: Feed) -> str:
    """Return the path of a feed's CSV file or folder under `raw_folder`."""
    return f"{raw_folder}/{feed.name}.csv"


def fixed_splits(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that keeps input splits deterministic, even as executors are added or removed.

    The maximum partition size is a quarter of Spark's default, since gzipped files expand about fourfold.
    """
    min_partitions = str(spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.files.minPartitionNum": min_partitions,
        "spark.sql.files.maxPartitionBytes": "32m",
    }
    return temporary_settings(spark, settings)


def read_feed(spark: SparkSession, raw_folder: str, feed: Feed) -> FeedRecords | None:
    """Read a feed's records as strings, or return None if the feed is missing.

    A leading `line_no` column orders the records by file name and position in the file.
    Empty lines are skipped, empty fields become null, short records are padded and long ones are truncated.
    Unnamed extra columns are named `_c<position>`, and conflicting names (case-insensitive) get a `source_` prefix.
    Corrupt files, mismatched headers, unclosed quotes and CR-only line endings raise `UnreadableFeedError`.

    Call this and evaluate its rows in the same `fixed_splits` block; evaluation fails if the splits have changed.
    """
    path = feed_path(raw_folder, feed)
    if not files.has_data(spark, path):
        return None
    lines = (
        spark.read.text(path, lineSep="\n")
        .selectExpr(
            "value",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
        )
        .withColumn("place", monotonically_increasing_id())
        .withColumn("part", shiftright("place", 20))
    )
    summaries = _summarise_files(lines)
    offsets = spark.createDataFrame(
        pa.Table.from_pylist(
            list(_compute_chunk_offsets(summaries)), _CHUNK_OFFSETS_SCHEMA
        )
    )

    line_no = "if(place BETWEEN first AND last, place + shift, raise_error('the feed was split differently this time'))"
    records = lines.join(broadcast(offsets), _CHUNK_KEY, "left").withColumn(
        "line_no", expr(line_no)
    )
    headers = [summary.header for summary in summaries if summary.header]
    record_count = sum(
        chunk.filled for summary in summaries for chunk in summary.chunks
    ) - len(headers)
    if any(summary.has_breaks for summary in summaries):
        records = _merge_multiline_records(records)
        record_count = None
    if any(header.opens for header in headers):
        headers = (
            records.filter("line_no = header_no").select("value").distinct().collect()
        )

    column_names = _resolve_column_names(feed, {header.value for header in headers})
    if any(summary.fields_with_cr > len(column_names) for summary in summaries):
        raise UnreadableFeedError("some records end in CR alone, and not in LF or CRLF")
    record_text = expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    parsed_df = (
        records.filter(_is_non_empty_line() & expr("NOT line_no <=> header_no"))
        .select("line_no", split_fields(record_text).alias("fields"))
        .selectExpr(
            "line_no",
            *(
                f"nullif(get(fields, {index}), '')"
                for index in range(len(column_names))
            ),
        )
    )
    return FeedRecords(parsed_df.toDF("line_no", *column_names), record_count)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    *,
    gzip_every: int | None = None,
) -> None:
    """Write a folder of CSV files with headers, so that whitespace, quotes and line breaks round-trip unchanged.

    If `gzip_every` is set, files are gzipped and limited to that many rows each, since gzip is not splittable.
    """
    writer = (
        df.write.options(compression="gzip", maxRecordsPerFile=gzip_every)
        if gzip_every
        else df.write
    )
    writer.csv(
        path,
        mode=mode,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _summarise_files(lines: DataFrame) -> list[Row]:
    """Collect one summary per file, sorted by name, with the first line of its `header` and stats for its `chunks`.

    The stats include the start position of the record still open at the end of the chunk, for both possible initial
    states: outside and inside a quoted field. Only lines that can open or close a quote affect that position.
    """

    def open_record_start(initial_state: str) -> Column:
        merge_expr = "CASE WHEN since IS NULL THEN if(line.opens, line.place, NULL) WHEN line.stays THEN since END"
        return expr(
            f"aggregate(turns, bigint({initial_state}), (since, line) -> {merge_expr})"
        )

    has_bare_cr = col("value").contains("\r") & col("value").rlike(r"\r(?!\z)")
    chunks = (
        _with_quote_flags(lines)
        .groupBy(*_CHUNK_KEY)
        .agg(
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            count_if(_is_non_empty_line()).alias("filled"),
            F.min(
                when(_is_non_empty_line(), struct("split", "place", "value", "opens"))
            ).alias("top"),
            bool_or("opens").alias("has_breaks"),
            F.max(
                when(has_bare_cr, size(split_fields(col("value")))).otherwise(0)
            ).alias("fields_with_cr"),
            expr(
                "sort_array(collect_list(if(opens OR NOT stays, struct(place, opens, stays), NULL))) AS turns"
            ),
        )
    )
    end_states = open_record_start("NULL").alias("from_outside"), open_record_start(
        str(_STARTS_IN_EARLIER_CHUNK)
    ).alias("from_inside")
    summaries = chunks.groupBy("file").agg(
        F.min("top").alias("header"),
        bool_or("has_breaks").alias("has_breaks"),
        F.max("fields_with_cr").alias("fields_with_cr"),
        sort_array(
            collect_list(
                struct(*_CHUNK_KEY[1:], "first", "last", "filled", *end_states)
            )
        ).alias("chunks"),
    )
    try:
        return sorted(summaries.collect())
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in (message := str(error.java_exception)):
            raise
        raise UnreadableFeedError(message.splitlines()[0]) from error


def _compute_chunk_offsets(summaries: Iterable[Row]) -> Iterator[dict]:
    """Yield each chunk's `place`-to-`line_no` offset (`shift`) and the line numbers of its header and open record."""
    line_count = 0
    for file_path, header, *_, chunks in summaries:
        header_no = open_no = None
        for chunk in chunks:
            offset = line_count + 1 - chunk.first
            if (
                header
                and header.split == chunk.split
                and chunk.first <= header.place <= chunk.last
            ):
                header_no = line_count
                offset = line_count - header.place
            yield {
                "file": file_path,
                **chunk.asDict(),
                "shift": offset,
                "header_no": header_no,
                "open_no": open_no,
            }
            record_start = chunk.from_outside if open_no is None else chunk.from_inside
            if record_start != _STARTS_IN_EARLIER_CHUNK:
                open_no = None if record_start is None else record_start + offset
            if header_no is not None:
                line_count = chunk.last + offset
        if open_no is not None:
            raise UnreadableFeedError(
                f"{file_path} never closes a quote, {open_no - header_no} lines below its header"
            )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row, keeping the first line's number.

    Only multiline records are shuffled, and only once, no matter how often the result is read.
    """
    lines = _with_quote_flags(lines)
    transitions = _with_record_starts(lines.filter("opens OR NOT stays"))
    line_nos = transitions.filter("is_inside AND NOT stays").selectExpr(
        "explode(sequence(first_no, line_no)) AS line_no"
    )
    multiline_df, single_line_df = split_by_line_numbers(lines, line_nos)
    annotated_df = _with_record_starts(multiline_df)
    merged_df = (
        annotated_df.filter("is_inside OR opens")
        .groupBy("first_no", "header_no")
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(line_no, value))).value, '\n') AS value"
            )
        )
        .withColumnRenamed("first_no", "line_no")
    )
    # Headers and the empty lines above them reuse other lines' numbers, so some single-line records are selected too.
    merged_df = union_by_name(
        merged_df,
        annotated_df.filter("NOT (is_inside OR opens)").select(*merged_df.columns),
    )
    return union_by_name(
        single_line_df.select(*merged_df.columns), materialize_as_parquet(merged_df)
    )


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Add `is_inside` (whether the line starts in a quoted field) and `first_no` (its record's first line number).

    Each line either sets the quote state regardless of earlier lines, toggles it, or leaves it unchanged.
    Lines that leave it unchanged may be omitted from the input.
    """
    chunk_window = Window.partitionBy("first").orderBy("line_no")
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    base_parity = last(
        expr("if(opens = stays, int(opens) + flips, NULL)"), ignorenulls=True
    ).over(preceding_window)
    is_inside = (
        coalesce(base_parity, expr("int(open_no IS NOT NULL)")) + col("flips")
    ) % 2 == 1
    first_no = coalesce(
        F.max(expr("if(is_inside, NULL, line_no)")).over(chunk_window), "open_no"
    )
    return (
        lines.withColumn(
            "flips", count_if(expr("opens AND NOT stays")).over(preceding_window)
        )
        .withColumn("is_inside", is_inside)
        .withColumn("first_no", first_no)
    )


def _with_quote_flags(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "opens": has_unclosed_quote(col("value")),
            "stays": continues_quoted_field(col("value")),
        }
    )


def _is_non_empty_line() -> Column:
    return ~col("value").isin("", "\r")


def _resolve_column_names(feed: Feed, header_records: set[str]) -> list[str]:
    """Parse the header into unique column names, compared case-insensitively as in Spark."""
    try:
        headers = {tuple(next(csv.reader([record]))) for record in header_records}
    except csv.Error as error:
        raise UnreadableFeedError(
            f"the header is not a line of CSV: {error}"
        ) from error
    if len(headers) > 1:
        raise UnreadableFeedError("the files have different headers")
    header, column_names = next(iter(headers), ()), []
    used_names = {*feed.columns, *_RESERVED_COLUMNS}
    for index, name in enumerate(header):
        if name not in feed.columns or header.index(name) != index:
            name = name or f"_c{index}"
            while name.lower() in used_names:
                name = f"source_{name}"
        used_names.add(name.lower())
        column_names.append(name)
    return column_names
