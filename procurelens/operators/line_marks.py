"""Filtering and deduplication by line number, using bitmaps to avoid shuffling full rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

from procurelens.sources.checkpoints import materialize

# A bitmap has 2^15 bits. A join would copy its bytes for every row, but reads an array of 64-bit words in place.
_BITMAP_WORDS_SQL = "transform(sequence(0, 511), word -> bigint(conv(hex(substring(bitmap, 8 * word + 1, 8)), 16, -10)))"
# Words are big-endian, so `^ 56` reverses the byte order of the bit index.
_IS_MARKED_SQL = (
    "getbit(marks.words[int(shiftright(line_no, 6) & 511)], int(line_no & 63) ^ 56) = 1"
)
_MAX_BROADCAST_BLOCKS = 2**14


def deduplicate_by_line_order(
    df: DataFrame, key: str, max_broadcast_blocks: int = _MAX_BROADCAST_BLOCKS
) -> DataFrame:
    """Keep the row with the lowest `line_no` per key, treating null as a key value. `df` is read twice.

    Line numbers must be unique, non-null and stable across both reads. Only line numbers and keys are shuffled.
    """
    first_lines = df.groupBy(key).agg(F.min("line_no").alias("line_no"))
    return split_by_line_numbers(df, first_lines, max_broadcast_blocks)[0]


def split_by_line_numbers(
    df: DataFrame,
    selected_lines: DataFrame,
    max_broadcast_blocks: int = _MAX_BROADCAST_BLOCKS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows whose `line_no` is in `selected_lines` and the remaining rows.

    The selected lines are materialized once as bitmaps, one 4 KB block per 32,768 lines. The bitmaps are broadcast if
    there are at most `max_broadcast_blocks` (about half a billion lines by default); otherwise the rows are shuffled
    by block for a sort-merge join.
    """
    bitmaps = materialize(
        selected_lines.groupBy(shiftright("line_no", 15).alias("block"))
        .agg(expr("bitmap_construct_agg(line_no & 32767) AS bitmap"))
        .selectExpr("block", f"{_BITMAP_WORDS_SQL} AS words")
    )
    bitmaps = bitmaps.hint(
        "broadcast" if bitmaps.count() <= max_broadcast_blocks else "merge"
    ).alias("marks")
    is_selected = expr(f"shiftright(line_no, 15) = marks.block AND {_IS_MARKED_SQL}")
    return df.join(bitmaps, is_selected, "left_semi"), df.join(
        bitmaps, is_selected, "left_anti"
    )
