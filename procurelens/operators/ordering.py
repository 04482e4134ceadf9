"""Ranks, running totals and medians over groups of any size, including the whole table.

A plain window processes each group in a single task. Here rows are range-partitioned into slices, so a
large group spans many, and only one summary row per group and slice goes through a group-wide window.
Spark samples the range boundaries, so sliced rows are checkpointed to keep slices stable across reads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from procurelens.operators.keyed import join_null_safe
from procurelens.sources.checkpoints import materialize

Order = Sequence[Column | str]


def add_row_number(
    df: DataFrame, output_col: str, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Prepend `output_col`, the 1-based row number within each group, ordered by `order_by`."""
    sliced = _sort_into_slices(df, order_by, within)
    running_count = F.sum(count("*")).over(
        Window.partitionBy(*within).orderBy("_slice")
    )
    offsets = sliced.groupBy("_slice", *within).agg(
        (running_count - F.max("_place")).alias("_shift")
    )
    return _join_slice_summaries(sliced, offsets, within).select(
        expr("_place + _shift").alias(output_col), *df.columns
    )


def top_n_per_group(
    df: DataFrame, n: int, output_col: str, order_by: Order, within: Sequence[str]
) -> DataFrame:
    """Return the first `n` rows of each group, numbered as in `add_row_number`.

    Up to the window group limit threshold, Spark keeps only each task's top rows per group before the
    shuffle, so a plain window is safe.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.select(
            row_number()
            .over(Window.partitionBy(*within).orderBy(*order_by))
            .alias(output_col),
            "*",
        )
    else:
        ranked = add_row_number(df, output_col, order_by, within)
    return ranked.filter(col(output_col) <= n).withColumn(
        output_col, col(output_col).cast("int")
    )


def add_running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Order,
    within: Sequence[str] = (),
    slice_by: Column | None = None,
) -> DataFrame:
    """Add inclusive running totals per group. `measures` maps output column names to non-null expressions.

    Pass `slice_by` to skip the global sort and the checkpoint. It must be non-decreasing along
    `order_by`, with a bounded number of rows per value.
    """
    sliced = (
        _sort_into_slices(df, order_by, within)
        if slice_by is None
        else df.withColumn("_slice", slice_by)
    )
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sliced.groupBy("_slice", *within).agg(
        *(
            F.sum(F.sum(measure)).over(preceding_window).alias(f"_carried_{name}")
            for name, measure in measures.items()
        )
    )
    slice_window = (
        Window.partitionBy("_slice", *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (
            F.sum(measure).over(slice_window) + coalesce(f"_carried_{name}", lit(0))
        ).alias(name)
        for name, measure in measures.items()
    ]
    return _join_slice_summaries(sliced, offsets, within).select(*df.columns, *totals)


def compute_exact_medians(
    value_counts: DataFrame, key: str, value: Column
) -> DataFrame:
    """Compute `row_count` and the exact `median` of a non-null value per key, averaging the middle two for even counts.

    Each row is weighted by its `count` column, so callers can pre-aggregate equal values.
    """
    weighted_values = value_counts.select(
        key, value.alias("_value"), col("count").alias("_copies")
    )
    sliced = _sort_into_slices(weighted_values, ["_value"], [key])
    group_window = Window.partitionBy(key)
    slice_weight = F.sum("_copies")
    slice_ranges = sliced.groupBy("_slice", key).agg(
        (F.sum(slice_weight).over(group_window.orderBy("_slice")) - slice_weight).alias(
            "_before"
        ),
        slice_weight.alias("_in_slice"),
        F.sum(slice_weight).over(group_window).alias("row_count"),
    )
    # A range contains a median row if half the row count falls within its cumulative count bounds, inclusive.
    median_slices = slice_ranges.filter(
        "row_count BETWEEN 2 * _before AND 2 * (_before + _in_slice)"
    )
    running_count = F.sum("_copies").over(
        Window.partitionBy("_slice", key).orderBy("_place")
    )
    return (
        _join_slice_summaries(sliced, median_slices, [key])
        .withColumn("_through", col("_before") + running_count)
        .filter("row_count BETWEEN 2 * (_through - _copies) AND 2 * _through")
        .groupBy(key, "row_count")
        .agg(expr("(min(_value) + max(_value)) * 0.5").alias("median"))
    )


def with_previous_value(
    df: DataFrame, value: Column, within: Sequence[str], slice_by: Column
) -> DataFrame:
    """Add `previous`, the next lower `value` in the row's group; null for the lowest.

    `value` must be unique within a group, and `slice_by` has the same requirements as in `add_running_totals`.
    Only each slice's first and last rows go through a group-wide window; the rest stay partitioned by slice.
    """
    slice_window = Window.partitionBy(*within, "_slice").orderBy("_value")
    adjacent_values = {
        "_before": lag("_value").over(slice_window),
        "_after": lead("_value").over(slice_window),
    }
    interior_slice_id = expr(
        "CASE WHEN _before IS NOT NULL AND _after IS NOT NULL THEN _slice END"
    )
    boundary_window = Window.partitionBy(*within, interior_slice_id).orderBy("_value")
    return (
        df.withColumns({"_value": value, "_slice": slice_by})
        .withColumns(adjacent_values)
        .select(
            *df.columns,
            coalesce("_before", lag("_value").over(boundary_window)).alias("previous"),
        )
    )


def line_block() -> Column:
    """Return a `slice_by` for rows in export order. Line numbers are unique, so a block has at most 2^18 rows."""
    return shiftright("line_no", 18)


def _sort_into_slices(
    df: DataFrame, order_by: Order, within: Sequence[str]
) -> DataFrame:
    position_columns = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*within, *order_by).withColumns(position_columns))


def _join_slice_summaries(
    sliced: DataFrame, summaries: DataFrame, within: Sequence[str]
) -> DataFrame:
    # Without groups there is one summary per slice, few enough to broadcast at any table size.
    return join_null_safe(
        sliced,
        summaries if within else broadcast(summaries),
        ["_slice", *within],
        "inner",
    )
