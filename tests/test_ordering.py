"""Test distributed row numbers, running totals, medians and lag against Spark built-ins on skewed data."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lag, median, row_number

from procurelens.operators import ordering
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rows(spark):
    return spark.range(1500, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(pmod(hash(id), 150)) END AS label",
        "cast(pmod(hash(id, 1), 300) - 50 AS decimal(18,2)) AS amount",
    )


@pytest.mark.parametrize("within", [[], ["label"]])
def test_row_numbers(rows, within):
    order_by = [desc("amount"), "id"]
    expected = rows.select(
        row_number().over(Window.partitionBy(*within).orderBy(*order_by)), "*"
    )
    assert_same_rows(ordering.add_row_number(rows, "place", order_by, within), expected)


@pytest.mark.parametrize("top_k_limit", ["1000", "2"])
def test_top_n_per_group_below_and_above_window_group_limit_threshold(
    rows, configure, top_k_limit
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": top_k_limit})
    order_by = [desc("amount"), "id"]
    ranked_df = rows.select(
        row_number()
        .over(Window.partitionBy("label").orderBy(*order_by))
        .alias("place"),
        "*",
    )
    assert_same_rows(
        ordering.top_n_per_group(rows, 3, "place", order_by, ["label"]),
        ranked_df.filter("place <= 3"),
    )


@pytest.mark.parametrize("within", [[], ["label"]])
@pytest.mark.parametrize("slice_by", [None, "id div 70"])
def test_running_totals(rows, within, slice_by):
    expected = rows.select(
        "*", F.sum("amount").over(Window.partitionBy(*within).orderBy("id"))
    )
    totals = ordering.add_running_totals(
        rows, {"so_far": col("amount")}, ["id"], within, slice_by and expr(slice_by)
    )
    assert_same_rows(totals, expected)


@pytest.mark.parametrize("value", ["amount", "id", "id div 750"])
def test_medians(rows, value):
    counts = rows.groupBy("label", expr(value).alias("value"), expr("id % 5")).count()
    medians = ordering.compute_exact_medians(counts, "label", col("value")).selectExpr(
        "label", "row_count", "double(median)"
    )
    assert_same_rows(
        medians, rows.groupBy("label").agg(count("*"), median(expr(value)))
    )


@pytest.mark.parametrize("slice_by", ["id", "id div 7", "id div 5000"])
def test_previous_value_matches_lag(rows, slice_by):
    expected = rows.select(
        "*", lag("id").over(Window.partitionBy("label").orderBy("id"))
    )
    assert_same_rows(
        ordering.with_previous_value(rows, col("id"), ["label"], expr(slice_by)),
        expected,
    )
