"""Daily running balances computed from dated movements."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, lit

from procurelens.functions.numbers import total
from procurelens.operators.keyed import union_by_name


def compute_daily_balances(
    movements: DataFrame, measures: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Compute running totals for each `day` in the date range, including all movements before `start_date`.

    An interval is represented by two movements, one in and one out, so the cost scales with the number of
    intervals rather than intervals times days. The window processes only one row per day in the range.
    """
    num_days = (end_date - start_date + timedelta(days=1)).days
    date_spine = movements.sparkSession.range(num_days, numPartitions=1).select(
        date_add(lit(start_date), col("id").cast("int")).alias("day")
    )
    in_period = movements.filter(col("day") <= lit(end_date)).withColumn(
        "day", greatest("day", lit(start_date))
    )
    running_window = Window.orderBy("day")
    return (
        union_by_name(in_period, date_spine)
        .groupBy("day")
        .agg(
            *(F.sum(total(name)).over(running_window).alias(name) for name in measures)
        )
    )
