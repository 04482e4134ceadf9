"""Deduplication and joins that tolerate skewed keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, lit, pmod, xxhash64


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first full row by `order_by`. Null is treated as a key value.

    Spark also applies the row number filter before the shuffle, so each map task emits just one row
    per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def join_dimension(
    facts: DataFrame, dimension: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a fact table to a dimension. The first join key must be a string column; null keys never match.

    Spark broadcasts a small dimension. For a larger one, adaptive query execution (AQE) can split
    skewed partitions across tasks, but not if the join shares its shuffle with another operation on
    the same key, such as the dimension's deduplication or a downstream aggregation. Casting the first
    key to binary gives the join its own shuffle, so skew join optimization always remains possible.
    """
    aliases = {name: f"_dimension_{name}" for name in keys}
    conditions = [
        f"binary({keys[0]}) = binary({aliases[keys[0]]})",
        *(f"{name} = {aliases[name]}" for name in keys[1:]),
    ]
    joined = facts.join(
        dimension.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping one copy of each key column.

    Spark shuffles null-safe joins on derived keys, so AQE can still split skewed partitions, as in `join_dimension`.
    """
    aliases = {name: f"_right_{name}" for name in keys}
    condition = reduce(
        operator.and_, (expr(f"{name} <=> {alias}") for name, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(name, alias) for name, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def skew_join(
    left: DataFrame, right: DataFrame, *keys: str, block_rows: int = 1000
) -> DataFrame:
    """Run a salted many-to-many inner join, with `keys` as in `join_dimension`. Both inputs are read twice.

    A hot key can produce a large output from an input too small for Spark to detect as skewed. Each side's rows for
    a key are therefore salted into blocks of about `block_rows`, and each pair of blocks is joined separately. Nothing
    is broadcast: the block counts have one row per key, and Spark's size estimates ignore the replicated rows.
    """
    tagged_keys = union_by_name(
        *(
            df.select(*keys, lit(1).alias(side))
            for side, df in (("_left", left), ("_right", right))
        )
    )
    block_counts = tagged_keys.groupBy(*keys).agg(
        *(
            ceil(count(side) / block_rows).alias(f"{side}_blocks")
            for side in ("_left", "_right")
        )
    )
    block_counts, salted_keys = block_counts.filter(
        "_left_blocks > 0 AND _right_blocks > 0"
    ), [*keys, "_left", "_right"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), col(f"{this_side}_blocks")).alias(this_side)
        other_salts = expr(
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}"
        )
        return join_dimension(
            df, block_counts.hint("merge"), *keys, how="inner"
        ).select(*df.columns, salt, other_salts)

    salted = add_salt(left, "_left", "_right"), add_salt(right, "_right", "_left").hint(
        "merge"
    )
    return (
        salted[0]
        .repartition(num_partitions, *salted_keys)
        .join(salted[1].repartition(num_partitions, *salted_keys), salted_keys)
        .drop("_left", "_right")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row. Spark computes the inputs concurrently."""
    unioned = union_by_name(*summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
