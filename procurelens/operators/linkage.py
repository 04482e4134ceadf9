"""Vendor entity resolution: groups records transitively linked by a shared tax account or contact email."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, trim, when

from procurelens.functions.gstin import holder
from procurelens.functions.numbers import total
from procurelens.functions.text import ascii_lower
from procurelens.operators.keyed import join_dimension
from procurelens.sources.checkpoints import (
    materialize,
    materialize_as_parquet,
    new_working_folder,
)


def group_linked_vendors(vendors: DataFrame, spend: DataFrame) -> DataFrame:
    """Return each vendor with its group's lowest ID, size and total spend. An unlinked vendor is its own group."""
    vendors_with_id = vendors.filter("vendor_id IS NOT NULL")
    roots = connected_components(build_vendor_edges(vendors_with_id)).toDF(
        "vendor_id", "root"
    )
    members = materialize(
        vendors_with_id.join(roots, "vendor_id", "left")
        .join(spend, "vendor_id", "left")
        .select("vendor_id", coalesce("root", "vendor_id").alias("group_id"), "spend")
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), total("spend").alias("group_spend")
    )
    return join_dimension(members.drop("spend"), groups, "group_id")


def build_vendor_edges(vendors: DataFrame) -> DataFrame:
    """Build edges from each vendor to the lowest vendor ID that shares its tax account or contact email.

    A match key shared by n vendors yields n - 1 edges, which give the same components as all pairs would.
    """
    tax_account = when(col("gstin_valid"), holder(col("gstin")))
    email = when(col("contact_email").contains("@"), ascii_lower(trim("contact_email")))
    match_keys = vendors.select(
        col("vendor_id").alias("high"),
        explode(array(tax_account, email)).alias("trait"),
    )
    min_vendor_ids = match_keys.groupBy("trait").agg(F.min("high").alias("low"))
    return (
        join_dimension(match_keys, min_vendor_ids, "trait", how="inner")
        .filter("low < high")
        .select("high", "low")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node (`high`) to its component's minimum node (`low`). Input edges must have `high` > `low`.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Long paths halve in each iteration, the edge count never grows, and
    a node's neighbours are only aggregated, never collected into a list.
    """
    # Each iteration reads only the previous one's output, so alternate between two checkpoint directories.
    checkpoint_dirs = cycle(
        [new_working_folder(edges.sparkSession, "edges") for _ in range(2)]
    )
    edges = materialize_as_parquet(edges.distinct(), next(checkpoint_dirs))
    while not _is_forest_of_stars(edges):
        edges = materialize_as_parquet(
            _small_star(_large_star(edges)), next(checkpoint_dirs)
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return join_dimension(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_edges = join_dimension(edges, min_neighbours, "high").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )
    return new_edges.distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("any(points_down) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
