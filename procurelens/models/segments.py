"""Cluster vendors by their four dimension scores to expose differences that a single tier hides.

Runs k-means (Lloyd's algorithm) with one aggregation over the distinct score points per iteration.
Centroids are initialised from the tier means, so the fit is never worse than the tiers; Spark ML's
KMeans does not accept initial centroids. Scores are summed as integer tenths, which makes the result
independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count,
    expr,
    get,
    lit,
    log,
    pmod,
    sqrt,
    xxhash64,
)

from procurelens.operators.scoring import DIMENSIONS
from procurelens.sources.checkpoints import materialize

Centroids = list[list[float]]


def segment_vendors(
    scores: DataFrame, num_segments: int = 5, tolerance: float = 0.005
) -> DataFrame:
    """Assign each vendor a `segment` and compute its `distance` from the segment mean.

    No segment is empty. Iteration stops once at most a fraction `tolerance` of the vendors are closer to
    another segment's mean than to their own.
    """
    vendors = materialize(scores.select("vendor_id", *DIMENSIONS, "tier"))
    points = materialize(
        vendors.groupBy(*DIMENSIONS, "tier").agg(count("*").alias("vendors"))
    )
    tiers = points.groupBy("tier").agg(
        _mean_vector(), count("*").alias("points"), F.sum("vendors").alias("vendors")
    )
    tiers = sorted(tiers.collect(), key=lambda tier: tier.mean)
    if not tiers:
        return vendors.selectExpr(
            "vendor_id", *DIMENSIONS, "0 AS segment", "0D AS distance"
        )
    num_segments = min(num_segments, sum(tier.points for tier in tiers))
    max_reassigned = tolerance * sum(tier.vendors for tier in tiers)
    centroids, means = _fit_kmeans(
        points,
        [tier.mean for tier in tiers][:num_segments],
        num_segments,
        max_reassigned,
    )
    assigned = vendors.select(
        "vendor_id", *DIMENSIONS, _nearest_centroid(centroids).alias("segment")
    )
    return assigned.withColumn(
        "distance", sqrt(get(_squared_distances(means), "segment"))
    )


def _fit_kmeans(
    points: DataFrame, initial_centroids: Centroids, k: int, max_reassigned: float
) -> tuple[Centroids, Centroids]:
    """Run k-means to convergence and return the centroids that define the final segments, plus the segment means."""
    centroids, means = [], initial_centroids
    while True:
        all_nonempty = len(centroids) == len(means) == k
        while len(means) < k:
            means = [*means, _sample_next_centroid(points, means)]
        next_means, num_reassigned = _update_centroids(
            points, centroids or means, means
        )
        if all_nonempty and num_reassigned <= max_reassigned:
            return centroids, means
        centroids, means = means, next_means


def _update_centroids(
    points: DataFrame, previous_centroids: Centroids, centroids: Centroids
) -> tuple[Centroids, int]:
    """Run one iteration and return the non-empty segments' means and the number of reassigned vendors."""
    segment_stats = (
        points.withColumns(
            {
                "segment": _nearest_centroid(centroids),
                "earlier": _nearest_centroid(previous_centroids),
            }
        )
        .groupBy("segment")
        .agg(_mean_vector(), expr("sum(if(segment = earlier, 0, vendors)) AS moved"))
    )
    rows = sorted(segment_stats.collect())
    return [row.mean for row in rows], sum(row.moved for row in rows)


def _sample_next_centroid(points: DataFrame, centroids: Centroids) -> list[float]:
    """Sample a point weighted by squared distance, as in k-means++, using a hash to keep the draw deterministic."""
    uniform = (pmod(xxhash64(*DIMENSIONS), lit(2**40)) + 0.5) / 2**40
    priority = array_min(_squared_distances(centroids)) * col("vendors") / -log(uniform)
    return list(
        points.orderBy(priority.desc(), *DIMENSIONS).select(*DIMENSIONS).first()
    )


def _mean_vector() -> Column:
    means = (
        f"sum(bigint(rint({name} * 10)) * vendors) / (10 * sum(vendors))"
        for name in DIMENSIONS
    )
    return expr(f"array({', '.join(means)}) AS mean")


def _squared_distances(centroids: Centroids) -> Column:
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    squared_distance_sql = " + ".join(
        f"pow({name} - centre[{axis}], 2)" for axis, name in enumerate(DIMENSIONS)
    )
    return expr(f"transform(array({centroids_sql}), centre -> {squared_distance_sql})")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
