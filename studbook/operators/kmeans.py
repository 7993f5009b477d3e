"""Two-dimensional K-means, initialised from an existing cluster assignment.

MLlib's K-means chooses its own initial centroids and may return fewer clusters than requested. A
warm start guarantees a result at least as good as the initial assignment, because no iteration
can increase the within-cluster sum of squares.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from studbook.functions.statistics import has_multiple_values
from studbook.operators.convergence import iterate_until_converged

Point = tuple[float, float]


def refine_clusters(
    points: DataFrame, start: Column, k: int, tolerance: float
) -> Column:
    """Run K-means and return an expression that maps ``x`` and ``y`` to a cluster ID.

    IDs start at 1 in ascending order of cluster mean. ``points`` has ``x``, ``y`` and ``count``,
    and is aggregated once per iteration. ``start`` assigns it to at most ``k`` initial clusters.
    The fit converges when there are ``k`` clusters, or one per distinct point, and every centroid
    is within ``tolerance`` of its cluster's mean.
    """
    centroids: list[Point] = []
    for _ in iterate_until_converged("the clusters"):
        assignment = _nearest_centroid(centroids) if centroids else start
        clusters = _summarise_clusters(points, assignment)
        if not clusters:
            return F.lit(None).cast("int")
        new_seeds = _reseed_centroids(clusters, k - len(clusters))
        if centroids and not new_seeds:
            if all(
                math.dist(centroids[c.cluster], c.mean) <= tolerance for c in clusters
            ):
                break
        centroids = [tuple(c.mean) for c in clusters] + new_seeds
    return F.array_position(F.lit([c.cluster for c in clusters]), assignment).cast(
        "int"
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    xs, ys = (F.lit(list(values)) for values in zip(*centroids))
    distances = F.zip_with(xs, ys, lambda x, y: F.hypot(F.col("x") - x, F.col("y") - y))
    return F.array_position(distances, F.array_min(distances)) - 1


def _summarise_clusters(points: DataFrame, assignment: Column) -> list[Row]:
    """Collect one row of summary statistics per cluster, sorted by mean."""

    def mean(value: Column) -> Column:
        return F.sum(value * F.col("count")) / F.sum("count")

    x, y = F.col("x"), F.col("y")
    clusters = points.groupBy(assignment.alias("cluster")).agg(
        F.array(mean(x), mean(y)).alias("mean"),
        (F.sum("count") * (mean(x * x + y * y) - mean(x) ** 2 - mean(y) ** 2)).alias(
            "scatter"
        ),
        F.when(has_multiple_values(x), F.array(F.max(x), F.max_by(y, x)))
        .when(has_multiple_values(y), F.array(F.max(x), F.max(y)))
        .alias("edge_point"),
    )
    # Round x so that means differing only by floating-point error are ordered by y.
    return sorted(clusters.collect(), key=lambda c: (round(c.mean[0], 9), c.mean[1]))


def _reseed_centroids(clusters: list[Row], n_missing: int) -> list[Point]:
    """Seed new centroids at boundary points of the clusters with the highest sum of squares.

    Clusters with only one distinct point are skipped.
    """
    splittable = sorted((c for c in clusters if c.edge_point), key=lambda c: -c.scatter)
    return [tuple(c.edge_point) for c in splittable[:n_missing]]
