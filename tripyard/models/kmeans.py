"""K-means over a `point` array and a `weight`, with no empty clusters and guaranteed convergence.

MLlib finds good centres quickly, but may return fewer than requested or stop early.
`refine_centres` then iterates to convergence, using one aggregation (a row per centre) each time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Point = Sequence[float]


class Cluster(NamedTuple):
    """A cluster's centre, total point weight and weighted sum of squared distances."""

    centre: Point
    weight: int
    squared_error: float


def initialize_centres(points: DataFrame, k: int, starts: int = 1) -> list[Point]:
    """Return up to `k` initial centres from the best of `starts` runs, or none for empty input."""
    if points.isEmpty():
        return []
    vectors = points.select(array_to_vector(F.col("point")).alias("features"), "weight")
    # The default block solver fails when there are fewer than k distinct points.
    estimator = KMeans(k=k, weightCol="weight", solver="row", maxIter=50, tol=1e-5)
    models = [estimator.setSeed(seed).fit(vectors) for seed in range(starts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def assign_clusters(points: DataFrame, centres: Sequence[Point]) -> DataFrame:
    """Add `cluster` (the index of the nearest centre, lowest on ties) and `squared_error`."""

    def squared_distance_sql(centre: Point) -> str:
        deltas = (f"(point[{axis}] - {value!r}D)" for axis, value in enumerate(centre))
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    distances = F.array(*(F.expr(squared_distance_sql(centre)) for centre in centres))
    return (
        points.withColumn("distances", distances.cast("array<double>"))
        .withColumn("squared_error", F.array_min("distances"))
        .withColumn(
            "cluster", F.array_position("distances", F.col("squared_error")) - 1
        )
        .drop("distances")
    )


def refine_centres(
    points: DataFrame, centres: Sequence[Point], k: int, tolerance: float
) -> list[Cluster]:
    """Run Lloyd's algorithm until an update's relative error reduction is at most `tolerance`.

    Empty clusters are dropped, and while there are fewer than `k` the farthest point becomes a new
    centre. Every step reduces the error, so the loop terminates. Clusters are sorted by centre.
    """
    while centres:
        centres = sorted(centres)
        assigned = assign_clusters(points, centres)
        clusters, means = _compute_cluster_stats(assigned, centres)
        total_error = sum(cluster.squared_error for cluster in clusters)
        error_reduction = sum(
            cluster.weight * np.square(np.subtract(mean, cluster.centre)).sum()
            for cluster, mean in zip(clusters, means)
        )
        if len(clusters) < k and total_error > 0:
            centres = [
                *means,
                assigned.orderBy(F.desc("squared_error"), "point").first().point,
            ]
        elif error_reduction > tolerance * total_error:
            centres = means
        else:
            return clusters
    return []


def _compute_cluster_stats(
    assigned: DataFrame, centres: Sequence[Point]
) -> tuple[list[Cluster], list[Point]]:
    """Return the non-empty clusters and their weighted means.

    Offsets from the centre are averaged rather than the points, so that a cluster of identical
    points converges to exactly that point.
    """
    weight = F.col("weight")
    axes = range(len(centres[0]))
    centre = F.lit([list(centre) for centre in centres])[F.col("cluster")]
    mean_offsets = (
        F.sum(weight * (F.col("point")[axis] - F.col("centre")[axis])) / F.sum(weight)
        for axis in axes
    )
    cluster_stats = (
        assigned.withColumn("centre", centre)
        .groupBy("cluster")
        .agg(
            F.sum(weight),
            F.sum(weight * F.col("squared_error")),
            F.array(*mean_offsets),
        )
    )
    rows = sorted(cluster_stats.collect())
    clusters = [
        Cluster(centres[index], total_weight, error)
        for index, total_weight, error, _ in rows
    ]
    return clusters, [
        np.add(centres[index], offset).tolist() for index, _, _, offset in rows
    ]
