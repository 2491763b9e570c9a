"""Cluster counties by class distribution using k-means.

Clusters are initialized by grouping on the largest share. Iterations can only improve the fit, so
the result is never worse than grouping by dominant class. MLlib's DataFrame k-means does not
accept initial centroids, and its random initialization depends on partitioning.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.runtime import get_rows_per_task
from wellgrid.storage import checkpoint_with_metrics

Centroids = list[list[float]]

_MAX_ITERATIONS = 500


def cluster_shares(
    df: DataFrame,
    share_cols: Sequence[str],
    cluster_count: int = 6,
    tolerance: float = 0.004,
) -> DataFrame:
    """Run k-means on ``share_cols`` and add a zero-based ``cluster_id``.

    Produces fewer than ``cluster_count`` clusters only if there are fewer distinct share vectors.
    Converges when no centroid moves by more than ``tolerance``. Only centroids are collected to
    the driver.
    """
    points, metrics = checkpoint_with_metrics(
        df.withColumn("_point", F.array(*share_cols)), n="count(*)"
    )
    points = points.coalesce(metrics["n"] // get_rows_per_task(df.sparkSession) + 1)
    initial_cluster = (
        f"least(array_position(_point, array_max(_point)), {cluster_count})"
    )
    centroids = _compute_centroids(
        points.selectExpr("*", f"{initial_cluster} AS cluster_id"), share_cols
    )
    if not centroids:
        return df.withColumn("cluster_id", F.lit(0))

    for _ in range(_MAX_ITERATIONS):
        centroids = _add_farthest_centroids(points, centroids, cluster_count)
        assigned_df = _assign_clusters(points, centroids)
        new_centroids = _compute_centroids(assigned_df, share_cols)
        if (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, new_centroids, centroids)) <= tolerance
        ):
            return assigned_df.select(*df.columns, "cluster_id")
        centroids = new_centroids
    raise RuntimeError(f"k-means did not converge in {_MAX_ITERATIONS} passes")


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    centroids_expr = f"from_json('{json.dumps(centroids)}', 'array<array<double>>')"
    squared_diffs = "zip_with(_point, centre, (p, c) -> (p - c) * (p - c))"
    return points.selectExpr(
        "*",
        f"transform({centroids_expr}, centre -> aggregate({squared_diffs}, 0D, (sum, s) -> sum + s)) AS _gaps",
        "array_min(_gaps) AS _gap",
        "int(array_position(_gaps, array_min(_gaps))) - 1 AS cluster_id",
    )


def _compute_centroids(assigned_df: DataFrame, share_cols: Sequence[str]) -> Centroids:
    """Compute each cluster's mean, rounded to remove floating-point noise from summation order."""
    means = assigned_df.groupBy("cluster_id").avg(*share_cols).collect()
    return [[round(value, 12) for value in mean] for _, *mean in sorted(means)]


def _add_farthest_centroids(
    points: DataFrame, centroids: Centroids, cluster_count: int
) -> Centroids:
    """Add centroids farthest-first, up to ``cluster_count`` or until no distinct points remain."""
    while len(centroids) < cluster_count:
        candidates = _assign_clusters(points, centroids).filter("_gap > 1e-22")
        farthest = candidates.orderBy(F.desc("_gap"), "_point").select("_point").first()
        if farthest is None:
            break
        centroids = [*centroids, farthest["_point"]]
    return centroids
