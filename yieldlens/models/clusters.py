"""Identify failure modes by clustering on operating conditions, without using error codes."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    coalesce,
    col,
    lit,
    struct,
)

from yieldlens.frames import create_literal_df
from yieldlens.functions.stats import sample_stddev
from yieldlens.operators.errors import extract_failures
from yieldlens.schema import CONDITION_COLUMNS
from yieldlens.storage.scratch import materialize

# Convergence tolerance: fitting stops when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.005
_MAX_ATTEMPTS = 20


def failure_mode_clusters(
    log_df: DataFrame,
    k: int = 4,
    features: Sequence[str] = CONDITION_COLUMNS,
    seed: int = 0,
    max_iterations: int = 200,
) -> DataFrame:
    """Cluster failures with k-means on their standardized conditions and return the clusters, largest first.

    Each row holds a centroid, in the original units, and the number of ``failures`` assigned to it. Fewer than
    ``k`` clusters are returned only if there are fewer than ``k`` distinct points.
    """
    failures_df = materialize(extract_failures(log_df).select(*features))
    clusters = _collect_points_if_few(failures_df, k)
    if clusters is None:
        clusters = _fit_k_means(failures_df, k, seed, max_iterations)
    sorted_clusters = sorted(clusters, key=lambda cluster: (-cluster[-1], *cluster))
    schema = f"cluster_no int, {', '.join(f'{name} double' for name in features)}, failures bigint"
    return create_literal_df(
        log_df.sparkSession,
        [(i, *cluster) for i, cluster in enumerate(sorted_clusters, 1)],
        schema,
    )


def _collect_points_if_few(failures_df: DataFrame, k: int) -> list[tuple] | None:
    """Collect the distinct points and their counts, or return None if there are more than ``k``.

    An approximate distinct count is checked first, which usually avoids the shuffle.
    """
    if failures_df.agg(approx_count_distinct(struct("*"))).first()[0] > 2 * k:
        return None
    points = failures_df.groupBy(failures_df.columns).count().take(k + 1)
    return points if len(points) <= k else None


def _fit_k_means(
    failures_df: DataFrame, k: int, seed: int, max_iterations: int
) -> list[tuple]:
    """Fit k-means and return ``k`` non-empty clusters as ``(*centroid, size)`` tuples."""
    features = failures_df.columns
    means, stddevs = failures_df.agg(
        array(*map(avg, features)),
        array(*[coalesce(sample_stddev(f), lit(1.0)) for f in features]),
    ).first()
    z_scores = [
        (col(name) - mean) / stddev
        for name, mean, stddev in zip(features, means, stddevs)
    ]
    features_df = failures_df.select(
        array_to_vector(array(*z_scores)).alias("features")
    )

    # k-means can produce an empty cluster, so retry with a different initialization.
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            seed=seed + attempt,
            initSteps=2 + attempt,
            tol=_TOLERANCE,
            maxIter=max_iterations,
        )
        model = kmeans.fit(features_df)
        if model.summary.numIter >= max_iterations:
            raise RuntimeError(
                f"k-means did not converge in {max_iterations} iterations"
            )
        sizes = model.summary.clusterSizes
        if len(model.clusterCenters()) == k and all(sizes):
            centroids = np.array(model.clusterCenters()) * stddevs + means
            return [
                (*centroid.tolist(), size) for centroid, size in zip(centroids, sizes)
            ]
    raise RuntimeError(f"found no {k} clusters in {_MAX_ATTEMPTS} attempts")
