"""Lloyd's k-means over a checkpointed DataFrame with a ``vector`` column.

MLlib's k-means has partition-dependent initialization and may leave clusters empty. This implementation starts
from given centroids, reseeds empty clusters, and produces the same assignments regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from nextpick.functions.matrices import slice_batch, to_matrix
from nextpick.operators.reduction import sum_over_partitions

# Round centroids to this many decimals so that floating-point summation order cannot affect ties.
CENTRE_DECIMALS = 10
SAME_POINT_TOLERANCE = 1e-16


class Clustering(NamedTuple):
    """K-means result. Points are assigned to the nearest of ``centres``; ``means`` and ``sizes`` are per cluster."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray


def compute_proximity_scores(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score each vector against each centroid. A higher score means a closer centroid."""
    return vectors @ centroids.T - (centroids**2).sum(axis=1) / 2


def fit_kmeans(
    points: DataFrame,
    centroids: np.ndarray,
    settled: float,
    steps: int | None = None,
    refill: bool = True,
) -> Clustering:
    """Refine ``centroids`` until the fraction of points that would change cluster is at most ``settled``.

    Each iteration reduces the total squared distance, so convergence is guaranteed; ``steps`` caps the iterations
    when an approximation is enough. With ``refill``, a cluster stays empty only if there are fewer distinct vectors
    than clusters. The broadcast size is two vectors per cluster.
    """
    clustering, _ = _run_lloyd_iteration(points, centroids, centroids)
    for _ in count() if steps is None else range(steps):
        centroids = clustering.means.copy()
        empty_clusters = np.flatnonzero(clustering.sizes == 0)
        farthest_point = (
            _find_farthest_point(points, clustering)
            if refill and len(empty_clusters)
            else None
        )
        if farthest_point is not None:
            centroids[empty_clusters[0]] = farthest_point
        next_clustering, num_reassigned = _run_lloyd_iteration(
            points, centroids, clustering.centres
        )
        if (
            farthest_point is None
            and num_reassigned <= settled * clustering.sizes.sum()
        ):
            break
        clustering = next_clustering
    return clustering


def _run_lloyd_iteration(
    points: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[Clustering, int]:
    """Run one iteration, returning the clustering and the number of points reassigned since ``previous_centroids``."""
    centroids = centroids.round(CENTRE_DECIMALS)
    num_clusters, num_dims = centroids.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch], centroid_sets: np.ndarray
    ) -> np.ndarray:
        sums = np.zeros((num_clusters, num_dims + 2))
        for batch in batches:
            for chunk in slice_batch(batch, num_clusters):
                vectors = to_matrix(chunk["vector"])
                labels, previous_labels = (
                    compute_proximity_scores(vectors, c).argmax(axis=1)
                    for c in centroid_sets
                )
                for column, weights in enumerate(
                    [*vectors.T, None, labels != previous_labels]
                ):
                    sums[:, column] += np.bincount(labels, weights, num_clusters)
        return sums.ravel()

    centroid_sets = np.stack([centroids, previous_centroids])
    sums = sum_over_partitions(
        points.select("vector"),
        aggregate_partition,
        centroid_sets,
        num_clusters * (num_dims + 2),
    ).reshape(num_clusters, -1)
    sizes = sums[:, num_dims].astype(np.int64)
    means = np.where(
        sizes[:, None] > 0,
        sums[:, :num_dims] / np.maximum(sizes, 1)[:, None],
        centroids,
    )
    return Clustering(centroids, means, sizes), int(sums[:, -1].sum())


def _find_farthest_point(
    points: DataFrame, clustering: Clustering
) -> np.ndarray | None:
    """Return the point farthest from its cluster mean, or None if every cluster contains only identical vectors."""
    candidates = assign_clusters(points.select("vector"), clustering).filter(
        col("squared_distance") > SAME_POINT_TOLERANCE
    )
    row = candidates.orderBy(
        desc(F.round("squared_distance", CENTRE_DECIMALS)), "vector"
    ).first()
    return None if row is None else np.array(row["vector"])


def assign_clusters(points: DataFrame, clustering: Clustering) -> DataFrame:
    """Add each point's cluster ID (``cell``) and its ``squared_distance`` to the cluster mean."""
    broadcast_clusters = points.sparkSession.sparkContext.broadcast(
        (clustering.centres, clustering.means)
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centroids, means = broadcast_clusters.value
        for batch in batches:
            for chunk in slice_batch(batch, len(centroids)):
                vectors = to_matrix(chunk["vector"])
                labels = compute_proximity_scores(vectors, centroids).argmax(axis=1)
                squared_distances = ((vectors - means[labels]) ** 2).sum(axis=1)
                yield chunk.append_column("cell", labels).append_column(
                    "squared_distance", squared_distances
                )

    assignment_schema = StructType.fromDDL("cell long, squared_distance double")
    return points.mapInArrow(
        process_partition, StructType([*points.schema, *assignment_schema])
    )
