"""User segmentation: k-means clustering of users with similar profiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    desc,
    lit,
    pmod,
    posexplode,
    size,
)

from nextpick.functions.matrices import to_list_array
from nextpick.operators.kmeans import Clustering, fit_kmeans, assign_clusters
from nextpick.operators.profiles import NumberedFeatures, densify_profiles
from nextpick.runtime import checkpoint_and_measure

CONVERGENCE_THRESHOLD = 0.01


def segment_users(
    profiles: DataFrame, features: DataFrame, segments: int
) -> tuple[DataFrame, DataFrame]:
    """Return assignments ``(user_id, segment_no, squared_distance)`` and a summary ``(segment_no, users, mean_profile)``.

    No segment is empty, and there are fewer than ``segments`` only if there are fewer distinct profiles.
    """
    vectors = densify_profiles(profiles, NumberedFeatures.of(features))
    points, metrics = checkpoint_and_measure(vectors, width=F.max(size("vector")))
    clustering = fit_kmeans(
        points,
        _init_centroids(points, segments, metrics["width"] or 1),
        CONVERGENCE_THRESHOLD,
    )
    nonempty = Clustering(*(field[clustering.sizes > 0] for field in clustering))

    assignments = assign_clusters(points, nonempty).select(
        "user_id", col("cell").alias("segment_no"), "squared_distance"
    )
    summary = {
        "segment_no": np.arange(len(nonempty.sizes)),
        "users": nonempty.sizes,
        "mean_profile": to_list_array(nonempty.means),
    }
    return assignments, points.sparkSession.createDataFrame(pa.table(summary))


def _init_centroids(points: DataFrame, segments: int, num_features: int) -> np.ndarray:
    """Return initial centroids: the mean profile for each of the most common top features, and one for all others.

    k-means can only improve on its initialization, so the segments are never worse than this baseline grouping.
    """
    top_feature = array_position("vector", array_max("vector"))
    counts = points.groupBy(top_feature.alias("favourite")).count()
    most_common = [
        row["favourite"]
        for row in counts.orderBy(desc("count"), "favourite").take(segments - 1)
    ]
    group = pmod(
        array_position(lit(most_common).cast("array<long>"), top_feature) - 1, segments
    ).alias("group")
    weights = points.select(group, "vector").select(
        "group", posexplode("vector").alias("feature", "weight")
    )
    group, feature, mean = map(
        np.asarray, weights.groupBy("group", "feature").avg("weight").toArrow().columns
    )
    centroids = np.zeros((segments, num_features))
    centroids[group, feature] = mean
    return centroids
