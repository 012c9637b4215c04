"""Cluster tracks into moods with k-means on their unit-range audio features.

k-means|| initialization (Bahmani et al., 2012) samples from all tracks, weighted by distance from
the centroids chosen so far, so even a small cluster is found if it is well separated. Of several
restarts, the one with the lowest cost over all tracks is kept.
"""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.learning.sound import get_feature_points
from trackpulse.schemas import UNIT_MEASURES
from trackpulse.session import materialize

NUM_RESTARTS = 5


def _fit_best_centroids(
    points: DataFrame, k: int, seed: int, tolerance: float, max_iter: int
) -> np.ndarray:
    vectors = points.select(array_to_vector(F.array(*UNIT_MEASURES)).alias("features"))

    def fit_kmeans(restart: int) -> tuple[float, list]:
        model = KMeans(k=k, seed=seed + restart, tol=tolerance, maxIter=max_iter).fit(
            vectors
        )
        return model.summary.trainingCost, np.array(model.clusterCenters()).tolist()

    with ThreadPoolExecutor() as pool:
        return np.array(min(pool.map(fit_kmeans, range(NUM_RESTARTS)))[1])


def _squared_distances(centroids: np.ndarray) -> Column:
    def squared_distance(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(UNIT_MEASURES, centroid)
        )

    return F.expr(f"array({', '.join(map(squared_distance, centroids.tolist()))})")


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    nearest = F.expr("int(array_position(gaps, array_min(gaps))) - 1")
    return points.withColumn("gaps", _squared_distances(centroids)).withColumn(
        "mood_id", nearest
    )


def _compute_centroids(assigned: DataFrame) -> np.ndarray:
    return np.array(sorted(assigned.groupBy("mood_id").avg(*UNIT_MEASURES).collect()))[
        :, 1:
    ]


def cluster_track_moods(
    track_features: DataFrame,
    k: int = 8,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_iter: int = 300,
) -> DataFrame:
    """Return each track's zero-based mood_id and its distance to the mean of that cluster.

    On convergence, every centroid is within ``tolerance`` of its cluster's mean, and a cluster is
    empty only if there are fewer than ``k`` distinct points. Raises RuntimeError if the clustering
    does not converge.
    """
    points = materialize(get_feature_points(track_features))
    if points.isEmpty():
        return points.selectExpr("id_track", "0 as mood_id", "0D as distance")
    centroids = _fit_best_centroids(points, k, seed, tolerance, max_iter)
    n_clusters = points.select(*UNIT_MEASURES).distinct().limit(k).count()
    for _ in range(max_iter):
        assigned = _assign_clusters(points, centroids)
        means = _compute_centroids(assigned)
        if len(means) < n_clusters:
            farthest_first = _assign_clusters(points, means).orderBy(
                F.array_min("gaps").desc(), "id_track"
            )
            means = np.vstack([means, farthest_first.select(*UNIT_MEASURES).first()])
        elif (
            len(centroids) == n_clusters
            and np.linalg.norm(means - centroids, axis=1).max() <= tolerance
        ):
            distance = F.sqrt(F.get(_squared_distances(means), "mood_id"))
            return assigned.select("id_track", "mood_id", distance.alias("distance"))
        centroids = means
    raise RuntimeError(f"the moods did not settle to within {tolerance}")
