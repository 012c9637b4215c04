"""Audio feature vectors for tracks, and their two-dimensional PCA projection."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.operators.plays import latest_features
from trackpulse.schemas import UNIT_MEASURES
from trackpulse.session import materialize

PCA_MEASURES = ("loudness", "tempo", "duration_ms", *UNIT_MEASURES)


def get_feature_points(
    track_features: DataFrame, feature_columns: Sequence[str] = UNIT_MEASURES
) -> DataFrame:
    """Return id_track and the latest feature values as doubles, dropping tracks missing any."""
    cast_exprs = [f"double({name}) as {name}" for name in feature_columns]
    return latest_features(track_features).selectExpr("id_track", *cast_exprs).dropna()


def _standardize(points: DataFrame) -> tuple[int, DataFrame]:
    """Return the row count and the points with each feature converted to a z-score."""
    stat_exprs = [
        f"array(avg({name}), if(min({name}) < max({name}), 1 / stddev_samp({name}), 0))"
        for name in PCA_MEASURES
    ]
    n_points, *scaling_params = points.selectExpr("count(*)", *stat_exprs).first()
    z_scores = {
        name: (F.col(name) - F.lit(mean)) * scale
        for name, (mean, scale) in zip(PCA_MEASURES, scaling_params)
    }
    return n_points, points.withColumns(z_scores)


def _principal_axes(standardized: DataFrame) -> np.ndarray:
    """Return unit axes as rows by descending variance, each with its largest loading positive."""
    n_features = len(PCA_MEASURES)
    lower_indices = np.tril_indices(n_features)
    product_sums = [
        f"sum({PCA_MEASURES[i]} * {PCA_MEASURES[j]})" for i, j in zip(*lower_indices)
    ]
    scatter_matrix = np.zeros((n_features, n_features))
    scatter_matrix[lower_indices] = standardized.selectExpr(*product_sums).first()
    axes = np.linalg.eigh(scatter_matrix, UPLO="L").eigenvectors.T[::-1]
    largest_loadings = axes[np.arange(n_features), np.abs(axes).argmax(axis=1)]
    return axes * np.sign(largest_loadings)[:, None]


def audio_feature_components(track_features: DataFrame) -> DataFrame:
    """Project each track's audio features onto the first two principal components, pc1 and pc2.

    Spark computes the scatter matrix of the standardized features; only that small matrix is
    decomposed on the driver. With fewer than three tracks, both values are null.
    """
    n_points, standardized = _standardize(
        materialize(get_feature_points(track_features, PCA_MEASURES))
    )
    if n_points < 3:
        return standardized.selectExpr(
            "id_track", "double(null) as pc1", "double(null) as pc2"
        )
    pc1, pc2 = (
        sum(float(loading) * F.col(name) for loading, name in zip(axis, PCA_MEASURES))
        for axis in _principal_axes(standardized)[:2]
    )
    return standardized.select("id_track", pc1.alias("pc1"), pc2.alias("pc2"))
