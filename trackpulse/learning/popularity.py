"""Predict track popularity from audio features, release metadata and artists."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.artists import credited_artist_ids
from trackpulse.operators.joins import lookup_join
from trackpulse.operators.plays import latest_features
from trackpulse.schemas import UNIT_MEASURES
from trackpulse.session import materialize

# Plausible range of each feature. Out-of-range values are clamped to the nearest bound.
_FEATURE_RANGES = {
    **dict.fromkeys(UNIT_MEASURES, (0, 1)),
    "loudness": (-60, 5),
    "tempo": (30, 250),
    "duration_ms": (0, 900_000),
    "mode": (0, 1),
    "explicit": (0, 1),
    "release_year": (1900, 2100),
}

# Shrink each artist's effect towards zero by adding this many pseudo-tracks with zero residual.
_PRIOR_TRACKS = 2.0
# Weight of a featured artist relative to the lead artist.
_FEATURED_ARTIST_WEIGHT = 0.2
_DEFAULT_POPULARITY = 50.0


def _clamp(value: Column, low: float, high: float) -> Column:
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def _build_examples(tracks: DataFrame, track_features: DataFrame) -> DataFrame:
    year = F.nullif(
        F.regexp_extract("release_date", r"\A\d{4}", 0).try_cast("int"), F.lit(0)
    )
    split_name = (
        F.when(F.isnull("popularity"), "unlabelled")
        .when(F.col("id_track").rlike(r"[0-9]\z"), "test")
        .otherwise("train")
    )
    tracks_with_features = tracks.join(latest_features(track_features), "id_track")
    return tracks_with_features.withColumn("release_year", year).select(
        "id_track",
        split_name.alias("split_name"),
        "popularity",
        credited_artist_ids(tracks.artists).alias("artist_ids"),
        F.get("artists", 0)["id"].alias("lead_id"),
        *[
            _clamp(F.col(name).cast("double"), *bounds).alias(name)
            for name, bounds in _FEATURE_RANGES.items()
        ],
    )


def _fit_audio_regression(training: DataFrame) -> Column:
    """Fit a ridge regression with mean imputation and return its prediction as a column."""
    stats = training.agg(
        F.avg("popularity"),
        F.min("popularity") < F.max("popularity"),
        *[F.when(F.min(name) < F.max(name), F.avg(name)) for name in _FEATURE_RANGES],
    )
    label_mean, label_varies, *feature_means = stats.first()
    features = [
        F.coalesce(name, F.lit(mean))
        for name, mean in zip(_FEATURE_RANGES, feature_means)
        if mean is not None
    ]
    if not (label_varies and features):
        return F.lit(_DEFAULT_POPULARITY if label_mean is None else label_mean)
    estimator = LinearRegression(labelCol="popularity", regParam=0.1, solver="normal")
    model = estimator.fit(
        training.withColumn("features", array_to_vector(F.array(*features)))
    )
    terms = [
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    ]
    return sum(terms, F.lit(model.intercept))


def _compute_artist_effect(examples: DataFrame) -> DataFrame:
    """Return, for each track, the weighted mean of its artists' smoothed training residuals."""
    credits = examples.withColumn("artist_id", F.explode("artist_ids")).withColumn(
        "weight",
        F.when(F.col("artist_id") == F.col("lead_id"), 1.0).otherwise(
            _FEATURED_ARTIST_WEIGHT
        ),
    )
    weight = F.col("weight")
    residual = F.col("popularity") - F.col("expected")
    artist_effects = (
        credits.filter("split_name = 'train'")
        .groupBy("artist_id")
        .agg(
            (F.sum(weight * residual) / (F.sum(weight) + _PRIOR_TRACKS)).alias("record")
        )
    )
    return (
        lookup_join(credits, artist_effects, "artist_id", "left")
        .groupBy("id_track")
        .agg((F.sum(weight * F.col("record")) / F.sum(weight)).alias("bonus"))
    )


def predict_popularity(tracks: DataFrame, track_features: DataFrame) -> DataFrame:
    """Return split_name and actual and predicted popularity (0-100) for tracks with features.

    Tracks whose id ends in a digit are held out for testing, and never influence the model.
    """
    examples = materialize(_build_examples(tracks, track_features))
    base_prediction = _fit_audio_regression(examples.filter("split_name = 'train'"))
    examples = examples.withColumn("expected", base_prediction)
    predicted = _clamp(F.col("expected") + F.coalesce("bonus", F.lit(0.0)), 0, 100)
    return examples.join(_compute_artist_effect(examples), "id_track", "left").select(
        "id_track", "split_name", "popularity", predicted.alias("predicted")
    )
