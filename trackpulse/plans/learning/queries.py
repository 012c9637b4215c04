"""Queries that fit a model and apply it to every post or track."""

from pyspark.sql import DataFrame, SparkSession

from trackpulse.learning import (
    match_ranker,
    moods,
    neighbours,
    popularity,
    post_classifier,
    sound,
)
from trackpulse.operators.posts import clean_feed
from trackpulse.sources.tables import read_table


def learn_match_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranker on manual labels and predict which track, if any, each post mentions."""
    return match_ranker.learn_match_ranker(
        clean_feed(read_table(spark, data_dir, "posts")),
        read_table(spark, data_dir, "tracks"),
        read_table(spark, data_dir, "match_reviews"),
    )


def classify_track_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each post mentions a track."""
    posts = read_table(spark, data_dir, "posts")
    return post_classifier.classify_track_posts(
        posts, read_table(spark, data_dir, "match_reviews")
    )


def predict_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's popularity from its audio features, release metadata and artists."""
    features = read_table(spark, data_dir, "track_features")
    return popularity.predict_popularity(
        read_table(spark, data_dir, "tracks"), features
    )


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's five nearest neighbours by audio features."""
    return neighbours.find_similar_tracks(read_table(spark, data_dir, "track_features"))


def cluster_track_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track to one of eight mood clusters."""
    return moods.cluster_track_moods(read_table(spark, data_dir, "track_features"))


def audio_feature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each track's audio features onto two dimensions."""
    return sound.audio_feature_components(read_table(spark, data_dir, "track_features"))
