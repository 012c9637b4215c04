"""Queries on tracks and their audio metrics."""

from pyspark.sql import DataFrame, SparkSession

from trackpulse.operators import correlations, metrics, tracks
from trackpulse.session import scratch_location
from trackpulse.sources.tables import read_table


def daily_track_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played tracks per day, with previous rank and days on the chart."""
    return tracks.daily_track_chart(read_table(spark, data_dir, "plays"))


def popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's popularity history with validity intervals."""
    return tracks.popularity_history(read_table(spark, data_dir, "plays"))


def track_version_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each song's reissues and versions under a canonical track, with play counts."""
    plays = read_table(spark, data_dir, "plays")
    return tracks.track_version_groups(read_table(spark, data_dir, "tracks"), plays)


def metric_range_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of played tracks per 20-point bucket of each 0-100 metric."""
    return metrics.metric_range_shares(read_table(spark, data_dir, "plays"))


def track_character_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays in a cube over speechiness, instrumentalness, liveness and mode."""
    return metrics.track_character_cube(read_table(spark, data_dir, "plays"))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the chart metrics."""
    return correlations.metric_correlations(read_table(spark, data_dir, "plays"))


def listening_mood_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the audio metrics of plays by weekday and hour, with subtotals."""
    return metrics.listening_mood_rollup(read_table(spark, data_dir, "plays"))
