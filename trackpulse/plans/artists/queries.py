"""Artist-level queries."""

from pyspark.sql import DataFrame, SparkSession

from trackpulse.operators import artist_network, artists
from trackpulse.sources.tables import read_table


def split_play_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per play and credited artist."""
    return artists.split_play_artists(read_table(spark, data_dir, "plays"))


def artist_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's play count and the mean of every chart metric over those plays."""
    return artists.artist_metrics(read_table(spark, data_dir, "plays"))


def compare_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each artist's tracks with those of all artists on each metric."""
    features = read_table(spark, data_dir, "track_features")
    return artists.compare_artists(read_table(spark, data_dir, "tracks"), features)


def trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten artists by growth in the last seven days over the prior seven."""
    return artists.trending_artists(read_table(spark, data_dir, "plays"))


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists who share tracks, with the play counts of those tracks."""
    plays = read_table(spark, data_dir, "plays")
    return artist_network.artist_collaborations(
        read_table(spark, data_dir, "tracks"), plays
    )


def artist_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the artist collaboration graph."""
    return artist_network.artist_components(read_table(spark, data_dir, "tracks"))


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's centrality in the collaboration graph."""
    return artist_network.artist_influence(read_table(spark, data_dir, "tracks"))
