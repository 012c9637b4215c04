"""Queries that match posts to tracks and evaluate match quality."""

from pyspark.sql import DataFrame, SparkSession

from trackpulse.operators import fuzzy_matching, match_quality, matching, tfidf_matching
from trackpulse.operators.posts import clean_feed, dedupe_feed_posts
from trackpulse.operators.searches import rerank_hits
from trackpulse.sources.responses import read_tracks
from trackpulse.sources.tables import read_table


def _read_posts_and_tracks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return clean_feed(read_table(spark, data_dir, "posts")), read_table(
        spark, data_dir, "tracks"
    )


def match_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each post to the best catalog track whose full title appears in its text."""
    return matching.match_catalog(*_read_posts_and_tracks(spark, data_dir)).drop(
        "match_rank"
    )


def match_catalog_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match posts that fail exact matching because of one misspelled title word."""
    return fuzzy_matching.match_catalog_fuzzy(*_read_posts_and_tracks(spark, data_dir))


def match_catalog_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three candidate tracks for each post by TF-IDF similarity."""
    return tfidf_matching.match_catalog_tfidf(*_read_posts_and_tracks(spark, data_dir))


def rerank_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit whose tokens best match the query text for each landed search."""
    return rerank_hits(read_tracks(read_table(spark, data_dir, "search_pages")))


def match_annotated_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the person annotations in posts to catalog artists."""
    posts = dedupe_feed_posts(read_table(spark, data_dir, "posts"))
    return matching.match_annotated_artists(
        posts, read_table(spark, data_dir, "tracks")
    )


def match_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate of catalog matching against manual labels."""
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("posts", "tracks", "match_reviews")
    ]
    return match_quality.match_error_rate(*inputs)


def sample_plays_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten plays per day for manual review."""
    return match_quality.sample_for_review(read_table(spark, data_dir, "plays"))


def suspect_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored plays whose post text has little overlap with the track title."""
    return match_quality.suspect_matches(read_table(spark, data_dir, "plays"))


def rematch_suspect_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rematch suspect plays whose post text mentions a better-matching catalog track."""
    tracks = read_table(spark, data_dir, "tracks")
    return match_quality.rematch_suspects(read_table(spark, data_dir, "plays"), tracks)
