"""Queries over the feed of raw posts."""

from pyspark.sql import DataFrame, SparkSession

from trackpulse.operators import hashtags, posts
from trackpulse.operators.plays import last_seen_id
from trackpulse.sources.tables import read_table


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's timestamp and its text stripped of tags, mentions, URLs and symbols."""
    return posts.clean_feed(read_table(spark, data_dir, "posts"))


def recent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate one poll by returning the latest 100 tagged posts after the stored cursor."""
    since_id = last_seen_id(read_table(spark, data_dir, "plays"))
    new_posts = posts.filter_since_id(read_table(spark, data_dir, "posts"), since_id)
    return posts.recent_posts(
        posts.latest_tagged_posts(new_posts, "text", "created_at")
    )


def cap_posts_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the collection limit to a backlog: keep the latest 100 tagged posts per 30 minutes."""
    tagged_posts = posts.latest_tagged_posts(
        read_table(spark, data_dir, "posts"), "created_at"
    )
    return posts.cap_per_interval(tagged_posts)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the stop words of all languages from the cleaned post texts."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return posts.remove_stop_words(clean_posts(spark, data_dir), stop_words)


def filter_latin_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned posts written entirely in Latin script."""
    return posts.clean_feed(read_table(spark, data_dir, "posts"), keep=posts.is_latin())


def top_post_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent hashtags, cashtags, mentions and URL hosts."""
    return hashtags.top_entities(read_table(spark, data_dir, "posts"))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring hashtag pairs with their lift."""
    return hashtags.hashtag_pairs(read_table(spark, data_dir, "posts"))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hashtag to a community, such as a music scene or a group of related stations."""
    return hashtags.hashtag_communities(read_table(spark, data_dir, "posts"))
