"""Queries that transform landed API responses and raw posts into plays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.functions.artists import encode_artists
from trackpulse.jobs import ingest
from trackpulse.operators import searches
from trackpulse.operators.plays import with_post_url
from trackpulse.operators.posts import clean_page_posts, filter_since_id
from trackpulse.plans.scratch import create_scratch_table
from trackpulse.schemas import MEASURES, PLAY_COLUMNS
from trackpulse.session import scratch_location
from trackpulse.sources import responses
from trackpulse.sources.plays_table import scan_plays
from trackpulse.sources.tables import read_table


def ingest_posts_to_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full scheduled ingest (extract, stage, upsert, archive) and return the plays table."""
    table = create_scratch_table(spark, data_dir)
    run_at = ingest.get_latest_landing_time(spark, data_dir)
    ingest.run_ingest(
        spark, data_dir, table, scratch_location(spark, "history"), run_at
    )
    return scan_plays(spark, table)


def extract_batch_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plays from landed responses, stage them as a CSV batch and read them back."""
    return ingest.extract_batch(spark, data_dir, scratch_location(spark, "staging"))


def resume_ingest_from_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion after the highest stored ID and return the new plays with that cursor."""
    table = create_scratch_table(spark, data_dir)
    since_id = ingest.resume_ingest(spark, data_dir, table)
    new_plays = filter_since_id(scan_plays(spark, table), since_id)
    return new_plays.withColumn("since_id", F.lit(since_id).cast("bigint"))


def build_plays_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plays table by matching tagged raw posts to the catalog."""
    return ingest.ingest_from_catalog(
        spark, data_dir, scratch_location(spark, "plays")
    ).read()


def read_post_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts in the landed pages, with entity counts by type."""
    posts = responses.read_posts(read_table(spark, data_dir, "post_pages"))
    entity_counts = {
        f"n_{entity_type}": F.coalesce(
            F.array_size(f"entities.{entity_type}"), F.lit(0)
        )
        for entity_type in ("hashtags", "cashtags", "mentions", "urls")
    }
    return posts.withColumns(entity_counts).drop("entities")


def read_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits in the landed search responses, with their rank and query text."""
    hits = responses.read_tracks(read_table(spark, data_dir, "search_pages"))
    return hits.select("*", *encode_artists(hits.artists)).drop("artists")


def read_feature_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest audio features for each track in the landed feature responses."""
    return responses.read_features(read_table(spark, data_dir, "feature_pages"))


def _read_cleaned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_page_posts(
        responses.read_posts(read_table(spark, data_dir, "post_pages"))
    )


def join_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each landed post to the top search hit for its text, dropping unmatched posts."""
    hits = responses.read_tracks(read_table(spark, data_dir, "search_pages"))
    matched = searches.join_search_hits(_read_cleaned_posts(spark, data_dir), hits)
    return with_post_url(matched).select(
        [name for name in PLAY_COLUMNS if name not in MEASURES]
    )


def pending_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned post texts that still need a track search."""
    searched_texts = responses.read_searched_texts(
        read_table(spark, data_dir, "search_pages")
    )
    return searches.pending_searches(
        _read_cleaned_posts(spark, data_dir), searched_texts
    )


def track_id_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch played track IDs for bulk feature requests and write the ID lists to Parquet."""
    batches = searches.track_id_batches(read_table(spark, data_dir, "plays"))
    searches.build_request_id_lists(batches).write.parquet(
        scratch_location(spark, "feature-requests")
    )
    return batches
