"""Queries that replay a stored table through a streaming job and return the final output.

The table is replayed in several batches, and the stream is stopped and resumed between them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackpulse.operators.plays import prepare_catalog
from trackpulse.plans.scratch import create_scratch_table
from trackpulse.session import scratch_location
from trackpulse.sources.plays_table import scan_plays, shard_bits_for
from trackpulse.sources.tables import read_table
from trackpulse.streaming import current_plays, ingest, windows
from trackpulse.streaming.runner import replay


def stream_ingest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match and upsert the stream of posts, then return the updated plays table."""
    table = create_scratch_table(spark, data_dir)
    inputs = [
        read_table(spark, data_dir, name) for name in ("tracks", "track_features")
    ]
    start_query = partial(
        ingest.stream_plays,
        catalog=prepare_catalog(*inputs, reused=True),
        table=table,
        history=scratch_location(spark, "history"),
        progress=scratch_location(spark, "progress"),
    )
    replay(spark, data_dir, ["posts"], "fetched_at", start_query)
    return scan_plays(spark, table)


def stream_dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of posts, keeping the first delivery of each."""
    output = scratch_location(spark, "first-deliveries")
    shard_bits = shard_bits_for(read_table(spark, data_dir, "posts"))
    start_query = partial(
        ingest.stream_first_deliveries, output=output, shard_bits=shard_bits
    )
    replay(spark, data_dir, ["posts"], "fetched_at", start_query)
    return ingest.read_first_deliveries(spark, output).select(
        "id_tweet", "text", "created_at"
    )


def stream_join_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each delivered post to its search response received within 30 minutes."""
    output = scratch_location(spark, "search-answers")
    start_query = partial(ingest.stream_search_answers, output=output)
    replay(spark, data_dir, ["post_pages", "search_pages"], "fetched_at", start_query)
    return ingest.read_search_answers(spark, output)


def stream_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per track and 30-minute window, handling duplicate and late writes."""
    output = scratch_location(spark, "track-counts")
    start_query = partial(windows.stream_track_counts, output=output)
    replay(spark, data_dir, ["play_history"], "row_id", start_query)
    return windows.read_counts(spark, output)


def stream_hashtag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags per sliding window, excluding the tracked hashtag.

    Windows are two hours long and slide every 30 minutes.
    """
    output = scratch_location(spark, "hashtag-counts")
    start_query = partial(windows.stream_hashtag_counts, output=output)
    replay(spark, data_dir, ["posts"], "fetched_at", start_query)
    return windows.read_hashtag_trends(spark, output)


def stream_track_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of repeated posts for each track, using a 30-minute session gap."""
    output = scratch_location(spark, "track-spans")
    start_query = partial(windows.stream_track_spans, output=output)
    replay(spark, data_dir, ["plays"], "id_tweet", start_query)
    return windows.read_track_bursts(spark, output)


def stream_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage against the monthly post quota."""
    output = scratch_location(spark, "usage")
    start_query = partial(windows.stream_daily_usage, output=output)
    replay(spark, data_dir, ["post_pages"], "page_id", start_query)
    return windows.read_quota_usage(spark, output)


def _run_aggregate_stream(
    spark: SparkSession, data_dir: str, standing: current_plays.IncrementalAggregate
) -> DataFrame:
    output = scratch_location(spark, "standing")
    start_query = partial(
        current_plays.stream_standing,
        output=output,
        standing=standing,
        shard_bits=shard_bits_for(read_table(spark, data_dir, "play_history")),
    )
    replay(spark, data_dir, ["play_history"], "row_id", start_query)
    return current_plays.read_standing(spark, output)


def stream_artist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain per-artist totals as batches of plays are upserted."""
    return _run_aggregate_stream(spark, data_dir, current_plays.artist_totals())


def stream_top_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the top 20 plays by popularity as batches are upserted."""
    return _run_aggregate_stream(spark, data_dir, current_plays.top_chart())
