"""Streaming ingestion of posts and search responses into keyed tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackpulse.functions.entities import TRACKED_HASHTAG
from trackpulse.functions.text import POST_URL_PREFIX
from trackpulse.functions.times import HALF_HOUR_SECONDS, format_batch_id
from trackpulse.operators.joins import union_batches
from trackpulse.operators.matching import select_best_matches
from trackpulse.operators.plays import Catalog, assemble_plays, prune_catalog
from trackpulse.operators.posts import clean_posts, filter_hashtag
from trackpulse.operators.ranking import first_per_group
from trackpulse.operators.searches import select_top_hits, join_hits_within_window
from trackpulse.schemas import PLAY_COLUMNS, TABLE_SCHEMAS
from trackpulse.session import materialize, materialize_table
from trackpulse.sources.history import archive_batch
from trackpulse.sources.keyed_table import KeyedTable, TableLayout
from trackpulse.sources.plays_table import MAX_SHARD_BITS, create_plays, post_layout
from trackpulse.sources.responses import read_posts, read_tracks
from trackpulse.sources.tables import stream_table
from trackpulse.streaming.runner import start_stream

_SHARD_SECONDS = 6 * 60 * 60
_ARRIVAL_SHARD_EXPR = f"floor(unix_seconds(fetched_at) / {_SHARD_SECONDS})"
_HIT_SCHEMA = "search_id bigint, id_track string, popularity int"
_DELIVERY_COLUMNS = ("fetched_at", "page_id", "item_no", "id_tweet", "text_tweet")

HITS_LAYOUT = TableLayout(
    f"fetched_at timestamp, text_tweet string, {_HIT_SCHEMA}",
    ["fetched_at", "search_id"],
    _ARRIVAL_SHARD_EXPR,
)
MATCHED_DELIVERIES_LAYOUT = TableLayout(
    "fetched_at timestamp, page_id bigint, item_no int, id_tweet bigint, text_tweet string, "
    f"{_HIT_SCHEMA}, wait_ms bigint",
    ["fetched_at", "page_id", "item_no"],
    _ARRIVAL_SHARD_EXPR,
)


def _duplicate_flags_by_shard(table: KeyedTable) -> Column:
    """Collect distinct (shard, ``is_repeat``) pairs. True sorts last, so ``dict()`` retains it."""
    return F.sort_array(F.collect_set(F.struct(table.shard, "is_repeat")))


def stream_plays(
    spark: SparkSession,
    input_dir: str,
    catalog: Catalog,
    table: str,
    history: str,
    progress: str,
    every: str | None = None,
    hashtag: str = TRACKED_HASHTAG,
    url_prefix: str = POST_URL_PREFIX,
    horizon: str | None = None,
) -> StreamingQuery:
    """Match incoming posts to the catalog, upsert the plays, and then archive each batch.

    Each batch is archived under its latest ``fetched_at`` and its batch ID, both of which are
    stable across replays. The latest delivery of a post is kept regardless of arrival order,
    unless ``horizon`` is set, in which case duplicates within it are dropped before matching.
    """
    plays = create_plays(spark, table)
    layout = replace(plays.layout, schema="id_tweet bigint, fetched_at timestamp")
    versions = KeyedTable.create(spark, f"{progress}/versions", layout)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned = materialize_table(batch_df)
        stored_versions = versions.read(versions.shards_of(cleaned)).toDF(
            "stored_id", "stored_at"
        )
        updates = (
            cleaned.join(stored_versions, F.expr("stored_id = id_tweet"), "left")
            .filter("(stored_at > fetched_at) is not true")
            .select(*cleaned.columns, F.isnotnull("stored_id").alias("is_repeat"))
        )
        pruned_catalog = prune_catalog(catalog, cleaned)
        matched = select_best_matches(
            updates, pruned_catalog.index, version="fetched_at"
        )
        passthrough_columns = ("fetched_at", "is_repeat")
        batch_plays = materialize(
            assemble_plays(matched, pruned_catalog, url_prefix, *passthrough_columns)
        )
        version_shard_flags, play_shard_flags, run_time = batch_plays.agg(
            _duplicate_flags_by_shard(versions),
            _duplicate_flags_by_shard(plays),
            format_batch_id(F.max("fetched_at")),
        ).first()
        versions.upsert(
            batch_plays, materialized=True, holds_key=dict(version_shard_flags)
        )
        # A post that is new to the stream may still have been stored by another job.
        shard_has_post = {
            shard: is_duplicate or None for shard, is_duplicate in play_shard_flags
        }
        if plays.upsert(batch_plays, materialized=True, holds_key=shard_has_post):
            archive_batch(
                batch_plays.select(*PLAY_COLUMNS), history, f"{run_time}-{batch_id:08d}"
            )

    tagged_posts = filter_hashtag(stream_table(spark, input_dir, "posts"), hashtag)
    posts = clean_posts(tagged_posts, "fetched_at")
    return start_stream(
        stream_dedupe(posts, horizon) if horizon else posts,
        process_batch,
        progress,
        every,
    )


def stream_first_deliveries(
    spark: SparkSession,
    input_dir: str,
    output: str,
    every: str | None = None,
    shard_bits: int = MAX_SHARD_BITS,
) -> StreamingQuery:
    """Append the earliest delivery of each incoming post to the table ``<output>/posts``.

    The table itself is the deduplication state, so duplicates are dropped however late they
    arrive. Each batch reads only the IDs in the shards that its posts belong to.
    """
    posts_table = KeyedTable.create(
        spark, f"{output}/posts", post_layout(TABLE_SCHEMAS["posts"], shard_bits)
    )

    def insert_new_posts(batch_df: DataFrame, _: int) -> None:
        posts_table.insert_new(first_per_group(batch_df, ["id_tweet"], ["fetched_at"]))

    posts = stream_table(spark, input_dir, "posts")
    return start_stream(posts, insert_new_posts, f"{output}/progress", every)


def read_first_deliveries(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated posts written by ``stream_first_deliveries``."""
    return KeyedTable(spark, f"{output}/posts").read()


def stream_dedupe(posts: DataFrame, horizon: str) -> DataFrame:
    """Drop duplicates that arrive within ``horizon`` of a post's first delivery.

    This is a streaming transformation whose state is bounded by the watermark, so later
    duplicates are not removed.
    """
    return posts.withWatermark("fetched_at", horizon).dropDuplicatesWithinWatermark(
        ["id_tweet"]
    )


def _read_fetched_between(
    table: KeyedTable, start_seconds: int, end_seconds: int
) -> DataFrame:
    shards = range(start_seconds // _SHARD_SECONDS, end_seconds // _SHARD_SECONDS + 1)
    return table.read(shards).filter(
        F.unix_seconds("fetched_at").between(start_seconds, end_seconds)
    )


def stream_search_answers(
    spark: SparkSession,
    input_dir: str,
    output: str,
    every: str | None = None,
    wait: int = HALF_HOUR_SECONDS,
) -> StreamingQuery:
    """Join each delivered post to the matching search result fetched within ``wait`` seconds.

    A delivery is written immediately and updated when its match arrives, so either stream can
    run ahead and no output waits for a watermark. Each batch reprocesses only the rows within
    ``wait`` seconds of its own arrival times. Spark's stream-stream join is avoided because a
    popular text is a hot key: one task would pair all of its posts with all of its searches.
    """
    hits = KeyedTable.create(spark, f"{output}/hits", HITS_LAYOUT)
    matched_deliveries = KeyedTable.create(
        spark, f"{output}/answers", MATCHED_DELIVERIES_LAYOUT
    )

    def process_batch(responses: DataFrame, _: int) -> None:
        fetched_seconds = F.unix_seconds("fetched_at")
        min_seconds, max_seconds = responses.agg(
            F.min(fetched_seconds), F.max(fetched_seconds)
        ).first()
        if min_seconds is None:
            return
        hits.insert_new(
            select_top_hits(read_tracks(responses.filter("search_id is not null")))
        )
        posts = read_posts(responses.filter("page_id is not null"))
        incoming = clean_posts(posts, "fetched_at", "page_id", "item_no").select(
            *_DELIVERY_COLUMNS
        )
        existing = _read_fetched_between(
            matched_deliveries, min_seconds - wait, max_seconds
        ).select(*_DELIVERY_COLUMNS)
        deliveries = materialize(incoming.union(existing).distinct())
        candidate_hits = _read_fetched_between(
            hits, min_seconds - wait, max_seconds + wait
        )
        matched_deliveries.upsert(
            join_hits_within_window(deliveries, candidate_hits, wait)
        )

    streams = [
        stream_table(spark, input_dir, name) for name in ("post_pages", "search_pages")
    ]
    return start_stream(
        union_batches(*streams), process_batch, f"{output}/progress", every
    )


def read_search_answers(spark: SparkSession, output: str) -> DataFrame:
    """Read the deliveries written by ``stream_search_answers``, with any matches found so far."""
    return KeyedTable(spark, f"{output}/answers").read().drop("fetched_at")
