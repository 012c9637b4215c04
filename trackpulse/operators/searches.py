"""Join, rerank and batch the hits from landed track searches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.functions.artists import encode_artists
from trackpulse.functions.text import count_shared, has_words, null_if_empty, words_of
from trackpulse.functions.times import HALF_HOUR_SECONDS
from trackpulse.operators.joins import lookup_join, union_batches
from trackpulse.operators.ranking import (
    dedupe_by_key,
    first_per_group,
    with_global_row_number,
)

# Maximum number of track ids per audio features request.
IDS_PER_REQUEST = 100


def select_top_hits(hits: DataFrame) -> DataFrame:
    """Return the top hit of each search with a non-null query_text, renamed to ``text_tweet``."""
    top_hits = hits.filter((F.col("hit_rank") == 1) & F.col("query_text").isNotNull())
    return top_hits.withColumnRenamed("query_text", "text_tweet")


def join_search_hits(
    cleaned: DataFrame, hits: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each post to the top hit of the latest non-empty search for its text."""
    top_hits = select_top_hits(hits).select(
        "text_tweet",
        "search_id",
        "id_track",
        "name",
        "popularity",
        *encode_artists(hits.artists),
    )
    latest = dedupe_by_key(top_hits, "text_tweet", "search_id").drop("search_id")
    return lookup_join(cleaned, latest, "text_tweet", how)


def join_hits_within_window(
    deliveries: DataFrame, top_hits: DataFrame, wait_seconds: int = HALF_HOUR_SECONDS
) -> DataFrame:
    """Join each delivery to the lowest-id search for its text in the next ``wait_seconds``.

    Adds search_id, id_track, popularity and wait_ms, all null if no search lands in time.

    A range join would pair every delivery of a popular text with every search for it. Instead,
    time is bucketed into blocks of ``wait_seconds``. A delivery's window then covers the rest of
    its own block and the next block up to the same offset, so two running minimums find the
    match. They run over one row per text and millisecond, however many posts and searches
    share that key.
    """
    block_ms = wait_seconds * 1000
    offset = F.pmod(F.unix_millis("fetched_at"), F.lit(block_ms))
    block = F.unix_millis("fetched_at") - offset
    hit = F.struct("search_id", "id_track", "popularity", "fetched_at")

    def bucket_events(df: DataFrame, shift_ms: int, **columns) -> DataFrame:
        aliased = [column.alias(name) for name, column in columns.items()]
        return df.select(
            "text_tweet",
            (block - shift_ms).alias("block"),
            offset.alias("offset"),
            *aliased,
        )

    timeline = (
        union_batches(
            bucket_events(deliveries, 0, asked=F.lit(True)),
            bucket_events(top_hits, 0, own=hit),
            bucket_events(top_hits, block_ms, next=hit),
        )
        .groupBy("text_tweet", "block", "offset")
        .agg(*[F.min(name).alias(name) for name in ("asked", "own", "next")])
    )
    block_window = Window.partitionBy("text_tweet", "block")
    min_hit = F.least(
        F.min("own").over(block_window.orderBy(F.desc("offset"))),
        F.min("next").over(block_window.orderBy("offset")),
    )
    matches = (
        timeline.withColumn("hit", min_hit)
        .filter(F.col("asked") & F.col("hit").isNotNull())
        .select(
            "text_tweet", (F.col("block") + F.col("offset")).alias("asked_at"), "hit"
        )
    )
    keyed_deliveries = deliveries.withColumn("asked_at", F.unix_millis("fetched_at"))
    return lookup_join(
        keyed_deliveries, matches, ["text_tweet", "asked_at"], "left"
    ).select(
        *deliveries.columns,
        "hit.search_id",
        "hit.id_track",
        "hit.popularity",
        (F.unix_millis("hit.fetched_at") - F.col("asked_at")).alias("wait_ms"),
    )


def pending_searches(cleaned: DataFrame, searches: DataFrame) -> DataFrame:
    """Return distinct texts that have words but no landed search, with post count and newest id."""
    texts = cleaned.groupBy("text_tweet").agg(
        F.count("*").alias("n_posts"), F.max("id_tweet").alias("newest_id")
    )
    searched_texts = searches.select(F.col("query_text").alias("text_tweet"))
    return texts.filter(has_words(texts.text_tweet)).join(
        searched_texts, "text_tweet", "left_anti"
    )


def rerank_hits(hits: DataFrame) -> DataFrame:
    """Select the hit whose title and artists best match the query, for each search.

    Hits are scored by the Jaccard similarity of the two word sets.
    """
    tokenized = hits.withColumns(
        {
            "asked": words_of("query_text"),
            "offered": words_of(F.concat_ws(" ", "name", "artists.name")),
        }
    )
    union_size = F.size(F.array_union("asked", "offered"))
    jaccard = F.try_divide(count_shared("asked", "offered"), union_size)
    scored = tokenized.withColumn("similarity", F.coalesce(jaccard, F.lit(0.0)))
    best_hit = F.max_by(
        F.struct("id_track", "hit_rank", "similarity"),
        F.struct("similarity", -F.col("hit_rank")),
    )
    return (
        scored.groupBy("search_id")
        .agg(best_hit.alias("best"), F.count("*").cast("int").alias("n_hits"))
        .select(
            "search_id",
            "best.*",
            "n_hits",
            (F.col("best.hit_rank") != 1).alias("changed"),
        )
    )


def latest_track_records(hits: DataFrame) -> DataFrame:
    """Return each track's record from the latest search that returned it, at any rank."""
    latest = first_per_group(hits, ["id_track"], [F.desc("search_id"), "hit_rank"])
    return latest.select(
        "id_track",
        "name",
        "popularity",
        "artists",
        F.col("fetched_at").alias("seen_at"),
    )


def track_id_batches(
    matched: DataFrame, batch_size: int = IDS_PER_REQUEST
) -> DataFrame:
    """Batch distinct track ids into requests of ``batch_size``; only the last may be smaller."""
    track_ids = matched.select(null_if_empty("id_track").alias("id_track")).dropna()
    play_counts = track_ids.groupBy("id_track").agg(F.count("*").alias("n_plays"))
    numbered = with_global_row_number(play_counts, ["id_track"], "position")
    request_no = F.expr(f"(position - 1) div {batch_size} + 1")
    return numbered.select("id_track", "n_plays", request_no.alias("request_no"))


def build_request_id_lists(batches: DataFrame) -> DataFrame:
    """Aggregate ``track_id_batches`` output to one row per request, with comma-separated ids."""
    ids = F.array_join(F.sort_array(F.collect_list("id_track")), ",")
    return batches.groupBy("request_no").agg(ids.alias("ids"))
