"""Filter, deduplicate and clean raw posts."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.entities import (
    TRACKED_HASHTAG,
    clean_text,
    has_hashtag,
    strip_entities,
)
from trackpulse.functions.text import has_non_latin_letter
from trackpulse.functions.times import (
    HALF_HOUR_SECONDS,
    interval_start,
    parse_created_at,
)
from trackpulse.operators.ranking import dedupe_by_key, rank_top_n, top_per_group

# Maximum number of posts the post API returns per poll.
POSTS_PER_POLL = 100


def dedupe_feed_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate feed posts, keeping the most recently fetched version of each."""
    return dedupe_by_key(posts, "id_tweet", "fetched_at")


def dedupe_page_posts(deliveries: DataFrame) -> DataFrame:
    """Deduplicate posts from landed pages, keeping the latest delivery of each."""
    return dedupe_by_key(deliveries, "id_tweet", "page_id", "item_no")


def filter_hashtag(posts: DataFrame, tag: str = TRACKED_HASHTAG) -> DataFrame:
    """Return the posts that have the hashtag, ignoring ASCII case."""
    return posts.filter(has_hashtag(F.col("entities"), tag))


def filter_since_id(posts: DataFrame, since_id: int | None) -> DataFrame:
    """Return the posts with an id greater than ``since_id``, or all posts if it is None."""
    return posts if since_id is None else posts.filter(F.col("id_tweet") > since_id)


def latest_tagged_posts(
    posts: DataFrame, *columns: str, tag: str = TRACKED_HASHTAG
) -> DataFrame:
    """Select id_tweet and ``columns`` for each post whose latest delivery has the hashtag."""
    is_tagged = has_hashtag(F.col("entities"), tag).alias("tagged")
    latest = dedupe_feed_posts(
        posts.select("id_tweet", "fetched_at", is_tagged, *columns)
    )
    return latest.filter("tagged").select("id_tweet", *columns)


def is_latin() -> Column:
    """Check that a post's text has no non-Latin letters after its entities are stripped."""
    return ~has_non_latin_letter(strip_entities(F.col("text"), F.col("entities")))


@cache
def _cleaned_columns() -> tuple[Column, Column]:
    return (
        clean_text(F.col("text"), F.col("entities")).alias("text_tweet"),
        parse_created_at(F.col("created_at")).alias("created_at"),
    )


def clean_posts(posts: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select id_tweet, cleaned text_tweet, parsed created_at and ``extra_cols`` for every row."""
    return posts.select("id_tweet", *_cleaned_columns(), *extra_cols)


def clean_feed(posts: DataFrame, keep: Column | None = None) -> DataFrame:
    """Return the cleaned latest delivery of each post, if it satisfies the ``keep`` predicate.

    Cleaning runs before deduplication to avoid shuffling the entities, the bulk of each row.
    """
    cleaned = clean_posts(
        posts, "fetched_at", F.lit(True if keep is None else keep).alias("keep")
    )
    return dedupe_feed_posts(cleaned).filter("keep").drop("fetched_at", "keep")


def clean_page_posts(deliveries: DataFrame, *extra_cols: str) -> DataFrame:
    """Clean and deduplicate posts from landed pages, keeping the latest delivery of each."""
    cleaned = clean_posts(deliveries, "page_id", "item_no", *extra_cols)
    return dedupe_page_posts(cleaned).drop("page_id", "item_no")


def recent_posts(posts: DataFrame, max_results: int = POSTS_PER_POLL) -> DataFrame:
    """Return the posts with the highest ids, newest first, with their recency_rank."""
    return rank_top_n(posts, [F.desc("id_tweet")], max_results, "recency_rank")


def cap_per_interval(
    posts: DataFrame, interval_seconds: int = HALF_HOUR_SECONDS, n: int = POSTS_PER_POLL
) -> DataFrame:
    """Return the newest ``n`` raw posts per tumbling window, with the window's total count."""
    window_start = interval_start(
        parse_created_at(F.col("created_at")), interval_seconds
    )
    windowed = posts.select("id_tweet", window_start.alias("window_start")).dropna()
    window_counts = windowed.groupBy("window_start").agg(
        F.count("*").alias("n_in_window")
    )
    newest = top_per_group(
        windowed, ["window_start"], [F.desc("id_tweet")], n, "recency_rank"
    )
    return newest.join(window_counts, "window_start").select(
        "id_tweet", "window_start", "recency_rank", "n_in_window"
    )


def remove_stop_words(cleaned: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove stop words from each cleaned text, reporting the original and removed word counts."""
    stop_list = [word for (word,) in stop_words.select("word").distinct().collect()]
    tokenized = cleaned.withColumn(
        "words", F.array_remove(F.split("text_tweet", " "), "")
    )
    filtered = tokenized.withColumn(
        "kept", F.filter("words", lambda w: ~F.lower(w).isin(stop_list))
    )
    return filtered.select(
        "id_tweet",
        F.array_join("kept", " ").alias("kept_text"),
        F.size("words").alias("n_words"),
        (F.size("words") - F.size("kept")).alias("n_removed"),
    )
