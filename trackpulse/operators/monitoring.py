"""Ingestion monitoring: API health, quota usage, funnel counts, lag and coverage gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.functions.arrays import count_below
from trackpulse.functions.text import has_words, parse_post_id
from trackpulse.functions.times import (
    HALF_HOUR_SECONDS,
    interval_start,
    parse_created_at,
)
from trackpulse.operators.joins import lookup_join, union_batches
from trackpulse.operators.posts import clean_posts, dedupe_page_posts
from trackpulse.operators.ranking import first_per_group
from trackpulse.operators.searches import join_search_hits
from trackpulse.session import materialize
from trackpulse.sources.responses import (
    POSTS,
    RATE_LIMITED,
    Service,
    parse_responses,
    read_features,
    read_posts,
    read_tracks,
)

# Maximum number of posts the post API returns per calendar month.
MONTHLY_QUOTA = 500_000


def _payload_count(service: Service) -> Column:
    return F.coalesce(F.array_size(f"answer.{service.payload}"), F.lit(0))


def response_health(responses: DataFrame, service: Service) -> DataFrame:
    """Count a service's responses and payload elements by hour and outcome."""
    outcome = (
        F.when(F.col("status_code") == RATE_LIMITED, "rate_limited")
        .when(F.col("status_code") != 200, "failed")
        .when(F.isnull("answer"), "malformed")
        .when(_payload_count(service) == 0, "empty")
        .otherwise("ok")
    )
    counts = (
        parse_responses(responses, service)
        .groupBy(
            F.date_trunc("hour", "fetched_at").alias("hour_start"),
            outcome.alias("outcome"),
        )
        .agg(
            F.count("*").alias("n_responses"),
            F.sum(_payload_count(service)).alias("n_elements"),
        )
    )
    return counts.select(F.lit(service.name).alias("service"), "*")


def daily_usage(post_pages: DataFrame) -> DataFrame:
    """Count requests, rate-limited requests and posts per day. Supports streaming input."""
    return (
        parse_responses(post_pages, POSTS)
        .groupBy(F.to_date("fetched_at").alias("usage_date"))
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("status_code") == RATE_LIMITED).alias("n_rate_limited"),
            F.sum(_payload_count(POSTS)).alias("n_posts"),
        )
    )


def with_quota(usage: DataFrame, quota: int = MONTHLY_QUOTA) -> DataFrame:
    """Add month_to_date and quota_left to the output of ``daily_usage``."""
    month_window = Window.partitionBy(F.trunc("usage_date", "month")).orderBy(
        "usage_date"
    )
    cumulative = usage.withColumn("month_to_date", F.sum("n_posts").over(month_window))
    return cumulative.withColumn("quota_left", quota - F.col("month_to_date"))


def ingest_funnel(
    post_pages: DataFrame, search_pages: DataFrame, feature_pages: DataFrame
) -> DataFrame:
    """Count the posts remaining after each ingestion stage, per half-hourly run.

    A post delivered more than once is attributed to the run of its latest delivery.
    """
    run_start = interval_start("fetched_at").alias("run_start")
    cleaned = clean_posts(read_posts(post_pages), "page_id", "item_no", run_start)
    deliveries = materialize(cleaned.drop("created_at"))
    matched = join_search_hits(
        dedupe_page_posts(deliveries), read_tracks(search_pages), "left"
    )
    features = read_features(feature_pages).select("id_track", "lookup_id")
    posts = lookup_join(matched, features, "id_track", "left")

    stages = union_batches(
        post_pages.groupBy(run_start).agg(F.count("*").alias("n_pages")),
        deliveries.groupBy("run_start").agg(F.count("*").alias("n_delivered")),
        posts.groupBy("run_start").agg(
            F.count("*").alias("n_posts"),
            F.count_if(has_words(F.col("text_tweet"))).alias("n_with_text"),
            F.count("id_track").alias("n_matched"),
            F.count("lookup_id").alias("n_with_features"),
        ),
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in stages.columns[1:]
    ]
    return stages.groupBy("run_start").agg(*totals)


def collection_lag(posts: DataFrame) -> DataFrame:
    """Compute delivery counts, duplicate counts and ingestion lag per half-hourly run of a feed.

    Lag is the time from a post's created_at to its first delivery. A post is late if its lag
    exceeds one polling interval. Use the maximum lag to size the streaming counts' watermark.
    """
    run_start = interval_start("fetched_at").alias("run_start")
    lag_ms = F.unix_millis("fetched_at") - F.unix_millis(
        parse_created_at(F.col("created_at"))
    )
    deliveries = posts.select(
        "id_tweet", "fetched_at", run_start, (lag_ms / 1000).alias("lag")
    )
    lag_stats = (
        first_per_group(deliveries, ["id_tweet"], ["fetched_at"])
        .groupBy("run_start")
        .agg(
            F.count("*").alias("n_new"),
            F.count_if(F.col("lag") > HALF_HOUR_SECONDS).alias("n_late"),
            F.avg("lag").alias("avg_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )
    run_counts = deliveries.groupBy("run_start").agg(F.count("*").alias("n_delivered"))
    run_stats = run_counts.join(lag_stats, "run_start", "left").fillna(
        0, ["n_new", "n_late"]
    )
    return run_stats.withColumn("n_repeats", F.col("n_delivered") - F.col("n_new"))


def _find_coverage_gaps(pages: DataFrame) -> DataFrame:
    """Find gaps between covered runs. The unpartitioned windows see only one row per half hour."""
    runs = pages.groupBy("run").agg(
        F.bool_or("usable").alias("covered"),
        F.count("*").alias("n_pages"),
        F.max(F.array_max("ids")).alias("newest_id"),
    )
    run_window = Window.orderBy("run")
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    covered_runs = runs.select(
        "run",
        "covered",
        F.sum(F.when(~runs.covered, runs.n_pages).otherwise(0))
        .over(run_window)
        .alias("n_bad"),
        F.max("newest_id").over(preceding_window).alias("since_id"),
    ).filter("covered")
    gap_start = F.unix_seconds(F.lag("run").over(run_window)) + HALF_HOUR_SECONDS
    return covered_runs.select(
        F.timestamp_seconds(gap_start).alias("gap_start"),
        F.col("run").alias("gap_end"),
        ((F.unix_seconds("run") - gap_start) / HALF_HOUR_SECONDS)
        .cast("bigint")
        .alias("n_runs"),
        (F.col("n_bad") - F.lag("n_bad").over(run_window)).alias("n_bad_pages"),
        "since_id",
    ).filter("n_runs > 0")


def poll_gaps(post_pages: DataFrame) -> DataFrame:
    """Find consecutive half hours with no usable page, and the id range to backfill for each gap.

    since_id is the highest id fetched before a gap, so every higher id was fetched after it,
    and until_id is simply the next higher id overall. A single scan finds it for all gaps.
    """
    posts_with_text = F.filter("answer.data", lambda post: post["text"].isNotNull())
    pages = materialize(
        parse_responses(post_pages, POSTS).select(
            interval_start("fetched_at").alias("run"),
            F.col("answer").isNotNull().alias("usable"),
            F.transform(posts_with_text, lambda post: parse_post_id(post["id"])).alias(
                "ids"
            ),
        )
    )
    gaps = materialize(_find_coverage_gaps(pages))
    # Safe to collect: there are at most 24 gaps per day.
    cursors = sorted(
        {since_id for (since_id,) in gaps.select("since_id").dropna().collect()}
    )
    until_ids = (
        pages.select(F.explode("ids").alias("id"))
        .withColumn("n_cursors_below", count_below(cursors, F.col("id")))
        .groupBy("n_cursors_below")
        .agg(F.min("id").alias("until_id"))
    )
    since_id = F.col("since_id")
    bucket = F.when(since_id.isNull(), 0).otherwise(count_below(cursors, since_id) + 1)
    bucketed_gaps = gaps.withColumn("n_cursors_below", bucket)
    return bucketed_gaps.join(until_ids, "n_cursors_below", "left").drop(
        "n_cursors_below"
    )
