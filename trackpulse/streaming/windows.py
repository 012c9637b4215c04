"""Event-time window aggregations, upserted into tables as they change.

Sums are kept in Spark's state store. Distinct post counts are not, as that would need a state row
per post and window. Instead, events are appended to a log partitioned by day, from which each batch
recomputes only the affected windows. By default, late data is never dropped. If ``horizon`` is set,
for example to "7 days", windows that much older than the latest window are closed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackpulse.functions.entities import other_hashtags
from trackpulse.functions.times import (
    DAY_SECONDS,
    HALF_HOUR_SECONDS,
    interval_start,
    parse_created_at,
)
from trackpulse.operators.monitoring import MONTHLY_QUOTA, daily_usage, with_quota
from trackpulse.operators.ranking import top_per_group
from trackpulse.session import materialize_table
from trackpulse.sources.files import Folder
from trackpulse.sources.keyed_table import KeyedTable, TableLayout
from trackpulse.sources.tables import cluster_by, stream_table
from trackpulse.streaming.runner import start_stream

_HALF_HOUR_INTERVAL = f"{HALF_HOUR_SECONDS} seconds"
_DAY_SHARD_EXPR = f"floor(unix_seconds(window_start) / {DAY_SECONDS})"

TRACK_COUNTS_LAYOUT = TableLayout(
    "window_start timestamp, id_track string, n_plays bigint, max_popularity int",
    ["window_start", "id_track"],
    _DAY_SHARD_EXPR,
)
TAG_COUNTS_LAYOUT = TableLayout(
    "window_start timestamp, tag string, n_posts bigint",
    ["window_start", "tag"],
    _DAY_SHARD_EXPR,
)
TRACK_SPANS_LAYOUT = TableLayout(
    "window_start timestamp, id_track string, first_play timestamp, last_play timestamp, "
    "n_plays bigint",
    ["window_start", "id_track"],
    _DAY_SHARD_EXPR,
)
USAGE_LAYOUT = TableLayout(
    "usage_date date, n_requests bigint, n_rate_limited bigint, n_posts bigint",
    ["usage_date"],
)


def _assign_windows(
    df: DataFrame, window_seconds: int = HALF_HOUR_SECONDS
) -> DataFrame:
    """Emit each row once per ``created_at`` window (30-minute slide), adding ``window_start``."""
    windowed = df.withColumn(
        "window",
        F.window("created_at", f"{window_seconds} seconds", _HALF_HOUR_INTERVAL),
    )
    return windowed.withColumn("window_start", F.col("window.start")).drop("window")


def _start_windowed_aggregation(
    events: DataFrame,
    layout: TableLayout,
    agg_exprs: Sequence[str],
    window_seconds: int,
    output: str,
    every: str | None,
    horizon: str | None,
) -> StreamingQuery:
    """Maintain ``agg_exprs`` per layout key. They must ignore duplicates, as replays log rows again."""
    spark = events.sparkSession
    key_columns = list(layout.key)
    table = KeyedTable.create(spark, f"{output}/counts", layout)
    event_log = Folder(spark, f"{output}/log")
    event_seconds = F.unix_seconds("created_at")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        df = batch_df.withColumn(
            "created_at", interval_start(F.col("created_at"), HALF_HOUR_SECONDS)
        )
        if horizon and (shards := table.shards()):
            watermark_expr = f"unix_seconds(max(window_start) - interval '{horizon}')"
            df = df.filter(
                event_seconds
                > table.read(shards[-1:]).selectExpr(watermark_expr).first()[0]
            )
        new_events = materialize_table(df.dropna(subset="created_at").distinct())
        clustered = cluster_by(
            new_events.withColumn("day", F.floor(event_seconds / DAY_SECONDS)),
            "day",
            ["id_tweet"],
        )
        clustered.write.partitionBy("day").mode("append").parquet(event_log.location)

        day_range = F.sequence(
            *(
                F.floor((event_seconds + offset) / DAY_SECONDS)
                for offset in (-window_seconds, window_seconds)
            )
        )
        day_partitions, min_seconds, max_seconds = (
            new_events.withColumn("day", F.explode(day_range))
            .agg(
                F.collect_set(F.format_string("day=%d", "day")),
                F.min(event_seconds),
                F.max(event_seconds),
            )
            .first()
        )
        if not day_partitions:
            return
        partition_paths = [
            f"{event_log.location}/{name}"
            for name in set(day_partitions) & set(event_log.names())
        ]
        time_bounds = [
            F.timestamp_seconds(F.lit(bound))
            for bound in (min_seconds - window_seconds, max_seconds + window_seconds)
        ]
        logged_events = spark.read.schema(new_events.schema).parquet(*partition_paths)
        windowed = _assign_windows(
            logged_events.filter(F.col("created_at").between(*time_bounds)),
            window_seconds,
        )
        affected = windowed.join(
            _assign_windows(new_events, window_seconds).select(*key_columns).distinct(),
            key_columns,
            "left_semi",
        )
        table.upsert(affected.groupBy(*key_columns).agg(*map(F.expr, agg_exprs)))

    return start_stream(events, process_batch, f"{output}/progress", every)


def _start_upsert_stream(
    counts: DataFrame, layout: TableLayout, output: str, every: str | None
) -> StreamingQuery:
    table = KeyedTable.create(counts.sparkSession, f"{output}/counts", layout)
    return start_stream(
        counts,
        lambda batch_df, _: table.upsert(batch_df),
        f"{output}/progress",
        every,
        "update",
    )


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the table that one of this module's streams maintains in ``output``."""
    return KeyedTable(spark, f"{output}/counts").read()


def stream_track_counts(
    spark: SparkSession,
    input_dir: str,
    output: str,
    every: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Compute each track's distinct post count and maximum popularity per 30-minute window."""
    history = stream_table(spark, input_dir, "play_history").filter(
        "id_track is not null"
    )
    events = history.select("created_at", "id_track", "id_tweet", "popularity")
    agg_exprs = [
        "count(distinct id_tweet) as n_plays",
        "max(popularity) as max_popularity",
    ]
    return _start_windowed_aggregation(
        events,
        TRACK_COUNTS_LAYOUT,
        agg_exprs,
        HALF_HOUR_SECONDS,
        output,
        every,
        horizon,
    )


def stream_hashtag_counts(
    spark: SparkSession,
    input_dir: str,
    output: str,
    every: str | None = None,
    horizon: str | None = None,
    half_hours: int = 4,
) -> StreamingQuery:
    """Count distinct posts per hashtag in windows of ``half_hours`` half hours (30-minute slide)."""
    posts = stream_table(spark, input_dir, "posts").select(
        "id_tweet",
        parse_created_at(F.col("created_at")).alias("created_at"),
        F.explode(other_hashtags(F.col("entities"))).alias("tag"),
    )
    agg_exprs = ["count(distinct id_tweet) as n_posts"]
    return _start_windowed_aggregation(
        posts,
        TAG_COUNTS_LAYOUT,
        agg_exprs,
        half_hours * HALF_HOUR_SECONDS,
        output,
        every,
        horizon,
    )


def read_hashtag_trends(spark: SparkSession, output: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` hashtags in each window written by ``stream_hashtag_counts``."""
    sort_order = [F.desc("n_posts"), "tag"]
    top_tags = top_per_group(
        read_counts(spark, output), ["window_start"], sort_order, n, "trend_rank"
    )
    return top_tags.select("window_start", "trend_rank", "tag", "n_posts")


def stream_track_spans(
    spark: SparkSession,
    input_dir: str,
    output: str,
    every: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Maintain each track's first play, last play and play count per 30-minute window.

    No gap within a window is long enough to end a burst, so these rows are sufficient for
    ``read_track_bursts``. Unlike session windows, they are partially aggregated before the
    shuffle, and a late play cannot make a row obsolete.
    """
    plays = stream_table(spark, input_dir, "plays").filter("id_track is not null")
    windowed = _assign_windows(plays)
    spans = (
        (windowed.withWatermark("window_start", horizon) if horizon else windowed)
        .groupBy(*TRACK_SPANS_LAYOUT.key)
        .agg(
            F.min("created_at").alias("first_play"),
            F.max("created_at").alias("last_play"),
            F.count("*").alias("n_plays"),
        )
    )
    return _start_upsert_stream(spans, TRACK_SPANS_LAYOUT, output, every)


def read_track_bursts(
    spark: SparkSession, output: str, min_plays: int = 2
) -> DataFrame:
    """Sessionize each track's plays into bursts, splitting on gaps of more than 30 minutes.

    Each window partition has at most 48 rows per day, however often the track is played.
    """
    track_window = Window.partitionBy("id_track").orderBy("window_start")
    gap_ms = F.unix_millis("first_play") - F.unix_millis(
        F.lag("last_play").over(track_window)
    )
    return (
        read_counts(spark, output)
        .withColumn("after_pause", gap_ms > HALF_HOUR_SECONDS * 1000)
        .withColumn("burst_no", F.count_if("after_pause").over(track_window))
        .groupBy("id_track", "burst_no")
        .agg(
            F.min("first_play").alias("burst_start"),
            F.max("last_play").alias("burst_end"),
            F.sum("n_plays").alias("n_plays"),
        )
        .filter(F.col("n_plays") >= min_plays)
        .drop("burst_no")
    )


def stream_daily_usage(
    spark: SparkSession, input_dir: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Count requests, rate-limited requests and delivered posts per day as pages arrive."""
    return _start_upsert_stream(
        daily_usage(stream_table(spark, input_dir, "post_pages")),
        USAGE_LAYOUT,
        output,
        every,
    )


def read_quota_usage(
    spark: SparkSession, output: str, quota: int = MONTHLY_QUOTA
) -> DataFrame:
    """Return the daily counts from ``stream_daily_usage`` with the remaining monthly quota."""
    return with_quota(read_counts(spark, output), quota)
