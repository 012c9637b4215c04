"""Track play counts, daily charts, popularity history and version grouping."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.functions.text import ascii_lower, null_if_empty
from trackpulse.graphs.components import connected_components
from trackpulse.operators.joins import lookup_join
from trackpulse.operators.ranking import (
    PARTITION_OFFSET_COLUMN,
    PARTITION_ID_COLUMN,
    sort_into_range_partitions,
    top_per_group,
)
from trackpulse.session import materialize


def play_counts(plays: DataFrame) -> DataFrame:
    """Count the plays of each track."""
    matched_plays = plays.filter(F.col("id_track").isNotNull())
    return matched_plays.groupBy("id_track").agg(F.count("*").alias("n_plays"))


def with_play_counts(tracks: DataFrame, plays: DataFrame) -> DataFrame:
    """Add n_plays to a DataFrame with one row per track, using 0 for unplayed tracks."""
    return tracks.join(play_counts(plays), "id_track", "left").fillna(0, ["n_plays"])


def daily_track_chart(plays: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's ``n`` most played tracks, with their previous-day rank and chart streak.

    Avoids ranking all of a day's tracks. Only charted tracks need a previous rank, which is
    computed with an aggregation: the count of tracks that ranked at least as high.
    """
    counts = materialize(
        plays.dropna(subset=["created_at", "id_track"])
        .groupBy(F.to_date("created_at").alias("chart_date"), "id_track")
        .agg(F.count("*").alias("n_plays"), F.max("id_tweet").alias("id_tweet"))
    )
    chart = top_per_group(
        counts, ["chart_date"], [F.desc("n_plays"), "id_track"], n, "chart_rank"
    )

    # Every DataFrame broadcast below has at most n rows per calendar day.
    join_keys = ["chart_date", "id_track"]
    previous_day = counts.selectExpr(
        "date_add(chart_date, 1) as chart_date", "id_track", "n_plays"
    )
    charted_previous_day = previous_day.join(
        F.broadcast(chart.select(*join_keys)), join_keys
    )
    previous_ranks = (
        previous_day.toDF("chart_date", "rival", "rival_plays")
        .join(F.broadcast(charted_previous_day), "chart_date")
        .filter(
            "rival_plays > n_plays or (rival_plays = n_plays and rival <= id_track)"
        )
        .groupBy(*join_keys)
        .agg(F.count("*").alias("previous_rank"))
    )
    chart_with_names = plays.select("id_tweet", "name").join(
        F.broadcast(chart), "id_tweet"
    )

    charted_days = F.row_number().over(
        Window.partitionBy("id_track").orderBy("chart_date")
    )
    streak_window = Window.partitionBy("id_track", "streak").orderBy("chart_date")
    return (
        chart_with_names.join(previous_ranks, join_keys, "left")
        .withColumn("streak", F.date_sub("chart_date", charted_days))
        .select(
            "chart_date",
            "chart_rank",
            "id_track",
            "name",
            "n_plays",
            "previous_rank",
            F.row_number().over(streak_window).alias("streak_days"),
        )
    )


def _popularity_change_points(plays: DataFrame) -> DataFrame:
    """Return the plays where a track's popularity changes, with per-track version and play numbers.

    A skewed track may have too many plays for one window partition. Plays are therefore sorted
    into balanced range partitions, changes are detected within each, and the results are merged
    using one summary row per track and partition.
    """
    valid_plays = plays.select(
        "id_track", "created_at", "id_tweet", "popularity"
    ).dropna()
    partitioned = sort_into_range_partitions(
        valid_plays, ["id_track", "created_at", "id_tweet"]
    )
    partition_keys = ["id_track", PARTITION_ID_COLUMN]
    partition_window = Window.partitionBy(*partition_keys).orderBy(
        PARTITION_OFFSET_COLUMN
    )
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = materialize(
        partitioned.withColumn("play_no", F.row_number().over(partition_window))
        .withColumn("n_in_piece", F.count("*").over(full_window))
        .withColumn("before", F.lag("popularity").over(partition_window))
        .filter("before is distinct from popularity")
        .withColumn("change_no", F.row_number().over(partition_window))
    )

    track_window = Window.partitionBy("id_track").orderBy(PARTITION_ID_COLUMN)
    partition_summaries = (
        changes.groupBy(*partition_keys)
        .agg(
            F.max("n_in_piece").alias("n_plays"),
            F.count("*").alias("n_changes"),
            F.min_by("popularity", "change_no").alias("opens_with"),
            F.max_by("popularity", "change_no").alias("ends_with"),
        )
        .withColumn("carried", F.lag("ends_with").over(track_window))
        .withColumn("n_new", F.expr("n_changes - int(opens_with <=> carried)"))
        .select(
            *partition_keys,
            "carried",
            (F.sum("n_new").over(track_window) - F.col("n_changes")).alias(
                "version_offset"
            ),
            (F.sum("n_plays").over(track_window) - F.col("n_plays")).alias(
                "play_offset"
            ),
            F.sum("n_plays")
            .over(Window.partitionBy("id_track"))
            .alias("n_track_plays"),
        )
    )
    return (
        changes.join(partition_summaries, partition_keys)
        .selectExpr(
            "id_track",
            "int(version_offset + change_no) as version_no",
            "popularity",
            "created_at as valid_from",
            "bigint(popularity) - coalesce(before, carried) as delta",
            "play_offset + play_no as play_no",
            "n_track_plays",
        )
        .filter("delta is distinct from 0")
    )


def popularity_history(plays: DataFrame) -> DataFrame:
    """Build each track's SCD Type 2 popularity history, with play counts and deltas per version."""
    versions = _popularity_change_points(plays)
    next_versions = versions.selectExpr(
        "id_track",
        "version_no - 1 as version_no",
        "valid_from as valid_to",
        "play_no as next_no",
    )
    return versions.join(next_versions, ["id_track", "version_no"], "left").selectExpr(
        "id_track",
        "version_no",
        "popularity",
        "valid_from",
        "valid_to",
        "coalesce(next_no, n_track_plays + 1) - play_no as n_plays",
        "delta",
    )


def track_version_groups(tracks: DataFrame, plays: DataFrame) -> DataFrame:
    """Group the versions of a song under its most popular track, and sum their plays.

    Tracks are linked transitively by a shared ISRC, or by a shared base title and lead artist.
    Tracks with the same base title and lead artist are collapsed into one node up front, and
    nodes that share an ISRC get an edge only to the smallest node among them.
    """
    base_title = F.regexp_replace("name", r"(?s)( \(| - ).*", "")
    title = null_if_empty(ascii_lower(F.trim(base_title)))
    lead_artist_id = null_if_empty(F.get("artists", 0)["id"])
    song_key = F.concat(
        F.length(lead_artist_id).cast("string"), F.lit(":"), lead_artist_id, title
    )
    nodes = materialize(
        with_play_counts(tracks, plays).select(
            "id_track",
            "popularity",
            "n_plays",
            null_if_empty("isrc").alias("isrc"),
            F.coalesce(song_key, F.concat(F.lit("track:"), "id_track")).alias("node"),
        )
    )
    isrc_nodes = nodes.select("isrc", F.col("node").alias("src"))
    hubs = isrc_nodes.groupBy("isrc").agg(
        F.min("src").alias("dst"), F.max("src").alias("last")
    )
    edges = lookup_join(isrc_nodes, hubs.filter("dst != last"), "isrc")

    labeled = lookup_join(nodes, connected_components(edges), "node", "left")
    labeled = labeled.withColumn("component", F.coalesce("component", "node"))
    sort_key = F.struct(F.isnull("popularity"), F.bitwise_not("popularity"), "id_track")
    groups = labeled.groupBy("component").agg(
        F.min_by("id_track", sort_key).alias("main_track"),
        F.count("*").alias("n_versions"),
        F.sum("n_plays").alias("n_group_plays"),
    )
    return lookup_join(labeled, groups, "component").select(
        "id_track", "main_track", "n_versions", "n_plays", "n_group_plays"
    )
