"""Artist-level aggregations of plays and tracks."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from trackpulse.functions.artists import (
    credited_artist_ids,
    played_artist_ids,
    split_artists,
)
from trackpulse.functions.text import null_if_empty
from trackpulse.operators.plays import latest_features
from trackpulse.operators.ranking import (
    first_per_group,
    top_per_group,
    with_running_total,
)
from trackpulse.schemas import CHART_METRICS, UNIT_MEASURES

COMPARED_METRICS = ("popularity", "danceability", "energy", "valence")

# Means that differ by no more than this count as equal.
TIE_TOLERANCE = 1e-6


def _zip_artist_credits() -> Column:
    """Zip a play's artist id and name lists by position, padding the shorter with nulls."""
    arrays = [
        F.coalesce(split_artists(source_col), F.array()).alias(field)
        for source_col, field in (("artists_id", "id"), ("artists_name", "name"))
    ]
    return F.arrays_zip(*arrays)


def split_play_artists(plays: DataFrame) -> DataFrame:
    """Explode plays into one row per position in their artist lists."""
    credits = plays.select(
        "id_tweet",
        "id_track",
        F.posexplode(_zip_artist_credits()).alias("at", "credit"),
    )
    return credits.select(
        "id_tweet",
        (F.col("at") + 1).alias("artist_no"),
        "id_track",
        null_if_empty("credit.id").alias("artist_id"),
        null_if_empty("credit.name").alias("artist_name"),
    )


def _group_by_artist(lineups: DataFrame) -> GroupedData:
    return lineups.withColumn(
        "artist_id", F.explode(played_artist_ids("artists_id"))
    ).groupBy("artist_id")


def _latest_artist_names(plays: DataFrame) -> DataFrame:
    lineups = plays.groupBy("artists_id", "artists_name").agg(
        F.max("id_tweet").alias("id_tweet"), F.lit(None).alias("id_track")
    )
    artist_names = split_play_artists(lineups).dropna(
        subset=["artist_id", "artist_name"]
    )
    latest = first_per_group(
        artist_names, ["artist_id"], [F.desc("id_tweet"), "artist_no"]
    )
    return latest.select("artist_id", "artist_name")


def artist_metrics(plays: DataFrame) -> DataFrame:
    """Return each artist's latest name, play and track counts, first and last play and metric means.

    Plays are pre-aggregated by lineup, so artist lists are split once per lineup, not per play.
    Names, track counts and totals are aggregated separately, each over only the columns it needs,
    so that all three use hash aggregation.
    """
    lineups = plays.groupBy("artists_id").agg(
        F.count("*").alias("n_plays"),
        F.min("created_at").alias("first_play"),
        F.max("created_at").alias("last_play"),
        *[F.expr(f"sum(double({metric})) as sum_{metric}") for metric in CHART_METRICS],
        *[F.expr(f"count({metric}) as n_{metric}") for metric in CHART_METRICS],
    )
    totals = _group_by_artist(lineups).agg(
        F.sum("n_plays").alias("n_plays"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        *[
            F.expr(f"try_divide(sum(sum_{metric}), sum(n_{metric})) as avg_{metric}")
            for metric in CHART_METRICS
        ],
    )
    lineup_tracks = plays.select("artists_id", "id_track").distinct()
    track_counts = _group_by_artist(lineup_tracks).agg(
        F.count_distinct("id_track").alias("n_tracks")
    )
    return (
        totals.join(track_counts, "artist_id")
        .join(_latest_artist_names(plays), "artist_id", "left")
        .select("artist_id", "artist_name", "n_plays", "n_tracks", *totals.columns[2:])
    )


def compare_artists(tracks: DataFrame, track_features: DataFrame) -> DataFrame:
    """Return each artist's mean per metric, the catalog mean and the number of artists below.

    To avoid pairwise comparison, each artist emits two rows per metric: its mean, and a threshold
    ``TIE_TOLERANCE`` below it. A running count of the sorted mean rows then gives the number of
    artists below each threshold.
    """
    scaled_metrics = [
        (F.col(name) * (100.0 if name in UNIT_MEASURES else 1.0)).alias(name)
        for name in COMPARED_METRICS
    ]
    metric_values = (
        tracks.join(latest_features(track_features), "id_track", "left")
        .select(
            credited_artist_ids(tracks.artists).alias("artist_ids"), *scaled_metrics
        )
        .unpivot("artist_ids", list(COMPARED_METRICS), "metric", "value")
        .filter(F.col("value").isNotNull())
    )
    artist_means = (
        metric_values.withColumn("artist_id", F.explode("artist_ids"))
        .groupBy("artist_id", "metric")
        .agg(F.count("*").alias("n_tracks"), F.avg("value").alias("mean_value"))
    )
    sort_key = F.col("mean_value") - F.when(F.col("is_mean") == 1, 0.0).otherwise(
        TIE_TOLERANCE
    )
    running_counts = with_running_total(
        artist_means.withColumn("is_mean", F.explode(F.lit([0, 1]))),
        ["metric"],
        [sort_key, "is_mean", "artist_id"],
        "is_mean",
        "n_artists_below",
        total="n_artists",
    )
    catalog_means = metric_values.groupBy("metric").agg(
        F.avg("value").alias("catalog_mean")
    )
    # Safe to broadcast: there is only one row per compared metric.
    comparison = running_counts.filter("is_mean = 0").join(
        F.broadcast(catalog_means), "metric"
    )
    return comparison.select(
        *artist_means.columns, "catalog_mean", "n_artists_below", "n_artists"
    )


def trending_artists(plays: DataFrame, days: int = 7, n: int = 10) -> DataFrame:
    """Return the top ``n`` artists by play count gain for each day with plays.

    The gain is the play count in the trailing ``days``-day window minus that in the previous one.
    """
    dated_plays = plays.filter(F.col("created_at").isNotNull()).withColumn(
        "day", F.to_date("created_at")
    )
    daily_counts = (
        dated_plays.groupBy("day", "artists_id")
        .agg(F.count("*").alias("n_plays"))
        .withColumn("artist_id", F.explode(played_artist_ids("artists_id")))
        .groupBy("artist_id", "day")
        .agg(F.sum("n_plays").alias("n_plays"))
    )
    # Repartition while there is still one row per artist and day, so that the exploded rows (one
    # per chart date they contribute to) are never shuffled.
    exploded = daily_counts.repartition("artist_id").withColumn(
        "age", F.explode(F.lit([*range(2 * days)]))
    )
    gains = (
        exploded.groupBy("artist_id", F.date_add("day", "age").alias("chart_date"))
        .agg(
            F.expr(f"sum(if(age < {days}, n_plays, 0)) as n_recent"),
            F.expr(f"sum(if(age < {days}, 0, n_plays)) as n_before"),
        )
        .withColumn("gain", F.col("n_recent") - F.col("n_before"))
        .filter("gain > 0")
    )
    top_artists = top_per_group(
        gains, ["chart_date"], [F.desc("gain"), "artist_id"], n, "trend_rank"
    )
    days_with_plays = dated_plays.select(F.col("day").alias("chart_date")).distinct()
    return top_artists.join(days_with_plays, "chart_date").select(
        "chart_date", "trend_rank", "artist_id", "n_recent", "n_before", "gain"
    )
