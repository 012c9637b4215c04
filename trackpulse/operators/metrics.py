"""Aggregations of the audio metrics over the whole table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.operators.data_table import shown_value
from trackpulse.schemas import UNIT_MEASURES

PERCENT_METRICS = ("popularity", *UNIT_MEASURES)
MOOD_METRICS = ("energy", "danceability", "valence", "tempo")
MILLISECONDS_PER_HOUR = 3_600_000


def metric_range_shares(plays: DataFrame, bin_width: int = 20) -> DataFrame:
    """Compute a histogram of played tracks for each 0-to-100 metric, including empty bins.

    Each track is counted once, using the display value from its latest play where the metric is
    non-null. The last bin includes 100.
    """
    latest_values = [
        F.expr(f"max_by({name}, if({name} is null, null, id_tweet)) as {name}")
        for name in PERCENT_METRICS
    ]
    tracks = (
        plays.filter(F.col("id_track").isNotNull())
        .groupBy("id_track")
        .agg(*latest_values)
    )
    bin_starts = range(0, 100, bin_width)
    binned = (
        tracks.select(
            [shown_value(name).cast("double").alias(name) for name in PERCENT_METRICS]
        )
        .unpivot([], list(PERCENT_METRICS), "metric", "value")
        .filter("value between 0 and 100")
        .selectExpr(
            "metric",
            f"least(int(value / {bin_width}) * {bin_width}, {bin_starts[-1]})",
            "1L",
        )
    )
    all_bins = plays.sparkSession.range(0, 100, bin_width, 1).select(
        F.explode(F.lit(list(PERCENT_METRICS))).alias("metric"),
        F.col("id").cast("int").alias("range_start"),
        F.lit(0).alias("n_tracks"),
    )
    counts = (
        all_bins.union(binned)
        .groupBy("metric", "range_start")
        .agg(F.sum("n_tracks").alias("n_tracks"))
    )
    metric_total = F.sum("n_tracks").over(Window.partitionBy("metric"))
    return counts.withColumn(
        "percent_of_tracks", F.try_divide(100 * counts.n_tracks, metric_total)
    )


def _audio_classes() -> dict[str, Column]:
    """Build the documented audio class columns by applying thresholds to the display values."""
    speechiness = shown_value("speechiness")
    mode = shown_value("mode")

    def flag_above(name: str, threshold: int) -> Column:
        return F.when(shown_value(name) > threshold, "yes").when(
            F.col(name).isNotNull(), "no"
        )

    classes = {
        "speech": F.when(speechiness < 33, "low")
        .when(speechiness <= 66, "mixed")
        .when(speechiness > 66, "high"),
        "instrumental": flag_above("instrumentalness", 50),
        "live": flag_above("liveness", 80),
        "modality": F.when(mode == 1, "major").when(mode == 0, "minor"),
    }
    return {name: case_expr.otherwise("unknown") for name, case_expr in classes.items()}


def track_character_cube(plays: DataFrame) -> DataFrame:
    """Cube play counts, track counts and mean popularity by audio class; 'all' marks a subtotal.

    Plays are pre-aggregated per track because the cube expands each row into sixteen grouping sets.
    """
    classes = _audio_classes()
    per_track = (
        plays.withColumns(classes)
        .groupBy(*classes, "id_track")
        .agg(
            F.count("*").alias("n_plays"),
            F.sum("popularity").alias("sum_popularity"),
            F.count("popularity").alias("n_popularity"),
        )
    )
    cube = per_track.cube(*classes).agg(
        F.sum("n_plays").alias("n_plays"),
        F.count_distinct("id_track").alias("n_tracks"),
        F.try_divide(F.sum("sum_popularity"), F.sum("n_popularity")).alias(
            "avg_popularity"
        ),
    )
    return cube.fillna("all", list(classes))


def listening_mood_rollup(plays: DataFrame) -> DataFrame:
    """Roll up play counts, mean mood and hours played by weekday and hour; -1 marks a subtotal."""
    with_time_parts = plays.filter(F.col("created_at").isNotNull()).withColumns(
        {
            "day_of_week": F.weekday("created_at") + 1,
            "hour_of_day": F.hour("created_at"),
        }
    )
    rollup = with_time_parts.rollup("day_of_week", "hour_of_day").agg(
        F.count("*").alias("n_plays"),
        *[F.avg(name).alias(f"avg_{name}") for name in MOOD_METRICS],
        (F.sum("duration_ms") / MILLISECONDS_PER_HOUR).alias("hours_played"),
    )
    return rollup.fillna(-1, ["day_of_week", "hour_of_day"])
