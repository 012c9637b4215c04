"""Validate the stored plays table against value ranges, its write history and the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.times import parse_batch_id
from trackpulse.operators.plays import (
    latest_features,
    all_measures_null,
    with_upsert_outcome,
)
from trackpulse.operators.ranking import dedupe_by_key
from trackpulse.schemas import MEASURES, PLAY_TYPES, UNIT_MEASURES

# Valid values for each numeric column, as a SQL predicate without its left operand.
VALID_RANGES = {
    "popularity": "between 0 and 100",
    **dict.fromkeys(UNIT_MEASURES, "between 0 and 1"),
    "key": "between -1 and 11",
    "loudness": "between -60 and 0",
    "tempo": "> 0",
    "duration_ms": "> 0",
    "time_signature": "between 3 and 7",
    "mode": "in (0, 1)",
}


def _column_validation_error(name: str) -> Column:
    value = F.col(name)
    is_missing = (
        value.isNull() | (value == "")
        if PLAY_TYPES[name] == "string"
        else value.isNull()
    )
    error = F.when(
        is_missing & ~F.col("bare") if name in MEASURES else is_missing, "missing"
    )
    if name in VALID_RANGES:
        error = error.when(~F.expr(f"`{name}` {VALID_RANGES[name]}"), "out_of_range")
    return error


def validate_plays(plays: DataFrame) -> DataFrame:
    """Return one row per play and column that is 'missing' or 'out_of_range'.

    If all of a play's audio features are null, they are reported in a single 'measures' row.
    """
    errors = {
        name: _column_validation_error(name)
        for name in PLAY_TYPES
        if name != "id_tweet"
    }
    errors["measures"] = F.when(F.col("bare"), "missing")
    checked = plays.withColumn("bare", all_measures_null()).select(
        "id_tweet", F.posexplode(F.array(*errors.values())).alias("at", "problem")
    )
    column_name = F.get(F.lit(list(errors)), "at").alias("column_name")
    return checked.filter(F.col("problem").isNotNull()).select(
        "id_tweet", column_name, "problem"
    )


def reconcile_history(
    history: DataFrame, plays: DataFrame, version_col: str = "row_id"
) -> DataFrame:
    """Reconcile each archived batch's writes against the stored table.

    Only the latest write of each post is compared; earlier writes count as superseded.
    """
    outcome = F.col("outcome")
    outcome_counts = (
        with_upsert_outcome(dedupe_by_key(history, "id_tweet", version_col), plays)
        .groupBy("batch_id")
        .agg(
            F.count_if(outcome == "inserted").alias("n_missing"),
            F.count_if(outcome == "unchanged").alias("n_same"),
            F.count_if(outcome == "updated").alias("n_different"),
        )
    )
    batch_sizes = history.groupBy("batch_id").agg(F.count("*").alias("n_rows"))
    return (
        batch_sizes.join(outcome_counts, "batch_id", "left")
        .fillna(0)
        .selectExpr(
            "batch_id",
            "n_rows",
            "n_rows - n_missing - n_same - n_different as n_superseded",
            "n_missing",
            "n_same",
            "n_different",
            "n_missing + n_different > 0 as needs_reload",
        )
    )


def catalog_gaps(
    plays: DataFrame, tracks: DataFrame, track_features: DataFrame
) -> DataFrame:
    """Return played tracks that lack a catalog entry or audio features, with their play counts."""
    play_stats = (
        plays.filter(F.col("id_track") != "")
        .groupBy("id_track")
        .agg(F.count("*").alias("n_plays"), F.max("created_at").alias("last_play"))
    )
    catalog = tracks.selectExpr("id_track", "true as in_catalog")
    has_measures = (~all_measures_null()).alias("has_measures")
    features = latest_features(track_features).select("id_track", has_measures)
    coverage = play_stats.join(catalog, "id_track", "left").join(
        features, "id_track", "left"
    )
    return coverage.fillna(False).filter("not (in_catalog and has_measures)")


def table_summary(plays: DataFrame) -> DataFrame:
    """Return one row with a table's row, column and distinct track counts and its resume cursor."""
    return plays.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(plays.columns)).alias("n_columns"),
        F.count_distinct("id_track").alias("n_tracks"),
        F.max("id_tweet").alias("since_id"),
    )


def archive_manifest(records: DataFrame) -> DataFrame:
    """Return one row per archived batch of staged records, with its run timestamp and size."""
    # An empty-string partition value is read back as null.
    batch_id = F.coalesce("batch_id", F.lit("")).alias("batch_id")
    batch_sizes = records.groupBy(batch_id).agg(
        F.count("*").alias("n_records"), F.sum(F.length("csv_text")).alias("n_chars")
    )
    run_at = parse_batch_id(F.col("batch_id")).alias("run_at")
    return batch_sizes.select("batch_id", run_at, "n_records", "n_chars")
