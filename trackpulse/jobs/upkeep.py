"""Maintenance jobs that refresh the catalog and backfill audio features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.operators.plays import repair_measures
from trackpulse.operators.searches import latest_track_records
from trackpulse.schemas import TABLE_SCHEMAS
from trackpulse.session import materialize
from trackpulse.sources.keyed_table import KeyedTable


def backfill_measures(track_features: DataFrame, table: str) -> DataFrame:
    """Backfill audio features for stored plays that have none; return each updated id_tweet."""
    plays = KeyedTable(track_features.sparkSession, table)
    repaired = materialize(repair_measures(plays.read(), track_features))
    plays.upsert(repaired, materialized=True)
    return repaired.select("id_tweet")


def refresh_catalog(tracks: DataFrame, hits: DataFrame, location: str) -> DataFrame:
    """Write a new catalog snapshot with each track's latest search hit merged in.

    Updates are scattered across the catalog, so it is rewritten in full, to a location that must
    not exist yet. The snapshot can be used as ``tracks``. It adds the audit columns seen_at,
    old_popularity and outcome ('inserted', 'refreshed' or 'kept') to the catalog's own.
    """
    updates = latest_track_records(hits).select(
        "id_track", "seen_at", F.struct("name", "popularity", "artists").alias("seen")
    )
    existing = tracks.drop("seen_at").withColumn("listed", F.lit(True))
    has_update = F.col("seen").isNotNull()
    merged_columns = {
        name: F.when(has_update, F.col("seen")[name]).otherwise(F.col(name))
        for name in ("name", "popularity", "artists")
    }
    outcome = (
        F.when(~has_update, "kept")
        .when(F.col("listed"), "refreshed")
        .otherwise("inserted")
    )
    snapshot = (
        existing.join(updates, "id_track", "full")
        .withColumns(
            {
                "old_popularity": F.col("popularity"),
                "outcome": outcome,
                **merged_columns,
            }
        )
        .drop("seen", "listed")
    )
    snapshot.write.parquet(location)
    schema = f"{TABLE_SCHEMAS['tracks']}, seen_at timestamp, old_popularity int, outcome string"
    return tracks.sparkSession.read.schema(schema).parquet(location)
