"""Queries over the plays table, its CSV batches and its history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.functions.artists import encode_artists
from trackpulse.jobs import corrections, ingest, load, upkeep
from trackpulse.operators import joins
from trackpulse.operators.validation import archive_manifest, table_summary
from trackpulse.plans.scratch import create_scratch_table
from trackpulse.schemas import PLAY_COLUMNS
from trackpulse.session import materialize, scratch_location
from trackpulse.sources import batch_csv
from trackpulse.sources import history as histories
from trackpulse.sources.history import (
    NUMBERED_PLAYS_SCHEMA,
    RECORDS_SCHEMA,
    read_history,
)
from trackpulse.sources.keyed_table import KeyedTable
from trackpulse.sources.plays_table import create_plays, import_plays, scan_plays
from trackpulse.sources.responses import read_tracks
from trackpulse.sources.tables import read_table, table_location


def create_plays_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a new plays table after each stage: create, load, create again and reset."""
    location = scratch_location(spark, "plays")

    def summarize(stage: str) -> DataFrame:
        summary = table_summary(scan_plays(spark, location))
        return materialize(summary.select(F.lit(stage).alias("stage"), "*"))

    create_plays(spark, location)
    created = summarize("created")
    import_plays(read_table(spark, data_dir, "plays"), location)
    loaded = summarize("loaded")
    create_plays(spark, location)
    created_again = summarize("created_again")
    create_plays(spark, location, reset=True)
    return joins.union_batches(created, loaded, created_again, summarize("reset"))


def read_batch_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged records into the table schema, with a rejection reason for invalid records."""
    return batch_csv.parse_batch_lines(read_table(spark, data_dir, "batch_lines")).drop(
        "csv_text"
    )


def load_batch_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged CSV records and return the updated plays table."""
    table = create_scratch_table(spark, data_dir)
    staging = table_location(data_dir, "batch_lines")
    load.load_staged(spark, staging, table, scratch_location(spark, "rejects"))
    return scan_plays(spark, table)


def archive_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all staged batches, retry the latest one and return the archive manifest."""
    lines = read_table(spark, data_dir, "batch_lines")
    history = scratch_location(spark, "history")
    load.archive_staged(lines, history)
    load.archive_staged(lines, history, load.latest_staged_batch(lines))
    return archive_manifest(read_history(spark, history, RECORDS_SCHEMA))


def export_plays_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all plays to CSV and read them back."""
    location = scratch_location(spark, "export")
    batch_csv.write_batch_csv(read_table(spark, data_dir, "plays"), location)
    return batch_csv.read_batch_csv(spark, location)


def upsert_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all archived writes and return the plays table with each row's merge outcome."""
    table = create_scratch_table(spark, data_dir)
    outcomes = load.merge_writes(read_table(spark, data_dir, "play_history"), table)
    return (
        scan_plays(spark, table)
        .join(outcomes, "id_tweet", "left")
        .fillna("kept", ["outcome"])
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union archived writes and valid staged records into a single write log."""
    archived = read_table(spark, data_dir, "play_history").withColumn(
        "origin", F.lit("history")
    )
    valid_df = read_batch_csv(spark, data_dir).filter("problem is null")
    write_log = joins.union_batches(
        archived, valid_df.withColumn("origin", F.lit("staged"))
    )
    return write_log.select(
        "origin", "row_id", "batch_id", "file_name", "line_no", *PLAY_COLUMNS
    )


def reload_history_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the plays table from the batches of 2 to 9 January 2023, with row-level lineage."""
    table = scratch_location(spark, "plays")
    batch_filter = load.batches_between("20230102000000", "20230110000000")
    lineage = load.reload_history(
        read_table(spark, data_dir, "play_history"), batch_filter, table
    )
    return scan_plays(spark, table).join(lineage, "id_tweet")


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the tracks from landed search responses into the catalog and return the result."""
    hits = read_tracks(read_table(spark, data_dir, "search_pages"))
    tracks = read_table(spark, data_dir, "tracks")
    catalog = upkeep.refresh_catalog(tracks, hits, scratch_location(spark, "tracks"))
    track_cols = [
        "id_track",
        "name",
        "popularity",
        *encode_artists(catalog.artists),
        "isrc",
    ]
    return catalog.select(*track_cols, "seen_at", "old_popularity", "outcome")


def backfill_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing audio features and return the plays table with a ``repaired`` flag."""
    table = create_scratch_table(spark, data_dir)
    backfilled = upkeep.backfill_measures(
        read_table(spark, data_dir, "track_features"), table
    )
    flags = backfilled.withColumn("repaired", F.lit(True))
    return (
        scan_plays(spark, table)
        .join(flags, "id_tweet", "left")
        .fillna(False, ["repaired"])
    )


def restore_csv_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the plays table from the CSV batches of 9 and 10 January 2023, with lineage.

    The history contains the staged files and one newly extracted batch, each archived twice.
    """
    history, staging, table = (
        scratch_location(spark, n) for n in ("history", "staging", "plays")
    )
    for _ in range(2):
        load.archive_staged(read_table(spark, data_dir, "batch_lines"), history)
        ingest.extract_batch(
            spark, data_dir, staging, run_at=datetime(2023, 1, 10, 15, tzinfo=UTC)
        )
        load.archive_staged(load.read_staged(spark, staging), history)
    lineage = load.restore_history(
        spark, history, table, "20230109000000", "20230111000000"
    )
    return scan_plays(spark, table).join(lineage, "id_tweet")


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the batches before 10 January 2023 into one snapshot and return the history."""
    history = scratch_location(spark, "history")
    histories.archive_batches(read_table(spark, data_dir, "play_history"), history)
    histories.compact_history(spark, history, "20230110000000")
    compacted = histories.read_compacted(spark, history, NUMBERED_PLAYS_SCHEMA)
    return compacted.select(
        "row_id", "batch_id", *PLAY_COLUMNS, "in_snapshot", "n_writes"
    )


def correct_stored_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct clearly mismatched tracks and return the plays table with the previous track IDs."""
    table = create_scratch_table(spark, data_dir)
    audit = scratch_location(spark, "audit")
    corrections.correct_matches(spark, data_dir, table, audit)
    audit_df = KeyedTable(spark, audit).read()
    flags = audit_df.selectExpr(
        "id_tweet", "true as corrected", "id_track as old_id_track"
    )
    return (
        scan_plays(spark, table)
        .join(flags, "id_tweet", "left")
        .fillna(False, ["corrected"])
    )


def apply_match_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inserts, updates and deletes from manual reviews to the catalog-matched plays."""
    table = scratch_location(spark, "plays")
    ingest.ingest_from_catalog(spark, data_dir, table)
    reviews = read_table(spark, data_dir, "match_reviews")
    changes = corrections.apply_reviews(reviews, data_dir, table)
    old_track_id = F.when(F.isnull("outcome"), F.col("id_track")).otherwise(
        F.col("old_id_track")
    )
    # Only deleted plays are missing from the table, so left join and union them back in.
    # A full outer join would always shuffle the whole table.
    stored = scan_plays(spark, table).join(changes, "id_tweet", "left")
    result = stored.unionByName(
        changes.filter("outcome = 'deleted'"), allowMissingColumns=True
    )
    return result.withColumn("old_id_track", old_track_id).fillna("kept", ["outcome"])
