"""Correct mismatched tracks in the plays table, using the catalog or manual reviews."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.functions.entities import TRACKED_HASHTAG, has_hashtag
from trackpulse.functions.text import POST_URL_PREFIX
from trackpulse.operators.catalog_index import build_index
from trackpulse.operators.joins import lookup_join
from trackpulse.operators.match_quality import (
    find_confident_corrections,
    latest_review_labels,
)
from trackpulse.operators.plays import track_details, with_post_url
from trackpulse.operators.posts import clean_feed
from trackpulse.schemas import PLAYS_SCHEMA
from trackpulse.session import materialize_table
from trackpulse.sources.keyed_table import KeyedTable
from trackpulse.sources.tables import read_table

# The original play, its replacement track, and a hash of both. The hash keeps reruns idempotent,
# while a post that is reloaded and corrected again still gets a new audit row.
_AUDIT_SCHEMA = f"{PLAYS_SCHEMA}, new_id_track string, row_hash string"


def correct_matches(
    spark: SparkSession, input_dir: str, table: str, audit: str
) -> None:
    """Replace the track and audio features of plays whose text clearly matches another track.

    The original rows are written to the ``audit`` table first, so an interrupted run loses none.
    """
    tracks, features = (
        read_table(spark, input_dir, name) for name in ("tracks", "track_features")
    )
    plays = KeyedTable.for_writing(spark, table)
    corrections = materialize_table(
        find_confident_corrections(plays.read(), tracks, build_index(tracks))
    )

    layout = replace(plays.layout, schema=_AUDIT_SCHEMA, key=["id_tweet", "row_hash"])
    audit_rows = corrections.withColumn(
        "row_hash", F.sha2(F.to_json(F.struct(*corrections.columns)), 256)
    )
    KeyedTable.create(spark, audit, layout).insert_new(audit_rows)

    details = track_details(tracks, features)
    posts = corrections.drop(*details.columns).withColumnRenamed(
        "new_id_track", "id_track"
    )
    plays.upsert(lookup_join(posts, details, "id_track"))


def _find_mismatched_labels(labels: DataFrame, stored: DataFrame) -> DataFrame:
    """Return labels that differ from the stored plays, with old_id_track and the intended outcome."""
    existing = stored.selectExpr(
        "id_tweet", "id_track as old_id_track", "true as is_stored"
    )
    outcome = F.expr("""case
        when id_track is null and is_stored then 'deleted'
        when id_track is not null and is_stored is null then 'inserted'
        when id_track is distinct from old_id_track then 'corrected'
    end""")
    compared = labels.join(existing, "id_tweet", "left").withColumn("outcome", outcome)
    return compared.dropna(subset="outcome").drop("is_stored")


def apply_reviews(
    reviews: DataFrame,
    input_dir: str,
    table: str,
    hashtag: str = TRACKED_HASHTAG,
    url_prefix: str = POST_URL_PREFIX,
) -> DataFrame:
    """Apply the latest review of each post that has the hashtag to the plays table.

    A null label deletes the play, a label with a catalog track inserts or corrects it, and any
    other label is ignored. All changes are applied in a single upsert. Returns id_tweet, outcome
    and old_id_track for each change.
    """
    spark = reviews.sparkSession
    posts, tracks, features = (
        read_table(spark, input_dir, name)
        for name in ("posts", "tracks", "track_features")
    )
    plays = KeyedTable.for_writing(spark, table)
    labels = materialize_table(
        latest_review_labels(reviews).withColumnRenamed("true_track", "id_track")
    )
    pending = materialize_table(
        _find_mismatched_labels(labels, plays.read(plays.shards_of(labels)))
    )
    is_tagged = has_hashtag(F.col("entities"), hashtag)
    reviewed = clean_feed(posts.join(pending, "id_tweet", "left_semi"), keep=is_tagged)

    track_ids = pending.select("id_track").distinct()
    tracks, features = (
        df.join(track_ids, "id_track", "left_semi") for df in (tracks, features)
    )
    details = track_details(tracks, features).withColumn("in_catalog", F.lit(True))
    requested_changes = lookup_join(
        reviewed.join(pending, "id_tweet"), details, "id_track", "left"
    )
    is_deleted = F.col("outcome") == "deleted"
    applicable = requested_changes.filter(is_deleted | F.col("in_catalog"))
    # Materialize for accurate size statistics, so Spark can join a few changes without shuffling
    # the stored plays.
    changes = materialize_table(with_post_url(applicable, url_prefix))
    flagged = changes.withColumn("is_deleted", is_deleted)
    plays.upsert(flagged, materialized=True, deleted="is_deleted")
    return changes.select("id_tweet", "outcome", "old_id_track")
