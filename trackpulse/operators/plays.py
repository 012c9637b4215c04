"""Build plays from matched posts and compare them with stored plays."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.artists import encode_artists
from trackpulse.functions.entities import TRACKED_HASHTAG, has_hashtag
from trackpulse.functions.text import POST_URL_PREFIX, post_url, words_of
from trackpulse.operators.catalog_index import build_index
from trackpulse.operators.joins import lookup_join
from trackpulse.operators.matching import select_best_matches
from trackpulse.operators.posts import clean_feed
from trackpulse.operators.ranking import dedupe_by_key
from trackpulse.schemas import MEASURE_TYPES, MEASURES, PLAY_COLUMNS
from trackpulse.session import materialize_table, estimate_size_bytes

# Pruning rescans the batch and the index, so it only pays off when the batch is much smaller.
_MIN_PRUNING_RATIO = 10


def latest_features(track_features: DataFrame) -> DataFrame:
    """Return the most recently fetched audio features for each track."""
    return dedupe_by_key(track_features, "id_track", "fetched_at").drop("fetched_at")


def join_features(df: DataFrame, features: DataFrame, how: str = "left") -> DataFrame:
    """Join audio features, cast to their storage types. ``features`` needs one row per track."""
    casts = [
        f"cast(`{name}` as {dtype}) as `{name}`"
        for name, dtype in MEASURE_TYPES.items()
    ]
    return lookup_join(df, features.selectExpr("id_track", *casts), "id_track", how)


def with_post_url(posts: DataFrame, url_prefix: str = POST_URL_PREFIX) -> DataFrame:
    """Add url_tweet, the URL of each post."""
    return posts.withColumn("url_tweet", post_url(F.col("id_tweet"), url_prefix))


@dataclass(frozen=True)
class Catalog:
    """A catalog prepared for matching: its index and the track attributes used to enrich plays."""

    index: DataFrame
    details: DataFrame


def track_details(tracks: DataFrame, track_features: DataFrame) -> DataFrame:
    """Return the metadata and latest audio features of each catalog track."""
    metadata = tracks.select(
        "id_track", "name", "popularity", *encode_artists(tracks.artists)
    )
    return join_features(metadata, latest_features(track_features))


def prepare_catalog(
    tracks: DataFrame, track_features: DataFrame, reused: bool = False
) -> Catalog:
    """Index the catalog and join its audio features. If ``reused``, compute both eagerly."""
    details = track_details(tracks, track_features)
    return Catalog(
        build_index(tracks), materialize_table(details) if reused else details
    )


def prune_catalog(catalog: Catalog, cleaned: DataFrame) -> Catalog:
    """Prune the catalog to the entries a batch of posts can match. Large batches skip pruning.

    The batch's words and their index entries are materialized first. This gives Spark their
    size, so for a small batch it can filter the catalog without shuffling it.
    """
    if estimate_size_bytes(catalog.index) < _MIN_PRUNING_RATIO * estimate_size_bytes(
        cleaned
    ):
        return catalog
    words = cleaned.select(F.explode(words_of("text_tweet")).alias("anchor")).distinct()
    index = materialize_table(
        catalog.index.join(materialize_table(words), "anchor", "left_semi")
    )
    return Catalog(
        index, catalog.details.join(index.select("id_track"), "id_track", "left_semi")
    )


def assemble_plays(
    matched: DataFrame, catalog: Catalog, url_prefix: str, *extra_cols: str
) -> DataFrame:
    """Build plays from cleaned posts that have an id_track, appending any ``extra_cols``."""
    enriched = lookup_join(matched, catalog.details, "id_track")
    return with_post_url(enriched, url_prefix).select(*PLAY_COLUMNS, *extra_cols)


def build_plays(
    posts: DataFrame,
    tracks: DataFrame,
    track_features: DataFrame,
    hashtag: str = TRACKED_HASHTAG,
    url_prefix: str = POST_URL_PREFIX,
) -> DataFrame:
    """Build one play for each raw post that has the hashtag and matches a catalog track."""
    catalog = prepare_catalog(tracks, track_features)
    tagged = clean_feed(posts, keep=has_hashtag(posts.entities, hashtag))
    return assemble_plays(
        select_best_matches(tagged, catalog.index), catalog, url_prefix
    )


def last_seen_id(plays: DataFrame) -> int | None:
    """Return the ingestion resume cursor: the highest post id, or None if there is none."""
    return plays.agg(F.max("id_tweet")).first()[0]


def all_measures_null() -> Column:
    """Check whether all of a play's audio features are null, e.g. after a failed lookup."""
    return F.expr(" and ".join(f"`{name}` is null" for name in MEASURES))


def repair_measures(plays: DataFrame, track_features: DataFrame) -> DataFrame:
    """Backfill plays without audio features, returning only those whose track now has them."""
    incomplete = plays.filter(all_measures_null()).drop(*MEASURES)
    return join_features(incomplete, latest_features(track_features), "inner").select(
        *PLAY_COLUMNS
    )


def with_upsert_outcome(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the outcome an upsert would have for each play: 'inserted', 'updated' or 'unchanged'."""
    record = F.struct(*PLAY_COLUMNS)
    existing = stored.select("id_tweet", record.alias("before"))
    outcome = (
        F.when(F.isnull("before"), "inserted")
        .when(record.eqNullSafe(F.col("before")), "unchanged")
        .otherwise("updated")
    )
    return (
        incoming.join(existing, "id_tweet", "left")
        .withColumn("outcome", outcome)
        .drop("before")
    )
