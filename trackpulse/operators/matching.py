"""Matching of free-text posts to catalog tracks and artists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.artists import credited_artist_ids
from trackpulse.functions.text import ascii_lower, count_shared, null_if_empty, words_of
from trackpulse.operators.catalog_index import (
    build_index,
    popularity_order,
    find_candidates,
)
from trackpulse.operators.joins import lookup_join
from trackpulse.operators.ranking import first_per_group, top_per_group


def score_order() -> list[Column]:
    """Return the sort order for a post's candidates, best first."""
    return [F.desc("score"), *popularity_order()]


def score_candidates(cleaned_posts: DataFrame, index: DataFrame) -> DataFrame:
    """Find each post's candidates; ``score`` is the number of shared title and artist words."""
    candidates = find_candidates(
        cleaned_posts.withColumn("words", words_of("text_tweet")), index
    )
    return candidates.withColumn("score", count_shared("tail", "words"))


def select_best_matches(
    cleaned_posts: DataFrame, index: DataFrame, version: str | None = None
) -> DataFrame:
    """Return one row per matched post, with the id_track and score of its best candidate.

    If a post can appear more than once, pass a ``version`` column: the highest version that has
    a candidate is kept.
    """
    candidates = score_candidates(cleaned_posts, index).select(
        *cleaned_posts.columns, "id_track", "popularity", "score"
    )
    order = [F.desc(version), *score_order()] if version else score_order()
    return first_per_group(candidates, ["id_tweet"], order).drop("popularity")


def match_catalog(cleaned_posts: DataFrame, tracks: DataFrame, k: int = 1) -> DataFrame:
    """Return each post's top ``k`` tracks as id_tweet, match_rank, id_track, name and score.

    A track is a candidate if the post contains all of its title words. Candidates are ranked by
    the number of title and artist words shared with the post, then by popularity, then by id.
    """
    candidates = score_candidates(cleaned_posts, build_index(tracks, k))
    top_matches = top_per_group(
        candidates, ["id_tweet"], score_order(), k, "match_rank"
    )
    with_names = lookup_join(top_matches, tracks.select("id_track", "name"), "id_track")
    return with_names.select("id_tweet", "match_rank", "id_track", "name", "score")


def match_annotated_artists(
    posts: DataFrame, tracks: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Match each post's person annotations to catalog artists by name, ignoring ASCII case."""

    def normalize_name(name_col: str) -> Column:
        return null_if_empty(ascii_lower(F.trim(name_col))).alias("folded_name")

    person_annotations = (
        posts.select("id_tweet", F.inline("entities.annotations"))
        .filter((F.col("type") == "Person") & (F.col("probability") >= min_probability))
        .select("id_tweet", "probability", normalize_name("normalized_text"))
    )
    artist_names = (
        tracks.select(F.inline("artists"))
        .select(F.col("id").alias("artist_id"), normalize_name("name"))
        .distinct()
    )
    track_counts = (
        tracks.select(F.explode(credited_artist_ids(tracks.artists)).alias("artist_id"))
        .groupBy("artist_id")
        .agg(F.count("*").alias("n_tracks"))
    )
    return (
        lookup_join(
            person_annotations,
            artist_names.join(track_counts, "artist_id"),
            "folded_name",
        )
        .groupBy("id_tweet", "artist_id")
        .agg(
            F.max("probability").alias("probability"),
            F.max("n_tracks").alias("n_tracks"),
        )
    )
