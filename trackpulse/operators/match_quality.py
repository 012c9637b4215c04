"""Quality checks for post-to-track matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.text import count_shared, words_of
from trackpulse.operators.catalog_index import build_index
from trackpulse.operators.joins import lookup_join
from trackpulse.operators.matching import select_best_matches
from trackpulse.operators.posts import clean_feed
from trackpulse.operators.ranking import dedupe_by_key, top_per_group
from trackpulse.session import materialize


def latest_review_labels(reviews: DataFrame) -> DataFrame:
    """Return each reviewed post's latest label as ``true_track``; null means it names no track."""
    latest = dedupe_by_key(reviews, "id_tweet", "review_id")
    return latest.select("id_tweet", F.col("id_track").alias("true_track"))


def match_error_rate(
    posts: DataFrame, tracks: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Evaluate a feed's matches against review labels, returning one row of counts and error rate."""
    labels = materialize(latest_review_labels(reviews))
    cleaned_posts = clean_feed(posts.join(labels, "id_tweet", "left_semi")).drop(
        "created_at"
    )
    reviewed = materialize(cleaned_posts.join(labels, "id_tweet"))
    matched = select_best_matches(reviewed.drop("true_track"), build_index(tracks))
    compared = reviewed.join(matched.select("id_tweet", "id_track"), "id_tweet", "left")

    prediction = F.col("id_track")
    label = F.col("true_track")
    n_wrong = F.count_if(prediction != label)
    n_spurious = F.count_if(prediction.isNotNull() & label.isNull())
    return compared.agg(
        F.count("*").alias("n_reviewed"),
        F.count_if(prediction == label).alias("n_correct"),
        n_wrong.alias("n_wrong"),
        n_spurious.alias("n_spurious"),
        F.count_if(prediction.isNull() & label.isNotNull()).alias("n_missed"),
        F.count_if(prediction.isNull() & label.isNull()).alias("n_rightly_none"),
        F.try_divide(n_wrong + n_spurious, F.count(prediction)).alias("error_rate"),
    )


def _find_suspect_plays(plays: DataFrame) -> DataFrame:
    tokenized = plays.withColumns(
        {"said": words_of("text_tweet"), "title": words_of("name")}
    )
    counts = F.struct(
        F.size("title").alias("n_title_tokens"),
        count_shared("title", "said").alias("n_title_found"),
    )
    # The inline generator blocks predicate pushdown, which would repeat the tokenization.
    with_counts = tokenized.select("*", F.inline(F.array(counts)))
    return with_counts.filter("2 * n_title_found < n_title_tokens")


def suspect_matches(plays: DataFrame) -> DataFrame:
    """Return the plays whose post contains fewer than half of the track's title words."""
    return _find_suspect_plays(plays).select(
        "id_tweet",
        "id_track",
        "n_title_tokens",
        "n_title_found",
        F.arrays_overlap(words_of("artists_name"), "said").alias("artist_found"),
    )


def rematch_suspects(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Propose a new track for each suspect play whose text matches a different catalog track.

    Returns id_tweet, stored_track, proposed_track, proposed_name and the proposal's score.
    """
    play_cols = ["id_tweet", "text_tweet", F.col("id_track").alias("stored_track")]
    matched = select_best_matches(
        _find_suspect_plays(plays).select(*play_cols), build_index(tracks)
    )
    changed = matched.filter("id_track is distinct from stored_track")
    return lookup_join(
        changed, tracks.select("id_track", "name"), "id_track"
    ).selectExpr(
        "id_tweet",
        "stored_track",
        "id_track as proposed_track",
        "name as proposed_name",
        "score",
    )


def find_confident_corrections(
    plays: DataFrame, tracks: DataFrame, index: DataFrame
) -> DataFrame:
    """Return the suspect plays that confidently match a different track, as ``new_id_track``.

    The new track must be the post's best candidate, one of its artists must be named in full,
    and it must match more of the post's words than the stored title and artists do.
    """
    suspects = materialize(_find_suspect_plays(plays))
    matched = select_best_matches(suspects.select("id_tweet", "text_tweet"), index)
    with_artists = lookup_join(
        matched, tracks.select("id_track", "artists"), "id_track"
    )
    proposals = with_artists.selectExpr(
        "id_tweet", "id_track as new_id_track", "artists", "score"
    )

    def is_named_in_post(artist_words: Column) -> Column:
        return (F.size(artist_words) > 0) & (
            F.size(F.array_except(artist_words, "said")) == 0
        )

    stored_score = count_shared(
        "said", F.array_union("title", words_of("artists_name"))
    )
    return (
        suspects.join(proposals, "id_tweet")
        .filter("new_id_track is distinct from id_track")
        .filter(F.exists(F.transform("artists.name", words_of), is_named_in_post))
        .filter(F.col("score") > stored_score)
        .select(*plays.columns, "new_id_track")
    )


def sample_for_review(plays: DataFrame, per_day: int = 10, seed: int = 0) -> DataFrame:
    """Draw a uniform sample of each day's plays, determined only by the post ids and the seed."""
    dated_plays = plays.filter(F.col("created_at").isNotNull()).select(
        F.to_date("created_at").alias("play_date"), "id_tweet", "text_tweet", "name"
    )
    hash_order = [F.xxhash64(F.lit(seed).cast("bigint"), "id_tweet"), "id_tweet"]
    sampled = top_per_group(
        dated_plays, ["play_date"], hash_order, per_day, "sample_no"
    )
    daily_counts = dated_plays.groupBy("play_date").agg(
        F.count("*").alias("n_day_plays")
    )
    return sampled.join(daily_counts, "play_date").select(
        "play_date", "sample_no", "n_day_plays", "id_tweet", "text_tweet", "name"
    )
