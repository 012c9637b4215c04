"""Train a ranker on manual labels to predict which candidate track, if any, a post refers to."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.learning.labels import split_labels, with_labels
from trackpulse.operators.catalog_index import (
    EQUIVALENCE_KEYS,
    popularity_order,
    build_index_entries,
    tokenize_tracks,
    document_frequencies,
)
from trackpulse.operators.joins import lookup_join
from trackpulse.operators.matching import score_order, score_candidates
from trackpulse.operators.ranking import first_per_group
from trackpulse.session import materialize, materialize_table

# Coefficients are rounded so that results do not depend on task completion order.
_ROUNDING_DECIMALS = 4


def group_equivalent_tracks(tracks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return an index with one entry per group of equivalent tracks, and each group's members.

    A post matches a group once, however many cover versions the group contains, and every
    candidate track of the post belongs to one of its matched groups.
    """
    tokenized = tokenize_tracks(tracks)
    entries = build_index_entries(tokenized, document_frequencies(tokenized))
    entries = materialize_table(
        entries.withColumn("group_id", F.md5(F.to_json(F.struct(*EQUIVALENCE_KEYS))))
    )
    group_stats = entries.groupBy("group_id").agg(
        F.count("*").alias("n_alike"),
        (F.min("head") == F.max("head")).alias("has_one_head"),
    )
    # A post that matches one member on a rarer token must still match the other members here.
    head = F.when(F.col("has_one_head"), F.col("head")).otherwise(F.slice("head", 1, 0))
    index = first_per_group(entries, ["group_id"], popularity_order()).join(
        group_stats, "group_id"
    )
    members = entries.select("group_id", "id_track", "popularity")
    return materialize_table(index.withColumn("head", head)), members


def _select_top_tracks(members: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Return each group's most often confirmed track and its probability within the group.

    Ties, including groups with no confirmations, are broken by popularity.
    """
    votes = confirmed.groupBy("group_id", "id_track").agg(F.count("*").alias("votes"))
    with_votes = members.join(votes, ["group_id", "id_track"], "left").fillna(
        0, ["votes"]
    )
    # Prior pseudo-counts: 1 for the top track and 0.5 shared by the rest of the group.
    prior = F.when(F.count("*") > 1, 1.5).otherwise(1)
    totals = with_votes.groupBy("group_id").agg((F.sum("votes") + prior).alias("total"))
    top_tracks = first_per_group(
        with_votes, ["group_id"], [F.desc("votes"), *popularity_order()]
    )
    return top_tracks.join(totals, "group_id").withColumn(
        "share", (F.col("votes") + 1) / F.col("total")
    )


def _candidate_features() -> Column:
    """Build a candidate's feature array, with all features on a similar scale."""
    post_window = Window.partitionBy("id_tweet").orderBy(*score_order())
    score = F.col("score")
    n_title_tokens = F.size("title")
    n_artist_tokens = F.size("frequencies") - n_title_tokens
    features = {
        "title length": F.log(n_title_tokens),
        "commonness of the anchor": F.log(F.element_at("frequencies", -F.size("tail"))),
        "an artist is named": score > n_title_tokens,
        "share of artist words named": F.try_divide(
            score - n_title_tokens, n_artist_tokens
        ),
        "there is no artist to name": n_artist_tokens == 0,
        "share of the post explained": score / F.size("words"),
        "words left unexplained": F.log1p(F.size("words") - score),
        "first by the plain rule": F.row_number().over(post_window) == 1,
        "words behind the first": F.log1p(F.first(score).over(post_window) - score),
        "tracks in the group": F.log("n_alike"),
    }
    return F.array(
        *[
            F.coalesce(feature.cast("double"), F.lit(0.0))
            for feature in features.values()
        ]
    )


def _fit_match_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression and return the predicted match probability as a column.

    Falls back to the Laplace-smoothed positive rate unless both classes are present.
    """
    n_examples, n_positive = examples.agg(F.count("*"), F.count_if("right")).first()
    if n_positive in (0, n_examples):
        return F.lit((n_positive + 1) / (n_examples + 2))
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(
        examples.select(
            array_to_vector(examples.evidence).alias("features"),
            F.col("right").cast("double").alias("label"),
        )
    )
    weights = [
        round(float(weight), _ROUNDING_DECIMALS) for weight in model.coefficients
    ]
    terms = [weight * F.col("evidence")[i] for i, weight in enumerate(weights)]
    return 1 / (
        1 + F.exp(-sum(terms, F.lit(round(model.intercept, _ROUNDING_DECIMALS))))
    )


def learn_match_ranker(
    cleaned_posts: DataFrame,
    tracks: DataFrame,
    reviews: DataFrame,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return each post's split_name, predicted track and confidence (both null if unmatched).

    A logistic regression scores each pair of a post and a group of candidates that its tokens
    cannot distinguish, such as reissues; a pair is positive if the labelled track is in the group.
    Within a group, label frequency determines the track. Only training labels are used.
    """
    posts = materialize(cleaned_posts.select("id_tweet", "text_tweet"))
    index, members = group_equivalent_tracks(tracks)
    pairs = score_candidates(posts, index).withColumn("evidence", _candidate_features())
    pairs = materialize(pairs.select("id_tweet", "group_id", "score", "evidence"))

    labels = split_labels(reviews).filter("split_name = 'train'")
    train_pairs = pairs.join(
        labels.selectExpr("id_tweet", "true_track as id_track"), "id_tweet"
    )
    memberships = members.selectExpr("group_id", "id_track", "true as right")
    examples = lookup_join(train_pairs, memberships, ["group_id", "id_track"], "left")
    examples = materialize(examples.fillna(False, ["right"]))

    confirmed = first_per_group(
        examples.filter("right"), ["id_tweet"], [F.desc("score")]
    )
    candidates = lookup_join(pairs, _select_top_tracks(members, confirmed), "group_id")
    scored = candidates.withColumn(
        "confidence", _fit_match_probability(examples) * F.col("share")
    )
    confident = scored.filter(F.col("confidence") >= min_confidence)
    predictions = first_per_group(
        confident, ["id_tweet"], [F.desc("confidence"), *score_order()]
    )
    return (
        with_labels(posts, reviews)
        .join(predictions, "id_tweet", "left")
        .select("id_tweet", "split_name", "id_track", "confidence")
    )
