"""Rank each post's candidate tracks by TF-IDF, which gives rare words more weight."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.arrays import array_sum
from trackpulse.functions.text import words_of
from trackpulse.operators.catalog_index import (
    EQUIVALENCE_KEYS,
    popularity_order,
    find_candidates,
    build_index_entries,
    tokenize_tracks,
    document_frequencies,
)
from trackpulse.operators.joins import lookup_join
from trackpulse.operators.ranking import top_per_group
from trackpulse.session import materialize, materialize_table

# Similarities are rounded to this many decimal places before they are compared.
DECIMALS = 9


def squared_idf(doc_frequency: Column, n_tracks: int) -> Column:
    """Return the square of a word's smoothed inverse document frequency."""
    return F.pow(1 + F.ln((1.0 + n_tracks) / (1 + doc_frequency)), 2)


def _l2_norm(frequencies: Column | str, n_tracks: int) -> Column:
    """Return a word vector's L2 norm. Frequencies are sorted, so equal vectors sum identically."""
    return F.sqrt(
        array_sum(F.transform(frequencies, lambda n: squared_idf(n, n_tracks)))
    )


def _post_vectors(
    cleaned: DataFrame, frequencies: DataFrame, n_tracks: int
) -> DataFrame:
    words = cleaned.select("id_tweet", F.explode(words_of("text_tweet")).alias("word"))
    word_frequencies = lookup_join(words, frequencies, "word", "left").fillna(
        0, ["n_tracks"]
    )
    return word_frequencies.groupBy("id_tweet").agg(
        F.collect_list("word").alias("words"),
        _l2_norm(F.sort_array(F.collect_list("n_tracks")), n_tracks).alias("post_norm"),
    )


def _prune_index_entries(entries: DataFrame, k: int, max_post_norm: float) -> DataFrame:
    """Prune each group of equivalent tracks to those that can rank in some post's top ``k``.

    Equivalent tracks share the same words with a post, so the smallest norms score highest. A
    track with a larger norm can still win on popularity if the rounded similarities tie. Shared
    words have a weight of at least 1, which bounds how much larger that norm can be.
    """
    top_per_norm = top_per_group(
        entries, [*EQUIVALENCE_KEYS, "norm"], popularity_order(), k, "_place"
    )
    smallest_norms = top_per_group(entries, EQUIVALENCE_KEYS, ["norm"], k, "_place")
    cutoffs = smallest_norms.groupBy(*EQUIVALENCE_KEYS).agg(
        F.max("norm").alias("cutoff")
    )
    min_gap = (1 / F.col("cutoff") - 1 / F.col("norm")) / max_post_norm
    pruned = lookup_join(top_per_norm, cutoffs, EQUIVALENCE_KEYS).filter(
        min_gap <= 2 * 10.0**-DECIMALS
    )
    return materialize_table(pruned.drop("_place", "cutoff"))


def match_catalog_tfidf(cleaned: DataFrame, tracks: DataFrame, k: int = 3) -> DataFrame:
    """Return each post's top ``k`` candidates: id_tweet, match_rank, id_track, similarity.

    The score is the cosine similarity between the weighted word vectors of the post and of the
    track's title and artists. Ties are broken by popularity, then by track id.
    """
    n_tracks = tracks.count()
    words = tokenize_tracks(tracks)
    frequencies = materialize_table(document_frequencies(words))
    post_vectors = materialize(_post_vectors(cleaned, frequencies, n_tracks))
    max_post_norm = post_vectors.agg(F.max("post_norm")).first()[0] or 1.0

    tail_frequencies = F.slice("frequencies", F.size("head") + 1, F.size("tail"))
    weighted = build_index_entries(words, frequencies).withColumns(
        {
            "norm": _l2_norm("frequencies", n_tracks),
            "weights": F.transform(
                tail_frequencies, lambda n: squared_idf(n, n_tracks)
            ),
        }
    )
    index = _prune_index_entries(
        materialize(weighted.drop("frequencies")), k, max_post_norm
    )

    def weight_if_shared(word: Column, weight: Column) -> Column:
        return F.when(F.array_contains("words", word), weight).otherwise(0.0)

    dot_product = array_sum(F.zip_with("tail", "weights", weight_if_shared))
    scored = find_candidates(post_vectors, index).withColumn(
        "similarity", dot_product / (F.col("post_norm") * F.col("norm"))
    )
    order = [F.round("similarity", DECIMALS).desc(), *popularity_order()]
    top_matches = top_per_group(scored, ["id_tweet"], order, k, "match_rank")
    return top_matches.select("id_tweet", "match_rank", "id_track", "similarity")
