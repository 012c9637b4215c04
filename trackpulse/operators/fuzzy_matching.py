"""Fuzzy matching for posts that fail to match a track because of one misspelled title word."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.text import count_shared, words_of
from trackpulse.operators.catalog_index import build_index, find_candidates
from trackpulse.operators.joins import lookup_join
from trackpulse.operators.matching import score_order
from trackpulse.operators.ranking import first_per_group
from trackpulse.session import materialize

# Shorter title words are too often within one edit of an unrelated word.
MIN_WORD_LENGTH = 5


def _wildcard_hashes(word_col: str, width: int) -> Column:
    """Hash the word with a wildcard at each position, replacing ``width`` (0 or 1) characters."""

    def hash_pattern(prefix_length: Column) -> Column:
        suffix = F.substr(word_col, prefix_length + width + 1)
        return F.xxhash64(
            F.concat(F.substr(word_col, F.lit(1), prefix_length), F.lit("_"), suffix)
        )

    return F.transform(F.sequence(F.lit(0), F.length(word_col) - width), hash_pattern)


def one_edit_pairs(title_words: DataFrame, post_words: DataFrame) -> DataFrame:
    """Return all ``title_token`` and ``post_token`` pairs with an edit distance of exactly one.

    Two distinct words are one edit apart if and only if replacing a character of one with a
    wildcard gives the other with a wildcard substituted or inserted. A wildcard can only match
    the 36 letters and digits, so each join key has at most 37 words regardless of vocabulary size.
    """

    def explode_patterns(words: DataFrame, word_col: str) -> DataFrame:
        hashes = F.concat(_wildcard_hashes(word_col, 1), _wildcard_hashes(word_col, 0))
        return words.distinct().select(word_col, F.explode(hashes).alias("pattern"))

    pairs = explode_patterns(title_words, "title_token").join(
        explode_patterns(post_words, "post_token"), "pattern"
    )
    verified = pairs.filter(F.levenshtein("title_token", "post_token", 1) == 1)
    return verified.select("title_token", "post_token").distinct()


def match_catalog_fuzzy(cleaned_posts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Match posts with no exact candidate to their best track, allowing one misspelled title word.

    Returns id_tweet, id_track, score, the missing title_token and the post_token matched to it.
    Typos are detected by comparing the title and post vocabularies. Each post is then looked up
    in the catalog index with the corrections added to its words.
    """
    index = build_index(tracks)
    posts = materialize(
        cleaned_posts.select("id_tweet", words_of("text_tweet").alias("words"))
    )
    matched = find_candidates(posts, index).select("id_tweet")
    unmatched = materialize(posts.join(matched, "id_tweet", "left_anti"))

    post_words = unmatched.select("id_tweet", F.explode("words").alias("post_token"))
    title_words = index.select(F.explode("title").alias("title_token"))
    long_words = title_words.filter(F.length("title_token") >= MIN_WORD_LENGTH)
    max_length = long_words.agg(F.max(F.length("title_token"))).scalar()
    length_in_range = F.length("post_token").between(
        MIN_WORD_LENGTH - 1, max_length + 1
    )
    typos = one_edit_pairs(
        long_words, post_words.select("post_token").filter(length_in_range)
    )
    corrections = (
        lookup_join(post_words, typos, "post_token")
        .groupBy("id_tweet")
        .agg(
            F.sort_array(F.collect_list(F.struct("title_token", "post_token"))).alias(
                "fixes"
            )
        )
    )

    corrected = unmatched.join(corrections, "id_tweet").withColumn(
        "corrected_words", F.array_union("words", "fixes.title_token")
    )
    missing = F.array_except("title", "words")
    fix = F.get(
        "fixes",
        F.array_position("fixes.title_token", F.get(missing, 0)).cast("int") - 1,
    )
    candidates = (
        find_candidates(corrected, index, "corrected_words")
        .withColumns({"score": count_shared("tail", "words"), "fix": fix})
        .filter(F.size(missing) == 1)
    )
    best_matches = first_per_group(candidates, ["id_tweet"], score_order())
    return best_matches.select(
        "id_tweet", "id_track", "score", "fix.title_token", "fix.post_token"
    )
