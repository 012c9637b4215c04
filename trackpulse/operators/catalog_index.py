"""Inverted index for finding every catalog track whose title words all occur in a post.

Joining posts to tracks on any shared word is close to a cross join, because words like "love"
are very frequent. Three optimizations keep the join small without losing a best match:

1. Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). A track's title and artist words
   are sorted by ascending document frequency, and a post joins to the track only on their
   rarest shared word, the ``anchor``. All title words must be shared, so only the words up to
   the rarest title word can be anchors; usually there is just one.
2. Deduplication. For a given anchor, only the words from the anchor onward, the ``tail``, can
   be shared. Tracks with the same title and tail are equivalent for every post that joins on
   that anchor, so only the top-ranked ones are indexed. A million covers of "Love" collapse to
   one entry under "love", while each can still be found by its artist's name.
3. Bloom filtering. A fixed-size Bloom filter drops a post's non-anchor words before the shuffle,
   and a 64-bit signature rejects most of the remaining pairs before any array comparison.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.text import words_of
from trackpulse.operators.joins import lookup_join
from trackpulse.operators.ranking import top_per_group
from trackpulse.session import materialize_table

EQUIVALENCE_KEYS = ("anchor", "title", "tail")

# The anchor Bloom filter has at most 2**20 rows of 64 bits, regardless of catalog size.
_PREFILTER_BITS = 20


def popularity_order() -> list[Column]:
    """Return the tie-breaking sort order for tracks that match a post equally well."""
    return [F.desc_nulls_last("popularity"), F.asc("id_track")]


def tokenize_tracks(tracks: DataFrame) -> DataFrame:
    """Return one row per track and distinct word in its title and artist names."""
    tokenized = tracks.select(
        "id_track",
        "popularity",
        words_of("name").alias("title"),
        words_of(F.concat_ws(" ", "artists.name")).alias("credits"),
    )
    exploded = tokenized.select(
        "*", F.explode(F.array_union("title", "credits")).alias("word")
    )
    in_title = F.array_contains("title", F.col("word"))
    return exploded.select("id_track", "popularity", "word", in_title.alias("in_title"))


def document_frequencies(words: DataFrame) -> DataFrame:
    """Count the tracks containing each word in the output of ``tokenize_tracks``."""
    return words.groupBy("word").agg(F.count("*").alias("n_tracks"))


def build_index_entries(words: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return one row per track and possible anchor, without deduplicating equivalent tracks.

    ``head`` holds the track's words before the anchor, ``tail`` the remaining words, and
    ``frequencies`` the document frequency of each word, head first.
    """
    word_struct = F.struct(
        "n_tracks", (~F.col("in_title")).alias("credit_only"), "word"
    )
    ranked = (
        lookup_join(words, frequencies, "word")
        .groupBy("id_track", "popularity")
        .agg(F.sort_array(F.collect_list(word_struct)).alias("ranked"))
    )
    tracks = ranked.select(
        "id_track",
        "popularity",
        F.filter("ranked", lambda word: ~word["credit_only"])["word"].alias("title"),
        F.col("ranked.word").alias("all_words"),
        F.col("ranked.n_tracks").alias("frequencies"),
        F.array_position("ranked.credit_only", False).cast("int").alias("n_anchors"),
    ).withColumn("title_signature", _bloom_signature("title"))
    anchors = F.posexplode(F.slice("all_words", 1, F.col("n_anchors"))).alias(
        "at", "anchor"
    )
    return (
        tracks.select("*", anchors)
        .withColumn("head", F.slice("all_words", 1, F.col("at")))
        .withColumn("tail", F.slice("all_words", F.col("at") + 1, F.size("all_words")))
        .drop("all_words", "n_anchors", "at")
    )


def build_index(tracks: DataFrame, k: int = 1) -> DataFrame:
    """Build the index used to find the top ``k`` tracks by shared words and popularity."""
    words = tokenize_tracks(tracks)
    entries = build_index_entries(words, document_frequencies(words))
    top_entries = top_per_group(
        entries, EQUIVALENCE_KEYS, popularity_order(), k, "_place"
    )
    return materialize_table(top_entries.drop("_place"))


def find_candidates(
    posts: DataFrame, index: DataFrame, search_col: str = "words"
) -> DataFrame:
    """Join each post to the indexed tracks whose title words all appear in its ``words``.

    Each pair is returned once, for its rarest shared word. To search with an expanded set of
    words, pass that array column as ``search_col``; the result may then contain duplicate pairs.
    """
    with_signature = posts.withColumn("signature", _bloom_signature(search_col))
    # explode_outer stops Spark from inferring a filter that would tokenize each text twice more.
    probes = _prefilter_probes(
        with_signature.withColumn("anchor", F.explode_outer(search_col)), index
    )
    signature_matches = _contains_bits(F.col("signature"), F.col("title_signature"))
    contains_title = F.size(F.array_except("title", search_col)) == 0
    is_rarest_shared = ~F.arrays_overlap("head", "words")
    pairs = probes.join(index, "anchor").filter(
        signature_matches & contains_title & is_rarest_shared
    )
    return pairs.drop("anchor", "signature", "title_signature")


def _word_bitmask(word: Column | str) -> Column:
    """Hash a word to two of 64 bits. A shift uses only the low six bits of its distance."""
    one = F.lit(1).cast("bigint")
    word_hash = F.hash(word)
    first_bit = F.call_function("shiftleft", one, word_hash)
    return first_bit.bitwiseOR(
        F.call_function("shiftleft", one, F.shiftright(word_hash, 6))
    )


@cache
def _bloom_signature(words: str) -> Column:
    """OR the word bitmasks together, so a subset of the words sets a subset of the bits."""
    zero = F.lit(0).cast("bigint")
    signature = F.aggregate(
        words, zero, lambda acc, word: acc.bitwiseOR(_word_bitmask(word))
    )
    # Make the result non-nullable, or the join would recompute it just for a null check.
    return F.coalesce(signature, zero)


def _contains_bits(bits: Column, mask: Column) -> Column:
    return bits.bitwiseAND(mask) == mask


def _prefilter_probes(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Keep the probes whose anchor is in the index, plus a few Bloom filter false positives."""
    slot = F.shiftrightunsigned(F.hash("anchor"), 32 - _PREFILTER_BITS)
    mask = _word_bitmask("anchor")
    bloom_filter = index.groupBy(slot.alias("slot")).agg(F.bit_or(mask).alias("bits"))
    might_contain = (slot == F.col("slot")) & _contains_bits(F.col("bits"), mask)
    return probes.join(F.broadcast(bloom_filter), might_contain).drop("slot", "bits")
