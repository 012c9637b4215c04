"""Helpers for post entities: hashtags, cashtags, mentions and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackpulse.functions.text import (
    ascii_lower,
    ascii_only,
    collapse_symbols,
    remove_spans,
)

TRACKED_HASHTAG = "NowPlaying"

# Entity types removed during text cleaning. Annotations mark names, so they stay in the text.
STRIPPED_ENTITY_TYPES = ("cashtags", "hashtags", "mentions", "urls")


def entity_spans(entities: Column) -> Column:
    """Return the ``(start, end)`` spans to strip, stably sorted by descending start offset."""
    spans_by_type = [
        F.arrays_zip(
            entities[kind]["start"].alias("start"), entities[kind]["end"].alias("end")
        )
        for kind in STRIPPED_ENTITY_TYPES
    ]
    spans = F.flatten(F.array_compact(F.array(*spans_by_type)))
    valid_spans = F.filter(
        spans, lambda span: (span["start"] >= 0) & (span["end"] >= 0)
    )
    return F.array_sort(valid_spans, lambda left, right: right["start"] - left["start"])


def strip_entities(text: Column, entities: Column) -> Column:
    """Remove hashtags, cashtags, mentions and URLs from the text."""
    return remove_spans(text, entity_spans(entities))


def clean_text(text: Column, entities: Column) -> Column:
    """Normalise text for search: ASCII words separated by single spaces, without trimming."""
    return collapse_symbols(ascii_only(strip_entities(text, entities)))


def has_hashtag(entities: Column, tag: str = TRACKED_HASHTAG) -> Column:
    """Check whether the hashtags include ``tag``, ignoring ASCII case. Never returns null."""
    target_tag = ascii_lower(F.lit(tag.removeprefix("#")))
    has_match = F.exists(
        entities["hashtags"]["tag"], lambda x: ascii_lower(x) == target_tag
    )
    return F.coalesce(has_match, F.lit(False))


def distinct_lowercase(texts: Column) -> Column:
    """Lower-case and deduplicate the non-empty elements of a string array."""
    non_empty = F.filter(texts, lambda text: text != "")
    return F.array_distinct(F.transform(non_empty, lambda text: F.lower(text)))


def other_hashtags(entities: Column, tracked_tag: str = TRACKED_HASHTAG) -> Column:
    """Return the distinct lower-case hashtags, excluding the one used to collect posts."""
    return F.array_remove(
        distinct_lowercase(entities["hashtags"]["tag"]), tracked_tag.lower()
    )
