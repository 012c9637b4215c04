"""Text cleaning and tokenisation.

Java's Alnum class matches ASCII letters and digits several times faster than explicit ranges.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

POST_URL_PREFIX = "https://posts.example/author/status/"

# The largest offset that can be incremented by two without overflowing a 32-bit integer.
_MAX_OFFSET = 2**31 - 3
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def remove_spans(text: Column | str, spans: Column) -> Column:
    """Remove each ``(start, end)`` span, and the character after it, from ``text``.

    Spans are applied sequentially, so duplicate or overlapping spans remove additional text.
    """

    def remove_span(acc: Column, span: Column) -> Column:
        suffix_start = F.least(span["end"], F.lit(_MAX_OFFSET)) + 2
        return F.concat(
            F.substr(acc, F.lit(1), span["start"]), F.substr(acc, suffix_start)
        )

    return F.aggregate(spans, text, remove_span)


def ascii_only(text: Column | str) -> Column:
    """Remove all non-ASCII characters without inserting a separator."""
    return F.regexp_replace(text, r"\P{ASCII}+", "")


def collapse_symbols(text: Column | str) -> Column:
    """Replace each run of characters other than ASCII letters and digits with one space."""
    return F.regexp_replace(text, r"\P{Alnum}+", " ")


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A to Z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def has_words(text: Column) -> Column:
    """Check whether the text contains an ASCII letter or digit."""
    return text.rlike(r"\p{Alnum}")


def has_non_latin_letter(text: Column) -> Column:
    """Check whether the text contains a letter from a non-Latin script."""
    return text.rlike(r"[\p{L}&&[^\p{IsLatin}]]")


def words_of(text: Column | str) -> Column:
    """Return the distinct lower-case ASCII alphanumeric tokens; an empty array for null text."""
    normalized = F.lower(ascii_only(F.coalesce(text, F.lit(""))))
    return F.array_distinct(F.regexp_extract_all(normalized, F.lit(r"\p{Alnum}+"), 0))


def count_shared(left: Column | str, right: Column | str) -> Column:
    """Count the distinct elements that two arrays have in common."""
    return F.size(F.array_intersect(left, right))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def parse_post_id(text: Column) -> Column:
    """Parse ASCII digits as an exact 64-bit integer; null on invalid input or overflow."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def post_url(post_id: Column, prefix: str = POST_URL_PREFIX) -> Column:
    """Build the URL of a post."""
    return F.concat(F.lit(prefix), post_id.cast("string"))


def _url_decode(encoded: Column) -> Column:
    has_invalid_escape = encoded.rlike(r"%(?!\p{XDigit}{2})")
    # The decoder emits U+FFFD for invalid UTF-8, so mask genuine ones to avoid false positives.
    masked = F.regexp_replace(encoded, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHAR}", "_")
    has_invalid_utf8 = F.try_url_decode(masked).contains(_REPLACEMENT_CHAR)
    is_valid = ~encoded.contains("%") | ~(has_invalid_escape | has_invalid_utf8)
    return F.when(is_valid, F.try_url_decode(encoded))


def url_parameter(url: Column, name: str) -> Column:
    """Extract and decode a query parameter; null if it is missing or not valid URL-encoded UTF-8.

    Unlike ``parse_url``, this tolerates invalid characters elsewhere in the URL.
    """
    pattern = rf"\A[^?#]*\?(?:[^#]*?&)??\Q{name}\E=([^&#]*)(?s:.*)"
    return F.get(
        F.transform(F.regexp_extract_all(url, F.lit(pattern), 1), _url_decode), 0
    )


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next delimiter; empty without a scheme."""
    return F.regexp_extract(url, "://([^/?#:]*)", 1)
