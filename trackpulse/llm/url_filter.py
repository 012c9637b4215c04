"""URL filtering with allow/block rules, falling back to a classifier over host and path words.

Names (runs of letters in a URL) often concatenate words, as in ``cheapcasinobonus``. A unigram
Viterbi search segments them into the most likely corpus words, which are then scored with
multinomial naive Bayes.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.llm.texts import (
    Texts,
    column,
    columns_except,
    unique_column_name,
    with_text_metrics,
)
from trackpulse.operators.joins import lookup_join
from trackpulse.session import materialize_table

ALLOW, BLOCK = "allow", "block"
MAX_WORD_LENGTH = 24

# The host follows the first "://"; the path ends at the query or the fragment.
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_SUBSTRINGS_PER_BATCH = 50_000


class Rule(NamedTuple):
    """An allow or block rule that matches a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


class _LexiconSubset(NamedTuple):
    """In-memory counts for a subset of words. ``rarest`` is the log probability for a count of 1."""

    counts: dict[bytes, int]
    rarest: float

    def log_probability(self, word: bytes) -> float:
        """Return the log probability. Unknown words get ``rarest`` minus log(26) per letter."""
        if word in self.counts:
            return math.log(self.counts[word]) + self.rarest
        return self.rarest - len(word) * math.log(26)


class Lexicon:
    """A corpus frequency table of ``word`` and ``count`` that is never collected to the driver."""

    def __init__(self, counts: DataFrame):
        self.counts = materialize_table(counts)
        self.rarest = -math.log((self.counts.agg(F.sum("count")).first()[0] or 0) + 2)
        self._excerpt = lru_cache(self._read_excerpt)

    def _read_excerpt(self, word: bytes) -> _LexiconSubset:
        rows = self.counts.filter(F.col("word") == F.lit(word).cast("string")).collect()
        return _LexiconSubset({word: row["count"] for row in rows}, self.rarest)

    def log_probability(self, word: bytes) -> float:
        """Look up one word, running a query on a cache miss. Bulk lookups use a join instead."""
        return self._excerpt(word).log_probability(word)


class UrlModel(NamedTuple):
    """Naive Bayes log odds of blocking: a prior and one weight per token hash bucket."""

    lexicon: Lexicon
    prior: float
    weights: np.ndarray


def fit_lexicon(docs: DataFrame, text: str = "text") -> Lexicon:
    """Count all runs of up to ``MAX_WORD_LENGTH`` ASCII letters, with no minimum frequency."""
    letter_runs = F.regexp_extract_all(column(text), F.lit("[A-Za-z]+"), 0)
    words_df = docs.select(F.explode(letter_runs).alias("run")).select(
        F.lower("run").alias("word")
    )
    valid_words_df = words_df.filter(F.octet_length("word") <= MAX_WORD_LENGTH)
    return Lexicon(valid_words_df.groupBy("word").count())


# Quote the annotation so ``Lexicon`` is not pickled, which would need this library on executors.
def segment(name: bytes, lexicon: "Lexicon | _Excerpt") -> list[bytes]:
    """Split ``name`` into the most probable sequence of words using Viterbi search."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            max(
                (
                    best[end - length][0]
                    + lexicon.log_probability(name[end - length : end]),
                    length,
                )
                for length in range(1, min(end, MAX_WORD_LENGTH) + 1)
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[end - best[end][1] : end])
        end -= best[end][1]
    return words[::-1]


def _generate_substrings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``name_id`` and ``word`` for every candidate substring of each name."""
    names = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    pairs = (
        (name_id, name[start:end])
        for name, name_id in names
        for start in range(len(name))
        for end in range(start + 1, min(start + MAX_WORD_LENGTH, len(name)) + 1)
    )
    while unique_pairs := dict.fromkeys(islice(pairs, _SUBSTRINGS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*unique_pairs))), names=["name_id", "word"]
        )


def _segment_names(names_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Segment each distinct ``name`` into ``words`` using the lexicon counts of its substrings."""
    singleton_log_prob = lexicon.rarest
    schema = pa.schema({"name": pa.string(), "words": pa.list_(pa.string())})

    def segment_name(name: str, word_counts: list[dict] | None) -> list[bytes]:
        counts = {entry["word"].encode(): entry["count"] for entry in word_counts or ()}
        return segment(name.encode(), _LexiconSubset(counts, singleton_log_prob))

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, word_counts = batch.to_pydict().values()
            yield pa.record_batch(
                [names, list(map(segment_name, names, word_counts))], schema=schema
            )

    # Use a surrogate key, since copying the name onto every substring is quadratic in its length.
    keyed_df = names_df.distinct().select(
        "name", F.monotonically_increasing_id().alias("name_id")
    )
    keyed_df = materialize_table(keyed_df)
    substrings_df = keyed_df.mapInArrow(
        _generate_substrings, "name_id bigint, word string"
    )
    matches_by_name = lookup_join(substrings_df, lexicon.counts, "word").groupBy(
        "name_id"
    )
    word_counts_df = matches_by_name.agg(
        F.collect_set(F.struct("word", "count")).alias("known")
    )
    enriched_df = keyed_df.join(word_counts_df, "name_id", "left").select(
        "name", "known"
    )
    return enriched_df.mapInArrow(segment_partition, "name string, words array<string>")


def _with_tokens(df: DataFrame, lexicon: Lexicon, url: str) -> DataFrame:
    """Add ``tokens`` such as ``host:casino`` and ``path:bonus``. Digits act only as separators."""
    url_string = F.coalesce(column(url).cast("string"), F.lit(""))
    parts = (
        F.regexp_extract(url_string, _HOST_PATH_PATTERN, group) for group in (1, 2)
    )
    # URLs that differ only in their separators share a normalised form, which is tokenized once.
    letter_parts = (F.regexp_replace(part, "[^A-Za-z]+", " ") for part in parts)
    normalised_url = F.lower(F.concat_ws("/", *letter_parts))
    join_key = unique_column_name(df, "wording_digest")

    def hash_key(text: Column | str) -> Column:
        return F.unhex(F.sha2(text, 256)).alias(join_key)

    def extract_names(prefix: str, side: int) -> Column:
        names = F.regexp_extract_all(
            F.substring_index("wording", "/", side), F.lit("[a-z]+"), 0
        )
        return F.transform(
            names, lambda name: F.struct(F.lit(prefix).alias("in"), name.alias("name"))
        )

    distinct_urls_df = materialize_table(
        df.select(normalised_url.alias("wording")).distinct()
    )
    exploded_names = F.posexplode(
        F.concat(extract_names("host:", 1), extract_names("path:", -1))
    )
    names_df = distinct_urls_df.select(hash_key("wording"), exploded_names).select(
        join_key, "pos", "col.*"
    )
    segmented_df = lookup_join(
        names_df, _segment_names(names_df.select("name"), lexicon), "name"
    )
    prefixed_words = F.transform("words", lambda word: F.concat("in", word)).alias(
        "tokens"
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("pos", prefixed_words)))
    tokens_df = materialize_table(
        segmented_df.groupBy(join_key).agg(
            F.flatten(sorted_parts.tokens).alias("tokens")
        )
    )

    passthrough_cols = columns_except(df, "tokens")
    joined_df = lookup_join(
        df.select(*passthrough_cols, hash_key(normalised_url)),
        tokens_df,
        join_key,
        "left",
    )
    return joined_df.select(
        *passthrough_cols, F.coalesce("tokens", F.array()).alias("tokens")
    )


def fit_url_model(
    labelled_df: DataFrame,
    lexicon: Lexicon,
    smoothing: float = 1.0,
    n_buckets: int = 1 << 20,
    url: str = "url",
    verdict: str = "verdict",
) -> UrlModel:
    """Fit a naive Bayes model on the tokens of all URLs labelled allow or block.

    Tokens are hashed into ``n_buckets``, which bounds the model size for any number of URLs.
    Buckets not seen in training have zero weight.
    """
    valid_df = labelled_df.filter(column(verdict).isin(ALLOW, BLOCK))
    train_df = valid_df.select(
        column(url).alias("url"), (column(verdict) == BLOCK).alias("blocked")
    )
    tokenized_df = _with_tokens(train_df, lexicon, "url")

    # An extra bucket counts the URLs in each class, for the prior.
    buckets = F.array_append(
        F.transform("tokens", lambda token: F.crc32(token) % n_buckets), n_buckets
    )
    buckets_df = tokenized_df.select(
        F.col("blocked").cast("int"), F.explode(buckets).alias("bucket")
    )
    blocked, bucket, count = (
        buckets_df.groupBy("blocked", "bucket").count().toArrow().columns
    )
    counts = np.zeros((2, n_buckets + 1))
    counts[blocked.to_numpy(), bucket.to_numpy()] = count.to_numpy()

    used_buckets = np.flatnonzero(counts[:, :-1].any(axis=0))
    smoothed = counts[:, used_buckets] + smoothing
    allow_log_probs, block_log_probs = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    weights = np.zeros(n_buckets, np.float32)
    weights[used_buckets] = block_log_probs - allow_log_probs
    return UrlModel(
        lexicon, math.log((counts[1, -1] + 1) / (counts[0, -1] + 1)), weights
    )


def _best_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the matching rule with the longest combined host and path. Block rules win ties."""
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in ranked_rules
    ]
    return F.coalesce(*matches, F.lit(None).cast("array<string>"))


def with_rule_verdicts(
    pages: DataFrame, rules: Sequence[Rule], url: str = "url"
) -> DataFrame:
    """Add ``host`` (A-Z lowercased), ``path``, and the best matching ``rule`` and its ``verdict``.

    The last two are null if no rule matches. ``rules`` should be a short, hand-maintained list.
    """
    url_string = F.coalesce(column(url).cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url_string, _HOST_PATH_PATTERN, group) for group in (1, 2)
    )
    parts = {
        "host": F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        "path": path,
    }
    best_rule = _best_matching_rule(F.col("host"), F.col("path"), rules)
    return pages.withColumns(parts).withColumns(
        {"rule": best_rule[0], "verdict": best_rule[1]}
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    threshold: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``tokens`` and ``block_probability``.

    If no rule matches, a URL is blocked when its probability exceeds ``threshold``. A URL that is
    null or lacks ``://`` has an empty host and path and no tokens, so it is scored by the prior.
    A model fitted on no data allows everything. URLs are never truncated. Preserves the row count
    and replaces existing columns with the same names. Each distinct name is segmented once, and
    its words are joined back to the rows.
    """
    prior, weights = model.prior, model.weights

    def score_tokens(texts: Texts) -> dict:
        token_lists = (
            texts.text(i).tobytes().split() for i in range(len(texts.lengths))
        )
        bucket_lists = (
            [zlib.crc32(token) % len(weights) for token in tokens]
            for tokens in token_lists
        )
        log_likelihood_ratios = np.array(
            [weights[buckets].sum(dtype=float) for buckets in bucket_lists]
        )
        return {
            "block_probability": (1 + np.tanh((prior + log_likelihood_ratios) / 2)) / 2
        }

    tokenized_df = _with_tokens(
        with_rule_verdicts(pages, rules, url), model.lexicon, url
    )
    text_col = unique_column_name(tokenized_df, "spaced_tokens")
    token_text_df = tokenized_df.withColumn(text_col, F.array_join("tokens", " "))
    scored_df = with_text_metrics(
        token_text_df, text_col, lambda: score_tokens, "block_probability double"
    ).drop(text_col)
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored_df.withColumn("verdict", F.coalesce("verdict", model_verdict))
