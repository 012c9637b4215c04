"""Document quality classifier using regularised quadratic discriminant analysis.

Each class is modelled as a Gaussian over transformed text statistics. Its covariance is shrunk
towards the pooled covariance and a diagonal matrix (Friedman, JASA 1989), and factorised once.
The score is the sigmoid of the difference between the two log densities.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.llm.texts import (
    CHUNK_BYTES,
    N_CODE_POINTS,
    SPACE,
    Kernel,
    Texts,
    all_unicode_chars,
    column,
    offsets_to_segment_ids,
    mix_hashes,
    span_hasher,
    with_text_metrics,
)

# To stabilise variance, lengths are log-transformed and ratios use the arcsine square root.
STATISTICS = (
    "length",
    "word_length",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "white_share",
    "short_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
)

_SYMBOL, _SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _WHITE = _KINDS = range(6)

# Common prose punctuation. Any other non-alphanumeric, non-whitespace character is a symbol.
_PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿。、，"

_SHORT_WORD_LENGTH = 3

# Added to ratio denominators so that a few unusual characters don't make a short text an outlier.
_EXTRA_CHARACTERS, _EXTRA_WORDS = 20, 4

_MIN_VARIANCE = 1e-6


def _count_repeated_ngrams(words: Texts, n: int) -> np.ndarray:
    """Count the n-grams that repeat an earlier one in each text, given its word hashes."""
    n_texts = len(words.lengths)
    text_ids = offsets_to_segment_ids(words.offsets).view(np.uint64)
    keys = words.units
    for offset in range(1, n):
        keys = mix_hashes(keys[:-1]) + words.units[offset:]
    within_text = text_ids[: len(keys)] == text_ids[n - 1 :]

    shift = np.uint64(64 - n_texts.bit_length())
    keys = (text_ids[: len(keys)] << shift | keys >> (np.uint64(64) - shift))[
        within_text
    ]
    keys.sort()
    duplicates = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount((duplicates >> shift).view(np.int64), minlength=n_texts)


def _count_adjacent_repeats(words: Texts) -> np.ndarray:
    """Count the words that repeat the previous word in each text, given its word hashes."""
    text_ids = offsets_to_segment_ids(words.offsets)
    is_repeat = (words.units[1:] == words.units[:-1]) & (text_ids[1:] == text_ids[:-1])
    return np.bincount(text_ids[1:][is_repeat], minlength=len(words.lengths))


def _make_statistics_kernel(stretch_bytes: int = CHUNK_BYTES) -> Kernel:
    characters = all_unicode_chars()
    categories = np.full(N_CODE_POINTS, _SYMBOL, np.uint8)
    categories[np.strings.isalpha(characters)] = _SMALL
    categories[np.strings.isupper(characters)] = _CAPITAL
    categories[np.strings.isdigit(characters)] = _DIGIT
    categories[np.strings.isspace(characters)] = _WHITE
    categories[[ord(char) for char in _PROSE_PUNCTUATION]] = _PUNCTUATION
    whitespace_table = np.where(
        categories == _WHITE, SPACE, np.arange(N_CODE_POINTS, dtype=np.uint32)
    )

    def compute_statistics(texts: Texts) -> dict:
        n_texts = len(texts.lengths)
        char_counts, n_short_words, word_hashes = 0, 0, []
        for text_slice in texts.stretches(stretch_bytes):
            code_points = text_slice.decoded()
            bins = offsets_to_segment_ids(code_points.offsets) * len(
                _KINDS
            ) + categories.take(code_points.units)
            char_counts += (
                np.bincount(bins, minlength=n_texts * len(_KINDS))
                .reshape(n_texts, -1)
                .T
            )

            normalised = code_points.normalised(whitespace_table)
            word_offsets, text_offsets = normalised.words()
            is_short = np.diff(word_offsets) <= _SHORT_WORD_LENGTH + 1
            n_short_words += np.bincount(
                offsets_to_segment_ids(text_offsets)[is_short], minlength=n_texts
            )
            word_hashes.append(
                Texts(span_hasher(normalised.units, word_offsets)(1), text_offsets)
            )

        # Repeats can span slices, so keep one hash per word for the entire text.
        words = Texts.joined(word_hashes)
        n_chars = char_counts.sum(axis=0)
        n_words = words.lengths
        word_counts = [
            n_short_words,
            _count_adjacent_repeats(words),
            _count_repeated_ngrams(words, 1),
            _count_repeated_ngrams(words, 3),
        ]

        lengths = [n_chars, (n_chars - char_counts[_WHITE]) / np.maximum(n_words, 1)]
        selected_counts = char_counts[[_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _WHITE]]
        ratios = [
            selected_counts / (n_chars + _EXTRA_CHARACTERS),
            word_counts / (n_words + _EXTRA_WORDS),
        ]
        features = np.vstack([np.log1p(lengths), np.arcsin(np.sqrt(np.vstack(ratios)))])
        row_offsets = np.arange(n_texts + 1) * len(STATISTICS)
        return {"statistics": pa.ListArray.from_arrays(row_offsets, features.T.ravel())}

    return compute_statistics


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace ``statistics``, an array of the ``STATISTICS`` features for the full text.

    All features are 0 for a null or empty text.
    """
    return with_text_metrics(
        docs, text, _make_statistics_kernel, "statistics array<double>"
    )


class Gaussian(NamedTuple):
    """Per-class Gaussian. ``whitening`` is the inverse lower Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self) -> Column:
        """Return the log prior plus the log density of ``statistics``, up to a constant."""
        centred = [
            f"(statistics[{i}] - {mean!r}D)"
            for i, mean in enumerate(self.mean.tolist())
        ]
        whitened = [
            " + ".join(
                f"{weight!r}D * {value}" for weight, value in zip(row[: i + 1], centred)
            )
            for i, row in enumerate(self.whitening.tolist())
        ]
        mahalanobis = F.expr(" + ".join(f"pow({value}, 2)" for value in whitened))
        return (
            float(self.log_prior + np.log(np.diag(self.whitening)).sum())
            - mahalanobis / 2
        )


class Discriminant(NamedTuple):
    """Fitted Gaussians for label 0 (``poor``) and label 1 (``good``)."""

    poor: Gaussian
    good: Gaussian


def _class_moments(labelled_df: DataFrame, label: str) -> np.ndarray:
    """Sum the outer products of (1, statistics) per class: count, sums and cross-products."""
    terms = ["1D", *(f"statistics[{i}]" for i in range(len(STATISTICS)))]
    rows, columns = np.triu_indices(len(terms))
    products = ", ".join(f"{terms[i]} * {terms[j]}" for i, j in zip(rows, columns))
    train_df = labelled_df.select(
        column(label).cast("int").alias("label"), "statistics"
    )
    products_df = train_df.filter("label IN (0, 1)").selectExpr(
        "label", f"posexplode(array({products}))"
    )

    moments = np.zeros((2, len(terms), len(terms)))
    for class_id, pos, total in (
        products_df.groupBy("label", "pos").sum("col").collect()
    ):
        moments[class_id, rows[pos], columns[pos]] = moments[
            class_id, columns[pos], rows[pos]
        ] = total
    return moments


def _mean_and_scatter(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / max(moments[0, 0], 1)
    return mean, moments[1:, 1:] - moments[0, 0] * np.outer(mean, mean)


def fit_discriminant(
    labelled_df: DataFrame,
    label: str = "quality",
    pooling: float = 0.2,
    shrinkage: float = 0.05,
) -> Discriminant:
    """Fit the model on the ``statistics`` of all rows labelled 0 or 1, in a single aggregation.

    ``pooling`` is the weight of the pooled covariance in each class covariance. ``shrinkage`` is
    the weight of the overall variances, which keep it invertible even for a single row or constant
    features. If a class has no rows, both share one density and only the smoothed priors matter.
    """
    moments = _class_moments(labelled_df, label)
    class_sizes = moments[:, 0, 0]
    total_moments = moments.sum(axis=0)
    n_rows = max(class_sizes.sum(), 1)
    variances = np.diag(_mean_and_scatter(total_moments)[1]) / n_rows
    pooled_cov = (
        sum(_mean_and_scatter(class_moments)[1] for class_moments in moments) / n_rows
    )

    def fit_gaussian(class_moments: np.ndarray, class_size: float) -> Gaussian:
        mean, scatter = _mean_and_scatter(class_moments)
        blended_cov = (1 - pooling) * scatter / max(
            class_moments[0, 0], 1
        ) + pooling * pooled_cov
        covariance = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * variances + _MIN_VARIANCE
        )
        whitening = np.linalg.inv(np.linalg.cholesky(covariance))
        return Gaussian(
            mean, whitening, np.log((class_size + 1) / (class_sizes.sum() + 2))
        )

    return Discriminant(
        *map(
            fit_gaussian,
            moments if class_sizes.all() else [total_moments] * 2,
            class_sizes,
        )
    )


def with_quality(
    features_df: DataFrame, model: Discriminant, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability of label 1 given ``statistics``, and ``predicted``.

    ``predicted`` is 1 when ``score >= threshold``. Null and empty texts are scored normally, and
    identical texts get identical scores. A model fitted on no data scores 0.5. Preserves the row
    count, replaces existing columns with the same names, and does not shuffle.
    """
    log_odds = model.good.log_density() - model.poor.log_density()
    scored_df = features_df.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
