"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has two Bloom filters: one for all its n-grams and one for its typical (most frequent)
n-grams. The filters share their hash functions and are bit-sliced, with each slot holding one bit
per filter, so ANDing an n-gram's slots gives a bitmask of the filters that contain it. A text is
assigned the language with the most hits after correcting for expected false positives.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.llm.texts import (
    CHUNK_BYTES,
    HASH_BASE,
    N_CODE_POINTS,
    SPACE,
    Kernel,
    Texts,
    all_unicode_chars,
    iter_text_chunks,
    column,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix_hashes,
    with_text_metrics,
)
from trackpulse.operators.joins import lookup_join
from trackpulse.session import materialize_table

UNDETERMINED = "und"

# Each chunk emits one row per distinct n-gram, so larger chunks send fewer partial counts to Spark.
_COUNTING_CHUNK_BYTES = 1 << 20

# With two hash functions, this keeps a filter's false positive rate below 5%.
_SLOTS_PER_NGRAM = 8
_MIN_SLOT_BITS = 18

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters: bit ``i % 8`` of ``masks[i // 8, slot]`` belongs to filter ``i``.

    The all-n-gram filters come first, in ``languages`` order, then the typical-n-gram filters.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    orders: tuple[int, ...]
    n_hashes: int


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps non-letters to a space."""
    characters = all_unicode_chars()
    is_letter = np.strings.isalpha(characters)
    table = np.where(is_letter, np.arange(N_CODE_POINTS, dtype=np.uint32), SPACE)
    uppercase = np.flatnonzero(is_letter & np.strings.isupper(characters))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table


def _hash_ngrams(
    texts: Texts, letter_table: np.ndarray, orders: Sequence[int], stretch_bytes: int
) -> Iterator[Texts]:
    """Yield each text's n-gram hashes, one chunk and one n-gram order at a time.

    An n-gram that crosses a chunk boundary belongs to the chunk in which it ends. The trailing
    space of one text doubles as the leading space of the next.
    """
    max_order = max(orders)
    carryover = np.full(max_order - 1, SPACE, np.uint64)
    n_seen = 0
    for chunk in texts.stretches(stretch_bytes):
        normalized = chunk.decoded().normalised(letter_table)
        stream = np.append(carryover, normalized.units)
        hashes = np.zeros(len(normalized.units), np.uint64)
        for order in range(1, max_order + 1):
            hashes += stream[max_order - order : len(stream) + 1 - order]
            hashes *= HASH_BASE
            if order in orders:
                n_incomplete = np.clip(order - 2 - n_seen, 0, normalized.lengths)
                text_idx, position = np.nonzero(
                    np.arange(order) < n_incomplete[:, None]
                )
                valid_hashes = np.delete(
                    hashes, normalized.offsets[text_idx] + position
                )
                yield Texts(
                    mix_hashes(valid_hashes),
                    lengths_to_offsets(normalized.lengths - n_incomplete),
                )
        carryover = stream[len(normalized.units) :]
        n_seen = n_seen + normalized.lengths


def _iter_bloom_slots(
    hashes: np.ndarray, n_slots: int, n_hashes: int
) -> Iterator[np.ndarray]:
    for _ in range(n_hashes):
        yield (hashes >> np.uint64(65 - n_slots.bit_length())).view(np.int64)
        hashes = hashes * HASH_BASE


def _chunks_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, Texts]]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            yield from (
                (lang, texts)
                for texts in iter_text_chunks(lang_texts, _COUNTING_CHUNK_BYTES)
            )


def _count_ngrams(examples: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Return the count ``n`` per ``lang`` and ``ngram``, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter_table = _build_letter_table()
        for lang, texts in _chunks_by_language(batches):
            for hashes in _hash_ngrams(
                texts, letter_table, orders, _COUNTING_CHUNK_BYTES
            ):
                ngrams, counts = np.unique(
                    hashes.units.view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(counts)), "ngram": ngrams, "n": counts}
                )

    partial_counts = examples.mapInArrow(
        count_partition, "lang string, ngram bigint, n bigint"
    )
    return partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def _build_language_profiles(counts: DataFrame, typical_share: float) -> DataFrame:
    """Return each language's distinct ``n_ngrams`` and the minimum count of a ``typical`` n-gram."""
    histogram = counts.groupBy("lang", "n").agg(
        F.count("*").alias("size"), F.sum("n").alias("sum")
    )
    lang_window = Window.partitionBy("lang")
    preceding_total = F.sum("sum").over(lang_window.orderBy(F.desc("n"))) - F.col("sum")
    is_typical = preceding_total < typical_share * F.sum("sum").over(lang_window)
    flagged_df = histogram.withColumn("typical", F.when(is_typical, F.col("n")))
    return flagged_df.groupBy("lang").agg(
        F.sum("size").alias("n_ngrams"), F.min("typical").alias("typical")
    )


def _build_bloom_masks(
    entries_df: DataFrame, n_filters: int, n_slots: int, n_hashes: int
) -> np.ndarray:
    """Insert each ``ngram`` into the filter at index ``number``, collecting only the final masks."""

    def compute_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plane, bit = np.divmod(batch["number"].to_numpy().astype(np.int64), 8)
            for slot in _iter_bloom_slots(
                batch["ngram"].to_numpy().view(np.uint64), n_slots, n_hashes
            ):
                word, byte = np.divmod(plane * n_slots + slot, 8)
                yield pa.record_batch({"word": word, "bits": 1 << (8 * byte + bit)})

    bits_df = entries_df.mapInArrow(compute_bit_positions, "word bigint, bits bigint")
    word_indices, bits = bits_df.groupBy("word").agg(F.bit_or("bits")).toArrow().columns
    masks = np.zeros((-(-n_filters // 8), n_slots), np.uint8)
    masks.ravel().view("<i8")[word_indices.to_numpy()] = bits.to_numpy()
    return masks


def fit_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (2, 4),
    typical_share: float = 0.99,
    slot_bits: int | None = None,
    n_hashes: int = 2,
    text: str = "text",
    lang: str = "lang",
) -> LanguageFilters:
    """Count the n-grams of all labeled texts and build two Bloom filters per language.

    The first filter holds every n-gram seen in the language, however rare. As the corpus grows,
    occasional foreign words make these sets converge, so a second filter gives typical n-grams
    double weight when choosing a language. Typical n-grams are the most frequent ones that together
    cover ``typical_share`` of all occurrences, including ties. Each filter uses ``2 ** slot_bits``
    bits, sized by default for the language with the most distinct n-grams.
    """
    input_cols = [
        column(lang).cast("string").alias("lang"),
        column(text).cast("string").alias("text"),
    ]
    counts = materialize_table(_count_ngrams(docs.select(*input_cols).dropna(), orders))
    profiles = materialize_table(_build_language_profiles(counts, typical_share))
    n_ngrams_by_lang = {row.lang: row.n_ngrams for row in profiles.collect()}
    languages = sorted(n_ngrams_by_lang)
    n_filters = 2 * len(n_ngrams_by_lang)
    if slot_bits is None:
        required_slots = _SLOTS_PER_NGRAM * max(n_ngrams_by_lang.values(), default=0)
        slot_bits = max(_MIN_SLOT_BITS, required_slots.bit_length())

    lang_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    both_filters = F.when(
        F.col("n") >= F.col("typical"), F.array(lang_idx, lang_idx + len(languages))
    )
    filter_idx = F.explode(both_filters.otherwise(F.array(lang_idx))).alias("number")
    entries_df = lookup_join(counts, profiles, "lang").select("ngram", filter_idx)
    masks = _build_bloom_masks(entries_df, n_filters, 1 << slot_bits, n_hashes)
    fill_ratios = np.array(
        [(masks[i // 8] >> i % 8 & 1).mean() for i in range(n_filters)]
    )
    return LanguageFilters(
        tuple(languages), masks, fill_ratios**n_hashes, tuple(orders), n_hashes
    )


def _count_filter_hits(hashes: Texts, filters: LanguageFilters) -> np.ndarray:
    """Count the Bloom filter hits for each text and filter, including false positives."""
    n_texts, (n_planes, n_slots) = len(hashes.lengths), filters.masks.shape
    bin_offsets = offsets_to_segment_ids(hashes.offsets) * 256
    slots = list(_iter_bloom_slots(hashes.units, n_slots, filters.n_hashes))
    hits = np.zeros((n_texts, n_planes, 8))
    for plane_idx, plane in enumerate(filters.masks):
        hit_masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
        mask_counts = np.bincount(bin_offsets + hit_masks, minlength=n_texts * 256)
        hits[:, plane_idx] = mask_counts.reshape(n_texts, 256) @ _BYTE_TO_BITS
    return hits.reshape(n_texts, 8 * n_planes)[:, : len(filters.false_positive_rates)]


def _make_language_kernel(
    filters: LanguageFilters, stretch_bytes: int = CHUNK_BYTES
) -> Kernel:
    letter_table = _build_letter_table()
    fp_rates = filters.false_positive_rates
    labels = np.array([*filters.languages, UNDETERMINED], object)
    n_languages = len(filters.languages)

    def predict_language(texts: Texts) -> dict:
        hits = n_ngrams = 0
        for hashes in _hash_ngrams(texts, letter_table, filters.orders, stretch_bytes):
            hits = hits + _count_filter_hits(hashes, filters)
            n_ngrams = n_ngrams + hashes.lengths

        # Correct for false positives: given n n-grams, a filter that contains t of them and has
        # false positive rate p is expected to report t + p * (n - t) hits.
        observed_rates = hits / np.maximum(n_ngrams, 1)[:, None]
        corrected_rates = np.clip(
            (observed_rates - fp_rates) / np.maximum(1 - fp_rates, np.finfo(float).eps),
            0,
            1,
        )
        scores, typical_scores = (
            np.pad(part, [(0, 0), (0, len(labels) - part.shape[1])])
            for part in np.hsplit(corrected_rates, [n_languages])
        )
        best_idx = np.where(n_ngrams > 0, (scores + typical_scores).argmax(axis=1), -1)
        return {
            "lang_pred": labels[best_idx],
            "score": scores[np.arange(len(best_idx)), best_idx],
        }

    return predict_language


def with_language(
    docs: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams found in that language.

    Long texts are not truncated. Texts that are null or have no letters get ``und`` and a score of
    0, as does every text if the filters contain no languages. Ties are broken by language name.
    Returns one row per input row, overwriting existing columns with the same names. No shuffle is
    required.
    """
    make_kernel = partial(_make_language_kernel, filters)
    return with_text_metrics(docs, text, make_kernel, "lang_pred string, score double")
