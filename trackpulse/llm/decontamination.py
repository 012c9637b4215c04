"""Detect and remove benchmark contamination in training documents.

A hash index of the benchmark's word windows (n-grams) is broadcast. Each task computes the same
rolling hash over its documents and verifies every hash match against the actual words, so results
are exact and the documents are not shuffled. A word is a run of ASCII letters, digits and
non-ASCII characters; only A-Z are lowercased.
"""

import string
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.llm.texts import (
    SPACE,
    Kernel,
    Texts,
    column,
    offsets_to_segment_ids,
    span_hasher,
    unique_column_name,
    with_text_metrics,
)
from trackpulse.session import materialize_table

# Each span holds a half-open range of word indices and a half-open range of code point offsets.
_SCAN_SCHEMA = """
    n_words bigint, item_ids array<string>,
    spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>
"""

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALIZATION_TABLE = np.full(256, SPACE, np.uint8)
_NORMALIZATION_TABLE[list(_WORD_BYTES)] = list(_WORD_BYTES.lower())


class WindowIndex(NamedTuple):
    """Index of benchmark windows, sorted by hash. Each window is a byte range of ``words``.

    ``occupied`` is a prefilter keyed on a hash's leading bits, used to skip the binary search.
    """

    lengths: list[int]
    occupied: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    words: bytes
    item_ids: list[str | None]

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions in ``hashes`` whose value is present in the index."""
        candidates = np.flatnonzero(
            self.occupied[_leading_bits(hashes, len(self.occupied))]
        )
        nearest = self.hashes.take(
            np.searchsorted(self.hashes, hashes[candidates]), mode="clip"
        )
        return candidates[nearest == hashes[candidates]]

    def items_with(
        self, window: bytes, window_hash: np.uint64
    ) -> frozenset[str | None]:
        """Return the IDs of the benchmark items that contain this exact window."""
        candidates = range(
            *(self.hashes.searchsorted(window_hash, side) for side in ("left", "right"))
        )
        matches = (
            i for i in candidates if self.words[self.starts[i] : self.ends[i]] == window
        )
        return frozenset(self.item_ids[self.items[i]] for i in matches)


def _leading_bits(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return (hashes >> np.uint64(65 - n_slots.bit_length())).view(np.int64)


def _build_window_index(items: pa.Table, window: int) -> WindowIndex:
    normalized = Texts.of(items["text"].combine_chunks()).normalised(
        _NORMALIZATION_TABLE
    )
    word_offsets, item_offsets = normalized.words()
    item_idx = offsets_to_segment_ids(item_offsets)
    window_lengths = np.minimum(np.diff(item_offsets), window)[item_idx]
    first_words = np.flatnonzero(
        np.arange(len(item_idx)) + window_lengths <= item_offsets[item_idx + 1]
    )
    window_lengths = window_lengths[first_words]

    hash_spans = span_hasher(normalized.units, word_offsets)
    hashes = np.empty(len(first_words), np.uint64)
    distinct_lengths = np.unique(window_lengths).tolist()
    for n_words in distinct_lengths:
        hashes[window_lengths == n_words] = hash_spans(n_words)[
            first_words[window_lengths == n_words]
        ]
    occupied = np.zeros(8 << len(hashes).bit_length(), bool)
    occupied[_leading_bits(hashes, len(occupied))] = True

    order = np.argsort(hashes)
    locations = (
        word_offsets[first_words],
        word_offsets[first_words + window_lengths],
        item_idx[first_words],
    )
    starts, ends, window_items = (
        values[order].astype(np.int32) for values in locations
    )
    words = normalized.units.tobytes()
    item_ids = items["item_id"].to_pylist()
    return WindowIndex(
        distinct_lengths,
        occupied,
        hashes[order],
        starts,
        ends,
        window_items,
        words,
        item_ids,
    )


def _find_verified_hits(
    normalized: Texts, index: WindowIndex
) -> Iterator[tuple[int, int, int, frozenset]]:
    """Yield ``(text index, first word, length, item IDs)`` for each exact window match."""
    word_offsets, text_offsets = normalized.words()
    hash_spans = span_hasher(normalized.units, word_offsets)
    lookup_item_ids = cache(index.items_with)
    for length in index.lengths:
        hashes = hash_spans(length)
        hits = index.holds(hashes)
        for first_word, text_idx in zip(
            hits, np.searchsorted(text_offsets, hits, "right") - 1
        ):
            if first_word + length <= text_offsets[text_idx + 1]:
                words = normalized.units[
                    word_offsets[first_word] : word_offsets[first_word + length]
                ]
                if item_ids := lookup_item_ids(words.tobytes(), hashes[first_word]):
                    yield text_idx, first_word, length, item_ids


def _find_true_runs(flags: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end of each run of true values."""
    return np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2)


def _find_hit_spans(
    utf8: np.ndarray, is_hit: np.ndarray
) -> list[tuple[int, int, int, int]]:
    word_bounds = _find_true_runs(
        _NORMALIZATION_TABLE[utf8[(utf8 & 0xC0) != 0x80]] != SPACE
    )
    return [
        (first, end, word_bounds[first, 0], word_bounds[end - 1, 1])
        for first, end in _find_true_runs(is_hit)
    ]


def _scan_texts(texts: Texts, index: WindowIndex) -> dict:
    normalized = texts.normalised(_NORMALIZATION_TABLE)
    word_offsets, text_offsets = normalized.words()
    is_hit = Texts(np.zeros(len(word_offsets), bool), text_offsets)
    id_sets_by_text: dict[int, set[frozenset]] = {}
    for text_idx, first_word, length, matched_ids in _find_verified_hits(
        normalized, index
    ):
        is_hit.units[first_word : first_word + length] = True
        id_sets_by_text.setdefault(text_idx, set()).add(matched_ids)

    item_ids = [[]] * len(texts.lengths)
    spans = [[]] * len(texts.lengths)
    for text_idx, id_sets in id_sets_by_text.items():
        item_ids[text_idx] = sorted(frozenset.union(*id_sets) - {None})
        spans[text_idx] = _find_hit_spans(texts.text(text_idx), is_hit.text(text_idx))
    return {"n_words": is_hit.lengths, "item_ids": item_ids, "spans": spans}


def _with_scan_results(docs: DataFrame, text: str, index: WindowIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(index))

    def make_kernel() -> Kernel:
        local_index = WindowIndex(*broadcast_index.value)
        return lambda texts: _scan_texts(texts, local_index)

    return with_text_metrics(docs, text, make_kernel, _SCAN_SCHEMA)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark in one or more blocks, exceeding ``block_bytes`` by less than one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    sized_df = items.filter(F.col("text") != "").withColumn("size", item_bytes)
    total_bytes = sized_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= block_bytes:
        yield sized_df.toArrow()
        return
    bucket = F.pmod(
        F.xxhash64("item_id", "text"), F.lit(2 * total_bytes // block_bytes)
    ).alias("group")
    byte_offset = (
        F.sum("size").over(Window.partitionBy(bucket).orderBy("item_id", "text"))
        - item_bytes
    )
    block_key = F.array(bucket, F.floor(byte_offset / block_bytes))
    blocks_df = materialize_table(sized_df.distinct().withColumn("block", block_key))
    for (block_id,) in blocks_df.select("block").distinct().collect():
        yield blocks_df.filter(F.col("block") == F.lit(block_id)).toArrow()


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are adjacent or overlapping."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last
        for field in ("end_word", "end"):
            extended = extended.withField(field, F.greatest(last[field], span[field]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        should_merge = span["first_word"] <= last["end_word"]
        return F.when(should_merge, merged).otherwise(F.array_append(acc, span))

    return F.aggregate(F.sort_array(spans), F.slice(spans, 1, 0), merge_span)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    words_per_hit: int = 20,
    block_bytes: int = 16 << 20,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``item_ids``, ``spans``, ``n_hit`` and ``contaminated`` columns.

    A window is ``window`` consecutive words of a benchmark item (``item_id``, ``text``), or the
    whole item if it is shorter. Every document word covered by a matching window is a hit, and a
    document is contaminated if it has at least one hit per ``words_per_hit`` words. ``item_ids``
    are deduplicated and sorted as strings.

    At most roughly ``block_bytes`` of benchmark text is collected and broadcast at a time. A larger
    benchmark takes one pass over the documents per block and produces the same result.

    Null and empty texts have no words in either input, and long texts are not truncated. An item
    with a null ID still matches but is omitted from ``item_ids``. Duplicate items count once.
    Returns one row per input row, overwriting existing columns with the same names.
    """
    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    scanned_df = _with_scan_results(
        docs, text, _build_window_index(next(blocks), window)
    )
    prev_col = unique_column_name(docs, "earlier")
    for block in blocks:
        prev_df = materialize_table(
            scanned_df.withColumn(prev_col, F.struct("item_ids", "spans"))
        )
        merged_cols = {
            "item_ids": F.sort_array(F.array_union(f"{prev_col}.item_ids", "item_ids")),
            "spans": _merge_spans(F.concat(f"{prev_col}.spans", "spans")),
        }
        scanned_df = (
            _with_scan_results(prev_df, text, _build_window_index(block, window))
            .withColumns(merged_cols)
            .drop(prev_col)
        )

    n_hit = F.expr(
        "aggregate(spans, 0L, (n, span) -> n + span.end_word - span.first_word)"
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        words_per_hit * F.col("n_hit") >= F.col("n_words")
    )
    return scanned_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated_documents(scanned_df: DataFrame) -> DataFrame:
    """Filter out the rows that ``with_contamination`` flagged as contaminated."""
    return scanned_df.filter(~F.col("contaminated"))


def remove_contaminated_spans(scanned_df: DataFrame, text: str = "text") -> DataFrame:
    """Remove the spans found by ``with_contamination`` from the text, preserving nulls."""
    text_col = column(text)
    starts = F.array_prepend("spans.end", F.lit(0).cast("bigint"))
    ends = F.array_append("spans.start", F.length(text_col).cast("bigint"))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: F.substr(text_col, start + 1, end - start)
    )
    clean_text = F.when(
        F.size("spans") > 0, F.array_join(clean_segments, "")
    ).otherwise(text_col)
    return scanned_df.withColumn(text, clean_text)
