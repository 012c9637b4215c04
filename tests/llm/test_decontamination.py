"""Tests for benchmark overlap detection against a brute-force sliding-window reference."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_prose,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from trackpulse.llm import decontamination, queries
from trackpulse.llm.decontamination import (
    drop_contaminated_documents,
    remove_contaminated_spans,
    with_contamination,
)
from trackpulse.llm.texts import Texts

# The benchmark items are synthetic.
BENCHMARK_QUESTION = " ".join(f"Q{i}" for i in range(20))
BENCHMARK_ITEMS = [
    (10, BENCHMARK_QUESTION),
    (10, BENCHMARK_QUESTION),
    (9, BENCHMARK_QUESTION.lower()[:45]),
    (2, "same row!"),
    (None, "DÉJÀ vu"),
    (3, "déjà vu"),
    (4, "..."),
    (5, None),
    (6, ""),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{generate_prose(30)} {BENCHMARK_QUESTION.replace(' ', '_-')} {generate_prose(10)} {BENCHMARK_QUESTION[6:]}",
    *(
        " ".join(BENCHMARK_QUESTION.split()[part])
        for part in (slice(12), slice(12, None))
    ),
    "same row" + " x" * 38,
    "same row" + " x" * 39,
    "same row same row",
]


def benchmark(spark, items):
    return table(spark, "item_id bigint, text string", items)


def split_words(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(texts: dict, items: list[tuple]) -> list[tuple]:
    window_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            window_index[words[start : start + 13]].add(item_id)
    lengths, results = set(map(len, window_index)), []
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if window_item_ids := window_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= window_item_ids
        contaminated = len(hit_positions) > 0 and 20 * len(hit_positions) >= len(words)
        item_ids = sorted(map(str, matched_ids - {None}))
        results.append((doc_id, len(words), len(hit_positions), item_ids, contaminated))
    return results


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_edge_cases_match_brute_force_across_block_sizes(spark, block_bytes):
    docs = with_conflicting_columns(
        documents(spark, TEXTS), "spans", "N_HIT", "earlier"
    )
    overlap_df = with_contamination(
        docs, benchmark(spark, BENCHMARK_ITEMS), block_bytes=block_bytes
    )
    columns = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]
    assert collect_sorted_rows(overlap_df, *columns) == brute_force_contamination(
        dict(enumerate(TEXTS)), BENCHMARK_ITEMS
    )
    assert "earlier" in overlap_df.columns


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    def constant_hasher(_, offsets):
        return lambda n_words: np.zeros(len(offsets[n_words:]), np.uint64)

    monkeypatch.setattr(decontamination, "span_hasher", constant_hasher)
    window_index = decontamination._build_window_index(
        pa.table({"item_id": ["1"], "text": ["b c"]}), 13
    )
    result = decontamination._scan_texts(
        Texts.of(pa.array(["a b", "c d", "a b c"])), window_index
    )
    assert result["item_ids"] == [[], [], ["1"]]


def test_removes_contaminated_spans_or_documents(spark):
    texts = ["😀é, SAME row. And same—row, same\nrow", None, "clean"]
    overlap_df = with_contamination(
        documents(spark, texts), benchmark(spark, BENCHMARK_ITEMS)
    )
    expected_texts = ["😀é, . And same—row, ", None, "clean"]
    assert collect_sorted_rows(
        remove_contaminated_spans(overlap_df), "doc_id", "text"
    ) == list(enumerate(expected_texts))
    assert collect_sorted_rows(drop_contaminated_documents(overlap_df), "doc_id") == [
        (1,),
        (2,),
    ]


def test_empty_tables(spark):
    overlap_df = with_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    assert collect_sorted_rows(overlap_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]
    assert (
        with_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_sample_corpus_matches_brute_force_without_shuffle(spark, data_root):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_root, "documents")
    }
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(data_root, "benchmark")
    ]
    expected_rows = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in brute_force_contamination(texts, items)
    ]
    overlap_df = queries.benchmark_overlap(spark, str(data_root / "sf0.01"))
    assert collect_sorted_rows(overlap_df) == expected_rows and any(
        row[-1] for row in expected_rows
    )
    assert "Exchange" not in get_executed_plan(overlap_df)
