"""Test sequence packing against a per-piece best-fit decreasing reference and for lossless round trips."""

import struct
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    library_tokenizer,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from trackpulse.llm import queries
from trackpulse.llm.packing import (
    build_sequences,
    split_into_pieces,
    pack_pieces,
    plan_layout,
    plan_slots,
)
from trackpulse.llm.vocabulary import load_vocabulary


def reference_best_fit_sizes(lengths: list[int], capacity: int) -> list[int]:
    sizes = []
    for length in sorted(lengths, reverse=True):
        if candidates := [size for size in sizes if size + length <= capacity]:
            sizes[sizes.index(max(candidates))] += length
        else:
            sizes.append(length)
    return sorted(sizes)


def get_contiguous_sequence_sizes(placements: list[tuple[int, int, int]]) -> list[int]:
    sizes = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    assert sorted(sizes) == list(range(len(sizes)))
    return sorted(sizes.values())


def expected_pieces(texts: dict[int, str | None]) -> list[tuple]:
    pieces = []
    for doc_id, text in sorted(texts.items()):
        ids = [*library_tokenizer().encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *reversed(range(len(ids), 0, -1024))]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            packed_ids = struct.pack(f"<{end - start}I", *ids[start:end])
            pieces.append((doc_id, piece, start, end - start, packed_ids))
    return pieces


@given(st.lists(st.integers(1, 20), max_size=120))
def test_histogram_plan_matches_per_piece_best_fit(lengths):
    placements, ranks = [], defaultdict(list)
    for slots in plan_slots(Counter(lengths), 20):
        for rank in range(slots.first_rank, slots.end_rank):
            sequence_index, slot_index = divmod(
                rank - slots.first_rank, slots.per_sequence
            )
            offset = slots.first_offset + slot_index * slots.length
            placements.append(
                (slots.first_sequence + sequence_index, offset, slots.length)
            )
            ranks[slots.length].append(rank)
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert get_contiguous_sequence_sizes(placements) == reference_best_fit_sizes(
        lengths, 20
    )


def test_plan_stays_small_for_a_trillion_pieces():
    assert (
        len(plan_slots({length: 10**9 + length**3 for length in range(1, 1025)}, 1024))
        < 10_000
    )


def test_edge_case_texts_round_trip_through_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, " a" * 1023, " a" * 1024, " a" * 2047]
    docs = with_conflicting_columns(
        documents(spark, texts), "length", "piece", "pieces"
    )
    packed_df = pack_pieces(split_into_pieces(docs, load_vocabulary()))
    sequences = dict(
        collect_sorted_rows(build_sequences(packed_df), "sequence_id", "ids")
    )
    placements = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    assert [
        (
            doc_id,
            piece,
            start,
            length,
            sequences[sequence_id][4 * offset : 4 * (offset + length)],
        )
        for doc_id, piece, start, length, sequence_id, offset in placements
    ] == expected_pieces(dict(enumerate(texts)))


def test_handles_skewed_lengths_duplicate_rows_and_invalid_lengths(
    spark, many_partitions
):
    rows = [
        *((doc_id, 3) for doc_id in range(300)),
        *[(None, 7)] * 40,
        (1, 0),
        (2, 11),
        (3, None),
    ]
    pieces = table(spark, "doc_id bigint, length bigint", rows)
    packed_df = pack_pieces(
        with_conflicting_columns(pieces, "rank", "salt", "row", "Offset"), capacity=10
    )
    placements = collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    assert placements[:3] == [(None, None, None), (None, None, 0), (None, None, 11)]
    assert get_contiguous_sequence_sizes(placements[3:]) == reference_best_fit_sizes(
        [3] * 300 + [7] * 40, 10
    )


def test_layout_is_independent_of_partitioning(spark):
    pieces = spark.range(200).selectExpr("id", "id % 7 + 1 as length")
    assert collect_sorted_rows(pack_pieces(pieces, 10)) == collect_sorted_rows(
        pack_pieces(pieces.repartition(5), 10)
    )


def test_empty_table(spark):
    assert plan_layout(documents(spark, []), load_vocabulary()).collect() == []


def test_sample_corpus_matches_reference(spark, data_root):
    packed_df = queries.packed_sequences(spark, str(data_root / "sf0.01"))
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_root, "documents")
    }
    expected = [(*fields, zlib.crc32(ids)) for *fields, ids in expected_pieces(texts)]
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    sizes = get_contiguous_sequence_sizes(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    )
    assert sizes == reference_best_fit_sizes([piece[3] for piece in expected], 1024)
