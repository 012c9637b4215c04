"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from trackpulse.llm import queries
from trackpulse.llm.simhash import (
    as_hex,
    find_close_fingerprints,
    drop_near_duplicates,
    group_near_duplicates,
)
from trackpulse.llm.vantage_tree import (
    choose_block_width,
    build_tree,
    find_pairs_within_distance,
    find_candidate_leaves,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_close_pairs(
    points: np.ndarray, max_distance: int = 4
) -> list[tuple[int, int]]:
    is_close = (
        np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= max_distance
    )
    return sorted(map(tuple, points[np.argwhere(is_close)].tolist()))


def brute_force_groups(texts: dict) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sorted(texts.items())
    }
    min_ids = {
        fingerprint: doc_id for doc_id, fingerprint in reversed(fingerprints.items())
    }
    edges = brute_force_close_pairs(np.array(list(min_ids), np.uint64))
    while updates := {a: min_ids[b] for a, b in edges if min_ids[b] < min_ids[a]}:
        min_ids |= updates
    return [
        (doc_id, f"{fingerprint:016x}", min_ids[fingerprint])
        for doc_id, fingerprint in fingerprints.items()
    ]


def generate_clustered_points(n_walks: int) -> np.ndarray:
    """Generate points from random walks that flip a few bits per step, plus a dense cluster near zero."""
    rng, points = random.Random(0), set(range(128))
    for _ in range(n_walks):
        point = rng.getrandbits(64)
        for _ in range(10):
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            points.add(point)
    return np.array(sorted(points), np.uint64)


@pytest.mark.parametrize("width", [1, 3, 5, 21, 63])
@pytest.mark.parametrize("max_distance", [0, 4, 7])
def test_tree_search_matches_brute_force(width, max_distance):
    points = generate_clustered_points(100)
    initial_distances = np.zeros(len(points), np.int8)
    batches = find_pairs_within_distance(
        build_tree(points, 4, width), points, points, initial_distances, max_distance
    )
    pairs = sorted(map(tuple, np.hstack(list(batches)).T.tolist()))
    assert pairs == brute_force_close_pairs(points, max_distance)


def test_fraction_scanned_per_query_decreases_with_tree_size():
    def fraction_scanned(n_points: int) -> float:
        points = np.unique(
            np.random.default_rng(0).integers(0, 2**64, n_points, np.uint64)
        )
        tree = build_tree(points, 16, choose_block_width(n_points, 16))
        candidates = find_candidate_leaves(
            tree, points[::500], np.zeros(n_points // 500, np.int8), 4
        )
        return (
            sum(
                len(leaf.members) * len(leaf_queries)
                for leaf, leaf_queries, _ in candidates
            )
            * 500
            / n_points**2
        )

    small, medium, large = map(fraction_scanned, (10_000, 100_000, 1_000_000))
    assert medium < min(0.1, small) and large < medium / 3


def test_pairs_across_shards_are_found_once(spark, many_partitions):
    points = generate_clustered_points(300).view(np.int64)
    df = table(
        spark,
        "fingerprint bigint",
        [(point,) for point in [*points.tolist(), None] * 2],
    )
    actual = collect_sorted_rows(
        find_close_fingerprints(df, shard_size=500), "src", "dst"
    )
    assert actual == [(a, b) for a, b in brute_force_close_pairs(points) if a < b]


def test_groups_edge_cases_exact_duplicates_and_edit_chains(spark, many_partitions):
    words = generate_prose(900).split()
    edited = [" ".join(words[start:]) for start in range(0, 400, 4)]
    texts = [*EDGE_CASE_TEXTS, "twice THE same\trow", *edited, *["a hot copy"] * 200]
    docs = with_conflicting_columns(
        documents(spark, texts), "fingerprint", "component_id", "component"
    )
    groups = group_near_duplicates(docs, shard_size=32)
    actual = collect_sorted_rows(
        groups.withColumn("fingerprint", as_hex("fingerprint"))
    )
    assert actual == brute_force_groups(dict(enumerate(texts)))


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (5, "a"),
        (5, "a"),
        (None, "a"),
        (7, "A"),
        (5, "b"),
        (None, "c"),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows), "identity"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (5, "a"),
        (5, "b"),
        (8, None),
    ]


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, data_root):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_root, "documents")
    }
    groups = queries.near_duplicate_groups(spark, str(data_root / "sf0.01"))
    assert collect_sorted_rows(groups) == brute_force_groups(texts)
