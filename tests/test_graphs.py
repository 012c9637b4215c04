"""Tests that check the graph algorithms against reference solutions."""

import io
import random
from collections import defaultdict
from contextlib import redirect_stdout
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import create_table_df, post, collect_sorted_rows, track
from trackpulse.graphs.communities import find_communities
from trackpulse.graphs.components import connected_components
from trackpulse.operators.artist_network import artist_components, artist_influence
from trackpulse.operators.hashtags import hashtag_communities
from trackpulse.operators.joins import explode_pairs
from trackpulse.session import ROWS_PER_LOOP_TASK, create_iterative_session, materialize


def collect_groups(memberships: list[tuple]) -> list[list]:
    groups = defaultdict(list)
    for member, group in sorted(memberships):
        groups[group].append(member)
    return sorted(groups.values())


def test_connected_components_finds_chains_and_stars_across_partitions(
    spark, many_partitions
):
    chain = [f"c{i}" for i in range(600)]
    star = [f"s{i}" for i in range(300)]
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, star[0]) for leaf in star],
        ("", "x"),
        ("y", "y"),
    ]
    random.Random(0).shuffle(edges)
    edges_df = spark.createDataFrame(edges * 2, "src string, dst string")
    components_df = connected_components(edges_df, links_per_task=100)
    assert collect_groups(collect_sorted_rows(components_df)) == [
        ["", "x"],
        sorted(chain),
        sorted(star),
    ]


def test_influence_matches_exact_pagerank_solution(spark, monkeypatch):
    monkeypatch.setattr("trackpulse.graphs.pagerank.GROUPS_PER_KEY", 4)
    monkeypatch.setattr("trackpulse.session.ROWS_PER_LOOP_TASK", 50)
    rng = random.Random(0)
    artist_lists = [rng.choices(range(30), k=rng.randint(1, 4)) for _ in range(40)]
    artist_lists += (
        [[30, leaf] for leaf in range(31, 55)]
        + [[solo_artist] for solo_artist in range(60)]
        + [[]]
    )
    weights = np.zeros((60, 60))
    for artist_ids in artist_lists:
        for src, dst in permutations(set(artist_ids), 2):
            weights[dst, src] += 1
    expected_degrees = (weights > 0).sum(axis=0)
    weights[:, expected_degrees == 0] = 1
    expected_ranks = np.linalg.solve(
        np.eye(60) - 0.85 * weights / weights.sum(axis=0), np.full(60, 0.15)
    )

    tracks = [
        track(f"T{i}", "Song", *[f"A{artist_id:02}" for artist_id in artist_ids], None)
        for i, artist_ids in enumerate(artist_lists)
    ]
    _, degrees, ranks = zip(
        *collect_sorted_rows(artist_influence(create_table_df(spark, "tracks", tracks)))
    )
    assert list(degrees) == expected_degrees.tolist()
    assert ranks == pytest.approx(expected_ranks, rel=1e-8)


def test_iterative_session_inherits_config_and_preserves_checkpoint_partitioning(
    spark, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "3m"})
    original_conf = spark.conf.getAll
    iterative_session = create_iterative_session(spark, 3 * ROWS_PER_LOOP_TASK)
    assert spark.conf.getAll == original_conf
    assert iterative_session.conf.get("spark.sql.files.maxPartitionBytes") == "3m"

    counts_df = (
        materialize(iterative_session.range(100).repartition("id"))
        .groupBy("id")
        .count()
    )
    assert counts_df.select(F.spark_partition_id()).distinct().count() == 3
    with redirect_stdout(io.StringIO()) as plan:
        counts_df.explain()
    assert "Exchange" not in plan.getvalue()


def test_influence_without_shared_tracks(spark):
    tracks_df = create_table_df(
        spark, "tracks", [track("T1", "Song", "A"), track("T2", "Song", "B")]
    )
    assert collect_sorted_rows(artist_influence(tracks_df)) == [
        ("A", 0, 1.0),
        ("B", 0, 1.0),
    ]


def test_artist_components_avoids_pair_explosion_for_large_clique(spark):
    large_track = track("T1", "Anthem", *[f"A{i}" for i in range(50_000)])
    tracks_df = create_table_df(
        spark, "tracks", [large_track, track("T2", "Trio", "A0", "A1", "B")]
    )
    degree_counts_df = (
        artist_components(tracks_df)
        .groupBy("component_id", "n_artists", "n_partners")
        .count()
    )
    expected = [(2, 1), (49_999, 49_998), (50_000, 2)]
    assert collect_sorted_rows(degree_counts_df) == [
        ("A0", 50_001, *row) for row in expected
    ]


def test_artist_components_avoids_pair_explosion_for_overlapping_cliques(spark):
    artist_lists = [range(50_000), range(10_000, 60_000), [0, 1, 59_999]]
    tracks = [
        track(f"T{i}", "Anthem", *map(str, artist_ids))
        for i, artist_ids in enumerate(artist_lists)
    ]
    degree_counts_df = (
        artist_components(create_table_df(spark, "tracks", tracks))
        .groupBy("n_partners")
        .count()
    )
    assert collect_sorted_rows(degree_counts_df) == [
        (49_999, 19_997),
        (50_000, 2),
        (50_001, 1),
        (59_999, 40_000),
    ]


def test_communities_converge_with_modularity_at_least_greedy_baseline(spark):
    rng, n_nodes = np.random.default_rng(0), 60
    planted_labels = np.arange(n_nodes) // 12
    edge_probs = np.where(planted_labels[:, None] == planted_labels, 0.3, 0.04)
    upper = np.triu(
        (rng.random((n_nodes, n_nodes)) < edge_probs)
        * rng.integers(1, 4, (n_nodes, n_nodes)),
        1,
    )
    weights = (upper + upper.T) / (2 * upper.sum())
    modularity_matrix = weights - np.outer(weights.sum(axis=0), weights.sum(axis=0))

    def aggregate_modularity(labels: np.ndarray) -> np.ndarray:
        return np.eye(n_nodes)[labels].T @ modularity_matrix @ np.eye(n_nodes)[labels]

    greedy_labels = np.arange(n_nodes)
    while (gains := np.triu(aggregate_modularity(greedy_labels), 1)).max() > 1e-9:
        target_label, source_label = np.unravel_index(gains.argmax(), gains.shape)
        greedy_labels[greedy_labels == source_label] = target_label

    edges = [
        (src, dst, int(upper[src, dst])) for src, dst in np.argwhere(upper).tolist()
    ]
    community_by_node = dict(
        find_communities(
            spark.createDataFrame(edges, ["src", "dst", "weight"])
        ).collect()
    )
    labels = np.array([community_by_node.get(node, node) for node in range(n_nodes)])
    assert np.triu(aggregate_modularity(labels), 1).max() <= 1e-7
    assert (
        aggregate_modularity(labels).trace()
        >= aggregate_modularity(greedy_labels).trace() - 1e-9
    )


def test_explode_pairs_emits_each_pair_of_long_array_once(spark):
    rows = [(list(range(201)),), ([7],), ([],), (None,)]
    pairs_df = explode_pairs(
        spark.createDataFrame(rows, "ids array<int>"), "ids", "a", "b"
    )
    assert collect_sorted_rows(pairs_df) == list(combinations(range(201), 2))


def test_recovers_planted_hashtag_communities(spark):
    rng = random.Random(0)
    communities = [
        [prefix + suffix for suffix in ("fm", "live", "mix", "show")]
        for prefix in "abcde"
    ]
    texts = ["#NowPlaying #loner"]
    for community in communities * 40:
        noise_tags = rng.choices(rng.choice(communities), k=rng.random() < 0.3)
        tags = [
            "NowPlaying",
            community[0].upper(),
            *rng.sample(community, 2),
            *noise_tags,
        ]
        texts.append(" ".join(f"#{tag}" for tag in tags))

    result_df = hashtag_communities(
        create_table_df(spark, "posts", [post(*item) for item in enumerate(texts)])
    )
    expected = [
        (tag, community[0], 4) for community in communities for tag in community
    ]
    assert collect_sorted_rows(result_df, "tag", "community", "n_tags") == [
        *expected,
        ("loner", "loner", 1),
    ]
