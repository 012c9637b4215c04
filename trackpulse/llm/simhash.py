"""SimHash near-duplicate detection using exact search in a distributed vantage-point tree.

Fingerprints are deduplicated first, so exact copies add no search cost. The top of the tree is
built from a sample, and its leaves define the shards. Each fingerprint is indexed in its home
shard and probes other shards that the triangle inequality cannot prune. Each shard then builds
and searches its subtree in a single task.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.graphs.components import connected_components, min_connected_nodes
from trackpulse.llm.texts import (
    CHUNK_BYTES,
    Texts,
    column,
    batch_by_size,
    iter_split_bounds,
    unique_column_name,
    with_text_metrics,
)
from trackpulse.llm.vantage_tree import (
    Tree,
    choose_block_width,
    build_tree,
    find_pairs_within_distance,
    find_candidate_leaves,
)
from trackpulse.operators.joins import lookup_join
from trackpulse.session import materialize_table

# Bounds on the target number of fingerprints per shard. Probes from other shards are streamed.
MIN_SHARD_SIZE, MAX_SHARD_SIZE = 1 << 12, 1 << 22
SAMPLES_PER_SHARD = 32

_LEAF_SIZE = 128
_MAX_BUFFER_SIZE = 1 << 19

# A probe is a fingerprint routed to a shard, plus the distance budget used on the path there.
_PROBE_DTYPE = np.dtype([("fingerprint", "<u8"), ("spent", "i1")])
_PROBE_BATCH_SCHEMA = "shard int, level int, visiting boolean, travellers binary"


def _fingerprint(
    utf8: np.ndarray, shingle_words: int, seed: int, slice_bytes: int = CHUNK_BYTES
) -> int:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for start, end in iter_split_bounds(utf8, slice_bytes):
        words += utf8[start:end].tobytes().lower().split()
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        # Carry trailing words that have not started a shingle over to the next slice.
        n_shingles, words = n_shingles + len(hashes), words[len(hashes) :]
    if words and not n_shingles:
        return int.from_bytes(xxhash.xxh64_digest(b" ".join(words), seed), signed=True)
    return np.packbits(2 * bit_counts > n_shingles).view("<i8").item()


def with_simhash(
    docs: DataFrame, shingle_words: int = 4, seed: int = 42, text: str = "text"
) -> DataFrame:
    """Add or replace ``fingerprint``, the bits set in more than half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Repeated shingles count every time.
    A text with too few words forms a single shingle; a null text or one with no words gets 0.
    """

    def compute_fingerprints(texts: Texts) -> dict:
        utf8_texts = map(texts.text, range(len(texts.lengths)))
        return {
            "fingerprint": [
                _fingerprint(utf8, shingle_words, seed) for utf8 in utf8_texts
            ]
        }

    return with_text_metrics(
        docs, text, lambda: compute_fingerprints, "fingerprint bigint"
    )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def _rebatch_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays along their last axis into batches of bounded size."""
    for batch in batch_by_size(arrays, lambda array: array.shape[-1], _MAX_BUFFER_SIZE):
        yield np.concatenate(batch, axis=-1)


def _should_probe_shard(home_shards: np.ndarray, shard: int) -> np.ndarray:
    """Pick one probe direction per pair of shards, so each is probed by about half of the others."""
    return np.where((home_shards + shard) % 2, home_shards < shard, home_shards > shard)


def _route_to_shards(
    fingerprints_df: DataFrame, routing_tree: Tree, max_distance: int
) -> DataFrame:
    """Route fingerprints through the top of the tree and pack them into per-shard probe batches."""

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in _rebatch_arrays(
            batch[0].to_numpy().view(np.uint64) for batch in batches
        ):
            zero_distances = np.zeros(len(points), np.int8)
            home_shards = np.empty(len(points), np.int32)
            for leaf, members, _ in find_candidate_leaves(
                routing_tree, points, zero_distances, 0
            ):
                home_shards[members] = leaf.number
            for leaf, candidates, used_distances in find_candidate_leaves(
                routing_tree, points, zero_distances, max_distance
            ):
                probes = np.rec.fromarrays(
                    [points[candidates], used_distances], dtype=_PROBE_DTYPE
                )
                masks = [
                    home_shards[candidates] == leaf.number,
                    _should_probe_shard(home_shards[candidates], leaf.number),
                ]
                batch_columns = {
                    "shard": pa.array([leaf.number] * 2, pa.int32()),
                    "level": pa.array([leaf.level] * 2, pa.int32()),
                    "visiting": [False, True],
                    "travellers": [probes[mask].tobytes() for mask in masks],
                }
                yield pa.record_batch(batch_columns).filter(
                    [mask.any() for mask in masks]
                )

    return fingerprints_df.mapInArrow(route_partition, _PROBE_BATCH_SCHEMA)


def _find_shard_pairs(
    probe_batches: Iterable[dict], level: int, block_width: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield a shard's close pairs. Only local fingerprints stay in memory; they must come first."""
    points = np.empty(0, np.uint64)
    tree = build_tree(points, _LEAF_SIZE, block_width, level)
    for is_remote, group in groupby(probe_batches, lambda row: row["visiting"]):
        chunks = _rebatch_arrays(
            np.frombuffer(row["travellers"], _PROBE_DTYPE) for row in group
        )
        if not is_remote:
            chunks = list(chunks)
            points = np.sort(np.concatenate(chunks)["fingerprint"])
            tree = build_tree(points, _LEAF_SIZE, block_width, level)
        for chunk in chunks:
            queries = chunk["fingerprint"].copy()
            used_distances = chunk["spent"]
            for pairs in find_pairs_within_distance(
                tree, points, queries, used_distances, max_distance
            ):
                yield pairs if is_remote else pairs[:, pairs[0] < pairs[1]]


def _spanning_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce pairs to a spanning forest with the same components and at most one edge per node."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    edges = np.stack(
        [nodes, nodes[min_connected_nodes(*endpoints.reshape(2, -1), len(nodes))]]
    )
    return edges[:, edges[0] != edges[1]]


def _search_shards(
    distinct_df: DataFrame,
    max_distance: int,
    shard_size: int | None,
    reduce_pairs: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    fingerprints_df = distinct_df.select("fingerprint")
    n_points = fingerprints_df.count()
    points_per_core = (
        n_points // distinct_df.sparkSession.sparkContext.defaultParallelism
    )
    shard_size = shard_size or min(max(points_per_core, MIN_SHARD_SIZE), MAX_SHARD_SIZE)
    block_width = choose_block_width(n_points, _LEAF_SIZE)

    # Sampling only affects shard balance; every fingerprint is searched regardless of boundaries.
    is_sampled = (
        F.pmod(F.xxhash64("fingerprint"), F.lit(shard_size)) < SAMPLES_PER_SHARD
    )
    sample = (
        fingerprints_df.filter(is_sampled)
        .toArrow()["fingerprint"]
        .to_numpy()
        .view(np.uint64)
    )
    routing_tree = build_tree(np.sort(sample), SAMPLES_PER_SHARD, block_width)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (_, level), shard_rows in groupby(
            rows, lambda row: (row["shard"], row["level"])
        ):
            for pairs in _rebatch_arrays(
                _find_shard_pairs(shard_rows, level, block_width, max_distance)
            ):
                src, dst = np.sort(reduce_pairs(pairs).astype(np.int64), axis=0)
                yield pa.record_batch({"src": src, "dst": dst})

    # Probe batches are small but CPU-heavy, so fix the partition count to prevent AQE coalescing.
    n_partitions = 4 * (n_points // shard_size + 1)
    probes_df = _route_to_shards(
        fingerprints_df, routing_tree, max_distance
    ).repartition(n_partitions, "shard")
    # Sort into a total order so that a retried task reduces its pairs to the same edges.
    sorted_df = probes_df.sortWithinPartitions("shard", "visiting", "travellers")
    return sorted_df.mapInArrow(search_partition, "src bigint, dst bigint")


def find_close_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 4, shard_size: int | None = None
) -> DataFrame:
    """Return ``src``, ``dst`` and ``distance`` once per distinct pair within ``max_distance``."""
    distinct_df = materialize_table(
        fingerprints_df.select("fingerprint").dropna().distinct()
    )
    pairs = _search_shards(distinct_df, max_distance, shard_size, lambda pairs: pairs)
    return pairs.withColumn("distance", F.expr("bit_count(src ^ dst)"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in the component.

    Tasks reduce their pairs to spanning edges, so a dense group never materializes all its pairs.
    Null and empty texts get fingerprint 0 and are grouped normally; long texts are not truncated.
    Returns one row per input row, including duplicates, so empty input gives empty output.
    ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    texts_df = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    fingerprints_df = materialize_table(
        with_simhash(texts_df, shingle_words).drop("text")
    )
    min_ids_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct_df = materialize_table(min_ids_df)

    edges_df = _search_shards(distinct_df, max_distance, shard_size, _spanning_edges)
    components_df = connected_components(edges_df).toDF("fingerprint", "component")
    component = F.coalesce("component", "fingerprint")
    members_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
        "component", component
    )
    members_df = materialize_table(members_df)
    component_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    mapping_df = lookup_join(members_df, component_ids_df, "component").select(
        "fingerprint", "component_id"
    )
    grouped_df = lookup_join(fingerprints_df, mapping_df, "fingerprint")
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id in each group, with all its columns. Null ids sort last.

    Rows are keyed by both id and text, so exactly one row per group is kept even if ids are
    duplicated or null.
    """
    key_col = unique_column_name(docs, "identity")
    row_key = F.struct(
        column(doc_id).isNull().alias("is_unnamed"),
        column(doc_id).alias("id"),
        F.xxhash64(column(text)).alias("text_hash"),
    )
    keyed_df = docs.withColumn(key_col, row_key)
    groups_df = group_near_duplicates(
        keyed_df, shingle_words, max_distance, doc_id=key_col, text=text
    )
    key_counts_df = groups_df.groupBy(F.col("doc_id").alias(key_col)).agg(
        F.count("*").alias("n_rows"), F.expr("any(doc_id = component_id) as stays")
    )
    # Materialize first so that Spark has size statistics and only shuffles the texts if needed.
    affected_keys_df = materialize_table(
        key_counts_df.filter("n_rows > 1 or not stays")
    )
    duplicate_keys_df = materialize_table(affected_keys_df.filter("stays"))
    deduplicated_df = keyed_df.join(
        duplicate_keys_df, key_col, "left_semi"
    ).dropDuplicates([key_col])
    return (
        keyed_df.join(affected_keys_df, key_col, "left_anti")
        .union(deduplicated_df)
        .drop(key_col)
    )
