"""A vantage-point tree over distinct 64-bit fingerprints, using Hamming distance.

Each branch splits its fingerprints at the median distance to a vantage point. By the triangle
inequality, a query at distance ``d`` from that point is at least ``d - radius`` from every point
in the inner subtree, and at least ``radius + 1 - d`` from every point in the outer subtree.

Over all 64 bits, distances concentrate around 32, so that bound alone prunes little. Each level
therefore measures distance on its own block of bits. Lower bounds on disjoint blocks are additive:
a query accumulates them as it crosses split boundaries, so the number of leaves it visits is
polynomial in the tree's depth rather than in its size.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

_PAIRS_PER_STEP = 1 << 16


class Leaf(NamedTuple):
    """A leaf node. ``members`` are indices into the array the tree was built from."""

    number: int
    level: int
    members: np.ndarray


class Branch(NamedTuple):
    """An internal node. ``starts_over`` resets the lower bound when the bit blocks wrap around."""

    vantage: np.uint64
    bits: np.uint64
    radius: int
    starts_over: bool
    inner: "Tree"
    outer: "Tree"


Tree = Branch | Leaf


def choose_block_width(n_points: int, leaf_size: int) -> int:
    """Return the largest width that gives each level its own block. Odd widths split most evenly."""
    depth = (n_points // leaf_size).bit_length() + 1
    return max(1, (64 // depth - 1) | 1)


def build_tree(
    points: np.ndarray, leaf_size: int, block_width: int, level: int = 0
) -> Tree:
    """Split distinct points into leaves of at most ``leaf_size``, starting at ``level``'s block."""
    leaf_ids, n_blocks = count(), 64 // block_width

    def build_subtree(indices: np.ndarray, start_level: int) -> Tree:
        if len(indices) <= leaf_size:
            return Leaf(next(leaf_ids), start_level, indices)
        node_points = points[indices]
        vantage = node_points[len(node_points) // 2]
        # Skip blocks in which all points have the same bits.
        for level in range(start_level, start_level + n_blocks):
            block = level % n_blocks
            end_bit = 64 if block == n_blocks - 1 else (block + 1) * block_width
            mask = np.uint64((1 << end_bit) - (1 << block * block_width))
            if (distances := np.bitwise_count((node_points ^ vantage) & mask)).any():
                break
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(2 * cumulative_counts - len(indices)).argmin())
        inner = build_subtree(indices[distances <= radius], level + 1)
        outer = build_subtree(indices[distances > radius], level + 1)
        resets_bound = level // n_blocks > (start_level - 1) // n_blocks
        return Branch(vantage, mask, radius, resets_bound, inner, outer)

    return build_subtree(np.arange(len(points)), level)


def find_candidate_leaves(
    tree: Tree, queries: np.ndarray, lower_bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[Leaf, np.ndarray, np.ndarray]]:
    """Yield each leaf with the indices and bounds of the queries that may have a neighbour in it.

    ``lower_bounds`` holds the distance bounds accumulated in a parent tree, or zeros. With a
    ``max_distance`` of 0, each query reaches only the leaf it belongs to.
    """
    stack = [(tree, np.arange(len(queries), dtype=np.int32), lower_bounds)]
    while stack:
        node, query_indices, lower_bounds = stack.pop()
        if isinstance(node, Leaf):
            yield node, query_indices, lower_bounds
            continue
        distances = np.bitwise_count(
            (queries[query_indices] ^ node.vantage) & node.bits
        ).view(np.int8)
        margin = distances - node.radius
        for child, gap in ((node.outer, 1 - margin), (node.inner, margin)):
            child_bounds = np.maximum(gap, 0) + (
                0 if node.starts_over else lower_bounds
            )
            if (candidates := np.flatnonzero(child_bounds <= max_distance)).size:
                stack.append(
                    (child, query_indices[candidates], child_bounds[candidates])
                )


def find_pairs_within_distance(
    tree: Tree,
    points: np.ndarray,
    queries: np.ndarray,
    lower_bounds: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield all (query, point) pairs within ``max_distance``, in batches of bounded size."""
    for leaf, query_indices, _ in find_candidate_leaves(
        tree, queries, lower_bounds, max_distance
    ):
        leaf_points = points[leaf.members]
        batch_size = max(1, _PAIRS_PER_STEP // max(len(leaf_points), 1))
        for start in range(0, len(query_indices), batch_size):
            batch = queries[query_indices[start : start + batch_size]]
            matches = np.flatnonzero(
                np.bitwise_count(leaf_points[:, None] ^ batch) <= max_distance
            )
            if matches.size:
                yield np.stack(
                    [batch[matches % len(batch)], leaf_points[matches // len(batch)]]
                )
