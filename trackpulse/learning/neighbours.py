"""Find the most similar-sounding tracks with an exact k-nearest-neighbour join.

A k-d tree partitions the feature space into cells of roughly equal size. Each track first finds
its neighbours in its own cell, which gives an upper bound on the distance to its true neighbours.
It is then replicated only to the other cells within that radius. A cell can receive any number of
query points, so they are salted into fixed-size batches to keep task memory independent of the
number of tracks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.learning.sound import get_feature_points
from trackpulse.operators.joins import lookup_join
from trackpulse.operators.ranking import top_per_group
from trackpulse.schemas import UNIT_MEASURES
from trackpulse.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

TRACKS_PER_CELL = 10_000
# Within a task, a second k-d tree splits each cell into leaves that are searched by brute force.
TRACKS_PER_LEAF = 256
# Query batch size, as a multiple of the cell size. The cell's own tracks are replicated per batch.
VISITOR_BATCH_SIZE_IN_CELLS = 2

_FEATURE_COLUMNS = list(UNIT_MEASURES)
_PAIRS_SCHEMA = "id_track string, neighbour_id string, distance double"


@dataclass(frozen=True)
class Cells:
    """An array-backed k-d tree. Sibling nodes are adjacent; a leaf (cell) has no children."""

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray

    @classmethod
    def from_points(cls, points: np.ndarray, leaf_size: int) -> "Cells":
        """Split at the median of the highest-variance axis, down to ``leaf_size`` points."""
        subsets, nodes = [points], []
        for subset in subsets:
            if len(subset) <= leaf_size or not np.ptp(subset, axis=0).any():
                nodes.append((0, 0.0, -1))
                continue
            axis = int((subset - subset[0]).var(axis=0).argmax())
            values = subset[:, axis]
            threshold = min(np.median(values), values[values < values.max()].max())
            nodes.append((axis, threshold, len(subsets)))
            subsets += [subset[values <= threshold], subset[values > threshold]]
        return cls(*map(np.array, zip(*nodes)))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell that contains each point."""
        node = np.zeros(len(points), int)
        while len(active := np.flatnonzero(self.child[node] >= 0)):
            parent = node[active]
            node[active] = self.child[parent] + (
                points[active, self.axis[parent]] > self.cut[parent]
            )
        return node

    def near(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the points inside it or within their radius of it.

        The traversal is depth-first, so the points of all cells are never in memory at once.
        """
        stack = [(0, np.arange(len(points)), np.zeros(points.shape))]
        while stack:
            node, indices, offsets = stack.pop()
            axis, child = self.axis[node], self.child[node]
            if child < 0:
                yield node, indices
                continue
            split_offset = points[indices, axis] - self.cut[node]
            far_offsets = offsets.copy()
            far_offsets[:, axis] = split_offset
            crosses_split = np.linalg.norm(far_offsets, axis=1) < radii[indices]
            for side, inside in enumerate([split_offset <= 0, split_offset > 0]):
                if len(selected := np.flatnonzero(inside | crosses_split)):
                    child_offsets = offsets[selected]
                    child_offsets[:, axis] = np.where(
                        inside, offsets[:, axis], split_offset
                    )[selected]
                    stack.append((child + side, indices[selected], child_offsets))


def _nearest_pairs(
    seekers: pd.DataFrame, residents: pd.DataFrame, k: int, radii: np.ndarray
) -> pd.DataFrame:
    """Return the ``k`` nearest reference points (``residents``) per query point (``seekers``).

    The result is indexed by query row number. Only leaves within the query's radius are searched;
    if they hold fewer than ``k`` points, the remaining rows have an infinite distance.
    """
    residents = residents.sort_values("id_track")
    queries = seekers[_FEATURE_COLUMNS].to_numpy()
    references = residents[_FEATURE_COLUMNS].to_numpy()
    tree = Cells.from_points(references, TRACKS_PER_LEAF)
    leaf_ids = tree.home(references)

    neighbours = np.zeros((len(queries), k), int)
    distances = np.full((len(queries), k), np.inf)
    for leaf, rows in sorted(tree.near(queries, radii)):
        leaf_indices = np.flatnonzero(leaf_ids == leaf)
        leaf_points = references[leaf_indices]
        box_offsets = queries[rows] - queries[rows].clip(
            leaf_points.min(axis=0), leaf_points.max(axis=0)
        )
        rows = rows[np.linalg.norm(box_offsets, axis=1) <= radii[rows]]
        distance_scores = (leaf_points**2).sum(axis=1) / 2 - queries[
            rows
        ] @ leaf_points.T
        candidates = leaf_indices[
            np.argpartition(distance_scores, min(k, len(leaf_points)) - 1)[:, :k]
        ]
        exact_distances = np.linalg.norm(
            queries[rows, None] - references[candidates], axis=2
        )
        merged_distances = np.hstack([distances[rows], exact_distances])
        top_k = np.argsort(merged_distances, kind="stable")[:, :k]
        neighbours[rows] = np.take_along_axis(
            np.hstack([neighbours[rows], candidates]), top_k, axis=1
        )
        distances[rows] = np.take_along_axis(merged_distances, top_k, axis=1)

    query_indices = np.repeat(np.arange(len(queries)), k)
    pairs = {
        "id_track": seekers["id_track"].to_numpy()[query_indices],
        "neighbour_id": residents["id_track"].to_numpy()[neighbours.ravel()],
        "distance": distances.ravel(),
    }
    return pd.DataFrame(pairs, index=query_indices)


def _assign_home_cells(points: DataFrame, cells: Cells) -> DataFrame:
    @F.pandas_udf("bigint")
    def find_cell(features: pd.DataFrame) -> pd.Series:
        return pd.Series(cells.home(features.to_numpy()))

    return points.withColumn("cell", find_cell(F.struct(*_FEATURE_COLUMNS)))


def _build_cells(points: DataFrame, tracks_per_cell: int) -> Cells:
    """Split oversized cells in one pass per tree level, collecting only the split points."""
    split_candidates = [
        f"""struct(max({name}) > min({name}) as can_cut, var_pop({name}) as spread, {axis} as axis,
            coalesce(nullif(approx_percentile({name}, 0.5, 100), max({name})), min({name}))
                as cut)"""
        for axis, name in enumerate(_FEATURE_COLUMNS)
    ]
    best_split = F.expr(f"greatest({', '.join(split_candidates)}) as widest")
    leaf = (0, 0.0, -1)
    nodes = [leaf]
    while True:
        cells = Cells(*map(np.array, zip(*nodes)))
        cell_stats = (
            _assign_home_cells(points, cells)
            .groupBy("cell")
            .agg(F.count("*").alias("n_tracks"), best_split)
        )
        oversized = cell_stats.where(
            (F.col("n_tracks") > tracks_per_cell) & F.col("widest.can_cut")
        )
        if not (
            splits := sorted(
                oversized.select("cell", "widest.axis", "widest.cut").collect()
            )
        ):
            return cells
        for cell, axis, threshold in splits:
            nodes[cell] = (axis, threshold, len(nodes))
            nodes += [leaf, leaf]


def _replicate_to_nearby_cells(assigned_points: DataFrame, cells: Cells) -> DataFrame:
    """Emit each track once per other cell within its radius, with ``cell`` set to that cell."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.column_stack(
                [batch[name].to_numpy() for name in _FEATURE_COLUMNS]
            )
            home_cells = batch["cell"].to_numpy()
            tracks = batch.drop_columns("cell")
            for cell, rows in cells.near(features, batch["radius"].to_numpy()):
                if len(rows := rows[home_cells[rows] != cell]):
                    yield tracks.take(rows).append_column(
                        "cell", np.full(len(rows), cell)
                    )

    tracks = assigned_points.select("id_track", "radius", *_FEATURE_COLUMNS, "cell")
    return tracks.mapInArrow(replicate, tracks.schema)


def _salt_cells(
    queries: DataFrame, assigned_points: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each cell's queries into batches of up to about ``size``; copy its tracks per batch."""
    salt_counts = queries.groupBy("cell").agg(
        F.ceil(F.count("*") / size).alias("n_parties")
    )
    # Safe to broadcast: with one row per cell, it is no larger than the tree sent to every task.
    salt_counts = F.broadcast(materialize(salt_counts))
    salted_queries = queries.join(salt_counts, "cell").selectExpr(
        "cell",
        "pmod(xxhash64(id_track), n_parties) as party",
        "id_track",
        "radius",
        *_FEATURE_COLUMNS,
    )
    salted_references = assigned_points.join(salt_counts, "cell").selectExpr(
        "cell",
        "explode(sequence(0L, n_parties - 1)) as party",
        "id_track",
        *_FEATURE_COLUMNS,
    )
    return salted_queries, salted_references


def _find_candidate_pairs(points: DataFrame, k: int, tracks_per_cell: int) -> DataFrame:
    """Return candidate pairs that cover each point's ``k`` nearest neighbours, including itself."""
    cells = _build_cells(points, tracks_per_cell)

    def search_within_cell(residents: pd.DataFrame) -> pd.DataFrame:
        # The first pass searches only each track's own leaf and sets the radius for the second.
        radii = np.zeros(len(residents))
        for _ in range(2):
            pairs = _nearest_pairs(residents, residents, k, radii)
            radii = pairs["distance"].to_numpy()[k - 1 :: k]
        valid_pairs = pairs[pairs["distance"] < np.inf]
        return pd.concat([valid_pairs.assign(cell=-1), residents.assign(radius=radii)])

    def search_nearby_cell(
        queries: pd.DataFrame, residents: pd.DataFrame
    ) -> pd.DataFrame:
        if queries.empty or residents.empty:
            return pd.DataFrame()
        radii = queries["radius"].to_numpy()
        pairs = _nearest_pairs(queries, residents, k, radii)
        return pairs[pairs["distance"].to_numpy() < radii[pairs.index]]

    output_schema = f"{_PAIRS_SCHEMA}, cell bigint, radius double, {', '.join(f'{name} double' for name in _FEATURE_COLUMNS)}"
    by_cell = _assign_home_cells(points, cells).groupBy("cell")
    within_cell_results = materialize(
        by_cell.applyInPandas(search_within_cell, output_schema)
    )
    assigned_points = within_cell_results.where("cell >= 0")
    salted = _salt_cells(
        _replicate_to_nearby_cells(assigned_points, cells),
        assigned_points,
        VISITOR_BATCH_SIZE_IN_CELLS * tracks_per_cell,
    )
    query_groups, reference_groups = (side.groupBy("cell", "party") for side in salted)
    cross_cell_pairs = query_groups.cogroup(reference_groups).applyInPandas(
        search_nearby_cell, _PAIRS_SCHEMA
    )
    return (
        within_cell_results.where("cell < 0")
        .select(cross_cell_pairs.columns)
        .union(cross_cell_pairs)
    )


def find_similar_tracks(
    track_features: DataFrame, k: int = 5, tracks_per_cell: int = TRACKS_PER_CELL
) -> DataFrame:
    """Return each track's ``k`` nearest others as id_track, neighbour_rank, neighbour_id, distance.

    Tracks with identical features cannot be split across cells, so only the first ``k + 1`` are
    searched. These also provide all the neighbours needed for the remaining duplicates.
    """
    points = get_feature_points(track_features)
    search_points = materialize(
        top_per_group(points, _FEATURE_COLUMNS, ["id_track"], k + 1, "copy_no")
    )
    candidate_pairs = _find_candidate_pairs(
        search_points.drop("copy_no"), k + 1, tracks_per_cell
    )

    capped_groups = search_points.where(F.col("copy_no") > k).selectExpr(
        *_FEATURE_COLUMNS, "id_track as last_id"
    )
    representatives = search_points.withColumnRenamed("id_track", "neighbour_id").join(
        capped_groups, _FEATURE_COLUMNS
    )
    duplicate_pairs = lookup_join(points, representatives, _FEATURE_COLUMNS).where(
        "id_track > last_id"
    )
    pairs = candidate_pairs.union(
        duplicate_pairs.select("id_track", "neighbour_id", F.lit(0.0))
    )

    non_self_pairs = pairs.where("id_track != neighbour_id")
    nearest = top_per_group(
        non_self_pairs, ["id_track"], ["distance", "neighbour_id"], k, "neighbour_rank"
    )
    return nearest.select("id_track", "neighbour_rank", "neighbour_id", "distance")
