"""Connected components by iterative graph contraction.

In each iteration, every task computes the components of its local edges, each node picks the
representative with the lowest random rank proposed by any task, and the edges are rewritten
between representatives. The resulting self-loops are dropped, so the graph shrinks by at least a
constant factor per iteration, even on long chains (Boegeholz, Brand and Todor, ICDE 2020;
Lacki et al., 2018).
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.operators.joins import lookup_join
from trackpulse.session import materialize_table, register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of Arrow batches of edges that a task buffers in memory.
BATCHES_PER_STEP = 100

# More edges per task means fewer iterations.
EDGES_PER_TASK = 1_000_000


def min_connected_nodes(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's component, for nodes indexed from 0."""
    root = np.arange(n_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _propose_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_STEP)):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("src", "dst") for batch in chunk]
        )
        ranks = np.concatenate(
            [batch[column] for column in ("src_rank", "dst_rank") for batch in chunk]
        )
        encoded = endpoints.dictionary_encode()
        codes = encoded.indices.to_numpy()
        node_ranks = np.empty(len(encoded.dictionary), np.int64)
        node_ranks[codes] = ranks

        rank_order = np.argsort(node_ranks)
        root = min_connected_nodes(
            *np.split(np.argsort(rank_order)[codes], 2), len(rank_order)
        )
        nodes = encoded.dictionary.take(rank_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "leader": nodes.take(root),
                "rank": node_ranks[rank_order][root],
            }
        )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    ranks = [
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_rank")
        for endpoint in ("src", "dst")
    ]
    ranked = edges.select("src", "dst", *ranks)
    node_type = edges.schema["src"].dataType.simpleString()
    proposals = ranked.mapInArrow(
        _propose_representatives, f"node {node_type}, leader {node_type}, rank bigint"
    )
    return proposals.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        joined = lookup_join(
            edges, representatives.withColumnRenamed("node", endpoint), endpoint
        )
        edges = joined.withColumn(endpoint, F.col("leader")).drop("leader")
    return _deduplicate_edges(edges)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = [
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
    ]
    return edges.filter("src != dst").select(*ordered).distinct()


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for each node that has an edge to another node.

    Node ids may be strings or numbers. A component's id is that of an arbitrary member node.
    """
    edges = materialize_table(_deduplicate_edges(edges))
    mappings = []
    while n_edges := edges.count():
        coalesced = edges.coalesce(math.ceil(n_edges / links_per_task))
        mappings.append(
            materialize_table(_choose_representatives(coalesced, seed=len(mappings)))
        )
        edges = materialize_table(_contract_edges(edges, mappings[-1]))

    # Unwind the contractions in reverse order; each node inherits its representative's component.
    components = (mappings.pop() if mappings else edges).toDF("node", "component")
    for representatives in reversed(mappings):
        joined = lookup_join(
            representatives, components.toDF("leader", "component"), "leader", "left"
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components
