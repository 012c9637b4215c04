"""Communities of high modularity, by moving nodes and merging communities in turn.

This is the scheme of Blondel et al. (2008), with all nodes choosing at once. Moves that are good
alone can be bad together, so a step counts only if modularity rises; otherwise fewer nodes try.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trackpulse.operators.joins import lookup_join
from trackpulse.session import materialize_table

_RANDOM_DRAW_RANGE = 1 << 40


class _MoveCandidates(NamedTuple):
    """A grouping with each node's ``wish``, and the node that would gain most by following it."""

    members: DataFrame
    modularity: float
    n_restless: int
    keenest: object


def _find_best_moves(
    links: DataFrame, members: DataFrame, total: float, resolution: float
) -> _MoveCandidates:
    """Find for each node the community in which it adds most to modularity. Ties keep it in place.

    Every node has a link to itself, if only of weight zero, so its own community is a candidate.
    Links carry the ``strength`` of their source, so the candidates need no join with the members.
    """
    labels = members.selectExpr("node as dst", "community as wish")
    pulls = (
        lookup_join(links, labels, "dst")
        .groupBy(F.col("src").alias("node"), "strength", "wish")
        .agg(
            F.expr("sum(if(src = dst, 0, weight)) as pull"),
            F.sum("weight").alias("linked"),
            F.expr("any(src = dst) as stays"),
        )
    )
    volumes = members.groupBy("community").sum("strength").toDF("wish", "volume")
    options = lookup_join(pulls, volumes, "wish")

    stays = F.col("stays")
    by_chance = resolution * F.col("strength") / total
    gain = F.col("pull") - by_chance * (
        F.col("volume") - stays.cast("int") * F.col("strength")
    )
    judged = options.groupBy("node", "strength").agg(
        F.max(F.when(stays, F.col("wish"))).alias("community"),
        F.max(F.struct(gain.alias("gain"), stays, "wish")).alias("best"),
        F.max(F.when(stays, gain)).alias("own_gain"),
        F.max(F.when(stays, F.col("linked") - by_chance * F.col("volume"))).alias(
            "surplus"
        ),
    )
    # The totals are taken while the table is written, which spares every step a second job.
    totals = Observation()
    observed = judged.observe(
        totals,
        F.sum("surplus").alias("surplus"),
        F.expr("count_if(best.wish != community) as n_restless"),
        F.expr("max_by(node, struct(best.gain - own_gain, node)) as keenest"),
    )
    wishing = materialize_table(
        observed.select("node", "strength", "community", "best.wish")
    )
    found = totals.get
    return _MoveCandidates(
        wishing, found["surplus"] / total, found["n_restless"], found["keenest"]
    )


def _run_local_moves(
    links: DataFrame,
    members: DataFrame,
    total: float,
    resolution: float,
    min_rise: float,
) -> tuple[DataFrame, bool]:
    """Move nodes until no single move raises modularity. Also tells whether any has moved."""
    first = state = _find_best_moves(links, members, total, resolution)
    share = 1.0
    for step in count():
        if not state.n_restless:
            break
        # Two nodes that want each other's place would only swap, so one direction is favoured.
        forwards = F.xxhash64("wish", F.lit(step)) > F.xxhash64(
            "community", F.lit(step)
        )
        lot = (
            F.pmod(F.xxhash64("node", F.lit(step)), F.lit(_RANDOM_DRAW_RANGE))
            / _RANDOM_DRAW_RANGE
        )
        drawn = lot < F.when(forwards, share).otherwise(share / 2)
        moves = drawn | (F.col("node") == F.lit(state.keenest))
        community = (
            F.when(moves, F.col("wish"))
            .otherwise(F.col("community"))
            .alias("community")
        )
        moved = state.members.select("node", "strength", community)
        trial = _find_best_moves(links, moved, total, resolution)
        if trial.modularity > state.modularity + min_rise:
            state, share = trial, min(1.0, 2 * max(share, 1 / state.n_restless))
        elif share:
            share = share / 4 if share * state.n_restless > 4 else 0.0
        else:
            break
    return state.members.select("node", "strength", "community"), state is not first


def _initialize_graph(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The links with the strength of their source, and each node as a community by itself."""
    nodes = links.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    members = materialize_table(nodes.withColumn("community", F.col("node")))
    looped = links.union(members.selectExpr("node", "node", "0"))
    weighed = lookup_join(looped, members.selectExpr("node as src", "strength"), "src")
    return materialize_table(weighed), members


def _aggregate_by_community(links: DataFrame, members: DataFrame) -> DataFrame:
    for end in ("src", "dst"):
        joined = lookup_join(
            links, members.selectExpr(f"node as {end}", "community"), end
        )
        links = joined.withColumn(end, F.col("community")).drop("community")
    return materialize_table(
        links.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )


def find_communities(
    pairs: DataFrame, resolution: float = 1.0, min_rise: float = 1e-7
) -> DataFrame:
    """``node`` and ``community`` for each node of the undirected pairs ``(src, dst, weight)``.

    The search ends when neither moving a node nor merging two communities raises modularity by
    more than ``min_rise``. A higher ``resolution`` gives smaller communities. With whole weights,
    the result does not depend on how the rows are partitioned.
    """
    directions = "array(struct(src, dst), struct(dst as src, src as dst))"
    directed = materialize_table(pairs.selectExpr(f"inline({directions})", "weight"))
    links, members = _initialize_graph(directed)
    total = members.agg(F.sum("strength")).first()[0]

    while total:
        members, _ = _run_local_moves(links, members, total, resolution, min_rise)
        coarse = _initialize_graph(_aggregate_by_community(links, members))
        merges, has_merged = _run_local_moves(*coarse, total, resolution, min_rise)
        if not has_merged:
            break
        targets = merges.select("node", "community").toDF("community", "target")
        merged = lookup_join(members, targets, "community")
        members = materialize_table(
            merged.selectExpr("node", "strength", "target as community")
        )
    return members.select("node", "community")
