"""Weighted PageRank on a graph defined by group memberships, where each group is a clique.

Edges are never materialized. Each iteration sums the contributions per group and subtracts each
member's own, so the cost is linear in the number of memberships.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.operators.joins import lookup_join
from trackpulse.session import create_iterative_session, materialize, materialize_table

# Nodes in more groups than this are salted across several join keys to limit skew.
GROUPS_PER_KEY = 50_000

# Iterations per Spark plan before the scores are checkpointed and tested for convergence.
STEPS_PER_CHECKPOINT = 5
MAX_CHECKPOINTS = 200


def _chebyshev_step(
    state: DataFrame, memberships: DataFrame, damping: float
) -> DataFrame:
    """Run one iteration of the Chebyshev semi-iterative method (Golub and Varga, 1961).

    Momentum is a column rather than a literal so that all iterations reuse the generated code.
    """
    salted = state.selectExpr("*", "explode(sequence(0L, n_keys - 1)) as key_no")
    joined = memberships.join(salted.hint("shuffle_hash"), ["no", "key_no"])
    with_group_sums = joined.selectExpr(
        "*", "sum(score * share) over (partition by group_id) as pool"
    )
    state_columns = ("n_keys", "score", "previous", "momentum")
    aggregated = with_group_sums.groupBy("no").agg(
        F.expr(f"1 - {damping}D + {damping}D * sum(pool - score * share) as target"),
        *[F.expr(f"max({name}) as {name}") for name in state_columns],
    )
    return aggregated.selectExpr(
        "no",
        "n_keys",
        "previous + coalesce(momentum, 1) * (target - previous) as score",
        "score as previous",
        f"1 / (1 - coalesce(momentum, 2) * {damping**2 / 4}D) as momentum",
        "abs(target - score) / greatest(abs(target), 1) as residual",
    )


def pagerank(
    members: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each ``node``'s ``score`` from ``(node, group_id, weight)`` rows; scores have mean 1.

    Every group must have at least two members and fit in one task. Edges are undirected, so the
    spectrum is real, which allows Chebyshev acceleration: at the default damping, the error
    shrinks by a factor of 0.56 per iteration rather than 0.85.
    """
    with_group_sizes = members.selectExpr(
        "*", "count(*) over (partition by group_id) as n_members"
    )
    nodes = with_group_sizes.groupBy("node").agg(
        F.expr("sum(weight * (n_members - 1)) as strength"),
        F.ceil(F.count("*") / GROUPS_PER_KEY).alias("n_keys"),
    )
    nodes = materialize_table(nodes.withColumn("no", F.monotonically_increasing_id()))
    iterative_session = create_iterative_session(members.sparkSession, members.count())
    memberships = lookup_join(members, nodes, "node").selectExpr(
        "no",
        "pmod(xxhash64(group_id), n_keys) as key_no",
        "group_id",
        "weight / strength as share",
    )
    # Partition by the join key once, so the join does not reshuffle memberships every iteration.
    memberships = materialize(
        materialize_table(memberships, iterative_session).repartition("no", "key_no")
    )

    initial_state = nodes.selectExpr(
        "no", "n_keys", "1D score", "1D previous", "double(null) momentum"
    )
    state = materialize_table(initial_state, iterative_session)
    for _ in range(MAX_CHECKPOINTS):
        for _ in range(STEPS_PER_CHECKPOINT):
            state = _chebyshev_step(state, memberships, damping)
        state = materialize(state)
        if state.filter(F.col("residual") > tolerance).isEmpty():
            scores = materialize_table(
                state.select("no", "score"), members.sparkSession
            )
            return nodes.join(scores, "no").select("node", "score")
    raise RuntimeError(f"PageRank did not settle to within {tolerance}")
