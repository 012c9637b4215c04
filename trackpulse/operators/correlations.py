"""Pairwise correlations between chart metrics, over the plays where both are non-null.

One ``corr`` per pair would need hundreds of aggregation buffer fields, too many for whole-stage
codegen. However, plays with the same *null pattern* (set of missing metrics) contribute to the
same pairs. It is therefore enough to compute sums centered on each pattern's means, then merge
the partial statistics for each pair (Chan, Golub and LeVeque, 1979). Eleven metrics have at most
2,048 null patterns.
"""

from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.schemas import CHART_METRICS
from trackpulse.session import materialize

_METRICS = sorted(CHART_METRICS)
_METRIC_PAIRS = list(combinations(_METRICS, 2))
_PAIR_COLUMNS = ["metric_a", "metric_b"]


def _stats_by_null_pattern(plays: DataFrame) -> DataFrame:
    """Compute each null pattern's row count, metric means, minima, maxima and co-moments."""
    null_bits = [f"if({name} is null, {1 << i}, 0)" for i, name in enumerate(_METRICS)]
    values = plays.selectExpr(
        f"{' + '.join(null_bits)} as pattern",
        *[f"double({name}) as {name}" for name in _METRICS],
    )
    agg_exprs = [
        f"{fn}({name}) as {fn}_{name}"
        for name in _METRICS
        for fn in ("avg", "min", "max")
    ]
    stats = materialize(
        values.groupBy("pattern").agg(F.count("*").alias("n"), *map(F.expr, agg_exprs))
    )
    deviations = values.join(F.broadcast(stats), "pattern").selectExpr(
        "pattern",
        *[f"coalesce({name} - avg_{name}, 0D) as {name}" for name in _METRICS],
    )
    products = [
        f"sum({a} * {b}) as {a}_{b}"
        for a, b in combinations_with_replacement(_METRICS, 2)
    ]
    return (
        deviations.groupBy("pattern").agg(*map(F.expr, products)).join(stats, "pattern")
    )


def _partial_stats_by_pair(pattern_stats: DataFrame) -> DataFrame:
    """Return one row per metric pair and null pattern in which both metrics are non-null."""

    def build_stats_struct(name: str) -> str:
        fields = f"avg_{name} as mean, min_{name} as low, max_{name} as high"
        return f"struct({fields}, {name}_{name} as squares) as {name}"

    pair_structs = [
        f"struct('{a}' as metric_a, '{b}' as metric_b, {a}_{b} as products, {a} as a, {b} as b)"
        for a, b in _METRIC_PAIRS
    ]
    return (
        pattern_stats.selectExpr("*", *map(build_stats_struct, _METRICS))
        .selectExpr("n", f"inline_outer(array({', '.join(pair_structs)}))")
        .filter("a.mean is not null and b.mean is not null")
    )


def metric_correlations(plays: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of chart metrics; null if either is constant."""
    n = F.col("n")
    pair_window = Window.partitionBy(*_PAIR_COLUMNS)

    def subtract_pooled_mean(mean: Column) -> Column:
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    # Rounding errors can give a constant metric a tiny variance, so compare min and max instead.
    both_vary = F.expr("min(a.low) < max(a.high) and min(b.low) < max(b.high)")
    pearson = F.try_divide(
        F.expr("sum(products + n * da * db)"),
        F.expr("sqrt(sum(a.squares + n * da * da) * sum(b.squares + n * db * db))"),
    )
    coefficients = (
        _partial_stats_by_pair(_stats_by_null_pattern(plays))
        .withColumns(
            {
                "da": subtract_pooled_mean(F.col("a.mean")),
                "db": subtract_pooled_mean(F.col("b.mean")),
            }
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum(n).alias("n_plays"), F.when(both_vary, pearson).alias("correlation"))
    )
    values_sql = ", ".join(map(str, _METRIC_PAIRS))
    all_pairs = plays.sparkSession.sql(
        f"values {values_sql} as pairs(metric_a, metric_b)"
    )
    return all_pairs.join(coefficients, _PAIR_COLUMNS, "left").fillna(0, ["n_plays"])
