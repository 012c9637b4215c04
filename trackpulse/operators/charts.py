"""Chart view: the top plays by a sort key, and their metric series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.arrays import any_of
from trackpulse.functions.display import short_label
from trackpulse.operators.data_table import SortKey, with_row_number, validate_names
from trackpulse.operators.ranking import top_per_group
from trackpulse.schemas import CHART_METRICS

SORT_KEYS = ("id_tweet", *CHART_METRICS)

# Hash buckets per chart row, used to compute the top-N prefilter thresholds.
_BUCKETS_PER_ROW = 8


def top_by_metric(
    view: DataFrame, by: str, n: int = 10, ascending: bool = False
) -> DataFrame:
    """Return the top ``n`` rows by post id or a chart metric, with a chart_rank column."""
    validate_names([by], SORT_KEYS, "sort key")
    top = with_row_number(view, [SortKey(by, ascending)], "chart_rank", last=n)
    return top.withColumn("chart_rank", F.col("chart_rank").cast("int"))


def latest_plays(view: DataFrame, n: int = 10) -> DataFrame:
    """Return the default chart: title, label and popularity of the latest plays."""
    return top_by_metric(view, "id_tweet", n).select(
        "chart_rank",
        "id_tweet",
        "name",
        short_label("name").alias("label"),
        "popularity",
    )


def metric_series(
    top_plays: DataFrame, bars: Sequence[str] = ("popularity",), line: str | None = None
) -> DataFrame:
    """Unpivot to one row per play and metric. ``line`` takes precedence over ``bars``."""
    series_kinds = dict.fromkeys(bars, "bar") | ({line: "line"} if line else {})
    validate_names(series_kinds, CHART_METRICS, "metric")
    if not series_kinds:
        raise ValueError("a chart needs a bar or a line")
    points = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(kind).alias("kind"),
            F.col(metric).cast("double").alias("metric_value"),
        )
        for metric, kind in series_kinds.items()
    ]
    labelled = top_plays.select(
        "chart_rank",
        "id_tweet",
        short_label("name").alias("label"),
        F.inline(F.array(*points)),
    )
    return labelled.select(
        "chart_rank", "metric", "id_tweet", "label", "kind", "metric_value"
    )


def metric_chart(
    view: DataFrame,
    by: str = "id_tweet",
    ascending: bool = False,
    n: int = 10,
    bars: Sequence[str] = ("popularity",),
    line: str | None = None,
) -> DataFrame:
    """Return the comparison chart: the selected series for the top ``n`` plays by a sort key."""
    return metric_series(top_by_metric(view, by, n, ascending), bars, line)


def _top_n_prefilters(view: DataFrame, n: int) -> dict[SortKey, Column]:
    """Build a predicate per ordering that keeps all of its top ``n`` rows and few others.

    Plays are hashed into a fixed number of buckets. If ``n`` buckets each contain a value that
    ranks at or ahead of a threshold, no row ranking behind that threshold can be in the top ``n``.
    """
    orderings = [
        SortKey(name, ascending) for name in SORT_KEYS for ascending in (True, False)
    ]
    aggregates = [
        F.min(name) if ascending else F.max(name) for name, ascending in orderings
    ]
    bucket = F.pmod(F.xxhash64("id_tweet"), F.lit(n * _BUCKETS_PER_ROW))
    bucket_stats = view.groupBy(bucket).agg(*aggregates).collect()

    predicates = {}
    for i, key in enumerate(orderings, start=1):
        extrema = [row[i] for row in bucket_stats if row[i] is not None]
        bounds = sorted(extrema, reverse=not key.ascending)
        value = F.col(key.column)
        if len(bounds) < n:
            predicates[key] = F.lit(True)
        else:
            predicates[key] = (
                value <= bounds[n - 1] if key.ascending else value >= bounds[n - 1]
            )
    return predicates


def top_by_every_metric(view: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` plays for every sort key in both directions, using only two scans."""
    prefilters = _top_n_prefilters(view, n)
    metric_cols = {name: F.col(name) for name in CHART_METRICS}
    entries = [
        F.struct(
            F.lit(name).alias("sort_key"),
            F.lit("asc" if ascending else "desc").alias("direction"),
            metric_cols.get(name, F.lit(None)).cast("double").alias("metric_value"),
            predicate.alias("within_reach"),
        )
        for (name, ascending), predicate in prefilters.items()
    ]
    candidates = (
        view.filter(any_of(prefilters.values()))
        .select("id_tweet", "name", F.inline(F.array(*entries)))
        .filter("within_reach")
    )
    is_ascending = F.col("direction") == "asc"
    value = F.col("metric_value")
    post_id = F.col("id_tweet")
    order = [
        F.when(is_ascending, value).otherwise(-value).asc_nulls_last(),
        F.when(is_ascending, post_id).otherwise(F.bitwise_not(post_id)),
    ]
    top = top_per_group(candidates, ["sort_key", "direction"], order, n, "chart_rank")
    return top.select(
        "sort_key", "direction", "chart_rank", "id_tweet", "name", "metric_value"
    )
