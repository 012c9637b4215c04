"""Skew-safe ranking, row numbering and deduplication that keep large groups off a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.session import materialize

Order = Sequence[Column | str]

PARTITION_ID_COLUMN = "_range_no"
PARTITION_OFFSET_COLUMN = "_place_in_range"

# monotonically_increasing_id stores the row offset within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each input task shuffles at most ``k``
    rows per group, regardless of the group's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order, 1, "_place").drop("_place")


def dedupe_by_key(df: DataFrame, key: str, *version_cols: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``version_cols``.

    Without version columns, rows are ordered by all columns so that reruns are deterministic.
    """
    order = [F.desc(name) for name in version_cols or df.columns]
    return first_per_group(df, [key], order)


def rank_top_n(df: DataFrame, order: Order, n: int, rank_col: str) -> DataFrame:
    """Return the global top ``n`` rows, numbered from 1. Only those are ranked in a single task."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )


def sort_into_range_partitions(df: DataFrame, order: Order) -> DataFrame:
    """Sort into balanced range partitions, adding each row's partition id and 0-based offset.

    Partition boundaries come from a random sample, so the result is materialized: every
    consumer, and every retry after an executor loss, sees the same partitions.
    """
    partitioned = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias(PARTITION_ID_COLUMN),
        F.monotonically_increasing_id()
        .bitwiseAND(_ROW_OFFSET_MASK)
        .alias(PARTITION_OFFSET_COLUMN),
    )
    return materialize(partitioned)


def with_global_row_number(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Number all rows from 1 in the given order. Only one count per partition is collected."""
    partitioned = sort_into_range_partitions(df, order)
    sizes = dict(partitioned.groupBy(PARTITION_ID_COLUMN).count().collect())
    starts = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    start = F.expr(
        f"array({', '.join(f'{start}L' for start in starts)})[{PARTITION_ID_COLUMN}]"
    )
    return partitioned.withColumn(
        output_col, start + F.col(PARTITION_OFFSET_COLUMN)
    ).drop(PARTITION_ID_COLUMN, PARTITION_OFFSET_COLUMN)


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    value_col: str,
    output_col: str,
    total: str,
) -> DataFrame:
    """Add the inclusive running sum of ``value_col``, and the group total in column ``total``.

    Scales to groups of any size: each range partition is summed independently, then offset by
    the sums of the preceding partitions.
    """
    partitioned = sort_into_range_partitions(df, [*group_cols, *order])
    partition_keys = [*group_cols, PARTITION_ID_COLUMN]
    group_window = Window.partitionBy(*group_cols)
    partial_sums = partitioned.groupBy(*partition_keys).agg(
        F.sum(value_col).alias("_sum")
    )
    offsets = partial_sums.select(
        *partition_keys,
        (
            F.sum("_sum").over(group_window.orderBy(PARTITION_ID_COLUMN))
            - F.col("_sum")
        ).alias("_carried"),
        F.sum("_sum").over(group_window).alias(total),
    )
    partition_window = Window.partitionBy(*partition_keys).orderBy(
        PARTITION_OFFSET_COLUMN
    )
    return (
        partitioned.withColumn("_inside", F.sum(value_col).over(partition_window))
        .join(offsets, partition_keys)
        .select(
            *df.columns, (F.col("_carried") + F.col("_inside")).alias(output_col), total
        )
    )
