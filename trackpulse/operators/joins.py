"""Join and union helpers shared by the other operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LEFT_ELEMENTS_PER_CHUNK = 100


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with few rows per key.

    No join hint is used because lookup tables grow with the data: Spark broadcasts the lookup
    if it is small, and otherwise splits skewed partitions across tasks. Skew join optimization
    requires both sides to come directly from a shuffle, but a lookup that was just grouped by
    the join key would reuse its partitioning. A no-op coalesce on the key forces a new shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    rekeyed_lookup = lookup.withColumns(
        {key: F.coalesce(key, key) for key in join_keys}
    )
    return df.join(rekeyed_lookup, join_keys, how)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def explode_pairs(
    df: DataFrame, array_col: str, left_col: str, right_col: str
) -> DataFrame:
    """Return one row per pair of elements in ``array_col``, with each pair in array order.

    Intended for arrays within a single record, such as a track's credits, where the pairs are
    the desired output. Elements are never paired across rows. Long arrays are split into chunks
    and repartitioned so that no single task generates all of their pairs.
    """
    other_cols = [name for name in df.columns if name != array_col]
    chunk_starts = F.sequence(
        F.lit(1),
        F.greatest(F.size(array_col), F.lit(1)),
        F.lit(_LEFT_ELEMENTS_PER_CHUNK),
    )
    chunked = df.withColumn("_start", F.explode(chunk_starts)).repartition(
        array_col, "_start"
    )
    left_elements = F.slice(array_col, F.col("_start"), _LEFT_ELEMENTS_PER_CHUNK)
    exploded = chunked.select("*", F.posexplode(left_elements).alias("_at", left_col))
    right_elements = F.slice(
        array_col, F.col("_start") + F.col("_at") + 1, F.size(array_col)
    )
    return exploded.select(
        *other_cols, left_col, F.explode(right_elements).alias(right_col)
    )
