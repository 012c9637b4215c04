"""The persisted plays table, keyed by post ID."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.schemas import PLAYS_SCHEMA
from trackpulse.sources.keyed_table import KeyedTable, TableLayout

# The shard number is the post ID with this many low bits dropped. IDs increase by 2**22 per
# millisecond, so the widest shard spans about three days and the narrowest about 15 minutes.
# Sharding by key instead of date keeps a post in the same shard if its time is null or changes.
MAX_SHARD_BITS = 50
MIN_SHARD_BITS = 42
ROWS_PER_SHARD = 5_000_000


def post_layout(schema: str, shard_bits: int = MAX_SHARD_BITS) -> TableLayout:
    """Return the layout for a table keyed and sharded by post ID."""
    return TableLayout(schema, ["id_tweet"], f"shiftright(id_tweet, {shard_bits})")


def shard_bits_for(posts_df: DataFrame) -> int:
    """Estimate the shard width, in bits, that gives about ``ROWS_PER_SHARD`` posts per shard."""
    id_col = F.col("id_tweet")
    row_count, min_id, max_id = posts_df.agg(
        F.count(id_col), F.min(id_col), F.max(id_col)
    ).first()
    if row_count <= ROWS_PER_SHARD:
        return MAX_SHARD_BITS
    bits = math.ceil(math.log2((max_id - min_id + 1) * ROWS_PER_SHARD / row_count))
    return min(max(bits, MIN_SHARD_BITS), MAX_SHARD_BITS)


def create_plays(
    spark: SparkSession,
    location: str,
    reset: bool = False,
    shard_bits: int = MAX_SHARD_BITS,
) -> KeyedTable:
    """Create the plays table if it does not exist, and truncate it if ``reset`` is true."""
    table = KeyedTable.create(spark, location, post_layout(PLAYS_SCHEMA, shard_bits))
    if reset:
        table.clear()
    return table


def get_or_create_plays_table(posts_df: DataFrame, location: str) -> KeyedTable:
    """Open the table for writing, creating it with shards sized for ``posts_df`` if needed."""
    try:
        return KeyedTable.for_writing(posts_df.sparkSession, location)
    except FileNotFoundError:
        return create_plays(
            posts_df.sparkSession, location, shard_bits=shard_bits_for(posts_df)
        )


def import_plays(plays_df: DataFrame, location: str) -> KeyedTable:
    """Bulk load plays into an empty table, creating it with shards sized for them if needed."""
    table = get_or_create_plays_table(plays_df, location)
    if not table.read().isEmpty():
        raise ValueError(f"the table at {location} already holds plays")
    table.append(plays_df)
    return table


def scan_plays(spark: SparkSession, location: str) -> DataFrame:
    """Read all stored plays."""
    return KeyedTable(spark, location).read()
