"""Input tables, each stored as a Parquet file or directory under a common data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.schemas import TABLE_SCHEMAS
from trackpulse.session import configure

# Approximate micro-batch size when a stream is processing a backlog.
BYTES_PER_BATCH = 16 << 30

_WRITERS_PER_PARTITION = 4


def table_location(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(table_location(data_dir, name))
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, processing the oldest files first."""
    reader = configure(spark).readStream.option("maxBytesPerTrigger", bytes_per_batch)
    # A glob pattern lets the path be a single file, or a directory that does not exist yet.
    return reader.schema(TABLE_SCHEMAS[name]).parquet(
        table_location(data_dir, f"{{{name}}}")
    )


def cluster_by(
    df: DataFrame, partition_col: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Repartition rows so that each partition value is written to a few well-sized files.

    Salting on ``salt_cols`` gives every partition several write tasks, and the rebalance hint adds
    more for skewed partitions.
    """
    salt = F.pmod(F.xxhash64(*salt_cols), F.lit(_WRITERS_PER_PARTITION))
    return (
        df.withColumn("_salt", salt)
        .hint("rebalance", partition_col, "_salt")
        .drop("_salt")
    )
