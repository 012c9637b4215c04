"""Spark session configuration and shared scratch storage for intermediate results."""

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from trackpulse.sources.files import Folder

# Defaults that the queries are tuned for. Values set explicitly on the session take precedence.
TUNED_SETTINGS = {
    # Split skewed join partitions, even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Push per-group top-k limits below the shuffle, even for large k.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    # Text processing is CPU-intensive, so even small shuffles benefit from multiple cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Keep Arrow batches of long texts small, since an executor buffers several per task.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Write timestamps in a format that supports Parquet predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Store streaming state on disk in RocksDB, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_TUNED_FLAG_KEY = "spark.trackpulse.tuned"

# Static settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Target number of narrow rows per task in each step of an iterative algorithm.
ROWS_PER_LOOP_TASK = 500_000

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def build_session(
    app_name: str = "trackpulse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the tuned defaults to an existing session and set its time zone to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(_TUNED_FLAG_KEY, None) is None:
        for key, value in TUNED_SETTINGS.items():
            spark.conf.set(key, spark.conf.get(key, value))
        spark.conf.set(_TUNED_FLAG_KEY, "true")
    return spark


def create_iterative_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """Clone the session for iterative algorithms over a known number of rows without key skew.

    Shuffle partitions are sized to ``n_rows``. AQE is disabled because it would re-plan after
    every shuffle and make checkpoints lose their output partitioning. ``spark`` is not modified.
    """
    session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(
            max(1, math.ceil(n_rows / ROWS_PER_LOOP_TASK))
        ),
    }
    for key, value in (inherited_conf | overrides).items():
        session.conf.set(key, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="trackpulse-"))
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return (
        f"{_scratch_folder.get() or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope the block's scratch paths to a temporary directory that is deleted on success."""
    with Folder(spark, shared_folder(spark)).work_folder() as temp_dir:
        token = _scratch_folder.set(temp_dir.location)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(
    df: DataFrame, reader_session: SparkSession | None = None
) -> DataFrame:
    """Materialize ``df`` as a Parquet table so that the optimizer has accurate size statistics.

    A checkpoint, as used by ``materialize``, inherits its plan's size estimate, which every join
    multiplies. This prevents small results from being broadcast, and in a loop the estimate soon
    grows to millions of digits. The table is read back with ``reader_session`` if given, otherwise
    with the session of ``df``.
    """
    location = scratch_location(df.sparkSession, "table")
    df.write.parquet(location)
    return (reader_session or df.sparkSession).read.schema(df.schema).parquet(location)


def compute_and_materialize(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize ``compute()`` as a Parquet table and delete its intermediate scratch tables."""
    location = scratch_location(spark, "table")
    with passing_scratch(spark):
        df = compute()
        df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without a scan. For a table, this is its file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
