"""Batch history: an archive partitioned by ``batch_id``, which is the batch's run time.

Old batches of plays can be compacted into a snapshot. Snapshots are stored in ``_snapshots``, and
the batches they replace are moved to ``_retired``, which readers ignore. Nothing is ever deleted
from either directory.
"""

import json
import uuid
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackpulse.operators.ranking import dedupe_by_key
from trackpulse.schemas import PLAY_COLUMNS, PLAYS_SCHEMA
from trackpulse.sources.files import Folder
from trackpulse.sources.tables import cluster_by

# Supported history schemas: raw staged records, plays, or plays numbered in write order.
RECORDS_SCHEMA = "file_name string, line_no int, csv_text string"
NUMBERED_PLAYS_SCHEMA = f"row_id bigint, {PLAYS_SCHEMA}"
_SUPPORTED_SCHEMAS = (RECORDS_SCHEMA, NUMBERED_PLAYS_SCHEMA, PLAYS_SCHEMA)

_BATCH_PREFIX = "batch_id="
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _Snapshot(NamedTuple):
    """A committed snapshot's manifest: sequence number, directory name and compacted partitions."""

    number: int
    name: str
    folded: list[str]


def _overwrite_batch_partitions(df: DataFrame, history: str) -> None:
    writer = df.write.partitionBy("batch_id").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(history)


def archive_batches(df: DataFrame, history: str) -> None:
    """Archive rows by ``batch_id``, overwriting only the partitions present in ``df``."""
    _overwrite_batch_partitions(cluster_by(df, "batch_id", df.columns), history)


def archive_batch(batch_df: DataFrame, history: str, batch_id: str) -> None:
    """Archive a single batch under ``batch_id``, overwriting that partition if it exists."""
    _overwrite_batch_partitions(
        batch_df.withColumn("batch_id", F.lit(batch_id)), history
    )


def _parse_batch_id(folder_name: str) -> str:
    value = folder_name.removeprefix(_BATCH_PREFIX)
    return "" if value == _DEFAULT_PARTITION else unquote(value)


def _latest_snapshot(history: Folder) -> _Snapshot | None:
    snapshots_dir = history.child("_snapshots")
    manifests = [name for name in snapshots_dir.names() if name.endswith(".json")]
    return (
        _Snapshot(**json.loads(snapshots_dir.read_text(manifests[-1])))
        if manifests
        else None
    )


def _list_unretired_batches(history: Folder, snapshot: _Snapshot) -> list[str]:
    """List the compacted partitions that an interrupted run did not move to ``_retired``."""
    retired = history.child(f"_retired/{snapshot.name}").names()
    return sorted(
        set(snapshot.folded).intersection(history.names()).difference(retired)
    )


def _retire_compacted_batches(history: Folder, snapshot: _Snapshot) -> None:
    for name in _list_unretired_batches(history, snapshot):
        history.move(name, history.child(f"_retired/{snapshot.name}"))


def detect_history_schema(spark: SparkSession, history: str) -> str:
    """Return the supported schema that a history matches, or raise if there is none.

    An empty history defaults to ``PLAYS_SCHEMA``.
    """
    folder = Folder(spark, history)
    if not folder.has("."):
        raise FileNotFoundError(f"there is no history at {history}")
    names = [name for name in folder.names() if not name.startswith(("_", "."))]
    if all(name.startswith(_BATCH_PREFIX) for name in names):
        if snapshot := _latest_snapshot(folder):
            names.append(f"_snapshots/{snapshot.name}")
        if not names:
            return PLAYS_SCHEMA
        if any(file.endswith(".parquet") for file in folder.child(names[-1]).names()):
            actual_dtypes = spark.read.parquet(
                f"{history}/{names[-1]}" if snapshot else history
            ).dtypes
            for schema in _SUPPORTED_SCHEMAS:
                fields = StructType.fromDDL(schema)
                if all(
                    (field.name, field.dataType.simpleString()) in actual_dtypes
                    for field in fields
                ):
                    return schema
    raise ValueError(f"{history} is a history neither of plays nor of staged records")


def read_compacted(
    spark: SparkSession, history: str, schema: str = PLAYS_SCHEMA
) -> DataFrame:
    """Read the same rows as ``read_history``, plus ``in_snapshot`` and ``n_writes``.

    ``n_writes`` is the number of original writes that each row represents.
    """
    folder = Folder(spark, history)
    partitioned_schema = f"{schema}, batch_id string"
    # An empty-string partition value is read back as null.
    batches_df = (
        spark.read.schema(partitioned_schema).parquet(history).fillna("", ["batch_id"])
    )
    batches_df = batches_df.selectExpr("*", "false as in_snapshot", "1L as n_writes")
    if not (snapshot := _latest_snapshot(folder)):
        return batches_df
    is_compacted = F.col("batch_id").isin(
        [_parse_batch_id(name) for name in _list_unretired_batches(folder, snapshot)]
    )
    snapshot_df = spark.read.schema(batches_df.schema).parquet(
        f"{history}/_snapshots/{snapshot.name}"
    )
    return batches_df.filter(~is_compacted).union(snapshot_df)


def read_history(
    spark: SparkSession, history: str, schema: str = PLAYS_SCHEMA
) -> DataFrame:
    """Read the archived rows with their ``batch_id``. Filtering on it prunes partitions."""
    return read_compacted(spark, history, schema).drop("in_snapshot", "n_writes")


def compact_history(spark: SparkSession, history: str, cutoff: str) -> None:
    """Compact batches with an ID below ``cutoff``, and any previous snapshot, into a new snapshot.

    The snapshot keeps the latest write of each post with its original batch ID. Writing the
    manifest commits the snapshot, and batches are retired only after that, so an interrupted run
    is safe to retry.
    """
    schema = detect_history_schema(spark, history)
    folder = Folder(spark, history)
    if schema == RECORDS_SCHEMA:
        raise ValueError("staged records are kept verbatim, and cannot be compacted")
    if previous_snapshot := _latest_snapshot(folder):
        _retire_compacted_batches(folder, previous_snapshot)
    old_partitions = [
        name
        for name in folder.names()
        if name.startswith(_BATCH_PREFIX) and _parse_batch_id(name) < cutoff
    ]
    if not old_partitions:
        return

    history_df = read_compacted(spark, history, schema)
    writes_df = history_df.filter(F.col("in_snapshot") | (F.col("batch_id") < cutoff))
    version_cols = (
        ["row_id"] if schema == NUMBERED_PLAYS_SCHEMA else ["batch_id", *PLAY_COLUMNS]
    )
    latest_df = dedupe_by_key(writes_df.drop("n_writes"), "id_tweet", *version_cols)
    counts_df = writes_df.groupBy("id_tweet").agg(F.sum("n_writes").alias("n_writes"))
    compacted_df = latest_df.join(counts_df, "id_tweet").withColumn(
        "in_snapshot", F.lit(True)
    )

    snapshot = _Snapshot(
        previous_snapshot.number + 1 if previous_snapshot else 1,
        uuid.uuid4().hex,
        old_partitions,
    )
    snapshots_dir = folder.child("_snapshots")
    compacted_df.write.parquet(f"{snapshots_dir.location}/{snapshot.name}")
    snapshots_dir.add_file(
        f"{snapshot.number:08d}.json", json.dumps(snapshot._asdict())
    )
    _retire_compacted_batches(folder, snapshot)
