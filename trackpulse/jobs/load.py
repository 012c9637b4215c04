"""Load staged and archived batches into the plays table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.functions.text import null_if_empty
from trackpulse.operators.plays import with_upsert_outcome
from trackpulse.operators.ranking import dedupe_by_key
from trackpulse.schemas import PLAY_COLUMNS, TABLE_SCHEMAS
from trackpulse.session import configure, materialize
from trackpulse.sources.batch_csv import parse_batch_lines
from trackpulse.sources.csv_records import read_csv_lines
from trackpulse.sources.history import (
    NUMBERED_PLAYS_SCHEMA,
    RECORDS_SCHEMA,
    archive_batches,
    detect_history_schema,
    read_history,
)
from trackpulse.sources.plays_table import get_or_create_plays_table


def _batch_id_from_path() -> Column:
    """Extract the batch id from a staged file's partition directory, or else from its file name."""
    partition_value = null_if_empty(
        F.regexp_extract("file_name", r"\Abatch_id=([^/]+)/", 1)
    )
    return F.coalesce(
        partition_value, F.regexp_replace("file_name", r"\.csv\z", "")
    ).alias("batch_id")


def read_staged(spark: SparkSession, staging: str) -> DataFrame:
    """Read staged records from a directory of CSV files or a ``.parquet`` table of their lines."""
    if staging.rstrip("/").endswith(".parquet"):
        return (
            configure(spark).read.schema(TABLE_SCHEMAS["batch_lines"]).parquet(staging)
        )
    return read_csv_lines(spark, staging).withColumn(
        "line_id", F.lit(None).cast("bigint")
    )


def _parse_and_quarantine(lines: DataFrame, rejects: str) -> DataFrame:
    """Parse lines that have a batch_id, write invalid records to ``rejects`` and return the rest."""
    records = parse_batch_lines(lines, "batch_id", "line_id")
    is_rejected = F.col("problem").isNotNull()
    records = materialize(
        records.withColumn("csv_text", F.when(is_rejected, F.col("csv_text")))
    )
    diagnostics = records.select(
        "file_name", "line_no", "csv_text", "problem", "batch_id"
    )
    archive_batches(diagnostics.filter(is_rejected), rejects)
    return records.filter(~is_rejected)


def load_staged(spark: SparkSession, staging: str, table: str, rejects: str) -> None:
    """Upsert the last valid staged record of each post, and quarantine invalid records.

    Invalid records are written to ``rejects`` by batch, with their file, line, text and problem.
    """
    records = _parse_and_quarantine(
        read_staged(spark, staging).select("*", _batch_id_from_path()), rejects
    )
    latest_records = dedupe_by_key(records, "id_tweet", "file_name", "line_no")
    get_or_create_plays_table(records, table).upsert(
        latest_records.select(*PLAY_COLUMNS)
    )


def archive_staged(lines: DataFrame, history: str, batch_id: str | None = None) -> None:
    """Archive the raw records of all staged batches, or only of ``batch_id``, to the history."""
    records = lines.select(
        "line_id", "file_name", "line_no", "csv_text", _batch_id_from_path()
    )
    if batch_id is not None:
        records = records.filter(F.col("batch_id") == batch_id)
    archive_batches(records.filter("line_no > 1"), history)


def latest_staged_batch(lines: DataFrame) -> str | None:
    """Return the highest batch id among the staged files."""
    return lines.select(_batch_id_from_path()).agg(F.max("batch_id")).first()[0]


def merge_writes(writes: DataFrame, table: str, version: str = "row_id") -> DataFrame:
    """Upsert each post's latest write, and return its id_tweet with the outcome.

    No-op writes are skipped, so their shards are not rewritten.
    """
    plays = get_or_create_plays_table(writes, table)
    stored = plays.read(plays.shards_of(writes))
    compared = materialize(
        with_upsert_outcome(dedupe_by_key(writes, "id_tweet", version), stored)
    )
    plays.upsert(compared.filter("outcome != 'unchanged'"), materialized=True)
    return compared.select("id_tweet", "outcome")


def batches_between(start: str | None = None, end: str | None = None) -> Column:
    """Build a filter for batch ids in ``[start, end)``; either bound may be omitted."""
    from_start = F.col("batch_id") >= (start or "")
    return from_start if end is None else from_start & (F.col("batch_id") < end)


def reload_history(
    history: DataFrame, batch_filter: Column, table: str, *version: str
) -> DataFrame:
    """Load the batches matching ``batch_filter``, keeping the highest version of each post.

    The version columns default to ``row_id``. Returns each loaded post's id_tweet, source
    batch_id and n_writes across the selected batches.
    """
    writes = history.filter(batch_filter)
    version = version or ("row_id",)
    get_or_create_plays_table(writes, table).load(
        dedupe_by_key(writes, "id_tweet", *version)
    )
    return writes.groupBy("id_tweet").agg(
        F.max_by("batch_id", F.struct(*version)).alias("batch_id"),
        F.count("*").alias("n_writes"),
    )


def restore_history(
    spark: SparkSession,
    history: str,
    table: str,
    start: str | None = None,
    end: str | None = None,
    rejects: str | None = None,
) -> DataFrame:
    """Load the batches in ``[start, end)`` from a history with any supported schema.

    An unknown or mixed schema raises before anything is written. Raw records are parsed again, and
    invalid ones go to ``rejects``, which defaults to a directory inside the table. Returns the
    same summary as ``reload_history``.
    """
    schema = detect_history_schema(spark, history)
    batch_filter = batches_between(start, end)
    rows = read_history(spark, history, f"{schema}, line_id bigint").filter(
        batch_filter
    )
    if not rows.filter(
        F.isnull("csv_text" if schema == RECORDS_SCHEMA else "id_tweet")
    ).isEmpty():
        raise ValueError(f"the batches of {history} do not all have the same form")
    if schema == RECORDS_SCHEMA:
        records = _parse_and_quarantine(rows, rejects or f"{table}/rejects")
        return reload_history(
            records, batch_filter, table, "batch_id", "line_no", "line_id", "file_name"
        )
    return reload_history(
        rows,
        batch_filter,
        table,
        "row_id" if schema == NUMBERED_PLAYS_SCHEMA else "batch_id",
    )
