"""Incremental aggregates over the current plays, where new batches can overwrite earlier writes.

An overwrite must retract the earlier write's contribution, which a streaming aggregation cannot
do. Instead, the latest write of each post is stored in a keyed table, alongside a small partial
aggregate for each shard. Each batch recomputes the partial aggregates of only the shards it
changed, and merges them into only the affected result rows. No running totals are adjusted, so
there is no drift and replaying a batch is idempotent. The result is also a keyed table, so a
complete result remains readable if the stream stops while publishing.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackpulse.functions.artists import played_artist_ids
from trackpulse.operators.ranking import rank_top_n, top_per_group
from trackpulse.schemas import PLAY_TYPES, to_ddl
from trackpulse.session import materialize
from trackpulse.sources.keyed_table import SHARD_COLUMN, KeyedTable, TableLayout
from trackpulse.sources.plays_table import MAX_SHARD_BITS, post_layout
from trackpulse.sources.tables import stream_table
from trackpulse.streaming.runner import start_stream


@dataclass(frozen=True)
class IncrementalAggregate:
    """A two-stage aggregate over the current plays, with the play columns it requires.

    ``summarise`` must return at least one row per shard, or a stale partial aggregate remains.
    ``affected`` returns the keys of the result rows that the given plays can contribute to.
    """

    columns: tuple[str, ...]
    layout: TableLayout
    affected: Callable[[DataFrame], DataFrame]
    summarise: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


def artist_totals(n_shards: int = 8) -> IncrementalAggregate:
    """Define an aggregate of each artist's current play count, mean popularity and mean energy."""
    metrics = ("popularity", "energy")
    schema = (
        "artist_id string, n_plays bigint, avg_popularity double, avg_energy double"
    )
    layout = TableLayout(
        schema, ["artist_id"], f"pmod(xxhash64(artist_id), {n_shards})"
    )

    def get_affected_keys(plays: DataFrame) -> DataFrame:
        return plays.select(
            F.explode(played_artist_ids("artists_id")).alias("artist_id")
        )

    def aggregate_by_shard(plays: DataFrame) -> DataFrame:
        exploded = plays.withColumn(
            "artist_id", F.explode_outer(played_artist_ids("artists_id"))
        )
        return exploded.groupBy(SHARD_COLUMN, "artist_id").agg(
            F.count("*").alias("n_plays"),
            *[F.sum(name).alias(f"sum_{name}") for name in metrics],
            *[F.count(name).alias(f"n_{name}") for name in metrics],
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        means = [
            F.try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(f"avg_{name}")
            for name in metrics
        ]
        with_artist = partials.filter(F.col("artist_id").isNotNull())
        return with_artist.groupBy("artist_id").agg(
            F.sum("n_plays").alias("n_plays"), *means
        )

    return IncrementalAggregate(
        ("artists_id", *metrics),
        layout,
        get_affected_keys,
        aggregate_by_shard,
        merge_partials,
    )


def top_chart(n: int = 20) -> IncrementalAggregate:
    """Define an aggregate that ranks the ``n`` most popular current plays."""
    columns = ("id_track", "name", "popularity")
    output_types = {name: PLAY_TYPES[name] for name in ("id_tweet", *columns)}
    layout = TableLayout(to_ddl({"chart_rank": "int"} | output_types), ["chart_rank"])

    def get_affected_keys(plays: DataFrame) -> DataFrame:
        return plays.sparkSession.range(1, n + 1, 1, 1).selectExpr(
            "int(id) as chart_rank"
        )

    def sort_order() -> list[Column]:
        return [F.desc_nulls_last("popularity"), F.desc("id_tweet")]

    def aggregate_by_shard(plays: DataFrame) -> DataFrame:
        return top_per_group(plays, [SHARD_COLUMN], sort_order(), n, "rank_in_shard")

    def merge_partials(partials: DataFrame) -> DataFrame:
        return rank_top_n(
            partials.select("id_tweet", *columns), sort_order(), n, "chart_rank"
        )

    return IncrementalAggregate(
        columns, layout, get_affected_keys, aggregate_by_shard, merge_partials
    )


def stream_standing(
    spark: SparkSession,
    input_dir: str,
    output: str,
    standing: IncrementalAggregate,
    every: str | None = None,
    shard_bits: int = MAX_SHARD_BITS,
) -> StreamingQuery:
    """Stream ``play_history`` and publish the ``standing`` aggregate after each micro-batch."""
    column_types = {"id_tweet": "bigint", "row_id": "bigint"}
    column_types |= {name: PLAY_TYPES[name] for name in standing.columns}
    current_plays = KeyedTable.create(
        spark, f"{output}/current", post_layout(to_ddl(column_types), shard_bits)
    )
    result_table = KeyedTable.create(spark, f"{output}/standing", standing.layout)
    partials_path = f"{output}/summaries"
    key_columns = list(standing.layout.key)

    def persist_affected_keys(updates: DataFrame, batch_id: int) -> DataFrame:
        """Save and return affected keys. Call before upserting: a replay cannot see overwritten plays."""
        existing = current_plays.read(current_plays.shards_of(updates))
        keys = standing.affected(
            existing.join(updates, "id_tweet", "left_semi").unionByName(updates)
        )
        keys.distinct().write.mode("append").parquet(
            keys_path := f"{output}/affected/{batch_id}"
        )
        return spark.read.schema(keys.schema).parquet(keys_path).distinct()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df)
        keys = persist_affected_keys(updates, batch_id)
        updated_shards = current_plays.upsert(
            updates, version="row_id", materialized=True
        )
        new_partials = standing.summarise(
            current_plays.read(updated_shards).withColumn(
                SHARD_COLUMN, current_plays.shard
            )
        )
        writer = new_partials.write.partitionBy(SHARD_COLUMN).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(partials_path)

        partials = spark.read.schema(new_partials.schema).parquet(partials_path)
        if set(key_columns) <= set(partials.columns):
            partials = partials.join(keys, key_columns, "left_semi")
        result = standing.combine(partials).withColumn("is_gone", F.lit(False))
        result_table.upsert(
            keys.join(result, key_columns, "left").fillna(True, "is_gone"),
            deleted="is_gone",
        )

    updates = stream_table(spark, input_dir, "play_history").select(*column_types)
    return start_stream(updates, process_batch, f"{output}/progress", every)


def read_standing(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest result published by ``stream_standing``."""
    return KeyedTable(spark, f"{output}/standing").read()
