"""Helpers for starting streaming queries and replaying stored tables through them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackpulse.session import passing_scratch, scratch_location
from trackpulse.sources.tables import read_table, table_location


def start_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    progress: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` per micro-batch and checkpoints to ``progress``.

    If ``every`` is set to a trigger interval such as "30 minutes", the query runs until stopped.
    Otherwise it processes all available data and terminates. The last batch may be reprocessed
    after a restart, so ``batch_handler`` must be idempotent.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with passing_scratch(stream.sparkSession):
            batch_handler(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch_with_cleanup)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", progress).start()


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    order_by: str,
    start_query: Callable[[SparkSession, str], StreamingQuery],
    n_batches: int = 3,
) -> None:
    """Replay whole tables through a stream, in batches ordered by the ``order_by`` column.

    Batches are appended to a new input directory, which is passed to ``start_query``. The query
    processes the available data and terminates, so every later batch resumes from the checkpoint.
    """
    input_dir = scratch_location(spark, "replay")
    sources = {name: read_table(spark, data_dir, name) for name in tables}
    percentiles = [i / n_batches for i in range(1, n_batches + 1)]
    quantiles_df = sources[tables[0]].agg(
        F.percentile_approx(F.col(order_by).cast("bigint"), percentiles)
    )
    data_type = sources[tables[0]].schema[order_by].dataType
    boundaries = [
        F.lit(value).cast(data_type)
        for value in sorted(set((quantiles_df.first()[0] or [])[:-1]))
    ]

    for lower_bound, upper_bound in zip([None, *boundaries], [*boundaries, None]):
        for name, df in sources.items():
            if lower_bound is not None:
                df = df.filter(F.col(order_by) > lower_bound)
            if upper_bound is not None:
                df = df.filter(F.col(order_by) <= upper_bound)
            df.write.mode("append").parquet(table_location(input_dir, name))
        start_query(spark, input_dir).awaitTermination()
