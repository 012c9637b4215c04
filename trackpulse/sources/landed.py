"""Parse landed responses into typed rows, with an incremental store that parses each only once.

Response IDs increase in arrival order. The store has one directory per service, containing one
Parquet table for each ID range processed by a run, named after its high watermark (the highest ID).
"""

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.operators.posts import clean_posts
from trackpulse.sources.files import Folder
from trackpulse.sources.responses import (
    FEATURES,
    POSTS,
    SEARCH,
    Service,
    read_feature_elements,
    read_posts,
    read_tracks,
)
from trackpulse.sources.tables import read_table

_WATERMARK_PREFIX = "up_to_"

_PARSERS: dict[Service, Callable[[DataFrame], DataFrame]] = {
    POSTS: lambda pages_df: clean_posts(
        read_posts(pages_df), "page_id", "item_no", "fetched_at"
    ),
    SEARCH: lambda pages_df: read_tracks(pages_df).filter("hit_rank = 1"),
    FEATURES: read_feature_elements,
}


class ParsedResponses(NamedTuple):
    """Cleaned posts, top search hits and audio feature records, before deduplication."""

    deliveries: DataFrame
    hits: DataFrame
    features: DataFrame


def parse_all(spark: SparkSession, input_dir: str) -> ParsedResponses:
    """Parse all landed responses lazily. Parsing is repeated on every read."""
    page_dfs = (read_table(spark, input_dir, service.table) for service in _PARSERS)
    return ParsedResponses(
        *(parse(pages_df) for parse, pages_df in zip(_PARSERS.values(), page_dfs))
    )


def parsed_store_location(table: str, input_dir: str) -> str:
    """Return the path of a table's parsed response store for an input directory.

    Response IDs are unique only within an input directory, so each one gets a separate store.
    """
    return f"{table}/parsed/{hashlib.sha256(input_dir.encode()).hexdigest()[:16]}"


def _update_parsed_store(
    spark: SparkSession, input_dir: str, store: str, service: Service
) -> tuple[DataFrame, int | None]:
    folder = Folder(spark, f"{store}/{service.name}")
    id_col = F.col(service.id_column)
    watermarks = [
        int(name.removeprefix(_WATERMARK_PREFIX))
        for name in folder.names()
        if name.startswith(_WATERMARK_PREFIX)
    ]
    pages_df = read_table(spark, input_dir, service.table)
    unparsed_df = pages_df.filter(id_col > max(watermarks)) if watermarks else pages_df
    parsed_df = _PARSERS[service](unparsed_df)
    if (watermark := unparsed_df.agg(F.max(id_col)).first()[0]) is not None:
        # Write to a staging directory and rename, so each ID range is committed atomically.
        with folder.work_folder() as staging_dir:
            parsed_df.write.parquet(
                f"{staging_dir.location}/{_WATERMARK_PREFIX}{watermark}"
            )
            staging_dir.move(f"{_WATERMARK_PREFIX}{watermark}", folder)
        watermarks.append(watermark)
    paths = [
        f"{folder.location}/{_WATERMARK_PREFIX}{watermark}" for watermark in watermarks
    ]
    return spark.read.schema(parsed_df.schema).parquet(*paths), max(
        watermarks, default=None
    )


def parse_incremental(
    spark: SparkSession, input_dir: str, store: str
) -> tuple[ParsedResponses, dict[str, int | None]]:
    """Parse new responses into the store, and return its full contents and high watermarks."""
    with ThreadPoolExecutor() as pool:
        parsed_dfs, watermarks = zip(
            *pool.map(partial(_update_parsed_store, spark, input_dir, store), _PARSERS)
        )
    return ParsedResponses(*parsed_dfs), {
        service.id_column: watermark for service, watermark in zip(_PARSERS, watermarks)
    }
