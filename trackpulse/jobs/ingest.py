"""Half-hourly ingest job that loads landed responses into the plays table and its history."""

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.functions.entities import TRACKED_HASHTAG
from trackpulse.functions.text import POST_URL_PREFIX
from trackpulse.operators.joins import union_batches
from trackpulse.operators.plays import (
    build_plays,
    join_features,
    last_seen_id,
    with_post_url,
)
from trackpulse.operators.posts import filter_since_id, dedupe_page_posts
from trackpulse.operators.searches import select_top_hits, join_search_hits
from trackpulse.session import materialize, materialize_table, scratch_location
from trackpulse.sources.batch_csv import read_batch_csv, write_batch_csv
from trackpulse.sources.files import Folder
from trackpulse.sources.history import archive_batch
from trackpulse.sources.keyed_table import KeyedTable
from trackpulse.sources.landed import (
    ParsedResponses,
    parse_all,
    parse_incremental,
    parsed_store_location,
)
from trackpulse.sources.plays_table import get_or_create_plays_table
from trackpulse.sources.responses import dedupe_features
from trackpulse.sources.tables import read_table


def _to_utc(time: datetime) -> datetime:
    return time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)


def _make_batch_id(run_at: datetime) -> str:
    return f"{_to_utc(run_at):%Y%m%d%H%M%S}"


def _stage_batch(
    parsed: ParsedResponses,
    staging: str,
    run_at: datetime | None = None,
    since_id: int | None = None,
    landed_after: datetime | None = None,
    url_prefix: str = POST_URL_PREFIX,
) -> DataFrame:
    deliveries = filter_since_id(parsed.deliveries, since_id)
    if landed_after:
        deliveries = deliveries.filter(F.col("fetched_at") > _to_utc(landed_after))
    matched = join_search_hits(dedupe_page_posts(deliveries), parsed.hits)
    plays = with_post_url(
        join_features(matched, dedupe_features(parsed.features)), url_prefix
    )
    write_batch_csv(plays, staging, run_at and _make_batch_id(run_at))
    return read_batch_csv(plays.sparkSession, staging)


def extract_batch(
    spark: SparkSession,
    input_dir: str,
    staging: str,
    since_id: int | None = None,
    landed_after: datetime | None = None,
    url_prefix: str = POST_URL_PREFIX,
    run_at: datetime | None = None,
) -> DataFrame:
    """Stage the landed posts that have a search hit as CSV plays, and return the staged rows.

    ``since_id`` filters out older posts. ``landed_after`` skips older pages without reading them.
    If ``run_at`` is given, the files are staged as one batch identified by that time.
    """
    return _stage_batch(
        parse_all(spark, input_dir), staging, run_at, since_id, landed_after, url_prefix
    )


def _filter_changed_since(
    parsed: ParsedResponses, watermarks: dict[str, int | None]
) -> ParsedResponses:
    """Keep the posts with a delivery, search hit or audio features newer than the watermarks."""

    def filter_new(df: DataFrame, id_column: str) -> DataFrame:
        watermark = watermarks[id_column]
        return df if watermark is None else df.filter(F.col(id_column) > watermark)

    def semi_join(df: DataFrame, key: str, *sources: DataFrame) -> DataFrame:
        keys = union_batches(*(source.select(key) for source in sources)).distinct()
        return df.join(materialize_table(keys), key, "left_semi")

    deliveries = parsed.deliveries
    hits = select_top_hits(parsed.hits)
    hits_with_new_features = semi_join(
        hits, "id_track", filter_new(parsed.features, "lookup_id")
    )
    affected_posts = semi_join(
        deliveries, "text_tweet", filter_new(hits, "search_id"), hits_with_new_features
    )
    deliveries = semi_join(
        deliveries, "id_tweet", filter_new(deliveries, "page_id"), affected_posts
    )
    hits = semi_join(hits, "text_tweet", deliveries).withColumnRenamed(
        "text_tweet", "query_text"
    )
    return ParsedResponses(
        deliveries, hits, semi_join(parsed.features, "id_track", hits)
    )


def run_ingest(
    spark: SparkSession,
    input_dir: str,
    table: str,
    history: str,
    run_at: datetime,
    staging: str | None = None,
    landed_after: datetime | None = None,
) -> None:
    """Extract the landed responses, upsert the batch, and then archive it under ``run_at``.

    Each response is parsed once, by the first run that sees it. Later batches contain only the
    posts affected by responses landed since the previous run, so a search may land before or after
    its posts. A run interrupted at any point is safe to retry. An empty batch is a no-op.
    Naive datetimes are treated as UTC.
    """
    store = parsed_store_location(table, input_dir)
    parsed, watermarks = parse_incremental(spark, input_dir, store)
    plays = get_or_create_plays_table(parsed.deliveries, table)
    runs = Folder(spark, f"{store}/runs")
    batch_id = _make_batch_id(run_at)
    previous_runs = [
        name for name in runs.names() if name.isdigit() and name < batch_id
    ]
    if previous_runs and plays.shards():
        parsed = _filter_changed_since(
            parsed, json.loads(runs.read_text(previous_runs[-1]))
        )

    staging = staging or scratch_location(spark, "staging")
    batch = materialize(
        _stage_batch(parsed, staging, run_at, landed_after=landed_after)
    )
    if plays.upsert(batch, materialized=True):
        archive_batch(batch, history, batch_id)
    if not (landed_after or runs.has(batch_id)):
        runs.add_file(batch_id, json.dumps(watermarks))


def get_latest_landing_time(spark: SparkSession, input_dir: str) -> datetime:
    """Return when the latest page of posts landed, as a run time that is stable across retries."""
    pages = read_table(spark, input_dir, "post_pages")
    (seconds,) = pages.agg(F.max(F.unix_seconds("fetched_at"))).first()
    return datetime.fromtimestamp(seconds or 0, UTC)


def resume_ingest(
    spark: SparkSession, input_dir: str, table: str, staging: str | None = None
) -> int | None:
    """Ingest the landed posts after the highest stored id, and return that id as the cursor.

    The batch is upserted rather than appended because an upsert is atomic: a partial write would
    advance the cursor past posts that were never stored. Only new responses are parsed.
    """
    parsed, _ = parse_incremental(
        spark, input_dir, parsed_store_location(table, input_dir)
    )
    plays = get_or_create_plays_table(parsed.deliveries, table)
    since_id = last_seen_id(plays.read(plays.shards()[-1:]))
    plays.upsert(
        _stage_batch(
            parsed, staging or scratch_location(spark, "staging"), since_id=since_id
        )
    )
    return since_id


def ingest_from_catalog(
    spark: SparkSession,
    input_dir: str,
    table: str,
    hashtag: str = TRACKED_HASHTAG,
    url_prefix: str = POST_URL_PREFIX,
) -> KeyedTable:
    """Match a feed of raw posts to the catalog, with no remote search, and store the plays."""
    inputs = [
        read_table(spark, input_dir, name)
        for name in ("posts", "tracks", "track_features")
    ]
    plays = get_or_create_plays_table(inputs[0], table)
    plays.load(build_plays(*inputs, hashtag, url_prefix))
    return plays
