"""Land raw responses from the live APIs, or from files, for the ingest job to process.

Only data that has not landed yet is requested, so a rerun resumes where the last run stopped.
"""

import json
from collections.abc import Iterator
from urllib.parse import urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.functions.entities import TRACKED_HASHTAG
from trackpulse.operators.plays import last_seen_id
from trackpulse.operators.posts import POSTS_PER_POLL, clean_page_posts
from trackpulse.operators.ranking import with_global_row_number
from trackpulse.operators.searches import (
    select_top_hits,
    pending_searches,
    build_request_id_lists,
    track_id_batches,
)
from trackpulse.session import materialize_table
from trackpulse.sources import responses
from trackpulse.sources.files import Folder
from trackpulse.sources.responses import FEATURES, POSTS, SEARCH, SERVICES, Service
from trackpulse.sources.service import (
    RESPONSE_SCHEMA,
    UNAUTHORIZED,
    Client,
    RateLimitedConnection,
    fetch_all,
)
from trackpulse.sources.tables import read_table, table_location

# Responses are flushed after this many requests, which bounds the work lost to an interruption.
REQUESTS_PER_LANDING = 1_000


def _read_landed_responses(
    spark: SparkSession, input_dir: str, service: Service
) -> DataFrame:
    """Read a service's landed responses. Creates all three tables, since a run reads them all."""
    for known_service in SERVICES:
        Folder(spark, table_location(input_dir, known_service.table)).make()
    return read_table(spark, input_dir, service.table)


def _append_responses(
    new_responses: DataFrame, input_dir: str, service: Service
) -> None:
    """Append responses numbered from 1, offsetting their ids by the highest landed id."""
    landed = _read_landed_responses(new_responses.sparkSession, input_dir, service)
    last_id = landed.agg(F.max(service.id_column)).first()[0] or 0
    renumbered = new_responses.withColumn(
        service.id_column, F.col(service.id_column) + last_id
    )
    location = table_location(input_dir, service.table)
    renumbered.select(landed.columns).write.mode("append").parquet(location)


def _token_rejected_error(service: Service) -> PermissionError:
    return PermissionError(
        f"the token for {service.name} was refused; renew it and run again"
    )


def _fetch_and_land(
    requests: DataFrame,
    client: Client,
    input_dir: str,
    service: Service,
    per_landing: int,
) -> None:
    """Send the requests in batches and land every response, including failed attempts."""
    numbered = materialize_table(
        with_global_row_number(requests.select("path"), ["path"], "no")
    )
    for start in range(1, numbered.count() + 1, per_landing):
        batch = numbered.filter(F.col("no").between(start, start + per_landing - 1))
        fetched = fetch_all(batch, client)
        _append_responses(
            with_global_row_number(fetched, ["fetched_at"], service.id_column),
            input_dir,
            service,
        )
        if not fetched.filter(F.col("status_code") == UNAUTHORIZED).isEmpty():
            raise _token_rejected_error(service)


def land_files(
    spark: SparkSession, files: str, input_dir: str, service: Service
) -> None:
    """Land responses that another collector saved as files with one JSON body per line."""
    _append_responses(
        responses.read_response_files(spark, files, service), input_dir, service
    )


def _get_poll_cursor(pages: DataFrame) -> tuple[int | None, str | None]:
    """Return the highest post id of all completed polls and the next token of an incomplete one."""
    valid_pages = responses.filter_valid_responses(pages, POSTS).select("page_id")
    token = F.get_json_object("body", "$.meta.next_token").alias("token")
    tokens = pages.select("page_id", token).join(valid_pages, "page_id")
    last_completed_page_id, next_token = tokens.agg(
        F.max(F.when(F.isnull("token"), F.col("page_id"))), F.max_by("token", "page_id")
    ).first()
    completed_pages = pages.filter(F.col("page_id") <= F.lit(last_completed_page_id))
    return last_seen_id(responses.read_posts(completed_pages)), next_token


def _poll_pages(
    connection: RateLimitedConnection, parameters: dict, token: str | None
) -> Iterator[tuple]:
    """Follow the pagination tokens back to the cursor, yielding every request attempt."""
    while True:
        page_params = parameters | {"next_token": token}
        query_params = {
            name: value for name, value in page_params.items() if value is not None
        }
        for fetched_at, status, body in connection.ask(f"?{urlencode(query_params)}"):
            yield fetched_at, status, body
        if status == UNAUTHORIZED:
            raise _token_rejected_error(POSTS)
        if status != 200:
            raise ConnectionError(
                f"the poll ended with status {status}; run again to continue it"
            )
        if not (token := (json.loads(body).get("meta") or {}).get("next_token")):
            return


def poll_posts(
    spark: SparkSession,
    input_dir: str,
    client: Client,
    hashtag: str = TRACKED_HASHTAG,
    per_landing: int = REQUESTS_PER_LANDING,
) -> None:
    """Fetch and land all tagged posts newer than those already landed, paginating newest first.

    The cursor advances only with a poll's last page. An interrupted poll is completed first.
    """
    connection = RateLimitedConnection(client)
    buffer = []

    def flush_buffer() -> None:
        numbered = [(number, *attempt) for number, attempt in enumerate(buffer, 1)]
        buffer.clear()
        _append_responses(
            spark.createDataFrame(numbered, f"page_id bigint, {RESPONSE_SCHEMA}"),
            input_dir,
            POSTS,
        )

    since_id, token = _get_poll_cursor(_read_landed_responses(spark, input_dir, POSTS))
    parameters = {
        "query": f"#{hashtag}",
        "max_results": POSTS_PER_POLL,
        "tweet.fields": "id,text,created_at,entities",
        "since_id": since_id,
    }
    try:
        for attempt in _poll_pages(connection, parameters, token):
            buffer.append(attempt)
            if len(buffer) == per_landing:
                flush_buffer()
    finally:
        if buffer:
            flush_buffer()
    if token:
        poll_posts(spark, input_dir, client, hashtag, per_landing)


def fetch_track_lookups(
    spark: SparkSession,
    input_dir: str,
    client: Client,
    posts: DataFrame | None = None,
    per_landing: int = REQUESTS_PER_LANDING,
) -> None:
    """Search once for each pending post text, then fetch missing audio features for the top hits.

    The texts come from the landed pages unless cleaned ``posts`` are provided.
    """
    if posts is None:
        posts = clean_page_posts(
            responses.read_posts(_read_landed_responses(spark, input_dir, POSTS))
        )
    searched_texts = responses.read_searched_texts(
        _read_landed_responses(spark, input_dir, SEARCH)
    )
    search_path = F.concat(
        F.lit("/search?type=track&limit=1&query="), F.url_encode("text_tweet")
    )
    searches = pending_searches(posts, searched_texts).withColumn("path", search_path)
    _fetch_and_land(searches, client, input_dir, SEARCH, per_landing)

    top_hits = select_top_hits(
        responses.read_tracks(_read_landed_responses(spark, input_dir, SEARCH))
    )
    features = responses.read_features(
        _read_landed_responses(spark, input_dir, FEATURES)
    )
    missing_ids = (
        top_hits.select("id_track").distinct().join(features, "id_track", "left_anti")
    )
    lookup_path = F.concat(F.lit("/audio-features?ids="), F.url_encode("ids"))
    lookups = build_request_id_lists(track_id_batches(missing_ids)).withColumn(
        "path", lookup_path
    )
    _fetch_and_land(lookups, client, input_dir, FEATURES, per_landing)
