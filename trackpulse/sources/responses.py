"""Parse and flatten landed JSON responses from the post, track search and audio feature APIs."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.functions.text import parse_post_id, url_parameter
from trackpulse.operators.ranking import dedupe_by_key, with_global_row_number
from trackpulse.schemas import (
    ARTISTS_TYPE,
    ENTITIES_TYPE,
    FEATURE_TYPES,
    MEASURES,
    to_ddl,
)


@dataclass(frozen=True)
class Service:
    """A service's landing table, response body schema and path to the payload array."""

    name: str
    table: str
    id_column: str
    body_type: str
    payload: str


POSTS = Service(
    name="posts",
    table="post_pages",
    id_column="page_id",
    body_type=f"""struct<data: array<struct<
        id: string, text: string, created_at: string, entities: {ENTITIES_TYPE}>>>""",
    payload="data",
)
SEARCH = Service(
    name="search",
    table="search_pages",
    id_column="search_id",
    body_type=f"""struct<tracks: struct<href: string, items: array<struct<
        id: string, name: string, popularity: int, artists: {ARTISTS_TYPE}>>>>""",
    payload="tracks.items",
)
FEATURES = Service(
    name="features",
    table="feature_pages",
    id_column="lookup_id",
    body_type=f"struct<audio_features: array<struct<id string, {to_ddl(FEATURE_TYPES)}>>>",
    payload="audio_features",
)
SERVICES = (POSTS, SEARCH, FEATURES)

RATE_LIMITED = 429

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_responses(responses_df: DataFrame, service: Service) -> DataFrame:
    """Parse each response body into an ``answer`` column, which is null for invalid responses.

    A response is valid if its status is 200 or null and its body is one complete JSON object.
    ``from_json`` stops reading after the first value, so the body is embedded in a wrapper object
    whose final sentinel field is reached only if the body is not truncated and has no trailing data.
    """
    status = F.coalesce("status_code", F.lit(200))
    wrapped_body = F.concat(
        F.lit('{"bodies":['), F.col("body"), F.lit('],"whole":true}')
    )
    wrapper_schema = f"bodies array<{service.body_type}>, whole boolean, broken string"
    wrapper = F.from_json(
        F.when(status == 200, wrapped_body), wrapper_schema, _STRICT_JSON_OPTIONS
    )
    metadata_cols = [service.id_column, "fetched_at"]
    # The generator blocks predicate pushdown, so each body is parsed exactly once.
    parsed_df = responses_df.select(
        *metadata_cols, status.alias("status_code"), F.inline(F.array(wrapper))
    )
    is_valid = F.col("whole") & F.col("broken").isNull() & (F.size("bodies") == 1)
    parsed_body = F.when(is_valid, F.get("bodies", 0))
    return parsed_df.select(*metadata_cols, "status_code", parsed_body.alias("answer"))


def filter_valid_responses(responses_df: DataFrame, service: Service) -> DataFrame:
    """Parse the responses and keep only the valid ones."""
    return parse_responses(responses_df, service).filter(F.col("answer").isNotNull())


def _explode_payload(
    responses_df: DataFrame, service: Service, *extra_cols: Column
) -> DataFrame:
    """Explode each valid response's payload into one row per element, with its 0-based index."""
    parsed_df = parse_responses(responses_df, service)
    payload_df = parsed_df.select(
        service.id_column,
        "fetched_at",
        *extra_cols,
        F.col(f"answer.{service.payload}").alias("list"),
    )
    return payload_df.select("*", F.posexplode("list").alias("at", "element")).drop(
        "list"
    )


def read_posts(post_pages: DataFrame) -> DataFrame:
    """Return one row per received post with non-null text and a valid ID, including duplicates."""
    posts_df = _explode_payload(post_pages, POSTS).select(
        "page_id",
        (F.col("at") + 1).alias("item_no"),
        "fetched_at",
        parse_post_id(F.col("element.id")).alias("id_tweet"),
        "element.text",
        "element.created_at",
        "element.entities",
    )
    return posts_df.filter(F.col("id_tweet").isNotNull() & F.col("text").isNotNull())


@cache
def _query_text() -> Column:
    return url_parameter(F.col("answer.tracks.href"), "query").alias("query_text")


def read_tracks(search_pages: DataFrame) -> DataFrame:
    """Return one row per search hit that has a track ID, with its rank and query text."""
    hits_df = _explode_payload(search_pages, SEARCH, _query_text()).select(
        "search_id",
        (F.col("at") + 1).alias("hit_rank"),
        "fetched_at",
        "query_text",
        F.col("element.id").alias("id_track"),
        "element.name",
        "element.popularity",
        "element.artists",
    )
    return hits_df.filter(F.col("id_track").isNotNull())


def read_searched_texts(search_pages: DataFrame) -> DataFrame:
    """Return the distinct query texts of valid search responses, including those with no hits."""
    return filter_valid_responses(search_pages, SEARCH).select(_query_text()).distinct()


def read_feature_elements(feature_pages: DataFrame) -> DataFrame:
    """Return one row per audio feature record with a track ID, with its 0-based index in ``at``."""
    elements_df = _explode_payload(feature_pages, FEATURES).select(
        "lookup_id", "at", "element.*"
    )
    return elements_df.withColumnRenamed("id", "id_track").filter(
        F.col("id_track").isNotNull()
    )


def dedupe_features(elements_df: DataFrame) -> DataFrame:
    """Deduplicate the output of ``read_feature_elements``, keeping the latest record per track."""
    latest_df = dedupe_by_key(elements_df, "id_track", "lookup_id", "at")
    return latest_df.select("id_track", "lookup_id", *MEASURES)


def read_features(feature_pages: DataFrame) -> DataFrame:
    """Return each track's current audio features, all taken from its latest record."""
    return dedupe_features(read_feature_elements(feature_pages))


def read_response_files(
    spark: SparkSession, location: str, service: Service
) -> DataFrame:
    """Read JSON Lines files of response bodies into the schema of the service's landing table.

    The file modification time is used as the arrival time, and IDs are assigned in arrival order.
    A body may include its HTTP status as a top-level ``status_code`` field.
    """
    lines_df = spark.read.text(location).select(
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("body"),
    )
    arrival_order = ["fetched_at", "file_path", "file_block_start", "line"]
    status = F.get_json_object("body", "$.status_code").try_cast("int")
    numbered_df = with_global_row_number(lines_df, arrival_order, service.id_column)
    return numbered_df.select(
        service.id_column, "fetched_at", status.alias("status_code"), "body"
    )
