"""Central definitions of all schemas and column lists. Schemas are never inferred from input."""

from collections.abc import Mapping


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


# Audio feature types as stored in the plays table.
MEASURE_TYPES = {
    "danceability": "float",
    "energy": "float",
    "key": "int",
    "loudness": "float",
    "speechiness": "float",
    "acousticness": "float",
    "instrumentalness": "float",
    "liveness": "float",
    "valence": "float",
    "tempo": "float",
    "duration_ms": "int",
    "time_signature": "int",
    "mode": "float",
}

# Audio feature types as returned by the music service API.
FEATURE_TYPES = {
    **{
        name: "double" if dtype == "float" else dtype
        for name, dtype in MEASURE_TYPES.items()
    },
    "mode": "int",
}

# A play is a post with its matched track and audio features. Columns are in table and CSV order.
PLAY_TYPES = {
    "id_tweet": "bigint",
    "text_tweet": "string",
    "created_at": "timestamp",
    "url_tweet": "string",
    "id_track": "string",
    "name": "string",
    "popularity": "int",
    "artists_id": "string",
    "artists_name": "string",
    **MEASURE_TYPES,
}

MEASURES = tuple(MEASURE_TYPES)
PLAY_COLUMNS = tuple(PLAY_TYPES)

# Audio features in the range [0, 1], displayed as percentages.
UNIT_MEASURES = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
)

# Metrics that can be plotted in a chart.
CHART_METRICS = (
    "popularity",
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "duration_ms",
)

PLAYS_SCHEMA = to_ddl(PLAY_TYPES)
ARTISTS_TYPE = "array<struct<id: string, name: string>>"
ENTITIES_TYPE = """struct<
    hashtags: array<struct<start: int, `end`: int, tag: string>>,
    cashtags: array<struct<start: int, `end`: int, tag: string>>,
    mentions: array<struct<start: int, `end`: int, username: string>>,
    urls: array<struct<start: int, `end`: int, url: string, expanded_url: string>>,
    annotations: array<struct<
        start: int, `end`: int, probability: double, type: string, normalized_text: string>>>"""

_RESPONSE_SCHEMA = "fetched_at timestamp, status_code int, body string"

# Input table schemas, keyed by table name.
TABLE_SCHEMAS = {
    "plays": PLAYS_SCHEMA,
    "play_history": f"row_id bigint, batch_id string, {PLAYS_SCHEMA}",
    "batch_lines": "line_id bigint, file_name string, line_no int, csv_text string",
    "posts": f"""id_tweet bigint, text string, created_at string, entities {ENTITIES_TYPE},
        fetched_at timestamp""",
    "post_pages": f"page_id bigint, {_RESPONSE_SCHEMA}",
    "search_pages": f"search_id bigint, {_RESPONSE_SCHEMA}",
    "feature_pages": f"lookup_id bigint, {_RESPONSE_SCHEMA}",
    "tracks": f"""id_track string, name string, popularity int, artists {ARTISTS_TYPE}, isrc string,
        release_date string, explicit boolean""",
    "track_features": f"id_track string, {to_ddl(FEATURE_TYPES)}, fetched_at timestamp",
    "match_reviews": "review_id bigint, id_tweet bigint, id_track string, reviewed_at timestamp",
    "stop_words": "word string, lang string",
}
