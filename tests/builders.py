"""Builders for small input rows and tables. All test posts, tracks and names are synthetic."""

import json
import re
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import quote_plus
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackpulse.schemas import TABLE_SCHEMAS

START = datetime(2023, 1, 9, tzinfo=UTC)
OK_RESPONSE_FIELDS = {"fetched_at": START, "status_code": 200}

DEFAULT_AUDIO_FEATURES = {
    "danceability": 0.5,
    "energy": 0.75,
    "key": 4,
    "loudness": -7.5,
    "speechiness": 0.125,
    "acousticness": 0.25,
    "instrumentalness": 0.0,
    "liveness": 0.375,
    "valence": 0.625,
    "tempo": 120.0,
    "duration_ms": 200_000,
    "time_signature": 4,
    "mode": 1,
}


def at(minutes: float = 0, days: int = 0, ms: int = 0) -> datetime:
    return START + timedelta(days=days, minutes=minutes, milliseconds=ms)


def play(id_tweet: int, **changes) -> dict:
    return {
        "id_tweet": id_tweet,
        "text_tweet": "Blue Moon",
        "created_at": START,
        "url_tweet": f"https://posts.example/author/status/{id_tweet}",
        "id_track": "T1",
        "name": "Blue Moon",
        "popularity": 50,
        "artists_id": "{A1}",
        "artists_name": "{Ann}",
        **DEFAULT_AUDIO_FEATURES,
        **changes,
    }


def write(
    row_id: int, id_tweet: int, batch_id: str = "20230109000000", **changes
) -> dict:
    return {"row_id": row_id, "batch_id": batch_id, **play(id_tweet, **changes)}


def extract_entities(text: str) -> dict:
    def find_spans(pattern: str, field: str) -> list[dict]:
        matches = re.finditer(pattern, text)
        return [
            {"start": match.start(), "end": match.end(), field: match[1]}
            for match in matches
        ]

    return {
        "hashtags": find_spans(r"#(\w+)", "tag"),
        "cashtags": find_spans(r"\$(\w+)", "tag"),
        "mentions": find_spans(r"@(\w+)", "username"),
        "urls": find_spans(r"(https?://\S+)", "expanded_url"),
    }


def post(id_tweet: int, text: str, **changes) -> dict:
    return {
        "id_tweet": id_tweet,
        "text": text,
        "created_at": "2023-01-09T00:00:00.000Z",
        "entities": extract_entities(text),
        "fetched_at": START,
        **changes,
    }


def track(id_track: str, name: str | None, *artists: str, **changes) -> dict:
    credits = [{"id": artist, "name": artist} for artist in artists]
    return {
        "id_track": id_track,
        "name": name,
        "popularity": 50,
        "artists": credits,
        **changes,
    }


def features(id_track: str, **changes) -> dict:
    return {
        "id_track": id_track,
        **DEFAULT_AUDIO_FEATURES,
        "fetched_at": START,
        **changes,
    }


def post_page(page_id: int, *posts: dict | None, **changes) -> dict:
    def to_payload(row: dict) -> dict:
        fields = {name: row[name] for name in ("text", "created_at", "entities")}
        return {"id": str(row["id_tweet"]), **fields}

    body = json.dumps({"data": [row and to_payload(row) for row in posts], "meta": {}})
    return {"page_id": page_id, **OK_RESPONSE_FIELDS, "body": body, **changes}


def search_page(search_id: int, query: str, *tracks: dict | None, **changes) -> dict:
    href = f"https://music.example/search?type=track&query={quote_plus(query)}&limit=5"
    items = [row and {"id": row["id_track"], **row} for row in tracks]
    body = json.dumps({"tracks": {"href": href, "items": items}})
    return {"search_id": search_id, **OK_RESPONSE_FIELDS, "body": body, **changes}


def feature_page(lookup_id: int, *feature_rows: dict | None, **changes) -> dict:
    items = [
        row and {"id": row["id_track"], **row, "fetched_at": None}
        for row in feature_rows
    ]
    body = json.dumps({"audio_features": items})
    return {"lookup_id": lookup_id, **OK_RESPONSE_FIELDS, "body": body, **changes}


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    )


def create_table_df(spark, table: str, rows: list[dict]):
    """Create a DataFrame from rows using the named table's schema."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    return spark.createDataFrame(_to_arrow_table(table, rows), schema)


def land(data_dir: Path, **tables: list[dict]) -> str:
    """Append rows to the given tables in a data directory, as one new Parquet file per table."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, rows), table_dir / f"{uuid4().hex}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
