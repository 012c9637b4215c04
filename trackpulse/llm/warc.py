"""Parallel, streaming reads and writes of WARC 1.1 archives.

Each record is a separate gzip member, which allows random access by offset. Every task attempt
writes uniquely named files, and the archive's ``manifest`` table lists only those from successful
attempts, so files left behind by lost executors are never read. Locations must be shared by all
executors and accessible through ``pyarrow.fs``.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackpulse.llm.texts import column, batch_by_size
from trackpulse.operators.joins import lookup_join
from trackpulse.session import materialize_table

MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint"

_RECORD_SCHEMA = """
    file string, offset bigint, length bigint, record_type string, record_id string, url string,
    captured_at string, page_id bigint, payload_bytes bigint, payload_digest string,
    refers_to bigint, refers_to_record string, payload binary
"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_NO_TIME = "1970-01-01T00:00:00Z"
_NO_URL = "about:blank"

_GZIP_WBITS = 31
_READ_BYTES = 1 << 16
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 1 << 10


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))


def _sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _target_uri(capture: dict) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), capture["url"] or _NO_URL
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"])


def _build_warcinfo_record(filename: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": _NO_TIME,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: trackpulse\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(capture: dict, payload: bytes, original: dict | None) -> bytes:
    """Build a response record, or a revisit with only the HTTP header if ``original`` is set."""
    digest = _sha1_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(*capture.values(), digest),
        "WARC-Date": capture["captured_at"],
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": digest,
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(*original.values(), digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["captured_at"],
            "Refers-To-Page-ID": original["page_id"],
        }
    return _serialize_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )


def _with_revisit_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` capture that each row revisits. Groups by hash, never by payload."""
    hashed = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    eligible = hashed.where(F.length("payload") >= min_bytes).select(
        "content", "capture"
    )
    original = F.min(
        F.when(F.col("capture.page_id").isNotNull(), F.col("capture"))
    ).alias("original")
    duplicates = (
        eligible.groupBy("content")
        .agg(original, F.count("*").alias("n"))
        .where("n > 1")
    )
    joined = lookup_join(
        hashed, materialize_table(duplicates.drop("n")), "content", "left"
    )
    is_revisit = ~F.col("capture.page_id").eqNullSafe(F.col("original.page_id"))
    return joined.withColumn("original", F.when(is_revisit, F.col("original"))).drop(
        "content"
    )


def write_warc(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    captured_at: str | None = None,
    file_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new location.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page id is
    written as a response and the others as revisits. Duplicate rows each get a record with the same
    type and id; a row with a null id is never the target of a revisit. Null html is written as an
    empty payload, and long html is not truncated. A missing URL becomes ``about:blank``, and spaces
    and control characters in URLs are percent-encoded. ``captured_at`` optionally names a timestamp
    column; missing timestamps default to the Unix epoch. Other columns are ignored. Empty input
    produces an archive with no WARC files.
    """
    timestamp = column(captured_at) if captured_at else F.lit(None)
    warc_date = F.coalesce(
        F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ssXXX"), F.lit(_NO_TIME)
    )
    capture = F.struct(
        "page_id", F.expr("string(url) as url"), warc_date.alias("captured_at")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(capture.alias("capture"), payload.alias("payload"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, directory = _resolve_filesystem(f"{location}/warc")
        records = (
            _build_page_record(**row) for batch in batches for row in batch.to_pylist()
        )
        for first_record in records:
            filename = f"{uuid.uuid4().hex}.warc.gz"
            filesystem.create_dir(directory)
            n_bytes = 0
            with filesystem.open_output_stream(
                f"{directory}/{filename}", None, _BATCH_BYTES
            ) as stream:
                for n_records, record in enumerate(
                    chain([_build_warcinfo_record(filename), first_record], records)
                ):
                    n_bytes += stream.write(
                        zlib.compress(record, compression_level, _GZIP_WBITS)
                    )
                    if n_records and n_bytes >= file_bytes:
                        break
            entry = {
                "file": f"warc/{filename}",
                "n_records": n_records,
                "n_bytes": n_bytes,
            }
            yield pa.RecordBatch.from_pylist([entry])

    manifest = _with_revisit_originals(captures, min_revisit_bytes).mapInArrow(
        write_partition, MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{location}/manifest")


def list_archive_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the manifest of an archive written by ``write_warc``, with full paths in ``file``."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{location}/manifest")
    return manifest.withColumn("file", F.concat(F.lit(f"{location}/"), "file"))


def _iter_gzip_members(file: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    filesystem, path = _resolve_filesystem(file)
    with filesystem.open_input_stream(path, None, _BATCH_BYTES) as stream:
        offset, buffer = 0, b""
        while buffer := buffer or stream.read(_READ_BYTES):
            decompressor, chunks, length = zlib.decompressobj(_GZIP_WBITS), [], 0
            while not decompressor.eof:
                if not (buffer := buffer or stream.read(_READ_BYTES)):
                    raise ValueError(f"{file} ends inside the record at {offset}")
                chunks.append(decompressor.decompress(buffer))
                length += len(buffer) - len(decompressor.unused_data)
                buffer = decompressor.unused_data
            yield offset, length, b"".join(chunks)
            offset += length


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch(r"-?[0-9]+", value) else None


def _parse_capture(file: str, offset: int, length: int, content: bytes) -> dict | None:
    """Parse a response or revisit record into a row. Return None for other record types."""
    headers, body = _split_header(content)
    block = body.removesuffix(b"\r\n\r\n")
    if not content.startswith(b"WARC/") or len(block) != _parse_int(
        headers.get("content-length")
    ):
        raise ValueError(
            f"the gzip member at {offset} of {file} is not one WARC record"
        )
    if headers.get("warc-type") not in ("response", "revisit"):
        return None
    http_headers, payload = _split_header(block)
    is_response = headers["warc-type"] == "response"
    digest = (
        _sha1_digest(payload) if is_response else headers.get("warc-payload-digest")
    )
    return {
        "file": file,
        "offset": offset,
        "length": length,
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "page_id": _parse_int(headers.get("page-id")),
        "payload_bytes": (
            len(payload)
            if is_response
            else _parse_int(http_headers.get("content-length"))
        ),
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": payload if is_response else None,
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batches = batch_by_size(
        rows, lambda row: _HEADER_BYTES + len(row["payload"] or ""), _BATCH_BYTES
    )
    return (pa.RecordBatch.from_pylist(batch, schema) for batch in batches)


def read_warc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Return one row per response or revisit record in the files listed in the ``file`` column.

    A response's size and digest are computed from the bytes read; a revisit's come from its
    headers. ``payload`` is null for revisits, and for all rows if ``payloads`` is false. Other
    record types are skipped. A corrupt file fails the job rather than silently dropping records.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            (file, *member)
            for batch in batches
            for file in batch["file"].to_pylist()
            for member in _iter_gzip_members(file)
        )
        captures = filter(None, (_parse_capture(*member) for member in members))
        rows = (
            capture if payloads else capture | {"payload": None} for capture in captures
        )
        return _to_record_batches(rows, arrow_schema)

    # Range partitioning gives each task one file. Hash partitioning would give some tasks several
    # files and leave a third of them empty.
    paths = files.select("file").dropna()
    records = paths.repartitionByRange(max(1, paths.count()), "file").mapInArrow(
        read_partition, schema
    )
    return records.withColumn("captured_at", F.try_to_timestamp("captured_at"))


def _read_payloads(file: str, entries: Iterable[dict]) -> Iterator[dict]:
    """Yield each index entry with its payload from ``file``. Expects entries sorted by offset."""
    filesystem, path = _resolve_filesystem(file)
    with filesystem.open_input_file(path) as stream:
        for (offset, length), record_entries in groupby(
            entries, itemgetter("offset", "length")
        ):
            content = zlib.decompress(stream.read_at(length, offset), _GZIP_WBITS)
            record = _parse_capture(file, offset, length, content) or {}
            for entry in record_entries:
                if record.get("payload_digest") != entry["payload_digest"]:
                    raise ValueError(
                        f"the record at {offset} of {file} is not the indexed one"
                    )
                yield entry | {"payload": record["payload"]}


def replay_captures(entries: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``url``, ``timestamp``, ``page_id`` and the full ``payload`` for the index entries.

    Only the required records are read, by offset. A revisit resolves to the payload of a response
    with the same digest, or null if the index has none. Each task reads a record once, however many
    of its entries reference it. Every entry produces one row, and other columns are ignored. The
    job fails if a record's digest does not match the index.
    """
    responses = index.where(F.col("record_type") == "response").groupBy(
        "payload_digest"
    )
    locations = responses.agg(
        F.min(F.struct("file", "offset", "length")).alias("place")
    )
    requested = entries.select("url", "timestamp", "page_id", "payload_digest")
    schema = StructType([*requested.drop("payload_digest").schema]).add(
        "payload", "binary"
    )
    arrow_schema = to_arrow_schema(schema)

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row | {"payload": None} for batch in batches for row in batch.to_pylist()
        )
        for file, file_rows in groupby(rows, itemgetter("file")):
            yield from _to_record_batches(
                _read_payloads(file, file_rows) if file else file_rows, arrow_schema
            )

    located = lookup_join(requested, locations, "payload_digest", "left").select(
        *requested.columns, "place.*"
    )
    return located.sortWithinPartitions("file", "offset").mapInArrow(
        replay_partition, schema
    )
