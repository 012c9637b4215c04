"""Split CSV files of any size into raw records, preserving their text.

Whether a line starts a record depends on the quotes before and after it, so each block of lines is
summarized for both possible start states: outside and inside a quoted field. Only these summaries
are processed in file order. They determine each block's start and end state, which allows all
blocks to be split in parallel.
"""

import math
import re
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.session import materialize, materialize_table, register_pickle_by_value

register_pickle_by_value(__name__)

# A quoted field that is still open after this many characters is treated as unterminated.
MAX_FIELD_CHARS = 64 << 20

_BLOCK_CHARS = 1 << 19

# Array columns are indexed by the block's start state: 0 outside a quoted field, 1 inside.
_BLOCK_SCHEMA = """file_path string, file_name string, split_start bigint, place bigint, text string,
    lead_chars bigint, has_quote boolean, closes boolean, n_starts array<bigint>,
    is_open array<boolean>, n_open array<bigint>, open_chars array<bigint>"""
_BLOCK_STATE_SCHEMA = (
    "place bigint, n_before bigint, starts_inside boolean, ends_inside boolean"
)
_FRAGMENT_SCHEMA = """file_path string, file_name string, split_start bigint, place bigint,
    line_no bigint, csv_text string, whole boolean"""

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_CONTENT_RE = re.compile(_QUOTED_CONTENT_PATTERN)
_COMPLETE_FIELD_PATTERN = (
    rf'(?>"{_QUOTED_CONTENT_PATTERN}"(?![^,\r])|(?!"{_QUOTED_CONTENT_PATTERN}\Z)[^,]*)'
)
_ENDS_INSIDE_QUOTES_RE = re.compile(
    rf'(?:{_COMPLETE_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\Z'
)


def _count_chars(lines: Sequence[str]) -> int:
    return sum(map(len, lines)) + len(lines)


def _find_closing_quote_end(line: str) -> int | None:
    """Return the offset after an open field's closing quote: 0 if malformed, None if absent."""
    quote_pos = _QUOTED_CONTENT_RE.match(line).end()
    if quote_pos == len(line):
        return None
    return (
        quote_pos + 1 if line[quote_pos + 1 : quote_pos + 2] in ("", ",", "\r") else 0
    )


def _find_record_starts(
    lines: Sequence[str], starts_inside: bool
) -> tuple[list[int], range | None]:
    """Return the indices of lines that start a record, and the range of pending lines.

    Pending lines follow a quote that is still open at the end of the input. If that quote is never
    closed, each of them is a separate record.
    """
    starts = []
    pending_start = 0 if starts_inside else None
    field_chars = 0
    for i, line in enumerate(lines):
        offset = (
            _find_closing_quote_end(line)
            if pending_start is not None and field_chars < MAX_FIELD_CHARS
            else 0
        )
        if offset is None:
            field_chars += len(line) + 1
            continue
        if not offset:
            starts += range(i if pending_start is None else pending_start, i + 1)
        opens_field = '"' in line and _ENDS_INSIDE_QUOTES_RE.match(line, offset)
        pending_start = i + 1 if opens_field else None
        field_chars = 0
    return starts, None if pending_start is None else range(pending_start, len(lines))


def join_multiline_records(
    lines: Sequence[str], starts_inside: bool = False, ends_inside: bool = False
) -> Iterator[str]:
    """Yield CSV records, joining the lines spanned by a multiline quoted field.

    A quote opens a field only at the start of that field, and only if it is closed at the end of
    the field. A stray or unterminated quote therefore corrupts only its own line. If the lines
    start or end inside a field, the first or last result is a record fragment.
    """
    starts, pending = _find_record_starts(lines, starts_inside)
    if pending and not ends_inside:
        starts += pending
    for start, end in pairwise([0] * starts_inside + starts + [len(lines)]):
        record = "\n".join(lines[start:end])
        yield record if ends_inside and end == len(lines) else record.removesuffix("\r")


def _summarize_block(lines: Sequence[str]) -> dict:
    """Summarize whether a block closes an already open field, and what it leaves open."""
    quote_index = next(
        (
            i
            for i, line in enumerate(lines)
            if _find_closing_quote_end(line) is not None
        ),
        None,
    )
    starts, pending_ranges = zip(
        *(_find_record_starts(lines, in_quotes) for in_quotes in (False, True))
    )
    return {
        "lead_chars": _count_chars(lines[:quote_index]),
        "has_quote": quote_index is not None,
        "closes": quote_index is not None
        and _find_closing_quote_end(lines[quote_index]) > 0,
        "n_starts": list(map(len, starts)),
        "is_open": [pending is not None for pending in pending_ranges],
        "n_open": [len(pending or ()) for pending in pending_ranges],
        "open_chars": [
            _count_chars(lines[pending.start :]) if pending else 0
            for pending in pending_ranges
        ],
    }


def _group_lines_into_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (path, name, split_start), split_rows in groupby(rows, lambda row: row[:3]):
        for *_, block_id, first_line in split_rows:
            lines = [first_line]
            block_chars = len(first_line) + 1
            while block_chars < _BLOCK_CHARS and (row := next(split_rows, None)):
                lines.append(row[-1])
                block_chars += len(row[-1]) + 1
            split = {"file_path": path, "file_name": name, "split_start": split_start}
            block = {
                **split,
                "place": block_id,
                "text": "\n".join(lines),
                **_summarize_block(lines),
            }
            yield pa.RecordBatch.from_pylist([block])


def _resolve_block_states(summaries: pa.Table) -> pa.Table:
    """Compute the record offset and the start and end quote state of each block in a file."""
    blocks = sorted(
        summaries.to_pylist(),
        key=lambda summary: (summary["split_start"], summary["place"]),
    )
    chars_to_close = math.inf
    for block in reversed(blocks):
        block["chars_to_close"] = chars_to_close
        if block["has_quote"]:
            chars_to_close = 0 if block["closes"] else math.inf
        chars_to_close += block["lead_chars"]

    states = []
    record_offset = 0
    starts_inside = False
    for block in blocks:
        field_chars = block["open_chars"][starts_inside] + block["chars_to_close"]
        ends_inside = block["is_open"][starts_inside] and field_chars < MAX_FIELD_CHARS
        quote_state = {"starts_inside": starts_inside, "ends_inside": ends_inside}
        states.append(
            {"place": block["place"], "n_before": record_offset, **quote_state}
        )
        record_offset += block["n_starts"][starts_inside] + (
            0 if ends_inside else block["n_open"][starts_inside]
        )
        starts_inside = ends_inside
    return pa.Table.from_pylist(states)


def _split_blocks_into_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per record in each block. ``whole`` is false for a record fragment."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        starts_inside = block["starts_inside"]
        ends_inside = block["ends_inside"]
        records = list(
            join_multiline_records(
                block["text"].split("\n"), starts_inside, ends_inside
            )
        )
        first_line_no = block["n_before"] + (not starts_inside)
        is_complete = [True] * len(records)
        is_complete[0] &= not starts_inside
        is_complete[-1] &= not ends_inside
        source_cols = ("file_path", "file_name", "split_start", "place")
        columns = {name: pa.repeat(block[name], len(records)) for name in source_cols}
        line_numbers = range(first_line_no, first_line_no + len(records))
        yield pa.record_batch(
            {
                **columns,
                "line_no": line_numbers,
                "csv_text": records,
                "whole": is_complete,
            }
        )


def read_csv_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read all ``.csv`` files under a location as records of file_name, line_no and csv_text.

    ``file_name`` includes the parent directory if it is a ``batch_id=`` partition. The files are
    read eagerly and materialized in the shared directory. Lines stay in their input splits; only
    fragments of records that span blocks are shuffled.
    """
    reader = spark.read.options(recursiveFileLookup="true", pathGlobFilter="*.csv")
    batch_dir = F.regexp_extract("_metadata.file_path", r"/(batch_id=[^/]+/)[^/]+\z", 1)
    lines_df = reader.text(location, lineSep="\n").select(
        "_metadata.file_path",
        F.concat(batch_dir, "_metadata.file_name").alias("file_name"),
        "_metadata.file_block_start",
        # IDs follow row order within a split and are stable across task retries.
        F.monotonically_increasing_id().alias("place"),
        F.make_valid_utf8("value").alias("line"),
    )
    blocks_df = materialize(
        lines_df.mapInArrow(_group_lines_into_blocks, _BLOCK_SCHEMA)
    )
    states_df = (
        blocks_df.drop("text")
        .groupBy("file_path")
        .applyInArrow(_resolve_block_states, _BLOCK_STATE_SCHEMA)
    )
    resolved_df = blocks_df.join(materialize_table(states_df), "place", "left")

    complete_df = resolved_df.mapInArrow(
        _split_blocks_into_records, _FRAGMENT_SCHEMA
    ).filter("whole")
    fragments_df = (
        resolved_df.filter("starts_inside or ends_inside")
        .mapInArrow(_split_blocks_into_records, _FRAGMENT_SCHEMA)
        .filter("not whole")
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("split_start", "place", "csv_text"))
    )
    record_text = F.array_join(sorted_fragments.csv_text, "\n").alias("csv_text")
    reassembled_df = fragments_df.groupBy("file_path", "file_name", "line_no").agg(
        record_text
    )
    output_cols = ["file_name", F.col("line_no").cast("int"), "csv_text"]
    return complete_df.select(*output_cols).union(reassembled_df.select(*output_cols))
