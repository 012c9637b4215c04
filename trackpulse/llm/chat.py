"""Format conversations of typed content parts as ChatML-style text with a loss mask.

A turn is written as ``<|im_start|>role``, a newline, its content, ``<|im_end|>`` and a newline.
A visitor processes its parts in order: text is escaped and written, while an image, audio clip
or document is replaced by a placeholder and recorded with its reference and expanded token count.
"""

import math
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackpulse.llm.texts import batch_by_size
from trackpulse.llm.vocabulary import Encoder, Vocabulary

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
PLACEHOLDERS = {
    kind: f"<|{kind}|>" for kind in ("image", "audio", "document", "attachment")
}
TURNS_PER_BLOCK = 1024

# Schema of a content part. Fields that do not apply to a part's type are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "reference": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_SEGMENT_SCHEMA = """
    turn_block bigint, segment int, n_turns bigint, text string,
    loss_spans array<struct<start: bigint, end: bigint>>,
    attachments array<struct<type: string, reference: string, start: bigint, n_tokens: bigint>>,
    n_tokens bigint
"""
_CHARS_PER_BATCH = 1 << 20


class MediaCosts(NamedTuple):
    """A model's token costs for each type of attachment."""

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512


def content_part(kind: str, **fields: Column | str) -> Column:
    """Build a content part struct of the given type, filling ``PART_FIELDS`` from the columns."""
    columns = {
        name: F.col(value) if isinstance(value, str) else value
        for name, value in fields.items()
    }
    values = dict.fromkeys(PART_FIELDS, F.lit(None)) | columns | {"type": F.lit(kind)}
    return F.struct(
        *(value.cast(PART_FIELDS[name]).alias(name) for name, value in values.items())
    )


def with_text_parts(turns: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a ``parts`` column that wraps each turn's plain text in a single text part."""
    return turns.withColumn("parts", F.array(content_part("text", text=text_column)))


def escape(text: str) -> str:
    """Insert an extra backslash inside every ``<|`` so that text cannot contain special tokens."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn in a formatted conversation."""
    for turn in formatted.split(TURN_START)[1:]:
        role, _, content = turn.removesuffix(TURN_END + "\n").partition("\n")
        yield unquote(role), unescape(content)


def _ceil_units(amount: float | None, unit: float = 1) -> int:
    """Return ``ceil(amount / unit)``, or 1 if the amount is missing or out of range."""
    return (
        math.ceil(amount / unit) if amount is not None and 0 < amount < 1 << 31 else 1
    )


class SegmentWriter:
    """Visitor that serializes turns into a single string. Offsets are in code points."""

    def __init__(self, costs: MediaCosts, trained_role: str):
        self._costs = costs
        self._trained_role = trained_role
        self._pieces, self._pending_text = [], []
        self._loss_spans, self._attachments = [], []
        self._n_turns, self._trained = 0, False
        self.length = 0

    def visit_turn(self, role: str | None, parts: list[dict | None] | None) -> None:
        handlers = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        self._n_turns, self._trained = self._n_turns + 1, role == self._trained_role
        self._write(f"{TURN_START}{quote(role or '')}\n")
        for part in filter(None, parts or []):
            handlers.get(part["type"], self.visit_unknown)(part)
        self._write_pending_text()
        self._write(TURN_END + "\n")

    def visit_text(self, part: dict) -> None:
        # Buffer adjacent text parts and escape them together, as a special token could span them.
        self._pending_text.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        tiles = [
            _ceil_units(part[dimension], self._costs.tile_pixels)
            for dimension in ("width", "height")
        ]
        self._attach("image", part, math.prod(tiles) * self._costs.tokens_per_tile)

    def visit_audio(self, part: dict) -> None:
        self._attach(
            "audio", part, _ceil_units(part["seconds"]) * self._costs.tokens_per_second
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document", part, _ceil_units(part["pages"]) * self._costs.tokens_per_page
        )

    def visit_unknown(self, part: dict) -> None:
        self._attach("attachment", part, 1)

    def result(self) -> dict:
        return {
            "n_turns": self._n_turns,
            "text": "".join(self._pieces),
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
        }

    def _attach(self, kind: str, part: dict, n_tokens: int) -> None:
        self._write_pending_text()
        metadata = {
            "reference": part["reference"],
            "start": self.length,
            "n_tokens": n_tokens,
        }
        self._attachments.append({"type": kind} | metadata)
        self._write(PLACEHOLDERS[kind])

    def _write_pending_text(self) -> None:
        text, self._pending_text = escape("".join(self._pending_text)), []
        if text and self._trained:
            self._loss_spans.append(
                {"start": self.length, "end": self.length + len(text)}
            )
        self._write(text)

    def _write(self, text: str) -> None:
        self._pieces.append(text)
        self.length += len(text)


def _build_segments(
    turns: Iterable[dict], costs: MediaCosts, trained_role: str, max_chars: int
) -> Iterator[dict]:
    for (conv_id, block), block_turns in groupby(
        turns, lambda turn: (turn["conv_id"], turn["turn_block"])
    ):
        segment_key = {"conv_id": conv_id, "turn_block": block, "segment": 0}
        writer = SegmentWriter(costs, trained_role)
        for turn in block_turns:
            if writer.length >= max_chars:
                yield segment_key | writer.result()
                segment_key["segment"] += 1
                writer = SegmentWriter(costs, trained_role)
            writer.visit_turn(turn["role"], turn["parts"])
        yield segment_key | writer.result()


def turn_block(turns_per_block: int = TURNS_PER_BLOCK) -> Column:
    """Bucket turn numbers into blocks. A single task writes all segments of a block."""
    return F.floor(F.col("turn") / turns_per_block).alias("turn_block")


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    costs: MediaCosts = MediaCosts(),
    trained_role: str = "assistant",
    turns_per_block: int = TURNS_PER_BLOCK,
    segment_chars: int = 1 << 18,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``; other columns are ignored.

    Returns ``text``, the ``loss_spans`` covering the trained role's text, the ``attachments`` in
    order, and ``n_tokens`` with every placeholder expanded. A conversation normally produces one
    row. Very long ones are partitioned into blocks by turn number, and a block is split at a turn
    boundary once it reaches ``segment_chars``. Sort by ``turn_block`` (nulls last) and ``segment``
    to restore the order.

    A null role or text is treated as empty, a null part is skipped, and a part of unknown type
    becomes a one-token attachment. Turns with a null number sort last. Tied and duplicate turns
    are kept, ordered by role and content. Null ids form one conversation. Text is never truncated.
    """
    sort_order = [
        F.asc_nulls_last(name) for name in ("conv_id", "turn", "role", "parts")
    ]
    blocks = turns.select(
        "conv_id", turn_block(turns_per_block), "turn", "role", "parts"
    )
    schema = StructType(
        [blocks.schema["conv_id"], *StructType.fromDDL(_SEGMENT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)
    chat_vocabulary = vocabulary.with_specials(
        [TURN_START, TURN_END, *PLACEHOLDERS.values()]
    )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(chat_vocabulary)
        rows = (row for batch in batches for row in batch.to_pylist())
        segments = _build_segments(rows, costs, trained_role, segment_chars)
        for chunk in batch_by_size(
            segments, lambda segment: len(segment["text"]), _CHARS_PER_BATCH
        ):
            token_counts = encoder.count(
                pa.array([segment["text"] for segment in chunk])
            )
            for segment, count in zip(chunk, token_counts):
                extra_tokens = sum(
                    attachment["n_tokens"] - 1 for attachment in segment["attachments"]
                )
                segment["n_tokens"] = count + extra_tokens
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    ordered = blocks.repartition("conv_id", "turn_block").sortWithinPartitions(
        *sort_order
    )
    return ordered.mapInArrow(format_partition, schema)
