"""Bin-pack documents into fixed-capacity sequences using a histogram of piece lengths.

Best-fit decreasing treats pieces of equal length as interchangeable, so it can run on their counts
and the plan size is bounded by the capacity alone. Each piece is then joined to its planned slot by
its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.llm.texts import (
    Kernel,
    Texts,
    column,
    columns_except,
    lengths_to_offsets,
    offsets_to_segment_ids,
    with_text_metrics,
)
from trackpulse.llm.vocabulary import ENCODING_CHUNK_BYTES, Encoder, Vocabulary
from trackpulse.session import materialize_table

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
)


class SlotRange(NamedTuple):
    """Slot assignments for pieces of one length with ranks in ``[first_rank, end_rank)``.

    The pieces fill consecutive sequences, ``per_sequence`` in each, contiguously from
    ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    end_id: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and split only those that exceed ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (token IDs as little-endian
    uint32). Only a document's first piece may be shorter than ``capacity``. A null or empty text
    yields a single piece containing just ``end_id``. Duplicate rows each produce their own pieces.
    Other input columns are dropped.
    """

    def make_kernel() -> Kernel:
        encoder = Encoder(vocabulary)

        def tokenize_and_split(texts: Texts) -> dict:
            tokens = Texts.joined(
                encoding.tokens() for encoding in encoder.encodings(texts)
            )
            ids = np.insert(tokens.units, tokens.offsets[1:], end_id).astype("<u4")
            doc_offsets = lengths_to_offsets(tokens.lengths // capacity + 1)
            doc_idx = offsets_to_segment_ids(doc_offsets)
            piece_idx = np.arange(len(doc_idx)) - doc_offsets[doc_idx]
            end = tokens.lengths[doc_idx] % capacity + 1 + piece_idx * capacity
            length = np.minimum(end, capacity)

            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(length) * ids.itemsize),
                pa.py_buffer(ids),
            ]
            piece_token_ids = pa.Array.from_buffers(
                pa.large_binary(), len(doc_idx), buffers
            )
            fields = [
                piece_idx.astype(np.int32),
                end - length,
                length,
                piece_token_ids.cast(pa.binary()),
            ]
            pieces = pa.StructArray.from_arrays(
                fields, ["piece", "start", "length", "ids"]
            )
            return {"pieces": pa.ListArray.from_arrays(doc_offsets, pieces)}

        return tokenize_and_split

    texts_df = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    tokenized_df = with_text_metrics(
        texts_df, "text", make_kernel, _PIECES_SCHEMA, ENCODING_CHUNK_BYTES
    )
    return tokenized_df.select("doc_id", F.inline("pieces"))


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing bin packing on a mapping of piece length to piece count.

    Consecutive sequences with the same layout form a run and are filled together. Each length adds
    at most two runs, and a run holds fewer than ``sqrt(2 * capacity)`` distinct lengths, so the plan
    has fewer than ``(2 * capacity) ** 1.5`` entries regardless of the number of pieces.
    """
    plan, n_sequences = [], 0
    open_runs: list[tuple[int, int, int]] = (
        []
    )  # (free capacity, first sequence ID, sequence count)
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while remaining := count - n_placed:
            best_fit_idx = bisect_left(open_runs, (length,))
            is_new_run = best_fit_idx == len(open_runs)
            free, first_seq, run_size = (
                (capacity, n_sequences, remaining)
                if is_new_run
                else open_runs.pop(best_fit_idx)
            )
            per_seq = min(free // length, remaining)
            n_used = min(run_size, remaining // per_seq)
            plan.append(
                SlotRange(
                    length,
                    n_placed,
                    n_placed + n_used * per_seq,
                    per_seq,
                    first_seq,
                    capacity - free,
                )
            )
            n_placed += n_used * per_seq
            insort(open_runs, (free - per_seq * length, first_seq, n_used))
            if is_new_run:
                n_sequences += n_used
            elif n_used < run_size:
                insort(open_runs, (free, first_seq + n_used, run_size - n_used))
    return plan


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Return ``length``, a zero-based ``rank`` within that length, and the piece as struct ``row``.

    To avoid skew on frequent lengths, rows are salted, numbered within each salt bucket, and offset
    by the size of the preceding buckets. The salt and sort order depend only on row content, so
    ranks are deterministic across task retries.
    """
    n_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_df = pieces.select("length", F.struct("*").alias("row"))
    salted_df = rows_df.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(n_salts)))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("length", "salt").count().withColumn("base", bucket_offset)
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("row")) - 1
    )
    numbered_df = salted_df.withColumn("place", local_rank).join(
        offsets_df, ["length", "salt"], "left"
    )
    return numbered_df.select(
        "length", (F.col("base") + F.col("place")).alias("rank"), "row"
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add a zero-based, gap-free ``sequence_id`` and ``offset`` to rows based on their ``length``.

    Tied and duplicate rows each get their own slot, and the layout is deterministic. Rows whose
    length is null or outside ``[1, capacity]`` get nulls. Existing ``sequence_id`` and ``offset``
    columns are overwritten and all others are preserved. Empty input produces empty output.
    """
    materialized_df = materialize_table(
        pieces.select(*columns_except(pieces, "sequence_id", "offset"))
    )
    valid_df = materialized_df.filter(F.col("length").between(1, capacity))
    plan = plan_slots(dict(valid_df.groupBy("length").count().collect()), capacity)
    plan_array = np.array(plan, np.int64).reshape(-1, len(SlotRange._fields))
    slots_df = pieces.sparkSession.createDataFrame(
        pa.table(list(plan_array.T), names=SlotRange._fields)
    )

    ranked_df = _rank_within_length(materialized_df)
    in_range = (ranked_df["rank"] >= slots_df["first_rank"]) & (
        ranked_df["rank"] < slots_df["end_rank"]
    )
    same_length = ranked_df["length"] == slots_df["length"]
    assigned_df = ranked_df.join(F.broadcast(slots_df), same_length & in_range, "left")
    slot_idx = F.col("rank") - F.col("first_rank")
    return assigned_df.select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) div per_sequence AS sequence_id"),
        (
            F.col("first_offset")
            + slot_idx % F.col("per_sequence") * slots_df["length"]
        ).alias("offset"),
    )


def plan_layout(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024
) -> DataFrame:
    """Split and pack documents, replacing each piece's ``ids`` with the checksum ``ids_crc32``."""
    pieces = split_into_pieces(docs, vocabulary, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated ``ids``, ``offsets`` and ``doc_ids``.

    Each group is a single sequence, so its token count is bounded by the capacity.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )
