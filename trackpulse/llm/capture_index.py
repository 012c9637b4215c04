"""Build a globally sorted index of archived captures with an external merge sort.

Each task sorts its captures into runs of bounded size. Sampled split keys range-partition every
run into slices, one per index partition, and a loser tree merges the slices of each partition.
Split keys are full sort keys, so even the captures of a single URL can span many partitions.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType

from trackpulse.operators.ranking import with_global_row_number
from trackpulse.session import materialize_table

# File and offset are tiebreakers that give a total order.
SORT_KEY = ("url_key", "timestamp", "file", "offset")
SAMPLES_PER_PART = 16

_DETAIL_COLUMNS = (
    "length",
    "url",
    "record_type",
    "page_id",
    "payload_bytes",
    "payload_digest",
    "refers_to",
)
_LINES_PER_BATCH = 10_000

# Capture groups: host (without userinfo or "www."), port, path and query string.
_URL_PATTERN = (
    r"://(?:[^/?#]*@)?(?:www\.)?([^/?#]*?)(:[0-9]+)?(/[^?#]*)?(?:\?([^#]*))?(?:#|\z)"
)


def url_key(url: Column) -> Column:
    """A key like ``org,example,blog)/a?x=1&y=2``, under which a site's pages sort together.

    It ignores case, scheme, user, ``www.``, the usual ports, the order of parameters and the
    fragment. What has no ``://`` is only lower-cased, and null is empty.
    """
    lower_url = F.lower(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(lower_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_params = F.array_join(F.sort_array(F.split(query, "&")), "&")
    key = F.concat_ws(
        "",
        F.array_join(F.reverse(F.split(host, "[.]")), ","),
        F.when(~port.isin(":80", ":443"), port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query != "", F.concat(F.lit("?"), sorted_params)),
    )
    return F.when(lower_url.contains("://"), key).otherwise(lower_url)


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge runs of ``(key, ...)`` tuples, each sorted by key, using a loser tree.

    Each internal node stores the loser of its comparison, so replacing the winner takes only one
    comparison per level on its path to the root. The merge is stable: equal keys keep run order.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)

    def read_next(run_index: int) -> tuple:
        entry = next(iterators[run_index], None)
        return (
            (True, (), run_index, None)
            if entry is None
            else (False, entry[0], run_index, entry)
        )

    winners = [None] * n_runs + [read_next(run_index) for run_index in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1] if n_runs else (True,)
    while not winner[0]:
        _, _, run_index, entry = winner
        yield entry
        winner = read_next(run_index)
        node = (n_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _to_keyed_entries(columns: Sequence[pa.Array]) -> list[tuple[tuple, tuple]]:
    """Convert Arrow columns to one ``(sort key, remaining values)`` pair per row."""
    values = [column.to_pylist() for column in columns]
    return list(zip(zip(*values[: len(SORT_KEY)]), zip(*values[len(SORT_KEY) :])))


def _sample_split_keys(captures: DataFrame, part_size: int) -> list[tuple]:
    """Sample the range boundaries for partitions of about ``part_size`` rows."""
    is_sampled = F.pmod(F.xxhash64(*SORT_KEY), F.lit(part_size)) < SAMPLES_PER_PART
    ranked = with_global_row_number(
        captures.where(is_sampled).select(*SORT_KEY).distinct(), SORT_KEY, "rank"
    )
    boundaries = ranked.where(F.col("rank") % SAMPLES_PER_PART == 0).drop("rank")
    return sorted(map(tuple, boundaries.collect()))


def _sorted_slices(
    captures: DataFrame, split_keys: list[tuple], run_size: int
) -> DataFrame:
    """Sort captures into runs and split each run into one ``slice`` per ``index_part``."""
    schema = (
        StructType()
        .add("index_part", IntegerType())
        .add("slice", ArrayType(captures.schema))
    )
    arrow_schema = to_arrow_schema(schema)

    def sort_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry for batch in batches for entry in _to_keyed_entries(batch.columns)
        )
        while run := sorted(islice(entries, run_size), key=lambda entry: entry[0]):
            slices = [
                {"index_part": part, "slice": [key + details for key, details in group]}
                for part, group in groupby(
                    run, lambda entry: bisect_right(split_keys, entry[0])
                )
            ]
            yield pa.RecordBatch.from_pylist(slices, arrow_schema)

    return captures.mapInArrow(sort_and_split, schema)


def index_captures(
    records: DataFrame, run_size: int = 50_000, part_size: int = 50_000
) -> DataFrame:
    """Convert ``read_warc`` rows to index lines, numbered by ``index_part`` and ``index_line``.

    Lines are ordered by ``url_key`` and the 14-digit ``timestamp``, so each URL's history is
    contiguous. Ties are broken by file and offset, duplicate rows are kept, and a missing URL or
    time becomes an empty string and sorts first. A task holds one run or one partition in memory
    at a time, and one key per partition is collected to the driver. Other columns are ignored,
    and empty input gives an empty result.
    """
    keyed = records.select(
        url_key(F.col("url")).alias("url_key"),
        F.date_format("captured_at", "yyyyMMddHHmmss").alias("timestamp"),
        "file",
        "offset",
        *_DETAIL_COLUMNS,
    )
    captures = materialize_table(
        keyed.fillna({"timestamp": "", "file": "", "offset": -1})
    )
    split_keys = _sample_split_keys(captures, part_size)
    slices = _sorted_slices(captures, split_keys, run_size)
    position_schema = StructType.fromDDL("index_part int, index_line bigint")
    schema = StructType([*position_schema, *captures.schema])
    arrow_schema = to_arrow_schema(schema)

    def merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[0].to_pylist(), batch["slice"])
        )
        for part, group in groupby(rows, lambda row: row[0]):
            merged = enumerate(
                merge_runs(
                    [_to_keyed_entries(run.values.flatten()) for _, run in group]
                )
            )
            lines = (
                (part, line_number, *key, *details)
                for line_number, (key, details) in merged
            )
            while chunk := list(islice(lines, _LINES_PER_BATCH)):
                yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    partitioned = slices.repartition(len(split_keys) + 1, "index_part")
    return partitioned.sortWithinPartitions("index_part").mapInArrow(
        merge_slices, schema
    )


def summarize_capture_histories(index: DataFrame) -> DataFrame:
    """Return the first index position, capture and revisit counts and time range per ``url_key``."""
    return index.groupBy("url_key").agg(
        F.min(F.struct("index_part", "index_line")).alias("starts_at"),
        F.count("*").alias("n_captures"),
        F.count_if(F.col("record_type") == "revisit").alias("n_revisits"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
