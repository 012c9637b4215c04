"""Measuring texts inside tasks, many at a time, as flat NumPy arrays.

A task takes its texts in chunks of a fixed number of bytes. A longer text is a chunk by itself
and is never cut short. Working arrays are many times larger than their text, so kernels go
through such a chunk in stretches that end between words, and add up what they find.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 18
N_CODE_POINTS = 0x110000
SPACE = 0x20

# The place before ASCII white space that follows no white space of any script, in UTF-8.
_WHITESPACE_BYTES = [
    chr(point).encode() for point in range(0x3001) if chr(point).isspace()
]
WORD_END = re.compile(
    rb"(?=\s)" + b"".join(b"(?<!%s)" % re.escape(own) for own in _WHITESPACE_BYTES)
)

# An odd 64-bit multiplier (2^64 over the golden ratio) and its inverse modulo 2^64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_BASE_INVERSE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))

Item = TypeVar("Item")


def iter_split_bounds(utf8: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Starts and ends that cover the bytes. A stretch ends with the word that fills its size."""
    start = 0
    while found := WORD_END.search(utf8.data, start + size):
        yield start, found.start()
        start = found.start()
    yield start, len(utf8)


class Texts(NamedTuple):
    """Texts end to end: text ``i`` is ``units[offsets[i]:offsets[i + 1]]``.

    The units are UTF-8 bytes at first, and may become code points or token ids.
    """

    units: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """The bytes of Arrow strings. Null becomes the empty text."""
        filled = strings.cast(pa.large_binary()).fill_null(b"")
        _, bounds, data = filled.buffers()
        offsets = np.frombuffer(bounds, np.int64, len(filled) + 1, 8 * filled.offset)
        units = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(units, offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The number of units in each text."""
        return np.diff(self.offsets)

    def text(self, number: int) -> np.ndarray:
        """The units of one text."""
        return self.units[self.offsets[number] : self.offsets[number + 1]]

    def stretches(self, size: int) -> Iterator["Texts"]:
        """UTF-8 texts, about ``size`` bytes at a time. Each stretch lists all, if only as empty."""
        for start, end in iter_split_bounds(self.units, size):
            yield Texts(
                self.units[start:end], np.clip(self.offsets, start, end) - start
            )

    @classmethod
    def joined(cls, stretches: Iterable["Texts"]) -> "Texts":
        """Consecutive stretches as whole texts again, whatever their units have become."""
        units, offsets = zip(*stretches)
        return cls(np.concatenate(units), sum(offsets))

    def decoded(self) -> "Texts":
        """The same texts as code points."""
        points = np.frombuffer(self.units.tobytes().decode().encode("utf-32-le"), "<u4")
        followers = np.flatnonzero((self.units & 0xC0) == 0x80)
        return Texts(points, self.offsets - np.searchsorted(followers, self.offsets))

    def normalised(self, table: np.ndarray) -> "Texts":
        """Each text as its words, each followed by one space.

        ``table`` maps every unit to its normal form, or to a space if it separates words.
        """
        units = np.insert(table.take(self.units), self.offsets[1:], SPACE)
        kept = units != SPACE
        kept[1:] = kept[1:] | kept[:-1]
        padded = self.offsets + np.arange(len(self.offsets))
        return Texts(
            units[kept], padded - np.searchsorted(np.flatnonzero(~kept), padded)
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Of normalised texts: the offsets of all words, and those of each text among the words."""
        word_offsets = np.append(0, np.flatnonzero(self.units == SPACE) + 1)
        return word_offsets, np.searchsorted(word_offsets, self.offsets)


Kernel = Callable[[Texts], Mapping[str, object]]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths start when laid end to end, then where the last ends."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each position, the number of the stretch that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def all_unicode_chars() -> np.ndarray:
    """Every code point as a string, for building lookup tables."""
    return np.arange(N_CODE_POINTS, dtype="<u4").view("<U1")


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """64-bit values, changed one to one so that their high bits depend on all bits."""
    return (hashes ^ (hashes >> np.uint64(32))) * HASH_BASE


def span_hasher(units: np.ndarray, cuts: np.ndarray) -> Callable[[int], np.ndarray]:
    """A function of ``n`` that hashes each span from one of the ``cuts`` to the n-th after it.

    The hash is polynomial, so a span of any length costs one difference of two running sums.
    """
    powers = np.cumprod(np.broadcast_to(HASH_BASE, len(units) + 1))
    # Base^-cut equals base^(length - cut) over base^length, which saves a table of inverses.
    unshift = powers[len(units) - cuts] * np.uint64(
        pow(int(_HASH_BASE_INVERSE), len(units), 2**64)
    )
    powers[1:] *= units
    sums = np.cumsum(powers, out=powers)[cuts]
    return lambda n: mix_hashes((sums[n:] - sums[:-n]) * unshift[:-n])


def iter_text_chunks(
    strings: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Texts]:
    """All the strings, in order, in chunks of at most that size or else of one text."""
    units, offsets = Texts.of(strings)
    first = 0
    while first < len(strings):
        end = max(
            first + 1,
            np.searchsorted(offsets, offsets[first] + chunk_bytes, "right") - 1,
        )
        yield Texts(
            units[offsets[first] : offsets[end]],
            offsets[first : end + 1] - offsets[first],
        )
        first = end


def batch_by_size(
    items: Iterable[Item], size_of: Callable[[Item], int], size: int
) -> Iterator[list[Item]]:
    """All the items, in order, in groups that exceed that size by less than their last item."""
    held, total = [], 0
    for item in items:
        held.append(item)
        total += size_of(item)
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def column(name: str) -> Column:
    """The column of exactly that name, even if it holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(rows: DataFrame, *names: str) -> list[Column]:
    """All columns but those named, in whatever case they are written."""
    taken = {name.lower() for name in names}
    return [column(name) for name in rows.columns if name.lower() not in taken]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that no column of ``rows`` has."""
    taken = {own.lower() for own in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_text_metrics(
    rows: DataFrame,
    text: str,
    make_kernel: Callable[[], Kernel],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, computed from the column ``text``, without a shuffle.

    Each task calls ``make_kernel`` once, and the kernel on each chunk; it returns one value per
    text for every column. Only the text travels to Python. Columns of the same names are replaced.
    """
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(fields))

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for strings in batches:
            for found in map(kernel, iter_text_chunks(strings, chunk_bytes)):
                arrays = [
                    pa.array(found[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    measures = F.arrow_udf(measure, fields)(column(text).cast("string"))
    # Unpacked by a generator, since a filter on a plain projection would run the kernel again.
    return rows.select(
        *columns_except(rows, *fields.names), F.inline(F.array(measures))
    )
