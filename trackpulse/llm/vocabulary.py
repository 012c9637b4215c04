"""A byte-level BPE tokenizer, prepared so that most pre-tokens need no merging.

A *pre-token* is a word, number, or run of symbols or white space; no token spans two. Being in
the vocabulary does not make a pre-token one token, as earlier merges may pull it apart. So
``load_vocabulary`` proves, once and before any text is read, which vocabulary strings encode
alone as themselves. ``Encoder`` looks those up, and merges only the other distinct pre-tokens.
The ids are exactly those of the ``tokenizers`` library.
"""

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from trackpulse.llm.texts import (
    N_CODE_POINTS,
    SPACE,
    WORD_END,
    Texts,
    iter_text_chunks,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A pre-token is merged once per chunk, so larger chunks save work.
ENCODING_CHUNK_BYTES = 3 << 20

# Merging in step costs the square of the length; the library's heap takes longer pre-tokens.
_MAX_STEPPED_BYTES = 48

_NO_MERGE = np.iinfo(np.uint32).max
_UNSEEN, _LETTER, _NUMBER, _SYMBOL, _WHITE = range(5)

# The endings that form one pre-token with an apostrophe before them.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class Vocabulary(NamedTuple):
    """What tasks need of a tokenizer. ``pairs`` and ``merged`` are in the order of merging."""

    definition: str
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    whole_strings: pa.Array
    whole_ids: np.ndarray
    specials: dict[str, int]
    n_ids: int

    def with_specials(self, strings: Sequence[str]) -> "Vocabulary":
        """This vocabulary with further strings that are one token wherever they occur."""
        fresh = [string for string in strings if string not in self.specials]
        added = {string: self.n_ids + at for at, string in enumerate(fresh)}
        return self._replace(
            specials=self.specials | added, n_ids=self.n_ids + len(added)
        )


def _byte_alphabet() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, others from 256."""
    hidden = [
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    ]
    return [
        chr(256 + hidden.index(byte) if byte in hidden else byte) for byte in range(256)
    ]


def _is_plain_byte_bpe(settings: dict) -> bool:
    model = settings["model"]
    splitter = settings["pre_tokenizer"] or {}
    options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    edges = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], splitter.get("type"), settings["normalizer"])
        == ("BPE", "ByteLevel", None)
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
        and not any(model[option] for option in options)
        and not any(token[edge] for token in settings["added_tokens"] for edge in edges)
    )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``tokenizers`` file and prove its whole tokens. Executors do not need the file.

    The default is ``DEFAULT_TOKENIZER`` in the folder that ``TOKENIZER_DIR`` names.
    """
    return _build_verified_vocabulary(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@cache
def _build_verified_vocabulary(path: str) -> Vocabulary:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    definition = tokenizer.to_str()
    settings = json.loads(definition)
    if not _is_plain_byte_bpe(settings):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer without normalisation"
        )

    ids = settings["model"]["vocab"]
    merges = settings["model"]["merges"]
    model = tokenizer.model
    byte_of = {character: byte for byte, character in enumerate(_byte_alphabet())}
    specials = {token["content"]: token["id"] for token in settings["added_tokens"]}
    whole = {
        bytes(byte_of[character] for character in string): number
        for string, number in ids.items()
        if string not in specials
        and [token.id for token in model.tokenize(string)] == [number]
    }
    return Vocabulary(
        definition=definition,
        byte_ids=np.array([ids[character] for character in byte_of], np.int32),
        pairs=np.array(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        ),
        merged=np.array([ids[left + right] for left, right in merges], np.int32),
        whole_strings=pa.array(list(whole), pa.large_binary()),
        whole_ids=np.array(list(whole.values()), np.int32),
        specials=specials,
        n_ids=max((ids | specials).values()) + 1,
    )


class Encoding(NamedTuple):
    """Texts as the numbers of their distinct pre-tokens, and the tokens of each of those."""

    pre_tokens: Texts
    is_whole: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    ids: np.ndarray

    def total(self, amounts: np.ndarray) -> np.ndarray:
        """For each text, the sum of an amount that is given per distinct pre-token."""
        return np.diff(
            lengths_to_offsets(amounts[self.pre_tokens.units])[self.pre_tokens.offsets]
        )

    def tokens(self) -> Texts:
        """The texts as token ids."""
        numbers, text_offsets = self.pre_tokens
        counts = self.counts[numbers]
        placed = lengths_to_offsets(counts)
        sources = np.repeat(self.starts[numbers] - placed[:-1], counts) + np.arange(
            placed[-1]
        )
        return Texts(self.ids[sources], placed[text_offsets])


class Encoder:
    """Encodes chunks of texts inside one task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pair_ranks = pd.Index(vocabulary.pairs)
        self._kinds = np.full(N_CODE_POINTS, _UNSEEN, np.uint8)
        self._library = None

        specials = sorted((string.encode() for string in vocabulary.specials), key=len)[
            ::-1
        ]
        special_ids = [vocabulary.specials[string.decode()] for string in specials]
        self._specials = re.compile(b"|".join(map(re.escape, specials)) or b"(?!)")
        self._may_cut = not any(WORD_END.search(string, 1) for string in specials)
        self._whole_ids = np.append(
            np.array(special_ids, np.int32), vocabulary.whole_ids
        )
        self._whole_strings = pa.concat_arrays(
            [pa.array(specials, pa.large_binary()), vocabulary.whole_strings]
        )

    def encode(self, texts: Texts) -> Encoding:
        """Split UTF-8 texts into pre-tokens, look up the whole ones and merge the rest."""
        cuts = self._pre_token_offsets(texts)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(texts.units)]
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, buffers
        ).dictionary_encode()
        proven = (
            pc.index_in(coded.dictionary, self._whole_strings).fill_null(-1).to_numpy()
        )
        is_whole = proven >= 0

        # Each distinct pre-token starts as its bytes, and its tokens overwrite the first of them.
        distinct = Texts.of(coded.dictionary)
        starts = distinct.offsets[:-1]
        ids = self._vocabulary.byte_ids[distinct.units]
        ids[starts[is_whole]] = self._whole_ids[proven[is_whole]]
        counts = np.where(is_whole, 1, distinct.lengths)
        long_ones = np.flatnonzero(counts > _MAX_STEPPED_BYTES)
        self._merge_in_step(ids, starts, counts)
        for number in long_ones:
            tokens = self._merge_alone(distinct.text(number).tobytes().decode())
            ids[starts[number] : starts[number] + len(tokens)], counts[number] = (
                tokens,
                len(tokens),
            )

        pre_tokens = Texts(
            coded.indices.to_numpy(), np.searchsorted(cuts, texts.offsets)
        )
        return Encoding(pre_tokens, is_whole, starts, counts, ids)

    def encodings(
        self, texts: Texts, size: int = ENCODING_CHUNK_BYTES
    ) -> Iterator[Encoding]:
        """Encode texts of any length one stretch at a time, which gives the very same tokens.

        No pre-token runs on from a word into white space. If a special string does, it could be
        cut in two, so such a vocabulary's texts are taken in one piece.
        """
        return map(self.encode, texts.stretches(size) if self._may_cut else [texts])

    def count(self, strings: pa.Array) -> Iterator[int]:
        """The number of tokens in each of the strings."""
        for texts in iter_text_chunks(strings, ENCODING_CHUNK_BYTES):
            yield from sum(
                own.total(own.counts) for own in self.encodings(texts)
            ).tolist()

    def _pre_token_offsets(self, texts: Texts) -> np.ndarray:
        """Where pre-tokens start, in bytes. A special string is one, and parts its text in two."""
        data = texts.units.tobytes()
        bounds = (
            zip(texts.offsets, texts.offsets[1:]) if self._specials.search(data) else []
        )
        specials = [
            hit.span()
            for ends in bounds
            for hit in self._specials.finditer(data, *ends)
        ]
        parts = Texts(
            texts.units, np.union1d(texts.offsets, np.array(specials, np.int64))
        )

        starts = np.zeros(len(data) + 1, bool)
        starts[np.append((texts.units & 0xC0) != 0x80, True)] = self._split(
            parts.decoded()
        )
        for start, end in specials:
            starts[start + 1 : end] = False
        return np.flatnonzero(starts)

    def _split(self, parts: Texts) -> np.ndarray:
        """For each code point, and the end, whether a pre-token starts there."""
        points = parts.units
        kinds = self._kinds_of(parts.units)
        edges = np.zeros(len(points) + 1, bool)
        edges[parts.offsets] = True

        # The last white space before anything else stands alone, or leads it if it is a blank.
        last_white = (kinds[:-1] == _WHITE) & (kinds[1:] != _WHITE) & ~edges[1:-1]
        starts = edges.copy()
        starts[1:-1] |= (kinds[1:] != kinds[:-1]) & (points[:-1] != SPACE)
        starts[:-2] |= last_white

        apostrophes = np.flatnonzero(starts[:-1] & (points == ord("'")))
        for ending in _CONTRACTIONS:
            found = apostrophes
            for step, letter in enumerate(ending, 1):
                found = found[~edges[found + step]]
                found = found[points[found + step] == ord(letter)]
            starts[found + 1], starts[found + 1 + len(ending)] = False, True
        return starts

    def _kinds_of(self, points: np.ndarray) -> np.ndarray:
        """Classify new characters by asking the library, whose Unicode version thus applies."""
        kinds = self._kinds.take(points)
        unseen = kinds == _UNSEEN
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        probes = {"a": _LETTER, "1": _NUMBER, "!": _SYMBOL}
        for point in pd.unique(points[unseen]):
            joined = (
                kind
                for probe, kind in probes.items()
                if len(split(probe + chr(point))) == 1
            )
            self._kinds[point] = next(joined, _WHITE)
        kinds[unseen] = self._kinds[points[unseen]]
        return kinds

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pair_ranks.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_in_step(
        self, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Merge all short pre-tokens at once, updating ``ids`` and ``counts``.

        Those of equal length are the rows of a matrix, closed by a column of -1. Each row merges
        its best pair, and so joins the rows that are one shorter, until it has no pair left.
        """
        widest = int(counts[counts <= _MAX_STEPPED_BYTES].max(initial=0))
        active = np.empty(0, np.int64)
        symbols = np.empty((0, widest + 1), np.int32)
        ranks = np.empty((0, widest + 1), np.uint32)
        for width in range(widest, 0, -1):
            fresh = np.flatnonzero(counts == width) if width > 1 else active[:0]
            entering = np.full((len(fresh), width + 1), -1, np.int32)
            entering[:, :-1] = ids[starts[fresh, None] + np.arange(width)]
            active = np.append(active, fresh)
            symbols = np.vstack([symbols, entering])
            ranks = np.vstack(
                [ranks, self._ranks(entering, np.roll(entering, -1, axis=1))]
            )

            rows = np.arange(len(active))
            at = ranks.argmin(axis=1)
            best = ranks[rows, at]
            done = best == _NO_MERGE
            ids[starts[active[done], None] + np.arange(width)] = symbols[done, :-1]
            counts[active[done]] = width

            kept = np.ones(symbols.shape, bool)
            kept[done] = kept[rows, at + 1] = False
            symbols = symbols[kept].reshape(-1, width)
            ranks = ranks[kept].reshape(-1, width)
            active = active[~done]
            at = at[~done]
            merged = self._vocabulary.merged[best[~done]]
            rows = rows[: len(active)]
            symbols[rows, at] = merged
            ranks[rows, at - 1] = self._ranks(symbols[rows, at - 1], merged)
            ranks[rows, at] = self._ranks(merged, symbols[rows, at + 1])

    def _merge_alone(self, pre_token: str) -> list[int]:
        self._library = self._library or Tokenizer.from_str(self._vocabulary.definition)
        return self._library.encode_batch_fast([pre_token], add_special_tokens=False)[
            0
        ].ids
