"""Test that processing texts in chunks preserves results and keeps task memory usage low.

All texts are synthetic.
"""

import tracemalloc
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import library_tokenizer, generate_prose
from trackpulse.llm.language import LanguageFilters, _make_language_kernel
from trackpulse.llm.quality import _make_statistics_kernel
from trackpulse.llm.simhash import _fingerprint
from trackpulse.llm.texts import Texts, batch_by_size
from trackpulse.llm.vocabulary import Encoder, load_vocabulary

FRAGMENTS = ["a", "Word", "é", "'s", "7", "!", "日本", "<|endoftext|>"]
FRAGMENTS += [" ", " ", "\n", "\r", "\x1c", "\x85", "\xa0", "\u2003", "\u3000"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1
)
UNSPLIT_SIZE = 1 << 30


def to_utf8_texts(texts: list[str]) -> Texts:
    return Texts.of(pa.array(texts))


def token_ids(encoder: Encoder, texts: Texts, size: int) -> list[list[int]]:
    tokens = Texts.joined(
        encoding.tokens() for encoding in encoder.encodings(texts, size)
    )
    return [tokens.text(i).tolist() for i in range(len(texts.lengths))]


@cache
def kernel(name: str, size: int):
    if name == "statistics":
        return _make_statistics_kernel(size)
    if name == "language":
        masks = np.random.default_rng(0).integers(0, 8, (1, 1 << 10), np.uint8)
        filters = LanguageFilters(("x", "y", "z"), masks, np.zeros(3), (1, 2, 4, 7), 1)
        return _make_language_kernel(filters, size)
    if name == "fingerprint":
        return lambda texts: {name: [_fingerprint(texts.text(0), 4, 42, size)]}
    encoder = Encoder(load_vocabulary())
    return lambda texts: {
        name: sum(e.total(e.counts) for e in encoder.encodings(texts, size))
    }


@pytest.mark.parametrize("name", ["statistics", "language", "fingerprint"])
@settings(deadline=None)
@given(TEXTS, st.sampled_from([1, 9]))
def test_chunked_result_matches_unchunked_result(name, texts, size):
    chunked, unchunked = (
        pa.table(kernel(name, n)(to_utf8_texts(texts))) for n in (size, UNSPLIT_SIZE)
    )
    assert chunked.to_pylist() == unchunked.to_pylist()


def test_chunked_token_ids_match_reference_tokenizer():
    encoder = Encoder(load_vocabulary())

    @settings(deadline=None)
    @given(TEXTS, st.sampled_from([1, 9]))
    def assert_ids_match(texts, size):
        expected = library_tokenizer().encode_batch(texts, add_special_tokens=False)
        assert token_ids(encoder, to_utf8_texts(texts), size) == [
            encoding.ids for encoding in expected
        ]

    assert_ids_match()


def test_multiword_special_token_is_not_split_across_chunks():
    vocabulary = load_vocabulary().with_specials(["<new page>"])
    actual = token_ids(Encoder(vocabulary), to_utf8_texts(["<new page>"]), 1)
    assert actual == [[vocabulary.specials["<new page>"]]]


@pytest.mark.parametrize(
    "name, times_the_text",
    [("statistics", 10), ("language", 1), ("fingerprint", 1), ("tokens", 1)],
)
def test_peak_memory_is_bounded_for_long_text(name, times_the_text):
    run_kernel = kernel(name, 1 << 14)
    text = to_utf8_texts([generate_prose(10_000) * 50])
    run_kernel(to_utf8_texts(["first use"]))
    tracemalloc.start()
    run_kernel(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < times_the_text * len(text.units)


def test_batches_are_emitted_on_reaching_target_size():
    assert list(batch_by_size([1, 2, 9, 3, 1], int, 3)) == [[1, 2], [9], [3], [1]]
    assert list(batch_by_size([], int, 3)) == []
