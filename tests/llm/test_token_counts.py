"""Test token counts and IDs against the tokenizers library."""

import json
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    library_tokenizer,
    get_executed_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from trackpulse.llm import queries
from trackpulse.llm.texts import Texts
from trackpulse.llm.token_counts import with_token_counts
from trackpulse.llm.vocabulary import Encoder, load_vocabulary

EDGE_CASE_FRAGMENTS = ["'", "s", "re", "ll", " ", "  ", "\n", "\xa0", "\x1c", "7"]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|", "ab" * 30]


def reference_token_ids(texts, tokenizer=None) -> list[list[int]]:
    tokenizer = tokenizer or library_tokenizer()
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def actual_token_ids(texts, vocabulary) -> list[list[int]]:
    tokens = Encoder(vocabulary).encode(Texts.of(pa.array(texts, pa.string()))).tokens()
    return [tokens.text(i).tolist() for i in range(len(texts))]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        )
    )
)
def test_token_ids_match_reference_tokenizer(texts):
    assert actual_token_ids(texts, load_vocabulary()) == reference_token_ids(texts)


def test_special_token_is_not_matched_across_texts():
    texts = ["a <|endof", "text|> b", "we'", "re"]
    assert actual_token_ids(texts, load_vocabulary()) == reference_token_ids(texts)


def test_token_unreachable_by_merges_is_excluded_from_fast_path(tmp_path):
    definition = json.loads(library_tokenizer().to_str())
    single_chars = [token for token in definition["model"]["vocab"] if len(token) == 1]
    tokens = [*single_chars, "bc", "ab", "abc"]
    definition["model"]["vocab"] = {
        token: token_id for token_id, token in enumerate(tokens)
    }
    definition["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    definition["added_tokens"] = []
    path = tmp_path / "tiny.json"
    path.write_text(json.dumps(definition))

    vocabulary = load_vocabulary(str(path))
    fast_path_tokens = vocabulary.whole_strings.to_pylist()
    assert b"ab" in fast_path_tokens and b"abc" not in fast_path_tokens
    assert actual_token_ids(["abc"], vocabulary) == [
        [tokens.index("a"), tokens.index("bc")]
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_counts_edge_case_texts_and_flags_those_over_limit(spark):
    texts = [*EDGE_CASE_TEXTS, " a" * 1024, " a" * 1025]
    docs = with_conflicting_columns(documents(spark, texts), "N_Tokens", "over_limit")
    counts_df = with_token_counts(docs, load_vocabulary())
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == [
        (doc_id, len((texts[doc_id] or "").encode()), len(ids), len(ids) > 1024)
        for doc_id, ids in enumerate(reference_token_ids(texts))
    ]


def test_empty_table(spark):
    assert with_token_counts(documents(spark, []), load_vocabulary()).collect() == []


def test_sample_corpus_is_counted_in_one_pass_without_shuffle(spark, data_root):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_root, "documents")
    }
    counts_df = queries.token_counts(spark, str(data_root / "sf0.01"))
    expected = zip(texts, map(len, reference_token_ids(texts.values())))
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == sorted(expected)
    plan = get_executed_plan(counts_df.filter("over_limit"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
