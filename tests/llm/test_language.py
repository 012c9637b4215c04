"""Test language identification against exact n-gram sets and on held-out documents."""

import random
import re

import pytest

from corpus_pipeline import keep_known_languages
from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_prose,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from trackpulse.llm import queries
from trackpulse.llm.corpus import held_out, fit_language_model
from trackpulse.llm.language import fit_language_filters, with_language

EXAMPLES = [(generate_prose(400, lang=lang), lang) for lang in SYLLABLES]


def fit_filters(spark, examples, **options):
    return fit_language_filters(
        table(spark, "text string, lang string", examples), **options
    )


def ngrams(text: str) -> list[str]:
    letters = "".join(char.lower()[0] if char.isalpha() else " " for char in text)
    normalized = re.sub(" +", " ", f" {letters} ")
    return [
        normalized[i : i + n] for n in (2, 4) for i in range(len(normalized) - n + 1)
    ]


def exact_answer(text: str | None) -> tuple[str, float]:
    if not (grams := ngrams(text or "")):
        return "und", 0.0
    known = {lang: set(ngrams(example)) for example, lang in EXAMPLES}
    scores = {
        lang: sum(gram in known[lang] for gram in grams) / len(grams)
        for lang in sorted(known)
    }
    return max(scores.items(), key=lambda pair: pair[1])


def test_large_filters_match_exact_sets_including_edge_cases(spark):
    filters = fit_filters(
        spark, [*EXAMPLES, (None, "xx"), ("12", "yy"), ("abc", None)], slot_bits=22
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n, n, lang) for lang in SYLLABLES for n in (1, 5, 50)),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "lang_pred", "SCORE")
    actual = collect_sorted_rows(
        with_language(docs, filters), "doc_id", "lang_pred", "score"
    )
    _, languages, scores = zip(*actual)
    expected_languages, expected_scores = zip(*map(exact_answer, texts))
    assert filters.languages == ("de", "el", "en")
    assert languages == expected_languages and scores == pytest.approx(
        expected_scores, abs=1e-4
    )


def test_scores_are_corrected_for_false_positives_of_saturated_filter(spark):
    rng = random.Random(0)

    def random_text(first: int, n_letters: int) -> str:
        return "".join(chr(first + rng.randrange(500)) for _ in range(n_letters))

    known = random_text(0xAC00, 100)
    unknown = random_text(0x6000, 300)
    filters = fit_filters(
        spark,
        [(random_text(0x4E00, 1_500), "crowded"), (known, "sparse")],
        slot_bits=12,
    )
    assert filters.false_positive_rates[0] > 0.5
    (row,) = with_language(documents(spark, [known + unknown]), filters).collect()
    assert row.lang_pred == "sparse" and row.score == pytest.approx(0.25, abs=0.03)


def generate_ideographic_texts(n_texts: int, first: int = 0x4E00) -> list[str]:
    """Generate synthetic texts without spaces from 6,000 words over a 3,000-character alphabet."""
    rng = random.Random(first)
    alphabet = [chr(first + i) for i in range(3_000)]
    words = ["".join(rng.choices(alphabet, k=rng.randint(3, 6))) for _ in range(6_000)]
    return ["".join(rng.choices(words, k=120)) for _ in range(n_texts)]


def test_language_stage_keeps_clean_documents_with_large_alphabet(spark):
    clean = [
        (doc_id, text, "zh")
        for doc_id, text in enumerate(generate_ideographic_texts(1_000))
    ]
    foreign = (-1, generate_ideographic_texts(1, first=0xAC00)[0], None)
    docs = table(spark, "doc_id bigint, text string, lang string", [*clean, foreign])
    filtered_df = keep_known_languages(spark, docs, "")
    assert collect_sorted_rows(filtered_df, "doc_id") == [row[:1] for row in clean]


def test_filters_are_sized_to_hold_all_ngrams_including_rare_ones(spark):
    diverse_text = " ".join(generate_ideographic_texts(300))
    rare_text = generate_prose(20, lang="el")
    filters = fit_filters(
        spark, [(diverse_text, "zh"), (generate_prose(40_000), "en"), (rare_text, "en")]
    )
    result_df = with_language(documents(spark, [diverse_text, rare_text]), filters)
    assert collect_sorted_rows(result_df, "doc_id", "lang_pred", "score") == [
        (0, "zh", 1.0),
        (1, "en", 1.0),
    ]
    assert filters.false_positive_rates.max() < 0.05


def test_foreign_quotation_in_training_data_does_not_cause_misclassification(spark):
    quoted = generate_prose(20, "quoted")
    examples = [
        (f"{generate_prose(20_000, lang=lang)} {quoted}", lang) for lang in ("de", "en")
    ]
    result_df = with_language(documents(spark, [quoted]), fit_filters(spark, examples))
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("en", 1.0)]


def test_supports_more_than_eight_languages(spark):
    examples = [(letter * 9, f"lang-{letter}") for letter in "abcdefghijk"]
    docs = table(spark, "text string, lang string", examples)
    assert (
        collect_sorted_rows(
            with_language(docs, fit_filters(spark, examples)), "text", "lang_pred"
        )
        == examples
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(data_root, "documents")
    }
    held_out_df = queries.document_languages(spark, str(data_root / "sf0.01")).filter(
        "held_out"
    )
    correct = [row.lang_pred == labels[row.doc_id] for row in held_out_df.collect()]
    assert sum(correct) >= 0.97 * len(correct) > 0


def test_held_out_documents_are_excluded_from_training(spark):
    docs = documents(spark, ["word"] * 30).withColumn("lang", held_out().cast("string"))
    assert fit_language_model(docs).languages == ("false",)


def test_empty_tables(spark):
    filters = fit_filters(spark, [])
    assert collect_sorted_rows(with_language(documents(spark, ["word"]), filters)) == [
        (0, "word", "und", 0.0)
    ]
    assert with_language(documents(spark, []), filters).collect() == []
