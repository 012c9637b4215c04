"""Test Merkle fingerprints against a pure Python reference implementation."""

import hashlib
import zlib
from itertools import product, zip_longest

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    table,
    with_conflicting_columns,
)
from trackpulse.llm.merkle import (
    compare_versions,
    locate_edits,
    merkle_outline,
    merkle_tree,
)

PAIRS_SCHEMA = "doc_id bigint, text string, other string"


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_phrases(paragraph: str) -> list[str]:
    phrases = [[]]
    for word in paragraph.split(" "):
        phrases[-1].append(word)
        if zlib.crc32(word.encode()) % 4 == 0:
            phrases.append([])
    return [" ".join(words) for words in phrases if words]


def paragraph_hash(paragraph: str) -> str:
    return sha256_hex(
        "paragraph:"
        + "".join(
            sha256_hex(f"phrase:{phrase}") for phrase in reference_phrases(paragraph)
        )
    )


def reference_sections(text: str) -> list[list[str]]:
    sections = [[]]
    for paragraph in text.split("\n"):
        sections[-1].append(paragraph)
        if not paragraph or paragraph_hash(paragraph)[0] in "01":
            sections.append([])
    return [section for section in sections if section]


def plain_root(text: str) -> str:
    sections = [map(paragraph_hash, section) for section in reference_sections(text)]
    return sha256_hex(
        "document:"
        + "".join(sha256_hex("section:" + "".join(hashes)) for hashes in sections)
    )


def reference_comparison(text: str, other: str) -> tuple:
    if text == other:
        return plain_root(text), plain_root(text), 1.0, None
    left, right = text.split("\n"), other.split("\n")
    phrase_sets = [
        {phrase for paragraph in side for phrase in reference_phrases(paragraph)}
        for side in (left, right)
    ]
    shared_size, *sizes = (
        sum(map(len, s)) + len(s)
        for s in (phrase_sets[0] & phrase_sets[1], *phrase_sets)
    )
    first_diff_index = [a == b for a, b in zip_longest(left, right)].index(False)
    first_edit_offset = sum(len(paragraph) + 1 for paragraph in left[:first_diff_index])
    similarity = pytest.approx(2 * shared_size / (sum(sizes) + 2))
    return plain_root(text), plain_root(other), similarity, first_edit_offset


def test_comparison_matches_reference_for_edge_cases_and_edits(spark):
    lines = [f"line é {i}" for i in range(60)]
    versions = [
        lines,
        lines[::-1],
        [*lines[:30], "new", *lines[30:]],
        lines * 2,
        [*lines, ""],
    ]
    versions += [lines[:end] for end in range(40, 50)]
    pairs = [
        *product(map("\n".join, versions), repeat=2),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
    ]
    df = table(
        spark, PAIRS_SCHEMA, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    )
    compared_df = compare_versions(
        with_conflicting_columns(df, "trees", "Fingerprint"), {"it": "other"}
    )
    columns = [
        "doc_id",
        "fingerprint",
        "it_fingerprint",
        "near_it",
        "it_first_edit",
        "trees",
    ]
    assert collect_sorted_rows(compared_df, *columns) == [
        (doc_id, *reference_comparison(text or "", other or ""), "clash")
        for doc_id, (text, other) in enumerate(pairs)
    ]


def test_leaves_match_reference_for_edge_cases_and_duplicate_rows(spark):
    spacing_variants = [
        " ".join(words)
        for n in (1, 2, 3)
        for words in product(["", "a", "d"], repeat=n)
    ]
    texts = [None, *spacing_variants, "\n".join(spacing_variants), *EDGE_CASE_TEXTS]
    df = table(
        spark,
        PAIRS_SCHEMA,
        [(doc_id, text, None) for doc_id, text in enumerate(texts)] * 2,
    )
    trees = df.select("doc_id", merkle_tree(F.col("text"))).collect()
    assert len(trees) == 2 * len(texts)

    def expected_leaves(paragraph: str) -> list[tuple[str, int]]:
        return [
            (sha256_hex(f"phrase:{phrase}"), len(phrase) + 1)
            for phrase in reference_phrases(paragraph)
        ]

    for doc_id, root in trees:
        actual = [
            [paragraph.children for paragraph in section.children]
            for section in root.children
        ]
        assert actual == [
            list(map(expected_leaves, section))
            for section in reference_sections(texts[doc_id] or "")
        ]


def test_plan_has_one_array_copying_function_per_tree_level(spark):
    plan = get_executed_plan(
        spark.range(3).select(merkle_tree(F.col("id")).alias("tree"))
    )
    assert plan.count("transform(") + plan.count("zip_with(") == 3


def test_handles_text_with_many_paragraphs(spark):
    text = "\n".join(map(str, range(100_000)))
    compared_df = compare_versions(
        table(spark, PAIRS_SCHEMA, [(1, text, text + "!")]), {"it": "other"}
    )
    actual = collect_sorted_rows(
        compared_df, "fingerprint", "it_fingerprint", "near_it", "it_first_edit"
    )
    assert actual == [reference_comparison(text, text + "!")]


def test_similarity_tracks_unchanged_fraction_of_single_paragraph(spark):
    words, new_words = ([f"{stem}{i}" for i in range(20_000, 40_000)] for stem in "ab")
    unchanged_counts = [0, 5_000, 10_000, 19_999]
    pairs = [
        (n, " ".join(words), " ".join(["new", *words[:n], *new_words[n:]]))
        for n in unchanged_counts
    ]
    compared_df = compare_versions(table(spark, PAIRS_SCHEMA, pairs), {"it": "other"})
    expected = [(n, pytest.approx(n / len(words), abs=0.01)) for n in unchanged_counts]
    assert collect_sorted_rows(compared_df, "doc_id", "near_it") == expected


def test_outline_root_matches_reference_and_is_whitespace_sensitive(spark):
    texts = ["", " ", "  ", "\n", " \n", "a b", "a  b", "a\nb", " a b", "a b ", "ab"]
    df = table(
        spark, PAIRS_SCHEMA, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    roots = collect_sorted_rows(
        df.select("doc_id", merkle_outline(F.col("text"))["hash"].alias("root"))
    )
    assert roots == list(enumerate(map(plain_root, texts)))
    assert len({root for _, root in roots}) == len(texts)


def test_locate_edits_returns_added_and_removed_paragraphs(spark):
    old = "\n".join(f"line {i}" for i in range(100))
    new = old.replace("line 17\n", "").replace("line 80", "line eighty")
    df = table(
        spark,
        PAIRS_SCHEMA,
        [(1, old, new), (2, old, old), (None, None, "x"), (4, None, "")],
    )

    def locate_paragraph(text: str, paragraph: str) -> tuple[int, int, int]:
        ((section_index, section),) = (
            pair for pair in enumerate(reference_sections(text)) if paragraph in pair[1]
        )
        return section_index, section.index(paragraph), len(paragraph)

    assert collect_sorted_rows(
        locate_edits(with_conflicting_columns(df, "section"), "text", "other")
    ) == [
        (None, "added", 0, 0, 1),
        (None, "removed", 0, 0, 0),
        (1, "added", *locate_paragraph(new, "line eighty")),
        (1, "removed", *locate_paragraph(old, "line 17")),
        (1, "removed", *locate_paragraph(old, "line 80")),
    ]


def test_empty_table(spark):
    assert (
        compare_versions(table(spark, PAIRS_SCHEMA, []), {"it": "other"}).collect()
        == []
    )
    assert locate_edits(table(spark, PAIRS_SCHEMA, []), "text", "other").collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark):
    df = spark.range(3).selectExpr("string(id) as text", "string(-id) as other")
    plan = get_executed_plan(compare_versions(df, {"it": "other"}))
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
    assert plan.count("paragraph:") == 1
