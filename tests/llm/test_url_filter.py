"""Test URL rules, word segmentation and naive Bayes classification. All sites are fictional."""

import math
from itertools import product

import pytest

from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    documents,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from trackpulse.llm import queries
from trackpulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_lexicon,
    fit_url_model,
    classify_urls,
    segment,
    with_rule_verdicts,
)

LABELLED_URLS_SCHEMA = "url string, verdict string"


@pytest.fixture(scope="module")
def lexicon(spark):
    words = (
        "Cheap casino bonus, city library books; garden tools. a an and no in " * 3
        + "cas i"
    )
    return fit_lexicon(documents(spark, [words, None, ""]))


def pages(spark, urls):
    return table(spark, "page_id bigint, url string", list(enumerate(urls)))


@pytest.mark.parametrize("name", [b"casinobonus", b"inanocity", b"xqbooksz", b"a"])
def test_segmentation_maximizes_likelihood(lexicon, name):
    def log_likelihood(words):
        return sum(map(lexicon.log_probability, words))

    splits = (
        b"".join(
            name[i : i + 1] + separator for i, separator in enumerate(separators)
        ).split()
        for separators in product([b"", b" "], repeat=len(name))
    )
    actual = segment(name, lexicon)
    assert b"".join(actual) == name
    assert log_likelihood(actual) == pytest.approx(max(map(log_likelihood, splits)))


def test_unseen_hosts_are_classified_by_tokens(spark, lexicon):
    examples = [
        ("http://cheapcasino/bonus", BLOCK),
        ("http://citylibrary/books", ALLOW),
        ("http://gardentools", ALLOW),
        ("http://casino", None),
    ]
    model = fit_url_model(table(spark, LABELLED_URLS_SCHEMA, examples), lexicon)
    urls = [
        "http://CasinoCheap77/bonus?books",
        "http://librarygarden/bonusbooks",
        "http://and",
    ]
    results = classify_urls(pages(spark, urls), [], model).orderBy("page_id").collect()
    assert results[0].tokens == ["host:casino", "host:cheap", "path:bonus"]
    assert [row.verdict for row in results] == [BLOCK, ALLOW, ALLOW]

    # The training set has eight distinct tokens: three from blocked URLs and five from allowed ones.
    odds = 2 / 3 * math.pow((2 / 11) / (1 / 13), 3)
    assert results[0].block_probability == pytest.approx(odds / (1 + odds))
    assert results[2].block_probability == pytest.approx(2 / 5)


def test_lexicon_includes_rarest_word_of_large_corpus(spark, many_partitions):
    fillers = " ".join(map("".join, product("bcdfghjklmpq", repeat=5)))
    lexicon = fit_lexicon(documents(spark, [fillers, "zoo keeper " * 100, "zookeeper"]))
    model = fit_url_model(table(spark, LABELLED_URLS_SCHEMA, []), lexicon)
    classified_df = classify_urls(
        pages(spark, ["http://zookeeper/keeperzoo-zookeeper"]), [], model
    )
    assert classified_df.first().tokens == [
        "host:zookeeper",
        "path:keeper",
        "path:zoo",
        "path:zookeeper",
    ]
    assert lexicon.log_probability(b"zookeeper") == pytest.approx(
        -math.log(12**5 + 201 + 2)
    )


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    expected = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "HTTP://A.Example.ORG/es/X?q#f": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "x://É.com/de/\n://b": ("É.com", "/de/\n://b", "com/de/", BLOCK),
        "http://com/" + "ab" * 10_000: ("com", "/" + "ab" * 10_000, None, ALLOW),
    }
    urls = [*expected, *expected]
    untrained_model = fit_url_model(
        table(spark, LABELLED_URLS_SCHEMA, []), fit_lexicon(documents(spark, []))
    )
    pages_df = with_conflicting_columns(
        pages(spark, urls), "host", "Rule", "verdict", "tokens"
    )
    classified_df = classify_urls(pages_df, queries.URL_RULES, untrained_model)
    assert collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == [(page_id, *expected[url]) for page_id, url in enumerate(urls)]
    assert (
        classify_urls(pages(spark, []), queries.URL_RULES, untrained_model).collect()
        == []
    )


def test_block_takes_precedence_among_rules_of_equal_length(spark):
    rules = [Rule(ALLOW, "a.net", "/"), Rule(BLOCK, "net", "/ab")]
    verdicts_df = with_rule_verdicts(pages(spark, ["http://a.net/ab"]), rules)
    assert collect_sorted_rows(verdicts_df, "rule", "verdict") == [("net/ab", BLOCK)]


def test_model_mostly_agrees_with_rules_on_sample_pages(spark, data_root):
    results = queries.url_verdicts(spark, str(data_root / "sf0.01")).collect()
    assert len(results) == len(read_sample_rows(data_root, "pages"))
    agreements = [
        (row.block_probability > 0.5) == (row.verdict == BLOCK)
        for row in results
        if row.rule
    ]
    assert sum(agreements) > 0.8 * len(agreements)
