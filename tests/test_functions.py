"""Tests for column functions, using edge cases and pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import at, create_table_df, post
from trackpulse.functions import artists, display, entities, text, times
from trackpulse.functions.arrays import count_below
from trackpulse.schemas import ARTISTS_TYPE


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return df.select(function(df.value)).toArrow()[0].to_pylist()


def assert_cases(spark, function, cases: dict, data_type="string") -> None:
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def apply_clean_text(spark, cases) -> list[str]:
    rows = [
        post(
            post_id,
            raw_text,
            entities={"urls": [{"start": start, "end": end} for start, end in spans]},
        )
        for post_id, (raw_text, spans) in enumerate(cases)
    ]
    posts_df = create_table_df(spark, "posts", rows)
    return (
        posts_df.select(entities.clean_text(posts_df.text, posts_df.entities))
        .toArrow()[0]
        .to_pylist()
    )


def test_clean_text_edge_cases(spark):
    cases = [
        ("#NowPlaying Blue Moon", [(0, 11)], "Blue Moon"),
        ("Blue Moon #NowPlaying", [(10, 21)], "Blue Moon "),
        ("a(#x)b", [(2, 4)], "a b"),
        ("go @dj $ABC http://t.ex/x end", [(7, 11), (3, 6), (12, 25)], "go end"),
        ("🎵 #NowPlaying Song", [(2, 13)], " Song"),
        ("#a bcdef", [(0, 2), (0, 2)], "ef"),
        ("0123456789", [(1, 4), (3, 6)], "09"),
        ("0123456789", [(-1, 4), (3, None), (8, 2**31 - 1)], "01234567"),
        ("Café – Déjà Vu", [], "Caf Dj Vu"),
        ("Rock—Roll", [], "RockRoll"),
        ("#NowPlaying 봄날", [(0, 11)], ""),
        ("Don't_Stop  AB/CD!", [], "Don t Stop AB CD "),
        ("Ann &amp; Bo", [], "Ann amp Bo"),
    ]
    assert apply_clean_text(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


def reference_clean_text(raw_text: str, spans: list[tuple[int, int]]) -> str:
    characters = list(raw_text)
    for start, length in sorted(spans, reverse=True):
        del characters[start : start + length + 1]
    result = ""
    for character in filter(str.isascii, characters):
        if character.isalnum():
            result += character
        elif not result.endswith(" "):
            result += " "
    return result


SPANS = st.lists(st.tuples(st.integers(0, 30), st.integers(0, 8)), max_size=4)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.text("aZ9 _-\n\x00é🎵", max_size=30), SPANS),
        min_size=20,
        max_size=40,
    )
)
def test_clean_text_matches_reference_implementation(spark, cases):
    offset_cases = [
        (raw_text, [(start, start + length) for start, length in spans])
        for raw_text, spans in cases
    ]
    assert apply_clean_text(spark, offset_cases) == [
        reference_clean_text(*case) for case in cases
    ]


def test_parses_only_supported_timestamp_formats(spark):
    invalid_inputs = [
        "2023-01-09T00:00:00",
        "2023-01-09 00:00:00Z",
        "2023-01-09T00:00:00.5Z",
        None,
    ]
    invalid_inputs += [
        "2023-02-29T00:00:00Z",
        "2023-01-09T24:00:00Z",
        "2023-01-09T23:59:60Z",
    ]
    valid_cases = {
        "2023-01-09T00:01:00Z": at(1),
        "2023-01-09T00:00:00.250Z": at(ms=250),
    }
    assert_cases(
        spark, times.parse_created_at, valid_cases | dict.fromkeys(invalid_inputs)
    )
    batch_id_cases = {
        "20230109003000": at(30),
        "20231309003000": None,
        "2023-01-09 00:30:00": None,
    }
    assert_cases(spark, times.parse_batch_id, batch_id_cases)


def test_parse_post_id_is_strict_and_lossless(spark):
    valid_cases = {"9223372036854775807": 2**63 - 1, "007": 7}
    invalid_inputs = ["9223372036854775808", "-1", "+1", " 1", "1\n", "1.0", "١", ""]
    assert_cases(spark, text.parse_post_id, valid_cases | dict.fromkeys(invalid_inputs))


def test_extracts_and_decodes_url_parameter(spark):
    cases = {
        "s?query=Blue+Moon%20&type=track": "Blue Moon ",
        "a b|c?subquery=x&query=%C3%A9%2B#query=y": "é+",
        "s?query=first&query=second": "first",
        "s?query=": "",
        "s?query=%EF%BF%BD": "\N{REPLACEMENT CHARACTER}",
        **dict.fromkeys(
            ["s?query=%FF", "s?query=100%", "s?query=%+1", "s?q=x", "s#?query=x"]
        ),
    }
    assert_cases(spark, lambda url: text.url_parameter(url, "query"), cases)


def test_has_hashtag_ignores_ascii_case_only(spark):
    tags = ["#rock", "#ROCK", "#rocks", "#roc\N{KELVIN SIGN}", "rock"]
    posts_df = create_table_df(
        spark, "posts", [post(0, tag) for tag in tags] + [post(0, "", entities=None)]
    )
    actual = (
        posts_df.select(entities.has_hashtag(posts_df.entities, "#Rock"))
        .toArrow()[0]
        .to_pylist()
    )
    assert actual == [True, True, False, False, False, False]


def test_encodes_and_splits_artist_lists(spark):
    artist_lists = [[("a", "Dee, The Night"), (None, "X {Y}"), None], [], None]
    encoded = apply_column_function(
        spark,
        lambda value: F.array(*artists.encode_artists(value)),
        artist_lists,
        ARTISTS_TYPE,
    )
    assert encoded == [["{a,,}", "{Dee  The Night,X {Y},}"], ["{}", "{}"], ["{}", "{}"]]
    assert_cases(
        spark, artists.split_artists, {"{a,X {Y},}": ["a", "X Y", ""], "{}": None}
    )


def test_formats_display_values(spark):
    assert_cases(
        spark,
        display.duration_seconds,
        {232_500: 232, 233_500: 234, 233_812: 234},
        "int",
    )
    assert_cases(
        spark,
        display.short_label,
        {"": "...", "🎵" * 11: "🎵" * 10 + "...", None: None},
    )
    assert_cases(
        spark,
        display.format_created_at,
        {at(ms=-1): "01/08/2023 23:59:59"},
        "timestamp",
    )
    assert_cases(
        spark,
        display.plain_number,
        {1.5e10: "15000000000", -7.5: "-7.5", 0.0: "0"},
        "double",
    )


def test_percent_scaling_and_formatting_match_python_for_all_six_decimal_fractions(
    spark,
):
    fractions = (np.arange(1_000_001) / 1e6).astype(np.float32)
    percent_col = display.scale_percent(F.col("share"))
    df = spark.createDataFrame(pa.table({"share": fractions}))
    actual = df.select(
        percent_col.alias("number"), display.plain_number(percent_col)
    ).toArrow()
    expected = [round(fraction * 100, 3) for fraction in fractions.tolist()]
    assert actual[0].to_pylist() == expected
    assert actual[1].to_pylist() == [f"{number:g}" for number in expected]


@pytest.mark.parametrize("n_bounds", [0, 1, 2, 7, 8])
def test_count_below(spark, n_bounds):
    bounds = [2**62 + 2 * i for i in range(n_bounds)]
    values = range(2**62 - 1, 2**62 + 17)
    expected = {value: sum(bound < value for bound in bounds) for value in values}
    assert_cases(spark, lambda value: count_below(bounds, value), expected, "bigint")
