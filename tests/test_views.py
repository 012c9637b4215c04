"""Test the data table view and charts with non-default options."""

import pytest

from tests.builders import at, create_table_df, play, collect_sorted_rows
from trackpulse.operators import charts, data_table
from trackpulse.operators.data_table import SortKey
from trackpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def plays(spark):
    rows = [play(i, energy=None if i % 7 == 0 else i % 5 / 4) for i in range(1, 1_031)]
    return create_table_df(spark, "plays", rows)


@pytest.fixture(scope="module")
def view(plays):
    return data_table.build_display_view(plays)


def ids_sorted_by_energy(ascending: bool) -> list[int]:
    sign = 1 if ascending else -1
    return sorted(
        range(1, 1_031), key=lambda i: (sign * (i % 5) if i % 7 else 9, sign * i)
    )


@pytest.mark.parametrize("ascending", [True, False])
def test_chart_and_pagination_use_same_sort_order(view, ascending):
    expected = list(enumerate(ids_sorted_by_energy(ascending), 1))
    chart_df = charts.top_by_metric(view, "energy", 20, ascending)
    assert collect_sorted_rows(chart_df, "chart_rank", "id_tweet") == expected[:20]
    for page in (1, 10, 11, 12):
        page_df = data_table.paginate(
            view, [SortKey("energy", ascending)], page, size=100
        )
        assert (
            collect_sorted_rows(page_df, "row_no", "id_tweet")
            == expected[(page - 1) * 100 : page * 100]
        )


@pytest.mark.parametrize("key", charts.SORT_KEYS)
def test_chart_matches_first_table_page(spark, data_root, key):
    view = data_table.build_display_view(
        read_table(spark, str(data_root / "sf0.001"), "plays")
    )
    non_null_rows = sorted(
        (row[key], row.id_tweet) for row in view.collect() if row[key] is not None
    )
    for ascending, ranked in [(True, non_null_rows), (False, non_null_rows[::-1])]:
        expected = [
            (rank, id_tweet) for rank, (_, id_tweet) in enumerate(ranked[:20], 1)
        ]
        chart_df = charts.top_by_metric(view, key, 20, ascending)
        page_df = data_table.paginate(view, [SortKey(key, ascending)], size=20)
        assert collect_sorted_rows(chart_df, "chart_rank", "id_tweet") == expected
        assert collect_sorted_rows(page_df, "row_no", "id_tweet") == expected


def test_chart_schema_is_independent_of_row_limit(view):
    short_dtypes, long_dtypes = (
        charts.top_by_metric(view, "energy", n).dtypes for n in (1_000, 1_001)
    )
    assert short_dtypes == long_dtypes


def test_page_summary_counts(view):
    assert collect_sorted_rows(data_table.page_summary(view, "", 11, 100)) == [
        (1_001, 1_030, 1_030, 1_030)
    ]
    assert collect_sorted_rows(data_table.page_summary(view, "status/103", 2)) == [
        (None, None, 2, 1_030)
    ]


def test_show_and_hide_columns(plays):
    page_df = data_table.get_table_page(
        plays, show=["mode", "key"], hide=["energy", "popularity"]
    )
    assert page_df.columns[6:-4] == ["danceability", "key", "duration_ms", "mode"]


@pytest.mark.parametrize(
    "choice",
    [
        {"show": ["colour"]},
        {"hide": ["name"]},
        {"keys": [("id_track", True)]},
        {"page": 0},
    ],
)
def test_invalid_page_options_raise_value_error(plays, choice):
    with pytest.raises(ValueError):
        data_table.get_table_page(plays, **choice)


@pytest.mark.parametrize(
    "choice", [{"by": "name"}, {"bars": ["key"]}, {"line": "mode"}, {"bars": []}]
)
def test_invalid_chart_options_raise_value_error(view, choice):
    with pytest.raises(ValueError):
        charts.metric_chart(view, **choice)


def test_search_returns_matching_rows(spark):
    rows = [
        play(1, name="École 100% (a.b)"),
        play(2, name="In the", artists_name="{Night}", tempo=98.765),
        play(3, name="in the night", artists_name=None, created_at=at(days=-9)),
    ]
    expected = {
        "night IN": [2, 3],
        '"the night"': [3],
        "ÉCOLE % (a.": [1],
        "école": [],
        "n.ght": [],
        "8.765": [2],
        "200.0": [],
        '"12/31/2022 00"': [3],
        '  ""': [1, 2, 3],
    }
    view = data_table.build_display_view(create_table_df(spark, "plays", rows))
    actual = collect_sorted_rows(
        data_table.search_many(view, list(expected)), "search_no", "id_tweet"
    )
    assert actual == [
        (search_no, id_tweet)
        for search_no, ids in enumerate(expected.values(), 1)
        for id_tweet in ids
    ]
