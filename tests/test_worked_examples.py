"""Test the named queries on small inputs against hand-computed results."""

import pytest
from pytest import approx

from tests.builders import (
    DEFAULT_AUDIO_FEATURES,
    at,
    feature_page,
    features,
    land,
    play,
    post,
    post_page,
    collect_sorted_rows,
    search_page,
    track,
    write,
)
from trackpulse.plans.listing import discover_queries
from trackpulse.schemas import TABLE_SCHEMAS

NULL_AUDIO_FEATURES = dict.fromkeys(DEFAULT_AUDIO_FEATURES)


@pytest.fixture
def result(spark, tmp_path):
    """Run a query over the given tables, with all others empty, and return the selected columns."""

    def run_query(name: str, *columns: str, **tables) -> list[tuple]:
        data_dir = land(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, []) | tables)
        return collect_sorted_rows(discover_queries()[name](spark, data_dir), *columns)

    return run_query


def day(offset: int):
    return at(days=offset).date()


def test_ingest_funnel_counts_post_in_run_of_latest_delivery(result):
    pages = [
        post_page(1, post(1, "a"), post(2, "b"), post(3, "!")),
        post_page(2, post(1, "a"), fetched_at=at(30)),
        post_page(3, post(4, "a"), fetched_at=at(60), status_code=500),
    ]
    searches = [
        search_page(1, "a", track("T1", "A")),
        search_page(2, "b", track("T2", "B")),
    ]
    lookups = {
        "search_pages": searches,
        "feature_pages": [feature_page(1, features("T1"))],
    }
    assert result("ingest_funnel", post_pages=pages, **lookups) == [
        (at(0), 1, 3, 2, 1, 1, 0),
        (at(30), 1, 1, 1, 1, 1, 1),
        (at(60), 1, 0, 0, 0, 0, 0),
    ]


def test_response_health_assigns_first_matching_outcome(result):
    pages = [
        post_page(1, body="{", status_code=429),
        post_page(2, post(1, "a"), status_code=500),
        post_page(3, body=None),
        post_page(4, fetched_at=at(59)),
        post_page(5, post(1, "a"), None, status_code=None, fetched_at=at(60)),
    ]
    assert result("response_health", post_pages=pages) == [
        *[
            ("posts", at(), kind, 1, 0)
            for kind in ("empty", "failed", "malformed", "rate_limited")
        ],
        ("posts", at(60), "ok", 1, 2),
    ]


def test_poll_gaps_requires_usable_page_on_both_sides(result):
    pages = [
        post_page(1, post(10, "a")),
        post_page(2, status_code=429, fetched_at=at(31)),
        post_page(3, fetched_at=at(119)),
        post_page(4, post(9, "late"), post(15, "a"), post(12, "a"), fetched_at=at(120)),
        post_page(5, status_code=500, fetched_at=at(300)),
    ]
    assert result("poll_gaps", post_pages=pages) == [(at(30), at(90), 2, 1, 10, 12)]


def test_validate_plays_accepts_bounds_and_reports_missing_features_once(result):
    plays = [
        play(1, energy=1.0, key=-1, loudness=-60.0, popularity=0),
        play(2, name="", tempo=0.0, mode=0.5, energy=None),
        play(3, **NULL_AUDIO_FEATURES),
    ]
    assert result("validate_plays", plays=plays) == [
        (2, "energy", "missing"),
        (2, "mode", "out_of_range"),
        (2, "name", "missing"),
        (2, "tempo", "out_of_range"),
        (3, "measures", "missing"),
    ]


def test_reconcile_history_compares_only_latest_write_per_post(result):
    history = [
        write(4, 1, "a", name=None),
        write(1, 1, "b"),
        write(2, 2, "b"),
        write(3, 3, "b"),
    ]
    plays = [play(1, name=None), play(2, name="blue moon"), play(9)]
    assert result("reconcile_history", play_history=history, plays=plays) == [
        ("a", 1, 0, 0, 1, 0, False),
        ("b", 3, 1, 1, 0, 1, True),
    ]


def test_collection_lag_uses_only_first_deliveries(result):
    posts = [
        post(1, "a", fetched_at=at(30)),
        *[post(i, "a", fetched_at=at(40)) for i in (1, 2)],
    ]
    assert result("collection_lag", posts=posts) == [(at(30), 3, 2, 1, 2_100, 2_400, 1)]


def test_catalog_gaps_includes_track_with_all_null_latest_features(result):
    plays = [play(i, id_track=f"T{i}") for i in (1, 2, 3)]
    feature_rows = [
        *map(features, ("T1", "T2", "T3")),
        features("T2", **NULL_AUDIO_FEATURES, fetched_at=at(1)),
    ]
    tracks = [track("T1", "A"), track("T2", "B")]
    assert result(
        "catalog_gaps", plays=plays, tracks=tracks, track_features=feature_rows
    ) == [
        ("T2", 1, at(), True, False),
        ("T3", 1, at(), False, True),
    ]


def test_suspect_matches_excludes_plays_matching_half_the_title(result):
    plays = [
        play(i, text_tweet=text) for i, text in enumerate(["MOON", "by ann", None])
    ]
    assert result(
        "suspect_matches", plays=[*plays, play(3, name="é", text_tweet=None)]
    ) == [
        (1, "T1", 2, 0, True),
        (2, "T1", 2, 0, False),
    ]


def test_rematch_proposes_tracks_only_for_suspect_plays(result):
    texts = ["Red Sky Bo", "Red Sky Moon", "x"]
    plays = [play(i, text_tweet=text) for i, text in enumerate(texts)]
    tracks = [track("T2", "Red Sky", "Bo"), track("T3", "Red Sky", popularity=99)]
    actual = result("rematch_suspect_plays", plays=plays, tracks=tracks)
    assert actual == [(0, "T1", "T2", "Red Sky", 3)]


def test_match_error_rate_assigns_each_reviewed_post_to_one_class(result):
    posts = [post(i, text) for i, text in enumerate(["Red", "Red", "Red", "x", "x"])]
    labels = [
        (0, None),
        (0, "T1"),
        (1, "T2"),
        (2, None),
        (3, "T1"),
        (4, None),
        (9, "T1"),
    ]
    reviews = [
        dict(review_id=i, id_tweet=post_id, id_track=track_id)
        for i, (post_id, track_id) in enumerate(labels)
    ]
    tracks = [track("T1", "Red")]
    actual = result(
        "match_error_rate", posts=posts, tracks=tracks, match_reviews=reviews
    )
    assert actual == [(5, 1, 1, 1, 1, 1, approx(2 / 3))]


def test_rerank_selects_most_similar_hit_and_breaks_ties_by_position(result):
    hits = [
        track("T1", "Blue"),
        track("T2", "Red Sky", "Bo"),
        track("T3", "Sky red", "Al"),
    ]
    actual = result(
        "rerank_search_hits", search_pages=[search_page(1, "red SKY sky", *hits)]
    )
    assert actual == [(1, "T2", 2, approx(2 / 3), 3, True)]


def test_annotation_matches_all_artists_with_same_name(result):
    values = [("Person", 0.5, " BO "), ("Person", 0.4, "Al"), ("Place", 0.9, "Al")]
    annotations = [
        dict(type=kind, probability=prob, normalized_text=text)
        for kind, prob, text in values
    ]
    posts = [post(1, "x", entities={"annotations": annotations})]
    tracks = [track("T1", "A", "Bo", "Al"), track("T2", "B", "Bo", "bo")]
    actual = result("match_annotated_artists", posts=posts, tracks=tracks)
    assert actual == [(1, "Bo", 0.5, 2), (1, "bo", 0.5, 1)]


def test_pending_searches_matches_responses_on_exact_text(result):
    page = post_page(
        1, post(1, "a"), post(2, "A"), post(3, "A"), post(4, "b"), post(5, "?")
    )
    searches = [search_page(1, "a"), search_page(2, "b", status_code=500)]
    actual = result("pending_searches", post_pages=[page], search_pages=searches)
    assert actual == [("A", 2, 3), ("b", 1, 4)]


def test_trending_artists_shifts_plays_to_previous_week_after_seven_days(result):
    values = [(0, "{A,A}"), (0, "{A}"), (6, "{B}"), (7, "{A}")]
    plays = [
        play(i, created_at=at(days=n), artists_id=ids)
        for i, (n, ids) in enumerate(values)
    ]
    assert result("trending_artists", plays=plays) == [
        (day(0), 1, "A", 2, 0, 2),
        (day(6), 1, "A", 2, 0, 2),
        (day(6), 2, "B", 1, 0, 1),
        (day(7), 1, "B", 1, 0, 1),
    ]


def test_daily_chart_keeps_off_chart_previous_rank_and_resets_streak_after_gap(result):
    values = [
        *((0, letter) for letter in "ABCDEFGHIJK"),
        (1, "K"),
        (1, "K"),
        (1, "A"),
        (3, "A"),
    ]
    plays = [
        play(i, created_at=at(days=n), id_track=track_id)
        for i, (n, track_id) in enumerate(values)
    ]
    columns = [
        "chart_date",
        "chart_rank",
        "id_track",
        "n_plays",
        "previous_rank",
        "streak_days",
    ]
    assert result("daily_track_chart", *columns, plays=plays)[9:] == [
        (day(0), 10, "J", 1, None, 1),
        (day(1), 1, "K", 2, 11, 1),
        (day(1), 2, "A", 1, 1, 2),
        (day(3), 1, "A", 1, None, 1),
    ]


def test_track_versions_are_grouped_transitively_by_title_and_isrc(result):
    tracks = [
        track("T1", "Song (Live)", "Al", popularity=None),
        track("T2", "SONG - Remix", "Al", "Bo", isrc="X"),
        track("T3", "Other", "Cy", isrc="X"),
        track("T4", "Song", "Bo", "Al", isrc=""),
        track("T5", "Song", isrc=""),
    ]
    assert result("track_version_groups", tracks=tracks, plays=[play(1), play(2)]) == [
        ("T1", "T2", 3, 2, 2),
        ("T2", "T2", 3, 0, 2),
        ("T3", "T2", 3, 0, 2),
        ("T4", "T4", 1, 0, 0),
        ("T5", "T5", 1, 0, 0),
    ]


def test_popularity_history_starts_new_version_when_value_reverts(result):
    plays = [
        play(i, created_at=at(i), popularity=n)
        for i, n in enumerate([5, None, 5, 7, 5])
    ]
    assert result("popularity_history", plays=plays) == [
        ("T1", 1, 5, at(0), at(3), 2, None),
        ("T1", 2, 7, at(3), at(4), 1, 2),
        ("T1", 3, 5, at(4), None, 1, -2),
    ]


def test_cap_posts_keeps_highest_ids_per_half_hour(result):
    posts = [post(i, "#nowplaying") for i in range(101)] + [post(201, "#NowPlayingX")]
    posts.append(post(200, "#NowPlaying", created_at="2023-01-09T00:30:00Z"))
    assert result("cap_posts_per_interval", posts=posts * 2) == [
        *[(i, at(), 101 - i, 101) for i in range(1, 101)],
        (200, at(30), 1, 1),
    ]


def test_recent_posts_are_strictly_after_cursor(result):
    posts = [post(2**60 + i, "#NowPlaying") for i in (0, 1, 2, 2, 3)]
    posts.append(post(2**60 + 3, "tag removed", fetched_at=at(1)))
    actual = result(
        "recent_posts", "recency_rank", "id_tweet", posts=posts, plays=[play(2**60)]
    )
    assert actual == [(1, 2**60 + 2), (2, 2**60 + 1)]


def test_hashtag_pairs_lift_includes_untagged_posts(result):
    posts = [
        post(*args)
        for args in enumerate(["#NowPlaying #a #B #b", "#A #b #c", "#a", "none"])
    ]
    assert result("hashtag_pairs", posts=posts * 2) == [
        ("a", "b", 2, 3, 2, approx(4 / 3))
    ]


def test_top_post_entities_counts_entity_once_per_post(result):
    posts = [post(1, "#b #B #a https://Radio.example:80/x"), post(2, "#b @Al")]
    assert result("top_post_entities", posts=posts) == [
        ("hashtag", 1, "b", 2),
        ("hashtag", 2, "a", 1),
        ("host", 1, "radio.example", 1),
        ("mention", 1, "al", 1),
    ]


def test_filter_latin_posts_ignores_non_latin_letters_in_entities(result):
    posts = [post(1, "Déjà 🎵"), post(2, "#музыка Red"), post(3, "Red небо")]
    actual = result("filter_latin_posts", "id_tweet", "text_tweet", posts=posts)
    assert actual == [(1, "Dj "), (2, "Red")]


def test_split_play_artists_pairs_ids_and_names_by_position(result):
    plays = [play(1, artists_id="{A,,C}", artists_name="{ Al,Bo}")]
    plays.append(play(2, artists_id="{}", artists_name=None))
    assert result("split_play_artists", plays=plays) == [
        (1, 1, "T1", "A", " Al"),
        (1, 2, "T1", None, "Bo"),
        (1, 3, "T1", "C", None),
    ]


def test_artist_metrics_uses_latest_non_null_name(result):
    plays = [
        play(1, artists_id="{A1,A1}", popularity=200),
        play(2, artists_name="{Anna}", id_track=None, popularity=None),
        play(3, artists_name=None),
    ]
    columns = ["artist_id", "artist_name", "n_plays", "n_tracks", "avg_popularity"]
    assert result("artist_metrics", *columns, plays=plays) == [
        ("A1", "Anna", 3, 1, 125)
    ]


def test_artist_collaborations_counts_plays_of_shared_tracks(result):
    tracks = [track("T0", "x", "B", "A", "A", None), track("T1", "y", "A", "B", "C")]
    assert result("artist_collaborations", tracks=tracks, plays=[play(1)]) == [
        ("A", "B", 2, 1, "T1"),
        ("A", "C", 1, 1, "T1"),
        ("B", "C", 1, 1, "T1"),
    ]


def test_compare_artists_does_not_count_ties_as_lower(result):
    tracks = [track("T1", "x", "A", "B"), track("T2", "y", "C", popularity=20)]
    assert result("compare_artists", tracks=tracks) == [
        ("A", "popularity", 1, 50, 35, 1, 3),
        ("B", "popularity", 1, 50, 35, 1, 3),
        ("C", "popularity", 1, 20, 35, 0, 3),
    ]


def test_metric_range_shares_includes_100_in_last_bucket(result):
    values = [("A", 0), ("A", 100), ("A", None), ("B", 20), ("C", 101)]
    plays = [
        play(i, id_track=track_id, popularity=n)
        for i, (track_id, n) in enumerate(values)
    ]
    actual = [
        row[1:]
        for row in result("metric_range_shares", plays=plays)
        if "popularity" in row
    ]
    assert actual == [(0, 0, 0), (20, 1, 50), (40, 0, 0), (60, 0, 0), (80, 1, 50)]


def test_track_character_cube_assigns_boundary_values_to_lower_class(result):
    plays = [play(1, speechiness=0.66, instrumentalness=0.5, liveness=None, mode=0)]
    actual = result("track_character_cube", plays=plays)
    assert len(actual) == 16 and actual[-1] == (
        "mixed",
        "no",
        "unknown",
        "minor",
        1,
        1,
        50,
    )


def test_metric_correlations_drops_nulls_pairwise(result):
    values = [(1, 30.0), (2, 10.0), (3, 20.0), (4, None)]
    plays = [play(i, popularity=i, tempo=tempo) for i, tempo in values]
    actual = {row[:2]: row[2:] for row in result("metric_correlations", plays=plays)}
    assert actual["popularity", "tempo"] == (3, approx(-0.5))
    assert actual["energy", "popularity"] == (4, None) and len(actual) == 55


def test_mood_rollup_subtotals_are_weighted_by_play_count(result):
    values = [(at(0), 90.0), (at(59), 90.0), (at(60), 120.0), (None, 0.0)]
    plays = [
        play(i, created_at=time, tempo=tempo) for i, (time, tempo) in enumerate(values)
    ]
    actual = result(
        "listening_mood_rollup", "day_of_week", "hour_of_day", "avg_tempo", plays=plays
    )
    assert actual == [(-1, -1, 100), (1, -1, 100), (1, 0, 90), (1, 1, 120)]


def test_quota_usage_resets_each_month(result):
    pages = [
        post_page(1, post(1, "a"), None, fetched_at=at(days=-9)),
        post_page(2, post(1, "a"), fetched_at=at(days=-8)),
        post_page(3, post(2, "a"), status_code=429),
    ]
    assert result("stream_quota_usage", post_pages=pages) == [
        (day(-9), 1, 0, 2, 2, 499_998),
        (day(-8), 1, 0, 1, 1, 499_999),
        (day(0), 1, 1, 0, 1, 499_999),
    ]


def test_union_batches_keeps_duplicates_and_excludes_rejects(result):
    texts = ["header", "1" + "," * 20, "bad"]
    lines = [
        dict(file_name="f", line_no=i, csv_text=text) for i, text in enumerate(texts, 1)
    ]
    columns = ["origin", "row_id", "line_no", "id_tweet", "mode"]
    actual = result(
        "union_batches", *columns, play_history=[write(7, 1)], batch_lines=lines
    )
    assert actual == [("history", 7, None, 1, 1), ("staged", None, 2, 1, None)]
