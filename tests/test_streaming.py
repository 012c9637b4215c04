"""Test streaming queries with late data, overwrites, restarts and replayed micro-batches."""

from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    at,
    create_table_df,
    land,
    play,
    post,
    post_page,
    collect_sorted_rows,
    search_page,
    track,
    write,
)
from trackpulse.operators.plays import prune_catalog, prepare_catalog
from trackpulse.session import materialize_table
from trackpulse.sources.files import Folder
from trackpulse.sources.history import read_history
from trackpulse.sources.keyed_table import KeyedTable
from trackpulse.sources.plays_table import import_plays, scan_plays
from trackpulse.sources.tables import stream_table
from trackpulse.streaming import current_plays, ingest, windows
from trackpulse.streaming.runner import start_stream


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def feed(spark, tmp_path):
    """Write input rows and run the stream to completion. If ``replayed``, rerun the last batch."""

    def run(start, replayed=False, **tables):
        input_dir = land(tmp_path / "input", **tables)
        start(spark, input_dir).awaitTermination()
        if replayed:
            # Simulate a crash after the batch's writes but before its checkpoint commit.
            commits_dir = tmp_path / "output" / "progress" / "commits"
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)
            restarted_query = start(spark, input_dir)
            restarted_query.awaitTermination()
            assert restarted_query.recentProgress[0].batchId == last_batch_id

    return run


def test_ingest_handles_replayed_and_empty_batches(spark, feed, output):
    tracks = create_table_df(
        spark, "tracks", [track("T1", "Blue Moon"), track("T2", "Red Sky")]
    )
    start = partial(
        ingest.stream_plays,
        catalog=prepare_catalog(tracks, create_table_df(spark, "track_features", [])),
        table=f"{output}/table",
        history=f"{output}/history",
        progress=f"{output}/progress",
    )
    feed(
        start, posts=[post(i, "#NowPlaying Blue Moon", created_at=None) for i in (1, 2)]
    )
    feed(start, posts=[post(3, "#NowPlaying lunch")])
    edited = post(1, "#NowPlaying Red Sky", fetched_at=at(30))
    untagged = post(2, "Red Sky", fetched_at=at(31))
    feed(start, replayed=True, posts=[edited, untagged])
    feed(start, posts=[post(1, "#NowPlaying Blue Moon", fetched_at=at(29))])

    stored = scan_plays(spark, f"{output}/table")
    assert collect_sorted_rows(stored, "id_tweet", "id_track") == [(1, "T2"), (2, "T1")]
    first_batch_id = "20230109000000-00000000"
    third_batch_id = "20230109003000-00000002"
    history_rows = collect_sorted_rows(
        read_history(spark, f"{output}/history"), "batch_id", "id_tweet"
    )
    assert history_rows == [
        (first_batch_id, 1),
        (first_batch_id, 2),
        (third_batch_id, 1),
    ]


@pytest.fixture
def start_ingest(spark, output):
    tracks = create_table_df(
        spark, "tracks", [track("T1", "Blue Moon"), track("T2", "Red Sky")]
    )
    catalog = prepare_catalog(tracks, create_table_df(spark, "track_features", []))
    locations = {name: f"{output}/{name}" for name in ("table", "history", "progress")}
    return partial(ingest.stream_plays, catalog=catalog, **locations)


def test_ingest_avoids_redundant_shard_lookups(spark, feed, output, start_ingest):
    import_plays(
        create_table_df(spark, "plays", [play(1), play(2**60)]), f"{output}/table"
    )
    feed(start_ingest, posts=[post(i, "#NowPlaying Red Sky") for i in (2, 2**60)])
    second_batch = [post(i, "#NowPlaying Blue Moon", fetched_at=at(30)) for i in (2, 3)]
    patcher = patch.object(
        KeyedTable, "shards_of", autospec=True, side_effect=KeyedTable.shards_of
    )
    with patcher as shards_of_spy:
        feed(start_ingest, posts=second_batch)
    stored = collect_sorted_rows(
        scan_plays(spark, f"{output}/table"), "id_tweet", "id_track"
    )
    assert stored == [(1, "T1"), (2, "T1"), (3, "T1"), (2**60, "T2")]
    assert shards_of_spy.call_count == 1


def test_ingest_of_edge_case_posts_recovers_from_failure_between_upserts(
    spark, feed, output, start_ingest
):
    def fail_on_plays_upsert(table, *args, original_upsert=KeyedTable.upsert, **kwargs):
        if "id_track" in table.layout.schema:
            raise OSError
        return original_upsert(table, *args, **kwargs)

    null_text_post = post(2, "#NowPlaying Red Sky") | {"text": None}
    posts = [
        post(1, "#NowPlaying Blue Moon"),
        null_text_post,
        post(3, "", entities=None),
    ]
    with patch.object(KeyedTable, "upsert", fail_on_plays_upsert), pytest.raises(
        StreamingQueryException
    ):
        feed(start_ingest, posts=posts * 2)
    feed(start_ingest, posts=[post(1, "#NowPlaying Red Sky", fetched_at=None)])
    assert collect_sorted_rows(
        scan_plays(spark, f"{output}/table"), "id_tweet", "id_track"
    ) == [(1, "T2")]
    assert collect_sorted_rows(
        read_history(spark, f"{output}/history"), "id_track"
    ) == [("T1",), ("T2",)]


def test_catalog_is_pruned_only_when_batch_is_much_smaller(spark):
    tracks = create_table_df(
        spark, "tracks", [track(f"T{i}", f"Song{i}") for i in range(2000)]
    )
    catalog = prepare_catalog(tracks, create_table_df(spark, "track_features", []))
    cleaned_posts = tracks.selectExpr("name as text_tweet")
    pruned = prune_catalog(
        catalog, materialize_table(cleaned_posts.filter("text_tweet = 'Song7'"))
    )
    assert (
        collect_sorted_rows(pruned.index, "id_track")
        == collect_sorted_rows(pruned.details, "id_track")
        == [("T7",)]
    )
    assert prune_catalog(catalog, materialize_table(cleaned_posts)) is catalog


def test_duplicates_are_dropped_regardless_of_lateness(spark, feed, output):
    start = partial(ingest.stream_first_deliveries, output=output)
    feed(start, posts=[post(1, "second", fetched_at=at(1)), post(1, "first")])
    feed(
        start,
        replayed=True,
        posts=[post(i, "late", fetched_at=at(days=900)) for i in (1, 2)],
    )
    emitted = collect_sorted_rows(
        ingest.read_first_deliveries(spark, output), "id_tweet", "text"
    )
    assert emitted == [(1, "first"), (2, "late")]


def test_deduplication_state_expires_after_watermark(feed, output):
    emitted = []

    def start(spark, input_dir):
        posts = ingest.stream_dedupe(stream_table(spark, input_dir, "posts"), "1 hour")
        return start_stream(
            posts,
            lambda batch_df, _: emitted.extend(collect_sorted_rows(batch_df, "text")),
            output,
        )

    feed(start, posts=[post(1, "first"), post(1, "first")])
    feed(
        start,
        posts=[
            post(1, "soon", fetched_at=at(30)),
            post(2, "other", fetched_at=at(600)),
        ],
    )
    feed(start, posts=[post(1, "much later", fetched_at=at(601))])
    assert emitted == [("first",), ("other",), ("much later",)]


def test_search_responses_join_posts_in_either_arrival_order(spark, feed, output):
    def make_search_page(search_id: int, text: str, fetched_at):
        return search_page(
            search_id, text, track(f"T{search_id}", text), fetched_at=fetched_at
        )

    start = partial(ingest.stream_search_answers, output=output)
    page = post_page(1, post(1, "a"), post(2, "b"), post(3, "c"), fetched_at=at(-10))
    feed(
        start,
        post_pages=[],
        search_pages=[
            make_search_page(5, "a", at(-10)),
            make_search_page(6, "b", at()),
        ],
    )
    feed(start, post_pages=[page])
    outside_window = [
        make_search_page(1, "c", at(-10, ms=-1)),
        make_search_page(2, "c", at(20, ms=1)),
    ]
    feed(
        start,
        replayed=True,
        search_pages=[make_search_page(3, "b", at(20)), *outside_window],
    )
    actual = collect_sorted_rows(
        ingest.read_search_answers(spark, output), "id_tweet", "id_track", "wait_ms"
    )
    assert actual == [(1, "T5", 0), (2, "T3", 1_800_000), (3, None, None)]


def test_late_play_merges_two_bursts(spark, feed, output):
    start = partial(windows.stream_track_spans, output=output)
    feed(
        start, plays=[play(minute, created_at=at(minute)) for minute in (0, 10, 70, 80)]
    )
    bursts = [("T1", at(0), at(10), 2), ("T1", at(70), at(80), 2)]
    assert collect_sorted_rows(windows.read_track_bursts(spark, output)) == bursts
    feed(start, replayed=True, plays=[play(99, created_at=at(40))])
    assert collect_sorted_rows(windows.read_track_bursts(spark, output)) == [
        ("T1", at(0), at(80), 5)
    ]


@pytest.mark.parametrize("horizon, first_window", [(None, (2, 90)), ("1 day", (1, 50))])
def test_late_writes_are_counted_unless_watermark_is_set(
    spark, feed, output, horizon, first_window
):
    start = partial(windows.stream_track_counts, output=output, horizon=horizon)
    feed(start, play_history=[write(1, 1), write(2, 9, created_at=at(days=5))])
    feed(start, play_history=[write(3, 1, popularity=90), write(4, 2)])
    expected = [(at(), "T1", *first_window), (at(days=5), "T1", 1, 50)]
    assert collect_sorted_rows(windows.read_counts(spark, output)) == expected


def test_overwritten_play_is_retracted_from_artist_totals(spark, feed, output):
    view = current_plays.artist_totals()
    start = partial(
        current_plays.stream_standing, output=output, standing=view, shard_bits=1
    )
    feed(
        start,
        play_history=[write(2, 1, artists_id="{A1,A2}", energy=1e30), write(3, 2)],
    )
    feed(
        start,
        replayed=True,
        play_history=[write(4, 1, artists_id=None), write(1, 2, energy=0)],
    )
    assert collect_sorted_rows(current_plays.read_standing(spark, output)) == [
        ("A1", 1, 50.0, 0.75)
    ]


def test_displaced_play_reenters_chart_after_overwrite(spark, feed, output):
    view = current_plays.top_chart(1)
    start = partial(current_plays.stream_standing, output=output, standing=view)
    feed(start, play_history=[write(1, 1, popularity=60), write(2, 2, popularity=70)])
    assert collect_sorted_rows(
        current_plays.read_standing(spark, output), "id_tweet"
    ) == [(2,)]
    feed(start, play_history=[write(3, 2, popularity=None)])
    assert collect_sorted_rows(
        current_plays.read_standing(spark, output), "id_tweet"
    ) == [(1,)]


def test_failed_publish_keeps_previous_totals_until_restart(spark, feed, output):
    start = partial(
        current_plays.stream_standing,
        output=output,
        standing=current_plays.artist_totals(),
    )
    feed(start, play_history=[write(1, 1), write(2, 2, artists_id="{A3}")])
    original_add_file = Folder.add_file

    def fail_on_publish(folder, *args):
        if "/standing/" in folder.location:
            raise OSError
        original_add_file(folder, *args)

    with patch.object(Folder, "add_file", fail_on_publish), pytest.raises(
        StreamingQueryException
    ):
        feed(start, play_history=[write(3, 1, artists_id="{A2}")])
    assert collect_sorted_rows(
        current_plays.read_standing(spark, output), "artist_id"
    ) == [("A1",), ("A3",)]
    feed(start)
    assert collect_sorted_rows(
        current_plays.read_standing(spark, output), "artist_id"
    ) == [("A2",), ("A3",)]


def test_hashtags_count_once_per_post_in_sliding_windows_across_midnight(
    spark, feed, output
):
    start = partial(windows.stream_hashtag_counts, output=output)
    feed(
        start,
        posts=[post(1, "#NowPlaying #Jazz #jazz"), post(9, "#jazz", created_at="soon")],
    )
    late_post = post(2, "#JAZZ", created_at="2023-01-08T23:29:59Z")
    feed(
        start,
        replayed=True,
        posts=[late_post, late_post, post(1, "#jazz", fetched_at=at(5))],
    )
    trends = collect_sorted_rows(
        windows.read_hashtag_trends(spark, output), "window_start", "tag", "n_posts"
    )
    expected_counts = {-150: 1, -120: 1, -90: 2, -60: 2, -30: 1, 0: 1}
    assert trends == [
        (at(minutes), "jazz", n_posts) for minutes, n_posts in expected_counts.items()
    ]


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path, output):
    for i in range(3):
        input_dir = land(tmp_path / "input", posts=[post(i, "a")])
    batch_sizes = []
    posts = stream_table(spark, input_dir, "posts", bytes_per_batch=1)
    start_stream(
        posts, lambda batch_df, _: batch_sizes.append(batch_df.count()), output
    ).awaitTermination()
    assert batch_sizes == [1, 1, 1]
