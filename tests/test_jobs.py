"""Tests that batch jobs can be interrupted and rerun without losing or duplicating data."""

from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest

from tests import builders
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
)
from trackpulse.jobs import corrections, ingest, load, upkeep
from trackpulse.plans.storage.queries import apply_match_reviews
from trackpulse.sources.history import (
    NUMBERED_PLAYS_SCHEMA,
    RECORDS_SCHEMA,
    archive_batches,
    compact_history,
    read_compacted,
    read_history,
)
from trackpulse.sources.keyed_table import KeyedTable
from trackpulse.sources.plays_table import import_plays, scan_plays
from trackpulse.sources.responses import read_tracks


@pytest.fixture
def landed(spark, tmp_path):
    posts = [post(post_id, "#NowPlaying Red Sky") for post_id in (5, 10, 20, 2**60)]
    return land(
        tmp_path / "input",
        post_pages=[post_page(1, *posts, post(30, "lunch"))],
        search_pages=[search_page(1, "Red Sky", track("T2", "Red Sky", "Bo"))],
        feature_pages=[builders.feature_page(1, *[builders.features("T2")] * 3)],
    )


@pytest.fixture
def table(spark, tmp_path):
    table_path = str(tmp_path / "table")
    import_plays(create_table_df(spark, "plays", [play(1), play(10)]), table_path)
    return table_path


def read_stored_tracks(spark, table: str) -> dict:
    """Return a mapping of post ID to track ID for the stored plays.

    Also assert that a plain Parquet read returns the same rows, no journal entry is pending,
    and keys are unique.
    """
    rows = collect_sorted_rows(scan_plays(spark, table), "id_tweet", "id_track")
    assert rows == collect_sorted_rows(
        spark.read.parquet(f"{table}/rows"), "id_tweet", "id_track"
    )
    assert all(
        marker.with_name("_APPLIED").exists()
        for marker in Path(table).glob("journal/*/_READY")
    )
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.mark.parametrize("job", ["ingest", "resume", "match", "merge", "reload"])
def test_job_sizes_new_table_shards_from_input_and_reuses_layout(spark, tmp_path, job):
    post_ids = [i << 43 for i in range(1, 5)]
    table = str(tmp_path / "t")
    catalog_track = track("T1", "Red Sky")
    posts = [post(post_id, "#NowPlaying Red Sky") for post_id in post_ids]
    input_dir = land(
        tmp_path / "input",
        posts=posts,
        tracks=[catalog_track],
        track_features=[],
        post_pages=[post_page(1, *posts)],
        search_pages=[search_page(1, "Red Sky", catalog_track)],
        feature_pages=[],
    )
    writes_df = create_table_df(
        spark,
        "play_history",
        [builders.write(post_id, post_id) for post_id in post_ids],
    )
    run_job = {
        "ingest": lambda: ingest.run_ingest(
            spark, input_dir, table, str(tmp_path / "history"), at()
        ),
        "resume": lambda: ingest.resume_ingest(spark, input_dir, table),
        "match": lambda: ingest.ingest_from_catalog(spark, input_dir, table),
        "merge": lambda: load.merge_writes(writes_df, table),
        "reload": lambda: load.reload_history(writes_df, load.batches_between(), table),
    }[job]
    with patch("trackpulse.sources.plays_table.ROWS_PER_SHARD", 1):
        run_job()
    with patch(
        "trackpulse.sources.plays_table.shard_bits_for", side_effect=AssertionError
    ):
        run_job()
    assert KeyedTable(spark, table).shards() == [1, 2, 3, 4]
    assert list(read_stored_tracks(spark, table)) == post_ids


MOVE_PATCH_TARGET = "trackpulse.sources.keyed_table.KeyedTable._move_into_place"


def test_ingest_recovers_from_failure_at_each_step(spark, landed, table, tmp_path):
    history_dir = tmp_path / "history"
    patch_targets = [
        "trackpulse.jobs.ingest.read_batch_csv",
        MOVE_PATCH_TARGET,
        "trackpulse.jobs.ingest.archive_batch",
    ]
    for patch_target in patch_targets:
        with patch(patch_target, side_effect=OSError), pytest.raises(OSError):
            ingest.run_ingest(
                spark,
                landed,
                table,
                str(history_dir),
                at(30),
                str(tmp_path / "staging"),
            )
        assert not history_dir.exists()
    for _ in range(2):
        ingest.run_ingest(
            spark, landed, table, str(history_dir), at(30), str(tmp_path / "staging")
        )

    expected_ids = [5, 10, 20, 2**60]
    assert read_stored_tracks(spark, table) == {1: "T1"} | dict.fromkeys(
        expected_ids, "T2"
    )
    archived_rows = collect_sorted_rows(
        read_history(spark, str(history_dir)), "batch_id", "id_tweet"
    )
    assert archived_rows == [("20230109003000", id_tweet) for id_tweet in expected_ids]


def test_empty_batch_leaves_table_and_history_unchanged(spark, table, tmp_path):
    rate_limited_page = post_page(1, post(20, "Red Sky"), status_code=429)
    input_dir = land(
        tmp_path / "input",
        post_pages=[rate_limited_page],
        search_pages=[],
        feature_pages=[],
    )
    ingest.run_ingest(spark, input_dir, table, str(tmp_path / "history"), at())
    assert read_stored_tracks(spark, table) == {1: "T1", 10: "T1"}
    assert not (tmp_path / "history").exists()


def test_extract_skips_pages_landed_up_to_cutoff(spark, landed, tmp_path):
    land(
        tmp_path / "input",
        post_pages=[post_page(2, post(40, "Red Sky"), fetched_at=at(30))],
    )
    batch_df = ingest.extract_batch(
        spark, landed, str(tmp_path / "staging"), landed_after=at()
    )
    assert collect_sorted_rows(batch_df, "id_tweet") == [(40,)]


def test_resume_after_failure_loses_no_posts(spark, landed, table):
    with patch(MOVE_PATCH_TARGET, side_effect=OSError), pytest.raises(OSError):
        ingest.resume_ingest(spark, landed, table)
    assert ingest.resume_ingest(spark, landed, table) == 2**60
    assert read_stored_tracks(spark, table) == {
        1: "T1",
        10: "T1",
        20: "T2",
        2**60: "T2",
    }


def test_csv_load_is_idempotent(spark, table, tmp_path):
    def build_csv_line(id_tweet: int, id_track: str, popularity: str = "") -> str:
        return f"{id_tweet},,,,{id_track},,{popularity}" + "," * 15 + "\n"

    staging_dir = tmp_path / "staging"
    rejects_dir = str(tmp_path / "rejects")
    staging_dir.mkdir()
    (staging_dir / "1.csv").write_text(
        "header\n"
        + build_csv_line(10, "A")
        + build_csv_line(20, "A")
        + build_csv_line(20, "B")
    )
    (staging_dir / "2.csv").write_text(
        "header\n" + build_csv_line(10, "C") + build_csv_line(20, "C", "high")
    )
    for _ in range(2):
        load.load_staged(spark, str(staging_dir), table, rejects_dir)
    assert read_stored_tracks(spark, table) == {1: "T1", 10: "C", 20: "B"}
    rejected_rows = collect_sorted_rows(
        spark.read.parquet(rejects_dir), "file_name", "line_no", "problem", "csv_text"
    )
    assert rejected_rows == [
        ("2.csv", 3, "bad_value", build_csv_line(20, "C", "high").strip())
    ]


def test_archive_rerun_overwrites_only_target_batch(spark, tmp_path):
    def create_lines_df(csv_text: str):
        rows = [
            {"file_name": f"0{i}.csv", "line_no": 2, "csv_text": csv_text}
            for i in (1, 2)
        ]
        return create_table_df(spark, "batch_lines", rows)

    load.archive_staged(create_lines_df("first"), str(tmp_path))
    load.archive_staged(create_lines_df("retry"), str(tmp_path), batch_id="02")
    archived_rows = collect_sorted_rows(
        read_history(spark, str(tmp_path), RECORDS_SCHEMA), "batch_id", "csv_text"
    )
    assert archived_rows == [("01", "first"), ("02", "retry")]


def test_merge_is_idempotent(spark, table):
    writes = [
        builders.write(1, 10),
        builders.write(2, 10, energy=None),
        builders.write(3, 11),
    ]
    history_df = create_table_df(spark, "play_history", writes)
    assert collect_sorted_rows(load.merge_writes(history_df, table)) == [
        (10, "updated"),
        (11, "inserted"),
    ]
    assert collect_sorted_rows(load.merge_writes(history_df, table)) == [
        (10, "unchanged"),
        (11, "unchanged"),
    ]


def test_catalog_refresh_is_idempotent(spark, tmp_path):
    tracks_df = create_table_df(
        spark, "tracks", [track("T1", "Old", isrc="X"), track("T3", "Kept")]
    )
    pages = [search_page(1, "x", track("T2", "New"), track("T1", None, "Ann"))]
    search_hits_df = read_tracks(create_table_df(spark, "search_pages", pages))
    first_df = upkeep.refresh_catalog(
        tracks_df, search_hits_df, str(tmp_path / "first")
    )
    second_df = upkeep.refresh_catalog(
        first_df, search_hits_df, str(tmp_path / "second")
    )
    expected = [("T1", None, "X"), ("T2", "New", None), ("T3", "Kept", None)]
    assert collect_sorted_rows(first_df, "id_track", "name", "isrc") == expected
    assert collect_sorted_rows(second_df, *tracks_df.columns) == collect_sorted_rows(
        first_df, *tracks_df.columns
    )


def interrupt_and_rerun(job, patch_target: str = MOVE_PATCH_TARGET):
    with patch(patch_target, side_effect=OSError), pytest.raises(OSError):
        job()
    return job()


def test_rerun_completes_interrupted_merge_and_backfill(spark, table):
    write_without_features = builders.write(
        1, 10, id_track="T2", **dict.fromkeys(builders.DEFAULT_AUDIO_FEATURES)
    )
    interrupt_and_rerun(
        partial(
            load.merge_writes,
            create_table_df(spark, "play_history", [write_without_features]),
            table,
        )
    )
    assert read_stored_tracks(spark, table) == {1: "T1", 10: "T2"}

    features_df = create_table_df(
        spark, "track_features", [builders.features("T2", tempo=99.0)]
    )
    interrupt_and_rerun(partial(upkeep.backfill_measures, features_df, table))
    assert read_stored_tracks(spark, table) == {1: "T1", 10: "T2"}
    assert collect_sorted_rows(spark.read.parquet(f"{table}/rows"), "tempo") == [
        (99.0,),
        (120.0,),
    ]


def test_second_resume_does_not_need_processed_responses(spark, landed, tmp_path):
    table = str(tmp_path / "new")
    ingest.resume_ingest(spark, landed, table)
    for processed_file in Path(landed).glob("*/*.parquet"):
        processed_file.unlink()
    land(Path(landed), post_pages=[post_page(2, post(2**61, "Red Sky"))])
    ingest.resume_ingest(spark, landed, table)
    assert read_stored_tracks(spark, table) == dict.fromkeys(
        [5, 10, 20, 2**60, 2**61], "T2"
    )


def test_incremental_run_archives_only_plays_affected_by_new_responses(
    spark, landed, table, tmp_path
):
    def land_and_ingest(minutes: int, **new_pages) -> list[int]:
        history_dir = str(tmp_path / "history")
        ingest.run_ingest(
            spark, land(Path(landed), **new_pages), table, history_dir, at(minutes)
        )
        batch_df = read_history(spark, history_dir).filter(
            f"batch_id = '{at(minutes):%Y%m%d%H%M%S}'"
        )
        return [id_tweet for (id_tweet,) in collect_sorted_rows(batch_df, "id_tweet")]

    assert land_and_ingest(0) == [5, 10, 20, 2**60]
    late_search = search_page(2, "lunch", track("T3", "Lunch"))
    new_page = post_page(2, post(40, "Red Sky"))
    assert land_and_ingest(30, post_pages=[new_page], search_pages=[late_search]) == [
        30,
        40,
    ]
    assert land_and_ingest(
        60, feature_pages=[builders.feature_page(2, builders.features("T3"))]
    ) == [30]
    assert land_and_ingest(90) == []
    assert set(collect_sorted_rows(scan_plays(spark, table), "tempo")) == {(120.0,)}


def test_corrections_are_audited_exactly_once_after_failure(spark, tmp_path):
    texts = {
        1: "Red Sky Bo Li",
        2: "Red Sky by Bo",
        3: "Red Sky Bo Li Blue",
        4: "Red Sky Bo Li",
    }
    plays = [play(post_id, text_tweet=text) for post_id, text in texts.items()]
    plays[3]["artists_name"] = "{Red Sky,Bo Li}"
    table = str(tmp_path / "plays")
    audit_table = str(tmp_path / "audit")
    import_plays(create_table_df(spark, "plays", plays), table)
    input_dir = land(
        tmp_path / "in", tracks=[track("T2", "Red Sky", "Bo Li", "")], track_features=[]
    )

    run_corrections = partial(
        corrections.correct_matches, spark, input_dir, table, audit_table
    )
    interrupt_and_rerun(
        run_corrections, "trackpulse.sources.keyed_table.KeyedTable.upsert"
    )
    run_corrections()
    assert read_stored_tracks(spark, table) == {1: "T2", 2: "T1", 3: "T1", 4: "T1"}
    assert collect_sorted_rows(
        scan_plays(spark, table).filter("id_tweet = 1"), "tempo"
    ) == [(None,)]
    assert collect_sorted_rows(
        KeyedTable(spark, audit_table).read(), "id_tweet", "id_track"
    ) == [(1, "T1")]


def test_reviews_apply_inserts_updates_and_deletes_after_failure(spark, tmp_path):
    table = str(tmp_path / "plays")
    import_plays(
        create_table_df(
            spark, "plays", [play(post_id) for post_id in (1, 2, 3, 4, 2**60)]
        ),
        table,
    )
    posts = [
        post(post_id, "lunch" if post_id == 4 else "#NowPlaying")
        for post_id in (1, 2, 3, 4, 5, 6, 2**60)
    ]
    input_dir = land(
        tmp_path / "in", posts=posts * 2, tracks=[track("T2", "Red")], track_features=[]
    )
    labels = [
        (1, None),
        (1, "T2"),
        (3, "t2"),
        (4, None),
        (5, "T2"),
        (6, None),
        (2**60, None),
    ]
    reviews = [
        {"review_id": review_id, "id_tweet": id_tweet, "id_track": label}
        for review_id, (id_tweet, label) in enumerate(labels)
    ]
    job = partial(
        corrections.apply_reviews,
        create_table_df(spark, "match_reviews", reviews),
        input_dir,
        table,
    )
    assert interrupt_and_rerun(job).isEmpty()
    assert read_stored_tracks(spark, table) == {
        1: "T2",
        2: "T1",
        3: "T1",
        4: "T1",
        5: "T2",
    }


def build_reviews(labels: dict[int, str | None]) -> list[dict]:
    return [
        {"review_id": post_id, "id_tweet": post_id, "id_track": label}
        for post_id, label in labels.items()
    ]


def test_reviews_look_up_posts_and_tracks_only_for_changed_labels(
    spark, tmp_path, many_partitions
):
    table = str(tmp_path / "plays")
    stored_tracks = {1: "T1", 2: None, 3: None, 4: "T1"}
    import_plays(
        create_table_df(
            spark,
            "plays",
            [
                play(post_id, id_track=stored_tracks[post_id])
                for post_id in stored_tracks
            ],
        ),
        table,
    )
    posts = [post(post_id, "#NowPlaying") for post_id in range(1, 7)]
    tracks = [track("T1", "Blue"), track("T2", None), track(None, "Grey")]
    input_dir = land(tmp_path / "in", posts=posts * 2, tracks=tracks, track_features=[])
    reviews = build_reviews({1: "T1", 2: None, 3: "T2", 4: "T9", 5: None, 6: "T2"}) * 2
    with (
        patch.object(
            corrections, "clean_feed", wraps=corrections.clean_feed
        ) as clean_feed_spy,
        patch.object(
            corrections, "track_details", wraps=corrections.track_details
        ) as track_details_spy,
    ):
        changes_df = corrections.apply_reviews(
            create_table_df(spark, "match_reviews", reviews), input_dir, table
        )
    assert collect_sorted_rows(changes_df) == [
        (2, "deleted", None),
        (3, "corrected", None),
        (6, "inserted", None),
    ]
    assert read_stored_tracks(spark, table) == {1: "T1", 3: "T2", 4: "T1", 6: "T2"}
    assert set(collect_sorted_rows(clean_feed_spy.call_args.args[0], "id_tweet")) == {
        (2,),
        (3,),
        (4,),
        (6,),
    }
    assert collect_sorted_rows(track_details_spy.call_args.args[0], "id_track") == [
        ("T2",)
    ]


def test_lists_review_outcomes_without_shuffling_stored_plays(spark, tmp_path):
    input_dir = land(
        tmp_path,
        posts=[post(post_id, "#NowPlaying Red") for post_id in (1, 2, 3)] * 2
        + [post(4, "#NowPlaying")],
        tracks=[track("T1", "Red"), track("T2", "Blue")],
        track_features=[],
        match_reviews=build_reviews({2: None, 3: "T2", 4: "T2"}) * 2,
    )
    outcomes_df = apply_match_reviews(spark, input_dir)
    assert collect_sorted_rows(
        outcomes_df, "id_tweet", "id_track", "outcome", "old_id_track"
    ) == [
        (1, "T1", "kept", "T1"),
        (2, None, "deleted", "T1"),
        (3, "T2", "corrected", "T1"),
        (4, "T2", "inserted", None),
    ]
    assert (
        "hashpartitioning"
        not in outcomes_df._jdf.queryExecution().executedPlan().toString()
    )


def test_incremental_compaction_recovers_without_data_loss_or_duplicates(
    spark, tmp_path
):
    write_args = [
        (4, 1, "0:1"),
        (2, 1, "2"),
        (3, 2, ""),
        (1, 1, "2"),
        (5, 1, "3"),
        (6, 1, "3"),
    ]
    history_dir = str(tmp_path / "history")
    writes_df = create_table_df(
        spark, "play_history", [builders.write(*row) for row in write_args]
    )
    archive_batches(writes_df, history_dir)
    latest_batch_files = set(Path(history_dir).glob("batch_id=3/*"))

    def collect_compacted_rows() -> list[tuple]:
        compacted_df = read_compacted(spark, history_dir, NUMBERED_PLAYS_SCHEMA)
        return collect_sorted_rows(
            compacted_df, "row_id", "batch_id", "in_snapshot", "n_writes"
        )

    for cutoff, failing_method in [("2", "add_file"), ("3", "move")]:
        failure_patch = patch(
            f"trackpulse.sources.files.Folder.{failing_method}", side_effect=OSError
        )
        with failure_patch, pytest.raises(OSError):
            compact_history(spark, history_dir, cutoff)
        assert sum(row[-1] for row in collect_compacted_rows()) == len(write_args)
        compact_history(spark, history_dir, cutoff)
    assert collect_compacted_rows() == [
        (3, "", True, 1),
        (4, "0:1", True, 3),
        (5, "3", False, 1),
        (6, "3", False, 1),
    ]
    assert set(Path(history_dir).glob("batch_id=*/*")) == latest_batch_files

    restored_df = load.restore_history(spark, history_dir, str(tmp_path / "table"))
    assert collect_sorted_rows(restored_df, "id_tweet", "batch_id") == [
        (1, "3"),
        (2, ""),
    ]
