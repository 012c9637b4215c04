"""End-to-end CLI tests, from landed API responses to a page of the data view."""

import shlex

import pytest

from tests import builders
from tests.builders import (
    land,
    post,
    post_page,
    collect_sorted_rows,
    search_page,
    track,
)
from trackpulse.cli import main
from trackpulse.sources.plays_table import scan_plays


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command, expanding @ to tmp_path, and returns stdout."""

    def run_command(command: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])
        return capsys.readouterr().out

    return run_command


def test_ingest_export_load_reload_and_view(spark, tmp_path, run):
    land(
        tmp_path / "input",
        post_pages=[post_page(1, post(7, "#NowPlaying Red Sky"))],
        search_pages=[search_page(1, "Red Sky", track("T2", 'Red, "Sky"', "Bo"))],
        feature_pages=[],
        track_features=[builders.features("T2")],
    )
    run(
        "ingest --input @input --table @table --history @history --run-at 2023-01-09T02:00+01:00"
    )
    run(
        "reload --history @history --table @reloaded --first 20230109010000 --before 202301090101"
    )
    run("export --table @table --output @export")
    run("load --staging @export --table @loaded --rejects @rejects")
    stored_rows, *copies = (
        collect_sorted_rows(scan_plays(spark, str(tmp_path / name)))
        for name in ("table", "reloaded", "loaded")
    )
    assert len(stored_rows) == 1 and copies == [stored_rows, stored_rows]

    run("backfill --input @input --table @table")
    assert "120.0" in run(
        "page --table @table --search sky --sort energy:desc --show tempo"
    )
    run("--save @series chart --table @table --bars energy valence --line energy")
    series = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "series")), "metric", "kind", "metric_value"
    )
    assert series == [("energy", "line", 75.0), ("valence", "bar", 62.5)]


def test_extract_archive_and_reload_round_trip(spark, tmp_path, run, monkeypatch):
    monkeypatch.setattr("trackpulse.sources.batch_csv.RECORDS_PER_FILE", 2)
    land(
        tmp_path / "input",
        post_pages=[
            post_page(
                1, *[post(post_id, "#NowPlaying Red Sky") for post_id in range(5)]
            )
        ],
        search_pages=[search_page(1, "Red Sky", track("T2", 'Red,\n"Sky"', "Bo"))],
        feature_pages=[builders.feature_page(1, builders.features("T2"))],
    )
    for _ in range(2):
        run("extract --input @input --staging @staging")
        run("archive --staging @staging --history @history")
    assert len(list(tmp_path.glob("staging/**/*.csv"))) > 1
    assert [path.name for path in tmp_path.glob("history/batch*")] == [
        "batch_id=20230109000000"
    ]

    run("load --staging @staging --table @loaded --rejects @rejects")
    run("reload --history @history --table @reloaded")
    loaded_rows = collect_sorted_rows(scan_plays(spark, f"{tmp_path}/loaded"))
    assert (
        len(loaded_rows) == 5
        and collect_sorted_rows(scan_plays(spark, f"{tmp_path}/reloaded"))
        == loaded_rows
    )


def test_reload_rejects_unknown_history_schema_before_writing(spark, tmp_path, run):
    spark.range(3).write.parquet(str(tmp_path / "history" / "batch_id=1"))
    with pytest.raises(SystemExit, match="neither of plays nor of staged records"):
        run("reload --history @history --table @table")
    assert not (tmp_path / "table").exists()


def test_import_then_stream_with_horizon(spark, tmp_path, run):
    posts = [post(7, "#Listening Red Sky")] * 2
    tables = {"posts": posts, "tracks": [track("T2", "Red Sky")], "track_features": []}
    land(tmp_path / "in", plays=[builders.play(1)], **tables)
    run("import --input @in --table @table")
    path_args = "--input @in --table @table --history @history --progress @progress"
    run(f"stream {path_args} --hashtag listening --horizon '1 hour'")
    plays_df = scan_plays(spark, str(tmp_path / "table"))
    assert collect_sorted_rows(plays_df, "id_tweet", "id_track") == [
        (1, "T1"),
        (7, "T2"),
    ]


def test_land_files_then_query(tmp_path, run):
    (tmp_path / "pages.json").write_text(
        post_page(0, post(7, "#NowPlaying Red Sky"))["body"]
    )
    run("land posts --files @pages.json --input @input")
    assert "Red Sky" in run("query pending_searches --input @input")


def test_watch_supports_single_file_table(data_root, run):
    assert "2023-01-09" in run(
        f"watch quota --input {data_root}/sf0.001 --output @quota"
    )


def test_missing_table_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="there is no table"):
        run("page --table @nothing")


def test_rejects_unknown_sort_column(capsys):
    with pytest.raises(SystemExit):
        main(["page", "--table", "anywhere", "--sort", "colour"])
    assert "colour is not a column" in capsys.readouterr().err
