"""The command line: one subcommand for each job and view."""

import argparse
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from trackpulse.functions.entities import TRACKED_HASHTAG
from trackpulse.functions.text import POST_URL_PREFIX
from trackpulse.jobs import corrections, fetch, ingest, load, upkeep
from trackpulse.operators import charts, data_table
from trackpulse.operators.plays import prepare_catalog
from trackpulse.operators.validation import table_summary
from trackpulse.plans.listing import discover_queries
from trackpulse.schemas import CHART_METRICS
from trackpulse.session import build_session, passing_scratch
from trackpulse.sources.batch_csv import write_batch_csv
from trackpulse.sources.history import compact_history
from trackpulse.sources.plays_table import (
    MAX_SHARD_BITS,
    create_plays,
    import_plays,
    scan_plays,
)
from trackpulse.sources.responses import SERVICES, read_tracks
from trackpulse.sources.service import Client, HttpGet
from trackpulse.sources.tables import read_table
from trackpulse.streaming import current_plays, windows
from trackpulse.streaming import ingest as streams

Arguments = argparse.Namespace

# The streams that keep a result in an output folder: how each starts, and how it is read.
_WATCH_STREAMS = {
    "first-deliveries": (
        streams.stream_first_deliveries,
        streams.read_first_deliveries,
    ),
    "search-answers": (streams.stream_search_answers, streams.read_search_answers),
    "track-counts": (windows.stream_track_counts, windows.read_counts),
    "hashtag-trends": (windows.stream_hashtag_counts, windows.read_hashtag_trends),
    "track-bursts": (windows.stream_track_spans, windows.read_track_bursts),
    "quota": (windows.stream_daily_usage, windows.read_quota_usage),
    "artist-totals": (
        partial(current_plays.stream_standing, standing=current_plays.artist_totals()),
        current_plays.read_standing,
    ),
    "top-chart": (
        partial(current_plays.stream_standing, standing=current_plays.top_chart()),
        current_plays.read_standing,
    ),
}
_WATCH_STREAMS_WITH_HORIZON = ("track-counts", "hashtag-trends", "track-bursts")

_SERVICES = {service.name: service for service in SERVICES}

_PATH_ARGUMENT_HELP = {
    "files": "folder of files with one JSON response per line",
    "input": "folder of input tables, each named <table>.parquet",
    "table": "location of the stored table of plays",
    "history": "folder of archived batches",
    "staging": "folder of staged CSV files, or a .parquet table of their lines",
    "rejects": "folder for the records that cannot be loaded",
    "audit": "location of the table of replaced plays",
    "progress": "folder in which the stream saves how far it got",
    "output": "location to write to",
}


def _create(spark: SparkSession, args: Arguments) -> DataFrame:
    """Set up the stored table, and report what it holds."""
    return table_summary(
        create_plays(spark, args.table, args.reset, args.shard_bits).read()
    )


def _import(spark: SparkSession, args: Arguments) -> DataFrame:
    """Start the stored table from the input table of plays, and report what it holds."""
    return table_summary(
        import_plays(read_table(spark, args.input, "plays"), args.table).read()
    )


def _land(spark: SparkSession, args: Arguments) -> None:
    """Add a service's responses, saved as files of JSON lines, to the input tables."""
    fetch.land_files(spark, args.files, args.input, _SERVICES[args.service])


def _fetch(spark: SparkSession, args: Arguments) -> None:
    """Land new posts, and their track searches and measures, from the live services."""

    def client(url: str, variable: str) -> Client:
        if not (token := os.environ.get(variable)):
            raise ValueError(f"set {variable} to a bearer token")
        return Client(url, HttpGet(lambda: token), args.requests_per_second)

    if args.posts_url:
        posts = client(args.posts_url, "TRACKPULSE_POSTS_TOKEN")
        fetch.poll_posts(spark, args.input, posts, args.hashtag)
    fetch.fetch_track_lookups(
        spark, args.input, client(args.music_url, "TRACKPULSE_MUSIC_TOKEN")
    )


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Turn landed responses into plays and stage them as one CSV batch under its run time."""
    run_at = args.run_at or ingest.get_latest_landing_time(spark, args.input)
    ingest.extract_batch(spark, args.input, args.staging, args.since_id, run_at=run_at)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Upsert staged CSV records into the table, setting bad ones aside."""
    load.load_staged(spark, args.staging, args.table, args.rejects)


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Keep staged CSV records verbatim, each batch under its run time."""
    load.archive_staged(load.read_staged(spark, args.staging), args.history)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Do a whole scheduled run: extract, stage, upsert and archive."""
    run_at = args.run_at or ingest.get_latest_landing_time(spark, args.input)
    ingest.run_ingest(
        spark, args.input, args.table, args.history, run_at, landed_after=args.after
    )


def _resume(spark: SparkSession, args: Arguments) -> None:
    """Ingest only the landed posts after the highest stored id."""
    ingest.resume_ingest(spark, args.input, args.table)


def _match(spark: SparkSession, args: Arguments) -> None:
    """Match raw posts to the catalog, without the remote search, and store the plays."""
    ingest.ingest_from_catalog(
        spark, args.input, args.table, args.hashtag, args.url_prefix
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Match, store and archive raw posts as they arrive."""
    inputs = [
        read_table(spark, args.input, name) for name in ("tracks", "track_features")
    ]
    catalog = prepare_catalog(*inputs, reused=True)
    locations = (args.table, args.history, args.progress)
    options = (args.every, args.hashtag, args.url_prefix, args.horizon)
    streams.stream_plays(
        spark, args.input, catalog, *locations, *options
    ).awaitTermination()


def _watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep a count, trend or chart current as input arrives."""
    start, read = _WATCH_STREAMS[args.name]
    if args.horizon:
        data_table.validate_names(
            [args.name], _WATCH_STREAMS_WITH_HORIZON, "watch with a horizon"
        )
        start = partial(start, horizon=args.horizon)
    start(spark, args.input, args.output, every=args.every).awaitTermination()
    return read(spark, args.output)


def _reload(spark: SparkSession, args: Arguments) -> None:
    """Load a range of the batches that archive, ingest or stream kept."""
    load.restore_history(
        spark, args.history, args.table, args.first, args.before, args.rejects
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Fold the old batches of a history of plays into one snapshot."""
    compact_history(spark, args.history, args.before)


def _correct(spark: SparkSession, args: Arguments) -> None:
    """Replace the track of stored plays whose post clearly names another."""
    corrections.correct_matches(spark, args.input, args.table, args.audit)


def _review(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add, correct and delete stored plays as the hand reviews say."""
    reviews = read_table(spark, args.input, "match_reviews")
    options = (args.hashtag, args.url_prefix)
    changes = corrections.apply_reviews(reviews, args.input, args.table, *options)
    return changes.groupBy("outcome").count()


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Give stored plays without measures those that are known now."""
    repaired = upkeep.backfill_measures(
        read_table(spark, args.input, "track_features"), args.table
    )
    return repaired.selectExpr("count(*) as n_repaired")


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a new edition of the catalog with the tracks that searches returned."""
    hits = read_tracks(read_table(spark, args.input, "search_pages"))
    edition = upkeep.refresh_catalog(
        read_table(spark, args.input, "tracks"), hits, args.output
    )
    return edition.groupBy("outcome").count()


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the stored table as CSV that load can read back."""
    write_batch_csv(scan_plays(spark, args.table), args.output)


def _page(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show one page of the data view."""
    choices = (args.search, args.sort, args.page, args.size, args.show, args.hide)
    return data_table.get_table_page(scan_plays(spark, args.table), *choices).orderBy(
        "row_no"
    )


def _chart(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the series of a chart."""
    view = data_table.build_display_view(scan_plays(spark, args.table))
    series = charts.metric_chart(
        view, args.by, args.ascending, args.count, args.bars, args.line
    )
    return series.orderBy("chart_rank", "metric")


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a folder of input tables."""
    return discover_queries()[args.name](spark, args.input)


def _sort_key(text: str) -> data_table.SortKey:
    column, _, direction = text.partition(":")
    if column not in data_table.VIEW_COLUMNS or direction not in ("", "asc", "desc"):
        raise argparse.ArgumentTypeError(
            f"{text} is not a column with an optional :asc or :desc"
        )
    return data_table.SortKey(column, direction != "desc")


def _add_job_commands(add: Callable[..., argparse.ArgumentParser]) -> None:
    create = add(_create, "table")
    create.add_argument(
        "--reset", action="store_true", help="empty a table that exists"
    )
    create.add_argument("--shard-bits", type=int, default=MAX_SHARD_BITS)

    add(_import, "input", "table")
    add(_land, "files", "input").add_argument("service", choices=_SERVICES)

    fetching = add(_fetch, "input")
    fetching.add_argument("--posts-url", help="address of the search for recent posts")
    fetching.add_argument(
        "--music-url", required=True, help="base address of the music service"
    )
    fetching.add_argument("--requests-per-second", type=float, default=10.0)

    extract = add(_extract, "input", "staging")
    extract.add_argument("--since-id", type=int)
    add(_load, "staging", "table", "rejects")
    add(_archive, "staging", "history")
    run = add(_ingest, "input", "table", "history")
    for command in (extract, run):
        command.add_argument(
            "--run-at", type=datetime.fromisoformat, help="default: last arrival"
        )
    run.add_argument(
        "--after", type=datetime.fromisoformat, help="skip posts landed until then"
    )
    add(_resume, "input", "table")

    match = add(_match, "input", "table")
    stream = add(_stream, "input", "table", "history", "progress")
    watch = add(_watch, "input", "output")
    watch.add_argument("name", choices=_WATCH_STREAMS)
    review = add(_review, "input", "table")
    for command in (fetching, match, stream, review):
        command.add_argument("--hashtag", default=TRACKED_HASHTAG)
    for command in (match, stream, review):
        command.add_argument("--url-prefix", default=POST_URL_PREFIX)
    for command in (stream, watch):
        command.add_argument(
            "--every", help='such as "30 minutes"; default: drain and stop'
        )
        command.add_argument(
            "--horizon", help='how long state is kept, such as "7 days"'
        )

    reload = add(_reload, "history", "table")
    reload.add_argument("--first", help="the lowest batch id to load")
    reload.add_argument("--before", help="the lowest batch id to leave out")
    reload.add_argument(
        "--rejects", help=f"{_PATH_ARGUMENT_HELP['rejects']}; default: in the table"
    )
    compact = add(_compact, "history")
    compact.add_argument(
        "--before", required=True, help="the lowest batch id to leave as it is"
    )
    add(_correct, "input", "table", "audit")
    add(_backfill, "input", "table")
    add(_refresh, "input", "output")
    add(_export, "table", "output")


def _add_view_commands(add: Callable[..., argparse.ArgumentParser]) -> None:
    page = add(_page, "table")
    page.add_argument("--search", default="")
    page.add_argument(
        "--sort", nargs="+", type=_sort_key, default=data_table.NEWEST_FIRST
    )
    page.add_argument("--page", type=int, default=1)
    page.add_argument("--size", type=int, default=10)
    for option in ("--show", "--hide"):
        page.add_argument(
            option, nargs="+", choices=data_table.OPTIONAL_COLUMNS, default=()
        )

    chart = add(_chart, "table")
    chart.add_argument("--by", choices=charts.SORT_KEYS, default="id_tweet")
    chart.add_argument("--ascending", action="store_true")
    chart.add_argument("--count", type=int, default=10)
    chart.add_argument(
        "--bars", nargs="*", choices=CHART_METRICS, default=["popularity"]
    )
    chart.add_argument("--line", choices=CHART_METRICS)

    add(_query, "input").add_argument("name", choices=sorted(discover_queries()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trackpulse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; default: that of spark-submit, or local"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many result rows to print"
    )
    parser.add_argument(
        "--save", help="write the whole result to this new location as Parquet"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, *locations: str) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("_")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for location in locations:
            command.add_argument(
                f"--{location}", required=True, help=_PATH_ARGUMENT_HELP[location]
            )
        return command

    _add_job_commands(add)
    _add_view_commands(add)
    return parser


def _run_command(spark: SparkSession, args: Arguments) -> None:
    result = args.run(spark, args)
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or save its result if it has one."""
    args = _build_parser().parse_args(argv)
    spark = build_session(master=args.master)
    try:
        with passing_scratch(spark):
            _run_command(spark, args)
    except (AnalysisException, OSError, ValueError) as mistake:
        raise SystemExit(f"trackpulse: {mistake}") from mistake
