"""Queries for the data table view and charts."""

from pyspark.sql import DataFrame, SparkSession

from trackpulse.operators import charts, data_table
from trackpulse.operators.data_table import SortKey
from trackpulse.operators.plays import build_plays
from trackpulse.sources.tables import read_table

SAVED_SEARCHES = ("NIGHT the", '"in the" 12/2', "100%", "-7.5")


def data_table_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plays as 19 columns formatted and rescaled for display."""
    return data_table.build_display_view(read_table(spark, data_dir, "plays"))


def data_table_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page 2 (size 25) of plays matching 'THE 2022', most popular first, with row counts."""
    sort_keys = [SortKey("popularity", ascending=False), SortKey("energy")]
    plays = read_table(spark, data_dir, "plays")
    return data_table.get_table_page(
        plays, search="THE 2022", keys=sort_keys, page=2, size=25
    )


def search_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays matching each of the four saved searches across all display columns."""
    matches = data_table.search_many(data_table_view(spark, data_dir), SAVED_SEARCHES)
    return matches.select("search_no", "id_tweet", "name", "artists_name")


def sort_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row and page numbers (page size 100) to plays sorted by artists, then newest first."""
    view = data_table_view(spark, data_dir).select(
        "id_tweet", "artists_name", "created_at"
    )
    sort_keys = [SortKey("artists_name"), SortKey("created_at", ascending=False)]
    paginated = data_table.sort_rows(view, sort_keys, size=100)
    return paginated.select(
        "id_tweet", "row_no", "page_no", "artists_name", "created_at"
    )


def chart_latest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default chart data: title and popularity of the ten latest plays."""
    return charts.latest_plays(data_table_view(spark, data_dir))


def chart_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar series and an energy line series for the top 20 plays by danceability."""
    bar_metrics = ["popularity", "energy", "valence", "duration_ms"]
    view = data_table_view(spark, data_dir)
    return charts.metric_chart(
        view, by="danceability", n=20, bars=bar_metrics, line="energy"
    )


def top_by_every_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 plays for each of the 12 chart sort keys, ascending and descending."""
    return charts.top_by_every_metric(data_table_view(spark, data_dir))


def top_energy_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tagged posts by track energy, computed from raw posts in a single plan."""
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("posts", "tracks", "track_features")
    ]
    top = charts.top_by_metric(
        data_table.build_display_view(build_plays(*inputs)), "energy"
    )
    return top.select(
        "chart_rank", *data_table.REQUIRED_COLUMNS, "popularity", "energy"
    )
