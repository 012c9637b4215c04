"""Scratch tables that let queries run jobs without modifying the input data."""

from pyspark.sql import SparkSession

from trackpulse.session import scratch_location
from trackpulse.sources.plays_table import import_plays
from trackpulse.sources.tables import read_table


def create_scratch_table(spark: SparkSession, data_dir: str) -> str:
    """Copy ``plays`` from ``data_dir`` into a new scratch table and return its location."""
    location = scratch_location(spark, "plays")
    import_plays(read_table(spark, data_dir, "plays"), location)
    return location
