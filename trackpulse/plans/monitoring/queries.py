"""Queries that monitor ingestion and check the data quality of the plays table."""

from pyspark.sql import DataFrame, SparkSession

from trackpulse.operators import monitoring, validation
from trackpulse.operators.joins import union_batches
from trackpulse.sources.responses import SERVICES
from trackpulse.sources.tables import read_table


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts remaining after each stage of every 30-minute run."""
    return monitoring.ingest_funnel(
        *[read_table(spark, data_dir, svc.table) for svc in SERVICES]
    )


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed responses by service, hour and outcome."""
    reports = [
        monitoring.response_health(read_table(spark, data_dir, service.table), service)
        for service in SERVICES
    ]
    return union_batches(*reports)


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals without a valid page of posts and the ID ranges to backfill."""
    return monitoring.poll_gaps(read_table(spark, data_dir, "post_pages"))


def validate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all missing or invalid values in the plays table."""
    return validation.validate_plays(read_table(spark, data_dir, "plays"))


def reconcile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived batches with writes that are missing from or differ in the plays table."""
    history = read_table(spark, data_dir, "play_history")
    return validation.reconcile_history(history, read_table(spark, data_dir, "plays"))


def collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate deliveries and the ingestion lag of new posts for each run."""
    return monitoring.collection_lag(read_table(spark, data_dir, "posts"))


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played tracks that are missing a catalog entry or audio features."""
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("plays", "tracks", "track_features")
    ]
    return validation.catalog_gaps(*inputs)
