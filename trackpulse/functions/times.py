"""Timestamp parsing and bucketing into the half-hour intervals in which posts are collected."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_HOUR_SECONDS = 30 * 60
DAY_SECONDS = 24 * 60 * 60

# Spark's timestamp cast accepts many looser formats, so the format is validated first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}(\.\d{3})?"


def parse_created_at(text: Column) -> Column:
    """Parse a post timestamp like ``2023-01-09T18:14:35.000Z``; null if invalid.

    Milliseconds are optional.
    """
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"), text.try_cast("timestamp")
    )


def parse_csv_time(text: Column) -> Column:
    """Parse a staged UTC timestamp like ``2023-01-08 16:57:25.000``; null if invalid.

    Milliseconds are optional.
    """
    utc_text = F.concat(text, F.lit("Z"))
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        utc_text.try_cast("timestamp"),
    )


def parse_batch_id(batch_id: Column) -> Column:
    """Parse a batch id (``yyyyMMddHHmmss``) into its UTC run time; null if invalid."""
    pattern = r"\A(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})\z"
    timestamp_text = F.regexp_replace(batch_id, pattern, "$1-$2-$3 $4:$5:$6")
    return F.when(batch_id.rlike(pattern), parse_csv_time(timestamp_text))


def format_batch_id(run_time: Column | str) -> Column:
    """Format a run time as a batch id."""
    return F.date_format(run_time, "yyyyMMddHHmmss")


def interval_start(timestamp: Column | str, seconds: int = HALF_HOUR_SECONDS) -> Column:
    """Return the start of the fixed UTC interval that contains ``timestamp``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))
