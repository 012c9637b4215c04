"""Formatting of stored values for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DISPLAY_TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"
DISPLAY_DECIMALS = 3
LABEL_LENGTH = 10


def format_created_at(time: Column | str) -> Column:
    """Format a timestamp as a month-first string with second precision."""
    return F.date_format(time, DISPLAY_TIME_FORMAT)


def parse_display_time(text: Column | str) -> Column:
    """Parse a display string back into a timestamp, as the strings do not sort chronologically."""
    return F.try_to_timestamp(text, F.lit(DISPLAY_TIME_FORMAT))


def round_measure(value: Column, decimals: int) -> Column:
    """Cast a stored value to double and round it half to even.

    A 32-bit value times a power of ten up to a million is exact as a double, so ``rint`` handles
    ties correctly at a fraction of the cost of ``bround``. Adding zero normalises -0 to 0.
    """
    scale = 10.0**decimals
    return F.rint(value.cast("double") * scale) / scale + 0.0


def scale_percent(fraction: Column) -> Column:
    """Convert a value between 0 and 1 to a percentage with three decimals."""
    return round_measure(fraction.cast("float").cast("double") * 100, DISPLAY_DECIMALS)


def duration_seconds(milliseconds: Column) -> Column:
    """Convert milliseconds to whole seconds, rounding half to even."""
    return round_measure(milliseconds / 1000, 0)


def plain_number(value: Column) -> Column:
    """Format a display value without an exponent, thousands separators or trailing zeros.

    A cast is far cheaper than ``format_number``, but uses scientific notation from ten million up.
    """
    return (
        F.when(
            F.abs(value) >= 1e7, F.call_function("format_number", value, F.lit("0.###"))
        )
        .when(value == F.rint(value), value.cast("bigint").cast("string"))
        .otherwise(value.cast("string"))
    )


def short_label(name: Column | str) -> Column:
    """Truncate a title for a chart label. The ellipsis is appended even to short titles."""
    return F.concat(F.substring(name, 1, LABEL_LENGTH), F.lit("..."))
