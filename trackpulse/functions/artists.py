"""Helpers for artist lists, stored as arrays in the catalog and as ``{a,b}`` strings in plays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _join_in_braces(items: Column) -> Column:
    joined = F.coalesce(F.array_join(items, ",", ""), F.lit(""))
    return F.concat(F.lit("{"), joined, F.lit("}"))


def encode_artists(artists: Column) -> tuple[Column, Column]:
    """Encode artists as ``artists_id`` and ``artists_name``. Commas within a name become spaces."""
    names = F.transform(
        artists["name"], lambda name: F.replace(name, F.lit(","), F.lit(" "))
    )
    return _join_in_braces(artists["id"]).alias("artists_id"), _join_in_braces(
        names
    ).alias("artists_name")


def strip_braces(stored: Column | str) -> Column:
    """Remove all braces from an encoded list, including those that are part of a name."""
    return F.replace(F.replace(stored, F.lit("{")), F.lit("}"))


def split_artists(stored: Column | str) -> Column:
    """Split an encoded list into an array, keeping empty elements; null if the list is empty."""
    return F.split(F.nullif(strip_braces(stored), F.lit("")), ",")


def played_artist_ids(artists_id: Column | str) -> Column:
    """Return the distinct non-empty ids in a play's encoded artist list."""
    return F.array_distinct(F.array_remove(F.split(strip_braces(artists_id), ","), ""))


def credited_artist_ids(artists: Column) -> Column:
    """Return the distinct non-null artist ids of a catalog track in ascending order."""
    return F.sort_array(F.array_distinct(F.array_compact(artists["id"])))
