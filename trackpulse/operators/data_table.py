"""Data view: plays formatted for display, with search, sorting, pagination and column selection."""

import re
from collections.abc import Collection, Iterable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.arrays import all_of, any_of
from trackpulse.functions.artists import strip_braces
from trackpulse.functions.display import (
    DISPLAY_DECIMALS,
    duration_seconds,
    format_created_at,
    parse_display_time,
    plain_number,
    round_measure,
    scale_percent,
)
from trackpulse.operators.ranking import rank_top_n, with_global_row_number
from trackpulse.schemas import MEASURES, UNIT_MEASURES

REQUIRED_COLUMNS = ("id_tweet", "created_at", "url_tweet", "name", "artists_name")
OPTIONAL_COLUMNS = ("popularity", *MEASURES)
DEFAULT_VISIBLE_COLUMNS = ("popularity", "danceability", "energy", "duration_ms")
VIEW_COLUMNS = (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)

_TEXT_COLUMNS = ("name", "artists_name", "url_tweet")
_INTEGER_COLUMNS = ("id_tweet", "popularity", "key", "time_signature")

# Pages up to this row use a top-N heap per task; deeper pages need a distributed sort.
MAX_HEAP_ROWS = 1_000


class SortKey(NamedTuple):
    """A view column to sort by, and the sort direction."""

    column: str
    ascending: bool = True


NEWEST_FIRST = (SortKey("id_tweet", ascending=False),)


def validate_names(names: Iterable[str], allowed: Collection[str], label: str) -> None:
    """Raise ``ValueError`` if any name is not in ``allowed``."""
    if unknown := [name for name in names if name not in allowed]:
        raise ValueError(
            f"unknown {label} {', '.join(unknown)}; choose from {', '.join(allowed)}"
        )


@cache
def shown_value(name: str) -> Column:
    """Format a stored column for display. ``duration_ms`` keeps its name but holds seconds."""
    column = F.col(name)
    if name in UNIT_MEASURES:
        return scale_percent(column)
    match name:
        case "created_at":
            return format_created_at(column)
        case "artists_name":
            return strip_braces(column)
        case "loudness" | "tempo":
            return round_measure(column, DISPLAY_DECIMALS)
        case "mode":
            return round_measure(column, 0)
        case "duration_ms":
            return duration_seconds(column)
    return column


def build_display_view(plays: DataFrame) -> DataFrame:
    """Select the 19 view columns, formatted and rescaled for display."""
    return plays.select([shown_value(name).alias(name) for name in VIEW_COLUMNS])


def select_columns(
    view: DataFrame, show: Sequence[str] = (), hide: Sequence[str] = ()
) -> DataFrame:
    """Keep the default measures and those in ``show``, but not those in ``hide``."""
    validate_names([*show, *hide], OPTIONAL_COLUMNS, "column")
    visible = {*DEFAULT_VISIBLE_COLUMNS, *show} - set(hide)
    return view.drop(*[name for name in OPTIONAL_COLUMNS if name not in visible])


def parse_search_terms(search: str) -> list[str]:
    """Split a search string on spaces, keeping double-quoted phrases together."""
    terms = [term.replace('"', "") for term in re.findall(r'(?:"[^"]*"|[^ ])+', search)]
    return [term for term in terms if term]


def _contains_term(term: str) -> Column:
    """Match a term against a row, formatting times and numbers only if they could contain it."""
    if re.search("[A-Za-z]", term):
        # Without the Unicode flag, Java regexes are case-insensitive for ASCII letters only.
        pattern = "(?i)" + "".join(rf"\x{{{ord(character):x}}}" for character in term)
        return any_of(F.col(name).rlike(pattern) for name in _TEXT_COLUMNS)

    predicates = [F.col(name).contains(term) for name in _TEXT_COLUMNS]
    if re.fullmatch("[0-9/: ]+", term):
        predicates.append(F.col("created_at").contains(term))
    if re.fullmatch(r"-?[0-9]*\.?[0-9]*", term):
        integers = F.array(*_INTEGER_COLUMNS)
        decimals = F.array(*[name for name in MEASURES if name not in _INTEGER_COLUMNS])
        predicates.append(
            F.exists(
                integers, lambda x: _number_contains_term(x, x.cast("string"), term)
            )
        )
        predicates.append(
            F.exists(
                decimals, lambda x: _number_contains_term(x, plain_number(x), term)
            )
        )
    return any_of(predicates)


def _number_contains_term(number: Column, text: Column, term: str) -> Column:
    """Check whether a number's text contains the term, short-circuiting on sign and magnitude."""
    digits, decimal_point, _ = term.removeprefix("-").partition(".")
    magnitude = float(digits or 0)
    if term.startswith("-"):
        return (number <= -magnitude) & text.contains(term)
    if decimal_point or len(digits) > DISPLAY_DECIMALS:
        return (F.abs(number.cast("double")) >= magnitude) & text.contains(term)
    return text.contains(term)


def matches_search(search: str) -> Column:
    """Check that each term is a substring of one of a row's 19 values, ignoring ASCII case."""
    return all_of(_contains_term(term) for term in parse_search_terms(search))


def search_rows(view: DataFrame, search: str) -> DataFrame:
    """Filter the view to the rows that match a search."""
    return view.filter(matches_search(search))


def search_many(view: DataFrame, searches: Sequence[str]) -> DataFrame:
    """Run several searches in one scan, returning one row per match with a 1-based search_no."""
    search_numbers = [
        F.when(matches_search(search), i) for i, search in enumerate(searches, start=1)
    ]
    exploded = view.select(F.explode(F.array(*search_numbers)).alias("search_no"), "*")
    return exploded.filter(F.col("search_no").isNotNull())


def with_row_number(
    view: DataFrame, keys: Sequence[SortKey], name: str, last: int | None = None
) -> DataFrame:
    """Prepend a 1-based row number column ``name``, keeping only rows up to ``last`` if given.

    Nulls sort last, and ties are broken by post id in the direction of the first key.
    """
    keys = [SortKey(*key) for key in keys or NEWEST_FIRST]
    validate_names([key.column for key in keys], VIEW_COLUMNS, "sort column")
    sortable, order = view, []
    for column, ascending in [*keys, SortKey("id_tweet", keys[0].ascending)]:
        if column == "created_at":
            sortable = view.withColumn("_time", parse_display_time(column))
            column = "_time"
        order.append(
            F.asc_nulls_last(column) if ascending else F.desc_nulls_last(column)
        )

    if last is not None and last <= MAX_HEAP_ROWS:
        top = rank_top_n(sortable, order, last, name)
        return top.select(F.col(name).cast("bigint"), *view.columns)
    numbered = with_global_row_number(sortable, order, name).select(name, *view.columns)
    return numbered if last is None else numbered.filter(F.col(name) <= last)


def _validate_positive(**values: int) -> None:
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


def sort_rows(
    view: DataFrame, keys: Sequence[SortKey] = NEWEST_FIRST, size: int = 10
) -> DataFrame:
    """Add row_no and page_no to every row of the view according to the sort keys."""
    _validate_positive(size=size)
    numbered = with_row_number(view, keys, "row_no")
    return numbered.withColumn("page_no", F.expr(f"(row_no - 1) div {size} + 1"))


def paginate(
    view: DataFrame,
    keys: Sequence[SortKey] = NEWEST_FIRST,
    page: int = 1,
    size: int = 10,
) -> DataFrame:
    """Return one page of the sorted view, with row_no as the first column."""
    _validate_positive(page=page, size=size)
    numbered = with_row_number(view, keys, "row_no", last=page * size)
    return numbered.filter(F.col("row_no") > (page - 1) * size)


def page_summary(
    view: DataFrame, search: str = "", page: int = 1, size: int = 10
) -> DataFrame:
    """Return one row: first_row and last_row (null for an empty page), n_filtered and n_total."""
    _validate_positive(page=page, size=size)
    counts = view.agg(
        F.count_if(matches_search(search)).alias("n_filtered"),
        F.count("*").alias("n_total"),
    )
    first_row = F.lit((page - 1) * size + 1).cast("bigint")
    has_rows = F.col("n_filtered") >= first_row
    return counts.select(
        F.when(has_rows, first_row).alias("first_row"),
        F.when(has_rows, F.least("n_filtered", F.lit(page * size))).alias("last_row"),
        "n_filtered",
        "n_total",
    )


def get_table_page(
    plays: DataFrame,
    search: str = "",
    keys: Sequence[SortKey] = NEWEST_FIRST,
    page: int = 1,
    size: int = 10,
    show: Sequence[str] = (),
    hide: Sequence[str] = (),
) -> DataFrame:
    """Return one page of the data view, with the ``page_summary`` columns added to each row.

    The search also covers hidden columns, so column selection is applied last.
    """
    view = build_display_view(plays)
    page_rows = select_columns(
        paginate(search_rows(view, search), keys, page, size), show, hide
    )
    summary = page_summary(view, search, page, size).select(F.struct("*")).scalar()
    return page_rows.withColumn("summary", summary).select(
        *page_rows.columns, "summary.*"
    )
