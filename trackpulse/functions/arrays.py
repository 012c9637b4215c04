"""Helpers for array columns and lists of conditions."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def array_sum(numbers: Column | str) -> Column:
    """Sum an array from left to right as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def count_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the ``bounds`` less than ``value`` using binary search.

    ``bounds`` must be 64-bit integers in ascending order.
    """
    if not bounds:
        return F.lit(0)
    bounds_array = F.expr(f"array({', '.join(f'{bound}L' for bound in bounds)})")
    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        is_below = F.try_element_at(bounds_array, index + step) < value
        return F.when(is_below, index + step).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
