"""Array expressions with no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.once import let


def index_range(count: Column) -> Column:
    """Return indices 0 to `count` - 1. Unlike `sequence`, the result is empty if `count` <= 0."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def accumulate(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan (e.g. cumulative sum) using an associative `combine`.

    Each pass doubles the range that an element covers, giving O(n log n) work. Appending to an
    array one element at a time would be O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        num_levels = F.ceil(F.log2(F.size(array) + 1)).cast("int")
        return F.aggregate(index_range(num_levels), array, scan_step)

    return let(values, scan)
