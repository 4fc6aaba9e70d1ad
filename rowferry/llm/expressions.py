"""Text and array column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.arrays import index_range
from rowferry.functions.once import let


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def split_normalized_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens for punctuation-insensitive matching."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def map_sliding_windows(
    items: Column, width: int, func: Callable[..., Column]
) -> Column:
    """Return `func(*window)` for each sliding window of `width` consecutive items."""
    return let(
        items,
        lambda array: F.transform(
            index_range(F.size(array) - (width - 1)),
            lambda start: func(*(array[start + offset] for offset in range(width))),
        ),
    )


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check by binary search whether an ascending array without nulls contains `value`."""

    def advance_index(index: Column, exponent: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.get(sorted_array, next_index - 1) < value, next_index
        ).otherwise(index)

    exponents = F.reverse(
        index_range(F.ceil(F.log2(F.size(sorted_array) + 1)).cast("int"))
    )
    return F.get(
        sorted_array, F.aggregate(exponents, F.lit(0), advance_index)
    ).eqNullSafe(value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, discarding the remainder."""
    return F.call_function("div", dividend, F.lit(divisor))
