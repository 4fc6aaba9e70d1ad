"""High-water-mark cursors for selecting changed rows and tracking incremental progress.

A cursor is an ISO string. It is cast to the type of the column it is compared with, so the filter
is pushed down to Parquet or to the database.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.text import format_value

# The cursor of a table that has never been exported.
INITIAL_CURSOR = "1970-01-01 00:00:00"


def cursor_literal(df: DataFrame, column: str, cursor: str) -> Column:
    """Return the cursor as a literal of the column's type."""
    return F.lit(cursor).cast(df.schema[column].dataType)


def filter_after_cursor(
    df: DataFrame, column: str, cursor: str = INITIAL_CURSOR
) -> DataFrame:
    """Return the rows strictly after the cursor, excluding nulls."""
    return df.filter(F.col(column) > cursor_literal(df, column, cursor))


def filter_through_cursor(df: DataFrame, column: str, cursor: str) -> DataFrame:
    """Return the rows at or before the cursor."""
    return df.filter(F.col(column) <= cursor_literal(df, column, cursor))


def get_latest_cursor(df: DataFrame, column: str) -> str | None:
    """Return the column's maximum value as a cursor, or None if it has no values."""
    return df.agg(format_value(F.max(column), df.schema[column].dataType)).first()[0]


def has_new_rows(df: DataFrame, column: str, cursor: str = INITIAL_CURSOR) -> bool:
    """Return whether any row is after the cursor, stopping at the first match."""
    return not filter_after_cursor(df, column, cursor).isEmpty()


def count_new_rows(df: DataFrame, column: str, cursors: Sequence[str]) -> DataFrame:
    """Return `cursor_ts, new_rows, has_new_rows, next_cursor` for each cursor in a single scan.

    `next_cursor` is the maximum value after the cursor, or the cursor itself if there is none.
    """
    cursor_literals = [cursor_literal(df, column, cursor) for cursor in cursors]
    value = F.col(column)
    cursor_stats = [
        F.struct(
            cursor_ts.alias("cursor_ts"),
            F.count_if(value > cursor_ts).alias("new_rows"),
            (F.count_if(value > cursor_ts) > 0).alias("has_new_rows"),
            F.greatest(F.max(value), cursor_ts).alias("next_cursor"),
        )
        for cursor_ts in cursor_literals
    ]
    candidates = df.filter(value > F.array_min(F.array(*cursor_literals)))
    return candidates.agg(F.array(*cursor_stats).alias("verdicts")).select(
        F.inline("verdicts")
    )


def advance_cursor(
    df: DataFrame, column: str, cursor: str = INITIAL_CURSOR
) -> DataFrame:
    """Return one row with `cursor_ts` and the `next_cursor` for `df`, which never decreases."""
    return count_new_rows(df, column, [cursor]).select("cursor_ts", "next_cursor")
