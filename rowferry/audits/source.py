"""Source table audits to review before relying on a replication."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from rowferry.functions.times import MICROSECOND, ceil_time, micros_between
from rowferry.operators.cursor import INITIAL_CURSOR, cursor_literal
from rowferry.operators.skew import join_lookup
from rowferry.operators.timeline import Timeline, max_before


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile `columns` in a single scan, returning one row per column.

    Every column gets exact row, null and distinct counts. String columns also get a blank count
    and maximum length, and integer columns get their minimum and maximum values.
    """
    profiles = [_profile_column(df.schema[name]) for name in columns]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def find_missed_rows(
    source: DataFrame,
    cursor_col: str,
    commit_time_col: str,
    interval: timedelta,
    initial_cursor: str = INITIAL_CURSOR,
) -> DataFrame:
    """Return the rows that an incremental export running every `interval` would miss.

    A row becomes visible at `run_at`, the first run at or after its commit time. By then, rows
    from earlier runs have advanced the cursor to `cursor_ts`. `reason` is `no_timestamp`,
    `at_cursor` or `behind_cursor`.
    """
    with_run_at = source.withColumn(
        "run_at", ceil_time(F.col(commit_time_col), interval)
    )
    runs = with_run_at.groupBy("run_at").agg(F.max(cursor_col).alias("newest"))
    timeline = Timeline([], ["run_at"])
    running_max = timeline.scan(
        timeline.split_by_day(runs), reached=max_before(F.col("newest"))
    )
    start_cursor = cursor_literal(source, cursor_col, initial_cursor)
    cursors = running_max.select(
        "run_at", F.greatest("reached", start_cursor).alias("cursor_ts")
    )
    changed_at = F.col(cursor_col)
    reason = (
        F.when(changed_at.isNull(), "no_timestamp")
        .when(changed_at == F.col("cursor_ts"), "at_cursor")
        .when(changed_at < F.col("cursor_ts"), "behind_cursor")
    )
    classified = join_lookup(with_run_at, cursors, ["run_at"]).withColumn(
        "reason", reason
    )
    return classified.filter(F.col("reason").isNotNull())


def count_recovered_by_lookback(
    missed: DataFrame, cursor_col: str, lookbacks: Sequence[timedelta]
) -> DataFrame:
    """Count how many rows from `find_missed_rows` each lookback window would recover.

    Returns `lookback_seconds, recovered_rows, missed_rows`. Rows with a null change timestamp are
    never recovered.
    """
    lag_micros = micros_between(F.col(cursor_col), F.col("cursor_ts"))

    def summarize(lookback: timedelta) -> Column:
        recovered_count = F.count_if(lag_micros < lookback // MICROSECOND)
        return F.struct(
            F.lit(lookback.total_seconds()).cast("bigint").alias("lookback_seconds"),
            recovered_count.alias("recovered_rows"),
            (F.count("*") - recovered_count).alias("missed_rows"),
        )

    return missed.agg(F.array(*map(summarize, lookbacks)).alias("gains")).select(
        F.inline("gains")
    )


def _profile_column(field: StructField) -> Column:
    column, null = F.col(field.name), F.lit(None)
    is_string = isinstance(field.dataType, StringType)
    is_integer = isinstance(field.dataType, IntegralType)
    metrics = {
        "row_count": F.count("*"),
        "null_count": F.count_if(column.isNull()),
        "distinct_count": F.count_distinct(column),
        "blank_count": F.count_if(F.trim(column) == "") if is_string else null,
        "max_length": F.max(F.length(column)) if is_string else null,
        "min_value": F.min(column) if is_integer else null,
        "max_value": F.max(column) if is_integer else null,
    }
    metric_columns = (
        metric.cast("bigint").alias(name) for name, metric in metrics.items()
    )
    return F.struct(F.lit(field.name).alias("column_name"), *metric_columns)
