"""Temporal views of an append-only table with one row per write to a key."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.times import newest_first
from rowferry.operators.dedup import dedup_by_key
from rowferry.operators.timeline import (
    SLICE_COLUMN,
    Timeline,
    next_non_null,
    previous_non_null,
    sum_before,
)
from rowferry.session import materialize, get_shuffle_partitions


def snapshot_as_of(
    df: DataFrame, keys: Sequence[str], time_columns: Sequence[str], as_of: Column
) -> DataFrame:
    """Return the latest row per key among those with all `time_columns` at or before `as_of`.

    Rows are ranked by `time_columns` in the order given; ties resolve to the smallest row.
    """
    candidates = df.dropna(subset=keys).filter(
        _all_of(F.col(name) <= as_of for name in time_columns)
    )
    return dedup_by_key(
        candidates, keys, [newest_first(F.col(name)) for name in time_columns]
    )


def version_history(
    df: DataFrame, keys: Sequence[str], time_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history: keys, `version_no`, tracked columns, `valid_from`, `valid_to`.

    A version starts whenever the tracked values differ from those at the key's previous timestamp,
    and ends when the next one starts. If rows share a timestamp, the smallest values are used.
    Rows with a null key or timestamp are dropped.
    """
    timeline = Timeline(keys, [time_column])
    sliced = timeline.split(
        df.select(*keys, time_column, *tracked_columns).dropna(
            subset=[*keys, time_column]
        )
    )
    states = sliced.groupBy(*keys, SLICE_COLUMN, time_column).agg(
        F.min(F.struct(*tracked_columns)).alias("_state")
    )
    with_previous = timeline.scan(states, _prior=previous_non_null(F.col("_state")))
    changes = with_previous.filter(~F.col("_state").eqNullSafe(F.col("_prior"))).drop(
        "_prior"
    )
    versions = timeline.scan(
        materialize(changes),
        _earlier=sum_before(F.lit(1)),
        valid_to=next_non_null(F.col(time_column)),
    )
    version_no = (F.col("_earlier") + 1).alias("version_no")
    return versions.select(
        *keys,
        version_no,
        "_state.*",
        F.col(time_column).alias("valid_from"),
        "valid_to",
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], time_column: str, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in `columns` from the same key's strictly earlier rows, and add `filled_count`.

    Each column is filled with the latest non-null input value, or the smallest on a tie. Rows with
    a null key or timestamp are neither filled nor used as a source. Rows with nothing to fill are
    not shuffled.
    """
    join_keys = [*keys, time_column]
    has_key_and_time = _all_of(F.col(name).isNotNull() for name in join_keys)
    needs_fill = has_key_and_time & ~_all_of(
        F.col(name).isNotNull() for name in columns
    )
    # Many rows may share a key and timestamp, so salt the join with the fill values to avoid skew.
    salt = F.pmod(
        F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(df.sparkSession))
    )

    timeline = Timeline(keys, [time_column])
    values_by_time = (
        timeline.split(df.filter(has_key_and_time))
        .groupBy(*keys, SLICE_COLUMN, time_column)
        .agg(
            *(F.min(name).alias(name) for name in columns),
            F.collect_set(F.when(needs_fill, salt)).alias("_salts"),
        )
    )
    previous_values = {
        f"_earlier_{name}": previous_non_null(F.col(name)) for name in columns
    }
    fill_values = timeline.scan(values_by_time, **previous_values).select(
        *join_keys, *previous_values, F.explode("_salts").alias("_salt")
    )
    was_filled = (
        F.col(name).isNull() & F.col(f"_earlier_{name}").isNotNull() for name in columns
    )
    filled = (
        df.filter(needs_fill)
        .withColumn("_salt", salt)
        .join(fill_values, [*join_keys, "_salt"])
        .withColumn(
            "filled_count",
            reduce(operator.add, (flag.cast("int") for flag in was_filled)),
        )
        .withColumns({name: F.coalesce(name, f"_earlier_{name}") for name in columns})
    )
    unchanged = df.filter(~needs_fill).withColumn("filled_count", F.lit(0))
    return unchanged.union(filled.select(*unchanged.columns))


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)
