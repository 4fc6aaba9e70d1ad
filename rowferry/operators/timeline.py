"""Skew-resistant running aggregates over the preceding or following rows of each key.

A window partitioned by key sorts all of a key's rows in one task. This module splits large keys
into range slices instead. The window runs within each slice and is combined with one summary row
from each other slice. Slice boundaries affect only the work distribution, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowferry.functions.once import compute_once
from rowferry.session import materialize, get_shuffle_partitions

# A row's slice ID: 0 if its key is not split, otherwise increasing from 1 in sort order.
SLICE_COLUMN = "_slice"

_BOUNDARIES_PER_TASK = 8
_MAX_BOUNDARIES = 50_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows, or over the following rows if `backwards` is set.

    Attributes:
        value: The input expression, evaluated for each row.
        fold: The window aggregate applied to input values or to slice summaries.
        summarize: Aggregates a whole slice, given the input values and their sort positions.
        combine: Merges the result within a slice with the result from other slices.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def previous_non_null(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null `value` in the preceding rows."""
    return RunningAggregate(
        value,
        _last_non_null,
        lambda v, pos: F.max_by(v, _position_if_not_null(v, pos)),
        F.coalesce,
    )


def next_non_null(value: Column) -> RunningAggregate:
    """Return an aggregate for the first non-null `value` in the following rows."""
    return RunningAggregate(
        value,
        _last_non_null,
        lambda v, pos: F.min_by(v, _position_if_not_null(v, pos)),
        F.coalesce,
        True,
    )


def max_before(value: Column) -> RunningAggregate:
    """Return an aggregate for the maximum `value` in the preceding rows."""
    return RunningAggregate(value, F.max, lambda v, _: F.max(v), F.greatest)


def sum_before(value: Column) -> RunningAggregate:
    """Return an aggregate for the sum of `value` over the preceding rows (0 for the first row)."""
    return RunningAggregate(value, F.sum, lambda v, _: F.sum(v), _null_safe_add)


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by `keys` and ordered by `order`. None of these columns may be null.

    Without keys, the whole table is treated as one group.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice ID in `SLICE_COLUMN`.

        As in Spark's range partitioning, boundaries come from a random sample of rows, so a key
        is split in proportion to its size. Rows at the same sort position share a slice. Without
        keys, the slices are Spark's range partitions and `df` is materialized, so reduce it first.
        """
        if not self.keys:
            partitioned_df = df.repartitionByRange(*self.order)
            return materialize(
                partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id() + 1)
            )
        sample_size = min(
            _BOUNDARIES_PER_TASK * get_shuffle_partitions(df.sparkSession),
            _MAX_BOUNDARIES,
        )
        max_sample_size = 2 * sample_size
        keyed_df = df.withColumn("_key", F.xxhash64(*self.keys))
        sample_df = (
            keyed_df.select("_key", self._position().alias("_at"))
            .sample(fraction=min(1.0, sample_size / max(df.count(), 1)), seed=0)
            .limit(max_sample_size)
        )
        # Materialize because `scan` reads its input twice and both reads need the same boundaries.
        boundaries_df = materialize(
            sample_df.groupBy("_key").agg(
                F.sort_array(F.collect_set("_at")).alias("_cuts")
            )
        )
        search_df = keyed_df.join(
            F.broadcast(boundaries_df), "_key", "left"
        ).withColumn("_passed", F.lit(0))
        for bit in reversed(range(max_sample_size.bit_length())):
            candidate = F.col("_passed") + 2**bit
            reaches_boundary = F.get("_cuts", candidate - 1) <= self._position()
            search_df = search_df.withColumn(
                "_passed",
                F.when(reaches_boundary, candidate).otherwise(F.col("_passed")),
            )
        slice_id = F.when(F.col("_cuts").isNull(), 0).otherwise(F.col("_passed") + 1)
        return search_df.select(*df.columns, compute_once(slice_id).alias(SLICE_COLUMN))

    def split_by_day(self, df: DataFrame) -> DataFrame:
        """Slice by day: a cheap `split` for rows ordered by a bounded number of daily time slots."""
        day = F.datediff(F.col(self.order[0]).cast("date"), F.lit("0001-01-01"))
        return df.withColumn(SLICE_COLUMN, F.greatest(day, F.lit(1)))

    def scan(self, sliced_df: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregates to rows from `split`, which must be unique per key and position."""
        slice_keys = [*self.keys, SLICE_COLUMN]
        summary_df = (
            sliced_df.filter(F.col(SLICE_COLUMN) > 0)
            .groupBy(*slice_keys)
            .agg(
                *(
                    agg.summarize(agg.value, self._position()).alias(name)
                    for name, agg in columns.items()
                )
            )
        )
        cross_slice_cols = [
            agg.fold(F.col(name))
            .over(_preceding_window(self.keys, [SLICE_COLUMN], agg))
            .alias(f"_other_{name}")
            for name, agg in columns.items()
        ]
        result_cols = [
            agg.combine(
                agg.fold(agg.value).over(
                    _preceding_window(slice_keys, self.order, agg)
                ),
                F.col(f"_other_{name}"),
            ).alias(name)
            for name, agg in columns.items()
        ]
        joined_df = sliced_df.join(
            summary_df.select(*slice_keys, *cross_slice_cols), slice_keys, "left"
        )
        return joined_df.select(*sliced_df.columns, *result_cols)

    def _position(self) -> Column:
        return F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])


def _preceding_window(
    partition_by: Sequence[str], order_by: Sequence[str], agg: RunningAggregate
) -> WindowSpec:
    direction = F.desc if agg.backwards else F.asc
    window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _position_if_not_null(value: Column, position: Column) -> Column:
    return F.when(value.isNotNull(), position)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)
