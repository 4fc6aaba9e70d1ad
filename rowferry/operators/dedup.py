"""Deduplicate batch and streaming DataFrames by key.

Each task pre-aggregates its rows before the shuffle, so a hot key costs no more than any other.
Streaming queries must run in update mode. Keys are tracked in Spark's state store, and each
micro-batch accesses only the keys it contains.

Null keys are grouped like any other key. Ties on `order_by` are broken by comparing columns from
left to right, nulls first, so results do not depend on input order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.session import get_shuffle_partitions

_BUCKETS_PER_TASK = 8


def dedup_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key. `count_as` names an extra column with the group's row count.

    A stream emits each key once, in the first micro-batch that contains it. Only the keys are
    stored in state, and streaming rows must not contain arrays or maps.
    """
    if not rows.isStreaming:
        return earliest_by_key(rows, keys, order_by, count_as)
    count_columns = [F.col("size").alias(count_as)] if count_as else []
    first_rows = _dedup_microbatch(rows, keys, order_by)
    return first_rows.select(
        *_output_columns(rows, keys, "_key"), *count_columns
    ).dropDuplicates(list(keys))


def earliest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key. A stream re-emits a key when an earlier row arrives."""
    return _select_row_per_key(rows, keys, order_by, count_as, F.min, batch_stamp())


def latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key. A stream re-emits a key when a later row arrives."""
    return _select_row_per_key(rows, keys, order_by, count_as, F.max, -batch_stamp())


def batch_stamp() -> Column:
    """Return the current micro-batch's timestamp, which is fixed per batch and reused on replay."""
    return F.unix_micros(F.current_timestamp())


def _dedup_microbatch(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return `_key, _kept, size` for each key in a micro-batch, without keeping any state.

    An aggregation would keep each selected row in state indefinitely, and `dropDuplicates` alone
    ignores ordering. Instead, rows are reduced with Arrow, first map-side and then per hash bucket.
    """
    packed = rows.select(
        F.struct(*keys).alias("_key"),
        _ranking_struct(rows, keys, order_by).alias("_kept"),
        F.lit(1).cast("bigint").alias("size"),
    )

    def dedup_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _first_row_per_key(pa.table(batch)).to_batches()

    schema = packed.schema.toNullable()
    num_buckets = get_shuffle_partitions(rows.sparkSession) * _BUCKETS_PER_TASK
    bucket = F.pmod(F.xxhash64("_key"), F.lit(num_buckets))
    return (
        packed.mapInArrow(dedup_batches, schema)
        .groupBy(bucket)
        .applyInArrow(_first_row_per_key, schema)
    )


def _first_row_per_key(packed: pa.Table) -> pa.Table:
    sort_values = _flatten_struct(packed["_kept"])
    keys = _flatten_struct(packed["_key"])
    sort_keys = [(name, "ascending") for name in sort_values.column_names]
    sorted_indices = pc.sort_indices(sort_values, sort_keys, null_placement="at_start")
    ranked = keys.append_column("size", packed["size"]).take(sorted_indices)
    groups = (
        ranked.append_column("rank", pa.array(np.arange(len(ranked))))
        .group_by(keys.column_names, use_threads=False)
        .aggregate([("rank", "min"), ("size", "sum")])
    )
    first_rows = packed.drop_columns("size").take(
        sorted_indices.take(groups["rank_min"])
    )
    return first_rows.append_column("size", groups["size_sum"])


def _flatten_struct(struct: pa.ChunkedArray) -> pa.Table:
    """Return the leaf fields of a struct, from left to right."""

    def get_leaves(values: pa.ChunkedArray) -> list[pa.ChunkedArray]:
        if not pa.types.is_struct(values.type):
            return [values]
        return [leaf for child in values.flatten() for leaf in get_leaves(child)]

    return pa.table({str(index): leaf for index, leaf in enumerate(get_leaves(struct))})


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None,
    agg_func: Callable[[Column], Column],
    batch_marker: Column,
) -> DataFrame:
    """Select one row per key using `agg_func`.

    On a stream, `batch_marker` identifies the selected row's micro-batch and gives it precedence
    over exact duplicates. It never breaks ties between distinct rows. If the clock moves backward,
    at worst an exact duplicate of the selected row is emitted again.
    """
    tagged = rows.withColumn("_stamp", batch_marker) if rows.isStreaming else rows
    selected_row = agg_func(_ranking_struct(tagged, keys, order_by)).alias("_kept")
    count_columns = [count_as] if count_as else []
    groups = tagged.groupBy(*keys).agg(
        selected_row, *(F.count("*").alias(name) for name in count_columns)
    )
    if rows.isStreaming:
        groups = groups.filter(F.col("_kept._stamp") == batch_marker)
    return groups.select(*_output_columns(rows, keys), *count_columns)


def _ranking_struct(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    non_key_columns = [name for name in rows.columns if name not in keys]
    return F.struct(
        *([F.struct(*order_by).alias("_rank")] if order_by else []), *non_key_columns
    )


def _output_columns(
    rows: DataFrame, keys: Sequence[str], key_struct: str = ""
) -> list[Column]:
    def resolve_column(name: str) -> Column:
        if name not in keys:
            return F.col("_kept")[name]
        return F.col(key_struct)[name] if key_struct else F.col(name)

    return [resolve_column(name).alias(name) for name in rows.columns]
