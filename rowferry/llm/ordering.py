"""Corpus-wide ranking, running totals and ordering, without sorting any source in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowferry.llm.frames import pack_document, row_key, checkpoint_and_cleanup
from rowferry.session import get_shuffle_partitions

_BUCKETS_PER_TASK = 16


def with_running_total(
    df: DataFrame,
    amount: Column,
    bucket: Column,
    order_by: Sequence[Column | str],
    group: str | None = None,
) -> DataFrame:
    """Add `before`, the sum of `amount` over the group's preceding rows, and the group `total`.

    Rows are ordered by `bucket`, which must not be null, then by `order_by`. Each bucket is sorted
    independently, and only the subtotals are combined across buckets. `df` is read twice.
    """
    keys = ["_group", "_bucket"]
    df = df.withColumns(
        {"_group": F.struct(group or F.lit(0)), "_bucket": bucket, "_amount": amount}
    )
    frame = (Window.unboundedPreceding, Window.currentRow)
    group_window = Window.partitionBy("_group").orderBy("_bucket")
    bucket_window = Window.partitionBy(*keys).orderBy(*order_by)
    amount_sum = F.sum("_amount")
    bucket_totals = df.groupBy(*keys).agg(amount_sum.alias("_amount"))
    offsets = bucket_totals.select(
        *keys,
        (amount_sum.over(group_window.rowsBetween(*frame)) - F.col("_amount")).alias(
            "_offset"
        ),
        amount_sum.over(Window.partitionBy("_group")).alias("total"),
    )
    prefix_sum = (
        F.col("_offset")
        + amount_sum.over(bucket_window.rowsBetween(*frame))
        - F.col("_amount")
    )
    return (
        df.join(offsets, keys)
        .withColumn("before", prefix_sum)
        .drop(*keys, "_amount", "_offset")
    )


def with_rank(df: DataFrame, order_by: Column) -> DataFrame:
    """Add `before`, the zero-based row number by `order_by`, and `total`, the row count."""
    partitioned = checkpoint_and_cleanup(
        df.repartitionByRange(order_by).withColumn("_range", F.spark_partition_id())
    )
    return with_running_total(partitioned, F.lit(1), F.col("_range"), [order_by]).drop(
        "_range"
    )


def uniform(seed: int, *cols: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing `seed` and `cols`."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / float(2**53)


def bucket_of(spark: SparkSession, fraction: Column) -> Column:
    """Map a value in [0, 1) to an equal-width bucket, using enough buckets to balance the tasks."""
    return F.floor(fraction * (get_shuffle_partitions(spark) * _BUCKETS_PER_TASK))


def shuffle_within_sources(docs: DataFrame, size: Column, seed: int) -> DataFrame:
    """Assign a seeded random order to the rows of each source, without carrying their text.

    Returns `key, source, size`, the random sort key `draw`, the cumulative size `before` the row
    and the source's `total`. Duplicate rows are numbered first, so that each gets its own sort key.
    """
    partition_id = F.spark_partition_id().alias("part")
    keyed = checkpoint_and_cleanup(
        docs.select(
            row_key(docs), "source", size.cast("long").alias("size"), partition_id
        )
    )
    numbered = with_running_total(keyed, F.lit(1), F.col("part"), ["part"], group="key")
    sort_key = uniform(seed, "key", "before").alias("draw")
    randomised = checkpoint_and_cleanup(
        numbered.select("key", "source", "size", sort_key)
    )
    bucket = bucket_of(docs.sparkSession, F.col("draw"))
    return with_running_total(
        randomised, F.col("size"), bucket, ["draw", "key"], group="source"
    )


def sort_by_position(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return `document, place` for each row of `positions`, range-sorted by `place`.

    `positions` holds a document's `key`, its output position `place`, and its relative position
    `progress` from 0 to 1, which determines the range partition without sampling. A document is
    shuffled to a partition only once, however many positions it has there.
    """
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_id = F.least(
        F.floor(F.col("progress") * n_partitions), F.lit(n_partitions - 1)
    ).cast("int")
    assignments = positions.groupBy("key", partition_id.alias("range")).agg(
        F.collect_list("place").alias("all")
    )
    return (
        docs.select(row_key(docs), pack_document())
        .dropDuplicates(["key"])
        .join(assignments, "key")
        .repartitionById(n_partitions, "range")
        .select("document", F.explode("all").alias("place"))
        .sortWithinPartitions("place")
    )
