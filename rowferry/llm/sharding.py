"""Split a corpus into shards that preserve its source distribution, using stratified interleaving.

Each source is shuffled, and its rows are spaced evenly over [0, 1) by their fractional rank.
Sorting all rows by that rank interleaves the sources in proportion to their sizes, so every
contiguous range, and therefore every shard, is representative of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.expressions import integer_divide
from rowferry.llm.frames import checkpoint_and_cleanup, unpack_document
from rowferry.llm.ordering import (
    sort_by_position,
    bucket_of,
    shuffle_within_sources,
    uniform,
    with_running_total,
)


def shard_documents(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign every row of `docs` a `shard` and a consecutive `slot` within it, and sort by both.

    Shard sizes differ by at most one row. The result depends on the rows and the seed, not
    on how the input is partitioned.

    Null is treated as a regular source, and ids and texts may be null, empty or of any length.
    Duplicate rows are all kept and assigned independently. With fewer rows than shards, some
    shards are empty, and empty input returns no rows. Other columns pass through, except that
    `shard` and `slot` are overwritten.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    position, n_rows = F.col("before"), F.col("total")
    shard = integer_divide(position * n_shards, n_rows)
    shard_start = integer_divide(shard * n_rows + (n_shards - 1), n_shards)
    assignment = F.struct(
        shard.cast("int").alias("shard"), (position - shard_start).alias("slot")
    )
    assignments = _interleave(docs, seed).select(
        "key", assignment.alias("place"), (position / n_rows).alias("progress")
    )
    sorted_docs = sort_by_position(docs, assignments)
    return unpack_document(
        sorted_docs, {"shard": F.col("place.shard"), "slot": F.col("place.slot")}
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `shard_documents` to a new Parquet directory, partitioned by shard."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _interleave(docs: DataFrame, seed: int) -> DataFrame:
    """Return each row's `key`, its interleaved position (`before`) and the `total` row count."""
    # Give each source its own random offset. Otherwise all single-row sources would tie at 0.5.
    fractional_rank = (F.col("before") + uniform(seed, "source")) / F.col("total")
    shuffled = shuffle_within_sources(docs, F.lit(1), seed)
    ranked = checkpoint_and_cleanup(
        shuffled.select("key", "draw", fractional_rank.alias("fraction"))
    )
    bucket = bucket_of(docs.sparkSession, F.col("fraction"))
    return with_running_total(ranked, F.lit(1), bucket, ["fraction", "draw", "key"])
