"""Skew-resistant joins that spread the rows of a hot key across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, VariantType

from rowferry.session import materialize, get_shuffle_partitions

_MAX_BROADCAST_ROWS = 1_000_000
_LOOKUP_SALT_BUCKETS = 64
_MAX_HOT_KEYS = 256


def join_group_summary(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Join each row to its group's aggregates, keeping only groups that satisfy `having`.

    The join is salted by `spread_by`, a column that varies within a group. Each summary row is
    replicated only to the salt buckets its group occupies, so small groups add little overhead.
    Rows with a null key are dropped, and `df` is read twice.
    """
    num_salts = get_shuffle_partitions(df.sparkSession) * 4
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    summary_df = salted_df.groupBy(*keys).agg(
        *agg_exprs, F.collect_set("_salt").alias("_salt")
    )
    if having is not None:
        summary_df = summary_df.filter(having)
    replicated_df = summary_df.withColumn("_salt", F.explode("_salt"))
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    broadcast_rows: int = _MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join `df` to a much smaller lookup table with unique keys and a few fixed-width columns.

    The lookup table is counted, and broadcast if it has at most `broadcast_rows` rows. Otherwise
    the join is salted.
    """
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= broadcast_rows:
        return df.join(F.broadcast(lookup_df), list(keys))
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(_LOOKUP_SALT_BUCKETS))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.lit(list(range(_LOOKUP_SALT_BUCKETS))))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def salt_count(df: DataFrame, key: str) -> Column:
    """Return an expression for the number of salt buckets for each value of `key`.

    Up to `_MAX_HOT_KEYS` of the most frequent values get multiple buckets. All other values get
    one, since none of them can account for more than a small share of the rows.
    """
    counts_df = df.groupBy(key).agg(F.count("*").alias("_rows"))
    ranked_df = counts_df.filter(F.col("_rows") > _LOOKUP_SALT_BUCKETS).orderBy(
        F.desc("_rows"), key
    )
    hot_keys = [value for value, _ in ranked_df.take(_MAX_HOT_KEYS)]
    return F.when(F.col(key).isin(hot_keys), _LOOKUP_SALT_BUCKETS).otherwise(1)


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, num_salts: Column
) -> DataFrame:
    """Join `df` to a lookup table of any size, using the bucket counts from `salt_count`.

    Lookup rows are replicated once per salt bucket. They are never broadcast, so none of them
    pass through the driver.
    """
    hashable_cols = [
        df[i] for i, field in enumerate(df.schema) if _is_scalar_type(field.dataType)
    ]
    salted_df = df.withColumn("_salt", F.pmod(F.hash(key, *hashable_cols), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("shuffle_hash"), [key, "_salt"]).drop(
        "_salt"
    )


def _is_scalar_type(data_type: DataType) -> bool:
    """Return whether the type is scalar. Spark cannot hash maps or variants, even when nested."""
    return isinstance(data_type, AtomicType) and not isinstance(data_type, VariantType)
