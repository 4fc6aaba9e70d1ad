"""Audits that reconcile the target with upstream stages."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.once import compute_once
from rowferry.operators.records import source_to_items
from rowferry.spec import TableSpec


def reconcile(source: DataFrame, target: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a reconciliation `status` and `source_rows` count for each key in either table.

    The first matching status applies: `orphan` (not in the source), `no_valid_row`, `missing`
    (not in the target), `current` (the stored item matches a latest valid row), `stale` (it
    matches an older one) or `different`.

    Items are matched by grouping on the whole item rather than joining on the key, which avoids
    skew from hot keys.
    """
    # Wrap the cursor in a struct so a valid row with a null cursor still counts and sorts lowest.
    version = F.when(F.col("reason").isNull(), F.struct(spec.cursor)).alias("version")
    source_df = source_to_items(source, spec).select(
        "item", version, F.lit(False).alias("stored")
    )
    target_df = target.select(
        F.struct(*spec.item_columns).alias("item"), F.lit(True).alias("stored")
    )
    items = (
        source_df.unionByName(target_df, allowMissingColumns=True)
        .groupBy("item")
        .agg(
            F.count_if(~F.col("stored")).alias("rows"),
            F.max("version").alias("version"),
            F.bool_or("stored").alias("stored"),
        )
    )
    latest = F.max("version")
    matched = F.max(F.when(F.col("stored"), F.col("version")))
    status = (
        F.when(F.sum("rows") == 0, "orphan")
        .when(latest.isNull(), "no_valid_row")
        .when(~F.bool_or("stored"), "missing")
        .when(matched == latest, "current")
        .when(matched.isNotNull(), "stale")
        .otherwise("different")
    )
    by_key = items.groupBy(*(F.col("item")[name].alias(name) for name in spec.keys))
    report = by_key.agg(status.alias("status"), F.sum("rows").alias("source_rows"))
    return report.dropna(subset=list(spec.keys))


def count_keys_by_stage(stages: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows per non-null key at each stage, with one count column per name in `stages`."""
    key_expr = compute_once(F.col(key)).alias(key)
    tagged = (
        df.select(key_expr, F.lit(i).alias("_hop"))
        for i, df in enumerate(stages.values())
    )
    counts = (
        F.count_if(F.col("_hop") == i).alias(name) for i, name in enumerate(stages)
    )
    return (
        reduce(DataFrame.union, tagged).dropna(subset=[key]).groupBy(key).agg(*counts)
    )
