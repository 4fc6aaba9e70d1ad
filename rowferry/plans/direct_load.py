"""Load or repair a keyed table directly from the source, bypassing files and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rowferry.functions.times import newest_first, time_sort_key
from rowferry.operators.dedup import dedup_by_key
from rowferry.operators.records import filter_valid, filter_rejected, source_to_items
from rowferry.sinks.batch_table import BatchTable
from rowferry.sinks.keyed_table import KeyedTable
from rowferry.spec import TableSpec


class DirectLoad:
    """Writes the same items as the replication pipeline and quarantines invalid rows.

    Every load takes a label. To resume an interrupted load, rerun it with the same label. Ties
    within a key are broken by choosing the smallest item.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, target: KeyedTable, state_dir: str
    ) -> None:
        self._spec = spec
        self._target = target
        self._keys = list(spec.keys)
        rejects_schema = StructType([*spec.schema, StructField("reason", StringType())])
        changes_schema = StructType(
            [StructField("action", StringType()), *spec.item_schema]
        )
        self._rejects = BatchTable(spark, f"{state_dir}/rejects", rejects_schema)
        self._changes = BatchTable(spark, f"{state_dir}/changes", changes_schema)

    def rejects(self) -> DataFrame:
        """Return the rejected source rows with their `reason`."""
        return self._rejects.read()

    def upsert(self, source_df: DataFrame, newest_by: str, label: str) -> int:
        """Upsert the latest valid row per key, ordered by `newest_by`; return the item count."""
        items_df = self._set_invalid_aside(source_df, label)
        candidates_df = filter_valid(items_df).select(
            "item.*", newest_first(F.col(newest_by)).alias("_age")
        )
        return self._target.upsert(
            dedup_by_key(candidates_df, self._keys, ["_age"]), label
        )

    def backfill(self, source_df: DataFrame, label: str) -> DataFrame:
        """Insert the earliest valid row for each key missing from the target.

        Existing items are left unchanged. Returns the changes as `action` and the item columns.
        """
        items_df = self._set_invalid_aside(source_df, label)
        sort_key = time_sort_key(F.col(self._spec.cursor)).alias("_age")
        earliest_df = dedup_by_key(
            filter_valid(items_df).select("item.*", sort_key), self._keys, ["_age"]
        )
        missing_df = earliest_df.join(self._target.read(), self._keys, "left_anti")
        return self._apply(missing_df.withColumn("action", F.lit("insert")), label)

    def sync(self, source_df: DataFrame, label: str) -> DataFrame:
        """Upsert the latest valid row per key and delete keys missing from the source.

        Keys with only invalid rows are left unchanged. Returns the changes as `action` (`insert`,
        `update` or `delete`) and the new item, or the removed item for a delete.
        """
        is_invalid = F.col("reason").isNotNull().alias("_invalid")
        sort_key = newest_first(F.col(self._spec.cursor)).alias("_age")
        candidates_df = source_to_items(source_df, self._spec).select(
            "item.*", is_invalid, sort_key
        )
        item = F.struct(*self._spec.item_columns)
        latest_df = dedup_by_key(candidates_df, self._keys, ["_invalid", "_age"])
        desired_df = latest_df.select(*self._keys, "_invalid", item.alias("_wanted"))
        target_df = self._target.read().select(*self._keys, item.alias("_stored"))
        action = (
            F.when(F.col("_wanted").isNull(), "delete")
            .when(F.col("_invalid"), None)
            .when(F.col("_stored").isNull(), "insert")
            .when(F.col("_wanted") != F.col("_stored"), "update")
        )
        diff_df = desired_df.join(target_df, self._keys, "full_outer").select(
            action.alias("action"), F.coalesce("_wanted", "_stored").alias("item")
        )
        changes_df = diff_df.filter(F.col("action").isNotNull()).select(
            "action", "item.*"
        )
        return self._apply(changes_df, label)

    def _set_invalid_aside(self, source_df: DataFrame, label: str) -> DataFrame:
        items_df = source_to_items(source_df, self._spec)
        self._rejects.append(filter_rejected(items_df), label)
        return items_df

    def _apply(self, changes_df: DataFrame, label: str) -> DataFrame:
        """Persist the changes as an audit trail, then merge them into the target in one step."""
        self._changes.append(changes_df, label)
        persisted_df = self._changes.read_label(label)
        self._target.merge(persisted_df, label, delete_if=F.col("action") == "delete")
        return persisted_df
