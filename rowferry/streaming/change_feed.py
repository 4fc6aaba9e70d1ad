"""Derive a column-level change feed from a stream of full-row snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rowferry.functions.text import format_value
from rowferry.operators.dedup import earliest_by_key, latest_by_key
from rowferry.operators.records import filter_valid, decode_messages
from rowferry.operators.timeline import Timeline, previous_non_null
from rowferry.sinks.batch_table import BatchTable
from rowferry.sinks.keyed_table import STATE_BATCHES, KeyedTable
from rowferry.sources.topic import ARRIVAL_COLUMNS, BROKER_ENVELOPE
from rowferry.spec import TableSpec
from rowferry.streaming.microbatch import Batch, StreamJob


class ChangeFeed(StreamJob):
    """Detects changes in the `tracked` columns between consecutive valid messages for each key.

    Within a micro-batch, a `Timeline` finds the previous message, even for heavily skewed keys.
    Across batches, a keyed table stores the latest values per key, and a small batch reads only
    the parts of that table that contain its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        tracked: Sequence[str],
        state_dir: str,
    ) -> None:
        super().__init__(spark, state_dir)
        self._spec = spec
        self._tracked = tracked
        self._keys = list(spec.keys)
        keys = [spec.item_schema[name] for name in spec.keys]
        values = StructField(
            "values", StructType([spec.item_schema[name] for name in tracked])
        )
        change = [
            StructField(n, StringType())
            for n in ("field_name", "old_value", "new_value")
        ]
        self._last_values = KeyedTable(
            spark,
            f"{state_dir}/last_values",
            StructType([*keys, values]),
            spec.keys,
            STATE_BATCHES,
        )
        self._changes = BatchTable(
            spark,
            f"{state_dir}/changes",
            StructType([*BROKER_ENVELOPE, *keys, *change]),
        )

    def changes(self) -> DataFrame:
        """Return the newer message's envelope, the key and `field_name, old_value, new_value`."""
        return self._changes.read()

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_df = filter_valid(decode_messages(stream, self._spec, only=self._tracked))
        items = valid_df.select(*ARRIVAL_COLUMNS, "item.*")
        return items.select(
            *ARRIVAL_COLUMNS, *self._keys, F.struct(*self._tracked).alias("values")
        )

    def write(self, df: DataFrame, batch: Batch) -> None:
        # Write changes before updating state so a replayed batch is never compared with itself.
        self._changes.append(self._differences(self._with_old_values(df)), batch.label)
        self._last_values.upsert(
            latest_by_key(df, self._keys, ARRIVAL_COLUMNS), batch.label
        )

    def _with_old_values(self, df: DataFrame) -> DataFrame:
        timeline = Timeline(self._keys, ARRIVAL_COLUMNS)
        in_batch = timeline.scan(
            timeline.split(df), old=previous_non_null(F.col("values"))
        )
        state_df = self._last_values.lookup(df).withColumnRenamed("values", "old")
        across_batches = earliest_by_key(df, self._keys, ARRIVAL_COLUMNS).join(
            state_df, self._keys
        )
        pairs_df = in_batch.filter(F.col("old").isNotNull()).select(
            *across_batches.columns
        )
        return pairs_df.unionByName(across_batches).filter(
            F.col("old") != F.col("values")
        )

    def _differences(self, pairs_df: DataFrame) -> DataFrame:
        diff_structs = []
        for name in self._tracked:
            data_type = self._spec.item_schema[name].dataType
            old, new = (
                format_value(F.col(side)[name], data_type) for side in ("old", "values")
            )
            field = F.lit(name).alias("field_name")
            diff_structs.append(
                F.struct(field, old.alias("old_value"), new.alias("new_value"))
            )
        unpivoted = pairs_df.select(
            *ARRIVAL_COLUMNS, *self._keys, F.inline(F.array(*diff_structs))
        )
        return unpivoted.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
