"""Deduplication with bounded state: a key expires after a period of inactivity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rowferry.functions.times import MICROSECOND, epoch_micros
from rowferry.session import cached
from rowferry.sinks.batch_table import BatchTable
from rowferry.sinks.keyed_table import STATE_BATCHES, KeyedTable
from rowferry.streaming.microbatch import Batch, StreamJob

# In epoch microseconds: the start of a period, and a key's first and last occurrence within it.
_OCCURRENCE_SCHEMA = "period bigint, first_at bigint, last_at bigint"


class ExpiringDedup(StreamJob):
    """Emits a row if its key is new or was last seen more than `ttl` earlier.

    Time is bucketed into periods of length `ttl`. Only a key's first row in a period can be
    emitted, so hot keys are pre-aggregated before the shuffle and the state holds just two
    timestamps per key and period. Only the state expires. No watermark is used, because it would
    also drop late input.

    Args:
        schema: The schema of the input stream.
        order_by: Columns that order the rows. The first must be a non-null timestamp.
        allowed_lateness: How long a key's state is retained beyond `ttl`. A row that arrives even
            later is checked against the remaining state, and is emitted if there is none.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: StructType,
        keys: Sequence[str],
        order_by: Sequence[str],
        state_dir: str,
        ttl: timedelta,
        allowed_lateness: timedelta = timedelta(hours=1),
    ) -> None:
        super().__init__(spark, state_dir)
        self._keys, self._arrival = keys, order_by
        self._quiet = ttl // MICROSECOND
        self._lateness = allowed_lateness // MICROSECOND
        self._passed = BatchTable(spark, f"{state_dir}/passed", schema)
        key_field = StructField("key", StructType([schema[name] for name in keys]))
        state_schema = StructType([key_field, *StructType.fromDDL(_OCCURRENCE_SCHEMA)])
        self._sightings = KeyedTable(
            spark,
            f"{state_dir}/sightings",
            state_schema,
            ["key", "period"],
            STATE_BATCHES,
        )

    def passed(self) -> DataFrame:
        """Return the deduplicated rows emitted so far."""
        return self._passed.read()

    def remembered(self) -> DataFrame:
        """Return the keys that have not expired."""
        return self._sightings.read().select("key.*").distinct()

    def transform(self, stream: DataFrame) -> DataFrame:
        arrival_micros = epoch_micros(F.col(self._arrival[0]))
        return stream.select(
            F.struct(*self._keys).alias("key"),
            (arrival_micros - F.pmod(arrival_micros, F.lit(self._quiet))).alias(
                "period"
            ),
            arrival_micros.alias("at"),
            F.struct(F.struct(*self._arrival), F.struct("*").alias("row")).alias(
                "ranked"
            ),
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        occurrences_df = batch_df.groupBy("key", "period").agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.min("ranked")["row"].alias("row"),
        )
        with cached(occurrences_df) as new_df:
            # Write the output before the state, so a replay never deduplicates against itself.
            state_df = self._sightings.read()
            self._passed.append(self._passing(new_df, state_df), batch.label)
            self._remember(new_df.drop("row"), state_df, batch)

    def _passing(self, new_df: DataFrame, state_df: DataFrame) -> DataFrame:
        next_period = F.col("period") + self._quiet
        seen_df = (
            state_df.select("key", "period", F.col("first_at").alias("seen_at"))
            .union(state_df.select("key", next_period, "last_at"))
            .union(new_df.select("key", next_period, "last_at"))
            .groupBy("key", "period")
            .agg(F.collect_list("seen_at").alias("seen"))
        )
        is_duplicate = F.exists(
            "seen", lambda ts: (F.col("first_at") - ts).between(0, self._quiet)
        )
        joined_df = new_df.join(seen_df, ["key", "period"], "left")
        return joined_df.filter(~is_duplicate.eqNullSafe(True)).select("row.*")

    def _remember(self, new_df: DataFrame, state_df: DataFrame, batch: Batch) -> None:
        latest_micros = new_df.agg(F.max("last_at")).first()[0]
        if latest_micros is None:
            return
        is_expired = F.col("last_at") < latest_micros - self._quiet - self._lateness
        affected_df = state_df.join(new_df, ["key", "period"], "left_semi").union(
            state_df.filter(is_expired)
        )
        merged_df = (
            new_df.union(affected_df)
            .groupBy("key", "period")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        )
        self._sightings.merge(merged_df, batch.label, delete_if=is_expired)
