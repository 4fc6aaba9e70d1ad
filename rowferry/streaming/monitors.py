"""Streaming jobs that maintain tables for monitoring stream health while a load runs."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from rowferry.functions.times import (
    MICROSECOND,
    floor_time,
    format_interval,
    micros_between,
)
from rowferry.operators.dedup import dedup_by_key
from rowferry.operators.records import filter_valid, decode_messages, validate_messages
from rowferry.operators.timeline import Timeline, max_before
from rowferry.sinks.batch_table import BatchTable
from rowferry.sinks.keyed_table import STATE_BATCHES, KeyedTable
from rowferry.sources.topic import ARRIVAL_COLUMNS
from rowferry.spec import TableSpec
from rowferry.storage import Journal
from rowferry.streaming.microbatch import Batch, StreamJob

logger = logging.getLogger(__name__)

_METRICS_SCHEMA = (
    "window_start timestamp_ntz, message_count bigint, invalid_count bigint, value_bytes bigint,"
    " alert boolean"
)
_STALLS_SCHEMA = (
    "silent_from timestamp_ntz, silent_until timestamp_ntz, silent_micros bigint"
)
_TOTAL_DECIMAL_TYPE = DecimalType(38, 0)


class IngestMetrics(StreamJob):
    """Counts messages per window and alerts if more than one in `alert_one_in` is invalid.

    No watermark is used: the state is one small row per window, and late messages are counted.

    Attributes:
        table: One row per non-empty window, upserted by every batch with messages in that window.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        state_dir: str,
        window_duration: timedelta,
        alert_one_in: int = 10,
    ) -> None:
        super().__init__(spark, state_dir)
        self._spec = spec
        self._window = window_duration
        self._alert_one_in = alert_one_in
        path = f"{state_dir}/metrics"
        schema = StructType.fromDDL(_METRICS_SCHEMA)
        self.table = KeyedTable(spark, path, schema, ["window_start"], STATE_BATCHES)

    def transform(self, stream: DataFrame) -> DataFrame:
        window_start = F.window("appended_at", format_interval(self._window))["start"]
        validated_df = validate_messages(stream, self._spec)
        return validated_df.groupBy(window_start.alias("window_start")).agg(
            F.count("*").alias("message_count"),
            F.count("reason").alias("invalid_count"),
            F.zeroifnull(F.sum(F.length("value"))).alias("value_bytes"),
            (F.count("reason") * self._alert_one_in > F.count("*")).alias("alert"),
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        observation = Observation()
        observed_df = batch_df.observe(observation, F.count_if("alert").alias("alerts"))
        if self.table.upsert(observed_df, batch.label) and observation.get["alerts"]:
            logger.warning(
                "%d windows have too many invalid messages", observation.get["alerts"]
            )


class StallAlerts(StreamJob):
    """Records each gap between messages longer than `max_gap`, once the next message arrives."""

    def __init__(self, spark: SparkSession, state_dir: str, max_gap: timedelta) -> None:
        super().__init__(spark, state_dir)
        self._limit = max_gap
        self._stalls = BatchTable(
            spark, f"{state_dir}/stalls", StructType.fromDDL(_STALLS_SCHEMA)
        )
        self._progress = Journal(spark, f"{state_dir}/progress")

    def stalls(self) -> DataFrame:
        """Return one row per stall: `silent_from, silent_until, silent_micros`."""
        return self._stalls.read()

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("appended_at")

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        prev_latest_ts = F.lit((self._progress.last() or {}).get("latest")).cast(
            "timestamp_ntz"
        )
        # A stall cannot fit in a bucket of length `max_gap`, so only its min and max times matter.
        buckets_df = batch_df.groupBy(
            floor_time(F.col("appended_at"), self._limit).alias("slot")
        ).agg(
            F.min("appended_at").alias("silent_until"),
            F.max("appended_at").alias("latest"),
        )
        timeline = Timeline([], ["slot"])
        scanned_df = timeline.scan(
            timeline.split_by_day(buckets_df), before=max_before(F.col("latest"))
        )
        gap_start = F.greatest("before", prev_latest_ts)
        gap_micros = micros_between(gap_start, F.col("silent_until"))
        gaps_df = scanned_df.withColumns(
            {"silent_from": gap_start, "silent_micros": gap_micros}
        )
        is_stall = F.col("silent_micros") > self._limit // MICROSECOND
        if stall_count := self._stalls.append(gaps_df.filter(is_stall), batch.label):
            logger.warning(
                "the stream was silent %d times for over %s", stall_count, self._limit
            )
        latest_ts = batch_df.agg(
            F.greatest(F.max("appended_at"), prev_latest_ts).cast("string")
        ).first()[0]
        self._progress.record(batch.label, {"latest": latest_ts})


class ControlTotals(StreamJob):
    """Aggregates an integer column by `group`, using the first valid message for each key.

    Attributes:
        table: `group`, then `item_count, total, smallest, greatest`. Nulls form their own group.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        group: str,
        amount: str,
        state_dir: str,
    ) -> None:
        super().__init__(spark, state_dir)
        self._spec = spec
        self._group = group
        self._amount = amount
        schema = StructType(
            [
                spec.item_schema[group],
                StructField("item_count", LongType()),
                StructField("total", _TOTAL_DECIMAL_TYPE),
                StructField("smallest", spec.type_of(amount)),
                StructField("greatest", spec.type_of(amount)),
            ]
        )
        self.table = KeyedTable(
            spark, f"{state_dir}/totals", schema, [group], STATE_BATCHES
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_df = filter_valid(
            decode_messages(stream, self._spec, only=(self._group, self._amount))
        )
        items_df = valid_df.select(*ARRIVAL_COLUMNS, "item.*")
        columns = dict.fromkeys(
            [*ARRIVAL_COLUMNS, *self._spec.keys, self._group, self._amount]
        )
        deduped_df = dedup_by_key(
            items_df.select(*columns), self._spec.keys, ARRIVAL_COLUMNS
        )
        return deduped_df.select(self._group, self._amount)

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        amount = F.col(self._amount)
        increments_df = batch_df.select(
            self._group, F.lit(1), amount.cast(_TOTAL_DECIMAL_TYPE), amount, amount
        )
        grouped = self.table.lookup(batch_df).union(increments_df).groupBy(self._group)
        totals_df = grouped.agg(
            F.sum("item_count").alias("item_count"),
            F.sum("total").alias("total"),
            F.min("smallest").alias("smallest"),
            F.max("greatest").alias("greatest"),
        )
        self.table.upsert(totals_df, batch.label)
