"""Stage 3: validate and deduplicate a stream of JSON messages into one item per key."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from enum import StrEnum
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from rowferry.functions.times import time_sort_key
from rowferry.operators.dedup import (
    batch_stamp,
    dedup_by_key,
    earliest_by_key,
    latest_by_key,
)
from rowferry.operators.records import decode_messages
from rowferry.sinks.batch_table import BatchTable
from rowferry.sinks.target import Target
from rowferry.sources.topic import BROKER_ENVELOPE
from rowferry.spec import TableSpec
from rowferry.storage import Journal
from rowferry.streaming.microbatch import (
    Batch,
    BatchWriter,
    StreamJob,
    repartition_filtered,
)

logger = logging.getLogger(__name__)

_AUDIT_SCHEMA = (
    "batch_no int, received bigint, written bigint, duplicates bigint, rejected bigint"
)


class DedupStrategy(StrEnum):
    """Determines which valid message is written to the target for each key."""

    # Keep the first message to arrive. Each key is written once and never updated.
    FIRST_ARRIVAL = "first_arrival"
    # Keep the message with the earliest change time, breaking ties by smallest item.
    EARLIEST_CHANGE = "earliest_change"
    # Keep the message with the latest change time, breaking ties by latest arrival.
    LATEST_CHANGE = "latest_change"


_DEDUP_FUNCTIONS = {
    DedupStrategy.FIRST_ARRIVAL: dedup_by_key,
    DedupStrategy.EARLIEST_CHANGE: earliest_by_key,
    DedupStrategy.LATEST_CHANGE: latest_by_key,
}


class InvalidMessageError(ValueError):
    """Raised when a strict consumer encounters an invalid message, identified by `position`."""

    def __init__(self, position: Mapping[str, Any], reason: str) -> None:
        location = ", ".join(f"{name}={value}" for name, value in position.items())
        super().__init__(f"invalid message at {location}: {reason}")
        self.position, self.reason = position, reason


def upsert_writer(target: Target) -> BatchWriter:
    """Return a writer that upserts each batch of items into `target`."""
    return lambda items, batch: target.upsert(items, batch.label)


def rejects_schema(envelope: StructType) -> StructType:
    """Return the rejects table schema: the envelope, `reason` and the raw `value`."""
    detail_fields = [
        StructField("reason", StringType()),
        StructField("value", BinaryType()),
    ]
    return StructType([*envelope, *detail_fields])


class Consumer(StreamJob):
    """Validates and deduplicates messages, writes the items, and records rejects and audit counts.

    Validation runs before deduplication, so an invalid message never marks a key as seen and
    '007' is the same key as '7'. The checkpoint stores the stream position and the seen keys.

    Args:
        write_items: Called with the items to write and their batch. With
            `DedupStrategy.LATEST_CHANGE`, items without the cursor column get a trailing
            `changed_at` column.
        envelope: The columns that identify a message and define arrival order.
        strict: If True, fail a batch containing an invalid message before writing any of it.
            Otherwise, invalid messages go to the rejects table.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        write_items: BatchWriter,
        state_dir: str,
        *,
        envelope: StructType = BROKER_ENVELOPE,
        keep: DedupStrategy = DedupStrategy.FIRST_ARRIVAL,
        strict: bool = False,
    ) -> None:
        super().__init__(spark, state_dir)
        self._spec, self._write_items = spec, write_items
        self._arrival = envelope.fieldNames()
        self._keep = DedupStrategy(keep)
        self._strict = strict
        self._rejects = BatchTable(
            spark, f"{state_dir}/rejects", rejects_schema(envelope)
        )
        self._audit = Journal(spark, f"{state_dir}/audit")

    def rejects(self) -> DataFrame:
        """Return the invalid messages with their envelope, `reason` and `value`."""
        return self._rejects.read()

    def audit(self) -> DataFrame:
        """Return one row per non-empty batch, where `received = written + duplicates + rejected`."""
        return self._audit.read(_AUDIT_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return a row per deduplicated `item`, a row per `reject` and a count row per batch.

        `messages` is the number of messages a row represents. In the count row, `item` and
        `reject` are both null. Each message is read and parsed once, and all three row types go
        through the same deduplication, with rejects and the count row using batch-unique keys.
        """
        item, sort_key = self._contender()
        keys = F.struct(*(F.col("item")[name].alias(name) for name in self._spec.keys))
        is_valid = ~F.col("is_tally") & F.col("reason").isNull()
        is_reject = ~F.col("is_tally") & F.col("reason").isNotNull()
        candidates = (
            decode_messages(stream, self._spec)
            .withColumn("is_tally", F.explode(F.lit([False, True])))
            .select(
                F.when(is_valid, keys).alias("key"),
                F.when(~is_valid, batch_stamp()).alias("batch"),
                F.when(is_reject, F.struct(*self._arrival)).alias("position"),
                F.when(is_valid, sort_key).alias("rank"),
                F.when(is_valid, item).alias("item"),
                F.when(is_reject, F.struct("reason", "value")).alias("reject"),
            )
        )
        # Ordering by `rank` is implicit because it is the first column after the keys.
        deduped = _DEDUP_FUNCTIONS[self._keep](
            candidates, ["key", "batch", "position"], [], "messages"
        )
        return deduped.select("item", "position", "reject", "messages")

    def write(self, df: DataFrame, batch: Batch) -> None:
        message_count = F.sum(
            F.when(F.isnull("item") & F.isnull("reject"), F.col("messages"))
        )
        agg_exprs = message_count, *map(F.count, ("*", "item", "reject"))
        received, total, written, rejected = df.agg(*agg_exprs).first()
        rejects = df.filter(F.col("reject").isNotNull()).select(
            "position.*", "reject.*"
        )
        if rejected and self._strict:
            position = (
                rejects.agg(F.min(F.struct(*self._arrival, "reason")))
                .first()[0]
                .asDict()
            )
            reason = position.pop("reason")
            raise InvalidMessageError(position, reason)
        if rejected:
            self._rejects.append(
                repartition_filtered(rejects, rejected, total), batch.label
            )
        if written:
            items = df.filter(F.col("item").isNotNull()).select("item.*")
            self._write_items(repartition_filtered(items, written, total), batch)
        if received:
            counts = {
                "batch_no": batch.number,
                "received": received,
                "written": written,
                "duplicates": received - written - rejected,
                "rejected": rejected,
            }
            self._audit.record(batch.label, counts)
            logger.info("%s: %s", self._spec.name, counts)

    def _contender(self) -> tuple[Column, Column]:
        """Return expressions for a valid message's output item and its deduplication sort key."""
        item = F.col("item")
        arrival = F.struct(*self._arrival)
        changed_at = F.col("changed_at")
        match self._keep:
            case DedupStrategy.FIRST_ARRIVAL:
                return item, arrival
            case DedupStrategy.EARLIEST_CHANGE:
                return item, time_sort_key(changed_at)
            case DedupStrategy.LATEST_CHANGE:
                output = (
                    item
                    if self._spec.store_cursor
                    else item.withField("changed_at", changed_at)
                )
                return output, F.struct(changed_at, arrival)
