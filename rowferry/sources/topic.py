"""The message topic interface and a durable, brokerless log that implements it."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rowferry.functions.text import format_value
from rowferry.operators.records import rows_to_json
from rowferry.operators.timeline import Timeline, sum_before
from rowferry.sinks.batch_table import BatchTable
from rowferry.storage import Journal

# An envelope is the set of metadata columns accompanying a message's `value`. For a consumed
# topic, these columns identify the message and, compared left to right, define arrival order.
BROKER_ENVELOPE = StructType(
    [
        StructField("appended_at", TimestampNTZType()),
        StructField("partition_no", LongType()),
        StructField("msg_offset", LongType()),
    ]
)
FILE_ENVELOPE = StructType(
    [
        StructField("last_modified", TimestampNTZType()),
        StructField("object_key", StringType()),
        StructField("record_no", LongType()),
    ]
)
POSITIONED_ENVELOPE = StructType([*FILE_ENVELOPE, *BROKER_ENVELOPE[1:]])
KEYED_ENVELOPE = StructType(
    [StructField("key", BinaryType()), StructField("partition_no", LongType())]
)
ARRIVAL_COLUMNS = tuple(BROKER_ENVELOPE.fieldNames())

StartingOffsets = Literal["earliest", "latest"]


class Topic(Protocol):
    """A message topic that the publisher writes to and the consumer reads from."""

    envelope: StructType

    def publish(self, messages: DataFrame, label: str) -> int:
        """Publish all messages and return the number sent. Raise if any delivery fails.

        `label` stays the same when the same messages are republished after a restart.
        """

    def stream(self) -> DataFrame:
        """Return the messages as a streaming DataFrame of the envelope columns and `value`."""


class MessageLog(BatchTable):
    """A topic backed by a Parquet table. Each labelled batch is written exactly once."""

    def __init__(self, spark: SparkSession, path: str, envelope: StructType) -> None:
        super().__init__(
            spark, path, StructType([*envelope, StructField("value", BinaryType())])
        )
        self.envelope = envelope

    def publish(self, messages: DataFrame, label: str) -> int:
        """Append the messages unless `label` was already published, and return the number added."""
        return self.append(messages, label)

    def subscribe(
        self, state_dir: str, starting: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Stream a log that has broker offsets, starting from the earliest or latest offsets.

        The first call persists the starting offsets in `state_dir`. Later calls reuse them and
        ignore `starting`, so messages appended while the subscriber was down are not skipped.
        """
        if starting not in ("earliest", "latest"):
            raise ValueError(
                f"starting must be 'earliest' or 'latest', not {starting!r}"
            )
        journal = Journal(self.spark, f"{state_dir}/subscription")
        if journal.last() is None:
            journal.record("start", self._end_offsets() if starting == "latest" else {})
        offsets = F.from_json(F.lit(json.dumps(journal.last())), "map<string,bigint>")
        start_after = F.try_element_at(offsets, F.col("partition_no").cast("string"))
        return self.stream().filter(
            start_after.isNull() | (F.col("msg_offset") > start_after)
        )

    def _end_offsets(self) -> dict[str, int]:
        max_offsets = self.read().groupBy("partition_no").agg(F.max("msg_offset"))
        return {str(partition): offset for partition, offset in max_offsets.collect()}


def with_positions(messages: DataFrame, log: MessageLog, partitions: int) -> DataFrame:
    """Assign each file-sourced message a `partition_no` and `msg_offset` not yet used in `log`.

    Positions are derived from each record's rank by file and record number, so they do not depend
    on how the DataFrame is partitioned.
    """
    latest = log.newest()
    rank = F.col("msg_offset") * partitions + F.col("partition_no")
    base_rank = (
        log.read([latest] if latest else [])
        .agg(F.zeroifnull(F.max(rank) + 1))
        .first()[0]
    )
    timeline = Timeline([], ["object_key", "record_no"])
    ranked = timeline.scan(timeline.split(messages), _before=sum_before(F.lit(1)))
    rank = F.col("_before") + base_rank
    offset = F.call_function("div", rank, F.lit(partitions))
    positions = {"partition_no": rank % partitions, "msg_offset": offset}
    return ranked.withColumns(positions).drop("_before")


def to_keyed_messages(
    df: DataFrame, columns: Sequence[str], key: str, partitions: int
) -> DataFrame:
    """Serialize rows as JSON messages with `KEYED_ENVELOPE`.

    Messages are hash-partitioned by key, or by payload if the key is null.
    """
    key_bytes = format_value(F.col(key), df.schema[key].dataType).cast("binary")
    partition = F.pmod(F.xxhash64(F.coalesce(key_bytes, "_payload")), F.lit(partitions))
    return rows_to_json(df, columns, into="_payload").select(
        key_bytes.alias("key"),
        partition.alias("partition_no"),
        F.col("_payload").alias("value"),
    )
