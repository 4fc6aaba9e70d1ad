"""Publish to and consume from Kafka topics. Requires Spark's `spark-sql-kafka` package."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.functions.times import as_local_time
from rowferry.sources.topic import BROKER_ENVELOPE, StartingOffsets


@dataclass(frozen=True)
class KafkaTopic:
    """A `Topic` on a Kafka cluster.

    Delivery is at least once: retrying an interrupted publish resends its messages, and the
    consumer deduplicates them.

    Attributes:
        starting: Starting offsets for a new consumer. A restarted one resumes from its checkpoint.
        options: Additional connector options, such as credentials or `maxOffsetsPerTrigger`.
    """

    spark: SparkSession
    servers: str
    topic: str
    starting: StartingOffsets = "earliest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    envelope: ClassVar[StructType] = BROKER_ENVELOPE

    def publish(self, messages: DataFrame, label: str) -> int:
        """Send `value`, and `key` if present, and wait for all replicas to acknowledge."""
        observation = Observation()
        records_df = messages.select(
            *(name for name in ("key", "value") if name in messages.columns)
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "topic": self.topic,
            **self.options,
        }
        observed_df = records_df.observe(observation, F.count("*").alias("messages"))
        observed_df.write.save(format="kafka", mode="append", **options)
        return observation.get["messages"]

    def stream(self) -> DataFrame:
        """Subscribe to the topic. High-volume partitions are split across multiple tasks."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting,
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }
        return self.spark.readStream.load(format="kafka", **options).select(
            as_local_time(F.col("timestamp")).alias("appended_at"),
            F.col("partition").cast("bigint").alias("partition_no"),
            F.col("offset").alias("msg_offset"),
            "value",
        )
