"""Archive raw messages by date and quarantine those that fail validation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowferry.operators.records import filter_rejected, validate_messages
from rowferry.sources.topic import BROKER_ENVELOPE
from rowferry.spec import TableSpec
from rowferry.streaming.microbatch import ZERO_INTERVAL, parquet_sink


def archive_topic(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    interval: timedelta | None = ZERO_INTERVAL,
) -> StreamingQuery:
    """Append each raw message exactly once to a table partitioned by the date `appended_on`."""
    with_date = stream.withColumn("appended_on", F.col("appended_at").cast("date"))
    return parquet_sink(
        with_date, path, checkpoint, interval, partition_by=["appended_on"]
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return the archived messages, including the `appended_on` partition column."""
    return spark.read.schema(_archive_schema()).parquet(path)


def replay_archive(
    spark: SparkSession, path: str, since: date | None = None
) -> DataFrame:
    """Replay the archive as a stream with the topic's schema, optionally starting at `since`."""
    archived = spark.readStream.schema(_archive_schema()).parquet(path)
    filtered = (
        archived if since is None else archived.filter(F.col("appended_on") >= since)
    )
    return filtered.drop("appended_on")


def quarantine(
    stream: DataFrame,
    spec: TableSpec,
    path: str,
    checkpoint: str,
    interval: timedelta | None = ZERO_INTERVAL,
) -> StreamingQuery:
    """Append each invalid message to a table exactly once, unchanged and with its `reason`.

    This validates a topic without loading it. A `Consumer` maintains its own rejects table.
    """
    return parquet_sink(
        filter_rejected(validate_messages(stream, spec)), path, checkpoint, interval
    )


def _archive_schema() -> str:
    return f"{BROKER_ENVELOPE.toDDL()}, value binary, appended_on date"
