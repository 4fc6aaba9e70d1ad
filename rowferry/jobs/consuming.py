"""Stage 3 jobs: read the topic as a stream, deduplicate it and load a target table.

Jobs that accept `restarts` are stopped and restarted at each of those arrival times.
Restarts do not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from rowferry.jobs.shared_sql import (
    ARRIVAL_ORDER,
    ITEM_COLUMNS_SQL,
    MESSAGES_CTES,
    batch_no_sql,
)
from rowferry.jobs.snapshot import (
    BATCH_BOUNDARIES,
    EMPLOYEES,
    MID_MONTH,
    SimulatedCrashError,
    split_by_time,
    create_scratch_target,
    replay_as_stream,
    table,
)
from rowferry.operators.dedup import dedup_by_key
from rowferry.operators.json_objects import parse_objects
from rowferry.operators.records import filter_valid, decode_messages, payload_to_text
from rowferry.session import new_scratch_dir
from rowferry.sinks.batch_table import BatchTable
from rowferry.sinks.keyed_table import KeyedTable
from rowferry.sources.topic import ARRIVAL_COLUMNS, BROKER_ENVELOPE, MessageLog
from rowferry.streaming import microbatch
from rowferry.streaming.archive import archive_topic, quarantine, replay_archive
from rowferry.streaming.consumer import (
    Consumer,
    InvalidMessageError,
    DedupStrategy,
    upsert_writer,
)
from rowferry.streaming.expiry import ExpiringDedup
from rowferry.streaming.microbatch import Batch


def messages_to_table(
    spark: SparkSession, data_dir: str, restarts: Sequence[datetime] = ()
) -> DataFrame:
    """Upsert each id's first valid message into a copy of the snapshot's target and return it."""
    target = create_scratch_target(spark, holding=table(spark, data_dir, "emp_details"))
    state_dir = new_scratch_dir(spark, "consumer")
    for stream in replay_as_stream(spark, data_dir, restarts):
        Consumer(spark, EMPLOYEES, upsert_writer(target), state_dir).drain(stream)
    return target.read()


MESSAGES_TO_TABLE_SQL = f"""
WITH {MESSAGES_CTES}
SELECT {ITEM_COLUMNS_SQL} FROM first_messages
UNION ALL SELECT * FROM emp_details ANTI JOIN first_messages USING (id)
"""


def messages_to_table_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a mid-month crash between writing a batch and committing it, then restart.

    Returns the final target, with `before_stop` flagging the ids written before the crash.
    """
    target = create_scratch_target(spark)
    state_dir = new_scratch_dir(spark, "consumer")
    sessions = replay_as_stream(spark, data_dir, [MID_MONTH])

    def write_and_crash(items_df: DataFrame, batch: Batch) -> None:
        target.upsert(items_df, batch.label)
        raise SimulatedCrashError(f"stopping on purpose after batch {batch.number}")

    with suppress(SimulatedCrashError):
        Consumer(spark, EMPLOYEES, write_and_crash, state_dir).drain(next(sessions))
    pre_crash_ids_df = target.read().select("id", F.lit(True).alias("before_stop"))
    Consumer(spark, EMPLOYEES, upsert_writer(target), state_dir).drain(next(sessions))
    return (
        target.read()
        .join(pre_crash_ids_df, "id", "left")
        .fillna({"before_stop": False})
    )


MESSAGES_TO_TABLE_RESTART_SQL = f"""
WITH {MESSAGES_CTES} SELECT {ITEM_COLUMNS_SQL}, appended_at < '{MID_MONTH}' AS before_stop FROM first_messages
"""


def messages_to_table_strict(
    spark: SparkSession, data_dir: str, restarts: Sequence[datetime] = ()
) -> DataFrame:
    """Load an empty target, stopping at the first invalid message and failing its entire batch.

    Returns one row: `stopped` or `finished`, that message's position, and the target row count.
    """
    target = create_scratch_target(spark)
    state_dir = new_scratch_dir(spark, "consumer")
    status, position = "finished", {}
    try:
        for stream in replay_as_stream(spark, data_dir, restarts):
            Consumer(
                spark, EMPLOYEES, upsert_writer(target), state_dir, strict=True
            ).drain(stream)
    except InvalidMessageError as error:
        status, position = "stopped", {
            name: str(value) for name, value in error.position.items()
        }
    position_columns = (
        F.lit(position.get(name)).cast(BROKER_ENVELOPE[name].dataType).alias(name)
        for name in ("partition_no", "msg_offset", "appended_at")
    )
    item_count = F.count("*").alias("items_written")
    return target.read().agg(
        F.lit(status).alias("status"), *position_columns, item_count
    )


def rebuild_from_archive(
    spark: SparkSession, data_dir: str, restarts: Sequence[datetime] = ()
) -> DataFrame:
    """Simulate losing the target, state and topic, and rebuild the target from the archive alone.

    Returns the fully recovered target, which contains each id's first valid message.
    """
    root = new_scratch_dir(spark, "rebuild")
    target = create_scratch_target(spark)
    for stream in replay_as_stream(spark, data_dir, restarts):
        archive_topic(
            stream, f"{root}/archive", f"{root}/checkpoint", None
        ).awaitTermination()
    consumer = Consumer(spark, EMPLOYEES, upsert_writer(target), f"{root}/consumer")
    consumer.drain(replay_archive(spark, f"{root}/archive"))
    return target.read()


REBUILD_FROM_ARCHIVE_SQL = (
    f"WITH {MESSAGES_CTES} SELECT {ITEM_COLUMNS_SQL} FROM first_messages"
)


def stream_latest_wins(
    spark: SparkSession, data_dir: str, restarts: Sequence[datetime] = ()
) -> DataFrame:
    """Keep each id's latest change and its `changed_at`, even if messages arrive out of order."""
    schema = EMPLOYEES.item_schema.add("changed_at", TimestampNTZType())
    target = KeyedTable(spark, new_scratch_dir(spark, "target"), schema, EMPLOYEES.keys)
    state_dir = new_scratch_dir(spark, "consumer")
    for stream in replay_as_stream(spark, data_dir, restarts):
        Consumer(
            spark,
            EMPLOYEES,
            upsert_writer(target),
            state_dir,
            keep=DedupStrategy.LATEST_CHANGE,
        ).drain(stream)
    return target.read()


STREAM_LATEST_WINS_SQL = f"""
WITH {MESSAGES_CTES}
SELECT {ITEM_COLUMNS_SQL}, changed_at FROM valid_messages
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, appended_at DESC,
                                                    partition_no DESC, msg_offset DESC) = 1
"""


def microbatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic in three micro-batches and return per-batch message counts by outcome."""
    target = create_scratch_target(spark)
    state_dir = new_scratch_dir(spark, "consumer")
    for stream in replay_as_stream(spark, data_dir, BATCH_BOUNDARIES):
        consumer = Consumer(spark, EMPLOYEES, upsert_writer(target), state_dir)
        consumer.drain(stream)
    return consumer.audit()


MICROBATCH_AUDIT_SQL = f"""
WITH {MESSAGES_CTES}
SELECT {batch_no_sql("appended_at")} AS batch_no, count(*) AS received,
       count(won.id) AS written, count(*) - count(won.id) - count(judged.reason) AS duplicates,
       count(judged.reason) AS rejected
FROM judged LEFT JOIN first_messages AS won USING ({ARRIVAL_ORDER}) GROUP BY batch_no
"""


def microbatch_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic to a sink in three micro-batches and return each message's batch number."""
    sessions = replay_as_stream(spark, data_dir, BATCH_BOUNDARIES)
    return _run_stream_sessions(
        spark, sessions, lambda stream: stream.select("partition_no", "msg_offset")
    )


MICROBATCH_SINK_SQL = f"""
SELECT partition_no, msg_offset, {batch_no_sql("appended_at")} AS batch_no FROM topic_messages
"""


def quarantine_invalid_messages(
    spark: SparkSession, data_dir: str, restarts: Sequence[datetime] = ()
) -> DataFrame:
    """Route invalid messages to a quarantine table and return their position, reason and size."""
    root = new_scratch_dir(spark, "quarantine")
    path = f"{root}/rejects"
    checkpoint = f"{root}/checkpoint"
    for stream in replay_as_stream(spark, data_dir, restarts):
        quarantine(
            stream, EMPLOYEES, path, checkpoint, interval=None
        ).awaitTermination()
    value_bytes = F.length("value").cast("bigint").alias("value_bytes")
    return spark.read.parquet(path).select(
        "partition_no", "msg_offset", "reason", value_bytes
    )


QUARANTINE_INVALID_MESSAGES_SQL = f"""
WITH {MESSAGES_CTES}
SELECT partition_no, msg_offset, reason, octet_length(value) AS value_bytes
FROM judged WHERE reason IS NOT NULL
"""


def topic_source_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe from the latest offsets at mid-month, restart, and return the received messages."""
    log = MessageLog(spark, new_scratch_dir(spark, "messages"), BROKER_ENVELOPE)
    state_dir = new_scratch_dir(spark, "subscriber")
    messages_df = table(spark, data_dir, "topic_messages")
    earlier_df, later_df = split_by_time(messages_df, "appended_at", [MID_MONTH])
    log.publish(earlier_df, "earlier")
    log.subscribe(state_dir, starting="latest")
    log.publish(later_df, "later")
    received_df = _run_stream_sessions(
        spark, [log.subscribe(state_dir, starting="latest")], payload_to_text
    )
    return received_df.select(
        "partition_no", "msg_offset", "appended_at", "payload", "value_bytes"
    )


TOPIC_SOURCE_LATEST_SQL = f"""
WITH {MESSAGES_CTES}
SELECT partition_no, msg_offset, appended_at, payload, octet_length(value) AS value_bytes
FROM payloads
QUALIFY coalesce(msg_offset > max(msg_offset) FILTER (appended_at < '{MID_MONTH}')
                                  OVER (PARTITION BY partition_no), true)
"""


def stream_dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by raw id string across three micro-batches, emitting each id in its first batch.

    Strings are compared exactly, and all messages without an id share one deduplication key.
    """

    def dedup_by_raw_id(stream: DataFrame) -> DataFrame:
        parsed_df = parse_objects(stream, ["id"], EMPLOYEES.columns)
        raw_ids_df = parsed_df.select(
            F.col("record.id").alias("id_text"), *ARRIVAL_COLUMNS
        )
        return dedup_by_key(raw_ids_df, ["id_text"], ARRIVAL_COLUMNS)

    deduped_df = _run_stream_sessions(
        spark, replay_as_stream(spark, data_dir, BATCH_BOUNDARIES), dedup_by_raw_id
    )
    return deduped_df.select("id_text", "batch_no", "partition_no", "msg_offset")


STREAM_DEDUP_BY_KEY_SQL = f"""
WITH {MESSAGES_CTES}
SELECT id AS id_text, {batch_no_sql("appended_at")} AS batch_no, partition_no, msg_offset
FROM message_texts QUALIFY row_number() OVER (PARTITION BY id ORDER BY {ARRIVAL_ORDER}) = 1
"""


def stream_dedup_with_expiry(
    spark: SparkSession, data_dir: str, restarts: Sequence[datetime] = ()
) -> DataFrame:
    """Emit the valid messages whose id is new or was last seen more than 24 hours earlier."""
    state_dir = new_scratch_dir(spark, "expiry")
    for stream in replay_as_stream(spark, data_dir, restarts):
        ids_df = filter_valid(decode_messages(stream, EMPLOYEES, only=())).select(
            *ARRIVAL_COLUMNS, "item.id"
        )
        job = ExpiringDedup(
            spark,
            ids_df.schema,
            ["id"],
            ARRIVAL_COLUMNS,
            state_dir,
            timedelta(hours=24),
        )
        job.drain(ids_df)
    return job.passed().select("partition_no", "msg_offset", "appended_at", "id")


STREAM_DEDUP_WITH_EXPIRY_SQL = f"""
WITH {MESSAGES_CTES}
SELECT partition_no, msg_offset, appended_at, id FROM valid_messages
QUALIFY coalesce(appended_at - INTERVAL 24 HOUR
                 > lag(appended_at) OVER (PARTITION BY id ORDER BY {ARRIVAL_ORDER}), true)
"""


def _run_stream_sessions(
    spark: SparkSession,
    sessions: Iterable[DataFrame],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Drain each session's stream using a shared checkpoint; return all output with `batch_no`."""
    root = new_scratch_dir(spark, "stream")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        output.append(batch_df.withColumn("batch_no", F.lit(batch.number)), batch.label)

    for stream in map(transform, sessions):
        output = BatchTable(
            spark, f"{root}/output", stream.withColumn("batch_no", F.lit(0)).schema
        )
        microbatch.microbatch_sink(
            stream, write_batch, f"{root}/checkpoint", None
        ).awaitTermination()
    return output.read()
