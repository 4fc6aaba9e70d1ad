"""Streaming jobs that monitor or archive the topic alongside the main load.

Each job is stopped and restarted at the arrival times in `restarts`. Restarts do not affect
the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.jobs.shared_sql import ARRIVAL_ORDER, MESSAGES_CTES
from rowferry.jobs.snapshot import TRACKED_COLUMNS, EMPLOYEES, replay_as_stream, table
from rowferry.plans.export import EXPORT_INTERVAL
from rowferry.session import new_scratch_dir
from rowferry.streaming.archive import archive_topic, read_archive
from rowferry.streaming.change_feed import ChangeFeed
from rowferry.streaming.confirmations import DeliveryCheck, delivery_events
from rowferry.streaming.monitors import ControlTotals, IngestMetrics, StallAlerts
from rowferry.streaming.publisher import POLL_INTERVAL


def stream_change_feed(
    spark: SparkSession, data_dir: str, restarts: Sequence[datetime] = ()
) -> DataFrame:
    """Return each change to department, position or salary, with its old and new values."""
    feed = ChangeFeed(
        spark, EMPLOYEES, TRACKED_COLUMNS, new_scratch_dir(spark, "change-feed")
    )
    for stream in replay_as_stream(spark, data_dir, restarts):
        feed.drain(stream)
    columns = (
        "partition_no",
        "msg_offset",
        "field_name",
        "id",
        "old_value",
        "new_value",
    )
    return feed.changes().select(*columns)


STREAM_CHANGE_FEED_SQL = f"""
WITH {MESSAGES_CTES},
fields AS (
    SELECT {ARRIVAL_ORDER}, id, unnest({list(TRACKED_COLUMNS)}) AS field_name,
           unnest([department, position, salary::VARCHAR]) AS new_value
    FROM valid_messages
)
SELECT partition_no, msg_offset, field_name, id, lag(new_value) OVER w AS old_value, new_value
FROM fields WINDOW w AS (PARTITION BY id, field_name ORDER BY {ARRIVAL_ORDER})
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
"""


def stream_ingest_metrics(
    spark: SparkSession, data_dir: str, restarts: Sequence[datetime] = ()
) -> DataFrame:
    """Return message volume and invalid counts per export interval, alerting above 10% invalid."""
    metrics = IngestMetrics(
        spark, EMPLOYEES, new_scratch_dir(spark, "metrics"), EXPORT_INTERVAL
    )
    for stream in replay_as_stream(spark, data_dir, restarts):
        metrics.drain(stream)
    return metrics.table.read()


STREAM_INGEST_METRICS_SQL = f"""
WITH {MESSAGES_CTES}
SELECT time_bucket(INTERVAL 2 MINUTE, appended_at) AS window_start, count(*) AS message_count,
       count(reason) AS invalid_count, coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       10 * count(reason) > count(*) AS alert
FROM judged GROUP BY ALL
"""


def stream_stall_alerts(
    spark: SparkSession, data_dir: str, restarts: Sequence[datetime] = ()
) -> DataFrame:
    """Return the gaps between messages that exceed the export interval plus the poll interval."""
    alerts = StallAlerts(
        spark, new_scratch_dir(spark, "stalls"), EXPORT_INTERVAL + POLL_INTERVAL
    )
    for stream in replay_as_stream(spark, data_dir, restarts):
        alerts.drain(stream)
    return alerts.stalls()


STREAM_STALL_ALERTS_SQL = """
SELECT lag(appended_at) OVER (ORDER BY appended_at) AS silent_from, appended_at AS silent_until,
       epoch_us(appended_at) - epoch_us(silent_from) AS silent_micros
FROM topic_messages QUALIFY silent_micros > 180000000
"""


def stream_unconfirmed_deliveries(
    spark: SparkSession, data_dir: str, restarts: Sequence[datetime] = ()
) -> DataFrame:
    """Return the acknowledged sends with no matching topic message within ten minutes."""
    read_messages = partial(table, spark, data_dir, "topic_messages")
    check = DeliveryCheck(
        spark,
        new_scratch_dir(spark, "deliveries"),
        timedelta(minutes=10),
        read_messages,
    )
    report_streams = replay_as_stream(
        spark, data_dir, restarts, "delivery_reports", "reported_at"
    )
    for events_df in map(
        delivery_events, report_streams, replay_as_stream(spark, data_dir, restarts)
    ):
        check.drain(events_df)
    check.finish()
    return check.unconfirmed()


STREAM_UNCONFIRMED_DELIVERIES_SQL = """
SELECT DISTINCT object_key, record_no, reported_at, partition_no, msg_offset
FROM delivery_reports AS r
WHERE error_text IS NULL AND NOT EXISTS (
    SELECT 1 FROM topic_messages AS m
    WHERE m.partition_no = r.partition_no AND m.msg_offset = r.msg_offset
      AND abs(epoch_us(m.appended_at) - epoch_us(r.reported_at)) <= 600000000)
"""


def stream_department_totals(
    spark: SparkSession, data_dir: str, restarts: Sequence[datetime] = ()
) -> DataFrame:
    """Return per-department headcount and salary aggregates for the items in a first-wins load."""
    totals = ControlTotals(
        spark, EMPLOYEES, "department", "salary", new_scratch_dir(spark, "totals")
    )
    for stream in replay_as_stream(spark, data_dir, restarts):
        totals.drain(stream)
    columns = (
        "department",
        "employee_count",
        "total_salary",
        "min_salary",
        "max_salary",
    )
    return totals.table.read().toDF(*columns)


STREAM_DEPARTMENT_TOTALS_SQL = f"""
WITH {MESSAGES_CTES}
SELECT department, count(*) AS employee_count, sum(salary)::DECIMAL(38, 0) AS total_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM first_messages GROUP BY department
"""


def stream_archive_topic(
    spark: SparkSession, data_dir: str, restarts: Sequence[datetime] = ()
) -> DataFrame:
    """Archive every raw message by day, and summarize the archive per day and partition."""
    root = new_scratch_dir(spark, "archive")
    path = f"{root}/messages"
    checkpoint = f"{root}/checkpoint"
    for stream in replay_as_stream(spark, data_dir, restarts):
        archive_topic(stream, path, checkpoint, interval=None).awaitTermination()
    by_day_and_partition = read_archive(spark, path).groupBy(
        "appended_on", "partition_no"
    )
    return by_day_and_partition.agg(
        F.count("*").alias("message_count"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.zeroifnull(F.sum(F.length("value"))).alias("value_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


STREAM_ARCHIVE_TOPIC_SQL = """
SELECT appended_at::DATE AS appended_on, partition_no, count(*) AS message_count,
       count(*) - count(value) AS null_values,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM topic_messages GROUP BY ALL
"""
