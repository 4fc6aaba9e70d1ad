"""Stage 2 jobs: discover and read landed files, and publish their records as messages."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.jobs.shared_sql import AS_RECORD, FIELDS_SQL, FILES_CTES, exported_sql
from rowferry.jobs.snapshot import (
    EMPLOYEES,
    RUN_TIMES,
    split_by_time,
    read_landed_files,
    restore_landing_zone,
    table,
    get_source_as_of,
)
from rowferry.operators import csv_records
from rowferry.operators.json_objects import parse_objects
from rowferry.plans.export import IncrementalExport
from rowferry.plans.landing_upkeep import (
    CompactedLanding,
    redeliver,
    archive_delivered_files,
)
from rowferry.session import new_scratch_dir
from rowferry.sources import exports
from rowferry.sources.csv_blocks import blocks_from_objects
from rowferry.sources.landing import RestoredLandingZone
from rowferry.sources.topic import (
    FILE_ENVELOPE,
    KEYED_ENVELOPE,
    POSITIONED_ENVELOPE,
    MessageLog,
    to_keyed_messages,
)
from rowferry.streaming.microbatch import parquet_sink
from rowferry.streaming.publisher import Publisher

logger = logging.getLogger(__name__)


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the CSV files in the landing zone with their sizes."""
    return (
        restore_landing_zone(spark, data_dir)
        .list_files()
        .select("object_key", "size_bytes")
    )


LIST_FILES_SQL = """
SELECT object_key, octet_length(content) AS size_bytes
FROM landing_objects WHERE ends_with(object_key, '.csv')
"""


def unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publisher's backlog: landed CSV files that are not in its ledger."""
    files_df = read_landed_files(spark, data_dir).select("object_key", "last_modified")
    return csv_records.unprocessed_files(
        files_df, table(spark, data_dir, "processed_files")
    )


UNPROCESSED_FILES_SQL = """
SELECT object_key, last_modified FROM landing_objects ANTI JOIN processed_files USING (object_key)
WHERE ends_with(object_key, '.csv')
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed CSV files as string records, using each file's own header.

    Each record includes its source file and record number. `ragged` flags records whose field
    count differs from the header's.
    """
    records_df, _ = restore_landing_zone(spark, data_dir).csv_scan(EMPLOYEES.columns)
    is_ragged = (F.col("surplus_fields") != 0).alias("ragged")
    return records_df.select("object_key", "record_no", "record.*", is_ragged)


CSV_SCAN_SQL = f"""
WITH {FILES_CTES} SELECT object_key, record_no, {FIELDS_SQL}, surplus <> 0 AS ragged FROM file_records
"""


def csv_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a landing directory as a typed stream across three incremental exports.

    The stream is restarted after each export. Returns every record exactly once.
    """
    source_df = table(spark, data_dir, "employee_data")
    root = new_scratch_dir(spark, "file-stream")
    export = IncrementalExport(spark, EMPLOYEES, f"{root}/landing", f"{root}/export")
    stream_df = exports.csv_file_stream(spark, export.landing.path, EMPLOYEES.schema)
    for run_time in RUN_TIMES:
        export.run(get_source_as_of(source_df, run_time), run_time)
        parquet_sink(
            stream_df, f"{root}/records", f"{root}/checkpoint", None
        ).awaitTermination()
    return spark.read.schema(stream_df.schema).parquet(f"{root}/records")


CSV_FILE_STREAM_SQL = f"""
WITH {exported_sql(RUN_TIMES)} SELECT export_name, {FIELDS_SQL} FROM (SELECT {AS_RECORD} FROM exported)
"""


def files_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every landed CSV record as a JSON message, then read the log back.

    Returns each message's known fields as strings, and its JSON key count as `field_count`.
    """
    log = _create_scratch_log(spark)
    Publisher(
        restore_landing_zone(spark, data_dir), log, new_scratch_dir(spark, "publisher")
    ).poll()
    field_count = F.size(F.json_object_keys(F.col("value").cast("string"))).alias(
        "field_count"
    )
    return parse_objects(log.read(), EMPLOYEES.columns).select("record.*", field_count)


FILES_TO_MESSAGES_SQL = f"""
WITH {FILES_CTES} SELECT {FIELDS_SQL}, field_count::INTEGER AS field_count FROM file_records
"""


def files_to_messages_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume publishing from the snapshot's ledger over two sessions as new files arrive.

    Returns each newly processed file with its session number and its message count in the log.
    """
    objects_df = table(spark, data_dir, "landing_objects")
    zone = RestoredLandingZone(objects_df, new_scratch_dir(spark, "landing"))
    log = _create_scratch_log(spark)
    state_dir = new_scratch_dir(spark, "publisher")
    Publisher(zone, log, state_dir).import_ledger(
        table(spark, data_dir, "processed_files")
    )
    poll_counts = []
    for new_objects_df in split_by_time(
        objects_df, "last_modified", [datetime(2024, 4, 29)]
    ):
        zone.restore(new_objects_df)
        publisher = Publisher(zone, log, state_dir)
        poll_counts.append(len(publisher.poll()))
    session_no = (
        F.when(F.col("poll_no") <= poll_counts[0], 1).otherwise(2).alias("session_no")
    )
    processed_df = publisher.ledger().dropna(subset=["poll_no"])
    counts_df = processed_df.join(
        log.read().groupBy("object_key").count(), "object_key", "left"
    )
    return counts_df.select(
        "object_key", session_no, F.zeroifnull("count").alias("message_count")
    )


FILES_TO_MESSAGES_RESTART_SQL = f"""
WITH {FILES_CTES}
SELECT object_key, if(last_modified < '2024-04-29', 1, 2) AS session_no,
       count(record_no) AS message_count
FROM csv_files ANTI JOIN processed_files USING (object_key)
LEFT JOIN file_records USING (object_key, last_modified)
GROUP BY ALL
"""


def publish_with_delivery_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the snapshot's failed sends, then restart the publisher to deliver them.

    Returns the delivery report for every send, with `id` and `name` from the matching message.
    """
    record_keys = ["object_key", "record_no"]
    offset_keys = ["partition_no", "msg_offset"]
    failures_df = table(spark, data_dir, "delivery_reports").dropna(
        subset=["error_text"]
    )
    errors_df = failures_df.groupBy(*record_keys).agg(
        F.min("error_text").alias("error_text")
    )
    zone = restore_landing_zone(spark, data_dir)
    state_dir = new_scratch_dir(spark, "publisher")
    log = MessageLog(spark, new_scratch_dir(spark, "messages"), POSITIONED_ENVELOPE)
    for inject_errors in (lambda df: df.join(errors_df, record_keys, "left"), None):
        publisher = Publisher(
            zone, log, state_dir, inject_errors, report_all=True, partitions=4
        )
        publisher.poll()
    log_df = parse_objects(
        log.read().drop(*record_keys), ["id", "name"], EMPLOYEES.columns
    )
    reports_df = publisher.reports()
    # Failed sends reference no message and would skew the join by all landing in one task.
    failed_df = reports_df.dropna(subset=["error_text"])
    sends_df = reports_df.join(log_df, offset_keys).unionByName(
        failed_df, allowMissingColumns=True
    )
    return sends_df.select(
        *record_keys, "poll_no", "error_text", *offset_keys, "record.*"
    )


def retire_published_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive landed files whose records are all in the log, and return every file's status."""
    table_names = ("processed_files", "delivery_reports", "topic_messages")
    audit_dfs = (table(spark, data_dir, name) for name in table_names)
    return archive_delivered_files(
        restore_landing_zone(spark, data_dir),
        new_scratch_dir(spark, "archive"),
        *audit_dfs,
    )


RETIRE_PUBLISHED_FILES_SQL = f"""
WITH {FILES_CTES},
proofs AS (
    SELECT object_key, record_no, max(reported_at) AS reported_at
    FROM delivery_reports SEMI JOIN topic_messages USING (partition_no, msg_offset)
    WHERE error_text IS NULL GROUP BY ALL
),
counts AS (
    SELECT object_key, count(*) AS records,
           count(*) FILTER (reported_at IS NULL OR reported_at < last_modified) AS unproven
    FROM file_records LEFT JOIN proofs USING (object_key, record_no) GROUP BY ALL
),
ledger AS (SELECT object_key, max(processed_at) AS processed_at FROM processed_files GROUP BY ALL)
SELECT object_key,
       CASE WHEN processed_at IS NULL THEN 'pending'
            WHEN last_modified > processed_at THEN 'overwritten'
            WHEN text IS NULL THEN 'not_utf8'
            WHEN unproven > 0 THEN 'incomplete' ELSE 'retired' END AS status,
       coalesce(records, 0) AS record_count, coalesce(unproven, 0) AS unproven_records
FROM csv_files LEFT JOIN counts USING (object_key) LEFT JOIN ledger USING (object_key)
"""


def topic_sink_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every source row, keyed by id, to a four-partition log and read it back."""
    source_df = table(spark, data_dir, "employee_data")
    log = MessageLog(spark, new_scratch_dir(spark, "messages"), KEYED_ENVELOPE)
    delivered_count = log.publish(
        to_keyed_messages(source_df, EMPLOYEES.columns, "id", partitions=4), "all"
    )
    logger.info("delivered %d messages", delivered_count)
    msg_key = F.col("key").cast("string").alias("msg_key")
    return parse_objects(log.read(), EMPLOYEES.columns).select(
        msg_key, "partition_no", "record.*"
    )


def redeliver_failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish records for which every delivery attempt failed.

    Returns each such record with a `resent` flag and three fields from its new message.
    """
    reports_df = table(spark, data_dir, "delivery_reports")
    log = _create_scratch_log(spark)
    files_df = read_landed_files(spark, data_dir)
    undelivered_df = redeliver(
        reports_df, files_df, blocks_from_objects, log, "redelivery"
    )
    resent_df = parse_objects(
        log.read(), ["id", "name", "timestamp"], EMPLOYEES.columns
    )
    return undelivered_df.join(resent_df, ["object_key", "record_no"], "left").select(
        "object_key",
        "record_no",
        F.col("record").isNotNull().alias("resent"),
        "record.*",
    )


REDELIVER_FAILED_RECORDS_SQL = f"""
WITH {FILES_CTES}
SELECT object_key, record_no, surplus IS NOT NULL AS resent, id, name, timestamp
FROM (SELECT object_key, record_no FROM delivery_reports
      GROUP BY ALL HAVING count(error_text) = count(*))
LEFT JOIN file_records USING (object_key, record_no)
"""


def compact_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed CSV files into one Parquet table and summarize it by landing date."""
    compacted = CompactedLanding(
        spark, new_scratch_dir(spark, "compacted"), EMPLOYEES.columns
    )
    compacted.add(read_landed_files(spark, data_dir), blocks_from_objects)
    grouped_by_date = compacted.read().groupBy("landed_on")
    return grouped_by_date.agg(
        F.count_if(F.col("record_no") == 1).alias("file_count"),
        F.count("*").alias("record_count"),
        F.count_distinct(F.nullif("id", F.lit(""))).alias("id_count"),
        F.sum(F.length(F.concat_ws("", *EMPLOYEES.columns))).alias("text_length"),
    )


COMPACT_LANDING_ZONE_SQL = f"""
WITH {FILES_CTES}
SELECT last_modified::DATE AS landed_on, count(DISTINCT object_key) AS file_count,
       count(*) AS record_count, count(DISTINCT nullif(id, '')) AS id_count,
       sum(length(concat({FIELDS_SQL})))::BIGINT AS text_length
FROM file_records GROUP BY ALL
"""


def _create_scratch_log(spark: SparkSession) -> MessageLog:
    return MessageLog(spark, new_scratch_dir(spark, "messages"), FILE_ENVELOPE)
