"""Audit jobs that validate each pipeline stage in the snapshot and reconcile across stages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.audits import deliveries, landing, messages, source, target
from rowferry.functions.text import parse_integer
from rowferry.jobs.shared_sql import (
    ARRIVAL_ORDER,
    AS_ITEM,
    FIELDS_SQL,
    FILES_CTES,
    IS_VALID,
    ITEM_COLUMNS_SQL,
    MESSAGES_CTES,
    PARSED_ITEM,
    TEXT_COLUMNS,
    date_sql,
    integer_sql,
)
from rowferry.jobs.snapshot import (
    EMPLOYEES,
    read_landed_blocks,
    read_landed_files,
    table,
)
from rowferry.operators.csv_records import blocks_to_records
from rowferry.operators.json_objects import parse_objects
from rowferry.plans.export import EXPORT_INTERVAL
from rowferry.sources.csv_blocks import blocks_from_objects
from rowferry.sources.csv_blocks import headers_from_objects

_LOOKBACK_MINUTES = (0, 2, 10, 60, 6 * 60, 24 * 60, 7 * 24 * 60)


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each exported column: null, blank and distinct counts, min/max and max length."""
    return source.profile_columns(
        table(spark, data_dir, "employee_data"), EMPLOYEES.columns
    )


def _profile_sql(name: str) -> str:
    string_stats_sql = f"count(*) FILTER (trim({name}, ' ') = ''), max(length({name}))"
    return f"""
    SELECT '{name}', count(*), count(*) - count({name}), count(DISTINCT {name}),
           {string_stats_sql if name in TEXT_COLUMNS else "NULL, NULL"},
           {f"min({name}), max({name})" if name in EMPLOYEES.mandatory else "NULL, NULL"}
    FROM employee_data"""


PROFILE_SOURCE_COLUMNS_SQL = f"""
SELECT * FROM ({" UNION ALL ".join(map(_profile_sql, EMPLOYEES.columns))}) AS profiles(
    column_name, row_count, null_count, distinct_count, blank_count, max_length, min_value,
    max_value)
"""


def missed_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows that a strict cursor on the two-minute schedule never exports."""
    source_df = table(spark, data_dir, "employee_data").select(
        "id", "timestamp", "committed_at"
    )
    missed_df = source.find_missed_rows(
        source_df, "timestamp", "committed_at", EXPORT_INTERVAL
    )
    return missed_df.select(*source_df.columns, "run_at", "cursor_ts", "reason")


MISSED_ROWS_AUDIT_SQL = """
WITH seen AS (
    SELECT id, timestamp, committed_at,
           time_bucket(INTERVAL 2 MINUTE, committed_at + INTERVAL 119999999 MICROSECOND) AS run_at
    FROM employee_data
),
judged AS (
    SELECT *, greatest(TIMESTAMP '1970-01-01', max(timestamp) OVER (
        ORDER BY run_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
    ) AS cursor_ts
    FROM seen
)
SELECT *, CASE WHEN timestamp IS NULL THEN 'no_timestamp'
               WHEN timestamp = cursor_ts THEN 'at_cursor' ELSE 'behind_cursor' END AS reason
FROM judged WHERE timestamp IS NULL OR timestamp <= cursor_ts
"""


def compare_lookbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missed rows that each lookback window, from zero to one week, would recover."""
    lookbacks = [timedelta(minutes=minutes) for minutes in _LOOKBACK_MINUTES]
    return source.count_recovered_by_lookback(
        missed_rows_audit(spark, data_dir), "timestamp", lookbacks
    )


COMPARE_LOOKBACKS_SQL = " UNION ALL ".join(f"""
SELECT {60 * minutes}::BIGINT AS lookback_seconds,
       count(*) FILTER (timestamp > cursor_ts - INTERVAL {minutes} MINUTE) AS recovered_rows,
       count(*) - recovered_rows AS missed_rows
FROM ({MISSED_ROWS_AUDIT_SQL})""" for minutes in _LOOKBACK_MINUTES)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing object's read status and total, malformed and invalid record counts."""
    objects_df = table(spark, data_dir, "landing_objects")
    return landing.audit_files(
        objects_df, read_landed_blocks(spark, data_dir), EMPLOYEES
    )


LANDING_FILE_AUDIT_SQL = f"""
WITH {FILES_CTES}
SELECT object_key,
       CASE WHEN NOT ends_with(object_key, '.csv') THEN 'ignored'
            WHEN object_key IN (SELECT object_key FROM csv_files WHERE text IS NULL) THEN 'not_utf8'
            WHEN object_key NOT IN (SELECT object_key FROM file_headers) THEN 'empty'
            WHEN count(record_no) = 0 THEN 'header_only' ELSE 'ok' END AS status,
       count(record_no) AS record_count,
       count(*) FILTER (surplus < 0) AS short_records,
       count(*) FILTER (surplus > 0) AS long_records,
       count(record_no) FILTER (NOT ({IS_VALID})) AS invalid_records
FROM landing_objects LEFT JOIN (SELECT {PARSED_ITEM} FROM file_records) USING (object_key)
GROUP BY object_key
"""


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct CSV headers in the landing zone and their drift from the expected one."""
    headers_df = headers_from_objects(read_landed_files(spark, data_dir))
    return landing.header_drift(headers_df, EMPLOYEES.columns)


HEADER_DRIFT_SQL = f"""
WITH {FILES_CTES},
layouts AS (SELECT last_modified, header AS names, {EMPLOYEES.columns} AS wanted FROM file_headers),
placed AS (
    SELECT *, [list_position(names, name) FOR name IN wanted IF name IN names] AS places
    FROM layouts
)
SELECT array_to_string(names, ',') AS header, count(*) AS file_count,
       min(last_modified) AS first_seen, max(last_modified) AS last_seen,
       array_to_string([name FOR name IN wanted IF name NOT IN names], ',') AS missing_columns,
       array_to_string([name FOR name IN names IF name NOT IN wanted], ',') AS extra_columns,
       places <> list_sort(places) AS reordered
FROM placed GROUP BY names, wanted, places
"""


def repeated_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate records from earlier files, and flag exact copies."""
    files_df = read_landed_files(spark, data_dir).withColumn(
        "checksum", F.sha2("content", 256)
    )
    return landing.repeated_exports(
        blocks_from_objects(files_df, ["checksum"]), EMPLOYEES.columns
    )


REPEATED_EXPORTS_SQL = f"""
WITH {FILES_CTES},
ordered AS (
    SELECT object_key, row_number() OVER (ORDER BY last_modified, object_key) AS file_no,
           row_number() OVER (PARTITION BY content ORDER BY last_modified, object_key) > 1
               AS is_copy
    FROM csv_files
),
traced AS (
    SELECT object_key, file_no, is_copy, min(file_no) OVER (PARTITION BY {FIELDS_SQL}) AS first_no
    FROM file_records JOIN ordered USING (object_key)
)
SELECT traced.object_key, count(*) AS record_count,
       count(*) FILTER (first_no < traced.file_no) AS repeated_records,
       arg_min(origin.object_key, first_no) AS repeats_from, traced.is_copy
FROM traced JOIN ordered AS origin ON origin.file_no = first_no
GROUP BY ALL HAVING repeated_records > 0
"""


def file_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were processed more than once, or overwritten or deleted after processing."""
    ledger_df = table(spark, data_dir, "processed_files")
    return landing.audit_ledger(ledger_df, table(spark, data_dir, "landing_objects"))


FILE_LEDGER_AUDIT_SQL = """
SELECT object_key, count(DISTINCT processed_at) AS times_processed,
       max(processed_at) AS last_processed, last_modified IS NULL AS is_gone,
       coalesce(last_modified > max(processed_at), false) AS is_overwritten
FROM processed_files LEFT JOIN landing_objects USING (object_key)
GROUP BY object_key, last_modified HAVING is_gone OR is_overwritten OR times_processed > 1
"""


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed sends, and undelivered and duplicated records, per file."""
    return deliveries.delivery_summary(table(spark, data_dir, "delivery_reports"))


DELIVERY_SUMMARY_SQL = """
WITH sends AS (SELECT DISTINCT * FROM delivery_reports),
records AS (
    SELECT object_key, count(*) - count(error_text) AS successes, count(error_text) AS failures
    FROM sends GROUP BY object_key, record_no
),
errors AS (
    SELECT object_key, error_text FROM sends WHERE error_text IS NOT NULL
    GROUP BY object_key, error_text
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY count(*) DESC, error_text) = 1
)
SELECT object_key, sum(successes)::BIGINT AS delivered, sum(failures)::BIGINT AS failed,
       count(*) FILTER (successes = 0) AS undelivered_records,
       count(*) FILTER (successes > 1) AS multiplied_records, error_text AS top_error
FROM records LEFT JOIN errors USING (object_key) GROUP BY ALL
"""


def lost_dates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unparseable `joining_date` values, grouped by format pattern."""
    return messages.find_unparseable_dates(
        table(spark, data_dir, "topic_messages"), EMPLOYEES, "joining_date"
    )


LOST_DATES_REPORT_SQL = f"""
WITH {MESSAGES_CTES}
SELECT regexp_replace(joining_date, '[0-9]', '9', 'g') AS shape, count(*) AS message_count,
       count(DISTINCT joining_date) AS distinct_values, min(joining_date) AS example
FROM message_texts
WHERE json_type(doc, '$.joining_date') = 'VARCHAR' AND joining_date <> ''
  AND {date_sql("joining_date")} IS NULL
GROUP BY shape
"""


def id_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with multiple string representations, which string-based deduplication misses."""
    return messages.find_key_format_collisions(
        table(spark, data_dir, "topic_messages"), EMPLOYEES, "id"
    )


ID_SPELLING_COLLISIONS_SQL = f"""
WITH {MESSAGES_CTES}
SELECT number AS id, count(DISTINCT spelling) AS spelling_count,
       string_agg(DISTINCT spelling, '|' ORDER BY spelling) AS spellings, count(*) AS message_count
FROM (SELECT {integer_sql("id")} AS number, id AS spelling FROM message_texts)
WHERE number IS NOT NULL GROUP BY number HAVING spelling_count > 1
"""


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field names and JSON types in the messages, including fields the load drops."""
    return messages.profile_schema_drift(
        table(spark, data_dir, "topic_messages"), EMPLOYEES
    )


MESSAGE_FIELD_DRIFT_SQL = f"""
WITH {MESSAGES_CTES},
members AS (
    SELECT appended_at, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM objects
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind)
       END AS json_kind,
       count(*) AS message_count, min(appended_at) AS first_seen, max(appended_at) AS last_seen,
       field_name IN {tuple(EMPLOYEES.item_columns)} AS in_schema
FROM members GROUP BY ALL
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages from gaps in each partition's offsets."""
    return messages.find_offset_gaps(table(spark, data_dir, "topic_messages"))


TOPIC_OFFSET_GAPS_SQL = """
SELECT partition_no, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS missing_count, lag(appended_at) OVER w AS before_at,
       appended_at AS after_at
FROM topic_messages WINDOW w AS (PARTITION BY partition_no ORDER BY msg_offset)
QUALIFY missing_count > 0
"""


def suppressed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the employees whose updates a first-wins load drops, and their stale fields."""
    return messages.suppressed_updates(
        table(spark, data_dir, "topic_messages"), EMPLOYEES
    )


_STALE_FIELDS_SQL = ", ".join(
    f"if(stored.{name} IS DISTINCT FROM newest.{name}, '{name}', NULL)"
    for name in sorted(EMPLOYEES.item_columns)
)
SUPPRESSED_UPDATES_SQL = f"""
WITH {MESSAGES_CTES},
compared AS (
    SELECT id, struct_pack({ITEM_COLUMNS_SQL}) AS item,
           first(item) OVER w AS stored, last(item) OVER w AS newest
    FROM valid_messages
    WINDOW w AS (PARTITION BY id ORDER BY {ARRIVAL_ORDER}
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT id, count(*) FILTER (item IS DISTINCT FROM stored) AS dropped_updates,
       count(*) - 1 - dropped_updates AS harmless_repeats,
       any_value(concat_ws(',', {_STALE_FIELDS_SQL})) AS stale_fields
FROM compared GROUP BY id HAVING dropped_updates > 0
"""


def reconcile_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id's reconciliation status, e.g. current, stale, different, missing or orphan."""
    source_df = table(spark, data_dir, "employee_data")
    target_df = table(spark, data_dir, "emp_details")
    return target.reconcile(source_df, target_df, EMPLOYEES)


RECONCILE_SOURCE_TARGET_SQL = f"""
WITH items AS (
    SELECT {ITEM_COLUMNS_SQL}, rank() OVER (PARTITION BY id ORDER BY timestamp DESC NULLS LAST) AS recency
    FROM (SELECT {AS_ITEM} FROM employee_data WHERE {IS_VALID})
),
ids AS (
    SELECT id, sum(n)::BIGINT AS source_rows
    FROM (SELECT id, 1 AS n FROM employee_data UNION ALL SELECT id, 0 FROM emp_details)
    WHERE id IS NOT NULL GROUP BY id
),
newest_equal AS (SELECT {ITEM_COLUMNS_SQL} FROM items WHERE recency = 1 INTERSECT SELECT * FROM emp_details),
any_equal AS (SELECT {ITEM_COLUMNS_SQL} FROM items INTERSECT SELECT * FROM emp_details)
SELECT id,
       CASE WHEN source_rows = 0 THEN 'orphan'
            WHEN id NOT IN (SELECT id FROM items) THEN 'no_valid_row'
            WHEN id NOT IN (SELECT id FROM emp_details) THEN 'missing'
            WHEN id IN (SELECT id FROM newest_equal) THEN 'current'
            WHEN id IN (SELECT id FROM any_equal) THEN 'stale' ELSE 'different' END AS status,
       source_rows
FROM ids
"""


def trace_ids_across_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each id in the source, files and messages, and flag whether it is in the target."""
    parsed_id = parse_integer(F.col("record.id")).alias("id")
    messages_df = parse_objects(
        table(spark, data_dir, "topic_messages"), ["id"], EMPLOYEES.columns
    )
    stage_dfs = {
        "source_rows": table(spark, data_dir, "employee_data"),
        "file_records": blocks_to_records(
            read_landed_blocks(spark, data_dir), ["id"]
        ).select(parsed_id),
        "message_count": messages_df.select(parsed_id),
        "in_target": table(spark, data_dir, "emp_details"),
    }
    return target.count_keys_by_stage(stage_dfs, "id").withColumn(
        "in_target", F.col("in_target") > 0
    )


TRACE_IDS_ACROSS_HOPS_SQL = f"""
WITH {FILES_CTES}, {MESSAGES_CTES},
hops AS (
    SELECT id, 1 AS hop FROM employee_data
    UNION ALL SELECT {integer_sql("id")}, 2 FROM file_records
    UNION ALL SELECT id, 3 FROM message_items
    UNION ALL SELECT id, 4 FROM emp_details
)
SELECT id, count(*) FILTER (hop = 1) AS source_rows, count(*) FILTER (hop = 2) AS file_records,
       count(*) FILTER (hop = 3) AS message_count, bool_or(hop = 4) AS in_target
FROM hops WHERE id IS NOT NULL GROUP BY id
"""
