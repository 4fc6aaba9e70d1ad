"""Jobs that run each conversion between rows, messages and items in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.jobs.shared_sql import (
    FIELDS_SQL,
    IS_VALID,
    ITEM_COLUMNS_SQL,
    MESSAGES_CTES,
    PARSED_ITEM,
    STRIP_ZERO_FRACTIONS,
    date_sql,
)
from rowferry.jobs.snapshot import EMPLOYEES, table
from rowferry.operators import records
from rowferry.operators.json_objects import parse_objects

_POSITION = ("partition_no", "msg_offset")
_TIME_TEXT_SQL = "strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f')"


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row's id and the JSON `payload` it would be published as."""
    messages_df = records.rows_to_json(
        table(spark, data_dir, "employee_data"), EMPLOYEES.columns
    )
    return messages_df.select("id", F.col("value").cast("string").alias("payload"))


ROWS_TO_JSON_SQL = f"""
SELECT id, json_object(
    {", ".join(f"'{name}', {name}::VARCHAR" for name in EMPLOYEES.item_columns)},
    'timestamp', {_TIME_TEXT_SQL})::VARCHAR AS payload
FROM employee_data
"""


def payload_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's decoded payload (null if not valid UTF-8) and its size in bytes."""
    return records.payload_to_text(_messages(spark, data_dir))


PAYLOAD_TO_TEXT_SQL = f"""
WITH {MESSAGES_CTES}
SELECT partition_no, msg_offset, payload, octet_length(value) AS value_bytes FROM payloads
"""


def flatten_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported columns of each message as raw strings."""
    return _read_message_fields(spark, data_dir, EMPLOYEES.columns)


FLATTEN_RECORD_SQL = f"WITH {MESSAGES_CTES} SELECT partition_no, msg_offset, {FIELDS_SQL} FROM message_texts"


def json_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a flat item record; `is_object` is false for malformed messages."""
    records_df = records.json_to_records(
        _messages(spark, data_dir), EMPLOYEES, _POSITION
    )
    return records.parse_dates(records_df, ["joining_date"])


JSON_TO_RECORDS_SQL = f"""
WITH {MESSAGES_CTES}
SELECT * REPLACE ({date_sql("joining_date")} AS joining_date)
FROM (SELECT partition_no, msg_offset, doc IS NOT NULL AS is_object, {ITEM_COLUMNS_SQL} FROM message_texts)
"""


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's `joining_date` as a `yyyy-MM-dd` date; other formats become null."""
    return records.parse_dates(
        _read_message_fields(spark, data_dir, ["joining_date"]), ["joining_date"]
    )


PARSE_DATES_SQL = (
    f"SELECT partition_no, msg_offset, joining_date FROM ({JSON_TO_RECORDS_SQL})"
)


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each message's four numeric fields to integers; unparseable values become null."""
    integer_columns = EMPLOYEES.mandatory
    return records.cast_integers(
        _read_message_fields(spark, data_dir, integer_columns), integer_columns
    )


CAST_INTEGERS_SQL = f"""
WITH {MESSAGES_CTES} SELECT partition_no, msg_offset, id, age, salary, experience_years FROM judged
"""


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row's id with its date and timestamp as ISO strings ('None' for null)."""
    date_columns = ["joining_date", "timestamp"]
    source_df = table(spark, data_dir, "employee_data").select("id", *date_columns)
    return records.format_dates(source_df, date_columns, EMPLOYEES.missing_date)


FORMAT_DATES_SQL = f"""
SELECT id, coalesce(joining_date::VARCHAR, 'None') AS joining_date,
       coalesce({_TIME_TEXT_SQL}, 'None') AS timestamp
FROM employee_data
"""


def shape_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into an item, with a rejection `reason` if it is invalid."""
    decoded_df = records.decode_messages(_messages(spark, data_dir), EMPLOYEES)
    return decoded_df.select(*_POSITION, "item.*", "reason")


SHAPE_ITEMS_SQL = f"WITH {MESSAGES_CTES} SELECT partition_no, msg_offset, {ITEM_COLUMNS_SQL}, reason FROM judged"


def repair_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover items from messages rejected only because of integers formatted like '30.0'."""
    repaired_df = records.repair_whole_numbers(_messages(spark, data_dir), EMPLOYEES)
    return repaired_df.select(*_POSITION, "item.*")


REPAIR_REJECTED_MESSAGES_SQL = f"""
WITH {MESSAGES_CTES},
repaired AS (
    SELECT {STRIP_ZERO_FRACTIONS}
    FROM message_texts ANTI JOIN valid_messages USING (partition_no, msg_offset)
)
SELECT partition_no, msg_offset, {ITEM_COLUMNS_SQL} FROM (SELECT {PARSED_ITEM} FROM repaired) WHERE {IS_VALID}
"""


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "topic_messages").select(*_POSITION, "value")


def _read_message_fields(
    spark: SparkSession, data_dir: str, names: list[str]
) -> DataFrame:
    parsed_df = parse_objects(_messages(spark, data_dir), names, EMPLOYEES.columns)
    return records.flatten_record(parsed_df, "record", _POSITION)
