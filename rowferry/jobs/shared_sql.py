"""DuckDB common table expressions (CTEs) shared by the jobs' SQL queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from rowferry.jobs.snapshot import EMPLOYEES

ITEM_COLUMNS_SQL = ", ".join(EMPLOYEES.item_columns)
FIELDS_SQL = ", ".join(EMPLOYEES.columns)
TEXT_COLUMNS = ("name", "gender", "department", "position")
ARRIVAL_ORDER = "appended_at, partition_no, msg_offset"


def integer_sql(expr: str) -> str:
    """Return SQL that parses `expr` as a 64-bit integer, yielding null if it is invalid."""
    return f"if(regexp_full_match({expr}, ' *[+-]?[0-9]+ *'), TRY_CAST({expr} AS BIGINT), NULL)"


def date_sql(expr: str) -> str:
    """Return SQL that parses `expr` as a date, yielding null if it is invalid."""
    return rf"if(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d'), TRY_CAST({expr} AS DATE), NULL)"


def batch_no_sql(time_expr: str) -> str:
    """Return SQL that maps `time_expr` to its batch number."""
    return f"CASE WHEN {time_expr} < '2024-04-11' THEN 1 WHEN {time_expr} < '2024-04-21' THEN 2 ELSE 3 END"


def exported_sql(run_times: Sequence[datetime]) -> str:
    """Return the CTEs defining `exported`: each run's source rows, with their `export_name`."""
    ctes = ["upto_0 AS (SELECT '' AS export_name, * FROM employee_data WHERE false)"]
    ctes += [f"""upto_{i + 1} AS MATERIALIZED (
    SELECT * FROM upto_{i}
    UNION ALL
    SELECT 'employee_data_{run_time:%Y-%m-%d_%H-%M-%S}', * FROM employee_data
    WHERE committed_at <= '{run_time}'
      AND timestamp > (SELECT coalesce(max(timestamp), '1970-01-01') FROM upto_{i})
)""" for i, run_time in enumerate(run_times)]
    return ", ".join([*ctes, f"exported AS (SELECT * FROM upto_{len(run_times)})"])


# Select lists that convert a source row to its form after a CSV round trip, and to a target item.
_COALESCED_TEXT_COLUMNS = ", ".join(
    f"coalesce({name}, '') AS {name}" for name in TEXT_COLUMNS
)
AS_RECORD = f"* REPLACE ({_COALESCED_TEXT_COLUMNS})"
AS_ITEM = f"* REPLACE ({_COALESCED_TEXT_COLUMNS}, coalesce(joining_date::VARCHAR, 'None') AS joining_date)"
IS_VALID = " AND ".join(f"{name} IS NOT NULL" for name in EMPLOYEES.mandatory)

# Select list that parses a string record into a target item.
PARSED_ITEM = f"""* REPLACE (
    {", ".join(f"{integer_sql(name)} AS {name}" for name in EMPLOYEES.mandatory)},
    coalesce(({date_sql("joining_date")})::VARCHAR, 'None') AS joining_date)"""

# Select list that repairs integers formatted like '30.0' in a string record.
_REPAIRED_INTEGERS = (
    rf"regexp_replace({n}, '(\d)\.0+ *$', '\1') AS {n}" for n in EMPLOYEES.mandatory
)
STRIP_ZERO_FRACTIONS = f"* REPLACE ({', '.join(_REPAIRED_INTEGERS)})"

MESSAGES_CTES = f"""
payloads AS (SELECT *, try(decode(value)) AS payload FROM topic_messages),
objects AS (
    SELECT *, if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS doc FROM payloads
),
message_texts AS (
    SELECT *, {", ".join(f"json_extract_string(doc, '$.{n}') AS {n}" for n in EMPLOYEES.columns)}
    FROM objects
),
message_items AS (SELECT {PARSED_ITEM} FROM message_texts),
judged AS (
    SELECT *,
        CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
             WHEN doc IS NULL THEN 'not_json_object'
             {" ".join(f"WHEN {n} IS NULL THEN 'bad_{n}'" for n in EMPLOYEES.mandatory)}
        END AS reason,
        if(regexp_full_match(timestamp, '[0-9]{{4}}(-[0-9]{{2}}){{2}} ([01][0-9]|2[0-3])'
                                        || '(:[0-5][0-9]){{2}}([.][0-9]{{1,6}})?'),
           TRY_CAST(timestamp AS TIMESTAMP), NULL) AS changed_at
    FROM message_items
),
valid_messages AS (SELECT * FROM judged WHERE reason IS NULL),
first_messages AS (
    SELECT * FROM valid_messages
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {ARRIVAL_ORDER}) = 1
)"""

_CSV_FIELD = r'(?:"(?:[^"]|"")*"|[^,\r\n]*)'
_FIELDS_BY_HEADER = ", ".join(
    f"fields[len(header) + 1 - list_position(list_reverse(header), '{name}')] AS {name}"
    for name in EMPLOYEES.columns
)
FILES_CTES = rf"""
csv_files AS (
    SELECT *, regexp_replace(try(decode(content)), '^\x{{FEFF}}', '') AS text
    FROM landing_objects WHERE ends_with(object_key, '.csv')
),
file_lines AS (
    SELECT object_key, last_modified, list_filter(
        regexp_extract_all(text, '({_CSV_FIELD}(?:,{_CSV_FIELD})*)(?:\r?\n|$)', 1),
        lambda line: line <> '') AS lines
    FROM csv_files
),
file_rows AS MATERIALIZED (
    SELECT object_key, last_modified, record_no, list_transform(
        regexp_extract_all(line || ',', '({_CSV_FIELD}),', 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields
    FROM (SELECT object_key, last_modified, unnest(lines) AS line,
                 generate_subscripts(lines, 1) - 1 AS record_no
          FROM file_lines)
),
file_headers AS (
    SELECT object_key, last_modified, fields AS header FROM file_rows WHERE record_no = 0
),
file_records AS MATERIALIZED (
    SELECT object_key, last_modified, record_no, {_FIELDS_BY_HEADER},
           len(fields) - len(header) AS surplus, len(list_distinct(header)) AS field_count
    FROM file_rows JOIN file_headers USING (object_key, last_modified)
    WHERE record_no > 0
)"""
