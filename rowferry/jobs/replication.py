"""Jobs that run multiple pipeline stages together."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.text import parse_value
from rowferry.functions.times import timestamp_ntz_literal
from rowferry.jobs.shared_sql import (
    AS_ITEM,
    AS_RECORD,
    FIELDS_SQL,
    FILES_CTES,
    IS_VALID,
    ITEM_COLUMNS_SQL,
    PARSED_ITEM,
    STRIP_ZERO_FRACTIONS,
    exported_sql,
)
from rowferry.jobs.snapshot import (
    EMPLOYEES,
    RUN_TIMES,
    SimulatedCrashError,
    create_scratch_target,
    restore_landing_zone,
    table,
    get_source_as_of,
)
from rowferry.operators.json_objects import parse_objects
from rowferry.plans.export import IncrementalExport
from rowferry.plans.replication import FileLoad, Replication
from rowferry.session import new_scratch_dir
from rowferry.sinks.object_store import UploadFolder, UploadZone
from rowferry.sinks.target import Target
from rowferry.sources.landing import LandingZone
from rowferry.sources.topic import FILE_ENVELOPE, MessageLog
from rowferry.spec import TableSpec
from rowferry.streaming.publisher import Publisher

# Columns added to the source to simulate schema evolution, one before each run after the first.
_GAINED = ("gender", "experience_years")


def replicate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate employees to an empty target via CSV files and JSON messages, in three runs.

    Returns the target, which holds one item per id, built from its earliest valid exported row.
    """
    source_df = table(spark, data_dir, "employee_data")
    target = create_scratch_target(spark)
    replication = _create_scratch_replication(spark, EMPLOYEES, target)
    for run_time in RUN_TIMES:
        replication.run(get_source_as_of(source_df, run_time), run_time)
    return target.read()


REPLICATE_TABLE_SQL = f"""
WITH {exported_sql(RUN_TIMES)}
SELECT {ITEM_COLUMNS_SQL} FROM (SELECT {AS_ITEM} FROM exported WHERE {IS_VALID})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp, {ITEM_COLUMNS_SQL}) = 1
"""


def replicate_other_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same pipeline for `orders`, configured only by its schema, cursor and composite key.

    Returns the target, which holds the earliest order per customer and priority.
    """
    orders_df = table(spark, data_dir, "orders")
    spec = TableSpec(
        "orders",
        orders_df.schema,
        keys=("o_custkey", "o_orderpriority"),
        cursor="o_orderdate",
    )
    target = create_scratch_target(spark, spec)
    replication = _create_scratch_replication(spark, spec, target)
    for run_time in (datetime(1997, 1, 1), datetime(1999, 1, 1)):
        replication.run(
            orders_df.filter(F.col(spec.cursor) < timestamp_ntz_literal(run_time)),
            run_time,
        )
    replication.run(orders_df)
    return target.read().select(*dict.fromkeys([*spec.keys, *spec.columns]))


REPLICATE_OTHER_TABLE_SQL = """
SELECT * FROM (
    SELECT o_custkey, coalesce(o_orderpriority, '') AS o_orderpriority, o_orderkey,
           coalesce(o_orderstatus, '') AS o_orderstatus, o_totalprice, o_orderdate
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate > '1970-01-01'
)
QUALIFY row_number() OVER (
    PARTITION BY o_custkey, o_orderpriority ORDER BY o_orderdate, o_orderkey) = 1
"""


def replicate_continuously(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages concurrently, as in production, until they have caught up.

    Returns the snapshot's target after upserting the earliest valid row for each source id.
    """
    target = create_scratch_target(spark, holding=table(spark, data_dir, "emp_details"))
    replication = _create_scratch_replication(spark, EMPLOYEES, target)
    source_df = table(spark, data_dir, "employee_data").drop("committed_at")
    with replication.start(lambda: source_df) as stages:
        stages.catch_up()
    return target.read()


REPLICATE_CONTINUOUSLY_SQL = f"""
WITH put AS (
    SELECT {ITEM_COLUMNS_SQL}
    FROM (SELECT {AS_ITEM} FROM employee_data WHERE {IS_VALID} AND timestamp > '1970-01-01')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp, {ITEM_COLUMNS_SQL}) = 1
)
SELECT * FROM put UNION ALL SELECT * FROM emp_details ANTI JOIN put USING (id)
"""


def files_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV files into an empty target via JSON messages.

    Returns the target, which holds the first valid record per id, ordered by file modification
    time, file name and record number.
    """
    target = create_scratch_target(spark)
    FileLoad(
        restore_landing_zone(spark, data_dir),
        EMPLOYEES,
        target,
        new_scratch_dir(spark, "load"),
    ).run()
    return target.read()


FILES_TO_TABLE_SQL = f"""
WITH {FILES_CTES}
SELECT {ITEM_COLUMNS_SQL} FROM (SELECT {PARSED_ITEM} FROM file_records) WHERE {IS_VALID}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_modified, object_key, record_no) = 1
"""


def reload_repaired_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files, then repair and reload records rejected for numbers like '30.0'.

    Returns the items inserted by the repair. Existing items are never overwritten.
    """
    target = create_scratch_target(spark)
    zone = restore_landing_zone(spark, data_dir)
    load = FileLoad(zone, EMPLOYEES, target, new_scratch_dir(spark, "load"))
    load.run()
    before_repair_df = target.read()
    load.resend_repaired()
    load.consumer.drain(load.messages)
    return target.read().join(before_repair_df, "id", "left_anti")


RELOAD_REPAIRED_RECORDS_SQL = f"""
WITH {FILES_CTES},
loaded AS (SELECT id FROM (SELECT {PARSED_ITEM} FROM file_records) WHERE {IS_VALID}),
mended AS (SELECT {PARSED_ITEM} FROM (SELECT {STRIP_ZERO_FRACTIONS} FROM file_records))
SELECT {ITEM_COLUMNS_SQL} FROM mended ANTI JOIN loaded USING (id) WHERE {IS_VALID}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_modified, object_key, record_no) = 1
"""


def export_through_object_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate four exports to an object store without rename support.

    The first and third exports crash mid-upload, and the publisher polls after each export.
    Returns every message as typed columns, with its poll number and export name.
    """
    source_df = table(spark, data_dir, "employee_data")
    root = new_scratch_dir(spark, "object-store")
    poll_dfs = []
    for poll_no, run_time in enumerate((RUN_TIMES[0], *RUN_TIMES), start=1):
        store = (_FailingUploadStore if poll_no % 2 else UploadFolder)(
            spark, f"{root}/bucket"
        )
        export = IncrementalExport(spark, EMPLOYEES, store, f"{root}/export")
        with suppress(SimulatedCrashError):
            export.run(get_source_as_of(source_df, run_time), run_time)
        published_df = _poll_publisher(UploadZone(spark, store.path), root)
        poll_dfs.append(published_df.withColumn("poll_no", F.lit(poll_no)))
    record = F.col("record")
    export_name = F.substring_index("object_key", "/", 1).alias("export_name")
    typed_cols = (
        parse_value(record[f.name], f.dataType).alias(f.name) for f in EMPLOYEES.schema
    )
    messages_df = parse_objects(reduce(DataFrame.union, poll_dfs), EMPLOYEES.columns)
    return messages_df.select("poll_no", export_name, *typed_cols)


EXPORT_THROUGH_OBJECT_STORE_SQL = f"""
WITH {exported_sql(RUN_TIMES[::2])}
SELECT if(export_name LIKE '%_2024-04-11_%', 2, 4) AS poll_no, export_name, {FIELDS_SQL}
FROM (SELECT {AS_RECORD} FROM exported)
"""


def carry_new_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate three export and publish runs as undeclared columns are added to the source.

    Returns each message's run number, string fields, timestamp and `undeclared` keys.
    """
    source_df = table(spark, data_dir, "employee_data")
    root = new_scratch_dir(spark, "new-columns")
    declared_schema = source_df.select(*EMPLOYEES.columns).drop(*_GAINED).schema
    spec = replace(EMPLOYEES, schema=declared_schema, required=("age", "salary"))
    zone = LandingZone(spark, f"{root}/landing")
    run_dfs = []
    for run_no, run_time in enumerate(RUN_TIMES, start=1):
        export = IncrementalExport(
            spark, spec, zone.root, f"{root}/export", carry_undeclared=True
        )
        export.run(
            get_source_as_of(source_df, run_time).drop(*_GAINED[run_no - 1 :]), run_time
        )
        run_dfs.append(_poll_publisher(zone, root).withColumn("run_no", F.lit(run_no)))
    json_keys = F.json_object_keys(F.col("value").cast("string"))
    undeclared_keys = F.sort_array(F.array_except(json_keys, F.lit(list(spec.columns))))
    field_order = (*spec.columns, *_GAINED)
    return parse_objects(
        reduce(DataFrame.union, run_dfs), EMPLOYEES.columns, field_order
    ).select(
        "run_no",
        *(f"record.{name}" for name in EMPLOYEES.item_columns),
        parse_value(F.col("record.timestamp"), spec.type_of("timestamp")).alias(
            "timestamp"
        ),
        F.array_join(undeclared_keys, ",").alias("undeclared"),
    )


_FIRST_RUN_WITH = dict.fromkeys(EMPLOYEES.item_columns, 1) | {
    _GAINED[0]: 2,
    _GAINED[1]: 3,
}
_CARRIED_TEXTS_SQL = ", ".join(
    f"if(run_no >= {first_run_no}, coalesce({name}::VARCHAR, ''), NULL) AS {name}"
    for name, first_run_no in _FIRST_RUN_WITH.items()
)
CARRY_NEW_SOURCE_COLUMNS_SQL = f"""
WITH {exported_sql(RUN_TIMES)}
SELECT list_position({[f"{time:%Y-%m-%d}" for time in RUN_TIMES]}, export_name[15:24]) AS run_no,
       {_CARRIED_TEXTS_SQL}, timestamp,
       ['', 'gender', 'experience_years,gender'][run_no] AS undeclared
FROM exported
"""


class _FailingUploadStore(UploadFolder):
    """Object store that simulates a crash after uploading the first half of each file."""

    def upload(self, files: DataFrame, source: str, target: str) -> None:
        truncated_df = files.withColumn("size_bytes", F.floor(F.col("size_bytes") / 2))
        super().upload(truncated_df, source, target)
        raise SimulatedCrashError(f"stopping on purpose while uploading to {target}")


def _poll_publisher(zone: LandingZone, root: str) -> DataFrame:
    """Start a publisher from its state under `root`, poll once, and return the new messages."""
    log = MessageLog(zone.spark, f"{root}/messages", FILE_ENVELOPE)
    previous_entry_count = len(log.entries())
    Publisher(zone, log, f"{root}/publisher").poll()
    return log.read(log.entries()[previous_entry_count:])


def _create_scratch_replication(
    spark: SparkSession, spec: TableSpec, target: Target
) -> Replication:
    root = new_scratch_dir(spark, "replication")
    return Replication.of(spark, spec, target, f"{root}/landing", f"{root}/state")
