"""Jobs that load or repair a target directly, bypassing the file and message stages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.jobs.shared_sql import AS_ITEM, IS_VALID, ITEM_COLUMNS_SQL
from rowferry.jobs.snapshot import (
    BATCH_BOUNDARIES,
    EMPLOYEES,
    split_by_time,
    create_scratch_target,
    table,
)
from rowferry.plans.direct_load import DirectLoad
from rowferry.session import get_parallelism, new_scratch_dir
from rowferry.sinks.key_value import (
    KeyValueStore,
    RecordingClient,
    read_recorded_attributes,
)
from rowferry.sinks.keyed_table import KeyedTable
from rowferry.storage import Folder

_VALID_ITEMS_SQL = f"(SELECT {AS_ITEM} FROM employee_data WHERE {IS_VALID})"


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source into a copy of the snapshot's target in three batches by commit time.

    Returns the target, with each item fully replaced by its id's last committed valid row.
    """
    loader, target = _create_load_with_seeded_target(spark, data_dir)
    batches = split_by_time(
        table(spark, data_dir, "employee_data"), "committed_at", BATCH_BOUNDARIES
    )
    for batch_no, batch_df in enumerate(batches, start=1):
        loader.upsert(batch_df, newest_by="committed_at", label=f"batch-{batch_no}")
    return target.read()


KEYED_UPSERT_SQL = f"""
WITH put AS (
    SELECT {ITEM_COLUMNS_SQL} FROM {_VALID_ITEMS_SQL}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY committed_at DESC, {ITEM_COLUMNS_SQL}) = 1
)
SELECT * FROM put UNION ALL SELECT * FROM emp_details ANTI JOIN put USING (id)
"""


def backfill_missing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the earliest valid row of each id missing from the target; return the new items."""
    loader, target = _create_load_with_seeded_target(spark, data_dir)
    return target.lookup(
        loader.backfill(table(spark, data_dir, "employee_data"), "backfill")
    )


BACKFILL_MISSING_ITEMS_SQL = f"""
SELECT {ITEM_COLUMNS_SQL} FROM {_VALID_ITEMS_SQL} ANTI JOIN emp_details USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp NULLS LAST, {ITEM_COLUMNS_SQL}) = 1
"""


def sync_target_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the target to match the source; return the applied inserts, updates and deletes."""
    loader, _ = _create_load_with_seeded_target(spark, data_dir)
    return loader.sync(table(spark, data_dir, "employee_data"), "sync")


SYNC_TARGET_TO_SOURCE_SQL = f"""
WITH wanted AS (
    SELECT {ITEM_COLUMNS_SQL} FROM {_VALID_ITEMS_SQL}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC NULLS LAST, {ITEM_COLUMNS_SQL}) = 1
)
SELECT if(id IN (SELECT id FROM emp_details), 'update', 'insert') AS action, *
FROM (SELECT * FROM wanted EXCEPT SELECT * FROM emp_details)
UNION ALL SELECT 'delete', * FROM emp_details ANTI JOIN employee_data USING (id)
"""


def key_value_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run writing the target to a key-value store; return each attribute that was sent."""
    recording_dir = Folder(spark, new_scratch_dir(spark, "puts")).path
    store = KeyValueStore(
        partial(RecordingClient, recording_dir), connections=get_parallelism(spark)
    )
    store.upsert(table(spark, data_dir, "emp_details"))
    key = F.col("key_text").cast("bigint").alias("id")
    return read_recorded_attributes(spark, recording_dir, "id").select(
        key, "attribute", "kind", "value_text"
    )


KEY_VALUE_PUT_SQL = f"""
SELECT id, attribute,
       CASE WHEN value_text IS NULL THEN 'null'
            WHEN attribute IN {tuple(EMPLOYEES.mandatory)} THEN 'number' ELSE 'string' END AS kind,
       value_text
FROM (SELECT id, unnest({EMPLOYEES.item_columns}) AS attribute,
             unnest([{", ".join(f"{name}::VARCHAR" for name in EMPLOYEES.item_columns)}])
                 AS value_text
      FROM emp_details)
"""


def _create_load_with_seeded_target(
    spark: SparkSession, data_dir: str
) -> tuple[DirectLoad, KeyedTable]:
    target = create_scratch_target(spark, holding=table(spark, data_dir, "emp_details"))
    return DirectLoad(spark, EMPLOYEES, target, new_scratch_dir(spark, "load")), target
