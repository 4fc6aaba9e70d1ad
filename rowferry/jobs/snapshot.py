"""Helpers for reading and replaying a snapshot of the replication pipeline.

A snapshot is a directory with one Parquet table, `<name>.parquet`, per pipeline step:

    employee_data      the source; one row per write, visible from `committed_at`
    landing_objects    the landing zone: `object_key, last_modified, content`
    processed_files    the publisher's ledger: `object_key, processed_at`
    topic_messages     the topic: `partition_no, msg_offset, appended_at, value`
    delivery_reports   the publisher's delivery report for each send
    emp_details        the target, one item per `id`
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rowferry.functions.times import timestamp_ntz_literal
from rowferry.operators.csv_records import filter_csv_files
from rowferry.session import new_scratch_dir
from rowferry.sinks.batch_table import BatchTable
from rowferry.sinks.keyed_table import KeyedTable
from rowferry.sources.csv_blocks import blocks_from_objects
from rowferry.sources.landing import RestoredLandingZone
from rowferry.spec import TableSpec

EMPLOYEES = TableSpec(
    name="employee_data",
    schema=StructType(
        [
            StructField("id", LongType()),
            StructField("name", StringType()),
            StructField("age", LongType()),
            StructField("gender", StringType()),
            StructField("department", StringType()),
            StructField("position", StringType()),
            StructField("salary", LongType()),
            StructField("joining_date", DateType()),
            StructField("experience_years", LongType()),
            StructField("timestamp", TimestampNTZType()),
        ]
    ),
    keys=("id",),
    cursor="timestamp",
    required=("age", "salary", "experience_years"),
    store_cursor=False,
    missing_date="None",
)

# Columns tracked in an employee's change history.
TRACKED_COLUMNS = ("department", "position", "salary")

# Export run times and batch boundaries for jobs that replay the snapshot's month of data.
RUN_TIMES = (datetime(2024, 4, 11, 12), datetime(2024, 4, 22, 12), datetime(2024, 5, 1))
BATCH_BOUNDARIES = (datetime(2024, 4, 11), datetime(2024, 4, 21))
MID_MONTH = datetime(2024, 4, 15)


class SimulatedCrashError(Exception):
    """Raised to simulate a stage crashing at the point where recovery is hardest."""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the snapshot's tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_source_as_of(source_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the source rows committed at or before `as_of`."""
    return source_df.filter(F.col("committed_at") <= timestamp_ntz_literal(as_of)).drop(
        "committed_at"
    )


def split_by_time(
    df: DataFrame, time_col: str, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split `df` into `len(boundaries) + 1` time ranges, each with an inclusive lower bound."""
    predicates = [
        F.lit(True),
        *(F.col(time_col) >= timestamp_ntz_literal(ts) for ts in boundaries),
        F.lit(False),
    ]
    return [
        df.filter(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise(predicates)
    ]


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    restart_times: Sequence[datetime] = (),
    name: str = "topic_messages",
    time_col: str = "appended_at",
) -> Iterator[DataFrame]:
    """Replay a table incrementally, yielding one streaming DataFrame per job session.

    Each stream contains the rows before the next of `restart_times`, and the last contains all
    rows. Without restart times, the table is streamed directly from the snapshot.
    """
    df = table(spark, data_dir, name)
    if not restart_times:
        # A glob pattern allows the path to be either a single file or a directory.
        yield spark.readStream.schema(df.schema).parquet(
            f"{data_dir}/{{{name}.parquet}}"
        )
        return
    log = BatchTable(spark, new_scratch_dir(spark, name), df.schema)
    for batch_no, batch_df in enumerate(
        split_by_time(df, time_col, restart_times), start=1
    ):
        log.append(batch_df, f"part-{batch_no}", keep_empty=True)
        yield log.stream()


def create_scratch_target(
    spark: SparkSession, spec: TableSpec = EMPLOYEES, holding: DataFrame | None = None
) -> KeyedTable:
    """Create a scratch target table, optionally seeded with the items in `holding`."""
    target = KeyedTable(
        spark, new_scratch_dir(spark, "target"), spec.item_schema, spec.keys
    )
    if holding is not None:
        target.upsert(holding, "initial")
    return target


def restore_landing_zone(spark: SparkSession, data_dir: str) -> RestoredLandingZone:
    """Restore the snapshot's landed objects to a scratch directory tree."""
    objects_df = table(spark, data_dir, "landing_objects")
    zone = RestoredLandingZone(objects_df, new_scratch_dir(spark, "landing"))
    zone.restore()
    return zone


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's CSV files."""
    return filter_csv_files(table(spark, data_dir, "landing_objects"))


def read_landed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the snapshot's CSV files into blocks without restoring them to disk."""
    return blocks_from_objects(read_landed_files(spark, data_dir))
