"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import csv
import io
import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rowferry.sources.topic import BROKER_ENVELOPE, MessageLog
from rowferry.spec import TableSpec

Schema = str | StructType

START = datetime(2024, 4, 1)

# A synthetic table with few enough columns to write its rows inline in tests.
STOCK = TableSpec(
    name="stock",
    schema=StructType(
        [
            StructField("id", LongType()),
            StructField("label", StringType()),
            StructField("amount", LongType()),
            StructField("changed", TimestampNTZType()),
        ]
    ),
    keys=("id",),
    cursor="changed",
    required=("amount",),
    store_cursor=False,
)


class Crash(Exception):
    """A simulated process crash."""


def crash(*_: object, **__: object) -> None:
    """Raise `Crash` to simulate the process dying before the patched step runs."""
    raise Crash


def step_name(step: tuple[type, str]) -> str:
    """Return a `Class.method` test ID for the step where the failure is injected."""
    return f"{step[0].__name__}.{step[1]}"


def at_minute(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after `START`."""
    return START + timedelta(minutes=minutes)


def arrow_table(rows: Iterable[Sequence[Any]], schema: Schema) -> pa.Table:
    """Build an Arrow table from tuples."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Schema
) -> DataFrame:
    """Build a DataFrame from tuples."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, struct), struct)


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple[Any, ...]]:
    """Return a table's rows as plain tuples."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_rows(
    table: DataFrame | pa.Table, expected: Iterable[tuple[Any, ...]]
) -> None:
    """Assert that the table has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(collect_tuples(table))
    expected_counts = Counter(expected)
    unexpected = list((actual_counts - expected_counts).items())[:5]
    missing = list((expected_counts - actual_counts).items())[:5]
    assert not (unexpected or missing), f"surplus: {unexpected}\nmissing: {missing}"


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    """Run DuckDB SQL on the tables of a snapshot."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()


def parse_csv_rows(content: bytes) -> list[list[str]] | None:
    """Parse CSV with the standard library, including the header. Return None for invalid UTF-8."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    return [row for row in csv.reader(io.StringIO(text)) if row]


def write_files(root: Path, files: dict[str, bytes]) -> None:
    """Write files under `root`, creating parent directories as needed."""
    for key, content in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(content)


def stock_message(
    key: object, label: str = "", amount: object = 1, changed: object = ""
) -> bytes:
    """Build a JSON message for the `STOCK` table in the publisher's format."""
    values = map(str, (key, label, amount, changed))
    return json.dumps(dict(zip(STOCK.columns, values, strict=True))).encode()


class TopicFeed:
    """A test producer that publishes one batch to a topic per call."""

    def __init__(self, spark: SparkSession, path: Path) -> None:
        self.log = MessageLog(spark, str(path), BROKER_ENVELOPE)
        self._sent = 0

    def send(self, *values: bytes | None) -> DataFrame:
        """Append messages timestamped one minute apart and return the topic as a stream."""
        return self.send_at(
            *((at_minute(self._sent + i), value) for i, value in enumerate(values))
        )

    def send_at(self, *messages: tuple[datetime, bytes | None]) -> DataFrame:
        """Append (timestamp, value) messages to a single partition whose offsets start at 0."""
        rows = [
            (timestamp, 0, offset, value)
            for offset, (timestamp, value) in enumerate(messages, self._sent)
        ]
        self._sent += len(rows)
        self.log.publish(
            make_df(self.log.spark, rows, self.log.schema), f"until-{self._sent}"
        )
        return self.log.stream()


@contextmanager
def per_stage(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with `metric` for each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    values = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield values
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # In a long session, Spark quickly evicts skipped stages from the status store.
    retained_stages = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    values += [
        getattr(status_store.lastStageAttempt(stage), metric)()
        for stage in retained_stages
    ]
