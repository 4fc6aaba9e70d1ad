"""End-to-end replication tests on synthetic data: crash recovery, data types and continuous mode."""

import math
import os
import time
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from rowferry.plans.export import IncrementalExport
from rowferry.plans.replication import FileLoad, Replication
from rowferry.sinks.keyed_table import KeyedTable
from rowferry.sources.landing import LandingZone
from rowferry.sources.topic import MessageLog
from rowferry.spec import TableSpec
from rowferry.streaming.consumer import Consumer, DedupStrategy
from rowferry.streaming.microbatch import PeriodicJob
from tests.support import (
    STOCK,
    Crash,
    assert_rows,
    at_minute,
    crash,
    make_df,
    step_name,
    write_files,
)

INITIAL_ROWS = [
    (1, "first", 1, at_minute(1)),
    (2, "invalid", None, at_minute(2)),
    (1, "second", 2, at_minute(3)),
]
INCREMENTAL_ROWS = [(2, None, 4, at_minute(4)), (1, "third", 5, at_minute(5))]
EXPECTED = [(1, "first", 1), (2, "", 4)]
SECOND = timedelta(seconds=1)


@pytest.fixture
def target(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "target"), STOCK.item_schema, STOCK.keys)


@pytest.fixture
def started(spark, tmp_path, target):
    """Return a factory that builds a new Replication from persisted state only."""
    return lambda: Replication.of(
        spark, STOCK, target, f"{tmp_path}/landing", f"{tmp_path}/state"
    )


@pytest.mark.parametrize(
    "step",
    [(IncrementalExport, "commit"), (MessageLog, "publish"), (Consumer, "write")],
    ids=step_name,
)
def test_recovers_from_crash_in_any_stage(spark, started, target, monkeypatch, step):
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(*step, crash)
        started().run(make_df(spark, INITIAL_ROWS, STOCK.schema), at_minute(10))
    started().run(
        make_df(spark, INITIAL_ROWS + INCREMENTAL_ROWS, STOCK.schema), at_minute(20)
    )
    assert_rows(target.read(), EXPECTED)


@pytest.mark.parametrize("cursor", ["changed_at", "day"])
def test_all_supported_types_round_trip(spark, tmp_path, cursor):
    # Column names deliberately collide with the stages' internal columns.
    schema = StructType.fromDDL(
        "item string, record smallint, value double, reason float, `net price` decimal(38,10),"
        " object_key boolean, day date, changed_at timestamp, last_modified timestamp_ntz"
    )
    # Both instants are 01:30 in the session time zone (DST overlap).
    dst_time, standard_time = (
        datetime(2024, 11, 3, hour, 30, 0, 1, UTC) for hour in (5, 6)
    )
    large_decimal = Decimal("-" + "9" * 27 + ".5")
    in_dst_gap = datetime(2024, 3, 10, 2, 30)
    rows = [
        (
            " a\r\n",
            -1,
            0.1 + 0.2,
            0.5,
            large_decimal,
            True,
            date(2024, 2, 29),
            dst_time,
            in_dst_gap,
        ),
        (
            "",
            2,
            -math.inf,
            math.inf,
            Decimal("1e-10"),
            False,
            date.max,
            standard_time,
            datetime.min,
        ),
        ("b", 3, None, None, None, None, date.max, standard_time, None),
    ]
    stale_row = (
        "b",
        3,
        1.0,
        1.0,
        Decimal(1),
        True,
        date(2024, 1, 1),
        dst_time,
        in_dst_gap,
    )
    spec = TableSpec("mixed", schema, keys=("item", "record"), cursor=cursor)
    target = KeyedTable(spark, f"{tmp_path}/target", schema, spec.keys)
    zone = LandingZone(spark, f"{tmp_path}/landing")
    export = IncrementalExport(spark, spec, zone.root, f"{tmp_path}/export")
    load = FileLoad(
        zone, spec, target, f"{tmp_path}/load", keep=DedupStrategy.LATEST_CHANGE
    )
    for source_rows in ([stale_row, rows[0]], [stale_row, *rows]):
        Replication(export, load).run(make_df(spark, source_rows, schema))
    assert_rows(target.read(), rows)
    assert_rows(export.exports().drop("export_name"), [stale_row, *rows])


def test_continuous_replication_picks_up_new_rows(spark, started, target):
    source_versions = [make_df(spark, INITIAL_ROWS, STOCK.schema)]
    with started().start(lambda: source_versions[-1]) as stages:
        stages.catch_up()
    assert_rows(target.read(), EXPECTED[:1])
    with started().start(lambda: source_versions[-1], SECOND, SECOND):
        source_versions.append(
            make_df(spark, INITIAL_ROWS + INCREMENTAL_ROWS, STOCK.schema)
        )
        deadline = time.monotonic() + 120
        while target.read().count() < len(EXPECTED) and time.monotonic() < deadline:
            time.sleep(1)
    assert_rows(target.read(), EXPECTED)
    assert not spark.streams.active


def test_wait_raises_and_all_stages_stop_only_after_retries_are_exhausted(
    spark, started
):
    outcomes = [
        Crash,
        Crash,
        make_df(spark, [], STOCK.schema),
        *[Crash] * PeriodicJob.ATTEMPTS,
    ]
    read_source = Mock(side_effect=outcomes)
    stages = started().start(read_source, export_interval=SECOND / 5)
    with pytest.raises(StreamingQueryException, match="Crash"), stages:
        stages.wait()
    assert read_source.call_count == len(outcomes)
    assert not spark.streams.active


def test_file_backlog_is_loaded_in_batches_oldest_first(spark, tmp_path, target):
    landing_dir = tmp_path / "landing"
    row_counts = {"z": 1, "y": 1, "x": 50, "a": 1}
    for mtime, (label, row_count) in enumerate(row_counts.items()):
        records = "".join(f"{key},{label},1\n" for key in range(row_count))
        write_files(
            landing_dir, {f"{label}.csv": f"id,label,amount\n{records}".encode()}
        )
        os.utime(landing_dir / f"{label}.csv", (mtime, mtime))
    load = FileLoad(
        LandingZone(spark, str(landing_dir)),
        STOCK,
        target,
        str(tmp_path),
        poll_bytes=40,
    )
    load.run()
    load.run()
    assert_rows(
        load.consumer.audit().select("batch_no", "received"), [(1, 2), (2, 50), (3, 1)]
    )
    assert_rows(target.read(), [(0, "z", 1), *((key, "x", 1) for key in range(1, 50))])
