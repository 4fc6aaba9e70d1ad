"""Stage 2: exactly-once file publishing. All files are synthetic."""

import json
from types import SimpleNamespace

import pytest

from rowferry.audits.deliveries import delivery_summary
from rowferry.sinks.keyed_table import KeyedTable
from rowferry.sources.landing import LandingZone
from rowferry.sources.topic import (
    FILE_ENVELOPE,
    POSITIONED_ENVELOPE,
    MessageLog,
    with_positions,
)
from rowferry.streaming.publisher import PollReport, Publisher, size_limit
from tests.support import (
    Crash,
    assert_rows,
    crash,
    step_name,
    collect_tuples,
    write_files,
)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def log(spark, tmp_path):
    return MessageLog(spark, str(tmp_path / "log"), FILE_ENVELOPE)


@pytest.fixture
def started(spark, tmp_path, landing, log):
    """Return a factory that creates a new publisher from persisted state only."""
    zone = LandingZone(spark, str(landing))
    return lambda **options: Publisher(zone, log, str(tmp_path / "state"), **options)


def sent_ids(log):
    return sorted(json.loads(value)["id"] for *_, value in collect_tuples(log.read()))


def test_files_are_tracked_by_object_key_only(started, landing, log):
    write_files(
        landing, {"a.csv": b"id\n1\n", "empty.csv": b"", "latin.csv": b"id\n\xe9\n"}
    )
    assert started().poll() == [
        PollReport(1, files=3, skipped_files=1, delivered=1, failed=0)
    ]
    write_files(landing, {"a.csv": b"id\n2\n", "deep/a.csv": b"id\n1\n"})
    assert started().poll() == [
        PollReport(2, files=1, skipped_files=0, delivered=1, failed=0)
    ]
    assert started().poll() == []
    assert sent_ids(log) == ["1", "1"]


@pytest.mark.parametrize(
    "step", [(MessageLog, "publish"), (KeyedTable, "upsert")], ids=step_name
)
def test_interrupted_poll_recovers_without_loss_or_duplicates(
    started, landing, log, monkeypatch, step
):
    write_files(landing, {"a.csv": b"id\n1\n"})
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(*step, crash)
        started().poll()
    assert started().ledger().isEmpty()
    write_files(landing, {"b.csv": b"id\n2\n"})
    assert [report.files for report in started().poll()] == [1, 1]
    assert sent_ids(log) == ["1", "2"]


def test_file_is_retried_after_open_failure(started, landing, log, monkeypatch):
    write_files(landing, {"a.csv": b"id\n1\n"})
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(MessageLog, "publish", crash)
        started().poll()
    (landing / "a.csv").unlink()
    assert [report.skipped_files for report in started().poll()] == [1]
    write_files(landing, {"a.csv": b"id\n1\n"})
    started().poll()
    assert sent_ids(log) == ["1"]
    assert_rows(started().ledger().select("record_count", "problem"), [(1, None)])


@pytest.mark.parametrize("kind", ["log", "broker"])
def test_oversized_record_stays_pending_until_limit_is_raised(
    spark, tmp_path, landing, log, kind
):
    def make_publisher(rejection_rule=None):
        topic = log if kind == "log" else SimpleNamespace(publish=log.publish)
        return Publisher(
            LandingZone(spark, str(landing)),
            topic,
            str(tmp_path / "state"),
            rejection_rule,
        )

    write_files(landing, {"a.csv": b"id\n1\n" + b"2" * 50 + b"\n3\n" + b"4" * 20})
    [report] = make_publisher(size_limit(20)).poll()
    assert (report.delivered, report.failed, sent_ids(log)) == (2, 2, ["1", "3"])
    write_files(landing, {"b.csv": b"id\n5\n"})
    [report] = make_publisher(size_limit(40)).poll()
    assert (report.delivered, report.failed) == (2, 1)
    assert_rows(
        make_publisher().pending().select("object_key", "record_no"), [("a.csv", 2)]
    )
    assert [len(make_publisher().poll()), len(make_publisher().poll())] == [1, 0]
    assert sent_ids(log) == ["1", "2" * 50, "3", "4" * 20, "5"]
    assert make_publisher().pending().isEmpty()


def test_removing_size_limit_after_crash_loses_no_records(
    started, landing, log, monkeypatch
):
    write_files(landing, {"a.csv": b"id\n1\n" + b"2" * 50})
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(MessageLog, "read_label", crash)
        started(refusals=size_limit(20)).poll()
    started().poll()
    assert sent_ids(log) == ["1", "2" * 50]


def test_offsets_are_contiguous_regardless_of_input_partitioning(spark, tmp_path):
    log = MessageLog(spark, str(tmp_path), POSITIONED_ENVELOPE)
    placeholder_exprs = (
        "timestamp_ntz '2024-01-01' AS last_modified",
        "binary('') AS value",
    )
    for start, num_partitions in ((0, 5), (20, 2)):
        ids_df = spark.range(start, start + 20).repartition(num_partitions)
        messages_df = ids_df.selectExpr(
            "'a.csv' AS object_key", "id AS record_no", *placeholder_exprs
        )
        log.publish(with_positions(messages_df, log, 3), f"from-{start}")
    positions_df = log.read().select("record_no", "partition_no", "msg_offset")
    assert_rows(positions_df, ((n, n % 3, n // 3) for n in range(40)))


def test_delivery_reports_cover_each_message_and_can_be_summarized(
    spark, tmp_path, landing
):
    zone = LandingZone(spark, str(landing))
    state_dir = str(tmp_path / "state")
    log = MessageLog(spark, str(tmp_path / "log"), POSITIONED_ENVELOPE)
    write_files(landing, {"a.csv": b"id\n1\n" + b"2" * 50, "b.csv": b"id\n3\n4\n5\n"})
    for rejection_rule in (size_limit(20), None):
        publisher = Publisher(
            zone, log, state_dir, rejection_rule, report_all=True, partitions=2
        )
        publisher.poll()
    expected = [
        ("a.csv", 2, 1, 0, 0, "larger than 20 bytes"),
        ("b.csv", 3, 0, 0, 0, None),
    ]
    assert_rows(delivery_summary(publisher.reports()), expected)
    expected_positions = [(None, None), (0, 0), (1, 0), (0, 1), (1, 1), (0, 2)]
    assert_rows(
        publisher.reports().select("partition_no", "msg_offset"), expected_positions
    )
