"""Stage 3: which message wins, rejects, and stops. All messages are made up."""

import pytest
from pyspark.sql import functions as F

from rowferry.sinks.batch_table import BatchTable
from rowferry.sinks.keyed_table import KeyedTable
from rowferry.storage import Journal
from rowferry.streaming.consumer import (
    Consumer,
    InvalidMessageError,
    DedupStrategy,
    upsert_writer,
)
from rowferry.streaming.microbatch import repartition_filtered
from tests.support import (
    STOCK,
    Crash,
    TopicFeed,
    assert_rows,
    at_minute,
    crash,
    get_physical_plan,
    step_name,
    stock_message,
)


@pytest.fixture
def feed(spark, tmp_path):
    return TopicFeed(spark, tmp_path / "log")


@pytest.fixture
def target(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "target"), STOCK.item_schema, STOCK.keys)


@pytest.fixture
def started(spark, tmp_path, target):
    """Start a consumer from nothing but its stored state."""

    def start(write=None, **options):
        return Consumer(
            spark,
            STOCK,
            write or upsert_writer(target),
            str(tmp_path / "state"),
            **options,
        )

    return start


@pytest.mark.parametrize(
    ("keep", "winner", "writes"),
    [
        (DedupStrategy.FIRST_ARRIVAL, "first", [1, 0, 0]),
        (DedupStrategy.EARLIEST_CHANGE, "oldest", [1, 1, 0]),
        (DedupStrategy.LATEST_CHANGE, "newest", [1, 1, 0]),
    ],
)
def test_the_winner_does_not_depend_on_restarts(
    started, feed, target, keep, winner, writes
):
    batches = [
        [
            stock_message(7, "first", 1, at_minute(5)),
            stock_message("007", "second", 1, at_minute(6)),
        ],
        [
            stock_message(" 7", "newest", 1, at_minute(9)),
            stock_message("+7", "oldest", 1, at_minute(1)),
        ],
        [stock_message(7, "undated"), stock_message(7, "oldest", 1, at_minute(1))],
    ]
    for batch in batches:
        started(keep=keep).drain(feed.send(*batch))
    assert_rows(target.read(), [(7, winner, 1)])
    assert_rows(
        started().audit(), [(i, 2, n, 2 - n, 0) for i, n in enumerate(writes, start=1)]
    )


def test_an_invalid_message_claims_no_key_and_is_kept_unchanged(started, feed, target):
    invalid = {
        stock_message(1, "", "3.0"): "bad_amount",
        b"\xff": "not_json_object",
        None: "empty",
    }
    started().drain(feed.send(*invalid))
    started().drain(feed.send(stock_message(1, "good")))
    assert_rows(target.read(), [(1, "good", 1)])
    assert_rows(started().rejects().select("value", "reason"), invalid.items())


@pytest.mark.parametrize(
    "step",
    [(BatchTable, "append"), (KeyedTable, "upsert"), (Journal, "record")],
    ids=step_name,
)
def test_a_replayed_batch_loses_and_repeats_nothing(
    started, feed, target, monkeypatch, step
):
    stream = feed.send(stock_message(1, "first"), stock_message(1, "second"), b"junk")
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(*step, crash)
        started().drain(stream)
    started().drain(feed.send(stock_message(1, "third"), stock_message(2, "other")))
    assert_rows(target.read(), [(1, "first", 1), (2, "other", 1)])
    assert_rows(started().rejects().select("msg_offset"), [(2,)])
    assert_rows(started().audit(), [(1, 3, 1, 1, 1), (2, 2, 1, 1, 0)])


def test_keys_are_remembered_even_if_the_writer_reads_nothing(started, feed, target):
    started(write=lambda items, batch: None).drain(
        feed.send(stock_message(1), stock_message(2))
    )
    started().drain(feed.send(stock_message(2), stock_message(3)))
    assert_rows(target.read().select("id"), [(3,)])


@pytest.mark.parametrize("keep", DedupStrategy)
def test_each_message_is_read_once(started, feed, keep):
    query = started(keep=keep).start(
        feed.send(stock_message(1), stock_message(1), b"junk")
    )
    query.processAllAvailable()
    query.stop()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 3


def test_a_few_rejects_are_sifted_out_by_all_tasks_and_written_by_one(spark):
    batch = spark.range(300_000, numPartitions=3)
    rejects = repartition_filtered(
        batch.filter(F.col("id") % 30_000 == 0), 10, out_of=300_000
    )
    assert rejects.rdd.getNumPartitions() == 1
    assert "Coalesce" not in get_physical_plan(rejects)


def test_first_arrival_remembers_only_keys_and_needs_no_clock(
    spark, tmp_path, started, feed, target, monkeypatch
):
    for clock, label in [(2_000, "first"), (1_000, "second")]:
        for module in ("operators.dedup", "streaming.consumer"):
            monkeypatch.setattr(
                f"rowferry.{module}.batch_stamp", lambda now=clock: F.lit(now)
            )
        started().drain(feed.send(stock_message(1, label)))
    assert_rows(target.read(), [(1, "first", 1)])
    state = spark.read.load(str(tmp_path / "state" / "checkpoint"), "statestore")
    assert "label" not in state.schema.simpleString()


def test_a_strict_consumer_stays_stopped_at_the_first_invalid_message(
    started, feed, target
):
    started(strict=True).drain(feed.send(stock_message(1)))
    stream = feed.send(stock_message(2), stock_message(1, amount=""), b"junk")
    for _ in range(2):
        with pytest.raises(InvalidMessageError, match="msg_offset=2: bad_amount"):
            started(strict=True).drain(stream)
    assert_rows(target.read().select("id"), [(1,)])
    started().drain(stream)
    assert_rows(target.read().select("id"), [(1,), (2,)])
