"""Test the database, broker and store connector behavior that needs no running server."""

import json
from datetime import UTC, datetime
from decimal import Decimal
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException, UnsupportedOperationException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader
from rowferry.sinks.catalog_table import CatalogTable
from rowferry.sinks.key_value import (
    DynamoDbClient,
    KeyValueStore,
    RecordingClient,
    read_recorded_attributes,
)
from rowferry.sources.kafka import KafkaTopic
from rowferry.sources.topic import BROKER_ENVELOPE, to_keyed_messages
from rowferry.streaming.microbatch import parquet_sink
from tests.support import (
    STOCK,
    TopicFeed,
    assert_rows,
    at_minute,
    make_df,
    collect_tuples,
)

SPLIT_COLUMNS = ["id", "changed"]
# Synthetic skewed data: half the rows share one id, and some have a null id or timestamp.
STORED_ROWS = [
    (key, label, i, at_minute(i / 7) if i % 11 else None)
    for i, (key, label) in enumerate(
        [(7, None), (7, ""), (None, " é😀 "), (2**40, "x")] * 50
    )
]


@pytest.fixture(scope="module")
def database(spark):
    """Create an embedded Derby database, which needs no server, and return its JDBC URL."""
    null_log_property = (
        "derby.stream.error.method",
        "java.io.OutputStream.nullOutputStream",
    )
    spark._jvm.System.setProperty(*null_log_property)
    make_df(spark, STORED_ROWS, STOCK.schema).write.jdbc(
        "jdbc:derby:memory:stock;create=true", "stock"
    )
    return "jdbc:derby:memory:stock"


def test_kafka_reads_from_earliest_offsets_into_broker_envelope(spark, monkeypatch):
    record = datetime(2024, 4, 1, tzinfo=UTC), 3, 9, b"{}"
    schema = "timestamp timestamp, partition int, offset bigint, value binary"
    mock_load = Mock(return_value=make_df(spark, [record], schema))
    monkeypatch.setattr(DataStreamReader, "load", mock_load)
    messages_df = KafkaTopic(spark, "broker:9092", "rows").stream()
    expected_options = {
        "format": "kafka",
        "subscribe": "rows",
        "startingOffsets": "earliest",
    }
    assert expected_options.items() <= mock_load.call_args.kwargs.items()
    assert messages_df.columns == [*BROKER_ENVELOPE.fieldNames(), "value"]
    assert_rows(messages_df, [(datetime(2024, 4, 1), 3, 9, b"{}")])


def test_kafka_publishes_only_key_and_value_with_acks_all(spark, monkeypatch, tmp_path):
    calls, path = [], str(tmp_path / "sent")

    def fake_save(writer, **options):
        calls.append(options)
        writer.parquet(path)

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    messages_df = to_keyed_messages(
        make_df(spark, STORED_ROWS[:1], STOCK.schema), ["id", "label"], "id", 4
    )
    assert KafkaTopic(spark, "broker:9092", "rows").publish(messages_df, "one") == 1
    assert {"format": "kafka", "topic": "rows", "kafka.acks": "all"}.items() <= calls[
        0
    ].items()
    [(key, value)] = collect_tuples(spark.read.parquet(path))
    assert (key, json.loads(value)) == (b"7", {"id": "7", "label": None})


@pytest.mark.parametrize(
    ("starting", "offsets"), [("earliest", [0, 1, 2]), ("latest", [1, 2])]
)
def test_restarted_subscriber_resumes_from_saved_offsets(
    spark, tmp_path, starting, offsets
):
    feed = TopicFeed(spark, tmp_path / "log")
    path = str(tmp_path / "received")
    for _ in range(3):
        feed.send(b"{}")
        stream = feed.log.subscribe(str(tmp_path / "state"), starting)
        parquet_sink(
            stream, path, str(tmp_path / "checkpoint"), None
        ).awaitTermination()
    assert_rows(
        spark.read.parquet(path).select("msg_offset"), [(offset,) for offset in offsets]
    )


def make_throttled_client(output_dir):
    """Return a factory for recording clients that accept only the first item of each request."""

    class ThrottledClient(RecordingClient):
        def put_items(self, items):
            super().put_items(items[:1])
            return items[1:]

    return partial(ThrottledClient, output_dir.as_uri())


def test_upsert_retries_unprocessed_items_and_is_idempotent(spark, tmp_path):
    store = KeyValueStore(
        make_throttled_client(tmp_path), 2, request_size=3, attempts=3, first_pause=0
    )
    assert store.upsert(spark.range(20)) == store.upsert(spark.range(20)) == 20
    expected = [(str(key), "id", "number", str(key)) for key in range(20)]
    assert_rows(read_recorded_attributes(spark, str(tmp_path), "id"), expected)


def test_upsert_fails_when_retries_are_exhausted(spark, tmp_path):
    store = KeyValueStore(
        make_throttled_client(tmp_path), 1, request_size=3, attempts=2, first_pause=0
    )
    with pytest.raises(PythonException, match="refused 2 times"):
        store.upsert(spark.range(3))


def test_dynamodb_client_sends_typed_attributes_and_returns_unprocessed_items():
    item = {"id": 7, "pay": Decimal("1.50"), "name": "", "left": None, "active": True}
    attribute_values = [
        {"N": "7"},
        {"N": "1.50"},
        {"S": ""},
        {"NULL": True},
        {"BOOL": True},
    ]
    request = {
        "staff": [
            {"PutRequest": {"Item": dict(zip(item, attribute_values, strict=True))}}
        ]
    }
    service = Mock()
    service.batch_write_item.side_effect = [
        {"UnprocessedItems": request},
        {"UnprocessedItems": {}},
    ]
    client = DynamoDbClient("staff", service)
    assert [client.put_items([item]), client.put_items([item])] == [[item], []]
    service.batch_write_item.assert_called_with(RequestItems=request)


def test_dynamodb_client_returns_only_unprocessed_items_despite_number_normalization():
    def accept_first_twenty(RequestItems):
        unprocessed = json.loads(
            json.dumps(RequestItems["staff"][20:]).replace("1.50", "1.5")
        )
        return {"UnprocessedItems": {"staff": unprocessed} if unprocessed else {}}

    items = [{"id": key, "pay": Decimal("1.50")} for key in range(25)]
    client = DynamoDbClient("staff", Mock(batch_write_item=accept_first_twenty))
    assert client.put_items(items) == items[20:]
    assert client.put_items(items[20:]) == []


def test_merge_resolves_and_fails_only_on_unsupported_table_format(spark):
    items_df = make_df(spark, [(1, "bolt", 2)], STOCK.item_schema)
    items_df.write.saveAsTable("plain_stock")
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        CatalogTable("default.plain_stock", STOCK.keys).upsert(items_df)
