"""Write items to an external key-value store in parallel from the executors."""

from __future__ import annotations

import json
import random
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.once import compute_once
from rowferry.sources.task_files import open_file_system

Item = dict[str, Any]


class KeyValueClient(Protocol):
    """A per-task connection to a key-value store."""

    def put_items(self, items: Sequence[Item]) -> Sequence[Item]:
        """Write each full item under its key and return the unprocessed items for retry."""

    def close(self) -> None:
        """Release the connection; all accepted puts must be durable by the time this returns."""


class PutRejectedError(RuntimeError):
    """Raised when items remain unprocessed after all retries."""


@dataclass(frozen=True)
class KeyValueStore:
    """A target that writes through a client supplied by the caller.

    Attributes:
        connect: Client factory, called once per task on the executors.
        connections: Number of concurrent write tasks; defaults to one per input partition.
        request_size: Maximum number of items per request.
        attempts: Maximum number of write attempts per item before the job fails.
        first_pause: Initial retry delay in seconds, for exponential backoff with jitter.
    """

    connect: Callable[[], KeyValueClient]
    connections: int | None = None
    request_size: int = 25
    attempts: int = 10
    first_pause: float = 0.05

    def upsert(self, df: DataFrame, label: str = "") -> int:
        """Write each row as one item and return the item count.

        Keys must be unique in `df`. Writes are then idempotent across task retries and restarts,
        so `label` is unused.
        """
        partitioned_df = (
            df if self.connections is None else df.repartition(self.connections)
        )
        counts_df = partitioned_df.mapInArrow(self._put_partition, "items bigint")
        return counts_df.agg(F.zeroifnull(F.sum("items"))).first()[0]

    def _put_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        client, count = self.connect(), 0
        try:
            for batch in batches:
                items = batch.to_pylist()
                for start in range(0, len(items), self.request_size):
                    self._put_all(client, items[start : start + self.request_size])
                count += len(items)
        finally:
            client.close()
        yield pa.record_batch({"items": [count]})

    def _put_all(self, client: KeyValueClient, items: Sequence[Item]) -> None:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(
                    self.first_pause * 2 ** (attempt - 1) * random.uniform(0.5, 1.5)
                )
            items = client.put_items(items)
            if not items:
                return
        raise PutRejectedError(f"{len(items)} items were refused {self.attempts} times")


def describe_attribute(value: Any) -> tuple[str, str | None]:
    """Return an attribute's type (`null`, `boolean`, `number` or `string`) and string value."""
    if value is None:
        return "null", None
    if isinstance(value, str):
        return "string", value
    if isinstance(value, bool):
        return "boolean", str(value).lower()
    return "number" if isinstance(value, (int, float, Decimal)) else "string", str(
        value
    )


class DynamoDbClient:
    """A DynamoDB `KeyValueClient` that uses the given boto3 client or builds one from `settings`.

    Unprocessed items are matched to the input on `keys`, or on all attributes if `keys` is empty.
    """

    def __init__(
        self, table: str, client: Any = None, keys: Sequence[str] = (), **settings: str
    ) -> None:
        if client is None:
            try:
                import boto3
            except ImportError as error:
                raise ImportError(
                    "DynamoDB targets need boto3 on the executors"
                ) from error
            client = boto3.client("dynamodb", **settings)
        self._table = table
        self._client = client
        self._keys = keys

    def put_items(self, items: Sequence[Item]) -> Sequence[Item]:
        requests = [
            {
                "PutRequest": {
                    "Item": {name: self._typed(value) for name, value in item.items()}
                }
            }
            for item in items
        ]
        response = self._client.batch_write_item(RequestItems={self._table: requests})
        unprocessed = response.get("UnprocessedItems", {}).get(self._table, ())
        unprocessed_keys = [self._identity(request) for request in unprocessed]
        request_keys = [self._identity(request) for request in requests]
        # An unmatched key raises here, so an unprocessed item is never treated as written.
        return [items[request_keys.index(key)] for key in unprocessed_keys]

    def close(self) -> None:
        self._client.close()

    def _identity(self, request: dict[str, Any]) -> dict[str, Any]:
        """Return a request's key, with numbers as `Decimal` because the store may reformat them."""
        item = request["PutRequest"]["Item"]
        key_names = self._keys or item
        return {
            n: Decimal(item[n]["N"]) if "N" in item[n] else item[n] for n in key_names
        }

    @staticmethod
    def _typed(value: Any) -> dict[str, Any]:
        match describe_attribute(value):
            case "null", _:
                return {"NULL": True}
            case "boolean", _:
                return {"BOOL": value}
            case "number", text:
                return {"N": text}
            case _, text:
                return {"S": text}


class RecordingClient:
    """A `KeyValueClient` for dry runs that writes items as JSON Lines to an existing folder."""

    def __init__(self, qualified_path: str) -> None:
        self._file_system, folder = open_file_system(qualified_path)
        name = f"{uuid.uuid4().hex}.json"
        # Keep the file hidden until it is closed, so a failed task's partial output is never read.
        self._unfinished = f"{folder}/_{name}"
        self._finished = f"{folder}/{name}"
        self._file = self._file_system.open_output_stream(
            self._unfinished, buffer_size=2**20
        )

    def put_items(self, items: Sequence[Item]) -> Sequence[Item]:
        for item in items:
            attributes = {
                name: describe_attribute(value) for name, value in item.items()
            }
            self._file.write(f"{json.dumps(attributes)}\n".encode())
        return []

    def close(self) -> None:
        self._file.close()
        self._file_system.move(self._unfinished, self._finished)


def read_recorded_attributes(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read dry-run output as `key_text, attribute, kind, value_text`, deduplicating the puts."""
    puts_df = spark.read.text(path).distinct()
    item = F.from_json("value", "map<string,array<string>>")
    items_df = puts_df.select(compute_once(item).alias("item"))
    attributes_df = items_df.withColumn("key_text", F.col("item")[key][1]).select(
        "key_text", F.explode("item").alias("attribute", "described")
    )
    typed_value = F.col("described")
    return attributes_df.select(
        "key_text",
        "attribute",
        typed_value[0].alias("kind"),
        typed_value[1].alias("value_text"),
    )
