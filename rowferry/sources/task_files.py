"""File access from Python tasks, where the Hadoop FileSystem API is unavailable."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A row representing a directory, a file or a file split.
Entry = dict[str, Any]

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BATCH_BYTES = 8 * 2**20
_ENTRY_BYTES = 2**10


def open_file_system(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", qualified_path, re.DOTALL
    ).groups("")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    file_system, base = fs.FileSystem.from_uri(uri)
    return file_system, base.rstrip("/")


def map_entries(
    entries: DataFrame, func: Callable[[Iterable[Entry]], Iterable[Entry]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's entries, buffering only a few megabytes of `content`."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for entry in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(entry)
            buffer_bytes += _ENTRY_BYTES + len(entry.get("content") or b"")
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return entries.mapInArrow(map_partition, output_schema)


def for_each_entry(
    entries: DataFrame, func: Callable[[Iterable[Entry]], Iterable[Entry]]
) -> None:
    """Eagerly run `func` for its side effects on the files. `func` must be idempotent."""
    map_entries(entries, func, "object_key string").write.format("noop").mode(
        "append"
    ).save()
