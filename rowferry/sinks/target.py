"""The interface for replication targets."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame


class Target(Protocol):
    """A sink that stores one item per key, such as a `KeyedTable` or a `KeyValueStore`."""

    def upsert(self, df: DataFrame, label: str) -> int:
        """Insert or fully replace rows by key and return the row count. Keys must be unique.

        After a restart, the same batch may be replayed with the same label.
        """
