"""A table with one row per key, for clusters that have plain Parquet and no `MERGE`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from rowferry.sinks.batch_table import BATCH_COLUMN, BatchTable

# Recommended `compact_after` for a state table that its writer reads before every batch.
STATE_BATCHES = 64

_TOMBSTONE_COLUMN = "stored_deletion"
# Sorts after every other label, so a snapshot follows the batch with the same sequence number.
_SNAPSHOT = "~snapshot"
_MAX_PUSHDOWN_KEYS = 1000


class KeyedTable:
    """A merge-on-read table: writes append change batches, reads return the latest row per key.

    Writes are atomic, and their cost depends on the batch size rather than the table size. Call
    `compact` periodically to keep reads cheap, or set `compact_after` to compact automatically
    once the table has that many live batches. Keys are compared with null-safe equality.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int | None = None,
    ) -> None:
        self.keys = list(keys)
        self._compact_after = compact_after
        self._columns = schema.fieldNames()
        storage_schema = StructType(
            [*schema, StructField(_TOMBSTONE_COLUMN, BooleanType())]
        )
        self._batches = BatchTable(spark, path, storage_schema)

    def upsert(self, df: DataFrame, label: str) -> int:
        """Insert or fully replace rows by key and return the number of rows written.

        Keys must be unique in `df`. The write is skipped if `label` has already been applied.
        """
        return self.merge(df, label, delete_if=F.lit(False))

    def merge(self, changes_df: DataFrame, label: str, delete_if: Column) -> int:
        """Like `upsert`, but rows matching `delete_if` delete their key instead."""
        flagged_df = changes_df.withColumn(
            _TOMBSTONE_COLUMN, delete_if.eqNullSafe(True)
        )
        count = self._batches.append(flagged_df, label)
        if self._compact_after and len(self._live_entries()) >= self._compact_after:
            self.compact()
        return count

    def has_applied(self, label: str) -> bool:
        """Return whether a batch has been committed under `label`."""
        return self._batches.find(label) is not None

    def read(self) -> DataFrame:
        """Return the current rows. Later writes are not visible in the result."""
        return self._current(None)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in `keys_df`, which is evaluated twice.

        Small key sets are also pushed down to the scan to skip the rest of the sorted snapshot.
        """
        matched_df = self._current(keys_df.select(*self.keys).distinct())
        leading_key = self.keys[0]
        if not isinstance(
            matched_df.schema[leading_key].dataType, (IntegralType, StringType)
        ):
            return matched_df
        values = [
            value
            for (value,) in keys_df.select(leading_key)
            .distinct()
            .take(_MAX_PUSHDOWN_KEYS + 1)
        ]
        if len(values) > _MAX_PUSHDOWN_KEYS or None in values:
            return matched_df
        return matched_df.filter(F.col(leading_key).isin(values))

    def compact(self) -> None:
        """Compact the live batches into one snapshot. Safe to run concurrently with the writer."""
        live_entries = self._live_entries()
        if len(live_entries) > 1:
            snapshot_df = self._current(None, live_entries).withColumn(
                _TOMBSTONE_COLUMN, F.lit(False)
            )
            last_number = self._batches.number_of(live_entries[-1])
            self._batches.append(
                snapshot_df.orderBy(self.keys),
                _SNAPSHOT,
                keep_empty=True,
                number=last_number,
            )

    def superseded(self) -> list[str]:
        """Return the folders that reads no longer need, for a retention job to remove."""
        live_entries = set(self._live_entries())
        stale_entries = (
            entry for entry in self._batches.entries() if entry < min(live_entries)
        )
        return [self._batches.folder.child(entry) for entry in stale_entries]

    def _live_entries(self) -> list[str]:
        entries = []
        for entry in self._batches.backwards():
            entries.append(entry)
            if self._batches.label_of(entry) == _SNAPSHOT:
                break
        return entries[::-1]

    def _current(
        self, keys_df: DataFrame | None, entries: list[str] | None = None
    ) -> DataFrame:
        """Merge later batches into the oldest, which holds most rows and is never re-aggregated."""
        entries = self._live_entries() if entries is None else entries
        base_df, changes_df = self._batches.read(
            entries[:1]
        ), self._batches.read_with_batch(entries[1:])
        if keys_df is not None:
            base_df, changes_df = (
                self._join(df, keys_df, "left_semi") for df in (base_df, changes_df)
            )
        if len(entries) > 2:
            latest_row = F.max_by(F.struct(*base_df.columns), BATCH_COLUMN).alias(
                "_newest"
            )
            changes_df = (
                changes_df.groupBy(*self.keys).agg(latest_row).select("_newest.*")
            )
        if len(entries) > 1:
            base_df = self._join(base_df, changes_df, "left_anti").unionByName(
                changes_df.drop(BATCH_COLUMN)
            )
        return base_df.filter(~F.col(_TOMBSTONE_COLUMN)).select(*self._columns)

    def _join(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        right_keys_df = right_df.select(
            *(F.col(key).alias(f"_other_{key}") for key in self.keys)
        )
        key_conditions = [
            F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in self.keys
        ]
        return left_df.join(right_keys_df, key_conditions, how)
