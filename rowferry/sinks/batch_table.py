"""An append-only Parquet table with exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rowferry.operators.conform import conform_to_schema
from rowferry.storage import PAGE_COLUMN, EntryLog

# Partition column that identifies a row's batch. Its values sort in write order.
BATCH_COLUMN = "stored_batch"


class BatchTable(EntryLog):
    """A plain Parquet table with one partition folder per batch, readable by any engine."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, prefix=f"{BATCH_COLUMN}=")
        self.schema = schema
        self._partition_by = list(partition_by)
        self._stored = StructType(
            [
                *schema,
                *(StructField(n, StringType()) for n in (PAGE_COLUMN, BATCH_COLUMN)),
            ]
        )

    def append(
        self,
        df: DataFrame,
        label: str,
        *,
        keep_empty: bool = False,
        number: int | None = None,
    ) -> int:
        """Atomically append `df` as one batch and return the number of rows written.

        The write is skipped if a batch with this label already exists. An empty batch is committed
        only with `keep_empty`. `number` sets the batch's sequence number; by default it goes last.
        """
        entry = self.new_entry(label, number)
        if entry is None:
            return 0
        observation = Observation()
        observed_df = conform_to_schema(df, self.schema).observe(
            observation, F.count("*").alias("rows")
        )
        with self.folder.staging() as staging_path:
            observed_df.write.parquet(staging_path, partitionBy=self._partition_by)
            if observation.get["rows"] or keep_empty:
                self.folder.publish(staging_path, entry)
        return observation.get["rows"]

    def read(self, entries: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self.read_with_batch(entries).drop(BATCH_COLUMN)

    def read_label(self, label: str) -> DataFrame:
        """Return the rows appended under `label`."""
        entry = self.find(label)
        return self.read([] if entry is None else [entry])

    def read_with_batch(self, entries: Sequence[str] | None = None) -> DataFrame:
        """Like `read`, but include `BATCH_COLUMN`."""
        paths = (
            [self.folder.path] if entries is None else map(self.folder.child, entries)
        )
        reader = self.spark.read.schema(self._stored).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.schema.fieldNames(), BATCH_COLUMN)

    def stream(self) -> DataFrame:
        """Read the table as a stream, starting from the first batch."""
        stream_df = self.spark.readStream.schema(self._stored).parquet(self.folder.path)
        return stream_df.select(*self.schema.fieldNames())
