"""Run checkpointed streaming queries, either once over the available data or indefinitely."""

from __future__ import annotations

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import lru_cache

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowferry.functions.times import format_interval
from rowferry.session import cached, default_settings, get_shuffle_partitions

logger = logging.getLogger(__name__)

# The trigger interval is the minimum time between micro-batches. None selects `availableNow`.
ZERO_INTERVAL = timedelta(0)

# State such as deduplication keys can outgrow the heap, so use RocksDB with changelog checkpoints.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted file system, the default manager may spawn several processes for every rename.
_MOUNTED_FS_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}
# Prevents queries that start concurrently from resetting each other's session settings.
_QUERY_START_LOCK = threading.Lock()
_MIN_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class Batch:
    """A micro-batch identifier that stays the same when the batch is replayed after a restart.

    Attributes:
        number: The 1-based batch number.
        label: Unique across all batches, including those of other streams or checkpoints.
    """

    number: int
    label: str


BatchWriter = Callable[[DataFrame, Batch], object]


def microbatch_sink(
    stream: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    interval: timedelta | None = ZERO_INTERVAL,
    output_mode: str = "update",
) -> StreamingQuery:
    """Cache each micro-batch and pass it to `write_batch`, which may read it multiple times."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = Batch(batch_id + 1, f"{query_id}-{batch_id + 1}")
        with cached(batch_df):
            # State is committed only if the whole batch is evaluated, which a writer might not do.
            row_count = batch_df.count()
            # Coalesce so that a small batch does not write one tiny file per state partition.
            write_batch(batch_df.coalesce(_task_count(row_count)), batch)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, checkpoint, interval)


def repartition_filtered(df: DataFrame, row_count: int, out_of: int) -> DataFrame:
    """Repartition a batch filtered from `out_of` to `row_count` rows if needed to avoid tiny files.

    Uses a shuffle rather than a coalesce, so that the filter keeps its full parallelism.
    """
    scan_tasks = min(_task_count(out_of), get_shuffle_partitions(df.sparkSession))
    return (
        df.repartition(_task_count(row_count))
        if 2 * _task_count(row_count) < scan_tasks
        else df
    )


def parquet_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    interval: timedelta | None = ZERO_INTERVAL,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics across restarts."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _start_query(stream.sparkSession, writer, checkpoint, interval)


def await_any(queries: Sequence[StreamingQuery]) -> None:
    """Block until one of the queries terminates, and raise its error if it failed."""
    while not any(query.awaitTermination(1) for query in queries):
        pass


class StreamJob(ABC):
    """A resumable streaming query that keeps its checkpoint and tables under `state_dir`."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self._checkpoint = f"{state_dir}/checkpoint"
        # Cache the plan, since building it can take longer than processing a small batch.
        self._transform_once = lru_cache(maxsize=1)(self.transform)

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Define the job's streaming transformations."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    def start(
        self, stream: DataFrame, interval: timedelta = ZERO_INTERVAL
    ) -> StreamingQuery:
        """Process new data as it arrives, until the returned query is stopped."""
        return self._run(stream, self.write, interval)

    def drain(self, stream: DataFrame) -> None:
        """Process all available data, then stop. Errors from `write` are re-raised unwrapped."""
        write_errors: list[Exception] = []

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            try:
                self.write(batch_df, batch)
            except Exception as write_error:
                write_errors.append(write_error)
                raise

        try:
            self._run(stream, write_batch, None).awaitTermination()
        except StreamingQueryException as query_error:
            if write_errors:
                raise write_errors[-1] from query_error
            raise

    def _run(
        self, stream: DataFrame, write_batch: BatchWriter, interval: timedelta | None
    ) -> StreamingQuery:
        transformed_df = self._transform_once(stream)
        return microbatch_sink(
            transformed_df, write_batch, self._checkpoint, interval, self.output_mode
        )


class PeriodicJob:
    """Runs a batch step periodically on Spark's processing-time trigger, starting immediately.

    The step appears as a streaming query, like the other stages. A failed run is retried on the
    next trigger, and the query fails only after `ATTEMPTS` consecutive failures.
    """

    ATTEMPTS = 3

    def __init__(
        self,
        spark: SparkSession,
        step: Callable[[], object],
        checkpoint: str,
        interval: timedelta,
    ) -> None:
        self._step = step
        self._turn = threading.Lock()
        self._stopped, self._failures = False, 0
        ticks = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        writer = ticks.writeStream.foreachBatch(
            lambda _batch_df, _batch_id: self._take_turn()
        )
        self.query = _start_query(spark, writer, checkpoint, interval)

    def run_now(self) -> None:
        """Run the step on demand, after waiting for any run in progress."""
        with self._turn:
            if not self._stopped:
                self._step()

    def stop(self) -> None:
        """Wait for any run in progress to finish, then stop the query."""
        with self._turn:
            self._stopped = True
        self.query.stop()

    def _take_turn(self) -> None:
        try:
            self.run_now()
        except Exception:
            self._failures += 1
            if self._failures >= self.ATTEMPTS:
                raise
            logger.exception("attempt %d of %d failed", self._failures, self.ATTEMPTS)
        else:
            self._failures = 0


def _task_count(row_count: int) -> int:
    return row_count // _MIN_ROWS_PER_TASK + 1


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: timedelta | None,
) -> StreamingQuery:
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(interval))
    settings = _STATE_STORE_SETTINGS | (
        _MOUNTED_FS_SETTINGS if checkpoint.startswith("file:") else {}
    )
    with _QUERY_START_LOCK, default_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint).start()
