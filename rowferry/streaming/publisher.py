"""Stage 2: publish each record of each newly landed CSV file as a JSON message."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.functions.times import as_local_time
from rowferry.operators.csv_records import blocks_to_messages, unprocessed_files
from rowferry.operators.timeline import Timeline, sum_before
from rowferry.session import cached, materialize
from rowferry.sinks.batch_table import BatchTable
from rowferry.sinks.keyed_table import STATE_BATCHES, KeyedTable
from rowferry.sources.file_pieces import UNREADABLE
from rowferry.sources.landing import LandingZone
from rowferry.sources.listing import LISTING
from rowferry.sources.topic import MessageLog, Topic, with_positions
from rowferry.streaming.microbatch import PeriodicJob

logger = logging.getLogger(__name__)

POLL_INTERVAL = timedelta(seconds=60)
# The `problem` value for a file that still has undelivered records.
PENDING = "pending"

# Adds an `error_text` column: why the topic rejects the message, or null if it is accepted.
RejectionPolicy = Callable[[DataFrame], DataFrame]

_LEDGER_SCHEMA = (
    "object_key string, processed_at timestamp_ntz, poll_no int, record_count bigint,"
    " problem string"
)
_REPORTS_SCHEMA = (
    "object_key string, record_no bigint, reported_at timestamp_ntz, partition_no bigint,"
    " msg_offset bigint, error_text string, poll_no int"
)


def size_limit(max_bytes: int) -> RejectionPolicy:
    """Return a policy that rejects oversized messages, which would otherwise fail a whole poll."""
    error = F.when(F.length("value") > max_bytes, f"larger than {max_bytes} bytes")
    return lambda messages_df: messages_df.withColumn("error_text", error)


@dataclass(frozen=True)
class PollReport:
    """Summary counts for one poll. See the ledger and delivery reports for details."""

    poll_no: int
    files: int
    skipped_files: int
    delivered: int
    failed: int


class Publisher:
    """Watches a landing zone and publishes every file once, across restarts.

    A poll first persists the list of new files, then delivers their messages, and only then adds
    the files to the ledger. An interrupted poll is replayed with the same list. The ledger is a
    table that is joined with the file listing, so no process holds all file names in memory.

    A file that is not UTF-8 is reported and marked as processed. A file that cannot be opened is
    reported and retried on the next poll. The same applies to a file with rejected records:
    later polls resend only those records, until all are delivered.

    Args:
        refusals: A policy that flags messages the topic currently rejects, such as `size_limit`.
        poll_bytes: If set, a larger backlog is split into several polls of about this size,
            oldest files first, so that a failure replays only one of them.
        report_all: Store a delivery report for every message, not only the rejected ones.
        partitions: If set, the number of topic partitions; each message is assigned a partition
            and an offset. The topic must then be a `MessageLog` with `POSITIONED_ENVELOPE`.
    """

    def __init__(
        self,
        zone: LandingZone,
        topic: Topic,
        state_dir: str,
        refusals: RejectionPolicy | None = None,
        poll_bytes: int | None = None,
        report_all: bool = False,
        partitions: int | None = None,
    ) -> None:
        spark = zone.spark
        self._zone = zone
        self._topic = topic
        self._state_dir = state_dir
        self._refusals = refusals
        self._poll_bytes = poll_bytes
        self._report_all = report_all
        self._partitions = partitions
        self._polls = BatchTable(
            spark, f"{state_dir}/polls", StructType.fromDDL(LISTING)
        )
        self._ledger = KeyedTable(
            spark,
            f"{state_dir}/ledger",
            StructType.fromDDL(_LEDGER_SCHEMA),
            ["object_key"],
            STATE_BATCHES,
        )
        self._reports = BatchTable(
            spark, f"{state_dir}/reports", StructType.fromDDL(_REPORTS_SCHEMA)
        )

    def import_ledger(self, processed_df: DataFrame, label: str = "imported") -> None:
        """Import `object_key, processed_at` for files that another publisher has processed."""
        null_columns = {
            name: F.lit(None) for name in ("poll_no", "record_count", "problem")
        }
        files_df = processed_df.groupBy("object_key").agg(
            F.max("processed_at").alias("processed_at")
        )
        self._ledger.upsert(files_df.withColumns(null_columns), label)

    def backlog(self) -> DataFrame:
        """List the files that the next poll would publish."""
        return unprocessed_files(
            self._zone.list_files(), self.ledger().filter(~_needs_retry())
        )

    def poll(self) -> list[PollReport]:
        """Resume any interrupted poll, then publish all new files. Return one report per poll."""
        return list(self.poll_stepwise())

    def poll_stepwise(self) -> Iterator[PollReport]:
        """Like `poll`, but run lazily and yield one report at a time."""
        last_poll = self._polls.newest()
        if last_poll and not self._ledger.has_applied(self._polls.label_of(last_poll)):
            yield self._publish(last_poll)
        for files_df in self._portions(self.backlog()):
            label = f"poll-{uuid.uuid4().hex}"
            if self._polls.append(files_df, label):
                yield self._publish(self._polls.find(label))

    def start(self, interval: timedelta = POLL_INTERVAL) -> PeriodicJob:
        """Poll every `interval` until the returned job is stopped."""
        return PeriodicJob(
            self._zone.spark, self.poll, f"{self._state_dir}/clock", interval
        )

    def ledger(self) -> DataFrame:
        """Return the tracked files: `object_key, processed_at, poll_no, record_count, problem`.

        `record_count` is the number of records delivered by the file's latest poll.
        """
        return self._ledger.read()

    def reports(self) -> DataFrame:
        """Return the delivery reports in the `rowferry.audits.deliveries` schema, plus `poll_no`.

        Successful deliveries include `partition_no` and `msg_offset` if the topic provides them.
        """
        return self._reports.read()

    def pending(self) -> DataFrame:
        """Return the latest delivery report for each undelivered record."""
        failures_df = self.reports().filter(F.col("error_text").isNotNull())
        rejected_df = failures_df.join(
            self.ledger().filter(_needs_retry()), "object_key", "left_semi"
        )
        latest_polls_df = rejected_df.groupBy("object_key").agg(
            F.max("poll_no").alias("poll_no")
        )
        return rejected_df.join(latest_polls_df, ["object_key", "poll_no"], "left_semi")

    def _portions(self, files_df: DataFrame) -> list[DataFrame]:
        if self._poll_bytes is None:
            return [files_df]
        timeline = Timeline([], ["last_modified", "object_key"])
        cumulative_df = timeline.scan(
            timeline.split(files_df), before=sum_before(F.col("size_bytes"))
        )
        chunk_id_expr = F.floor(F.col("before") / self._poll_bytes)
        chunked_df = materialize(cumulative_df.withColumn("portion", chunk_id_expr))
        chunk_ids = sorted(chunked_df.select("portion").distinct().collect())
        return [
            chunked_df.filter(F.col("portion") == chunk_id) for (chunk_id,) in chunk_ids
        ]

    def _publish(self, poll_entry: str) -> PollReport:
        poll_no = self._polls.number_of(poll_entry)
        label = self._polls.label_of(poll_entry)
        files_df = self._polls.read([poll_entry])
        observation = Observation()
        audit_columns = {
            "reported_at": as_local_time(F.current_timestamp()),
            "poll_no": F.lit(poll_no),
        }
        with self._sending(self._unsent(files_df), label) as (sent_df, all_accepted):
            missing_fields = (
                f for f in self._reports.schema if f.name not in sent_df.columns
            )
            null_columns = {
                f.name: F.lit(None).cast(f.dataType) for f in missing_fields
            }
            reports_df = sent_df.withColumns(null_columns | audit_columns)
            if self._report_all:
                self._reports.append(reports_df, label)
            elif not all_accepted:
                self._reports.append(reports_df.dropna(subset=["error_text"]), label)
            metrics = (
                F.count("*").alias("files"),
                F.count_if(F.col("problem") != PENDING).alias("skipped_files"),
                F.sum("record_count").alias("delivered"),
                F.sum("failed").alias("failed"),
            )
            outcomes_df = (
                self._outcomes(files_df, reports_df)
                .observe(observation, *metrics)
                .withColumns(audit_columns)
            )
            self._ledger.upsert(
                outcomes_df.withColumnRenamed("reported_at", "processed_at"), label
            )
        report = PollReport(poll_no, **observation.get)
        level = (
            logging.WARNING if report.skipped_files or report.failed else logging.INFO
        )
        logger.log(level, "%s", report)
        return report

    def _unsent(self, files_df: DataFrame) -> DataFrame:
        """Return the files' messages, keeping only the rejected ones for previously sent files."""
        if not self._reports.newest() or self.ledger().filter(_needs_retry()).isEmpty():
            return blocks_to_messages(self._zone.read_blocks(files_df))
        pending_df = materialize(self.pending())
        new_files_df, retry_files_df = (
            files_df.join(pending_df, "object_key", how)
            for how in ("left_anti", "left_semi")
        )
        retries_df = blocks_to_messages(
            self._zone.read_blocks(retry_files_df), only=pending_df
        )
        return blocks_to_messages(self._zone.read_blocks(new_files_df)).union(
            retries_df
        )

    @contextmanager
    def _sending(
        self, messages_df: DataFrame, label: str
    ) -> Iterator[tuple[DataFrame, bool]]:
        """Publish accepted messages; yield a row per attempt and whether all are known to succeed.

        The rows are cheap to re-read, since they come from either the message log or a cache.
        """
        topic = self._topic
        is_log = isinstance(topic, MessageLog)
        if is_log and not self._refusals and self._deliver(messages_df, label):
            yield topic.read_label(label), True
            return
        unchecked_df = messages_df.withColumn("error_text", F.lit(None).cast("string"))
        with cached(
            self._refusals(messages_df) if self._refusals else unchecked_df
        ) as attempts_df:
            self._deliver(attempts_df.filter(F.col("error_text").isNull()), label)
            if not is_log:
                yield attempts_df, not self._refusals
                return
            # The log is the source of truth: it may have accepted this poll before a restart,
            # under different limits.
            logged_df = topic.read_label(label)
            rejected_df = attempts_df.join(
                logged_df, ["object_key", "record_no"], "left_anti"
            )
            rejected_df = rejected_df.fillna("refused before a stop", "error_text")
            yield logged_df.unionByName(rejected_df, allowMissingColumns=True), False

    def _deliver(self, messages_df: DataFrame, label: str) -> int:
        if self._partitions:
            messages_df = with_positions(messages_df, self._topic, self._partitions)
        return self._topic.publish(messages_df, label)

    def _outcomes(self, files_df: DataFrame, reports_df: DataFrame) -> DataFrame:
        """Return `object_key, record_count, failed, problem` for each file in a poll."""
        failed_count = F.count("error_text")
        counts_df = reports_df.groupBy("object_key").agg(
            (F.count("*") - failed_count).alias("record_count"),
            failed_count.alias("failed"),
            F.when(failed_count > 0, PENDING).alias("problem"),
        )
        joined_df = materialize(files_df.join(counts_df, "object_key", "left"))
        # Re-read only the few files that produced no messages, to find the cause. If one now has
        # records, it must have been unreadable on the first attempt.
        reread_df = self._zone.read_blocks(
            joined_df.filter(F.isnull("failed")).select(*files_df.columns)
        )
        problem = F.coalesce(
            F.max("problem"), F.when(F.max(F.size("records")) > 0, UNREADABLE)
        )
        diagnosed_df = reread_df.groupBy("object_key").agg(F.lit(0), F.lit(0), problem)
        return (
            joined_df.dropna(subset=["failed"])
            .select(*counts_df.columns)
            .union(diagnosed_df)
        )


def _needs_retry() -> Column:
    """Return a predicate that matches the ledger files to retry."""
    return F.col("problem").isin(UNREADABLE, PENDING).eqNullSafe(True)
