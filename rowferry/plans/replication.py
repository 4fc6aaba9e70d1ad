"""End-to-end replication pipeline: table -> CSV files -> messages -> keyed target."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowferry.operators.records import repair_whole_numbers
from rowferry.plans.export import EXPORT_INTERVAL, IncrementalExport, Source
from rowferry.sinks.target import Target
from rowferry.sources.landing import LandingZone
from rowferry.sources.topic import FILE_ENVELOPE, MessageLog, Topic
from rowferry.spec import TableSpec
from rowferry.streaming.consumer import Consumer, DedupStrategy, upsert_writer
from rowferry.streaming.microbatch import PeriodicJob, await_any
from rowferry.streaming.publisher import POLL_INTERVAL, Publisher, size_limit


class RunningStages:
    """A handle to concurrently running stages. Exiting a `with` block stops them."""

    def __init__(
        self, upstream_jobs: Sequence[PeriodicJob], consumer: StreamingQuery
    ) -> None:
        self.feeders = upstream_jobs
        self.consumer = consumer

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def wait(self) -> None:
        """Block until any stage terminates, and raise its error if it failed."""
        await_any([*(job.query for job in self.feeders), self.consumer])

    def catch_up(self) -> None:
        """Block until all data currently in the source has reached the target."""
        for job in self.feeders:
            job.run_now()
        self.consumer.processAllAvailable()

    def stop(self) -> None:
        """Stop all stages. They resume from their persisted state when restarted."""
        for stage in (*self.feeders, self.consumer):
            stage.stop()


class FileLoad:
    """Stages 2 and 3: publish landed CSV files as messages and load them into the target.

    Args:
        topic: The message transport; defaults to a `MessageLog` in `state_dir`.
        keep: The deduplication strategy for messages with the same key.
        strict: Whether an invalid message fails the load instead of being quarantined.
        max_message_bytes: The topic's size limit, if it has one. Larger records stay pending.
        poll_bytes: If set, a larger backlog of files is loaded in batches of about this size.
        delivery_reports: Store a delivery report for every send, not only for rejected ones.
    """

    def __init__(
        self,
        zone: LandingZone,
        spec: TableSpec,
        target: Target,
        state_dir: str,
        *,
        topic: Topic | None = None,
        keep: DedupStrategy = DedupStrategy.FIRST_ARRIVAL,
        strict: bool = False,
        max_message_bytes: int | None = None,
        poll_bytes: int | None = None,
        delivery_reports: bool = False,
    ) -> None:
        self._spec = spec
        self.topic = topic or MessageLog(
            zone.spark, f"{state_dir}/messages", FILE_ENVELOPE
        )
        size_check = (
            None if max_message_bytes is None else size_limit(max_message_bytes)
        )
        self.publisher = Publisher(
            zone,
            self.topic,
            f"{state_dir}/publisher",
            size_check,
            poll_bytes,
            delivery_reports,
        )
        self.consumer = Consumer(
            zone.spark,
            spec,
            upsert_writer(target),
            f"{state_dir}/consumer",
            envelope=self.topic.envelope,
            keep=keep,
            strict=strict,
        )

    @cached_property
    def messages(self) -> DataFrame:
        """The topic as a streaming DataFrame."""
        return self.topic.stream()

    def run(self) -> None:
        """Load all files landed so far, resuming any interrupted work."""
        polls = self.publisher.poll_stepwise()
        next(polls, None)
        self.consumer.drain(self.messages)
        for _ in polls:
            self.consumer.drain(self.messages)

    def resend_repaired(self) -> int:
        """Repair and republish messages rejected only for integers formatted like '30.0'.

        Returns the number republished. The consumer loads them as late arrivals in its next batch
        and deduplicates them if they are sent twice. The rejects table is not modified.
        """
        repaired_df = repair_whole_numbers(
            self.consumer.rejects().drop("reason"), self._spec
        )
        return self.topic.publish(repaired_df, f"repair-{uuid.uuid4().hex}")

    def start(self, poll_interval: timedelta = POLL_INTERVAL) -> RunningStages:
        """Run the publisher and consumer continuously."""
        consumer_query = self.consumer.start(self.messages)
        return RunningStages([self.publisher.start(poll_interval)], consumer_query)


class Replication:
    """Runs all three stages. Each keeps its own state, so an interruption never loses rows."""

    def __init__(self, export: IncrementalExport, load: FileLoad) -> None:
        self.export, self.load = export, load

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        spec: TableSpec,
        target: Target,
        landing_dir: str,
        state_dir: str,
    ) -> Self:
        """Build the standard pipeline, in which the target keeps each key's earliest change."""
        export = IncrementalExport(spark, spec, landing_dir, f"{state_dir}/export")
        zone = LandingZone(spark, landing_dir)
        return cls(
            export,
            FileLoad(zone, spec, target, state_dir, keep=DedupStrategy.EARLIEST_CHANGE),
        )

    def run(self, source: Source, run_time: datetime | None = None) -> None:
        """Run all stages once to replicate the source's new rows."""
        self.export.run(source, run_time)
        self.load.run()

    def start(
        self,
        read_source: Callable[[], Source],
        export_interval: timedelta = EXPORT_INTERVAL,
        poll_interval: timedelta = POLL_INTERVAL,
    ) -> RunningStages:
        """Run all stages concurrently until stopped."""
        load_stages = self.load.start(poll_interval)
        export_job = self.export.start(read_source, export_interval)
        return RunningStages([export_job, *load_stages.feeders], load_stages.consumer)
