"""Detect messages that the publisher reported as delivered but that are missing from the topic."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.functions.times import MICROSECOND, epoch_micros
from rowferry.operators.skew import join_group_summary
from rowferry.sinks.batch_table import BatchTable
from rowferry.storage import Journal
from rowferry.streaming.microbatch import Batch, StreamJob

_POSITION_COLUMNS = ["partition_no", "msg_offset"]
_REPORT_SCHEMA = (
    "object_key string, record_no bigint, reported_at timestamp_ntz, partition_no bigint,"
    " msg_offset bigint"
)
_EVENT_SCHEMA = f"{_REPORT_SCHEMA}, is_report boolean, at bigint"
_INFINITY_MICROS = 2**62


@dataclass(frozen=True)
class _Progress:
    """Event-time progress of the delivery check, in microseconds since the epoch.

    Attributes:
        settled_until: The watermark. Reports before this time have been reconciled.
        tails: Buffered tails of earlier batches that may still match, with their max event time.
    """

    reports_until: int = -_INFINITY_MICROS
    messages_until: int = -_INFINITY_MICROS
    settled_until: int = -_INFINITY_MICROS
    tails: dict[str, int] = field(default_factory=dict)


def delivery_events(reports: DataFrame, messages: DataFrame) -> DataFrame:
    """Union successful delivery reports and messages into the input stream for `DeliveryCheck`."""
    sent = reports.filter(F.col("error_text").isNull()).drop("error_text")
    sent = sent.withColumns(
        {"is_report": F.lit(True), "at": epoch_micros(F.col("reported_at"))}
    )
    return sent.unionByName(_message_events(messages), allowMissingColumns=True)


def _message_events(messages: DataFrame) -> DataFrame:
    event_time = epoch_micros(F.col("appended_at")).alias("at")
    return messages.select(
        *_POSITION_COLUMNS, F.lit(False).alias("is_report"), event_time
    )


class DeliveryCheck(StreamJob):
    """Reconciles successful delivery reports against the messages on the topic.

    A report is confirmed by a message with the same partition and offset that was appended within
    `tolerance` of the report time. The result is final once both streams pass that window.

    A stream-stream join would send every row of both streams through the state store. Instead,
    each micro-batch is matched as a whole, and only its most recent rows are buffered for later
    batches.

    Args:
        archive: Returns all messages so far. Only called for late reports, whose messages may
            already have been evicted from the buffer.
        lateness: How far out of event-time order messages may arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        tolerance: timedelta,
        archive: Callable[[], DataFrame],
        lateness: timedelta = timedelta(hours=1),
    ) -> None:
        super().__init__(spark, state_dir)
        self._tolerance = tolerance // MICROSECOND
        self._lateness = lateness // MICROSECOND
        self._archive = archive
        self._found = BatchTable(
            spark, f"{state_dir}/unconfirmed", StructType.fromDDL(_REPORT_SCHEMA)
        )
        self._tails = BatchTable(
            spark, f"{state_dir}/tails", StructType.fromDDL(_EVENT_SCHEMA)
        )
        self._journal = Journal(spark, f"{state_dir}/progress")

    def unconfirmed(self) -> DataFrame:
        """Return the distinct unconfirmed reports found so far."""
        return self._found.read().distinct()

    def finish(self) -> None:
        """Reconcile all pending reports. Call only after both streams are permanently drained."""
        progress = self._progress()
        self._settle(self._carried(progress), "end")
        self._journal.record(
            "end", asdict(progress) | {"settled_until": _INFINITY_MICROS, "tails": {}}
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self._tails.schema.fieldNames())

    def write(self, df: DataFrame, batch: Batch) -> None:
        if self._journal.find(batch.label):
            return
        progress = self._progress()
        event_time = F.col("at")
        is_report = F.col("is_report")
        is_late = is_report & (event_time < progress.settled_until)
        has_late_reports, *max_times = df.agg(
            F.bool_or(is_late),
            F.greatest(
                F.max(F.when(is_report, event_time)), F.lit(progress.reports_until)
            ),
            F.greatest(
                F.max(F.when(~is_report, event_time)), F.lit(progress.messages_until)
            ),
        ).first()
        watermark = max(
            min(max_times) - self._lateness - self._tolerance, progress.settled_until
        )
        events = df.union(self._carried(progress))
        if has_late_reports:
            archived = self._archive().join(
                df.filter(is_late), _POSITION_COLUMNS, "left_semi"
            )
            events = events.unionByName(
                _message_events(archived), allowMissingColumns=True
            )
        self._settle(events.filter(~is_report | (event_time < watermark)), batch.label)
        self._tails.append(
            df.filter(self._matters_from(watermark)), batch.label, keep_empty=True
        )
        tails = progress.tails | {self._tails.find(batch.label): max(max_times)}
        active_tails = {
            entry: ts
            for entry, ts in tails.items()
            if ts >= watermark - self._tolerance
        }
        self._journal.record(
            batch.label, asdict(_Progress(*max_times, watermark, active_tails))
        )

    def _progress(self) -> _Progress:
        return _Progress(**(self._journal.last() or {}))

    def _carried(self, progress: _Progress) -> DataFrame:
        buffered = self._tails.read(list(progress.tails))
        return buffered.filter(self._matters_from(progress.settled_until))

    def _matters_from(self, cutoff: int) -> Column:
        """Return a predicate for reports at or after `cutoff` and messages that may match them."""
        return F.col("at") >= F.when(F.col("is_report"), cutoff).otherwise(
            cutoff - self._tolerance
        )

    def _settle(self, events: DataFrame, label: str) -> None:
        """Append the reports in `events` that have no matching message to the unconfirmed table."""
        event_time = F.col("at")
        is_report = F.col("is_report")

        def is_confirmed(time_col: str) -> Column:
            return (
                F.abs(F.col(time_col) - F.col("appended")) <= self._tolerance
            ).eqNullSafe(True)

        reports = events.filter(is_report).distinct()
        combined = reports.union(events.filter(~is_report))
        candidates = join_group_summary(
            combined.withColumn("send", F.xxhash64("object_key", "record_no", "at")),
            _POSITION_COLUMNS,
            [
                F.min(F.when(~is_report, event_time)).alias("appended"),
                F.min(F.when(is_report, event_time)).alias("first_report"),
                F.max(F.when(is_report, event_time)).alias("last_report"),
            ],
            spread_by="send",
            having=F.col("first_report").isNotNull()
            & ~(is_confirmed("first_report") & is_confirmed("last_report")),
        )
        unmatched = candidates.filter(is_report & ~is_confirmed("at")).select(
            *reports.columns
        )
        null_position = reports.filter(
            F.col("partition_no").isNull() | F.col("msg_offset").isNull()
        )
        self._found.append(unmatched.union(null_position), label)
