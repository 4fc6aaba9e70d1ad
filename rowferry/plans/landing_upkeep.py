"""Landing zone maintenance jobs: compaction, redelivery and archiving."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from rowferry.audits.deliveries import find_undelivered_records
from rowferry.operators.csv_records import blocks_to_records, blocks_to_messages
from rowferry.session import get_parallelism, materialize
from rowferry.sinks.batch_table import BatchTable
from rowferry.sources.landing import LandingZone
from rowferry.sources.task_files import Entry, for_each_entry, open_file_system
from rowferry.sources.topic import FILE_ENVELOPE, Topic
from rowferry.storage import Folder

# Reads a listing's files as blocks: `LandingZone.read_blocks` or `blocks_from_objects`.
BlockReader = Callable[[DataFrame], DataFrame]


class CompactedLanding:
    """Compacts many small CSV files into one Parquet table, partitioned by `landed_on`."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]) -> None:
        self._columns = columns
        fields = [StructField(name, StringType()) for name in columns]
        schema = StructType(
            [*FILE_ENVELOPE, *fields, StructField("landed_on", DateType())]
        )
        self._table = BatchTable(spark, path, schema, partition_by=["landed_on"])

    def add(self, files: DataFrame, read_blocks: BlockReader) -> int:
        """Append the records from uploads not yet in the table and return the record count.

        This is idempotent and does not modify the source files.
        """
        upload_keys = ["object_key", "last_modified"]
        if self._table.newest():
            files = files.join(
                self.read().select(*upload_keys).distinct(), upload_keys, "left_anti"
            )
        records_df = blocks_to_records(read_blocks(files), self._columns).select(
            *FILE_ENVELOPE.fieldNames(),
            "record.*",
            F.col("last_modified").cast("date").alias("landed_on"),
        )
        # Unlike a repartition, a rebalance splits a date partition that is too large for one task.
        return self._table.append(
            records_df.hint("rebalance", "landed_on"), uuid.uuid4().hex
        )

    def read(self) -> DataFrame:
        """Return each record's source file metadata, its fields as strings, and `landed_on`."""
        return self._table.read()


def redeliver(
    reports_df: DataFrame,
    files: DataFrame,
    read_blocks: BlockReader,
    topic: Topic,
    label: str,
) -> DataFrame:
    """Republish records whose delivery attempts all failed, if they are still in their files.

    Only the affected files are parsed. Returns `object_key, record_no` for all undelivered
    records, whether or not they were recovered.
    """
    undelivered_df = materialize(find_undelivered_records(reports_df))
    affected_files_df = files.join(
        undelivered_df.select("object_key").distinct(), "object_key", "left_semi"
    )
    topic.publish(
        blocks_to_messages(read_blocks(affected_files_df), only=undelivered_df), label
    )
    return undelivered_df


def archive_delivered_files(
    zone: LandingZone,
    archive_dir: str,
    ledger_df: DataFrame,
    reports_df: DataFrame,
    messages_df: DataFrame,
) -> DataFrame:
    """Archive the CSV files whose records are all confirmed to be in `messages_df`.

    A record is confirmed by a successful delivery report that is no older than its file and whose
    partition and offset match a message. Returns `object_key, status, record_count,
    unproven_records` for each file. The status is the first that applies of `pending` (not in the
    ledger), `overwritten` (modified since processing), the file's `problem`, `incomplete` and
    `retired`.

    Files are renamed one at a time, so an interrupted run loses none and can be retried. The
    archive must be outside the landing zone and on the same file system. Archived files are never
    overwritten: a file whose key already exists in the archive is left in place.
    """
    archive_path = Folder(zone.spark, archive_dir).path
    if f"{archive_path}/".startswith(f"{zone.root}/"):
        raise ValueError("the archive must lie outside the landing zone")
    files_df = materialize(zone.list_files())
    blocks_by_file = zone.read_blocks(files_df).groupBy("object_key", "last_modified")
    record_count = F.sum(F.size("records")).alias("record_count")
    file_stats_df = materialize(
        blocks_by_file.agg(record_count, F.max("problem").alias("problem"))
    )
    confirmed_counts_df = (
        reports_df.filter(F.col("error_text").isNull())
        .join(messages_df, ["partition_no", "msg_offset"], "left_semi")
        .groupBy("object_key", "record_no")
        .agg(F.max("reported_at").alias("reported_at"))
        .join(file_stats_df, "object_key")
        .filter(F.col("record_no").between(1, F.col("record_count")))
        .filter(F.col("reported_at") >= F.col("last_modified"))
        .groupBy("object_key")
        .count()
    )
    processed_df = ledger_df.groupBy("object_key").agg(
        F.max("processed_at").alias("processed_at")
    )
    unconfirmed_count = F.col("record_count") - F.zeroifnull("count")
    status = F.coalesce(
        F.when(F.isnull("processed_at"), "pending"),
        F.when(F.col("last_modified") > F.col("processed_at"), "overwritten"),
        "problem",
        F.when(unconfirmed_count > 0, "incomplete").otherwise("retired"),
    )
    status_df = materialize(
        file_stats_df.join(confirmed_counts_df, "object_key", "left")
        .join(processed_df, "object_key", "left")
        .withColumns({"status": status, "unproven_records": unconfirmed_count})
        .select("object_key", "status", "record_count", "unproven_records")
    )
    archivable_df = status_df.filter(F.col("status") == "retired").repartition(
        get_parallelism(zone.spark)
    )
    for_each_entry(archivable_df, partial(_archive_files, zone.root, archive_path))
    return status_df


def _archive_files(root: str, archive: str, files: Iterable[Entry]) -> Iterator[Entry]:
    (file_system, source_dir), (_, dest_dir) = open_file_system(root), open_file_system(
        archive
    )
    for entry in files:
        dest_path = f"{dest_dir}/{entry['object_key']}"
        if not file_system.get_file_info(dest_path).is_file:
            file_system.create_dir(posixpath.dirname(dest_path))
            file_system.move(f"{source_dir}/{entry['object_key']}", dest_path)
        yield entry
