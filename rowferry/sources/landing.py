"""The landing zone: a directory tree of incoming CSV files, listed and read on the executors."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.csv_records import (
    blocks_to_records,
    filter_csv_files,
    get_unreadable_files,
)
from rowferry.session import materialize
from rowferry.sources.csv_blocks import SPLIT_BYTES, blocks_from_files
from rowferry.sources.listing import list_files_recursive
from rowferry.sources.task_files import Entry, for_each_entry, open_file_system
from rowferry.storage import Folder

logger = logging.getLogger(__name__)


class LandingZone:
    """A directory tree of files, each identified by `object_key`, its path relative to the root.

    Files larger than `split_bytes` are read by multiple tasks.
    """

    def __init__(
        self, spark: SparkSession, root: str, split_bytes: int = SPLIT_BYTES
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root).path
        self._split_bytes = split_bytes

    def list_objects(self) -> DataFrame:
        """List all files recursively as `object_key, last_modified` (UTC) and `size_bytes`."""
        return list_files_recursive(self.spark, self.root)

    def list_files(self) -> DataFrame:
        """List the files with a '.csv' extension (case-sensitive)."""
        return filter_csv_files(self.list_objects())

    def read_blocks(self, files_df: DataFrame | None = None) -> DataFrame:
        """Read the files in a materialized listing (default: all CSV files) as record blocks."""
        listing_df = materialize(self.list_files()) if files_df is None else files_df
        return blocks_from_files(listing_df, self.root, self._split_bytes)

    def csv_scan(self, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Read all CSV files, resolving columns against each file's own header.

        Returns the records from `blocks_to_records` and the skipped files, which are logged
        eagerly. Each file is read only once, no matter how often the results are used.
        """
        blocks_df = materialize(self.read_blocks())
        skipped_df = get_unreadable_files(blocks_df)
        count, example_key = skipped_df.agg(F.count("*"), F.min("object_key")).first()
        if count:
            logger.warning(
                "skipped %d unreadable files in %s, e.g. %s",
                count,
                self.root,
                example_key,
            )
        return blocks_to_records(blocks_df, columns), skipped_df


class RestoredLandingZone(LandingZone):
    """A landing zone restored from a backup table of `object_key, last_modified, content`.

    Object stores cannot backdate a file, so listings take `last_modified` from the backup.
    """

    def __init__(self, backup_df: DataFrame, root: str) -> None:
        super().__init__(backup_df.sparkSession, root)
        self._backup = backup_df

    def restore(self, objects: DataFrame | None = None) -> None:
        """Write the given backup rows as files, or the entire backup by default."""
        restore_df = (self._backup if objects is None else objects).select(
            "object_key", "content"
        )
        for_each_entry(restore_df, partial(_write_objects, self.root))

    def list_objects(self) -> DataFrame:
        listing_df = (
            super().list_objects().withColumnRenamed("last_modified", "written_at")
        )
        timestamps_df = self._backup.select("object_key", "last_modified")
        last_modified = F.coalesce("last_modified", "written_at").alias("last_modified")
        joined_df = listing_df.join(timestamps_df, "object_key", "left")
        return joined_df.select("object_key", last_modified, "size_bytes")


def _write_objects(root: str, objects: Iterable[Entry]) -> Iterator[Entry]:
    file_system, base_path = open_file_system(root)
    for entry in objects:
        key = entry["object_key"]
        if ".." in key.split("/"):
            raise ValueError(f"object key leads out of the landing zone: {key!r}")
        folder, name = posixpath.split(key)
        if folder:
            file_system.create_dir(f"{base_path}/{folder}")
        if name:
            with file_system.open_output_stream(
                f"{base_path}/{key}", compression=None
            ) as file:
                file.write(entry["content"])
        yield {"object_key": key}
