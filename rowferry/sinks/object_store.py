"""A landing zone for object stores without rename support, such as S3.

Each attempt to publish an export uploads to its own folder, `<export>/upload-<id>/`, and writes a
commit marker after the last file. Readers ignore uncommitted folders, so partial output from a
failed attempt is never read or mixed with the output of a retry.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.csv_records import filter_csv_files
from rowferry.session import materialize
from rowferry.sources.exports import UPLOAD_FOLDER_PATTERN
from rowferry.sources.landing import LandingZone
from rowferry.sources.listing import list_files_recursive
from rowferry.sources.task_files import Entry, for_each_entry, open_file_system
from rowferry.storage import Folder

_COMMIT_MARKER = "_FINISHED"
_COPY_BUFFER_BYTES = 8 * 2**20


class UploadFolder(Folder):
    """Writes uploads. An entry exists once one of its uploads has a commit marker."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._spark = spark

    def holds(self, name: str) -> bool:
        return bool(self.contents(name))

    def names(self) -> list[str]:
        return sorted(upload.split("/")[-2] for upload in self.contents())

    def contents(self, name: str | None = None) -> list[str]:
        markers = self._fs.globStatus(
            self._path_of(self.child(f"{name or '*'}/*/{_COMMIT_MARKER}"))
        )
        return [marker.getPath().getParent().toString() for marker in markers or ()]

    def publish(self, staging_path: str, name: str) -> None:
        """Upload and commit the staged CSV files, which may be on another file system."""
        if self.holds(name):
            raise FileExistsError(self.child(name))
        attempt_folder = Folder(
            self._spark, self.child(f"{name}/upload-{uuid.uuid4().hex}")
        )
        self.upload(
            filter_csv_files(list_files_recursive(self._spark, staging_path)),
            staging_path,
            attempt_folder.path,
        )
        self._fs.create(
            self._path_of(attempt_folder.child(_COMMIT_MARKER)), False
        ).close()

    def upload(self, files: DataFrame, source: str, target: str) -> None:
        """Copy the first `size_bytes` of each file from `source` to `target` on the executors."""
        for_each_entry(files, partial(_copy_files, source, target))


class UploadZone(LandingZone):
    """A landing zone that skips uncommitted uploads. Files outside uploads are listed as usual."""

    def list_objects(self) -> DataFrame:
        upload_prefix = F.regexp_substr(
            "object_key", F.lit(rf".*/{UPLOAD_FOLDER_PATTERN}/")
        )
        listing_df = materialize(
            super().list_objects().withColumn("upload", upload_prefix)
        )
        markers_df = listing_df.filter(
            F.col("object_key") == F.concat("upload", F.lit(_COMMIT_MARKER))
        )
        committed_df = listing_df.join(
            markers_df.select("upload"), "upload", "left_semi"
        )
        return (
            listing_df.filter(F.isnull("upload"))
            .unionByName(committed_df)
            .drop("upload")
        )


def _copy_files(source: str, target: str, files: Iterable[Entry]) -> Iterator[Entry]:
    (source_fs, source_path), (target_fs, target_path) = open_file_system(
        source
    ), open_file_system(target)
    for entry in files:
        key = entry["object_key"]
        size = entry["size_bytes"]
        with (
            source_fs.open_input_file(f"{source_path}/{key}") as source_file,
            target_fs.open_output_stream(f"{target_path}/{key}") as target_file,
        ):
            for offset in range(0, size, _COPY_BUFFER_BYTES):
                target_file.write(
                    source_file.read(min(_COPY_BUFFER_BYTES, size - offset))
                )
        yield entry
