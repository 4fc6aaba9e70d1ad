"""Directories and append-only logs with atomic writes.

Data is written to a staging path and then renamed into place, so the file system must support
atomic directory renames, as HDFS does. Published entries are never overwritten or deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# The partition column that identifies the page (subdirectory) containing a log entry.
PAGE_COLUMN = "stored_page"
PAGE_ENTRIES = 256


class Folder:
    """A directory on a Hadoop file system, created if it does not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_of = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.mkdirs(hadoop_path)
        self.path: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._path_of(self.child(name)))

    def contents(self, name: str | None = None) -> list[str]:
        """Return the data paths for the given entry, or for all entries by default."""
        return [self.child(name or "")]

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries in this directory or in `subdir`."""
        dir_path = self.child(subdir and f"{subdir}/")
        statuses = self._fs.listStatus(self._path_of(dir_path))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch as one string, "{<path>,<path>}": a Py4J call per entry is slow for large listings.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        names = f",{listing[1:-1]}".split(f",{dir_path}")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique hidden staging path and delete any unpublished data there on exit."""
        staging_path = self.child(f"_staging-{uuid.uuid4().hex}")
        try:
            yield staging_path
        finally:
            self._fs.delete(self._path_of(staging_path), True)

    def publish(self, staging_path: str, name: str) -> None:
        """Rename a staged file or directory to the entry `name`, which must not already exist."""
        if self.holds(name):
            raise FileExistsError(self.child(name))
        target_path = self._path_of(self.child(name))
        if not self._fs.exists(target_path.getParent()):
            self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path_of(staging_path), target_path):
            raise OSError(f"could not rename {staging_path} to {self.child(name)}")

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small UTF-8 file."""
        with self.staging() as staging_path:
            stream = self._fs.create(self._path_of(staging_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self.publish(staging_path, name)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path_of(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class EntryLog:
    """A single-writer log of entries named `<prefix><number>-<label>`.

    The sequence number orders the entries. The label is an idempotency key: it identifies the
    operation that produced an entry, so a retry after a restart can detect the existing result.

    Entries are stored in pages (subdirectories) of `PAGE_ENTRIES`, and the labels of full pages
    are indexed. Appends and lookups therefore list only the latest page, regardless of log size.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str = "") -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._prefix = prefix
        self._pattern = re.compile(
            rf"{PAGE_COLUMN}=\d+/{re.escape(prefix)}(\d{{10}})-(.+)"
        )

    def entries(self) -> list[str]:
        """Return all entries as paths relative to the log directory, oldest first."""
        return list(self.backwards())[::-1]

    def backwards(self) -> Iterator[str]:
        """Yield entries from newest to oldest, listing each page lazily."""
        return chain.from_iterable(map(reversed, self._pages()))

    def newest(self) -> str | None:
        """Return the latest entry, or None if the log is empty."""
        return next(self.backwards(), None)

    def number_of(self, entry: str) -> int:
        """Return an entry's sequence number."""
        return int(self._pattern.fullmatch(entry)[1])

    def label_of(self, entry: str) -> str:
        """Return an entry's label."""
        return self._pattern.fullmatch(entry)[2]

    def find(self, label: str) -> str | None:
        """Return the entry with the given label, or None if not found."""
        return self._find(label, next(self._pages(), []))

    def new_entry(self, label: str, number: int | None = None) -> str | None:
        """Return the name for a new entry, using the next sequence number by default.

        Returns None if the label already has an entry. If `number` is given, only that sequence
        number is checked.
        """
        if not re.fullmatch(r"[\w.~-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits and '_.~-': {label!r}"
            )
        if number is not None:
            entry = self._entry(number, label)
            return None if self.folder.holds(entry) else entry
        latest_page = next(self._pages(), [])
        if self._find(label, latest_page):
            return None
        number = self.number_of(latest_page[-1]) + 1 if latest_page else 1
        if number % PAGE_ENTRIES == 0:
            for entry in latest_page:
                if not self.folder.holds(
                    index_path := _label_index_path(self.label_of(entry))
                ):
                    self.folder.write_text(index_path, entry)
        return self._entry(number, label)

    def _entry(self, number: int, label: str) -> str:
        return f"{PAGE_COLUMN}={number // PAGE_ENTRIES:08d}/{self._prefix}{number:010d}-{label}"

    def _pages(self) -> Iterator[list[str]]:
        """Yield the entries of each non-empty page, newest page first."""
        for page in reversed(self.folder.names()):
            if not page.startswith(f"{PAGE_COLUMN}="):
                raise ValueError(
                    f"{self.folder.child(page)} does not belong in a series"
                )
            if entries := [f"{page}/{name}" for name in self.folder.names(page)]:
                yield entries

    def _find(self, label: str, latest_page: list[str]) -> str | None:
        for entry in latest_page:
            if self.label_of(entry) == label:
                return entry
        index_path = _label_index_path(label)
        return (
            self.folder.read_text(index_path) if self.folder.holds(index_path) else None
        )


class Journal(EntryLog):
    """A log of small JSON records, such as saved cursors and per-batch counts."""

    def record(self, label: str, payload: Mapping[str, Any]) -> None:
        """Append a record unless one with this label already exists."""
        if entry := self.new_entry(label):
            self.folder.write_text(entry, json.dumps(payload) + "\n")

    def get(self, label: str) -> dict[str, Any] | None:
        """Return the record with the given label, or None if not found."""
        entry = self.find(label)
        return None if entry is None else json.loads(self.folder.read_text(entry))

    def newest_first(self) -> Iterator[dict[str, Any]]:
        """Yield records from newest to oldest, reading each one lazily."""
        for entry in self.backwards():
            yield json.loads(self.folder.read_text(entry))

    def last(self) -> dict[str, Any] | None:
        """Return the latest record, or None if the journal is empty."""
        return next(self.newest_first(), None)

    def read(self, schema: str) -> DataFrame:
        """Return all records as a DataFrame."""
        return self.spark.read.schema(schema).json(
            self.folder.path, recursiveFileLookup=True
        )


def _label_index_path(label: str) -> str:
    return f"_labels/{label}.entry"
