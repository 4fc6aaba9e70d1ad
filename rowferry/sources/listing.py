"""Recursively list a directory tree of any size or depth on the executors.

Spark's built-in file listing is avoided because it collects all paths in one process and skips
empty files and names starting with '_' or '.'. Here, paths are streamed from each directory
directly into a shuffle, and file metadata lookups are distributed across all tasks. On S3, the
listing itself is also distributed if boto3 is installed.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from importlib.util import find_spec

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from rowferry.session import get_parallelism
from rowferry.sources.bucket import Bucket
from rowferry.sources.task_files import Entry, map_entries, open_file_system

LISTING = "object_key string, last_modified timestamp_ntz, size_bytes bigint"

_FOUND = f"{LISTING}, is_folder boolean, until string"
_RANGES_PER_TASK = 4


def list_files_recursive(spark: SparkSession, root: str) -> DataFrame:
    """Return `object_key`, `last_modified` (UTC) and `size_bytes` for every file under `root`.

    A single task traverses the tree until it has enough directories or key ranges to distribute.
    """
    tasks = get_parallelism(spark)
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS object_key", "true AS is_folder"
    )
    splits = map_entries(root_df, partial(_walk, root, tasks), _FOUND)
    files = map_entries(
        splits.repartition(tasks, "object_key"), partial(_walk, root, None), _FOUND
    )
    return map_entries(
        files.repartition(tasks, "object_key"),
        partial(_fill_file_metadata, root),
        LISTING,
    )


def iter_folder_entries(file_system: fs.FileSystem, path: str) -> Iterator[Entry]:
    """Yield each entry's `name` and `is_folder`, plus size and mtime if the listing includes them.

    Locally mounted file systems are scanned lazily. For others, Arrow only returns a full listing.
    """
    if file_system.type_name == "local":
        with suppress(FileNotFoundError), os.scandir(path) as entries:
            yield from (
                {"name": entry.name, "is_folder": entry.is_dir()} for entry in entries
            )
    else:
        for info in file_system.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        ):
            yield {"name": info.base_name, "is_folder": not info.is_file} | _measures(
                info
            )


def _walk(root: str, tasks: int | None, entries: Iterable[Entry]) -> Iterator[Entry]:
    """Expand directories and key ranges, passing files through unchanged.

    If `tasks` is set, expand only enough to split the listing across that many tasks.
    """
    file_system, base = open_file_system(root)
    if file_system.type_name == "s3" and find_spec("boto3"):
        return _walk_bucket(base, tasks, entries)
    return _walk_folders(file_system, base, tasks, entries)


def _walk_bucket(
    base: str, tasks: int | None, entries: Iterable[Entry]
) -> Iterator[Entry]:
    import boto3

    bucket = Bucket(boto3.client("s3"), base)
    for entry in entries:
        if not entry["is_folder"]:
            yield entry
        elif tasks:
            yield from bucket.divide(tasks * _RANGES_PER_TASK)
        else:
            yield from bucket.files(entry["object_key"], entry["until"])


def _walk_folders(
    file_system: fs.FileSystem,
    base: str,
    max_folders: int | None,
    entries: Iterable[Entry],
) -> Iterator[Entry]:
    """Recursively expand up to `max_folders` directories and yield the rest unexpanded."""
    num_expanded = 0

    def visit(entry: Entry) -> Iterator[Entry]:
        nonlocal num_expanded
        if not entry["is_folder"] or num_expanded == max_folders:
            yield entry
            return
        num_expanded += 1
        prefix = f"{entry['object_key']}/".lstrip("/")
        for child in iter_folder_entries(file_system, f"{base}/{prefix}".rstrip("/")):
            if child["name"]:
                yield from visit(child | {"object_key": prefix + child["name"]})

    for entry in entries:
        yield from visit(entry)


def _fill_file_metadata(root: str, files: Iterable[Entry]) -> Iterator[Entry]:
    """Fetch missing sizes and modification times, skipping paths that are no longer files."""
    file_system, base = open_file_system(root)
    for entry in files:
        if entry["size_bytes"] is None:
            entry |= _measures(
                file_system.get_file_info(f"{base}/{entry['object_key']}")
            )
        if entry["size_bytes"] is not None:
            yield entry


def _measures(info: fs.FileInfo) -> Entry:
    return (
        {"last_modified": info.mtime_ns // 1000, "size_bytes": info.size}
        if info.is_file
        else {}
    )
