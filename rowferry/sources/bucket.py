"""List an S3 bucket by key range, so that even a flat prefix can be listed in parallel.

S3 returns keys in sorted order and accepts any string as `StartAfter`. Single-key probes skip past
a prefix to find where keys diverge, and those keys become the split points. The choice of split
points affects only load balancing, not the resulting listing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice, pairwise
from typing import Any

from rowferry.sources.task_files import Entry

# Finding split points takes a few hundred requests, which is not worthwhile for smaller buckets.
SPLIT_THRESHOLD_KEYS = 100_000

_KEYS_PER_PAGE = 1_000
_MAX_PROBES = 2_000
_MAX_UNICODE_CHAR = "\U0010ffff"


class Bucket:
    """Lists the objects under `path`, given as `bucket/folder`, using a boto3 client."""

    def __init__(self, client: Any, path: str) -> None:
        self._pages = client.get_paginator("list_objects_v2")
        self._name, _, self._prefix = f"{path}/".partition("/")

    def files(self, after: str = "", until: str | None = None) -> Iterator[Entry]:
        """Yield the files in the key range `(after, until]`, fetching one page at a time."""
        for key, obj in self._objects(after, _KEYS_PER_PAGE):
            if until is not None and key > until:
                return
            if not key.endswith("/"):
                metadata = {
                    "last_modified": obj["LastModified"],
                    "size_bytes": obj["Size"],
                }
                yield {"object_key": key, "is_folder": False} | metadata

    def divide(
        self, num_ranges: int, split_threshold: int = SPLIT_THRESHOLD_KEYS
    ) -> Iterator[Entry]:
        """Yield the first `split_threshold` files, then about `num_ranges` key ranges for the rest.

        A range entry has `is_folder` set and covers the keys in `(object_key, until]`.
        """
        for file_count, file in enumerate(
            islice(self.files(), split_threshold), start=1
        ):
            yield file
            if file_count == split_threshold:
                for after, until in pairwise(
                    [*self._cuts(file["object_key"], num_ranges), None]
                ):
                    yield {"object_key": after, "is_folder": True, "until": until}

    def _cuts(self, start_key: str, num_ranges: int) -> list[str]:
        """Return sorted split points: `start_key` and the first key of each later prefix.

        Uses the shortest prefix length that yields `num_ranges` split points, where possible.
        """
        split_points, probe_counter = {start_key}, count()
        for prefix_length in count(1):
            if len(split_points) >= num_ranges or prefix_length >= max(
                map(len, split_points)
            ):
                break
            for key in sorted(split_points):
                while next(probe_counter) < _MAX_PROBES:
                    start_after = max(key, key[:prefix_length] + _MAX_UNICODE_CHAR)
                    key, _ = next(
                        self._objects(start_after, page_keys=1), (start_key, None)
                    )
                    if key in split_points:
                        break
                    split_points.add(key)
        return sorted(split_points)

    def _objects(
        self, after: str, page_keys: int
    ) -> Iterator[tuple[str, dict[str, Any]]]:
        request = {
            "Bucket": self._name,
            "Prefix": self._prefix,
            "StartAfter": self._prefix + after,
        }
        for page in self._pages.paginate(
            **request, PaginationConfig={"PageSize": page_keys}
        ):
            for obj in page.get("Contents", ()):
                yield obj["Key"].removeprefix(self._prefix), obj
