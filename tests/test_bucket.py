"""Test bucket listing by key range against a fake S3 client. All keys are synthetic."""

import sys
from bisect import bisect_right
from unittest.mock import Mock

from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.sources import listing
from rowferry.sources.bucket import SPLIT_THRESHOLD_KEYS, Bucket
from tests.support import START, at_minute


class FakeObjectStore:
    """A fake S3 client that returns paginated listings and counts requests."""

    def __init__(self, keys):
        self.keys, self.requests = sorted(keys), 0

    def get_paginator(self, operation):
        assert operation == "list_objects_v2"
        return self

    def paginate(self, **request):
        assert request["Bucket"] == "bucket"
        page_size = request["PaginationConfig"]["PageSize"]
        first_index = bisect_right(self.keys, request["StartAfter"])
        for start in range(first_index, len(self.keys) + 1, page_size):
            self.requests += 1
            keys = [
                k
                for k in self.keys[start : start + page_size]
                if k.startswith(request["Prefix"])
            ]
            contents = [{"Key": key, "LastModified": START, "Size": 3} for key in keys]
            yield {"Contents": contents} if contents else {}


def exports(count):
    return [f"stock_{at_minute(2 * i):%Y-%m-%d_%H-%M-%S}.csv" for i in range(count)]


def test_small_bucket_is_paginated_lazily_without_splitting():
    names = exports(2_500)
    store = FakeObjectStore(f"in/{name}" for name in names)
    entries = Bucket(store, "bucket/in").divide(8)
    assert tuple(next(entries).values()) == (names[0], False, START, 3)
    assert store.requests == 1
    assert [entry["object_key"] for entry in entries] == names[1:]
    assert store.requests == 3


@settings(max_examples=300)
@given(
    names=st.sets(st.text("ab/ é\U0010ffff", max_size=5), max_size=60),
    ranges=st.integers(1, 30),
    head=st.integers(1, 5),
)
def test_lists_each_file_once_regardless_of_split_points(names, ranges, head):
    bucket = Bucket(
        FakeObjectStore(["a", "in", "in2/a", *(f"in/{name}" for name in names)]),
        "bucket/in",
    )
    listed_keys = []
    for entry in bucket.divide(ranges, head):
        files = (
            bucket.files(entry["object_key"], entry["until"])
            if entry["is_folder"]
            else [entry]
        )
        listed_keys += [file["object_key"] for file in files]
    assert listed_keys == sorted(
        name for name in names if name and not name.endswith("/")
    )


def test_large_flat_bucket_is_split_into_key_ranges(monkeypatch):
    names = exports(3 * SPLIT_THRESHOLD_KEYS)
    store = FakeObjectStore(names)
    monkeypatch.setitem(
        sys.modules, "boto3", Mock(__spec__=Mock(), client=lambda _: store)
    )
    monkeypatch.setattr(
        listing, "open_file_system", lambda _: (Mock(type_name="s3"), "bucket")
    )
    entries = list(
        listing._walk("s3a://bucket", 4, [{"object_key": "", "is_folder": True}])
    )
    assert store.requests < 300
    splits = [
        entries[:SPLIT_THRESHOLD_KEYS],
        *([entry] for entry in entries[SPLIT_THRESHOLD_KEYS:]),
    ]
    keys_per_split = [
        [f["object_key"] for f in listing._walk("s3a://bucket", None, split)]
        for split in splits
    ]
    assert [key for split_keys in keys_per_split for key in split_keys] == names
    assert max(map(len, keys_per_split[1:])) < len(names) / 16
