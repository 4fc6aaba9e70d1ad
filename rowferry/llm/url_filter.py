"""Evaluate each captured URL against the blocklist entries that were active at fetch time.

A blocklist is a change log of `entry, action, category, effective_at`. An entry is a host, which
also matches its subdomains, with an optional path, which also matches its subpaths. The action is
`block`, `allow` or `remove`, and applies until the entry's next change.

The as-of join merges an entry's validity intervals and its matching captures into one timeline,
where each capture looks up the latest preceding interval. A capture is never joined to multiple
intervals of one entry, and a long timeline is partitioned across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.arrays import index_range
from rowferry.functions.once import let
from rowferry.llm.frames import (
    pack_document,
    join_spread,
    checkpoint_and_cleanup,
    unpack_document,
)
from rowferry.llm.sieve import bloom_anti_join
from rowferry.operators.timeline import Timeline, next_non_null, previous_non_null

# In ascending precedence, to break ties between changes with the same entry and timestamp.
ACTIONS = ("remove", "allow", "block")

# Capture groups: the host without user info and port, and the path without query and fragment.
_URL = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?"
    r"(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*"
    r"([^?#]*)"
)


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Return `entry, action, category, valid_from, valid_to` for each period an entry was active.

    `valid_from` is inclusive. `valid_to` is exclusive, and null if the interval is still open.
    Changes without a host, a timestamp or a known action are ignored, and duplicates count once.
    """
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias(
        "precedence"
    )
    deduplicated = checkpoint_and_cleanup(
        changes.filter(F.size(_labels("entry")) > 0)
        .select(
            _entry(_labels("entry"), _path_segments("entry")).alias("entry"),
            F.col("effective_at").alias("valid_from"),
            F.struct(precedence, "action", "category").alias("change"),
        )
        .filter(F.isnotnull("valid_from") & (F.col("change.precedence") > 0))
        .groupBy("entry", "valid_from")
        .agg(F.max("change").alias("change"))
    )
    timeline = Timeline(["entry"], ["valid_from"])
    return (
        timeline.scan(
            timeline.split(deduplicated), valid_to=next_non_null(F.col("valid_from"))
        )
        .select("entry", "change.action", "change.category", "valid_from", "valid_to")
        .filter(F.col("action") != "remove")
    )


def evaluate_blocklist(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `page_id, url, fetched_at, blocked, entry, category, valid_from` for each capture.

    Among the matching entries active at `fetched_at`, the longest host takes precedence, then the
    longest path, so `allow` can exempt part of a blocked site. Hosts match case-insensitively, and
    paths by whole segments. If no entry matches, the last three columns are null.

    A capture with a null or empty URL or a null timestamp matches nothing and is not blocked. URLs
    may be of any length. Duplicate rows and rows with a null id are each evaluated. Other columns
    are ignored. Empty `captures` returns no rows, and an empty blocklist blocks nothing.
    """
    pages = captures.select("page_id", _fetch_key())
    matched_rules = _resolve_matching_rules(captures, changes)
    return join_spread(
        pages, matched_rules, ["fetch"], spread_by="page_id", how="left"
    ).select(
        "page_id",
        "fetch.*",
        F.col("ruling.action").eqNullSafe("block").alias("blocked"),
        "ruling.entry",
        "ruling.category",
        "ruling.valid_from",
    )


def drop_blocked(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows that `evaluate_blocklist` does not block, preserving all columns.

    Only `url` and `fetched_at` are required. Most retained rows are never shuffled.
    """
    blocked = _resolve_matching_rules(captures, changes).filter(
        F.col("ruling.action") == "block"
    )
    return unpack_document(
        bloom_anti_join(
            captures.select(_fetch_key(), pack_document()), blocked, "fetch"
        )
    )


def _fetch_key() -> Column:
    return F.struct("url", "fetched_at").alias("fetch")


def _resolve_matching_rules(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each distinct matched `fetch` with its most specific active rule as `ruling`."""
    depth = F.struct(
        F.size(_labels("entry")).alias("host"),
        F.size(_path_segments("entry")).alias("path"),
    )
    intervals = checkpoint_and_cleanup(
        build_validity_intervals(changes).withColumn("depth", depth)
    )
    max_host_depth, max_path_depth = intervals.agg(
        F.max("depth.host"), F.max("depth.path")
    ).first()

    fetches = checkpoint_and_cleanup(
        captures.select(_fetch_key())
        .filter(F.isnotnull("fetch.fetched_at"))
        .distinct()
        .withColumn("fetch_no", F.monotonically_increasing_id())
        .withColumn(
            "entries",
            _candidate_entries("fetch.url", max_host_depth or 0, max_path_depth or 0),
        )
    )
    probes = fetches.select(
        F.explode("entries").alias("entry"),
        F.col("fetch.fetched_at").alias("at"),
        "fetch_no",
    )
    return (
        _match_active_intervals(probes, intervals)
        .groupBy("fetch_no")
        .agg(
            F.max(F.struct("depth", "action", "entry", "category", "valid_from")).alias(
                "ruling"
            )
        )
        .join(fetches, "fetch_no")
        .select("fetch", "ruling")
    )


def _match_active_intervals(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join `entry, at, fetch_no` probes, returning `fetch_no` and the interval per match."""
    # A `fetch_no` of -1 sorts an interval's start before fetches with the same timestamp.
    interval_starts = intervals.select(
        "entry",
        F.col("valid_from").alias("at"),
        F.lit(-1).alias("fetch_no"),
        F.struct(*intervals.drop("entry").columns).alias("opened"),
    )
    timeline = Timeline(["entry"], ["at", "fetch_no"])
    events = timeline.split(
        interval_starts.unionByName(probes, allowMissingColumns=True)
    )
    is_expired = F.coalesce(F.col("latest.valid_to") <= F.col("at"), F.lit(False))
    return (
        timeline.scan(events, latest=previous_non_null(F.col("opened")))
        .filter(F.isnull("opened") & F.isnotnull("latest") & ~is_expired)
        .select("fetch_no", "entry", "latest.*")
    )


def _labels(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url_col, _URL, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    return F.array_remove(F.split(F.rtrim(F.regexp_extract(url_col, _URL, 2)), "/"), "")


def _entry(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def _candidate_entries(
    url_col: str, max_host_depth: int, max_path_depth: int
) -> Column:
    """Return every host suffix and path prefix combination of the URL, up to the given depths."""

    def build_candidates(labels: Column, segments: Column) -> Column:
        host_suffixes = F.transform(
            index_range(F.least(F.size(labels), F.lit(max_host_depth))),
            lambda i: F.slice(labels, -(i + 1), i + 1),
        )
        prefix_lengths = index_range(
            F.least(F.size(segments), F.lit(max_path_depth)) + 1
        )
        return F.flatten(
            F.transform(
                host_suffixes,
                lambda host: F.transform(
                    prefix_lengths, lambda n: _entry(host, F.slice(segments, 1, n))
                ),
            )
        )

    return let(
        _labels(url_col),
        lambda labels: let(
            _path_segments(url_col), lambda path: build_candidates(labels, path)
        ),
    )
