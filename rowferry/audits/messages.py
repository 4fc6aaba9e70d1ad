"""Audits of a topic's messages and of the data that a load silently drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.text import parse_date, parse_integer
from rowferry.operators.json_objects import (
    extract_object_members,
    parse_objects,
    extract_scalar_field,
)
from rowferry.operators.records import filter_valid, decode_messages
from rowferry.operators.timeline import Timeline, previous_non_null
from rowferry.sources.topic import ARRIVAL_COLUMNS
from rowferry.spec import TableSpec


def find_unparseable_dates(
    messages: DataFrame, spec: TableSpec, field: str
) -> DataFrame:
    """Group non-empty, unparseable date strings in `field` by `shape` (digits masked as 9)."""
    text = F.col("text")
    strings = extract_scalar_field(
        messages, field, spec.columns, into="text", numbers=False
    )
    invalid_counts = (
        strings.filter((text != "") & parse_date(text).isNull()).groupBy(text).count()
    )
    return invalid_counts.groupBy(
        F.regexp_replace("text", "[0-9]", "9").alias("shape")
    ).agg(
        F.sum("count").alias("message_count"),
        F.count("*").alias("distinct_values"),
        F.min("text").alias("example"),
    )


def find_key_format_collisions(
    messages: DataFrame, spec: TableSpec, key: str
) -> DataFrame:
    """Find integer keys that arrive in multiple string formats, such as '7' and '007'."""
    parsed = parse_objects(messages, [key], spec.columns)
    raw_keys = parsed.groupBy(F.col("record")[key].alias("spelling")).count()
    parsed_keys = raw_keys.withColumn(key, parse_integer(F.col("spelling"))).dropna(
        subset=[key]
    )
    key_formats = parsed_keys.groupBy(key).agg(
        F.count("*").alias("spelling_count"),
        F.array_join(F.sort_array(F.collect_list("spelling")), "|").alias("spellings"),
        F.sum("count").alias("message_count"),
    )
    return key_formats.filter(F.col("spelling_count") > 1)


def profile_schema_drift(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Report message count, time range and schema membership per top-level field and JSON type."""
    by_schema = extract_object_members(messages, spec.columns).groupBy("names", "kinds")
    stats = by_schema.agg(
        F.count("*").alias("message_count"),
        F.min("appended_at").alias("first_seen"),
        F.max("appended_at").alias("last_seen"),
    )
    by_field = stats.select("*", F.inline(_deduplicate_fields())).groupBy(
        "field_name", "json_kind"
    )
    return by_field.agg(
        F.sum("message_count").alias("message_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.col("field_name").isin(*spec.item_columns).alias("in_schema"),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find offset gaps within each partition, with the append times before and after each gap."""
    timeline = Timeline(["partition_no"], ["msg_offset"])
    prev_message = previous_non_null(F.struct("msg_offset", "appended_at"))
    with_prev = timeline.scan(
        timeline.split(messages.select(*ARRIVAL_COLUMNS)), lower=prev_message
    )
    gaps = with_prev.select(
        "partition_no",
        (F.col("lower.msg_offset") + 1).alias("first_missing"),
        (F.col("msg_offset") - 1).alias("last_missing"),
        (F.col("msg_offset") - F.col("lower.msg_offset") - 1).alias("missing_count"),
        F.col("lower.appended_at").alias("before_at"),
        F.col("appended_at").alias("after_at"),
    )
    return gaps.filter(F.col("missing_count") > 0)


def suppressed_updates(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Find keys whose updates are dropped by a first-write-wins load.

    `dropped_updates` counts later messages that differ from the first item, and `harmless_repeats`
    counts its duplicates. `stale_fields` lists the fields that differ between the latest item and
    the first (stored) one.
    """
    arrival = F.struct(*ARRIVAL_COLUMNS)
    valid = filter_valid(decode_messages(messages, spec))
    versions = valid.groupBy("item").agg(
        F.count("*").alias("copies"),
        F.min(arrival).alias("since"),
        F.max(arrival).alias("until"),
    )
    key_summary = versions.groupBy(
        *(F.col("item")[name].alias(name) for name in spec.keys)
    ).agg(
        F.min_by(F.struct("item", "copies"), "since").alias("_first"),
        F.max_by("item", "until").alias("_last"),
        F.sum("copies").alias("_messages"),
    )
    stale_fields = (
        F.when(~F.col("_first.item")[name].eqNullSafe(F.col("_last")[name]), name)
        for name in sorted(spec.item_columns)
    )
    report = key_summary.select(
        *spec.keys,
        (F.col("_messages") - F.col("_first.copies")).alias("dropped_updates"),
        (F.col("_first.copies") - 1).alias("harmless_repeats"),
        F.concat_ws(",", *stale_fields).alias("stale_fields"),
    )
    return report.filter(F.col("dropped_updates") > 0)


def _deduplicate_fields() -> Column:
    """Zip `names` with `kinds`, keeping only the last occurrence of each field name."""
    names = F.col("names")
    members = F.arrays_zip(names.alias("field_name"), F.col("kinds").alias("json_kind"))

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(names, index + 2, F.size(names)), member["field_name"]
        )

    has_duplicates = F.size(F.array_distinct(names)) < F.size(names)
    return F.when(has_duplicates, F.filter(members, is_last_occurrence)).otherwise(
        members
    )
