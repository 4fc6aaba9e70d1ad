"""Audits of landing zone files. `blocks` arguments come from `rowferry.sources.csv_blocks`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.operators.csv_records import blocks_to_records, is_csv_file
from rowferry.operators.records import shape_items
from rowferry.operators.skew import join_group_summary
from rowferry.session import materialize
from rowferry.spec import TableSpec


def audit_files(objects: DataFrame, blocks: DataFrame, spec: TableSpec) -> DataFrame:
    """Report the expected result of publishing each object, given the CSV files' `blocks`.

    `status` is `ignored` (not a CSV file), the file's `problem`, `empty`, `header_only` or `ok`.
    The counts cover all records, records with fewer or more fields than the header, and records
    that a load would reject.
    """
    records = shape_items(
        blocks_to_records(blocks, spec.columns, keep_empty=True), spec
    )
    is_record = F.col("record_no").isNotNull()
    counts = {
        "record_count": F.count_if(is_record),
        "short_records": F.count_if(F.col("surplus_fields") < 0),
        "long_records": F.count_if(F.col("surplus_fields") > 0),
        "invalid_records": F.count_if(is_record & F.col("reason").isNotNull()),
    }
    status = F.coalesce(
        F.max("problem"),
        F.when(F.bool_or(is_record), "ok").when(F.bool_or("has_header"), "header_only"),
        F.lit("empty"),
    )
    audited = records.groupBy("object_key").agg(
        status.alias("status"), *(count.alias(name) for name, count in counts.items())
    )
    ignored = objects.filter(~is_csv_file()).select(
        "object_key",
        F.lit("ignored").alias("status"),
        *(F.lit(0).alias(name) for name in counts),
    )
    return audited.unionByName(ignored)


def header_drift(files: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Report each distinct `header` with its file count, time range and column differences."""
    renamed = files.withColumnRenamed("header", "names")
    by_header = renamed.groupBy(F.array_join("names", ",").alias("header"))
    names = F.min("names")
    expected = F.lit(list(expected_columns))
    extra_columns = F.filter(names, lambda name: ~F.array_contains(expected, name))
    return by_header.agg(
        F.count("*").alias("file_count"),
        F.min("last_modified").alias("first_seen"),
        F.max("last_modified").alias("last_seen"),
        F.array_join(F.array_except(expected, names), ",").alias("missing_columns"),
        F.array_join(extra_columns, ",").alias("extra_columns"),
        (
            F.array_intersect(names, expected) != F.array_intersect(expected, names)
        ).alias("reordered"),
    )


def repeated_exports(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find files that duplicate records from earlier files, for example after an export retry.

    Records are compared by a SHA-256 digest of `columns`. `blocks` is scanned once and must
    include a `checksum` of each file's bytes.

    Returns `object_key, record_count, repeated_records`, plus `repeats_from` (the earliest file
    with a matching record) and `is_copy` (whether the file is an exact copy of an earlier one).
    """
    file = F.struct("last_modified", "object_key").alias("file")
    digest = F.unhex(F.sha2(F.to_json("record"), 256)).alias("digest")
    checksum = F.when(F.col("record_no") == 1, F.col("checksum")).alias("checksum")
    records = blocks_to_records(blocks, columns, carry=["checksum"])
    digest_counts = materialize(records.groupBy(digest, file, checksum).count())
    record_counts = digest_counts.groupBy("file").agg(
        F.sum("count").alias("record_count")
    )
    duplicate_counts = (
        _find_cross_file_duplicates(digest_counts, "digest")
        .groupBy("file")
        .agg(
            F.sum("count").alias("repeated_records"),
            F.min("first_file")["object_key"].alias("repeats_from"),
        )
    )
    copies = _find_cross_file_duplicates(
        digest_counts.select("file", "checksum").dropna(), "checksum"
    )
    joined = record_counts.join(duplicate_counts, "file").join(copies, "file", "left")
    is_copy = F.col("checksum").isNotNull().alias("is_copy")
    return joined.select(
        "file.object_key", "record_count", "repeated_records", "repeats_from", is_copy
    )


def audit_ledger(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Find files that were processed more than once, or overwritten or deleted afterwards."""
    processed = ledger.groupBy("object_key").agg(
        F.count_distinct("processed_at").alias("times_processed"),
        F.max("processed_at").alias("last_processed"),
    )
    last_modified = F.col("last_modified")
    flags = {
        "is_gone": last_modified.isNull(),
        "is_overwritten": last_modified.isNotNull()
        & (last_modified > F.col("last_processed")),
    }
    return (
        processed.join(
            objects.select("object_key", last_modified), "object_key", "left"
        )
        .withColumns(flags)
        .filter(
            F.col("is_gone") | F.col("is_overwritten") | (F.col("times_processed") > 1)
        )
        .drop("last_modified")
    )


def _find_cross_file_duplicates(df: DataFrame, value: str) -> DataFrame:
    """Return rows whose `value` also appears in an earlier `file`, with `first_file` added."""
    aggs = [F.min("file").alias("first_file"), F.count("*").alias("files")]
    duplicates = join_group_summary(
        df, [value], aggs, "file", having=F.col("files") > 1
    )
    return duplicates.filter(F.col("file") != F.col("first_file"))
