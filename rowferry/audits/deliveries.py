"""Audits of the publisher's per-message delivery reports; a null `error_text` means success."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_undelivered_records(reports: DataFrame) -> DataFrame:
    """Return `object_key, record_no` for records that failed on every delivery attempt."""
    always_failed = F.every(F.col("error_text").isNotNull()).alias("always_failed")
    records = reports.groupBy("object_key", "record_no").agg(always_failed)
    return records.filter("always_failed").drop("always_failed")


def delivery_summary(reports: DataFrame) -> DataFrame:
    """Deduplicate the delivery reports and aggregate them by file.

    `delivered` and `failed` count delivery attempts. `undelivered_records` counts records with no
    successful attempt, and `multiplied_records` counts records delivered more than once.
    `top_error` is the most frequent error, with ties going to the one that sorts first.
    """
    attempts = reports.distinct()
    record_counts = attempts.groupBy("object_key", "record_no").agg(
        F.count_if(F.col("error_text").isNull()).alias("delivered"),
        F.count("error_text").alias("failed"),
    )
    file_counts = record_counts.groupBy("object_key").agg(
        F.sum("delivered").alias("delivered"),
        F.sum("failed").alias("failed"),
        F.count_if(F.col("delivered") == 0).alias("undelivered_records"),
        F.count_if(F.col("delivered") > 1).alias("multiplied_records"),
    )
    errors = (
        attempts.dropna(subset=["error_text"])
        .groupBy("object_key", "error_text")
        .count()
    )
    top_error = F.min(F.struct(-F.col("count"), "error_text"))["error_text"].alias(
        "top_error"
    )
    return file_counts.join(
        errors.groupBy("object_key").agg(top_error), "object_key", "left"
    )
