"""Capacity planning jobs that estimate state size, replication lag, key skew and scan bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.text import parse_value
from rowferry.functions.times import micros_between
from rowferry.jobs.snapshot import EMPLOYEES, table
from rowferry.operators import sketches
from rowferry.operators.json_objects import parse_objects, extract_scalar_field
from rowferry.operators.key_filter import KeyBloomFilter
from rowferry.session import new_scratch_dir


def approx_dedup_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct id strings to size the consumer's dedup state."""
    ids_df = extract_scalar_field(
        table(spark, data_dir, "topic_messages"), "id", EMPLOYEES.columns, into="id"
    )
    growth_df = sketches.estimate_distinct_growth(
        ids_df.select(_appended_on(), "id"), "appended_on", "id"
    )
    return growth_df.toDF("appended_on", "message_count", "day_ids", "ids_to_date")


def approx_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily lag percentiles, in microseconds from source change to message append."""
    cursor = EMPLOYEES.cursor
    messages_df = parse_objects(
        table(spark, data_dir, "topic_messages"), [cursor], EMPLOYEES.columns
    )
    changed_at = parse_value(F.col("record")[cursor], EMPLOYEES.type_of(cursor))
    lag = micros_between(changed_at, F.col("appended_at")).alias("lag")
    percentiles = (50, 95, 99)
    quantiles = sketches.approx_integer_quantiles(
        F.col("lag"), [p / 100 for p in percentiles]
    )
    grouped_by_date = (
        messages_df.select(_appended_on(), lag).dropna().groupBy("appended_on")
    )
    return grouped_by_date.agg(
        F.count("*").alias("message_count"),
        *(quantiles[i].alias(f"p{p}_lag") for i, p in enumerate(percentiles)),
        F.max("lag").alias("max_lag"),
    )


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: ids that account for roughly 0.1% or more of the source rows."""
    return sketches.find_heavy_hitters(
        table(spark, data_dir, "employee_data"), "id", one_in=1000
    )


def approx_known_id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source id may exist in the target, using a persisted Bloom filter."""
    target_df = table(spark, data_dir, "emp_details")
    bloom_filter = KeyBloomFilter.build(
        target_df, new_scratch_dir(spark, "key-filter"), ["id"]
    )
    return bloom_filter.probe(
        table(spark, data_dir, "employee_data").dropna(subset=["id"])
    )


def approx_scan_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose 15 ids that split the source into 16 ranges of similar size for a parallel read."""
    bounds_df = sketches.compute_scan_bounds(
        table(spark, data_dir, "employee_data"), "id", ranges=16
    )
    return bounds_df.withColumnRenamed("upper_bound", "upper_id")


def _appended_on() -> Column:
    return F.col("appended_at").cast("date").alias("appended_on")
