"""Spark session configuration and scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a UTC session with the web UI disabled; `settings` extend or override the defaults."""
    defaults = {
        "spark.app.name": "rowferry",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # The JVM does not JIT-compile larger methods, which wide tables would otherwise generate.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Recording the call site of every column operation doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return SparkSession.builder.config(
        map={**defaults, **(settings or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="rowferry-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which determines how widely hot keys are spread."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions within the block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def forced_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override the session config with `settings`, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
