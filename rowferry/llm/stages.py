"""Pipeline stages from raw corpus to training shards, each `(spark, docs, data_dir) -> DataFrame`.

Every stage but the last returns the same columns as `docs`, including extra ones, and all return no
rows for empty input. See each operator's docstring for how it handles nulls, ties and duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.jobs.snapshot import table
from rowferry.llm.curriculum import (
    build_annealing_schedule,
    plan_curriculum,
    apply_training_order,
)
from rowferry.llm.decontamination import drop_contaminated
from rowferry.llm.quality import keep_clean_documents
from rowferry.llm.queries import N_SHARDS
from rowferry.llm.sharding import shard_documents
from rowferry.llm.simhash import drop_near_duplicates
from rowferry.session import new_scratch_dir
from rowferry.storage import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality lines and documents, including null and blank texts; recompute `n_chars`."""
    clean_docs = keep_clean_documents(docs)
    if "n_chars" not in docs.columns:
        return clean_docs
    return clean_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that contain an item from the `benchmark` table; null and blank texts are kept."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each row zero to three times, in training order; rows with no words are dropped."""
    return apply_training_order(
        docs, plan_curriculum(docs, build_annealing_schedule(docs))
    )


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or overwrite `shard` and `slot` on every row, including nulls and duplicates."""
    return shard_documents(docs, N_SHARDS)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run `write_stages`, in a scratch directory by default, and return the last stage's output."""
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    *_, (_, docs) = write_stages(spark, stages, data_dir, output_dir)
    return docs


def write_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
    resume: bool = False,
) -> Iterator[tuple[str, DataFrame]]:
    """Run the stages on the `documents` table, yielding each stage's output path and DataFrame.

    Each stage writes Parquet to a new directory named after it, which the next stage reads. With
    `resume`, leading stages completed by an earlier run on the same input are loaded instead of
    recomputed. Any other completed stage raises an error, since it may come from different input.
    Partial output of an interrupted run is left in place, and the stage writes to `<name>-attempt-2`.
    """
    output = Folder(spark, output_dir)
    docs = table(spark, data_dir, "documents")
    for name, stage in stages:
        path, is_finished = _resolve_attempt(output, name)
        if is_finished and not resume:
            raise FileExistsError(path)
        if not is_finished:
            stage(spark, docs, data_dir).write.parquet(path)
            resume = False
        docs = spark.read.parquet(path)
        yield path, docs


def _resolve_attempt(output: Folder, name: str) -> tuple[str, bool]:
    """Return `(path, is_finished)` for a stage's completed attempt, or else for its next attempt."""
    for attempt in count(1):
        dir_name = name if attempt == 1 else f"{name}-attempt-{attempt}"
        is_finished = output.holds(f"{dir_name}/_SUCCESS")
        if is_finished or not output.holds(dir_name):
            return output.child(dir_name), is_finished
