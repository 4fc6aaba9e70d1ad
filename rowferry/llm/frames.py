"""DataFrame helpers for packing documents, building join keys, checkpointing and skewed joins."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from rowferry.session import (
    default_settings,
    materialize,
    get_shared_dir,
    get_shuffle_partitions,
)
from rowferry.storage import Folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Small row groups allow data skipping. Dictionary encoding does not help hashes or distinct texts.
_CHECKPOINT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(2**20),
    "parquet.enable.dictionary": "false",
}


def pack_document() -> Column:
    """Pack all columns into a `document` struct to avoid collisions with intermediate columns."""
    return F.struct("*").alias("document")


def unpack_document(
    rows: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Unpack the `document` struct and append `extra_columns`, replacing same-named fields."""
    extra_columns = extra_columns or {}
    extra_names = {name.lower() for name in extra_columns}
    retained_names = [
        name
        for name in rows.schema["document"].dataType.names
        if name.lower() not in extra_names
    ]
    return rows.select(
        *(F.col("document")[name].alias(name) for name in retained_names),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def text_key() -> Column:
    """Return a composite `key` of document id and text hash that sorts by id, nulls first.

    Unlike the id alone, it is a safe join key when ids are null or duplicated.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("content")).alias("key")


def row_key(docs: DataFrame) -> Column:
    """Return a `key` like `text_key`, but hashed over all columns of `docs`."""
    hash_inputs = []
    for field in docs.schema:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        # xxhash64 skips nulls, and casting a nested value to string loses its element boundaries.
        hash_inputs += [F.isnull(column), column.cast("string")]
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            hash_inputs.append(F.to_json(column))
    return F.struct("doc_id", F.xxhash64(*hash_inputs).alias("content")).alias("key")


def checkpoint_and_cleanup(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory and clean up the upstream shuffle files."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # Spark reads the setting when a DataFrame is created.
        rows_with_cleanup = rows.select("*")
    return materialize(rows_with_cleanup)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `checkpoint_and_cleanup`, but write compressed Parquet that is deleted on context exit.

    A checkpoint of text is twice as large and persists until it is garbage collected. Any DataFrame
    derived from these rows must be materialized inside the `with` block.
    """
    spark = rows.sparkSession
    with Folder(spark, get_shared_dir(spark)).staging() as staging_dir:
        path = f"{staging_dir}/rows"
        with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.options(**_CHECKPOINT_WRITE_OPTIONS).parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


def join_spread(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, with a `lookup` of any size.

    The rows are salted by a hash of `spread_by`, and each lookup row is replicated only for the
    salts that occur with its key. `rows` is read twice. `how` is "inner" or "left".
    """
    num_salts = get_shuffle_partitions(rows.sparkSession) * 4
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts))
    )
    salted_lookup = salted_rows.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted_rows.join(salted_lookup, [*on, "_salt"], how).drop("_salt")
