"""Read CSV files whose headers, encodings and sizes are not known in advance.

Spark's CSV reader maps fields by position, cannot distinguish empty fields from missing ones, and
replaces invalid UTF-8 bytes. These readers instead produce *blocks*, chunks of raw records whose
fields `rowferry.operators.csv_records` maps to column names:

    object_key, last_modified   source file metadata
    problem                     null, 'not_utf8' or 'unreadable'
    header                      the fields of the file's first record; null if it has none
    first_record_no             1-based position of the block's first record, excluding the header
    records                     up to `RECORDS_PER_BLOCK` unparsed records

Every file produces at least one block, so that files without records can be accounted for. The
blocks of a large file are distributed across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.csv_text import (
    first_record,
    split_record_chunks,
    split_fields,
    split_records,
)
from rowferry.functions.once import compute_once
from rowferry.functions.text import decode_utf8, strip_bom
from rowferry.session import get_parallelism, get_shuffle_partitions
from rowferry.sources.file_pieces import (
    NOT_UTF8,
    read_pieces,
    plan_split_files,
    plan_whole_files,
)

RECORDS_PER_BLOCK = 2_000
SPLIT_BYTES = 16 * 2**20

_LARGE_OBJECT_BYTES = 2**20
_TASK_BYTES = 128 * 2**20
_OPEN_COST_BYTES = 64 * 2**10


def blocks_from_objects(objects: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Read blocks from files stored in a table as `object_key, last_modified, content`.

    The table is scanned once, then repartitioned by block so large files are parsed in parallel.
    `carry` lists extra columns to pass through from each file to its blocks.
    """
    files_df = objects.withColumns(
        {
            "problem": F.lit(None).cast("string"),
            "first_record_no": F.lit(1).cast("bigint"),
        }
    )
    num_partitions = get_shuffle_partitions(objects.sparkSession)
    return _build_blocks(_runs(files_df, carry).repartition(num_partitions), carry)


def headers_from_objects(objects: DataFrame) -> DataFrame:
    """Return `object_key, last_modified, header` for each readable file that has a header."""
    header_line = compute_once(first_record(_decode_content())).alias("line")
    lines_df = objects.select("object_key", "last_modified", header_line).dropna(
        subset=["line"]
    )
    return lines_df.select(
        "object_key", "last_modified", split_fields(F.col("line")).alias("header")
    )


def blocks_from_files(
    files_df: DataFrame, root: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read blocks from a materialized listing of files under `root`.

    `files_df` has `object_key, last_modified, size_bytes` and is evaluated more than once. Files
    larger than `split_bytes` are read by multiple tasks.
    """
    size = F.col("size_bytes")
    parallelism = get_parallelism(files_df.sparkSession)
    aggregates = F.count("*"), F.sum(size), F.max(size)
    file_count, total_bytes, max_bytes = files_df.agg(
        *map(F.zeroifnull, aggregates)
    ).first()
    num_partitions = max(
        parallelism,
        math.ceil((total_bytes + file_count * _OPEN_COST_BYTES) / _TASK_BYTES),
    )
    plan_df = plan_whole_files(files_df.filter(size <= split_bytes))
    if max_bytes > split_bytes:
        large_files_df = files_df.filter(size > split_bytes)
        plan_df = plan_df.union(
            plan_split_files(large_files_df, root, split_bytes, num_partitions)
        )
    else:
        num_partitions = min(num_partitions, max(file_count, 1))
    chunks_df = _runs(read_pieces(plan_df.repartition(num_partitions), root))
    # In a small load, a single piece can exceed the average bytes per core and cause skew.
    is_skewed = min(max_bytes, split_bytes) > max(
        total_bytes / parallelism, _LARGE_OBJECT_BYTES
    )
    return _build_blocks(chunks_df.repartition(parallelism) if is_skewed else chunks_df)


def _decode_content() -> Column:
    return decode_utf8(strip_bom(F.col("content")))


def _runs(pieces_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Decode `content` and split it into one text chunk per block."""
    text = F.col("text")
    decoded_df = pieces_df.withColumn("text", _decode_content()).withColumns(
        {
            "problem": F.coalesce("problem", F.when(text.isNull(), NOT_UTF8)),
            "header": first_record(text),
        }
    )
    file_columns = (
        "object_key",
        "last_modified",
        "problem",
        "header",
        "first_record_no",
    )
    chunks = F.posexplode_outer(split_record_chunks(text, RECORDS_PER_BLOCK)).alias(
        "run_no", "run"
    )
    return decoded_df.select(*file_columns, *carry, chunks)


def _build_blocks(chunks_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    record_offset = F.zeroifnull("run_no").cast("bigint") * RECORDS_PER_BLOCK
    return chunks_df.select(
        "object_key",
        "last_modified",
        "problem",
        split_fields(F.col("header")).alias("header"),
        (F.col("first_record_no") + record_offset).alias("first_record_no"),
        split_records(F.coalesce("run", F.lit(""))).alias("records"),
        *carry,
    )
