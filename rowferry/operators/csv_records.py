"""Convert blocks from `rowferry.sources.csv_blocks` into named records and messages.

Fields are matched by each file's exact header names. Empty fields are '' and missing fields are
null. Fields beyond the header are dropped, and duplicate header names use the last occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.csv_text import split_fields

# Columns that identify a record's source and define its arrival order.
LINEAGE_COLUMNS = ("last_modified", "object_key", "record_no")


def is_csv_file() -> Column:
    """Return whether `object_key` ends in '.csv' (case-sensitive)."""
    return F.col("object_key").endswith(".csv")


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Filter a file listing to CSV files."""
    return files.filter(is_csv_file())


def unprocessed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files that are not in the ledger, matching on `object_key` only."""
    return files.join(ledger.select("object_key").distinct(), "object_key", "left_anti")


def get_unreadable_files(blocks: DataFrame) -> DataFrame:
    """Return `object_key` and `problem` for each file that could not be read."""
    return blocks.filter(F.col("problem").isNotNull()).select("object_key", "problem")


def blocks_to_records(
    blocks: DataFrame,
    columns: Sequence[str],
    keep_empty: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per record: lineage columns, the string struct `record`, and `surplus_fields`.

    `surplus_fields` is the record's field count minus the header's. With `keep_empty`, an empty
    block yields one row with a null `record_no`, preserving its `problem` and `has_header`.
    `carry` lists additional block columns to pass through to each record.
    """
    header_indices = F.array(*(_last_header_index(F.lit(name)) for name in columns))
    fields = F.col("fields")
    positions = F.col("positions")
    values = (
        F.get(fields, F.get(positions, i)).alias(name) for i, name in enumerate(columns)
    )
    header_columns = {"positions": header_indices, "width": F.array_size("header")}
    return _explode_blocks(blocks, header_columns, keep_empty).select(
        *LINEAGE_COLUMNS,
        F.struct(*values).alias("record"),
        (F.array_size("fields") - F.col("width")).alias("surplus_fields"),
        "problem",
        F.col("width").isNotNull().alias("has_header"),
        *carry,
    )


def blocks_to_messages(blocks: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Return one message per record: lineage columns and `value`, a JSON object of all fields.

    `only` restricts the result to records that match it on `object_key` and `record_no`.
    """
    names = F.array_distinct("header")
    header_columns = {
        "names": names,
        "positions": F.transform(names, _last_header_index),
        "plain_width": F.when(F.size(names) == F.size("header"), F.size(names)),
    }
    values = F.when(
        F.size("fields") == F.col("plain_width"), F.col("fields")
    ).otherwise(F.transform("positions", lambda position: F.get("fields", position)))
    payload = F.to_json(F.map_from_arrays("names", values)).cast("binary")
    records = _explode_blocks(blocks, header_columns)
    if only is not None:
        records = records.join(only, ["object_key", "record_no"], "left_semi")
    return records.select(*LINEAGE_COLUMNS, payload.alias("value"))


def _last_header_index(name: Column) -> Column:
    position_from_end = F.array_position(F.reverse("header"), name)
    return F.when(position_from_end > 0, F.size("header") - position_from_end).cast(
        "int"
    )


def _explode_blocks(
    blocks: DataFrame, header_columns: dict[str, Column], keep_empty: bool = False
) -> DataFrame:
    """Explode blocks into `fields` and `record_no`, evaluating `header_columns` once per block."""
    # Spark inserts a filter before an inner explode, which would split the records a second time.
    indexed_records = F.posexplode_outer("records").alias("place", "written")
    exploded = blocks.withColumns(header_columns).select("*", indexed_records)
    filtered = exploded if keep_empty else exploded.filter(F.col("place").isNotNull())
    record_no = F.col("first_record_no") + F.col("place")
    return filtered.withColumns(
        {"record_no": record_no, "fields": split_fields(F.col("written"))}
    )
