"""Row-level conversions between source rows, messages, string records and items.

All conversions use built-in expressions and support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, IntegralType, LongType, StringType

from rowferry.functions.once import compute_once
from rowferry.functions.text import (
    drop_zero_fraction,
    format_value,
    parse_date,
    parse_integer,
    parse_value,
    decode_utf8,
)
from rowferry.operators.json_objects import (
    QUOTE_FREE_STRING_PATTERN,
    parse_objects,
    parse_slow_path,
    flag_fast_path,
)
from rowferry.spec import TableSpec

# Patterns whose matches are guaranteed to parse as the corresponding type.
_FAST_PATH_PATTERNS = {
    StringType(): QUOTE_FREE_STRING_PATTERN,
    IntegerType(): "[0-9]{1,9}",
    LongType(): "[0-9]{1,18}",
}


def rows_to_json(
    df: DataFrame, columns: Sequence[str], into: str = "value"
) -> DataFrame:
    """Add a column with each row serialized as a UTF-8 JSON object of strings, preserving nulls."""
    string_columns = [
        format_value(F.col(name), df.schema[name].dataType).alias(name)
        for name in columns
    ]
    return df.withColumn(into, _json_payload(F.struct(*string_columns)))


def payload_to_text(messages: DataFrame, payload: str = "value") -> DataFrame:
    """Replace the payload with its decoded text, `payload` (null if not UTF-8), and `value_bytes`."""
    return messages.select(
        *(name for name in messages.columns if name != payload),
        decode_utf8(F.col(payload)).alias("payload"),
        F.length(payload).cast("bigint").alias("value_bytes"),
    )


def flatten_record(
    df: DataFrame, struct_column: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return `keep_columns` followed by the fields of a struct column."""
    return df.select(*keep_columns, f"{struct_column}.*")


def json_to_records(
    messages: DataFrame, spec: TableSpec, keep_columns: Sequence[str]
) -> DataFrame:
    """Flatten each payload into item columns as strings. `is_object` is false if malformed."""
    parsed = parse_objects(messages, spec.item_columns, spec.columns)
    flagged = parsed.withColumn("is_object", F.col("record").isNotNull())
    return flatten_record(flagged, "record", [*keep_columns, "is_object"])


def parse_dates(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse `yyyy-MM-dd` string columns as dates; invalid values become null."""
    return records.withColumns({name: parse_date(F.col(name)) for name in columns})


def cast_integers(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to 64-bit integers; invalid values become null."""
    return records.withColumns({name: parse_integer(F.col(name)) for name in columns})


def format_dates(
    df: DataFrame, columns: Sequence[str], null_text: str | None = None
) -> DataFrame:
    """Format date or time columns as ISO strings, replacing nulls with `null_text`."""
    formatted = {
        name: format_value(F.col(name), df.schema[name].dataType) for name in columns
    }
    return df.withColumns(
        {name: F.coalesce(formatted[name], F.lit(null_text)) for name in columns}
    )


def shape_items(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert the string struct `record` to the typed struct `item`, and add `reason`.

    `reason` is null for a valid item. Otherwise it is `bad_<column>` for the first mandatory
    column that is missing or cannot be parsed.
    """
    record = F.col("record")

    def parse_field(name: str) -> Column:
        text = record[name]
        value = parse_value(text, spec.type_of(name))
        # A date string that parses is already in the format used by items.
        return F.when(value.isNotNull(), text) if name in spec.text_dates else value

    item = F.struct(*(parse_field(name).alias(name) for name in spec.item_columns))
    return _validate_and_fill_dates(
        records.withColumn("item", compute_once(item)), spec
    )


def source_to_items(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the `item` and `reason` that the CSV and message pipeline would produce for each row.

    CSV does not distinguish null from empty strings, so null strings become ''.
    """

    def convert_field(name: str) -> Column:
        if name in spec.text_dates:
            return format_value(F.col(name), spec.type_of(name))
        return (
            F.coalesce(name, F.lit(""))
            if spec.type_of(name) == StringType()
            else F.col(name)
        )

    item = F.struct(*(convert_field(name).alias(name) for name in spec.item_columns))
    return _validate_and_fill_dates(source.withColumn("item", item), spec)


def decode_messages(
    messages: DataFrame, spec: TableSpec, only: Sequence[str] | None = None
) -> DataFrame:
    """Add each message's string `record`, `item`, `changed_at` timestamp and rejection `reason`.

    `reason` is null for a valid message. Otherwise it is the first applicable of `empty`,
    `not_json_object` and the reasons from `shape_items`. If `only` is given, parsing is
    limited to those columns plus the ones needed for validation and ordering.
    """
    read_spec = spec if only is None else spec.narrowed(*only)
    changed_at = parse_value(F.col("record")[spec.cursor], spec.type_of(spec.cursor))
    items = shape_items(
        parse_objects(messages, read_spec.columns, spec.columns), read_spec
    )
    return items.withColumns(
        {"reason": _message_rejection_reason(), "changed_at": changed_at}
    )


def validate_messages(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Add only the `reason` column of `decode_messages`, at a fraction of its cost.

    Most messages match the publisher's format for a valid row and are accepted without parsing.
    """
    field_patterns = dict.fromkeys(spec.columns, QUOTE_FREE_STRING_PATTERN)
    field_patterns |= {
        name: _FAST_PATH_PATTERNS.get(spec.type_of(name)) for name in spec.mandatory
    }
    if not all(field_patterns.values()):
        return decode_messages(messages, spec, only=()).select(
            *messages.columns, "reason"
        )
    read_spec = spec.narrowed()
    parsed, record = parse_slow_path(
        flag_fast_path(messages, field_patterns), read_spec.item_columns
    )
    items = shape_items(parsed.withColumn("record", compute_once(record)), read_spec)
    reason = F.when(~F.col("is_usual"), _message_rejection_reason())
    return items.select(*messages.columns, reason.alias("reason"))


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return df.filter(F.col("reason").isNull())


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return df.filter(F.col("reason").isNotNull())


def repair_whole_numbers(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Repair and return the messages rejected only for integers formatted like '30.0'.

    Exporters that store nullable integers as floats produce this format. Other values, such as
    '3.5' and '1e5', remain invalid. Each repaired message gets a new `value` and its `item`.
    """
    repaired_record = F.col("record")
    for name in spec.mandatory:
        if isinstance(spec.type_of(name), IntegralType):
            repaired_record = repaired_record.withField(
                f"`{name}`", drop_zero_fraction(F.col("record")[name])
            )
    rejected = parse_objects(
        filter_rejected(validate_messages(messages, spec)), spec.columns
    )
    recovered = filter_valid(
        shape_items(rejected.withColumn("record", repaired_record), spec)
    )
    return recovered.withColumn("value", _json_payload(F.col("record"))).select(
        *messages.columns, "item"
    )


def _json_payload(record: Column) -> Column:
    return F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")


def _message_rejection_reason() -> Column:
    return (
        F.when(F.coalesce(F.length("value"), F.lit(0)) == 0, "empty")
        .when(F.col("record").isNull(), "not_json_object")
        .otherwise(F.col("reason"))
    )


def _validate_and_fill_dates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the rejection `reason` for each `item`, then fill in its missing dates."""
    item = filled_item = F.col("item")
    reason = F.coalesce(
        *(F.when(F.isnull(item[name]), f"bad_{name}") for name in spec.mandatory)
    )
    for name in spec.text_dates:
        filled_item = filled_item.withField(
            f"`{name}`", F.coalesce(item[name], F.lit(spec.missing_date))
        )
    return df.withColumns({"item": filled_item, "reason": reason})
