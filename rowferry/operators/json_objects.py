"""Strict parsing of each message's `value` as a JSON object.

A value is accepted only if it is valid UTF-8 and exactly one well-formed JSON object. Keys are
matched exactly, and duplicate keys use the last value. This module works around the limitations
of `from_json`, which on its own would tolerate malformed values, ignore content after the first
object, reformat the number 1e5 as '100000.0', not distinguish "1" from 1, and reject deep nesting
and very long keys.

Nearly all messages in a topic share a *layout*: the same keys in the same order, all with string
values. A fast path matches these with a single regex and extracts their fields by splitting on
quotes. The layout affects only performance, never the result.
"""

from __future__ import annotations

import json
import operator
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import cache, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from rowferry.functions import arrays
from rowferry.functions.once import compute_once, let
from rowferry.functions.text import decode_utf8

# String content allowed on the fast path: either no escapes, or any except an escaped quote.
# Java matches a list of characters twice as fast as a range.
_UNESCAPED_CHARS_PATTERN = (
    r'[^"\\' + "".join(rf"\x{codepoint:02x}" for codepoint in range(32)) + "]*"
)
QUOTE_FREE_STRING_PATTERN = rf"{_UNESCAPED_CHARS_PATTERN}(?:\\(?:[\\/bfnrt]|u\p{{XDigit}}{{4}}){_UNESCAPED_CHARS_PATTERN})*+"

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PREFIX = "s"
# A random string that does not occur in any payload.
_SENTINEL = uuid.uuid4().hex
# A quick check for a fraction, an exponent or -0. A false positive only costs a second parse.
_REFORMATTED_NUMBER_PATTERN = r":\s*+(?:-0|-?\d++[.eE][-+\deE]*+)\s*+[,}]"
_NESTED_VALUE_PATTERN = r":\s*+[\[{]"
_TOKEN_PATTERN = rf'"{_STRING_CONTENT_PATTERN}"|[\[\]{{}}]|[^"\[\]{{}} \t\r\n]++'
# The parser rejects keys over 50,000 bytes, and that limit is not configurable.
MAX_KEY_LENGTH = 12_500

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
}
_STRING_MAP_TYPE = MapType(StringType(), StringType())


def parse_objects(
    messages: DataFrame, fields: Sequence[str], layout: Sequence[str] | None = None
) -> DataFrame:
    """Add `record`, a struct of the given top-level fields as strings; null if not a valid object.

    Strings yield their content, numbers their original text, and arrays and objects their original
    text without whitespace between tokens. JSON nulls and missing keys yield null. `layout` must
    include all of `fields` and defaults to them.
    """
    flagged, fast_record = _parse_fast_path(messages, fields, layout or fields)
    parsed, slow_record = parse_slow_path(flagged, fields)
    record = F.when(F.col("is_usual"), fast_record).otherwise(slow_record)
    return parsed.select(*messages.columns, compute_once(record).alias("record"))


def extract_scalar_field(
    messages: DataFrame,
    field: str,
    layout: Sequence[str],
    into: str,
    numbers: bool = True,
) -> DataFrame:
    """Add `field` as text if it is a string, or a number when `numbers` is set; otherwise null."""
    flagged, fast_record = _parse_fast_path(messages, [field], layout)
    parsed, slow_record = parse_slow_path(flagged, [field])
    prefixed_key = _STRING_PREFIX + field
    prefixed_record = F.from_json(
        _stringify_nested_values(_prefix_strings(F.col("_text"))),
        _string_schema([prefixed_key]),
        _STRICT_JSON_OPTIONS,
    )
    is_allowed_type = _json_type(prefixed_record[prefixed_key]).isin(
        ["string", "number"] if numbers else ["string"]
    )
    record = F.when(F.col("is_usual"), fast_record).when(is_allowed_type, slow_record)
    return parsed.select(*messages.columns, compute_once(record[field]).alias(into))


def extract_object_members(messages: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Add `names`, the top-level keys in document order, and `kinds`, their values' JSON types.

    Both are null if `value` is not a valid object. Duplicate keys are listed once per occurrence.
    """
    is_fast_path = F.col("is_usual")
    prefixed_text = F.col("_marked")
    parsed = (
        flag_fast_path(messages, dict.fromkeys(layout, QUOTE_FREE_STRING_PATTERN))
        .withColumn("_marked", _prefix_strings(_slow_path_text()))
        .withColumn(
            "_frame",
            _parse_with_sentinel(
                prefixed_text,
                _stringify_nested_values(prefixed_text),
                _STRING_MAP_TYPE,
                seal_key="",
            ),
        )
    )
    members = _unwrap_parsed_object(seal_key="")
    may_be_truncated = members.isNotNull() & (F.length("value") > MAX_KEY_LENGTH)
    names = F.when(
        may_be_truncated, _extract_full_keys(decode_utf8(F.col("value")))
    ).otherwise(F.transform(F.map_keys(members), lambda key: F.substr(key, F.lit(2))))
    json_types = F.transform(F.map_values(members), _json_type)
    return parsed.select(
        *messages.columns,
        F.when(is_fast_path, F.lit(list(layout))).otherwise(names).alias("names"),
        F.when(is_fast_path, F.lit(["string"] * len(layout)))
        .otherwise(json_types)
        .alias("kinds"),
    )


def flag_fast_path(messages: DataFrame, field_patterns: Mapping[str, str]) -> DataFrame:
    """Add `is_usual`: whether `value` is an object of strings with exactly these keys, in order.

    `field_patterns` maps each key to a regex for its string content. False is inconclusive,
    because the same object can be serialized in other ways.
    """
    member_patterns = (
        f'{re.escape(_json_string(name))}: ?"{pattern}"'
        for name, pattern in field_patterns.items()
    )
    matches = decode_utf8(F.col("value")).rlike(
        r"\A\{" + ", ?".join(member_patterns) + r"\}\z"
    )
    return messages.withColumn("is_usual", matches.eqNullSafe(True))


def parse_slow_path(
    flagged: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Parse messages not matched by `flag_fast_path`; return all rows and the record expression."""
    steps, record = _slow_path_columns(tuple(fields))
    return reduce(DataFrame.withColumns, steps, flagged), record


@cache
def _slow_path_columns(
    fields: tuple[str, ...],
) -> tuple[list[dict[str, Column]], Column]:
    schema = _string_schema(fields)
    text = F.col("_text")
    flat_text = F.col("_flat")
    reparsed = F.from_json(_quote_numbers(flat_text), schema, _STRICT_JSON_OPTIONS)
    parsed_columns = {
        "_frame": _parse_with_sentinel(text, flat_text, schema, seal_key=fields[0]),
        "_exact": F.when(flat_text.rlike(_REFORMATTED_NUMBER_PATTERN), reparsed),
    }
    record = _unwrap_parsed_object(seal_key=fields[0])
    exact_record = F.when(record.isNotNull(), F.coalesce("_exact", record))
    return [
        {"_text": _slow_path_text()},
        {"_flat": _stringify_nested_values(text)},
        parsed_columns,
    ], exact_record


def _slow_path_text() -> Column:
    text = decode_utf8(F.col("value"))
    parser_input = F.when(
        F.length("value") > MAX_KEY_LENGTH, _truncate_keys(text)
    ).otherwise(text)
    return F.when(~F.col("is_usual"), parser_input)


def _truncate_keys(text: Column) -> Column:
    """Truncate well-formed keys to `MAX_KEY_LENGTH` characters without changing JSON validity."""
    char_pattern = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
    head = f"{char_pattern}{{{MAX_KEY_LENGTH}}}+"
    tail = f'{char_pattern}++"'
    skip_pattern = rf'(?:[^"]++|"(?!{head}{tail}\s*+:){_STRING_CONTENT_PATTERN}")*+'
    return F.regexp_replace(text, rf'\G({skip_pattern}"{head}){tail}', '$1"')


def _extract_full_keys(text: Column) -> Column:
    """Parse a well-formed object's keys as string values, which have no length limit."""
    key_pattern = rf'\G(?:[^"]++|"{_STRING_CONTENT_PATTERN}"(?!\s*+:))*+("{_STRING_CONTENT_PATTERN}")'
    raw_keys = F.array_join(
        F.regexp_extract_all(_stringify_nested_values(text), F.lit(key_pattern), 1), ","
    )
    return F.from_json(
        F.concat(F.lit("["), raw_keys, F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )


def _stringify_nested_values(text: Column) -> Column:
    """Encode each array or object nested in a well-formed object as a JSON string."""

    def get_depth_delta(token: Column) -> Column:
        return (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )

    def rewrite_token(token: Column, depth: Column) -> Column:
        return (
            F.when((depth == 2) & token.isin("[", "{"), F.concat(F.lit('"'), token))
            .when((depth == 1) & token.isin("]", "}"), F.concat(token, F.lit('"')))
            .when(depth > 1, F.regexp_replace(token, r'["\\]', r"\\$0"))
            .otherwise(token)
        )

    def rebuild_json(tokens: Column) -> Column:
        depths = arrays.accumulate(F.transform(tokens, get_depth_delta), operator.add)
        return F.concat_ws("", F.zip_with(tokens, depths, rewrite_token))

    flat_text = let(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), rebuild_json)
    return F.when(text.rlike(_NESTED_VALUE_PATTERN), flat_text).otherwise(text)


def _parse_fast_path(
    messages: DataFrame, fields: Sequence[str], layout: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Flag fast-path messages; return all rows and the record expression for those that match."""
    quote_counts = accumulate(_json_string(name).count('"') + 2 for name in layout)
    field_indices = {
        name: count - 1
        for name, count in zip(layout, quote_counts, strict=True)
        if name in fields
    }
    field_patterns = {
        name: _UNESCAPED_CHARS_PATTERN if name in fields else QUOTE_FREE_STRING_PATTERN
        for name in layout
    }
    parts = F.split(F.col("value").cast("string"), '"', max(field_indices.values()) + 2)
    flagged = flag_fast_path(messages, field_patterns).withColumn(
        "_pieces", F.when(F.col("is_usual"), parts)
    )
    return flagged, F.struct(
        *(F.get("_pieces", field_indices[name]).alias(name) for name in fields)
    )


def _parse_with_sentinel(
    text: Column, flat_text: Column, schema: DataType, seal_key: str
) -> Column:
    """Parse `flat_text`, the flattened `text`, as an array element followed by a sentinel.

    Trailing content after the object invalidates either the array or the sentinel. If `text` has
    nested values, it is included under a separate key so the parser validates it without copying.
    """
    wrapper_schema = StructType(
        [StructField(_SENTINEL, ArrayType(schema)), StructField("damage", StringType())]
    )
    prefix = f'{{"{_SENTINEL}":['
    sentinel_suffix = f',{{{_json_string(seal_key)}:"{_SENTINEL}"}}],"nested":'
    nested = F.when(text.rlike(_NESTED_VALUE_PATTERN), text).otherwise("0")
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "damage"}
    wrapped_json = F.concat(
        F.lit(prefix), flat_text, F.lit(sentinel_suffix), nested, F.lit("}")
    )
    return F.from_json(wrapped_json, wrapper_schema, options)


def _unwrap_parsed_object(seal_key: str) -> Column:
    elements = F.col("_frame")[_SENTINEL]
    has_sentinel = (F.size(elements) == 2) & (F.get(elements, 1)[seal_key] == _SENTINEL)
    return F.when(has_sentinel & F.col("_frame.damage").isNull(), F.get(elements, 0))


def _quote_numbers(text: Column) -> Column:
    return F.regexp_replace(
        text, rf'\G((?:"{_STRING_CONTENT_PATTERN}"|[^"\d-]++)*+)([-+.\deE]++)', '$1"$2"'
    )


def _prefix_strings(text: Column) -> Column:
    """Prefix every string, including keys, with a character no other JSON type starts with."""
    return F.regexp_replace(
        text, rf'\G([^"]*+")({_STRING_CONTENT_PATTERN}")', f"$1{_STRING_PREFIX}$2"
    )


def _json_type(marked: Column) -> Column:
    type_by_prefix = {
        _STRING_PREFIX: "string",
        "{": "object",
        "[": "array",
        "t": "boolean",
        "f": "boolean",
    }
    type_lookup = F.map_from_arrays(
        F.lit([*type_by_prefix, "n"]), F.lit([*type_by_prefix.values(), "null"])
    )
    first_char = F.substring(F.coalesce(marked, F.lit("null")), 1, 1)
    return F.coalesce(F.try_element_at(type_lookup, first_char), F.lit("number"))


def _json_string(text: str) -> str:
    return json.dumps(text, ensure_ascii=False)


def _string_schema(fields: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in fields])
