"""Conversions between typed values and their string representations in CSV files and messages.

Parsing is strict and returns null on malformed input instead of raising, regardless of ANSI mode.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Accepted input formats. Spark's casts alone would also accept '2020-1-5' or a tab-padded number.
_INTEGER = r" *[+-]?[0-9]+ *"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOCAL_TIME = _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_INSTANT = _LOCAL_TIME + r"(Z|[+-][0-9]{2}(:[0-9]{2}){1,2})?"

# Timestamp output formats. Instants include a UTC offset, so they parse the same in any time zone.
LOCAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
INSTANT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX"


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if it is malformed."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            pattern = _INTEGER
        case DateType():
            pattern = _DATE
        case TimestampNTZType():
            pattern = _LOCAL_TIME
        case TimestampType():
            pattern = _INSTANT
        case _:
            return text.try_cast(data_type)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer: an optional sign and ASCII digits, ignoring surrounding spaces."""
    return parse_value(text, LongType())


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict `yyyy-MM-dd` format."""
    return parse_value(text, DateType())


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value as a string that round-trips through `parse_value`, preserving nulls."""
    if isinstance(data_type, TimestampType):
        return F.date_format(value, INSTANT_FORMAT)
    text = value.cast("string")
    if isinstance(data_type, TimestampNTZType):
        # `date_format` would convert via the session time zone and shift timestamps in a DST gap.
        seconds, fraction = (
            F.split_part(text, F.lit("."), F.lit(part)) for part in (1, 2)
        )
        return F.concat(seconds, F.lit("."), F.rpad(fraction, 6, "0"))
    return text


def drop_zero_fraction(text: Column) -> Column:
    """Normalize integers formatted like '30.0' or '30.00' to '30', leaving other text unchanged."""
    return F.regexp_replace(text, r"\A( *[+-]?[0-9]+)\.0+( *)\z", "$1$2")


def strip_bom(content: Column) -> Column:
    """Remove a leading UTF-8 byte order mark from bytes."""
    bom_length = len(codecs.BOM_UTF8)
    has_bom = F.substring(content, 1, bom_length) == F.lit(codecs.BOM_UTF8)
    return F.when(has_bom, F.substr(content, F.lit(bom_length + 1))).otherwise(content)


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(value.cast("string"))
