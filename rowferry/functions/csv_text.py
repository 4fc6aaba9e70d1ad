"""Split CSV text with any number of columns into records and fields.

The dialect is RFC 4180 with LF or CRLF line endings. A quote inside an unquoted field is literal,
an unclosed quoted field extends to the end of the text, and unquoted empty lines are skipped.
`from_csv` is unsuitable because it needs the column count in advance and cannot distinguish a
missing field from an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Repeated groups use possessive quantifiers, so any input matches in linear time and constant stack.
_QUOTED_CONTENT = r'(?:[^"]+|"")*+'
QUOTED_FIELD = rf'"(?<![^,\n]"){_QUOTED_CONTENT}"?+'
_RECORD = rf'(?:[^"\r\n]+|{QUOTED_FIELD}|"|\r(?!\n))++'
_LINE_ENDS = r"(?:\r?\n)*+"


def first_record(text: Column) -> Column:
    """Return the first raw record, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD))


def split_record_chunks(text: Column, chunk_size: int) -> Column:
    """Split the text after the header into `chunk_size`-record chunks; the last may be smaller."""
    header = rf"\A{_LINE_ENDS}{_RECORD}"
    chunk = rf"(?:{_RECORD}{_LINE_ENDS}){{1,{chunk_size}}}+"
    return F.regexp_extract_all(
        text, F.lit(rf"\G(?:{header})?+{_LINE_ENDS}({chunk})"), 1
    )


def split_records(text: Column) -> Column:
    """Split CSV text into raw records without line endings."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    field_pattern = F.lit(rf",((?:{QUOTED_FIELD})?+[^,]*)")
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), record), field_pattern, 1)
    has_quotes = record.contains('"')
    return F.when(has_quotes, F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*+)'
    content, suffix = (F.regexp_extract(field, pattern, group) for group in (1, 2))
    value = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), value).otherwise(field)
