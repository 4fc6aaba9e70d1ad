"""Read CSV files on the executors, splitting large files into pieces that are read in parallel.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot know
whether it is inside quotes. Here each byte range is summarized for both cases, and a window over
the summaries selects the correct one (Ge et al., "Speculative Distributed CSV Data Parsing for
Big Data Analytics", 2019, call this the two-pass approach).
"""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.csv_text import QUOTED_FIELD
from rowferry.sources.task_files import Entry, map_entries, open_file_system

NOT_UTF8 = "not_utf8"
UNREADABLE = "unreadable"

# Errors that affect only one file. Any other error fails the task, which Spark then retries.
_FILE_ERRORS = (FileNotFoundError, PermissionError)
_QUOTED_FIELD = re.compile(QUOTED_FIELD.encode())

_FILE_SCHEMA = "object_key string, last_modified timestamp_ntz, problem string"
_PIECES_SCHEMA = f"{_FILE_SCHEMA}, first_record_no bigint, content binary"
_RANGE_SUMMARY_SCHEMA = (
    "struct<first_start bigint, record_count bigint, ends_quoted boolean>"
)
_RANGES_SCHEMA = (
    f"{_FILE_SCHEMA}, size_bytes bigint, range_start bigint, lines_start bigint,"
    f" if_unquoted {_RANGE_SUMMARY_SCHEMA}, if_quoted {_RANGE_SUMMARY_SCHEMA}"
)


class _RangeSummary(NamedTuple):
    """A range's first record offset, number of records starting in it, and final quote state."""

    first_start: int
    record_count: int
    ends_quoted: bool


def plan_whole_files(files_df: DataFrame) -> DataFrame:
    """Plan one piece per listed file."""
    return files_df.select(
        "object_key",
        "last_modified",
        F.lit(None).cast("string").alias("problem"),
        F.lit(0).cast("bigint").alias("start"),
        F.lit(None).cast("bigint").alias("length"),
        F.lit(0).cast("bigint").alias("records_before"),
    )


def plan_split_files(
    files_df: DataFrame, root: str, split_bytes: int, num_partitions: int
) -> DataFrame:
    """Plan record-aligned pieces of about `split_bytes` for each listed file."""
    offsets = F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(split_bytes))
    ranges = files_df.withColumn("range_start", F.explode(offsets)).repartition(
        num_partitions
    )
    return _align_ranges_to_records(
        map_entries(
            ranges, partial(_summarize_ranges, root, split_bytes), _RANGES_SCHEMA
        )
    )


def read_pieces(plan_df: DataFrame, root: str) -> DataFrame:
    """Read planned pieces as `object_key, last_modified, problem, first_record_no, content`.

    Each `content` is a self-contained CSV that starts with its source file's header.
    """
    return map_entries(plan_df, partial(_read_partition_pieces, root), _PIECES_SCHEMA)


def _align_ranges_to_records(ranges: DataFrame) -> DataFrame:
    """Select the correct summary for each byte range and align the ranges to record boundaries.

    A range either resets the quote state to a fixed value, preserves it, or toggles it. Its initial
    state is therefore the value of the last reset, inverted once per toggling range since then.
    """
    file_window = Window.partitionBy("object_key")
    ordered_window = file_window.orderBy("range_start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    end_if_unquoted = F.col("if_unquoted.ends_quoted")
    end_if_quoted = F.col("if_quoted.ends_quoted")
    toggle_count = F.count_if(end_if_unquoted & ~end_if_quoted).over(preceding_window)
    reset_state = F.when(
        end_if_unquoted == end_if_quoted, end_if_unquoted != F.col("flipped")
    )
    last_reset_state = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(preceding_window), F.lit(False)
    )
    summary = F.when(
        last_reset_state != F.col("flipped"), F.col("if_quoted")
    ).otherwise(F.col("if_unquoted"))
    has_records = F.col("problem").isNull() & (F.col("outline.record_count") > 0)
    start = F.when(
        F.col("range_start") > 0, F.col("lines_start") + F.col("outline.first_start")
    )
    end = F.coalesce(F.lead("start").over(ordered_window), "size_bytes")
    return (
        ranges.withColumn("problem", F.max("problem").over(file_window))
        .withColumn("flipped", toggle_count.bitwiseAND(1) == 1)
        .withColumn("outline", summary)
        .withColumn(
            "records_before",
            F.zeroifnull(F.sum("outline.record_count").over(preceding_window)),
        )
        .withColumn("start", F.zeroifnull(start))
        .filter(has_records | (F.col("range_start") == 0))
        .withColumn("length", end - F.col("start"))
        .select(
            "object_key",
            "last_modified",
            "problem",
            "start",
            "length",
            "records_before",
        )
    )


def _summarize_ranges(
    root: str, split_bytes: int, ranges: Iterable[Entry]
) -> Iterator[Entry]:
    file_system, base_path = open_file_system(root)
    for entry in ranges:
        try:
            with file_system.open_input_file(
                f"{base_path}/{entry['object_key']}"
            ) as raw:
                start = entry["range_start"]
                offset, lines = _read_lines(
                    io.BufferedReader(raw), start, start + split_bytes
                )
            lines.decode()
        except _FILE_ERRORS:
            yield entry | {"problem": UNREADABLE}
        except UnicodeDecodeError:
            yield entry | {"problem": NOT_UTF8}
        else:
            summaries = {
                "if_unquoted": _summarize_lines(lines, False),
                "if_quoted": _summarize_lines(lines, True),
            }
            yield entry | {"lines_start": offset} | summaries


def _read_partition_pieces(root: str, pieces: Iterable[Entry]) -> Iterator[Entry]:
    file_system, base_path = open_file_system(root)
    for piece in pieces:
        piece["first_record_no"] = max(piece["records_before"], 1)
        try:
            if not piece["problem"]:
                with file_system.open_input_file(
                    f"{base_path}/{piece['object_key']}"
                ) as raw:
                    length = raw.size() if piece["length"] is None else piece["length"]
                    piece["content"] = _read_piece(
                        io.BufferedReader(raw), piece, length
                    )
        except _FILE_ERRORS:
            if piece["length"] is not None:
                raise  # Other tasks may have read the rest of this file; avoid a partial load.
            piece["problem"] = UNREADABLE
        yield piece


def _read_piece(file: BinaryIO, piece: Entry, length: int) -> bytes:
    if not piece["start"]:
        return file.read(length)
    # If only blank lines precede this piece, it already contains the header.
    prefix = _read_header(file) if piece["records_before"] else b"\n"
    file.seek(piece["start"])
    return prefix + file.read(length)


def _read_header(file: BinaryIO) -> bytes:
    """Return the lines of a file up to the end of its first record."""
    lines, records_started, in_quotes = [], 0, False
    for line in file:
        _, count, in_quotes = _summarize_lines(
            line if lines else line.removeprefix(codecs.BOM_UTF8), in_quotes
        )
        lines.append(line)
        records_started += count
        if records_started and not in_quotes:
            break
    return b"".join(lines)


def _read_lines(file: BinaryIO, start: int, end: int) -> tuple[int, bytes]:
    """Read the lines that start in the byte range; return their start offset and content."""
    file.seek(max(start - 1, 0))
    if start:
        file.readline()
    offset = file.tell()
    lines = file.read(end - offset) if offset < end else b""
    if lines and not lines.endswith(b"\n"):
        lines += file.readline()
    return offset, lines if start else lines.removeprefix(codecs.BOM_UTF8)


def _summarize_lines(lines: bytes, starts_quoted: bool) -> _RangeSummary:
    """Summarize the record boundaries in complete lines, given the initial quote state."""
    if not lines:
        return _RangeSummary(0, 0, starts_quoted)
    content = b'"' + lines if starts_quoted else lines
    masked = _QUOTED_FIELD.sub(lambda match: b"x" * len(match[0]), content)
    *records, remainder = masked.split(b"\n")
    count = len(records) - records.count(b"") - records.count(b"\r") + bool(remainder)
    if starts_quoted:
        return _RangeSummary(
            len(records[0]) if records else 0, count - 1, bool(remainder)
        )
    return _RangeSummary(0, count, bool(remainder))
