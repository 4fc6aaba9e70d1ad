"""Tests for string parsing and formatting, and for timestamp arithmetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, TimestampNTZType

from rowferry.functions import times
from rowferry.functions.text import (
    drop_zero_fraction,
    format_value,
    parse_value,
    decode_utf8,
)
from tests.support import assert_rows, make_df

# This hour does not exist in the session's time zone.
IN_DST_GAP = datetime(2024, 3, 10, 2, 30, 0, 120)

PARSE_CASES = {
    LongType(): {"30": 30, " 30 ": 30, "+7": 7, "-007": -7, "0" * 30 + "7": 7}
    | {str(limit): limit for limit in (-(2**63), 2**63 - 1)}
    | dict.fromkeys(
        [None, "", "+", "30.0", "1e3", "1_000", "3 0", "\t3", "3\n", "٣", f"{2**63}"]
    ),
    DateType(): {
        "2020-02-29": date(2020, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    | dict.fromkeys(
        ["", "2020-1-5", "2021-02-29", " 2020-01-05", "2020-01-05\n", "0000-01-01"]
    ),
    TimestampNTZType(): {"2024-03-10 02:30:00.00012": IN_DST_GAP}
    | dict.fromkeys(
        f"2024-04-01{time}"
        for time in (
            "",
            " 10:00",
            "T10:00:00",
            " 24:00:00",
            " 10:00:60",
            " 10:00:00.1234567",
        )
    ),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("data_type", PARSE_CASES, ids=str)
def test_parse_value_accepts_only_valid_formats(spark, data_type, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    text_df = make_df(
        session, [(text,) for text in PARSE_CASES[data_type]], "text string"
    )
    parsed_df = text_df.select("text", parse_value(F.col("text"), data_type))
    assert_rows(parsed_df, PARSE_CASES[data_type].items())


def test_formats_timestamps_with_microseconds_and_no_time_zone_shift(spark):
    df = make_df(
        spark, [(IN_DST_GAP,), (datetime(1969, 1, 1),), (None,)], "time timestamp_ntz"
    )
    formatted_df = df.select(format_value(F.col("time"), TimestampNTZType()))
    expected = ["2024-03-10 02:30:00.000120", "1969-01-01 00:00:00.000000", None]
    assert_rows(formatted_df, [(text,) for text in expected])


def test_drops_only_zero_fractions(spark):
    cases = {"30.0": "30", " -30.00 ": " -30 "} | {
        t: t for t in ("3.5", "30.", ".0", "1.0e5")
    }
    text_df = make_df(spark, [(text,) for text in cases], "text string")
    assert_rows(
        text_df.select("text", drop_zero_fraction(F.col("text"))), cases.items()
    )


def test_decode_utf8_returns_null_for_invalid_bytes(spark):
    # Synthetic invalid UTF-8: Latin-1, an overlong encoding, a surrogate and a truncated sequence.
    malformed = [b"\xe9", b"\xc0\xaf", b"\xed\xa0\x80", "😀".encode()[:3]]
    cases = {b"": "", "😀\ufffd".encode(): "😀\ufffd"} | dict.fromkeys(malformed)
    binary_df = make_df(spark, [(value,) for value in cases], "value binary")
    assert_rows(binary_df.select("value", decode_utf8(F.col("value"))), cases.items())


def test_timestamp_rounding_and_conversion_are_exact(spark):
    interval = timedelta(minutes=2)
    timestamps = [
        IN_DST_GAP,
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    time_col = F.col("time")
    result_df = make_df(
        spark, [(ts,) for ts in timestamps], "time timestamp_ntz"
    ).select(
        times.floor_time(time_col, interval),
        times.ceil_time(time_col, interval),
        times.epoch_micros(time_col),
        times.as_local_time(times.as_instant(time_col)),
    )
    expected = []
    for ts in timestamps:
        since_epoch = ts - times.EPOCH
        floor = ts - since_epoch % interval
        ceiling = ts + -since_epoch % interval
        expected.append((floor, ceiling, since_epoch // times.MICROSECOND, ts))
    assert_rows(result_df, expected)
