"""A small edge-case snapshot with ties, nulls, boundary timestamps and malformed data.

All names and payloads are synthetic, and many are deliberately corrupted.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random
from typing import Any

import pyarrow.parquet as pq

from rowferry.jobs.snapshot import BATCH_BOUNDARIES, EMPLOYEES, MID_MONTH, RUN_TIMES
from tests.support import START, arrow_table

_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "None",
    "Ada",
    " ADA ",
    "Éva",
    "éva",
    'a,"b"\nc',
    "b\\",
    "～",
    "😀",
]
_NUMBERS = [None, 0, -3, 30, 30, 41, 41, 52, 2**63 - 1]
_DATES = [None, date(1900, 1, 1), date(2020, 2, 29), date(2099, 12, 31)]
_BAD_NUMBERS = [
    "",
    "30.0",
    "7.00",
    "3.5",
    "007",
    "+7",
    " 7 ",
    "52,000",
    "1e5",
    str(2**63),
    "٣",
]
_BAD_DATES = [
    "",
    "2020-1-5",
    "2020-02-30",
    "05/01/2020",
    "2020-01-05 ",
    "2020-01-05 00:00:00",
]
_BAD_TIMES = ["", "2024-04-03 10:00", "2024-04-31 10:00:00", "2024-03-10 02:30:00.5"]
_BAD_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"null",
    b"{}",
    b"[]",
    b'{"id": "7"',
    b'{"id": "\xe9"}',
]
_NON_STRING_VALUES = [7, 7, 30.0, None, True, [1], {"a": 2}]
_BOUNDARY_TIMES = [
    *RUN_TIMES,
    *BATCH_BOUNDARIES,
    MID_MONTH,
    datetime(2024, 4, 15, 9),
    datetime(2024, 4, 29),
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(minutes=2),
    timedelta(minutes=3),
    -timedelta(hours=24),
]

SCHEMAS = {
    "landing_objects": "object_key string, last_modified timestamp_ntz, content binary",
    "processed_files": "object_key string, processed_at timestamp_ntz",
    "topic_messages": (
        "msg_offset bigint, partition_no bigint, appended_at timestamp_ntz, value binary"
    ),
    "delivery_reports": (
        "object_key string, record_no bigint, reported_at timestamp_ntz, partition_no bigint,"
        " msg_offset bigint, error_text string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,"
        " o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

Row = tuple[Any, ...]


def write_snapshot(data_dir: Path, empty: bool = False, seed: int = 7) -> Path:
    """Write the edge-case snapshot as Parquet. If `empty` is set, the tables have no rows."""
    schemas = SCHEMAS | {
        "employee_data": f"{EMPLOYEES.schema.toDDL()}, committed_at timestamp_ntz",
        "emp_details": EMPLOYEES.item_schema,
    }
    for name, rows in _RowGenerator(seed).tables().items():
        table = arrow_table([] if empty else rows, schemas[name])
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir


class _RowGenerator(Random):
    def tables(self) -> dict[str, list[Row]]:
        source_rows = self.with_repeats([self.source_row() for _ in range(400)])
        objects = self.objects()
        messages = self.messages()
        keys = [key for key, *_ in objects] + ["gone.csv", "FILE-1.csv"]
        ledger_rows = [(self.choice(keys), self.time()) for _ in range(20)]
        return {
            "employee_data": source_rows,
            "emp_details": self.items(source_rows),
            "landing_objects": objects,
            "processed_files": self.with_repeats(ledger_rows),
            "topic_messages": messages,
            "delivery_reports": self.with_repeats(
                [self.report(keys, m) for m in messages * 2]
            ),
            "orders": [self.order(order_key) for order_key in range(120)],
            "documents": [
                (i, t and t * 3000, t, "x\r\ny", None) for i, t in enumerate(_TEXTS)
            ],
        }

    def with_repeats(self, rows: list[Row]) -> list[Row]:
        return rows + self.sample(rows, len(rows) // 8)

    def time(self, resolution: timedelta = timedelta(microseconds=1)) -> datetime:
        if self.random() < 0.5:
            return START + timedelta(hours=12 * self.randrange(60))
        return (
            self.choice(_BOUNDARY_TIMES)
            + self.choice(_TIME_OFFSETS)
            + self.choice([-1, 0, 0, 1]) * resolution
        )

    def key(self) -> int | None:
        if self.random() < 0.35:
            return 7
        return self.choice([None, -5, 2**63 - 1, 2**53 + 1, *range(60)])

    def source_row(self) -> Row:
        random_text = lambda: self.choice(_TEXTS)
        random_int = lambda: self.choice(_NUMBERS)
        committed_at = self.time()
        changed_at = self.choice(
            [committed_at] * 7 + [None, datetime(1970, 1, 1), self.time()]
        )
        joining_date = self.choice([*_DATES, date(2001, 1, self.randint(1, 28))])
        employee = (
            self.key(),
            random_text(),
            random_int(),
            random_text(),
            random_text(),
            random_text(),
            random_int(),
            joining_date,
            random_int(),
        )
        return *employee, changed_at, committed_at

    def items(self, source_rows: list[Row]) -> list[Row]:
        items = {999: (999, *[None] * 8)}
        for row in self.sample(source_rows, 60):
            item = list(row[:9])
            item[7] = str(item[7])
            if self.random() < 0.8:
                for index in (1, 3, 4, 5):
                    item[index] = item[index] or ""
            items[row[0]] = tuple(item)
        return [item for key, item in items.items() if key is not None]

    def record(self) -> dict[str, str]:
        values = ("" if value is None else str(value) for value in self.source_row())
        record = dict(zip(EMPLOYEES.columns, values, strict=False))
        corruptions = {self.choice(EMPLOYEES.mandatory): _BAD_NUMBERS}
        for name, bad_values in (
            corruptions | {"joining_date": _BAD_DATES, "timestamp": _BAD_TIMES}
        ).items():
            if self.random() < 0.3:
                record[name] = self.choice(bad_values)
        return record

    def header(self) -> list[str]:
        columns = EMPLOYEES.columns
        variants = [
            columns[::-1],
            columns[:3] + columns[4:],
            ["ID", *columns[1:]],
            [*columns, "site", "name"],
        ]
        return self.choice([columns] * 4 + variants)

    def objects(self) -> list[Row]:
        records = [self.record() for _ in range(200)]
        files = {
            f"file-{i}.csv": self.file(self.choices(records, k=i)) for i in range(24)
        }
        sample_csv = files["file-9.csv"]
        copy_keys = (
            "a b/c%20d+e.csv",
            "_hidden/.x.csv",
            "é=1/[x]*.csv",
            "UP.CSV",
            "x.csv.tmp",
        )
        files |= dict.fromkeys(copy_keys, sample_csv)
        files |= {
            "empty.csv": b"",
            "blank.csv": b"\n\r\n",
            "latin.csv": sample_csv + b"\xe9",
            "_OK": b"",
        }
        return [(key, self.time(), content) for key, content in files.items()]

    def file(self, records: list[dict[str, str]]) -> bytes:
        header = self.header()
        line_end = self.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=line_end)
        writer.writerow(header)
        for record in records:
            fields = [record.get(name, "x") for name in header]
            ragged_rows = [fields[:9], fields[:2], [*fields, "y"], []]
            writer.writerow(self.choice([fields] * 8 + ragged_rows))
        content = self.choice(["", "", "\ufeff", line_end]) + buffer.getvalue()
        return content.removesuffix(self.choice(["", line_end])).encode()

    def messages(self) -> list[Row]:
        timestamps = sorted(self.time(timedelta(milliseconds=1)) for _ in range(500))
        offsets = {0: 0, 1: 90, 2: 2**40, 9: 5}
        messages = []
        for appended_at in timestamps:
            partition = self.choice(
                [0, 0, 0, 1, 2, *([9] if appended_at > MID_MONTH else [])]
            )
            offsets[partition] += self.choice([1] * 8 + [2, 40])
            messages.append(
                (offsets[partition], partition, appended_at, self.payload())
            )
        return self.sample(messages, len(messages))

    def payload(self) -> bytes | None:
        if self.random() < 0.1:
            return self.choice(_BAD_PAYLOADS)
        record = self.record()
        fields = {name: record.get(name, "x") for name in self.header()}
        if self.random() < 0.25:
            fields[self.choice(list(fields))] = self.choice(_NON_STRING_VALUES)
        return json.dumps(fields, ensure_ascii=self.random() < 0.5).encode()

    def report(self, keys: list[str], message: Row) -> Row:
        offset, partition, appended_at, _ = message
        tolerance = timedelta(minutes=10)
        epsilon = timedelta(microseconds=1)
        delay = self.choice(
            [
                epsilon,
                epsilon,
                tolerance,
                -tolerance,
                tolerance + epsilon,
                -tolerance - epsilon,
            ]
        )
        outcome = self.choice(
            [(partition, offset, None)] * 6
            + [
                (partition, offset + 1, None),
                (None, offset, None),
                (partition, None, None),
            ]
            + [(None, None, error) for error in ("", "timed out", "Too large")]
        )
        return self.choice(keys), self.randint(1, 12), appended_at + delay, *outcome

    def order(self, order_key: int) -> Row:
        order_dates = [
            None,
            *(datetime(year, 1, 1) for year in (1970, 1995, 1997, 1998, 1999, 2001)),
        ]
        price = self.choice([None, 0.1 + 0.2, 1e22, -1.5e-9, 12345678.91])
        customer_key = self.choice([None, 1, 2, 3])
        texts = self.choices(_TEXTS, k=2)
        return (
            order_key,
            customer_key,
            texts[0],
            price,
            self.choice(order_dates),
            texts[1],
        )
