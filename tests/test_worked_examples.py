"""Tests that run jobs on small synthetic datasets and compare against hand-computed results."""

import json
import logging
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from rowferry.functions.times import EPOCH
from rowferry.jobs.catalog import JOBS
from rowferry.jobs.snapshot import EMPLOYEES
from tests.odd_snapshot import SCHEMAS
from tests.support import arrow_table, assert_rows, at_minute

MINUTES_PER_DAY = 24 * 60
# 2024-04-15 09:00, in minutes since the start of the month.
AS_OF = 14 * MINUTES_PER_DAY + 9 * 60
VALID_VALUES = {"age": "30", "salary": "100", "experience_years": "1"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on a snapshot containing only the given tables."""
    source_schema = StructType(list(EMPLOYEES.schema)).add(
        "committed_at", "timestamp_ntz"
    )
    schemas = SCHEMAS | {"employee_data": source_schema, "emp_details": "id bigint"}

    def run_job(job_name, **tables):
        for name, rows in tables.items():
            pq.write_table(
                arrow_table(rows, schemas[name]), tmp_path / f"{name}.parquet"
            )
        return JOBS[job_name](spark, str(tmp_path))

    return run_job


def make_employee(employee_id, changed, committed=0, **values):
    values |= {
        "id": employee_id,
        "timestamp": None if changed is None else at_minute(changed),
    }
    return *map(values.get, EMPLOYEES.columns), at_minute(committed)


def messages(*payloads):
    """Build topic message rows with consecutive offsets and timestamps one minute apart."""
    encoded = (json.dumps(p).encode() if isinstance(p, dict) else p for p in payloads)
    return [
        (offset, 0, at_minute(offset), value) for offset, value in enumerate(encoded)
    ]


def make_failure_report(object_key, record_no, error, minute=0):
    return object_key, record_no, at_minute(minute), None, None, error


def make_success_row(object_key, record_no, offset, minute=0):
    return object_key, record_no, at_minute(minute), 0, offset, None


LATE_ROWS = [
    make_employee(1, 4, committed=4),
    make_employee(2, 1, committed=3),
    make_employee(3, 4, committed=4.5),
    make_employee(None, 2, committed=6),
    make_employee(5, None, committed=2),
    make_employee(6, 4.001, committed=6),
]


def test_snapshot_as_of(run):
    rows = [
        make_employee(1, AS_OF, AS_OF, name="on the dot"),
        make_employee(1, AS_OF + 0.001, 0, name="changed later"),
        make_employee(2, 9, AS_OF + 0.001, name="committed later"),
        make_employee(2, 5, 7, name="last commit"),
        make_employee(2, 5, 6, name="an earlier commit", age=30),
        *(make_employee(3, 5, name=name) for name in ("a", None, "B", None)),
        make_employee(4, None, name="undated"),
        make_employee(None, 1, name="no id"),
    ]
    result_df = run("snapshot_as_of", employee_data=rows).select("id", "name", "age")
    assert_rows(
        result_df, [(1, "on the dot", None), (2, "last commit", None), (3, None, None)]
    )


def test_version_history(run):
    salaries = [
        (1, 10),
        (2, 10),
        (3, 20),
        (3, None),
        (4, None),
        (5, 10),
        (5, 11),
        (None, 99),
    ]
    rows = [make_employee(1, minute, salary=salary) for minute, salary in salaries]
    result_df = run("version_history", employee_data=[*rows, make_employee(None, 1)])
    expected = [
        (1, 1, 10, at_minute(1), at_minute(3)),
        (1, 2, None, at_minute(3), at_minute(5)),
        (1, 3, 10, at_minute(5), None),
    ]
    assert_rows(result_df.drop("department", "position"), expected)


def test_fill_missing_values(run):
    joining_date = date(2020, 2, 29)
    rows = [
        make_employee(1, 1, age=31, joining_date=joining_date),
        make_employee(1, 1, age=30),
        make_employee(1, 2, salary=-5),
        *[make_employee(1, 3)] * 2,
        make_employee(1, None, experience_years=9),
        make_employee(None, 1, age=7),
        make_employee(None, 2),
    ]
    expected = [
        (1, at_minute(1), 31, None, joining_date, None, 0),
        (1, at_minute(1), 30, None, None, None, 0),
        (1, at_minute(2), 30, -5, joining_date, None, 2),
        *[(1, at_minute(3), 30, -5, joining_date, None, 3)] * 2,
        (1, None, None, None, None, 9, 0),
        (None, at_minute(1), 7, None, None, None, 0),
        (None, at_minute(2), None, None, None, None, 0),
    ]
    assert_rows(run("fill_missing_values", employee_data=rows), expected)


def test_missed_rows_audit(run):
    expected = [
        (3, at_minute(4), at_minute(4.5), at_minute(6), at_minute(4), "at_cursor"),
        (None, at_minute(2), at_minute(6), at_minute(6), at_minute(4), "behind_cursor"),
        (5, None, at_minute(2), at_minute(2), EPOCH, "no_timestamp"),
    ]
    assert_rows(run("missed_rows_audit", employee_data=LATE_ROWS), expected)


def test_compare_lookbacks(run):
    result_df = run("compare_lookbacks", employee_data=LATE_ROWS).filter(
        "lookback_seconds <= 600"
    )
    assert_rows(result_df, [(0, 0, 3), (120, 1, 2), (600, 2, 1)])


def test_profile_source_columns(run):
    values = [
        ("", -1),
        ("  ", 0),
        ("\t", 0),
        ("😀😀😀", None),
        ("a", 7),
        ("A", 7),
        (None, 7),
    ]
    rows = [make_employee(1, 1, name=name, age=age) for name, age in values]
    result_df = run("profile_source_columns", employee_data=rows)
    expected = [
        ("name", 7, 1, 6, 2, 3, None, None),
        ("age", 7, 1, 3, None, None, -1, 7),
        ("gender", 7, 7, 0, 0, None, None, None),
        ("timestamp", 7, 0, 1, None, None, None, None),
    ]
    assert_rows(
        result_df.filter("column_name IN ('name', 'age', 'gender', 'timestamp')"),
        expected,
    )


def test_csv_file_stream(run):
    first_run = 10 * MINUTES_PER_DAY + 12 * 60
    rows = [
        *[make_employee(1, 5, first_run, name='a,"b"\n')] * 2,
        make_employee(2, 5, first_run + 1),
        make_employee(None, 6, first_run + 1),
        make_employee(3, None),
    ]
    result_df = run("csv_file_stream", employee_data=rows).select(
        "export_name", "id", "name"
    )
    first_export = "employee_data_2024-04-11_12-00-00"
    second_export = "employee_data_2024-04-22_12-00-00"
    assert_rows(
        result_df,
        [
            (first_export, 1, 'a,"b"\n'),
            (first_export, 1, 'a,"b"\n'),
            (second_export, None, ""),
        ],
    )


def test_landing_file_audit(run):
    header = b"id,age,salary,experience_years,name\n"
    csv_bytes = header + b'1,2,3,4\n\n+1, 2 ,3,4,"a\nb",x\n1,2.0,3,4,a\n1\n'
    contents = {
        "a.csv": csv_bytes,
        "b.CSV": csv_bytes,
        "c.csv": b"\xe9",
        "d.csv": b"\n",
        "e.csv": b"id",
    }
    result_df = run(
        "landing_file_audit",
        landing_objects=[(k, at_minute(0), c) for k, c in contents.items()],
    )
    skipped_statuses = {
        "b.CSV": "ignored",
        "c.csv": "not_utf8",
        "d.csv": "empty",
        "e.csv": "header_only",
    }
    zero_count_rows = [
        (key, status, 0, 0, 0, 0) for key, status in skipped_statuses.items()
    ]
    assert_rows(result_df, [("a.csv", "ok", 4, 2, 1, 2), *zero_count_rows])


def test_header_drift(run):
    standard_header = ",".join(EMPLOYEES.columns)
    drifted_header = "name,id,Age,x," + ",".join(EMPLOYEES.columns[4:])
    files = [
        ("a.csv", at_minute(1), f"﻿\n{standard_header}\r\n1".encode()),
        ("b.csv", at_minute(3), standard_header.encode()),
        ("c.csv", at_minute(2), drifted_header.encode()),
        ("empty.csv", at_minute(0), b""),
        ("latin.csv", at_minute(0), b"id\n\xe9"),
    ]
    expected = [
        (standard_header, 2, at_minute(1), at_minute(3), "", "", False),
        (drifted_header, 1, at_minute(2), at_minute(2), "age,gender", "Age,x", True),
    ]
    assert_rows(run("header_drift", landing_objects=files), expected)


def test_repeated_exports(run):
    files = [
        ("b.csv", at_minute(1), b"id,name\n1,a\n1,a\n2,\n"),
        ("B.csv", at_minute(1), b"id,name\n1,a\n1,a\n2,\n"),
        ("a.csv", at_minute(2), b"name,id,other\na,1,x\na,01,x\n"),
        ("missing.csv", at_minute(3), b"id\n2\n"),
    ]
    expected = [("b.csv", 3, 3, "B.csv", True), ("a.csv", 2, 1, "B.csv", False)]
    assert_rows(run("repeated_exports", landing_objects=files), expected)


def test_file_ledger_audit(run):
    landing_minutes = {"fine": 5, "newer": 5.001, "twice": 2, "GONE": 0}
    files = [(key, at_minute(minute), b"") for key, minute in landing_minutes.items()]
    ledger = [(key, at_minute(5)) for key in ("fine", "fine", "newer", "twice", "gone")]
    ledger.append(("twice", at_minute(1)))
    expected = [
        ("newer", 1, at_minute(5), False, True),
        ("twice", 2, at_minute(5), False, False),
        ("gone", 1, at_minute(5), True, False),
    ]
    assert_rows(
        run("file_ledger_audit", landing_objects=files, processed_files=ledger),
        expected,
    )


def test_delivery_summary(run):
    reports = [
        *[make_failure_report("a", 1, "busy")] * 3,
        make_failure_report("a", 2, "Timeout"),
        make_success_row("a", 2, 10),
        make_success_row("a", 2, 11),
        *[make_success_row("A", 1, 12)] * 2,
    ]
    expected = [("a", 2, 2, 1, 1, "Timeout"), ("A", 1, 0, 0, 0, None)]
    assert_rows(run("delivery_summary", delivery_reports=reports), expected)


def test_lost_dates_report(run):
    dates = ["2020-02-30"] * 2 + [
        "2019-02-29",
        "2020-02-29",
        "2020-1-5 ",
        "",
        None,
        20200105,
    ]
    message_rows = messages(
        *({"joining_date": text} for text in dates), {"JOINING_DATE": "x"}, b"junk"
    )
    expected = [("9999-99-99", 3, 2, "2019-02-29"), ("9999-9-9 ", 1, 1, "2020-1-5 ")]
    assert_rows(run("lost_dates_report", topic_messages=message_rows), expected)


def test_id_spelling_collisions(run):
    message_rows = messages(
        *({"id": key} for key in (7, "7", "007", " 7 ", "+7", "7.0", 8, "8", "-0", "0"))
    )
    expected = [(7, 4, " 7 |+7|007|7", 5), (0, 2, "-0|0", 2)]
    assert_rows(run("id_spelling_collisions", topic_messages=message_rows), expected)


def test_topic_offset_gaps(run):
    positions = [(5, 0), (6, 0), (8, 0), (2**40, 0), (7, 1)]
    message_rows = [
        (offset, partition, at_minute(-n), None)
        for n, (offset, partition) in enumerate(positions)
    ]
    expected = [
        (0, 7, 7, 1, at_minute(-1), at_minute(-2)),
        (0, 9, 2**40 - 1, 2**40 - 9, at_minute(-2), at_minute(-3)),
    ]
    assert_rows(run("topic_offset_gaps", topic_messages=message_rows), expected)


def test_suppressed_updates(run):
    changes = [
        {"id": "1", "age": "invalid"},
        {"id": "1"},
        {"id": "001", "joining_date": "soon"},
        *[{"id": 1, "salary": "200", "name": ""}] * 2,
        *({"id": "2", "name": name} for name in ("a", "A", "a")),
        *[{"id": "3"}] * 2,
    ]
    result_df = run(
        "suppressed_updates",
        topic_messages=messages(*(VALID_VALUES | c for c in changes)),
    )
    assert_rows(result_df, [(1, 2, 1, "name,salary"), (2, 1, 1, "")])


def test_trace_ids_across_hops(run):
    result_df = run(
        "trace_ids_across_hops",
        employee_data=[
            make_employee(7, 1),
            make_employee(7, 1),
            make_employee(None, 1),
            make_employee(1, None),
        ],
        landing_objects=[
            ("a.csv", at_minute(0), b"x,id\n,007\n,2\n,2.0\n"),
            ("b.csv", at_minute(0), b"ID\n7\n"),
        ],
        topic_messages=messages(
            {"id": 7}, {"id": " 7"}, {"id": "3"}, {"id": None}, b"7"
        ),
        emp_details=[(7,), (4,)],
    )
    single_hop_rows = [
        (1, 1, 0, 0, False),
        (2, 0, 1, 0, False),
        (3, 0, 0, 1, False),
        (4, 0, 0, 0, True),
    ]
    assert_rows(result_df, [(7, 2, 1, 2, True), *single_hop_rows])


def test_redeliver_failed_records(run):
    files = [("a.csv", at_minute(0), b'id,name\n1,a\n\n2,"b\nc"\n')]
    reports = [make_failure_report("a.csv", n, "") for n in (1, 2, 2, 3)] + [
        make_success_row("a.csv", 1, 0, minute=-5)
    ]
    result_df = run(
        "redeliver_failed_records",
        landing_objects=files,
        delivery_reports=[*reports, make_failure_report("gone.csv", 1, "busy")],
    )
    unrecoverable_rows = [
        (key, n, False, None, None, None) for key, n in (("a.csv", 3), ("gone.csv", 1))
    ]
    assert_rows(result_df, [("a.csv", 2, True, "2", "b\nc", None), *unrecoverable_rows])


def test_publish_with_delivery_reports(run):
    files = [
        ("a.csv", at_minute(0), b"id,name\n1,a\n1,a\n2\n"),
        ("b.csv", at_minute(0), b"id\n\xe9\n"),
    ]
    reports = [
        make_failure_report("a.csv", 2, "busy"),
        make_failure_report("a.csv", 2, "Timeout"),
        make_failure_report("a.csv", 9, ""),
    ]
    result_df = run(
        "publish_with_delivery_reports",
        landing_objects=files,
        delivery_reports=[
            *reports,
            make_success_row("a.csv", 2, 0),
            make_success_row("a.csv", 3, 1),
        ],
    )
    expected = [
        (1, 1, None, "1", "a"),
        (2, 1, "Timeout", None, None),
        (2, 2, None, "1", "a"),
        (3, 1, None, "2", None),
    ]
    assert_rows(result_df.drop("object_key", "partition_no", "msg_offset"), expected)
    assert_rows(
        result_df.select("partition_no", "msg_offset"),
        [(None, None), (0, 0), (1, 0), (2, 0)],
    )


def test_retire_published_files(run):
    statuses = ("retired", "pending", "overwritten", "incomplete")
    files = [(f"{status}.csv", at_minute(5), b"id\n1\n2\n") for status in statuses]
    files += [
        ("empty.csv", at_minute(5), b""),
        ("latin.csv", at_minute(5), b"id\n\xe9\n"),
    ]
    ledger = [
        (f"{name}.csv", at_minute(5))
        for name in ("retired", "incomplete", "empty", "latin")
    ]
    reports = [make_success_row("retired.csv", n, 0, minute=5) for n in (1, 2, 2, 3)]
    reports += [
        make_success_row("incomplete.csv", 1, 0, minute=4),
        make_success_row("incomplete.csv", 2, 99, 6),
    ]
    result_df = run(
        "retire_published_files",
        landing_objects=files,
        processed_files=[*ledger, ("overwritten.csv", at_minute(4))],
        delivery_reports=reports,
        topic_messages=messages(None),
    )
    expected = [
        (f"{status}.csv", status, 2, 2 * (status != "retired")) for status in statuses
    ]
    assert_rows(
        result_df,
        [*expected, ("empty.csv", "retired", 0, 0), ("latin.csv", "not_utf8", 0, 0)],
    )


def test_stream_dedup_keeps_pre_epoch_message_as_first_occurrence(run):
    pre_epoch_time = datetime(1969, 12, 1)
    payload = json.dumps(VALID_VALUES | {"id": "7"}).encode()
    result_df = run(
        "stream_dedup_with_expiry", topic_messages=[(0, 0, pre_epoch_time, payload)]
    )
    assert_rows(result_df, [(0, 0, pre_epoch_time, 7)])


def test_predict_missing_salary_logs_holdout_error(run, caplog):
    rows = [
        make_employee(key, 1, salary=100 if key % 5 else 130) for key in range(1, 11)
    ]
    with caplog.at_level(logging.INFO, "rowferry"):
        run("predict_missing_salary", employee_data=rows)
    [metrics] = [
        record.args[0] for record in caplog.records if "held-out" in record.msg
    ]
    assert (metrics.rows, metrics.model, metrics.baseline) == (2, pytest.approx(30), 30)


def test_topic_sink_keyed_logs_delivered_message_count(run, caplog):
    with caplog.at_level(logging.INFO, "rowferry"):
        run(
            "topic_sink_keyed",
            employee_data=[make_employee(1, 1)] * 2 + [make_employee(None, None)],
        )
    assert "delivered 3 messages" in caplog.text
