"""Test listing and reading landing zone files. Files are synthetic, many deliberately malformed."""

import json
from itertools import zip_longest
from unittest.mock import Mock

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from rowferry.operators.csv_records import (
    blocks_to_records,
    blocks_to_messages,
    get_unreadable_files,
)
from rowferry.session import materialize
from rowferry.sources.csv_blocks import (
    RECORDS_PER_BLOCK,
    SPLIT_BYTES,
    blocks_from_objects,
)
from rowferry.sources.landing import LandingZone, RestoredLandingZone
from rowferry.sources.listing import iter_folder_entries
from tests.support import (
    START,
    assert_rows,
    parse_csv_rows,
    make_df,
    collect_tuples,
    write_files,
)

COLUMNS = ["a", "b"]
EDGE_CASE_FILES = [
    b"",
    b"\n\r\n",
    b"a,b",
    b"\xef\xbb\xbf",
    b'\xef\xbb\xbf"a",b\r\n1,2\r\n\r\n3,4',
    b"\n\n\n\n\n\n\n\n\nb,a\n1,2\n3,4\n",
    b"a,b,a\n1,2,3\n1,2\n1,2,3,4\n,\n",
    b'"x\ny",a\n1,2\n3,4\n5,6\n',
    b'a,b\n""\n"",""\n \nNULL,\\N\n#1,\\\n',
    b'a,b\n5" nail,x"y"\n"1"2"3, "4"\n',
    b'a,b\n"1\n\n2,3\r\n""4""\n",5\n"\n","\n"\n6,7\n',
    b'a,b\n1,"never\nclosed,2\n\n3,4\n',
    b'a,b\n1,"',
    b"A, b\n1,2\n",
    "a,b\né😀, \x00\n\ufeff1,2\n".encode(),
    b"a,b\n1,2\n3,4\n5,6\n7,\xe9\n",
]
TOKENS = st.sampled_from(
    ["a", "b", "é", " ", ",", ",", '"', '""', "\n", "\n", "\r\n", "\\"]
)
FILES = st.builds(
    lambda header, tokens: (header + "".join(tokens)).encode(),
    st.sampled_from(["", "a,b\n", "\ufeffb,c,a\r\n"]),
    st.lists(TOKENS, min_size=12, max_size=30),
)


def on_files(test):
    return example(contents=EDGE_CASE_FILES)(
        given(contents=st.lists(FILES, min_size=40))(test)
    )


def with_file_names(contents):
    return {f"{index}.csv": content for index, content in enumerate(contents)}


def make_objects_df(spark, files):
    rows = [(key, START, content) for key, content in files.items()]
    return make_df(
        spark, rows, "object_key string, last_modified timestamp_ntz, content binary"
    )


def assert_matches_stdlib_csv(blocks_df, files):
    expected_records, expected_messages = [], {}
    for key, content in files.items():
        header, *rows = parse_csv_rows(content) or [[]]
        for record_no, fields in enumerate(rows, start=1):
            expected_messages[key, record_no] = record = dict(
                zip_longest(header, fields[: len(header)])
            )
            expected_records.append(
                (key, record_no, *map(record.get, COLUMNS), len(fields) - len(header))
            )
    blocks_df = materialize(blocks_df)
    records_df = blocks_to_records(blocks_df, COLUMNS)
    assert_rows(
        records_df.select("object_key", "record_no", "record.*", "surplus_fields"),
        expected_records,
    )
    messages = collect_tuples(blocks_to_messages(blocks_df))
    assert {
        (key, record_no): json.loads(value) for _, key, record_no, value in messages
    } == expected_messages
    expected_unreadable = [
        (key, "not_utf8")
        for key, content in files.items()
        if parse_csv_rows(content) is None
    ]
    assert_rows(get_unreadable_files(blocks_df), expected_unreadable)


@on_files
def test_table_files_match_stdlib_csv(spark, contents):
    files = with_file_names(contents)
    assert_matches_stdlib_csv(blocks_from_objects(make_objects_df(spark, files)), files)


@pytest.mark.parametrize("split_bytes", [1, 7, SPLIT_BYTES])
@on_files
def test_folder_files_match_stdlib_csv_for_any_split_size(
    spark, tmp_path_factory, split_bytes, contents
):
    root = tmp_path_factory.mktemp("landing")
    files = with_file_names(contents)
    write_files(root, files)
    blocks_df = LandingZone(spark, str(root), split_bytes).read_blocks()
    assert_matches_stdlib_csv(blocks_df, files)


@pytest.mark.parametrize("held_in", ["folder", "table"])
def test_large_file_is_split_across_partitions(spark, tmp_path, held_in):
    count = 20 * RECORDS_PER_BLOCK + 1
    lines = (
        f'{record_no},"{"x" * 20}\n{record_no}"\n' for record_no in range(1, count + 1)
    )
    files = {"large.csv": "".join(["a,b\n", *lines]).encode()}
    if held_in == "folder":
        write_files(tmp_path, files)
        blocks_df = LandingZone(spark, str(tmp_path), split_bytes=100_000).read_blocks()
    else:
        blocks_df = blocks_from_objects(make_objects_df(spark, files))
    records_df = blocks_to_records(blocks_df, COLUMNS).filter(
        F.col("record.a") == F.col("record_no")
    )
    partition_counts = [
        n for _, n in collect_tuples(records_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_counts) == count
    assert max(partition_counts) < count / 2


def test_listing_includes_nested_files_and_special_names(spark, tmp_path):
    names = [
        "_a.csv",
        ".b.csv",
        ".csv",
        "c d%20+é,{[*]}.csv",
        "x.csv/in.csv",
        "k=v/1/2/3/e:f.csv",
    ]
    names += [f"day-{day}/{hour}/part.csv" for day in range(9) for hour in range(2)]
    files = {name: b"x" * size for size, name in enumerate(names)}
    root = tmp_path / "a root%"
    write_files(
        root, files | dict.fromkeys(["a.CSV", "a.csv.tmp", "_SUCCESS"], b"a\n1\n")
    )
    listing_df = (
        LandingZone(spark, str(root)).list_files().select("object_key", "size_bytes")
    )
    assert_rows(listing_df, [(name, len(content)) for name, content in files.items()])


def test_flat_folder_listing_streams_names_and_stats_files_in_parallel(spark, tmp_path):
    write_files(tmp_path, with_file_names([b"a"] * 400))
    local_fs = Mock(spec=["type_name"], type_name="local")
    assert next(iter_folder_entries(local_fs, str(tmp_path))).keys() == {
        "name",
        "is_folder",
    }
    listing_df = LandingZone(spark, str(tmp_path)).list_files()
    partition_bytes = [
        size
        for _, size in collect_tuples(
            listing_df.groupBy(F.spark_partition_id()).sum("size_bytes")
        )
    ]
    assert sum(partition_bytes) == 400 and max(partition_bytes) < 200


def test_scan_reads_each_file_once(spark, tmp_path, caplog):
    write_files(tmp_path, {"a.csv": b"a\n1\n", "latin.csv": b"a\n\xe9\n"})
    records_df, _ = LandingZone(spark, str(tmp_path)).csv_scan(["a"])
    assert "skipped 1 unreadable files" in caplog.text
    write_files(tmp_path, {"a.csv": b"a\n2\n"})
    assert_rows(records_df.select("record.a"), [("1",)])


def test_file_deleted_after_listing_is_reported_unreadable(spark, tmp_path):
    write_files(tmp_path, {"kept.csv": b"a\n1\n", "lost.csv": b"a\n2\n"})
    zone = LandingZone(spark, str(tmp_path))
    listing_df = materialize(zone.list_files())
    (tmp_path / "lost.csv").unlink()
    assert_rows(
        get_unreadable_files(zone.read_blocks(listing_df)), [("lost.csv", "unreadable")]
    )


def test_restore_rejects_path_traversal(spark, tmp_path):
    zone = RestoredLandingZone(
        make_objects_df(spark, {"../out.csv": b"a"}), str(tmp_path / "zone")
    )
    with pytest.raises(PythonException, match="leads out of the landing zone"):
        zone.restore()
    assert not (tmp_path / "out.csv").exists()
