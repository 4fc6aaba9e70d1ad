"""Tests for folder and table storage, and for direct loads into a keyed table."""

import re
from dataclasses import replace
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.plans.direct_load import DirectLoad
from rowferry.plans.landing_upkeep import CompactedLanding, archive_delivered_files
from rowferry.session import materialize, get_shared_dir
from rowferry.sinks.batch_table import BatchTable
from rowferry.sinks.keyed_table import KeyedTable
from rowferry.sources.landing import LandingZone
from rowferry.storage import Folder, Journal
from tests.odd_snapshot import SCHEMAS
from tests.support import (
    STOCK,
    Crash,
    assert_rows,
    at_minute,
    crash,
    make_df,
    get_physical_plan,
    write_files,
)


@pytest.fixture
def target(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "target"), STOCK.item_schema, STOCK.keys)


def items(spark, *rows):
    return make_df(spark, rows, STOCK.item_schema)


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"keys": ()}, "at least one key"),
        ({"keys": ("nothing",)}, "not item columns"),
        ({"cursor": "amount"}, "no date or time column"),
        (
            {"schema": StructType(list(STOCK.schema)).add("photo", "binary")},
            "cannot carry",
        ),
        ({"schema": StructType(list(STOCK.schema)).add("a.b", "string")}, "no dot"),
    ],
)
def test_invalid_table_spec_fails_fast(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(STOCK, **change)


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir", "rowferry-") in get_shared_dir(spark)


def test_folder_never_overwrites_published_entry(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "a, b"))
    folder.write_text("x, y", "first")
    with pytest.raises(FileExistsError):
        folder.write_text("x, y", "second")
    assert (folder.names(), folder.read_text("x, y")) == (["x, y"], "first")


def test_journal_deduplicates_by_label_and_preserves_order(spark, tmp_path):
    for index, label in enumerate("zbaz"):
        Journal(spark, str(tmp_path)).record(label, {"number": index})
    assert [
        entry["number"] for entry in Journal(spark, str(tmp_path)).newest_first()
    ] == [2, 1, 0]


def test_paginated_journal_retains_all_entries_and_lists_only_last_page(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rowferry.storage.PAGE_ENTRIES", 2)
    journal = Journal(spark, str(tmp_path))
    for index, label in enumerate("abcdeab"):
        journal.record(label, {"number": index})
    assert list(journal.newest_first()) == [
        {"number": index} for index in (4, 3, 2, 1, 0)
    ]
    assert_rows(journal.read("number int"), ((index,) for index in range(5)))
    journal.folder.names = names_spy = Mock(wraps=journal.folder.names)
    assert (journal.get("b"), journal.get("z")) == ({"number": 1}, None)
    journal.record("f", {})
    assert {call.args for call in names_spy.call_args_list} == {
        (),
        ("stored_page=00000002",),
    }


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    df = spark.range(100, numPartitions=4)
    table = BatchTable(spark, str(tmp_path), df.schema)
    with pytest.raises(Exception, match="lost task"):
        table.append(
            df.filter(F.assert_true(F.col("id") < 99, "lost task").isNull()), "one"
        )
    assert table.read().isEmpty()
    assert [table.append(df, "one"), table.append(df, "one")] == [100, 0]
    assert table.read().count() == 100


@pytest.mark.parametrize("compact_after", [None, 3])
def test_keyed_table_matches_dict_semantics(spark, tmp_path, compact_after):
    rng, expected = Random(1), {}
    table = KeyedTable(
        spark, str(tmp_path), STOCK.item_schema, STOCK.keys, compact_after
    )
    for batch_no in range(6):
        keys = rng.sample([None, *range(8)], 5)
        rows = [(key, rng.choice([None, "kept", "gone"]), batch_no) for key in keys]
        table.merge(
            items(spark, *rows), f"batch-{batch_no}", delete_if=F.col("label") == "gone"
        )
        expected |= {row[0]: row for row in rows}
        assert_rows(
            table.read(), [row for row in expected.values() if row[1] != "gone"]
        )
    expected_matches = [
        row for key, row in expected.items() if key in (None, 1, 2) and row[1] != "gone"
    ]
    assert_rows(
        table.lookup(make_df(spark, [(None,), (1,), (1,), (2,)], "id bigint")),
        expected_matches,
    )


def test_compaction_preserves_rows_and_batch_labels(spark, target):
    target.upsert(items(spark, (1, "old", 1), (2, "old", 1)), "a")
    target.upsert(items(spark, (1, None, 2)), "b")
    target.compact()
    target.compact()
    assert target.upsert(items(spark, (1, "old", 1)), "a") == 0
    assert_rows(target.read(), [(1, None, 2), (2, "old", 1)])
    assert [folder[-2:] for folder in target.superseded()] == ["-a", "-b"]
    assert all("snapshot" in file for file in target.read().inputFiles())


def test_small_lookup_pushes_down_key_filter(spark, target):
    target.upsert(items(spark, *((key, "", 1) for key in range(50))), "all")
    result_df = target.lookup(make_df(spark, [(3,), (3,), (99,)], "id bigint"))
    assert re.search(r"PushedFilters: \[[^]]*In\(id", get_physical_plan(result_df))
    assert_rows(result_df, [(3, "", 1)])


def test_auto_compaction_runs_repeatedly(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rowferry.storage.PAGE_ENTRIES", 2)
    table = KeyedTable(
        spark, str(tmp_path), STOCK.item_schema, STOCK.keys, compact_after=2
    )
    for batch_no in range(4):
        table.upsert(items(spark, (batch_no, "", 1)), f"batch-{batch_no}")
    assert all("0004-~snapshot" in file for file in table.read().inputFiles())
    assert table.read().count() == 4


@pytest.mark.parametrize(
    ("load", "expected"),
    [
        (
            DirectLoad.backfill,
            [(1, "stored", 0), (2, "", 1), (3, "stored", 0), (4, "stored", 0)],
        ),
        (DirectLoad.sync, [(1, "new", 1), (2, "new", 2), (3, "stored", 0)]),
    ],
)
def test_direct_load_completes_on_rerun_after_crash(
    spark, tmp_path, target, monkeypatch, load, expected
):
    rows = [
        (1, "new", 1, at_minute(1)),
        (2, None, 1, at_minute(1)),
        (2, "new", 2, at_minute(2)),
        (3, "", None, at_minute(1)),
    ]
    source_df = make_df(spark, rows, STOCK.schema)
    direct_load = DirectLoad(spark, STOCK, target, str(tmp_path))
    target.upsert(items(spark, *((key, "stored", 0) for key in (1, 3, 4))), "initial")
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(KeyedTable, "merge", crash)
        load(direct_load, source_df, "first")
    load(direct_load, source_df, "first")
    assert_rows(target.read(), expected)
    assert load(direct_load, source_df, "second").isEmpty()


def test_direct_upsert_quarantines_invalid_rows(spark, tmp_path, target):
    rows = [
        (1, "a", 1, at_minute(1)),
        (1, "b", None, at_minute(2)),
        (None, "c", 3, at_minute(3)),
    ]
    direct_load = DirectLoad(spark, STOCK, target, str(tmp_path))
    for _ in range(2):
        direct_load.upsert(make_df(spark, rows, STOCK.schema), "changed", "same")
    assert_rows(target.read(), [(1, "a", 1)])
    assert_rows(direct_load.rejects(), [(*rows[1], "bad_amount"), (*rows[2], "bad_id")])


def test_archive_moves_only_delivered_files_and_never_overwrites(spark, tmp_path):
    def read_files(folder):
        files = (file for file in (tmp_path / folder).rglob("*") if file.is_file())
        return {
            str(file.relative_to(tmp_path / folder)): file.read_bytes()
            for file in files
        }

    delivered_files = {"day 1/a.csv": b"id\n1\n"}
    other_files = {"b.csv": b"id\n2\n", "notes.txt": b""}
    write_files(tmp_path / "landing", delivered_files | other_files)
    zone = LandingZone(spark, str(tmp_path / "landing"))
    future_time = at_minute(10**8)
    ledger_df = make_df(
        spark,
        [(key, future_time) for key in delivered_files | other_files],
        SCHEMAS["processed_files"],
    )
    reports_df = make_df(
        spark,
        [("day 1/a.csv", 1, future_time, 0, 5, None)],
        SCHEMAS["delivery_reports"],
    )
    delivery_dfs = (
        ledger_df,
        reports_df,
        make_df(spark, [(5, 0, future_time, None)], SCHEMAS["topic_messages"]),
    )
    for new_files in ({}, {}, {"day 1/a.csv": b"id\n3\n"}):
        write_files(tmp_path / "landing", new_files)
        archive_delivered_files(zone, str(tmp_path / "archive"), *delivery_dfs)
        assert (read_files("archive"), read_files("landing")) == (
            delivered_files,
            other_files | new_files,
        )


def test_landing_compaction_adds_only_new_files(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "landing"))
    compacted = CompactedLanding(spark, str(tmp_path / "table"), ["id"])
    added_counts = []
    for files in ({"a.csv": b"id\n1\n1\n"}, {}, {"b.csv": b"id\n2\n"}):
        write_files(tmp_path / "landing", files)
        added_counts.append(
            compacted.add(materialize(zone.list_files()), zone.read_blocks)
        )
    assert added_counts == [2, 0, 1]
    assert_rows(compacted.read().select("id"), [("1",), ("1",), ("2",)])
    assert all("/landed_on=" in file for file in compacted.read().inputFiles())
