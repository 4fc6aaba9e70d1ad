"""Stage 1: CSV round trips, cursor tracking, late-arriving rows and backlogs. All data is synthetic."""

from datetime import timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from rowferry.plans.backlog import BacklogExport
from rowferry.plans.export import IncrementalExport, LookbackExport
from rowferry.sinks.csv_export import write_csv_export
from rowferry.sinks.object_store import UploadFolder, UploadZone
from rowferry.sources.exports import read_exports
from rowferry.sources.landing import LandingZone
from rowferry.storage import Folder
from tests.support import (
    STOCK,
    Crash,
    assert_rows,
    at_minute,
    crash,
    parse_csv_rows,
    make_df,
    write_files,
)

EDGE_CASE_STRINGS = [
    None,
    *'| | a |\t|NULL|\\N|#a|"|""|"a"|a"|,|\\|\\"|a\\|\n|\r|a\r|\r\n|a\r\nb|\x00|\x1a'.split(
        "|"
    ),
    "\ufeffé\u0301😀 ",
    'line, "quoted"\n' * 5_000,
]


def make_source(spark, *minutes):
    """Return one row per minute offset, using the offset for both the change time and the amount."""
    return make_df(
        spark,
        [(1, "", m, None if m is None else at_minute(m)) for m in minutes],
        STOCK.schema,
    )


def exported_amounts(export):
    return export.exports().select("amount")


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "state")


@given(texts=st.lists(st.text('a ,"\\\r\n#é', max_size=6), min_size=150))
@example(texts=EDGE_CASE_STRINGS)
def test_strings_round_trip_through_all_readers(spark, tmp_path_factory, texts):
    path = tmp_path_factory.mktemp("export") / "out"
    df = make_df(spark, [(text, text) for text in texts], "a string, b string")
    write_csv_export(df, str(path))
    expected = [(text or "", text or "") for text in texts]
    records = [
        tuple(row)
        for file in path.glob("*.csv")
        for row in parse_csv_rows(file.read_bytes())[1:]
    ]
    assert sorted(records) == sorted(expected)
    assert_rows(read_exports(spark, str(path), df.schema).drop("export_name"), expected)
    assert_rows(
        LandingZone(spark, str(path)).csv_scan(["a", "b"])[0].select("record.*"),
        expected,
    )


def test_single_column_export_preserves_empty_rows(spark, tmp_path):
    df = make_df(spark, [(None,), ("",), (" ",)], "a string")
    path = str(tmp_path / "out")
    write_csv_export(df, path)
    assert_rows(
        read_exports(spark, path, df.schema).select("a"), [("",), ("",), (" ",)]
    )


def test_reordered_header_raises_instead_of_swapping_values(spark, tmp_path):
    write_files(tmp_path, {"x/a.csv": b"amount,label,id,changed\n1,a,2,\n"})
    with pytest.raises(Py4JJavaError, match="does not conform"):
        read_exports(spark, str(tmp_path), STOCK.schema).collect()


def test_exports_only_rows_strictly_after_cursor(spark, folders):
    IncrementalExport(spark, STOCK, *folders).run(
        make_source(spark, None, 1, 5, 5), at_minute(10)
    )
    export = IncrementalExport(spark, STOCK, *folders)
    run = export.run(make_source(spark, None, 1, 4, 5, 5, 5, 6), at_minute(20))
    assert (run.export_name, run.row_count) == ("stock_2024-04-01_00-20-00", 1)
    assert export.cursor() == "2024-04-01 00:06:00.000000"
    assert_rows(exported_amounts(export), [(1,), (5,), (5,), (6,)])


def test_source_is_cast_to_declared_schema(spark, folders):
    source_df = make_source(spark, 1, 2).selectExpr(
        "int(id) AS ID",
        "label",
        "double(amount) AS amount",
        "timestamp(changed) AS changed",
    )
    export = IncrementalExport(spark, STOCK, *folders)
    export.run(source_df, at_minute(10))
    assert export.run(source_df, at_minute(20)) is None
    assert_rows(
        export.exports().drop("export_name"),
        [(1, "", 1, at_minute(1)), (1, "", 2, at_minute(2))],
    )


def test_empty_or_repeated_run_is_noop(spark, folders):
    export = IncrementalExport(spark, STOCK, *folders)
    first_run = export.run(make_source(spark, 1), at_minute(10))
    assert export.run(make_source(spark, 1), at_minute(20)) is None
    assert export.run(make_source(spark, 1, 2), at_minute(10)) == first_run
    assert (export.landing.names(), export.cursor()) == (
        [first_run.export_name],
        first_run.cursor_after,
    )


def test_runs_within_one_second_all_export(spark, folders):
    export = IncrementalExport(spark, STOCK, *folders)
    for minute in range(4):
        export.run(make_source(spark, minute))
    assert_rows(exported_amounts(export), [(0,), (1,), (2,), (3,)])


def test_incomplete_export_is_not_visible(spark, folders, monkeypatch):
    export = IncrementalExport(spark, STOCK, *folders)
    monkeypatch.setattr(Folder, "publish", crash)
    with pytest.raises(Crash):
        export.run(make_source(spark, 1), at_minute(10))
    assert (export.landing.names(), export.cursor()) == ([], "1970-01-01 00:00:00")


def test_retry_after_landing_only_commits_cursor(spark, folders):
    landed_run = IncrementalExport(spark, STOCK, *folders).land(
        make_source(spark, 1, 2), at_minute(10)
    )
    export = IncrementalExport(spark, STOCK, *folders)
    assert export.run(make_source(spark, 1, 2, 3), at_minute(10)) == landed_run
    export.run(make_source(spark, 1, 2, 3), at_minute(20))
    assert_rows(exported_amounts(export), [(1,), (2,), (3,)])


def test_rejects_state_dir_inside_landing_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="outside"):
        IncrementalExport(spark, STOCK, str(tmp_path), str(tmp_path / "state"))


@pytest.mark.parametrize("stopped_at", ["land_rows", "commit"])
def test_lookback_exports_late_rows_once_after_crash(
    spark, folders, monkeypatch, stopped_at
):
    lookback = timedelta(minutes=10)
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(IncrementalExport, stopped_at, crash)
        LookbackExport(spark, STOCK, *folders, lookback).run(
            make_source(spark, 25, 25, 30), at_minute(40)
        )
    export = LookbackExport(spark, STOCK, *folders, lookback)
    export.run(make_source(spark, 20, 21, 25, 25, 30), at_minute(50))
    export.run(make_source(spark, 20, 21, 25, 25, 30, 31), at_minute(60))
    assert export.run(make_source(spark, 20, 21, 25, 25, 30, 31), at_minute(70)) is None
    assert_rows(exported_amounts(export), [(21,), (25,), (30,), (31,)])


def test_backlog_resumes_from_next_chunk(spark, folders, monkeypatch):
    minutes = [1, 2, 3, 4, 4, 4, 4, 4, 5, 6, 7, 8]

    def make_backlog():
        return BacklogExport(IncrementalExport(spark, STOCK, *folders), chunks=4)

    assert (
        make_backlog().run(make_source(spark, *minutes), at_minute(10), max_chunks=1)
        == 1
    )
    with monkeypatch.context() as patch, pytest.raises(Crash):
        commit = IncrementalExport.commit
        patch.setattr(
            IncrementalExport,
            "commit",
            lambda self, run: (
                crash() if run.export_name.endswith("2") else commit(self, run)
            ),
        )
        make_backlog().run(make_source(spark, *minutes), at_minute(20))
    assert make_backlog().run(make_source(spark, *minutes), at_minute(30)) == 2
    assert make_backlog().run(make_source(spark, *minutes), at_minute(40)) == 0
    chunks_df = make_backlog().history().drop("cursor_before")
    assert_rows(
        chunks_df,
        [
            (1, at_minute(3), 3),
            (2, at_minute(4), 5),
            (3, at_minute(7), 3),
            (4, at_minute(8), 1),
        ],
    )
    assert_rows(
        exported_amounts(IncrementalExport(spark, STOCK, *folders)),
        [(m,) for m in minutes],
    )


def test_chunk_write_failure_preserves_earlier_chunks(spark, folders, tmp_path):
    make_source(spark, *range(1, 9)).write.parquet(str(tmp_path / "source"))
    source_df = spark.read.parquet(str(tmp_path / "source"))
    failing_df = source_df.withColumn(
        "label", F.expr("if(amount = 6, raise_error('bad disk'), label)")
    )
    export = IncrementalExport(spark, STOCK, *folders)
    with pytest.raises(Exception, match="bad disk"):
        BacklogExport(export, chunks=4).run(failing_df, at_minute(10))
    assert (len(export.landing.names()), export.cursor()) == (
        2,
        "2024-04-01 00:04:00.000000",
    )
    assert BacklogExport(export, chunks=4).run(source_df, at_minute(20)) == 2
    assert_rows(exported_amounts(export), [(minute,) for minute in range(1, 9)])


def test_upload_is_visible_only_after_commit_marker(spark, folders, monkeypatch):
    def make_export():
        return IncrementalExport(
            spark, STOCK, UploadFolder(spark, folders[0]), folders[1]
        )

    def upload_one_file_then_crash(self, files, *args):
        upload(self, files.limit(1), *args)
        raise Crash

    zone = UploadZone(spark, folders[0])
    upload = UploadFolder.upload
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(UploadFolder, "upload", upload_one_file_then_crash)
        make_export().run(make_source(spark, 1, 2, 3), at_minute(10))
    assert LandingZone(spark, zone.root).list_files().count() == 1
    assert zone.list_files().isEmpty() and make_export().landing.names() == []
    assert make_export().cursor() == "1970-01-01 00:00:00"

    landed_run = make_export().land(make_source(spark, 1, 2, 3), at_minute(10))
    assert (
        make_export().run(make_source(spark, 1, 2, 3, 4), at_minute(10)) == landed_run
    )
    assert_rows(
        zone.csv_scan(["amount"])[0].select("record.*"), [("1",), ("2",), ("3",)]
    )
    assert_rows(
        make_export().exports().select("export_name"), [(landed_run.export_name,)] * 3
    )


@pytest.mark.parametrize("carry", [False, True])
def test_undeclared_columns_are_reported_and_optionally_exported(
    spark, folders, caplog, carry
):
    extra_columns = {
        "bin.no": F.lit(4),
        "tags": F.array(F.lit("a")),
        "photo": F.lit(b"\xff"),
    }
    export = IncrementalExport(spark, STOCK, *folders, carry_undeclared=carry)
    export.run(make_source(spark, 1), at_minute(10))
    export.run(make_source(spark, 1, 2).withColumns(extra_columns), at_minute(20))
    assert "not declared: bin.no, tags, photo" in caplog.text
    reported_df = export.history().select(F.array_join("undeclared", " "))
    assert_rows(reported_df, [("",), ("bin.no tags photo",)])
    assert_rows(exported_amounts(export), [(1,), (2,)])
    records_df = (
        LandingZone(spark, folders[0])
        .csv_scan(list(extra_columns))[0]
        .select("record.*")
    )
    assert_rows(
        records_df, [(None,) * 3, ("4", '["a"]', "FF") if carry else (None,) * 3]
    )


def test_subsequent_backlog_is_chunked_independently(spark, folders):
    export = IncrementalExport(spark, STOCK, *folders)
    assert (
        BacklogExport(export, chunks=2).run(make_source(spark, 1, 2), at_minute(10))
        == 2
    )
    assert (
        BacklogExport(export, chunks=3).run(
            make_source(spark, *range(1, 9)), at_minute(20)
        )
        == 3
    )
    assert_rows(exported_amounts(export), [(minute,) for minute in range(1, 9)])
