"""Test the CLI and its settings file. All rows and settings are synthetic."""

import os
from pathlib import Path

import pytest

from rowferry.cli import main
from rowferry.deployment import Deployment, SettingsError, read_settings
from rowferry.jobs.snapshot import EMPLOYEES
from rowferry.sinks.key_value import KeyValueStore
from rowferry.sources.kafka import KafkaTopic
from tests.support import STOCK, assert_rows, at_minute, make_df, write_files

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "examples" / "employees.toml"
SETTINGS = """
[folders]
landing = "${FERRY_ROOT}/landing"
state = "${FERRY_ROOT}/state"

[table]
name = "stock"
schema = "id bigint, label string, amount bigint, changed timestamp_ntz"
keys = ["id"]
cursor = "changed"
required = ["amount"]
store_cursor = false

[source]
kind = "parquet"
path = "${FERRY_ROOT}/source"

[target]
kind = "parquet"
path = "${FERRY_ROOT}/target"
"""


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("rowferry.cli.build_session", lambda: spark)


@pytest.fixture
def settings(tmp_path, monkeypatch):
    monkeypatch.setenv("FERRY_ROOT", str(tmp_path))
    (tmp_path / "stock.toml").write_text(SETTINGS)
    return tmp_path / "stock.toml"


@pytest.fixture
def run(spark, tmp_path, settings, capsys):
    """Provide a function that runs a CLI command on a small source and returns its stdout lines."""
    rows = [
        (1, "old", 1, at_minute(1)),
        (1, "new", 2, at_minute(2)),
        (2, "", None, at_minute(3)),
        (3, "", 3, None),
    ]
    make_df(spark, rows, STOCK.schema).write.parquet(str(tmp_path / "source"))

    def run_command(command, *options):
        main([command, str(settings), *options])
        return capsys.readouterr().out.splitlines()

    return run_command


def test_runs_stages_individually(run):
    assert "rows to export: 3" in run("status")
    assert run("backlog", "--chunks", "3") == ["exported 3 chunks"]
    run("export", "--run-time", "2024-04-02 00:00")
    assert {"rows to export: 0", "files to publish: 3"} <= set(run("status"))
    run("publish", "--once")
    run("consume", "--once")
    run("load", "--once")
    expected = [
        "files to publish: 0",
        "received: 3",
        "written: 1",
        "duplicates: 1",
        "rejected: 1",
    ]
    assert run("status")[2:] == expected


def test_object_store_replication_reports_deliveries(spark, settings, run):
    settings.write_text(SETTINGS.replace("[table]", "object_store = true\n[table]"))
    run("replicate", "--once")
    assert len(list(settings.parent.glob("landing/stock_*/upload-*/_FINISHED"))) == 1
    run("report", "deliveries", "--output", str(settings.parent / "deliveries"))
    deliveries_df = spark.read.parquet(str(settings.parent / "deliveries"))
    assert_rows(deliveries_df.groupBy().sum("delivered", "failed"), [(3, 0)])


def test_reconciles_and_repairs_replicated_target(spark, settings, run):
    run("replicate", "--once")
    assert run("reconcile") == ["missing: 1", "no_valid_row: 1", "stale: 1"]
    assert run("backfill") == ["insert: 1"]
    assert run("sync") == ["update: 1"]
    assert len(run("compact")) == 3
    target = Deployment(spark, read_settings(str(settings))).keyed_table
    assert_rows(target.read(), [(1, "new", 2), (3, "", 3)])


def test_repaired_rejects_are_loaded_once_when_resent_repeatedly(tmp_path, run):
    write_files(tmp_path / "landing", {"a.csv": b"id,amount\n8,30.0\n9,3.5\n"})
    run("load", "--once")
    assert run("repair") == run("repair") == ["resent 1 messages"]
    run("consume", "--once")
    assert run("status")[3:] == [
        "received: 4",
        "written: 1",
        "duplicates: 1",
        "rejected: 2",
    ]


def test_reports_cover_every_pipeline_stage(spark, tmp_path, run, caplog):
    write_files(tmp_path / "landing", {"old.csv": b"id\n5\n"})
    os.utime(tmp_path / "landing" / "old.csv", (0, 0))
    run("replicate", "--once")
    run("monitor", "--once")
    assert "too many invalid messages" in caplog.text
    assert "silent 1 times" in caplog.text
    expected_counts = {
        "columns": 4,
        "exports": 1,
        "undelivered": 0,
        "rejects": 2,
        "items": 1,
        "stalls": 1,
    }
    for report_name, row_count in expected_counts.items():
        run("report", report_name, "--output", str(tmp_path / report_name))
        assert spark.read.parquet(str(tmp_path / report_name)).count() == row_count
    expected_output = {
        "files": "old.csv",
        "ledger": "old.csv",
        "batches": "received",
        "metrics": "true",
    }
    for report_name, text in expected_output.items():
        assert text in "".join(run("report", report_name))


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        ("required =", "requierd =", "unknown settings: requierd"),
        ('cursor = "changed"', "", "lacks: cursor"),
        ('cursor = "changed"', 'cursor = "label"', "no date or time column"),
        ("label string", "label strnig", "[table] is not valid"),
        ('"parquet"', '"tape"', "must be one of"),
        ("[target]", "[extras]\n[target]", "unknown section"),
        ("FERRY_ROOT", "FERRY_UNSET", "FERRY_UNSET' is not set"),
    ],
)
def test_invalid_settings_exit_with_descriptive_error(
    settings, capsys, right, wrong, complaint
):
    settings.write_text(SETTINGS.replace(right, wrong))
    with pytest.raises(SystemExit, match="2"):
        main(["status", str(settings)])
    assert complaint in capsys.readouterr().err


def test_example_config_defines_employee_replication(spark, tmp_path, monkeypatch):
    # Dummy password for testing.
    monkeypatch.setenv("SOURCE_PASSWORD", "not-a-secret")
    folders = {name: str(tmp_path / name) for name in ("landing", "state")}
    deployment = Deployment(
        spark, {**read_settings(str(EXAMPLE_CONFIG_PATH)), "folders": folders}
    )
    assert deployment.spec == EMPLOYEES
    assert isinstance(deployment.replication.load.topic, KafkaTopic)
    assert isinstance(deployment.target, KeyValueStore)
    with pytest.raises(SettingsError, match="parquet"):
        deployment.keyed_table.compact()
