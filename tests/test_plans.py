"""Check the physical plan properties that determine how jobs scale."""

import re

import pytest

from rowferry.audits import landing
from rowferry.jobs.catalog import JOBS
from rowferry.session import materialize
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, sample_dir):
    return lambda job: get_physical_plan(JOBS[job](spark, str(sample_dir)))


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        ("unprocessed_files", "content"),
        ("file_ledger_audit", "content"),
        ("topic_offset_gaps", "value"),
    ],
)
def test_large_columns_are_pruned(plan, job, unread):
    scans = re.findall(r"FileScan parquet \[([^]]*)]", plan(job))
    assert scans
    assert not any(f"{unread}#" in columns for columns in scans)


def test_landing_file_contents_are_scanned_once(plan):
    scans = re.findall(r"FileScan parquet \[([^]]*)]", plan("landing_file_audit"))
    assert sum("content#" in columns for columns in scans) == 1


def test_records_and_checksums_share_one_scan(plan, monkeypatch):
    captured_plans = []

    def materialize_spy(df):
        captured_plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(landing, "materialize", materialize_spy)
    scans = re.findall(
        r"FileScan parquet \[([^]]*)]",
        plan("repeated_exports") + "".join(captured_plans),
    )
    assert sum("content#" in columns for columns in scans) == 1


@pytest.mark.parametrize(
    "job", ["rows_to_json", "shape_items", "repair_rejected_messages"]
)
def test_conversions_avoid_shuffles_and_python_udfs(plan, job):
    assert not re.search("Exchange|Python|Arrow|Pandas", plan(job))


@pytest.mark.parametrize(
    "job", ["suppressed_updates", "message_field_drift", "json_to_records"]
)
def test_downstream_filters_and_lambdas_do_not_reparse_json(plan, job):
    assert plan(job).count("columnNameOfCorruptRecord") == 1


@pytest.mark.parametrize("job", ["dedup_by_key", "snapshot_as_of"])
def test_deduplication_uses_partial_aggregation_before_single_shuffle(plan, job):
    _, before_shuffle = plan(job).split("Exchange")
    assert "partial_min" in before_shuffle
