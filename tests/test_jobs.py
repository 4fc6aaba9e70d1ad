"""Compare each job with its reference SQL on sample, edge-case and empty tables, including restarts."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import NamedTuple

import pytest

from rowferry.jobs.catalog import JOBS, sql_of
from tests.odd_snapshot import write_snapshot
from tests.support import assert_rows, run_sql, collect_tuples

# In the "odd" snapshot, the second restart falls among messages that are one millisecond apart.
RESTART_TIMES = (datetime(2024, 4, 6, 3), datetime(2024, 4, 15, 0, 3))


class JobCase(NamedTuple):
    job: str
    snapshot: str
    restarted: bool = False

    def __str__(self) -> str:
        return f"{self.job}-{self.snapshot}{'-restarted' * self.restarted}"


CASES = [
    *(
        JobCase(job, snapshot)
        for snapshot in ("sample", "odd", "empty")
        for job in JOBS
    ),
    *(
        JobCase(name, "odd", restarted=True)
        for name, job in JOBS.items()
        if "restarts" in inspect.signature(job).parameters
    ),
]


@pytest.fixture(scope="module")
def snapshots(spark, sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "odd": write_snapshot(tmp_path_factory.mktemp("odd")),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty"), empty=True),
    }


@pytest.fixture(scope="module")
def results(request, spark, snapshots):
    """Run the selected cases concurrently, since one job on a small dataset leaves most cores idle."""

    def run_case(case):
        options = {"restarts": RESTART_TIMES} if case.restarted else {}
        return JOBS[case.job](spark, str(snapshots[case.snapshot]), **options).toArrow()

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    cases = [test.callspec.params["case"] for test in tests]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_case, case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=str)
def test_job_runs_and_matches_reference_sql(case, results, snapshots):
    """Jobs without reference SQL are only smoke-tested; `test_open_results` checks their guarantees."""
    actual = results[case].result()
    if statement := sql_of(JOBS[case.job]):
        expected = run_sql(statement, snapshots[case.snapshot])
        assert actual.column_names == expected.column_names
        assert actual.schema.types == expected.schema.types
        assert_rows(actual, collect_tuples(expected))
