"""Tests that operators with a shuffle return the same rows after a worker's shuffle files are lost."""

import threading
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from rowferry.llm import queries
from rowferry.llm.url_filter import ACTIONS, evaluate_blocklist
from tests.support import collect_tuples


@contextmanager
def losing_workers(spark):
    """Simulate the loss of the only worker, once for each new set of active jobs."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = jvm_context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def inject_failures():
        affected_jobs = set()
        while not stop_event.wait(0.005):
            active_jobs = set(tracker.getActiveJobsIds())
            if active_jobs and active_jobs.isdisjoint(affected_jobs):
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )
                affected_jobs = active_jobs | set(tracker.getActiveJobsIds())

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


def run_and_count_tasks(spark, query, data_dir):
    """Run a query and return its rows and the number of tasks launched."""
    scheduler = spark.sparkContext._jsc.sc().taskScheduler()
    start_task_id = scheduler.nextTaskId()
    return (
        collect_tuples(query(spark, str(data_dir))),
        scheduler.nextTaskId() - start_task_id,
    )


def url_verdicts(spark, data_dir):
    """Evaluate synthetic page captures against a synthetic blocklist."""
    row_id = F.col("id")
    start = F.lit("2024-04-01").cast("timestamp_ntz")
    host = F.format_string("h%d.example", row_id % 5)
    timestamp = F.timestamp_add("HOUR", row_id, start)
    captures = (
        spark.range(600)
        .select(row_id, host, timestamp)
        .toDF("page_id", "url", "fetched_at")
    )
    changelog = spark.range(0, 600, 7).select(
        host, F.lit(list(ACTIONS))[row_id % 3], host, timestamp
    )
    return evaluate_blocklist(
        captures, changelog.toDF("entry", "action", "category", "effective_at")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.stratified_shards,
        queries.deduplicated_lines,
        queries.curriculum_mix,
        queries.benchmark_contamination,
        url_verdicts,
        queries.token_checksums,
        queries.simhash_groups,
        queries.toxicity_scores,
    ],
)
def test_worker_loss_reruns_tasks_without_changing_results(spark, sample_dir, query):
    expected, baseline_tasks = run_and_count_tasks(spark, query, sample_dir)
    with losing_workers(spark):
        actual, tasks_with_retries = run_and_count_tasks(spark, query, sample_dir)
    assert Counter(actual) == Counter(expected)
    assert tasks_with_retries > baseline_tasks
