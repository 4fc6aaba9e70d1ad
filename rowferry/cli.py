"""The `rowferry` CLI: run replication stages, maintenance commands and jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.audits.deliveries import delivery_summary
from rowferry.audits.landing import audit_files
from rowferry.audits.source import profile_columns
from rowferry.audits.target import reconcile as reconcile_target
from rowferry.deployment import Deployment, SettingsError, read_settings
from rowferry.jobs.catalog import JOBS
from rowferry.operators.conform import conform_to_schema
from rowferry.operators.cursor import filter_after_cursor
from rowferry.plans.backlog import BacklogExport
from rowferry.session import build_session
from rowferry.streaming.microbatch import await_any

Arguments = argparse.Namespace

_REPORTS: dict[str, Callable[[Deployment], DataFrame]] = {
    "columns": lambda d: profile_columns(
        conform_to_schema(d.read_source(), d.spec.schema), d.spec.columns
    ),
    "exports": lambda d: d.export.history(),
    "files": lambda d: audit_files(d.zone.list_objects(), d.zone.read_blocks(), d.spec),
    "ledger": lambda d: d.load.publisher.ledger(),
    "deliveries": lambda d: delivery_summary(d.load.publisher.reports()),
    "undelivered": lambda d: d.load.publisher.pending(),
    "batches": lambda d: d.load.consumer.audit(),
    "rejects": lambda d: d.load.consumer.rejects(),
    "items": lambda d: d.keyed_table.read(),
    "keys": lambda d: reconcile_target(d.read_source(), d.keyed_table.read(), d.spec),
    "metrics": lambda d: d.metrics.table.read(),
    "stalls": lambda d: d.stall_alerts.stalls(),
}


def export(deployment: Deployment, arguments: Arguments) -> None:
    """Stage 1: export the rows changed since the saved cursor as CSV."""
    stage = deployment.export
    if arguments.once or arguments.run_time:
        stage.run(deployment.open_source(), arguments.run_time)
    else:
        stage.start(
            deployment.open_source, deployment.export_interval
        ).query.awaitTermination()


def publish(deployment: Deployment, arguments: Arguments) -> None:
    """Stage 2: publish the records of newly landed files as JSON messages."""
    publisher = deployment.load.publisher
    if arguments.once:
        publisher.poll()
    else:
        publisher.start(deployment.poll_interval).query.awaitTermination()


def consume(deployment: Deployment, arguments: Arguments) -> None:
    """Stage 3: deduplicate messages by key and load them into the target."""
    consumer = deployment.load.consumer
    messages = deployment.load.messages
    if arguments.once:
        consumer.drain(messages)
    else:
        consumer.start(messages).awaitTermination()


def load(deployment: Deployment, arguments: Arguments) -> None:
    """Run stages 2 and 3 together."""
    if arguments.once:
        deployment.load.run()
        return
    with deployment.load.start(deployment.poll_interval) as stages:
        stages.wait()


def replicate(deployment: Deployment, arguments: Arguments) -> None:
    """Run all three stages together."""
    if arguments.once:
        deployment.replication.run(deployment.open_source())
        return
    intervals = deployment.export_interval, deployment.poll_interval
    with deployment.replication.start(deployment.open_source, *intervals) as stages:
        stages.wait()


def monitor(deployment: Deployment, arguments: Arguments) -> None:
    """Watch the topic beside the load, and warn of silences and of many invalid messages."""
    messages = deployment.timed_messages()
    monitors = (deployment.metrics, deployment.stall_alerts)
    if arguments.once:
        for job in monitors:
            job.drain(messages)
    else:
        await_any([job.start(messages) for job in monitors])


def backlog(deployment: Deployment, arguments: Arguments) -> None:
    """Export a large initial load in chunks of similar size."""
    backlog_export = BacklogExport(deployment.export, arguments.chunks)
    print(
        f"exported {backlog_export.run(deployment.read_source(), datetime.now(UTC))} chunks"
    )


def status(deployment: Deployment, _: Arguments) -> None:
    """Show the cursor, the backlog at each stage, and total message counts by outcome."""
    cursor = deployment.export.cursor()
    pending_rows = filter_after_cursor(
        deployment.read_source(), deployment.spec.cursor, cursor
    )
    audit = deployment.load.consumer.audit().drop("batch_no")
    totals = audit.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in audit.columns)
    ).first()
    print(f"cursor: {cursor}")
    print(f"rows to export: {pending_rows.count()}")
    print(f"files to publish: {deployment.load.publisher.backlog().count()}")
    for outcome, count in totals.asDict().items():
        print(f"{outcome}: {count}")


def reconcile(deployment: Deployment, _: Arguments) -> None:
    """Count the keys whose stored item is current, stale, mismatched, missing or orphaned."""
    _print_counts(_REPORTS["keys"](deployment), "status")


def report(deployment: Deployment, arguments: Arguments) -> None:
    """Show or save a report on one stage of the replication."""
    _deliver(_REPORTS[arguments.about](deployment), arguments.output)


def repair(deployment: Deployment, _: Arguments) -> None:
    """Repair and republish messages rejected only for integers formatted like 30.0."""
    print(f"resent {deployment.load.resend_repaired()} messages")


def backfill(deployment: Deployment, _: Arguments) -> None:
    """Backfill keys missing from the target directly from the source."""
    changes = deployment.direct_load.backfill(
        deployment.read_source(), uuid.uuid4().hex
    )
    _print_counts(changes, "action")


def sync(deployment: Deployment, _: Arguments) -> None:
    """Insert, update and delete items so the target matches the latest source rows."""
    _print_counts(
        deployment.direct_load.sync(deployment.read_source(), uuid.uuid4().hex),
        "action",
    )


def compact(deployment: Deployment, _: Arguments) -> None:
    """Compact the target into a single snapshot and list the superseded folders."""
    deployment.keyed_table.compact()
    for folder in deployment.keyed_table.superseded():
        print(folder)


_STAGE_COMMANDS = (export, publish, consume, load, replicate, monitor)
_MAINTENANCE_COMMANDS = (
    backlog,
    status,
    reconcile,
    report,
    repair,
    backfill,
    sync,
    compact,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the command-line arguments by default) and run the selected command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if arguments.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {_get_docstring_summary(job)}")
    elif arguments.command == "job":
        _deliver(
            JOBS[arguments.name](build_session(), arguments.data_dir), arguments.output
        )
    else:
        try:
            settings = read_settings(arguments.settings)
            arguments.run(Deployment(build_session(), settings), arguments)
        except SettingsError as error:
            parser.exit(2, f"{arguments.settings}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowferry", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler in (*_STAGE_COMMANDS, *_MAINTENANCE_COMMANDS):
        command = commands.add_parser(
            handler.__name__,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        command.set_defaults(run=handler)
        command.add_argument("settings", help="the replication's TOML file")
        if handler in _STAGE_COMMANDS:
            command.add_argument(
                "--once", action="store_true", help="stop when nothing is left"
            )
    commands.choices["export"].add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="perform the one run of this time",
    )
    commands.choices["backlog"].add_argument(
        "--chunks", type=int, default=20, help="at most"
    )
    commands.add_parser("jobs", help="List the jobs that run on a snapshot.")
    job_parser = commands.add_parser("job", help="Run one job on a snapshot.")
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument("data_dir", help="the snapshot's folder")
    commands.choices["report"].add_argument("about", choices=_REPORTS)
    for command in (job_parser, commands.choices["report"]):
        command.add_argument(
            "--output", help="a new folder for all rows; else show the first ones"
        )
    return parser


def _get_docstring_summary(func: Callable[..., object]) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _deliver(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _print_counts(df: DataFrame, group_col: str) -> None:
    for value, count in sorted(df.groupBy(group_col).count().collect()):
        print(f"{value}: {count}")
