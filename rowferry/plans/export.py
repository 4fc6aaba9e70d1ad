"""Stage 1: export the rows changed since a saved cursor as CSV, then advance the cursor."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime, timedelta
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StructField

from rowferry.functions.text import format_value
from rowferry.operators.conform import conform_to_schema
from rowferry.operators.cursor import (
    INITIAL_CURSOR,
    cursor_literal,
    get_latest_cursor,
    filter_after_cursor,
    filter_through_cursor,
)
from rowferry.sinks.batch_table import BatchTable
from rowferry.sinks.csv_export import export_name, publish_export
from rowferry.sources.exports import read_exports
from rowferry.sources.jdbc import JdbcTable
from rowferry.spec import TableSpec
from rowferry.storage import Folder, Journal
from rowferry.streaming.microbatch import PeriodicJob

logger = logging.getLogger(__name__)

EXPORT_INTERVAL = timedelta(minutes=2)

# For a `JdbcTable`, the database computes the delta's upper bound and partition ranges.
Source = DataFrame | JdbcTable


@dataclass(frozen=True)
class ExportRun:
    """Metadata for an export that has been fully written to the landing folder.

    `undeclared` lists the source columns that were not in the declared schema for that run.
    """

    export_name: str
    row_count: int
    cursor_before: str
    cursor_after: str
    undeclared: list[str] = field(default_factory=list)


class IncrementalExport:
    """Writes each run's new rows to the landing folder as one timestamped export.

    Delivery is at-least-once: the cursor is saved only after the export is complete, so an
    interruption in between makes the next run export those rows again. A late-arriving row with a
    change timestamp at or before the cursor is never exported; see `LookbackExport`.

    Args:
        landing: A path on the same file system as `state_dir`, or an `UploadFolder` anywhere.
        state_dir: Must be outside the landing folder.
        carry_undeclared: Also export undeclared source columns, after the declared ones.
            They are reported either way.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        landing: str | Folder,
        state_dir: str,
        initial_cursor: str = INITIAL_CURSOR,
        carry_undeclared: bool = False,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self._carry_undeclared = carry_undeclared
        self.landing = Folder(spark, landing) if isinstance(landing, str) else landing
        self.workspace = Folder(spark, state_dir)
        if self.workspace.child("").startswith(self.landing.child("")):
            raise ValueError(
                "state_dir must lie outside the landing folder, which readers see"
            )
        self._runs = Journal(spark, self.workspace.child("runs"))
        self._initial_cursor = initial_cursor

    def cursor(self) -> str:
        """Return the saved cursor, or the initial cursor if no run has been committed."""
        last_run = self._runs.last()
        return self._initial_cursor if last_run is None else last_run["cursor_after"]

    def run(self, source: Source, run_time: datetime | None = None) -> ExportRun | None:
        """Run one export at `run_time` (default: now). With no new rows, skip and return None."""
        export_run = self.land(source, run_time or self._unused_run_time())
        if export_run is not None:
            self.commit(export_run)
        return export_run

    def start(
        self, read_source: Callable[[], Source], interval: timedelta = EXPORT_INTERVAL
    ) -> PeriodicJob:
        """Start a periodic export job that re-reads the source on each run."""
        checkpoint_dir = self.workspace.child("clock")
        return PeriodicJob(
            self.spark, lambda: self.run(read_source()), checkpoint_dir, interval
        )

    def land(self, source: Source, run_time: datetime) -> ExportRun | None:
        """Write the export, unless one already exists for `run_time` (first phase of a run)."""
        name = export_name(self.spec.name, run_time)
        if existing_run := self.find(name):
            return existing_run
        # The ranges of a live table are read at different times. Without an upper bound fixed up
        # front, a later read could advance the cursor past rows that an earlier read missed.
        cursor_col = self.spec.cursor
        if isinstance(source, JdbcTable):
            range_dfs = source.delta(cursor_col, self.cursor()).ranges
            return (
                self.land_rows(reduce(DataFrame.union, range_dfs), name)
                if range_dfs
                else None
            )
        delta_df = filter_after_cursor(source, cursor_col, self.cursor())
        end_cursor = get_latest_cursor(delta_df, cursor_col)
        return (
            None
            if end_cursor is None
            else self.land_rows(
                filter_through_cursor(delta_df, cursor_col, end_cursor), name
            )
        )

    def land_rows(self, delta_df: DataFrame, name: str) -> ExportRun:
        """Write `delta_df`, the next rows after the cursor, as the export `name`."""
        cursor = self.cursor()
        observation = Observation()
        undeclared_fields = self._undeclared(delta_df)
        extra_cols = (
            map(_to_csv_column, undeclared_fields) if self._carry_undeclared else ()
        )
        export_df = conform_to_schema(delta_df, self.spec.schema, *extra_cols)
        export_df = export_df.observe(observation, *self._measures(export_df, cursor))
        publish_export(export_df, self.landing, self.workspace, name)
        undeclared_names = [column.name for column in undeclared_fields]
        return ExportRun(
            name, cursor_before=cursor, undeclared=undeclared_names, **observation.get
        )

    def commit(self, run: ExportRun) -> None:
        """Record the run and save its cursor (second phase of a run)."""
        self._runs.record(run.export_name, asdict(run))
        logger.info("%s", run)

    def find(self, name: str) -> ExportRun | None:
        """Return an export's metadata, rebuilding it from its files if it was never committed."""
        if metadata := self._runs.get(name):
            return ExportRun(**metadata)
        if not self.landing.holds(name):
            return None
        export_df = self.exports(name)
        cursor = self.cursor()
        metrics = export_df.agg(*self._measures(export_df, cursor)).first()
        return ExportRun(name, cursor_before=cursor, **metrics.asDict())

    def exports(self, name: str | None = None) -> DataFrame:
        """Read one export (default: all) as `export_name` and the declared columns."""
        paths = self.landing.contents(name)
        return read_exports(
            self.spark, paths, self.spec.schema, wider=self._carry_undeclared
        )

    def history(self) -> DataFrame:
        """Return the committed runs, with the fields of `ExportRun`."""
        runs_df = self._runs.read(
            "export_name string, row_count bigint, cursor_before string, cursor_after string,"
            " undeclared array<string>"
        )
        cursor_type = self.spec.type_of(self.spec.cursor)
        cursor_cols = ("cursor_before", "cursor_after")
        return runs_df.withColumns(
            {name: F.col(name).cast(cursor_type) for name in cursor_cols}
        )

    def _unused_run_time(self) -> datetime:
        """Return the current time, advanced by whole seconds until its export name is unused."""
        run_time = datetime.now(UTC)
        while self.landing.holds(export_name(self.spec.name, run_time)):
            run_time += timedelta(seconds=1)
        return run_time

    def _undeclared(self, source_df: DataFrame) -> list[StructField]:
        declared_names = {name.lower() for name in self.spec.columns}
        undeclared_fields = [
            column
            for column in source_df.schema
            if column.name.lower() not in declared_names
        ]
        if undeclared_fields:
            names = ", ".join(column.name for column in undeclared_fields)
            logger.warning(
                "%s has columns that are not declared: %s", self.spec.name, names
            )
        return undeclared_fields

    def _measures(self, df: DataFrame, cursor: str) -> list[Column]:
        cursor_col = self.spec.cursor
        high_watermark = F.greatest(
            F.max(cursor_col), cursor_literal(df, cursor_col, cursor)
        )
        cursor_after = format_value(high_watermark, self.spec.type_of(cursor_col))
        return [F.count("*").alias("row_count"), cursor_after.alias("cursor_after")]


class LookbackExport(IncrementalExport):
    """An incremental export that also captures late-arriving rows up to `lookback` before the cursor.

    Each distinct record is exported once. A run persists its delta to a table before exporting
    it. Later runs use that table to deduplicate the overlap and to resume an interrupted run.
    Undeclared columns are reported but not exported.
    """

    _RUN_LABEL = "%Y%m%dT%H%M%S"

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        landing: str | Folder,
        state_dir: str,
        lookback: timedelta,
        initial_cursor: str = INITIAL_CURSOR,
    ) -> None:
        super().__init__(spark, spec, landing, state_dir, initial_cursor)
        self._lookback = lookback
        self._deltas = BatchTable(spark, self.workspace.child("deltas"), spec.schema)

    def land(self, source: Source, run_time: datetime) -> ExportRun | None:
        if entry := self._deltas.newest():
            self.commit(self._land_delta(entry))
        label = run_time.strftime(self._RUN_LABEL)
        source_df = source.read() if isinstance(source, JdbcTable) else source
        self._undeclared(source_df)
        self._deltas.append(self._unexported(source_df), label)
        entry = self._deltas.find(label)
        return None if entry is None else self._land_delta(entry)

    def _land_delta(self, entry: str) -> ExportRun:
        run_time = datetime.strptime(self._deltas.label_of(entry), self._RUN_LABEL)
        name = export_name(self.spec.name, run_time)
        return self.find(name) or self.land_rows(self._deltas.read([entry]), name)

    def _unexported(self, source_df: DataFrame) -> DataFrame:
        lower_bound = datetime.fromisoformat(self.cursor()) - self._lookback
        cursors = (
            datetime.fromisoformat(run["cursor_after"])
            for run in self._runs.newest_first()
        )
        overlapping_cursors = takewhile(lambda cursor: cursor > lower_bound, cursors)
        recent_entries = [
            entry
            for entry, _ in zip(
                self._deltas.backwards(), overlapping_cursors, strict=False
            )
        ]
        records_df = (
            conform_to_schema(source_df, self.spec.schema)
            .fillna("")
            .withColumn("_old", F.lit(False))
        )
        exported_df = self._deltas.read(recent_entries).withColumn("_old", F.lit(True))
        candidates_df = filter_after_cursor(
            records_df.union(exported_df), self.spec.cursor, lower_bound.isoformat(" ")
        )
        deduped_df = candidates_df.groupBy(*self.spec.columns).agg(
            F.max("_old").alias("_old")
        )
        return deduped_df.filter(~F.col("_old"))


def _to_csv_column(column: StructField) -> Column:
    """Return a CSV-compatible expression for a column of any name and type."""
    value = F.col("`{}`".format(column.name.replace("`", "``")))
    if column.dataType == BinaryType():
        value = F.hex(value)
    elif not isinstance(column.dataType, AtomicType):
        value = F.to_json(value)
    return value.alias(column.name)
