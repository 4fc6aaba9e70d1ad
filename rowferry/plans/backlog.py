"""Split a large initial load into a series of similarly sized exports."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.text import format_value
from rowferry.operators.cursor import (
    has_new_rows,
    filter_after_cursor,
    filter_through_cursor,
)
from rowferry.operators.timeline import Timeline, sum_before
from rowferry.plans.export import IncrementalExport
from rowferry.session import cached
from rowferry.sinks.csv_export import export_name
from rowferry.storage import Journal

_CHUNK_PREFIX = "chunk-"


class BacklogExport:
    """Splits the rows after an export's cursor into at most `chunks` exports.

    Each chunk ends at the first change timestamp at which it reaches the target size: the backlog
    row count divided by `chunks`, rounded up. Rows with the same timestamp are never split,
    because a cursor cannot point between them. The cursor is shared with the export, so its
    regular incremental runs can take over.
    """

    def __init__(self, export: IncrementalExport, chunks: int) -> None:
        self._export, self._chunks = export, chunks
        self._column = export.spec.cursor
        self._plans = Journal(export.spark, export.workspace.child("backlog"))

    def run(
        self, source_df: DataFrame, run_time: datetime, max_chunks: int | None = None
    ) -> int:
        """Export up to `max_chunks` chunks (default: all remaining) and return the chunk count.

        Each chunk is read with its own range filter, written and committed before the next one
        starts. After an interruption, the next call resumes from the next chunk.
        """
        plan = self._plans.last()
        chunk_names = self._remaining(plan) if plan else []
        backlog_df = filter_after_cursor(source_df, self._column, self._export.cursor())
        if not has_new_rows(source_df, self._column, self._export.cursor()):
            return 0
        if not chunk_names:
            plan = self._new_plan(backlog_df, run_time)
            chunk_names = plan["names"]
        end_cursors = self._chunk_ends(
            backlog_df, plan["quota"], len(chunk_names[:max_chunks])
        )
        for name, end_cursor in zip(chunk_names, end_cursors, strict=False):
            remaining_df = filter_after_cursor(
                source_df, self._column, self._export.cursor()
            )
            # Rebalance to avoid small files: a chunk holds only a fraction of each input split.
            chunk_df = filter_through_cursor(
                remaining_df, self._column, end_cursor
            ).hint("rebalance")
            self._export.commit(self._export.land_rows(chunk_df, name))
        return len(end_cursors)

    def history(self) -> DataFrame:
        """Return the committed chunks: `chunk_no, cursor_before, cursor_after, row_count`."""
        chunk_no = F.regexp_extract(
            "export_name", rf"{_CHUNK_PREFIX}(\d+)$", 1
        ).try_cast("int")
        chunks_df = self._export.history().filter(chunk_no.isNotNull())
        return chunks_df.select(
            chunk_no.alias("chunk_no"), "cursor_before", "cursor_after", "row_count"
        )

    def _new_plan(self, backlog_df: DataFrame, run_time: datetime) -> dict[str, Any]:
        """Persist the target chunk size and chunk names so a resumed run splits the same way."""
        row_count, end_cursor = backlog_df.agg(
            F.count("*"), self._as_cursor(F.max(self._column))
        ).first()
        label = export_name(self._export.spec.name, run_time)
        if self._plans.find(label):
            raise ValueError(
                f"the backlog of {run_time} is finished; a new one needs another time"
            )
        chunk_names = [
            f"{label}_{_CHUNK_PREFIX}{chunk_no:04d}"
            for chunk_no in range(1, self._chunks + 1)
        ]
        plan = {
            "names": chunk_names,
            "quota": -(-row_count // self._chunks),
            "until": end_cursor,
        }
        self._plans.record(label, plan)
        return plan

    def _remaining(self, plan: dict[str, Any]) -> list[str]:
        """Commit any chunks written by an interrupted run and return the pending chunk names."""
        chunk_names = list(plan["names"])
        while chunk_names and (export_run := self._export.find(chunk_names[0])):
            self._export.commit(export_run)
            del chunk_names[0]
        cursor, end_cursor = map(
            datetime.fromisoformat, (self._export.cursor(), plan["until"])
        )
        return (
            chunk_names if chunk_names == plan["names"] or cursor < end_cursor else []
        )

    def _as_cursor(self, timestamp: Column) -> Column:
        return format_value(timestamp, self._export.spec.type_of(self._column))

    def _chunk_ends(
        self, backlog_df: DataFrame, chunk_size: int, max_chunks: int
    ) -> list[str]:
        """Return the end cursor of each upcoming chunk, using a cumulative count by timestamp."""
        timeline = Timeline([], [self._column])
        counts_df = timeline.split(
            backlog_df.groupBy(self._column).agg(F.count("*").alias("_rows"))
        )
        cumulative_df = timeline.scan(
            counts_df, _before=sum_before(F.col("_rows"))
        ).select(
            self._column,
            "_before",
            (F.col("_before") + F.col("_rows")).alias("_through"),
        )
        cursor_expr = self._as_cursor(F.col(self._column))
        end_cursors, assigned_rows = [], 0
        with cached(cumulative_df):
            total_rows = cumulative_df.agg(F.zeroifnull(F.max("_through"))).first()[0]
            while assigned_rows < total_rows and len(end_cursors) < max_chunks:
                # Both bounds increase monotonically, so Spark prunes all but one cached batch.
                threshold = min(assigned_rows + chunk_size, total_rows)
                boundary_df = cumulative_df.filter(
                    (F.col("_before") < threshold) & (F.col("_through") >= threshold)
                )
                [(end_cursor, assigned_rows)] = boundary_df.select(
                    cursor_expr, "_through"
                ).collect()
                end_cursors.append(end_cursor)
        return end_cursors
