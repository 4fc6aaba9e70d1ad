"""Registry for looking up jobs by name."""

from __future__ import annotations

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs import (
    auditing,
    cleansing,
    consuming,
    conversions,
    exporting,
    loading,
    monitoring,
    publishing,
    replication,
    sizing,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    replication,
    exporting,
    publishing,
    conversions,
    consuming,
    monitoring,
    loading,
    cleansing,
    auditing,
    sizing,
)

JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def sql_of(job: Job) -> str | None:
    """Return the DuckDB query equivalent to a job, or None if there is no exact equivalent."""
    return getattr(sys.modules[job.__module__], f"{job.__name__.upper()}_SQL", None)
