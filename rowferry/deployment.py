"""Set up a replication from a TOML file; `examples/employees.toml` shows every setting."""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Mapping
from datetime import timedelta
from functools import cached_property, partial
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowferry.operators.cursor import INITIAL_CURSOR
from rowferry.plans.direct_load import DirectLoad
from rowferry.plans.export import (
    EXPORT_INTERVAL,
    IncrementalExport,
    LookbackExport,
    Source,
)
from rowferry.plans.replication import FileLoad, Replication
from rowferry.sinks.catalog_table import CatalogTable
from rowferry.sinks.key_value import DynamoDbClient, KeyValueStore
from rowferry.sinks.keyed_table import STATE_BATCHES, KeyedTable
from rowferry.sinks.object_store import UploadFolder, UploadZone
from rowferry.sinks.target import Target
from rowferry.sources.jdbc import JdbcTable
from rowferry.sources.kafka import KafkaTopic
from rowferry.sources.landing import LandingZone
from rowferry.spec import TableSpec
from rowferry.storage import Folder
from rowferry.streaming.consumer import DedupStrategy
from rowferry.streaming.monitors import IngestMetrics, StallAlerts
from rowferry.streaming.publisher import POLL_INTERVAL

Settings = Mapping[str, Mapping[str, Any]]

# (required, optional) settings for each section, keyed by `kind` (None if the section has no kind).
_SECTIONS = {
    "folders": {None: ("landing state", "object_store")},
    "table": {None: ("name schema keys cursor", "required store_cursor missing_date")},
    "source": {
        "jdbc": ("url", "table split_by connections cuts options"),
        "parquet": ("path", ""),
        "catalog": ("table", ""),
    },
    "target": {
        "parquet": ("path", "compact_after"),
        "catalog": ("table", ""),
        "dynamodb": ("table", "connections options"),
    },
    "export": {
        None: ("", "interval_seconds initial_cursor lookback_seconds carry_undeclared")
    },
    "load": {
        None: (
            "",
            "poll_seconds poll_bytes keep strict max_message_bytes delivery_reports",
        )
    },
    "kafka": {None: ("servers topic", "starting options")},
}
_REQUIRED_SECTIONS = ("folders", "table", "source", "target")


class SettingsError(ValueError):
    """Raised when settings are missing, unknown or invalid."""


def read_settings(path: str) -> Settings:
    """Read and validate a settings file, expanding `${NAME}` environment variables in strings."""
    with open(path, "rb") as file:
        settings = _expand_env_vars(tomllib.load(file))
    for name in {*settings, *_REQUIRED_SECTIONS}:
        _validate_section(name, settings.get(name, {}))
    return settings


class Deployment:
    """The lazily initialized pipeline stages for one replicated table."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark, self._settings = spark, settings
        self._landing_dir, self._state_dir = (
            settings["folders"][n] for n in ("landing", "state")
        )
        self._uploads = settings["folders"].get("object_store", False)
        self.spec = _build_table_spec(settings["table"])
        self.export_interval = self._duration(
            "export", "interval_seconds", EXPORT_INTERVAL
        )
        self.poll_interval = self._duration("load", "poll_seconds", POLL_INTERVAL)

    def read_source(self) -> DataFrame:
        """Read the current contents of the source table."""
        source = self.open_source()
        return source.read() if isinstance(source, JdbcTable) else source

    def open_source(self) -> Source:
        """Open the source table in its current state for an export."""
        config = self._settings["source"]
        if config["kind"] == "parquet":
            return self.spark.read.parquet(config["path"])
        if config["kind"] == "catalog":
            self.spark.catalog.refreshTable(config["table"])
            return self.spark.table(config["table"])
        return JdbcTable(
            self.spark, **{"table": self.spec.name, **_omit_key(config, "kind")}
        )

    @cached_property
    def target(self) -> Target:
        """The sink that items are written to."""
        config = self._settings["target"]
        if config["kind"] == "parquet":
            table_args = config["path"], self.spec.item_schema, self.spec.keys
            return KeyedTable(
                self.spark, *table_args, config.get("compact_after", STATE_BATCHES)
            )
        if config["kind"] == "catalog":
            return CatalogTable(config["table"], self.spec.keys)
        options = config.get("options", {})
        client_factory = partial(
            DynamoDbClient, config["table"], keys=self.spec.keys, **options
        )
        return KeyValueStore(client_factory, connections=config.get("connections"))

    @property
    def keyed_table(self) -> KeyedTable:
        """The target as a `KeyedTable`, for operations that need to read it."""
        if not isinstance(self.target, KeyedTable):
            raise SettingsError("this needs a [target] of kind 'parquet'")
        return self.target

    @cached_property
    def export(self) -> IncrementalExport:
        """The incremental export (stage 1)."""
        options = self._settings.get("export", {})
        initial_cursor = options.get("initial_cursor", INITIAL_CURSOR)
        landing = (UploadFolder if self._uploads else Folder)(
            self.spark, self._landing_dir
        )
        args = self.spark, self.spec, landing, f"{self._state_dir}/export"
        if lookback := self._duration("export", "lookback_seconds", timedelta(0)):
            return LookbackExport(*args, lookback, initial_cursor)
        return IncrementalExport(
            *args, initial_cursor, options.get("carry_undeclared", True)
        )

    @cached_property
    def zone(self) -> LandingZone:
        """The landing zone for CSV files."""
        return (UploadZone if self._uploads else LandingZone)(
            self.spark, self._landing_dir
        )

    @cached_property
    def load(self) -> FileLoad:
        """The publisher and consumer (stages 2 and 3)."""
        kafka_config = self._settings.get("kafka")
        # An export's files land in arbitrary order, so deduplicating by arrival is a poor default.
        defaults = {"keep": DedupStrategy.EARLIEST_CHANGE, "delivery_reports": True}
        options = {**defaults, **self._settings.get("load", {})}
        return FileLoad(
            self.zone,
            self.spec,
            self.target,
            self._state_dir,
            topic=KafkaTopic(self.spark, **kafka_config) if kafka_config else None,
            **_omit_key(options, "poll_seconds"),
        )

    @property
    def replication(self) -> Replication:
        """The full three-stage pipeline."""
        return Replication(self.export, self.load)

    @property
    def direct_load(self) -> DirectLoad:
        """The loader that backfills or syncs the target directly from the source."""
        return DirectLoad(
            self.spark, self.spec, self.keyed_table, f"{self._state_dir}/direct"
        )

    @cached_property
    def metrics(self) -> IngestMetrics:
        """The monitor for message volume and invalid messages per export interval."""
        state_dir = f"{self._state_dir}/metrics"
        return IngestMetrics(self.spark, self.spec, state_dir, self.export_interval)

    @cached_property
    def stall_alerts(self) -> StallAlerts:
        """The monitor for stalls longer than one export interval plus one poll interval."""
        threshold = self.export_interval + self.poll_interval
        return StallAlerts(self.spark, f"{self._state_dir}/stalls", threshold)

    def timed_messages(self) -> DataFrame:
        """Stream the topic as `appended_at` and `value`, the only columns the monitors need."""
        topic = self.load.topic
        return (
            topic.stream()
            .select(topic.envelope[0].name, "value")
            .toDF("appended_at", "value")
        )

    def _duration(self, section: str, name: str, default: timedelta) -> timedelta:
        return timedelta(
            seconds=self._settings.get(section, {}).get(name, default.total_seconds())
        )


def _build_table_spec(config: Mapping[str, Any]) -> TableSpec:
    columns = {name: tuple(config.get(name, ())) for name in ("keys", "required")}
    try:
        return TableSpec(
            **{**config, **columns, "schema": StructType.fromDDL(config["schema"])}
        )
    except (ParseException, ValueError) as error:
        raise SettingsError(f"[table] is not valid: {error}") from error


def _validate_section(name: str, section: Any) -> None:
    if name not in _SECTIONS or not isinstance(section, Mapping):
        raise SettingsError(f"unknown section [{name}]")
    if section.get("kind") not in _SECTIONS[name]:
        kinds = ", ".join(kind or "left out" for kind in _SECTIONS[name])
        raise SettingsError(f"the kind of [{name}] must be one of: {kinds}")
    required, optional = (
        set(names.split()) for names in _SECTIONS[name][section.get("kind")]
    )
    if missing := required - section.keys():
        raise SettingsError(f"[{name}] lacks: {', '.join(sorted(missing))}")
    if unknown := section.keys() - required - optional - {"kind"}:
        raise SettingsError(
            f"[{name}] has unknown settings: {', '.join(sorted(unknown))}"
        )


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _expand_env_vars(nested) for name, nested in value.items()}
    if not isinstance(value, str):
        return value
    try:
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)
    except KeyError as error:
        raise SettingsError(f"the environment variable {error} is not set") from None


def _omit_key(section: Mapping[str, Any], name: str) -> dict[str, Any]:
    return {key: value for key, value in section.items() if key != name}
