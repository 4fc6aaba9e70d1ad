"""Catalog table sink. Requires a table format that supports `MERGE`, such as Iceberg."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CatalogTable:
    """A `Target` that merges each batch into the existing table `name`."""

    name: str
    keys: Sequence[str]

    def upsert(self, df: DataFrame, label: str = "") -> int:
        """Upsert `df` by key and return its row count. The merge is idempotent."""
        key_conditions = (
            F.col(f"{self.name}.{key}") == F.col(f"put.{key}") for key in self.keys
        )
        merge = df.alias("put").mergeInto(
            self.name, reduce(operator.and_, key_conditions)
        )
        merge.whenMatched().updateAll().whenNotMatched().insertAll().merge()
        return df.count()
