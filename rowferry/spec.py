"""The specification of a replicated table, used to configure every pipeline stage."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TIME_TYPES = (DateType, TimestampNTZType, TimestampType)
# Types whose values round-trip through text serialization.
_SUPPORTED_TYPES = (StringType, NumericType, BooleanType, *_TIME_TYPES)


@dataclass(frozen=True)
class TableSpec:
    """Defines the columns exported from a table and how its rows map to the target.

    A row in the target is called an item.

    Attributes:
        name: The prefix of every export name.
        schema: The exported columns, in order.
        keys: The key columns that identify an item.
        cursor: The date or timestamp column that records when a row changed.
        required: Non-key columns that must have a value, or the row is rejected. In other
            columns, unparseable values become null.
        store_cursor: Whether items include the cursor column.
        missing_date: If set, items store dates as ISO strings and use this placeholder for nulls.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...]
    cursor: str
    required: tuple[str, ...] = ()
    store_cursor: bool = True
    missing_date: str | None = None

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError(f"{self.name} needs at least one key column")
        for field in self.schema:
            if not isinstance(field.dataType, _SUPPORTED_TYPES):
                raise ValueError(
                    f"CSV cannot carry {field.simpleString()}; cast it to text first"
                )
            if "." in field.name or "`" in field.name:
                raise ValueError(
                    f"a column name may hold no dot or backtick: {field.name!r}"
                )
        if self.cursor not in (
            f.name for f in self.schema if isinstance(f.dataType, _TIME_TYPES)
        ):
            raise ValueError(
                f"the cursor {self.cursor!r} is no date or time column of {self.name}"
            )
        unknown_columns = sorted({*self.keys, *self.required} - set(self.item_columns))
        if unknown_columns:
            raise ValueError(
                f"not item columns of {self.name}: {', '.join(unknown_columns)}"
            )

    @property
    def columns(self) -> list[str]:
        """The names of the exported columns."""
        return self.schema.fieldNames()

    @property
    def item_columns(self) -> list[str]:
        """The names of an item's columns."""
        return [
            name for name in self.columns if self.store_cursor or name != self.cursor
        ]

    @property
    def mandatory(self) -> list[str]:
        """The key and required columns, in schema order."""
        return [name for name in self.columns if name in (*self.keys, *self.required)]

    @property
    def text_dates(self) -> list[str]:
        """The date columns that are stored as strings in the target."""
        if self.missing_date is None:
            return []
        return [name for name in self.item_columns if self.type_of(name) == DateType()]

    @property
    def item_schema(self) -> StructType:
        """The schema of the target."""
        return StructType(
            [
                StructField(
                    name,
                    StringType() if name in self.text_dates else self.type_of(name),
                )
                for name in self.item_columns
            ]
        )

    def narrowed(self, *columns: str) -> TableSpec:
        """Return a spec pruned to `columns` plus mandatory and cursor columns to reduce parsing."""
        selected = {*columns, *self.mandatory, self.cursor}
        return replace(
            self, schema=StructType([f for f in self.schema if f.name in selected])
        )

    def type_of(self, column: str) -> DataType:
        """Return a column's data type in the source schema."""
        return self.schema[column].dataType
