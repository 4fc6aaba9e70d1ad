"""Conform a DataFrame to a target schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def conform_to_schema(
    df: DataFrame, schema: StructType, *extra_cols: Column
) -> DataFrame:
    """Select the schema's columns in order, casting mismatched types, and append `extra_cols`."""
    source_types = {field.name: field.dataType for field in df.schema}

    def cast_if_needed(field: StructField) -> Column | str:
        if source_types.get(field.name) == field.dataType:
            return field.name
        return F.col(field.name).cast(field.dataType).alias(field.name)

    return df.select(*map(cast_if_needed, schema), *extra_cols)
