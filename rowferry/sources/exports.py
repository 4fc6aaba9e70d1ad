"""Read CSV exports with a known schema using Spark's native CSV reader.

For folders with mixed headers, encodings and line endings, see `rowferry.sources.landing`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.sinks.csv_export import CSV_DIALECT

# Matches the subfolder created for each upload attempt inside an export's folder.
UPLOAD_FOLDER_PATTERN = "upload-[0-9a-f]{32}"

# Fail on reordered headers or malformed values instead of silently returning incorrect rows.
_CSV_READ_OPTIONS = CSV_DIALECT | {
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": "true",
}


def read_exports(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    wider: bool = False,
) -> DataFrame:
    """Read all exports under `path` as `export_name` plus typed columns. Null strings become ''.

    With `wider`, files may have extra trailing columns. This disables header and value
    validation, so use it only on files written by `write_csv_export`.
    """
    permissive_options = (
        {"enforceSchema": "true", "mode": "PERMISSIVE"} if wider else {}
    )
    return _with_export_name(
        spark.read.options(**_CSV_READ_OPTIONS | permissive_options).csv(
            path, schema=schema
        )
    )


def csv_file_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Streaming version of `read_exports` that reads each file once, as it arrives."""
    return _with_export_name(
        spark.readStream.options(**_CSV_READ_OPTIONS).csv(path, schema=schema)
    )


def _with_export_name(df: DataFrame) -> DataFrame:
    return df.select(_export_folder().alias("export_name"), "*").fillna("")


def _export_folder() -> Column:
    encoded_name = F.regexp_extract(
        "_metadata.file_path", f"/([^/]*)(?:/{UPLOAD_FOLDER_PATTERN})?/[^/]*$", 1
    )
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
