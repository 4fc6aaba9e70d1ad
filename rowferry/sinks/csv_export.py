"""Export tables as UTF-8 CSV with headers, without trimming or truncating values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from rowferry.functions.text import INSTANT_FORMAT, LOCAL_TIME_FORMAT
from rowferry.storage import Folder

# RFC 4180 quoting, no trimming. By default Spark escapes with a backslash and trims whitespace.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# By default Spark truncates timestamps to milliseconds on write, but reads them at full precision.
_TIME_FORMATS = {
    "timestampNTZFormat": LOCAL_TIME_FORMAT,
    "timestampFormat": INSTANT_FORMAT,
}

# Cap the file size, because most readers cannot split a file with quoted line breaks.
RECORDS_PER_FILE = 1_000_000


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder of CSV files, each with a header. Nulls become empty fields."""
    # With a single column, an unquoted empty field is a blank line, which readers would skip.
    empty_value = '""' if len(df.columns) == 1 else ""
    writer = df.write.options(
        **CSV_DIALECT, **_TIME_FORMATS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.csv(path, emptyValue=empty_value, nullValue=empty_value)


def export_name(prefix: str, run_time: datetime) -> str:
    """Return `<prefix>_yyyy-MM-dd_HH-mm-ss`."""
    return f"{prefix}_{run_time:%Y-%m-%d_%H-%M-%S}"


def publish_export(
    df: DataFrame, landing: Folder, workspace: Folder, name: str
) -> None:
    """Publish `df` to `landing` as one export, under a name from `export_name`.

    Files are staged in `workspace`, which must be outside `landing`, and published once all are
    complete. An existing export is never overwritten.
    """
    with workspace.staging() as staging_path:
        write_csv_export(df, staging_path)
        landing.publish(staging_path, name)
