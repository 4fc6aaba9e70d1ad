"""Cleansing jobs that deduplicate, impute and version source rows before loading."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.times import timestamp_ntz_literal
from rowferry.jobs.shared_sql import FIELDS_SQL
from rowferry.jobs.snapshot import TRACKED_COLUMNS, EMPLOYEES, table
from rowferry.operators import dedup, history
from rowferry.operators.amount_model import AmountModel, NoTrainingDataError
from rowferry.operators.linking import link_ids

logger = logging.getLogger(__name__)

_FILLABLE = ("age", "salary", "joining_date", "experience_years")
# Placeholder values for a missing name, matched after trimming and lowercasing.
_NO_NAME = ("", "null", "none")
_SMALLEST_ROW_SQL = ", ".join(f"{name} NULLS FIRST" for name in EMPLOYEES.columns)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by id, keeping the full earliest committed row and adding `row_count`."""
    source_df = table(spark, data_dir, "employee_data")
    return dedup.dedup_by_key(source_df, ["id"], ["committed_at"], count_as="row_count")


DEDUP_BY_KEY_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY id) AS row_count FROM employee_data
QUALIFY row_number() OVER (PARTITION BY id ORDER BY committed_at, {_SMALLEST_ROW_SQL}) = 1
"""


def snapshot_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 4, 15, 9)
) -> DataFrame:
    """Return a point-in-time snapshot: each id's latest row changed and committed by `moment`."""
    source_df = table(spark, data_dir, "employee_data")
    time_columns = ["timestamp", "committed_at"]
    return history.snapshot_as_of(
        source_df, ["id"], time_columns, timestamp_ntz_literal(moment)
    ).drop("committed_at")


SNAPSHOT_AS_OF_SQL = f"""
SELECT {FIELDS_SQL} FROM employee_data
WHERE id IS NOT NULL AND timestamp <= '2024-04-15 09:00' AND committed_at <= '2024-04-15 09:00'
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY timestamp DESC, committed_at DESC, {_SMALLEST_ROW_SQL}) = 1
"""


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each employee's department, position and salary."""
    source_df = table(spark, data_dir, "employee_data")
    return history.version_history(source_df, ["id"], "timestamp", TRACKED_COLUMNS)


VERSION_HISTORY_SQL = """
WITH states AS (
    SELECT * FROM employee_data WHERE id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, timestamp ORDER BY department NULLS FIRST,
                               position NULLS FIRST, salary NULLS FIRST) = 1
),
openings AS (
    SELECT * FROM states
    QUALIFY (department, position, salary) IS DISTINCT FROM
        lag((department, position, salary)) OVER (PARTITION BY id ORDER BY timestamp)
)
SELECT id, row_number() OVER w AS version_no, department, position, salary,
       timestamp AS valid_from, lead(timestamp) OVER w AS valid_to
FROM openings WINDOW w AS (PARTITION BY id ORDER BY timestamp)
"""


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null numeric and date values from the same employee's earlier rows."""
    source_df = table(spark, data_dir, "employee_data").select(
        "id", "timestamp", *_FILLABLE
    )
    return history.forward_fill(source_df, ["id"], "timestamp", _FILLABLE)


_FILLINGS_SQL = ", ".join(
    f"""(SELECT {name} FROM employee_data AS earlier
     WHERE own.{name} IS NULL AND earlier.id = own.id AND earlier.timestamp < own.timestamp
       AND earlier.{name} IS NOT NULL
     ORDER BY earlier.timestamp DESC, earlier.{name} LIMIT 1) AS new_{name}"""
    for name in _FILLABLE
)
FILL_MISSING_VALUES_SQL = f"""
SELECT id, timestamp, {", ".join(f"coalesce({n}, new_{n}) AS {n}" for n in _FILLABLE)},
       {" + ".join(f"(new_{n} IS NOT NULL)::INTEGER" for n in _FILLABLE)} AS filled_count
FROM (SELECT *, {_FILLINGS_SQL} FROM employee_data AS own)
"""


def link_duplicate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids of duplicate employees by matching on name and joining date.

    Matching is transitive across name changes. Names are trimmed and compared case-insensitively.
    """
    normalized_name = F.lower(F.trim("name")).alias("name")
    employees_df = table(spark, data_dir, "employee_data").select(
        "id", normalized_name, "joining_date"
    )
    return link_ids(
        employees_df.filter(~F.col("name").isin(*_NO_NAME)),
        "id",
        ["name", "joining_date"],
    )


LINK_DUPLICATE_EMPLOYEES_SQL = f"""
WITH RECURSIVE people AS (
    SELECT DISTINCT id, lower(trim(name, ' ')) AS person, joining_date FROM employee_data
    WHERE lower(trim(name, ' ')) NOT IN {_NO_NAME}
),
links AS MATERIALIZED (
    SELECT DISTINCT a.id, b.id AS other
    FROM people AS a JOIN people AS b USING (person, joining_date) WHERE a.id <> b.id
),
reached(id, other) AS (
    SELECT id, id FROM links
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
"""


def predict_missing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a salary model on department, position, age and experience, and score every row.

    Employees whose id is divisible by five are held out of training, and the model's error on
    them is logged. If there is no training data, every row gets the placeholder 1.
    """
    features = ("department", "position", "age", "experience_years")
    source_df = table(spark, data_dir, "employee_data").select(
        "id", *features, "salary"
    )
    is_held_out = F.col("id") % 5 == 0
    try:
        model = AmountModel(
            source_df.filter(~is_held_out),
            "salary",
            categories=["department"],
            phrases=["position"],
            numbers=["age", "experience_years"],
        )
    except NoTrainingDataError as error:
        logger.warning("%s; every row gets the placeholder 1", error)
        return source_df.withColumn("predicted_salary", F.lit(1.0))
    logger.info(
        "salary model on held-out employees: %s",
        model.evaluate(source_df.filter(is_held_out)),
    )
    return model.predict(source_df, "predicted_salary")
