"""Single-pass approximate aggregations using fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2**14 hashes per sketch: exact below that many values, with a standard error of 0.8% above.
_THETA_LG_NOM_ENTRIES = 14
# Gives a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
# With this many counters per 1/share, a frequent-items sketch has an error below share / 4.
_COUNTERS_PER_SHARE = 16


def estimate_distinct_growth(
    df: DataFrame, period_column: str, value_column: str
) -> DataFrame:
    """Return each period's `row_count`, estimated `distinct_values` and cumulative `to_date`.

    Theta sketches keep the smallest hashes, so duplicates and row order do not affect estimates.
    """
    value_hash = F.when(F.col(value_column).isNotNull(), F.xxhash64(value_column))
    period_sketches = df.groupBy(period_column).agg(
        F.count("*").alias("row_count"),
        F.theta_sketch_agg(value_hash, _THETA_LG_NOM_ENTRIES).alias("sketch"),
    )
    # Only one row per period remains, so the window does not need partitioning.
    cumulative_window = Window.orderBy(period_column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_sketch = F.theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES).over(
        cumulative_window
    )
    return period_sketches.select(
        period_column,
        "row_count",
        F.theta_sketch_estimate("sketch").alias("distinct_values"),
        F.theta_sketch_estimate(cumulative_sketch).alias("to_date"),
    )


def approx_integer_quantiles(value: Column, probabilities: Sequence[float]) -> Column:
    """Return an array of approximate quantiles for a group with at least one non-null value.

    `percentile_approx` uses doubles and can return integers that are not in the input.
    """
    sketch = F.kll_sketch_agg_bigint(value, _QUANTILE_SKETCH_SIZE)
    return F.kll_sketch_get_quantile_bigint(sketch, F.lit(list(probabilities)))


def compute_scan_bounds(df: DataFrame, column: str, ranges: int) -> DataFrame:
    """Return `bound_no` and `upper_bound` for splitting an integer column into balanced ranges."""
    bounds = approx_integer_quantiles(
        F.col(column), [k / ranges for k in range(1, ranges)]
    )
    aggregated = df.agg(F.when(F.count(column) > 0, bounds).alias("bounds"))
    return aggregated.select(F.posexplode("bounds")).select(
        (F.col("pos") + 1).alias("bound_no"), F.col("col").alias("upper_bound")
    )


def find_heavy_hitters(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return the frequent values among the n non-null rows, with their `estimated_rows`.

    Every value with at least `n / one_in` rows is returned, and none with fewer than half that.
    The estimation error is below a quarter of `n / one_in`, regardless of row order.
    """
    k = F.lit(2 * one_in)
    max_items_tracked = F.lit(_COUNTERS_PER_SHARE * one_in)
    top_k = F.call_function("approx_top_k", F.col(column), k, max_items_tracked)
    aggregated = df.dropna(subset=[column]).agg(
        top_k.alias("top"), F.count("*").alias("total")
    )
    candidates = aggregated.select("total", F.inline("top"))
    heavy_hitters = candidates.filter(F.col("count") * one_in * 4 >= F.col("total") * 3)
    return heavy_hitters.select(
        F.col("item").alias(column), F.col("count").alias("estimated_rows")
    )
