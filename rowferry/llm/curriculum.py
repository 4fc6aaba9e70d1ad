"""Mix data sources according to weights that change over the course of training.

A schedule is a DataFrame `source, weights` holding each source's weight at two or more evenly
spaced points from the start of training to its end, linearly interpolated. The area under that
curve determines how many words the source contributes. Its documents are shuffled with a seed, and
each is scheduled at the time when the source's cumulative demand reaches the document's midpoint.
The cumulative demand of all sources at that time is the document's position in training.
"""

from __future__ import annotations

import math
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.arrays import accumulate, index_range
from rowferry.functions.once import let
from rowferry.llm.expressions import text_or_empty, map_sliding_windows, split_words
from rowferry.llm.frames import join_spread, checkpoint_and_cleanup, unpack_document
from rowferry.llm.ordering import sort_by_position, shuffle_within_sources, with_rank


def plan_curriculum(
    docs: DataFrame,
    schedule: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return `key, doc_id, source, size, source_size, target, positions` for each row of `docs`.

    Sizes are word counts. The budget, `budget_share` times the total word count, is allocated to
    sources by mean weight. Each target is capped at `max_repeats` times the source size, and the
    excess is redistributed to the other sources. `positions` has one entry per use of the
    document, as a word offset from the start of training. Documents are never split, so a source
    deviates from its target by at most half a document.

    Null is treated as a regular source, and a source without a schedule contributes nothing. A null
    or blank text has size 0 and is never used; long texts are not truncated. Duplicate rows and
    rows with a null id are counted normally. Other columns are ignored, and empty input returns no
    rows.
    """
    if budget_share <= 0 or max_repeats < 1:
        raise ValueError("budget_share must be positive and max_repeats at least 1")
    shuffled_docs = shuffle_within_sources(
        docs, F.size(split_words(text_or_empty())), seed
    )
    shuffled_docs = checkpoint_and_cleanup(
        shuffled_docs.withColumnRenamed("total", "source_size").withColumn(
            "of", _source_key()
        )
    )
    source_sizes = shuffled_docs.select("of", "source_size").distinct()
    budget = budget_share * (source_sizes.agg(F.sum("source_size")).first()[0] or 0)
    sources = _allocate_targets(
        checkpoint_and_cleanup(source_sizes.join(_build_weight_curves(schedule), "of")),
        budget,
        max_repeats,
    )
    total_demand = _total_demand_curve(sources)

    midpoints = F.transform(
        index_range(F.lit(max_repeats)),
        lambda epoch: epoch * F.col("source_size")
        + F.col("before")
        + F.col("size") / 2,
    )
    scheduled = F.filter(
        midpoints, lambda midpoint: (F.col("size") > 0) & (midpoint <= F.col("target"))
    )
    positions = F.transform(
        scheduled, lambda midpoint: _position(midpoint / F.col("target"), total_demand)
    )
    return join_spread(
        shuffled_docs, sources.drop("source_size"), ["of"], "draw", "left"
    ).select(
        "key",
        "key.doc_id",
        "source",
        "size",
        "source_size",
        F.coalesce("target", F.lit(0.0)).alias("target"),
        positions.alias("positions"),
    )


def apply_training_order(
    docs: DataFrame, plan: DataFrame, position: str | None = None
) -> DataFrame:
    """Return each row of `docs` once per use in `plan`, range-sorted by position.

    All columns pass through. If `position` is given, the position is added as a column of that
    name, replacing any existing one.
    """
    occurrences = checkpoint_and_cleanup(
        plan.select("key", F.explode("positions").alias("position"))
    )
    max_position = occurrences.agg(F.max("position")).first()[0] or 1.0
    sort_keys = occurrences.select(
        "key",
        F.struct("position", "key").alias("place"),
        (F.col("position") / max_position).alias("progress"),
    )
    return unpack_document(
        sort_by_position(docs, sort_keys),
        {position: F.col("place.position")} if position else {},
    )


def build_annealing_schedule(docs: DataFrame, levels: int = 3) -> DataFrame:
    """Return a schedule that starts uniform and shifts linearly towards higher-weighted sources.

    Sources are sorted by name, nulls last, and assigned mean weights 1 to `levels` round-robin.
    """
    ranked = with_rank(
        docs.select("source").distinct(), F.col("source").asc_nulls_last()
    )
    mean_weight = F.col("before") % levels + 1
    return ranked.select(
        "source", F.array(F.lit(1.0), 2.0 * mean_weight - 1).alias("weights")
    )


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct("source")


def _cumulative_areas(weights: Column) -> Column:
    """Return the cumulative trapezoidal area at each point of a curve with unit spacing."""
    step_areas = map_sliding_windows(weights, 2, lambda left, right: (left + right) / 2)
    return accumulate(F.array_prepend(step_areas, 0.0), operator.add)


def _build_weight_curves(schedule: DataFrame) -> DataFrame:
    """Validate the schedule and return the weight curves with a positive `area`."""
    weights = F.col("weights")
    curves = checkpoint_and_cleanup(
        schedule.select(_source_key().alias("of"), weights.cast("array<double>"))
    )
    has_valid_weights = (F.size(weights) >= 2) & F.forall(
        weights, lambda w: (w >= 0) & (w < math.inf)
    )
    is_invalid = (
        F.bool_or(~F.coalesce(has_valid_weights, F.lit(False)))
        | (F.min(F.size(weights)) != F.max(F.size(weights)))
        | (F.count_distinct("of") != F.count("*"))
    )
    if curves.agg(is_invalid).first()[0]:
        raise ValueError(
            "a schedule needs one row for each source, all with the same number of weights: "
            "at least two, finite and not negative"
        )
    curves = curves.withColumn("areas", _cumulative_areas(weights))
    return curves.withColumn("area", F.array_max("areas")).filter(F.col("area") > 0)


def _allocate_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add each source's `target`, redistributing the budget that capped sources cannot fill."""
    capacity = (F.col("source_size") * max_repeats).cast("double")
    words_per_area = 0.0
    while True:
        is_capped = capacity <= F.col("area") * words_per_area
        capped_words, uncapped_area = sources.agg(
            F.sum(F.when(is_capped, capacity).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("area"))),
        ).first()
        if (
            not uncapped_area
            or (budget - capped_words) / uncapped_area <= words_per_area
        ):
            return sources.withColumn(
                "target", F.least(capacity, F.col("area") * words_per_area)
            )
        words_per_area = (budget - capped_words) / uncapped_area


def _total_demand_curve(sources: DataFrame) -> Column:
    """Return the sum of all source curves, scaled so that its area is a word count."""
    points = sources.select(
        (F.col("target") / F.col("area")).alias("scale"), F.posexplode("weights")
    )
    # Decimal sums are order-independent, which keeps the result deterministic across reruns.
    rate = (F.col("scale") * F.col("col")).cast("decimal(28, 8)")
    rates = sorted(points.groupBy("pos").agg(F.sum(rate)).collect())
    return F.lit([float(rate) for _, rate in rates]).cast("array<double>")


def _position(fraction: Column, total_demand: Column) -> Column:
    """Integrate `total_demand` up to the time when a source reaches `fraction` of its target."""
    weights, areas = F.col("weights"), F.col("areas")
    target_area = fraction * F.col("area")

    def interpolate(step: Column) -> Column:
        left = weights[step]
        slope = weights[step + 1] - weights[step]
        remaining = target_area - areas[step]
        # Solve left * x + slope * x^2 / 2 = remaining, in a form that is valid for a zero slope.
        x = (
            2
            * remaining
            / (
                left
                + F.sqrt(F.greatest(left * left + 2 * slope * remaining, F.lit(0.0)))
            )
        )
        total_slope = total_demand[step + 1] - total_demand[step]
        return (
            _cumulative_areas(total_demand)[step]
            + total_demand[step] * x
            + total_slope * x * x / 2
        )

    return let(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, interpolate
    )
