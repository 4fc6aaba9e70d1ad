"""Tests that operators return exact results and keep partitions balanced under data skew."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from rowferry.operators.linking import link_ids
from rowferry.operators.skew import join_group_summary, join_lookup
from rowferry.operators.timeline import (
    SLICE_COLUMN,
    Timeline,
    next_non_null,
    max_before,
    previous_non_null,
    sum_before,
)
from tests.support import assert_rows, make_df, get_physical_plan, collect_tuples

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on key 0, with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    key = F.when(F.col("id") < ROW_COUNT // 3, 0).otherwise(F.floor(F.col("id") / 2))
    return session.range(ROW_COUNT).select(key.alias("key"), F.col("id").alias("time"))


def assert_correct_and_balanced(df, is_correct):
    """Assert that all rows are present and correct, and each partition has under a sixth of them."""
    by_partition = df.withColumn("task", F.spark_partition_id()).groupBy("task")
    partition_counts = [
        count for _, count in collect_tuples(by_partition.agg(F.count_if(is_correct)))
    ]
    assert sum(partition_counts) == df.count() == ROW_COUNT
    assert max(partition_counts) < ROW_COUNT / 6


def test_timeline_distributes_hot_key(skewed):
    timeline = Timeline(["key"], ["time"])
    scanned_df = timeline.scan(timeline.split(skewed), place=sum_before(F.lit(1)))
    assert_correct_and_balanced(
        scanned_df, F.col("place") == F.col("time") - 2 * F.col("key")
    )


def test_join_group_summary_distributes_hot_key(skewed):
    joined_df = join_group_summary(
        skewed, ["key"], [F.min("time").alias("first")], spread_by="time"
    )
    assert_correct_and_balanced(joined_df, F.col("first") == 2 * F.col("key"))


def test_join_lookup_distributes_hot_key_above_broadcast_threshold(skewed):
    lookup_df = skewed.groupBy("key").agg(F.min("time").alias("first"))
    joined_df = join_lookup(skewed, lookup_df, ["key"], broadcast_rows=10)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_correct_and_balanced(joined_df, F.col("first") == 2 * F.col("key"))


@pytest.mark.parametrize("keys", [["key"], []], ids=len)
def test_timeline_matches_reference_implementation(spark, keys):
    rng = Random(3)
    rows = [
        (
            rng.choice([0, rng.randrange(40)]),
            time,
            rng.choice([None] * 20 + [time % 97]),
        )
        for time in range(600)
    ]
    expected = []
    for key, time, row_value in rows:
        history = [
            (t, v) for k, t, v in rows if v is not None and (k == key or not keys)
        ]
        before = [v for t, v in history if t < time]
        after = [v for t, v in history if t > time]
        nearest = [None, *before][-1], [*after, None][0]
        expected.append(
            (key, time, row_value, *nearest, max(before, default=None), sum(before))
        )
    timeline = Timeline(keys, ["time"])
    value_col = F.col("value")
    unordered_df = make_df(
        spark, rng.sample(rows, len(rows)), "key int, time int, value int"
    )
    scanned_df = timeline.scan(
        timeline.split(unordered_df),
        previous=previous_non_null(value_col),
        following=next_non_null(value_col),
        greatest=max_before(value_col),
        total=sum_before(value_col),
    )
    assert_rows(scanned_df.drop(SLICE_COLUMN), expected)


def test_link_ids_matches_reference_connected_components(spark):
    rng = Random(5)
    chain = rng.sample(range(200), 200)
    rows = [
        (key, f"link {index}")
        for index, edge in enumerate(pairwise(chain))
        for key in edge
    ]
    rows += [(key, "a very common name") for key in range(1000, 1400)]
    rows += [(rng.randrange(-300, 0), f"name {rng.randrange(300)}") for _ in range(300)]
    rows += [(None, "link 0"), (5000, None), (5001, None)]
    keys_by_name = defaultdict(set)
    for key, name in rows:
        if None not in (key, name):
            keys_by_name[name].add(key)
    root_by_key = {key: key for keys in keys_by_name.values() for key in keys}
    for keys in keys_by_name.values():
        roots = {root_by_key[key] for key in keys}
        root_by_key |= {
            key: min(roots) for key, root in root_by_key.items() if root in roots
        }
    sizes = Counter(root_by_key.values())
    expected = [
        (key, root, sizes[root]) for key, root in root_by_key.items() if sizes[root] > 1
    ]
    assert_rows(
        link_ids(make_df(spark, rows, "id bigint, name string"), "id", ["name"]),
        expected,
    )
