"""Tests that the Bloom filter split drops no rows and has no false negatives, even when saturated."""

import pytest
from pyspark.sql import functions as F

from rowferry.llm.sieve import BLOOM_FILTER_WORDS, split_by_bloom_filter
from tests.support import assert_rows, make_df, collect_tuples


@pytest.mark.parametrize(
    ("words", "most_strays"), [(BLOOM_FILTER_WORDS, 0), (125, 1000), (1, 19_000)]
)
def test_split_preserves_all_rows_and_has_no_false_negatives(spark, words, most_strays):
    splits = split_by_bloom_filter(
        spark.range(20_000), F.col("id"), spark.range(0, 20_000, 20), words
    )
    candidate_ids, unmatched_ids = (
        [row_id for (row_id,) in collect_tuples(split)] for split in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert all(row_id % 20 for row_id in unmatched_ids)
    assert len(candidate_ids) - 1000 <= most_strays


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    df = make_df(spark, [(None,), (None,), (1,), (1,), (2,)], "id long")
    candidate_df, unmatched_df = split_by_bloom_filter(
        df, F.col("id"), make_df(spark, [(None,), (1,), (1,)], "id long")
    )
    assert_rows(candidate_df, [(None,), (None,), (1,), (1,)])
    assert_rows(unmatched_df, [(2,)])
    empty_df = make_df(spark, [], "id long")
    assert [
        split.count() for split in split_by_bloom_filter(df, F.col("id"), empty_df)
    ] == [0, 5]
    assert [
        split.count() for split in split_by_bloom_filter(empty_df, F.col("id"), df)
    ] == [0, 0]
