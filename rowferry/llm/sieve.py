"""Prefilter selective joins with a Bloom filter, so that most of a corpus skips the join.

The join keys are inserted into a blocked Bloom filter. All bits for a key fall in one 64-bit word,
so the filter is a table of words and a membership test is a single lookup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.frames import checkpoint_and_cleanup

# This size gives a false positive rate of about 3% with eight million keys.
BLOOM_FILTER_WORDS = 2**20

_BITS_PER_VALUE = 4
_BIT_INDEX_WIDTH = 6


def split_by_bloom_filter(
    df: DataFrame, key: Column, lookup_df: DataFrame, n_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `lookup_df` and the rest.

    `key` must have the same type in both DataFrames; null is treated as a regular value. At most
    `n_words` pairs of integers are broadcast, regardless of the size of `lookup_df`. A saturated
    filter only adds false positives to the first result. Each result re-evaluates both inputs, so
    they must be deterministic.
    """
    flagged = flag_possible_matches(df, "_passes", key, lookup_df, n_words)
    may_match = F.col("_passes")
    return flagged.filter(may_match).drop("_passes"), flagged.filter(~may_match).drop(
        "_passes"
    )


def bloom_anti_join(df: DataFrame, excluded_df: DataFrame, on: str) -> DataFrame:
    """Anti-join on a non-null column, shuffling only the rows that may match."""
    excluded_keys = checkpoint_and_cleanup(excluded_df.select(on).distinct())
    candidates, unmatched = split_by_bloom_filter(df, F.col(on), excluded_keys)
    return unmatched.unionByName(candidates.join(excluded_keys, on, "left_anti"))


def flag_possible_matches(
    df: DataFrame,
    flag_col: str,
    key: Column,
    lookup_df: DataFrame,
    n_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add `flag_col`, which is true if `key` may be in `lookup_df`; see `split_by_bloom_filter`."""
    key_hash = F.xxhash64(key)
    word_index = (
        F.shiftrightunsigned(key_hash, _BITS_PER_VALUE * _BIT_INDEX_WIDTH) % n_words
    )
    bit_positions = (
        F.shiftrightunsigned(key_hash, i * _BIT_INDEX_WIDTH).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_VALUE)
    )
    one = F.lit(1).cast("long")
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.withColumn(flag_col, may_match).drop(*bloom_filter.columns)
