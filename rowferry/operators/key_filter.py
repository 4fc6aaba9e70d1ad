"""A persisted Bloom filter over a target's keys, used to identify keys that are definitely new."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.storage import Folder

# Five keys share a 64-bit word and its 64-bit index, giving 3.2 bytes per key before
# compression. With five bits set per key, the false positive rate is about 0.9%.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 5
_MIN_WORDS = 2048


class KeyBloomFilter:
    """A blocked Bloom filter stored as a table of words, so no process has to load all of it.

    All bits for a key fall in one word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
    Filters", 2007), so building takes one aggregation and probing takes one join.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        """Open a filter written by `build`. Probes must use the same key types."""
        folder = Folder(spark, path)
        self._keys = list(keys)
        self._word_count = int(folder.read_text("word_count"))
        self._words = spark.read.schema("_word_no bigint, _word bigint").parquet(
            folder.child("words")
        )

    @classmethod
    def build(cls, df: DataFrame, path: str, keys: Sequence[str]) -> Self:
        """Build a filter from the keys of `df` and write it to a new folder."""
        word_count = max(df.count() // _KEYS_PER_WORD, _MIN_WORDS)
        words = df.groupBy(_word_index(keys, word_count)).agg(
            F.bit_or(_bits(keys)).alias("_word")
        )
        folder = Folder(df.sparkSession, path)
        words.write.parquet(folder.child("words"))
        folder.write_text("word_count", str(word_count))
        return cls(df.sparkSession, path, keys)

    def probe(self, df: DataFrame) -> DataFrame:
        """Return each distinct key in `df` with `maybe_stored`; false means definitely new."""
        probe_keys = df.select(
            *self._keys, _word_index(self._keys, self._word_count)
        ).distinct()
        mask = _bits(self._keys)
        has_all_bits = F.zeroifnull("_word").bitwiseAND(mask) == mask
        joined = probe_keys.join(self._words, "_word_no", "left")
        return joined.select(*self._keys, has_all_bits.alias("maybe_stored"))


def _word_index(keys: Sequence[str], word_count: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(word_count)).alias("_word_no")


def _bits(keys: Sequence[str]) -> Column:
    """Build a key's bitmask, using six bits per position from a hash independent of word index."""
    key_hash = F.xxhash64(F.lit("bits"), *keys)
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, position) for position in positions)
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
