"""Group near-duplicate documents by SimHash, using covering locality-sensitive hashing.

Each hash table buckets fingerprints by the bits that its mask selects. The masks follow Pagh,
"Locality-sensitive Hashing without False Negatives" (2016): for any two fingerprints within the
distance threshold, some mask excludes all differing bits, so no match is missed.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rowferry.llm.expressions import text_or_empty
from rowferry.llm.frames import (
    pack_document,
    join_spread,
    checkpoint_and_cleanup,
    text_key,
    unpack_document,
)
from rowferry.operators.linking import connected_components
from rowferry.operators.skew import join_group_summary

_BITS = 64
_HASH_SEED = 42
_HASH_BATCH_SIZE = 2**15


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = 4096,
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for each row of `docs`.

    Fingerprints, formatted as 16 hex digits, are linked if their Hamming distance is at most
    `max_distance`, and `component_id` is the smallest id in the connected component. Buckets larger
    than `max_bucket_size` are split with additional masks, which does not affect the result.

    A text with fewer than `shingle_words` words is a single shingle. Null and blank texts have
    fingerprint zero and so form one group; long texts are not truncated. Duplicate rows are
    preserved. Null ids are linked normally, and `component_id` is null only if every id in the
    group is null. Other columns are ignored, and empty input returns no rows.
    """
    doc_fingerprints, groups = _group_by_fingerprint(
        docs, shingle_words, max_distance, max_bucket_size
    )
    min_id_agg = [F.min("first.key.doc_id").alias("component_id")]
    components = join_group_summary(
        groups, ["group"], min_id_agg, spread_by="fingerprint"
    )
    labels = components.select("fingerprint", "component_id")
    return join_spread(
        doc_fingerprints, labels, ["fingerprint"], spread_by="key"
    ).select(
        "key.doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = 4096,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by `group_near_duplicates`.

    The row with the smallest id is kept, with nulls sorted last. Exact duplicates are also removed.
    """
    _, groups = _group_by_fingerprint(
        docs, shingle_words, max_distance, max_bucket_size
    )
    canonical_keys = groups.groupBy("group").agg(F.min("first")["key"].alias("key"))
    distinct_docs = docs.select(text_key(), pack_document()).dropDuplicates(["key"])
    return unpack_document(distinct_docs.join(canonical_keys, "key", "left_semi"))


def compute_simhash(text: Column, shingle_words: int) -> Column:
    """Return a text's SimHash as a signed integer: the bitwise strict majority of its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """

    def simhash(content: bytes) -> int:
        words = content.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(content.as_py()) for content in texts), pa.int64())

    return simhash_udf(text.cast("binary"))


def build_covering_masks(base_mask: int, max_distance: int) -> list[int]:
    """Return masks extending `base_mask` such that some mask excludes any `max_distance` free bits.

    Each free bit is assigned a vector of `max_distance` + 1 bits. Each such vector also defines a
    mask, made of the bits whose vector has an odd dot product with it. Any `max_distance` vectors
    cannot span the space, so some vector is orthogonal to them all. Masks are signed 64-bit integers.
    """
    # Unit vectors come first, so that every mask gains a bit as long as enough bits are free.
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    bit_values = [
        *(1 << position for position in range(_BITS - 1)),
        -(1 << (_BITS - 1)),
    ]
    free_bits = list(
        zip((bit for bit in bit_values if not base_mask & bit), cycle(vectors))
    )
    return [
        base_mask
        + sum(
            bit for bit, vector in free_bits if (vector & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    ]


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return `node, parent` edges with the same connected components as the full similarity graph.

    Fingerprints in an oversized bucket differ only outside its mask, so new covering masks over
    those bits split it without losing a match. This terminates because b free bits allow only 2^b
    distinct fingerprints.
    """
    if max_distance < 0 or max_bucket < 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, nor max_bucket below 2^max_distance"
        )
    bucket_keys = ["mask", "bits"]
    pending = distinct_fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("fixed")
    )
    pending_masks, levels = [0], []
    while pending_masks:
        masks_json = json.dumps(
            {mask: build_covering_masks(mask, max_distance) for mask in pending_masks}
        )
        masks = F.from_json(F.lit(masks_json), "map<string, array<long>>")[
            F.col("fixed").cast("string")
        ]
        entries = pending.select("fingerprint", F.explode(masks).alias("mask"))
        if levels:
            # Different masks can be refined into the same one.
            entries = entries.distinct()
        entries = entries.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        size_agg = [F.count("*").alias("size")]
        candidates = checkpoint_and_cleanup(
            join_group_summary(
                entries, bucket_keys, size_agg, "fingerprint", F.col("size") > 1
            )
        )
        levels.append(candidates.filter(F.col("size") <= max_bucket))
        pending = candidates.filter(F.col("size") > max_bucket).withColumnRenamed(
            "mask", "fixed"
        )
        pending_masks = [
            row.fixed for row in pending.select("fixed").distinct().collect()
        ]

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _build_star_edges(members.values.to_numpy(), max_distance)
                for members in batch.column(0)
            ]
            yield pa.record_batch(list(np.hstack(edges)), names=["node", "parent"])

    buckets = (
        reduce(DataFrame.union, levels)
        .groupBy(*bucket_keys)
        .agg(F.collect_list("fingerprint"))
    )
    return buckets.drop(*bucket_keys).mapInArrow(build_edges, "node long, parent long")


def _build_star_edges(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a 2 x N array of edges from bucket members to the smallest member of their component."""
    unsigned = members.view(np.uint64)
    roots = members.copy()
    for index in range(1, len(members)):
        is_match = (
            np.bitwise_count(unsigned[: index + 1] ^ unsigned[index]) <= max_distance
        )
        matched_roots = roots[: index + 1][is_match]
        if len(matched_roots) > 1:
            roots[np.isin(roots, np.unique(matched_roots))] = matched_roots.min()
    return np.stack([members, roots])[:, members != roots]


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key, fingerprint`, and each fingerprint's `group` and `first` row."""
    fingerprint = compute_simhash(text_or_empty(), shingle_words).alias("fingerprint")
    doc_fingerprints = checkpoint_and_cleanup(docs.select(text_key(), fingerprint))
    first_doc = F.min(F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")).alias(
        "first"
    )
    distinct_fingerprints = checkpoint_and_cleanup(
        doc_fingerprints.groupBy("fingerprint").agg(first_doc)
    )
    roots = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance, max_bucket_size)
    )
    groups = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return doc_fingerprints, groups.withColumn(
        "group", F.coalesce("parent", "fingerprint")
    )
