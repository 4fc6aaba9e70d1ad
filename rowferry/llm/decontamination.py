"""Find benchmark items inside documents by size-partitioned MinHash containment search.

An item is contained in a document that has most of its word shingles. Jaccard similarity is a poor
measure of this: it is below 0.001 for a sentence in a book. Instead, the search counts how many of
the item's minimum hashes appear among the document's low hashes, which estimates containment
independently of document length.

Items are partitioned by shingle count, in powers of two. Each partition uses the shortest bottom-k
sketch that guarantees two hits in a containing document, even one missing as many shingles as the
partition's largest item allows. The search therefore has no false negatives. Candidates are
verified against the actual shingles. A Bloom filter excludes the other documents' texts from that
join, so they pass from the scan to the result without a shuffle. When the sketches are too large to
broadcast, a second Bloom filter prunes document hashes that appear in no sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rowferry.functions.once import compute_once, let
from rowferry.llm.expressions import (
    split_normalized_words,
    sorted_contains,
    text_or_empty,
    map_sliding_windows,
)
from rowferry.llm.frames import (
    pack_document,
    join_spread,
    checkpoint_and_cleanup,
    text_key,
    unpack_document,
)
from rowferry.llm.sieve import split_by_bloom_filter

BROADCAST_BYTES = 32 * 2**20

_INDEX_ROW_BYTES = 32
# With only one required hit, a common phrase in a sketch would make much of the corpus a candidate.
_SURE_HITS = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return every row of `docs` with `matches`: the `item_id, containment` of each matched item.

    `benchmark` has columns `item_id, text`. Containment is the fraction of an item's distinct
    shingles found in the document, ignoring case and punctuation. The benchmark's sketches and
    shingles are each broadcast if they fit in `broadcast_bytes` and shuffle-joined otherwise; the
    result is the same.

    An item shorter than `shingle_words` words is a single shingle, so it matches documents that
    contain all its words consecutively. Null and blank texts match nothing, and long texts are not
    truncated. Duplicate documents are preserved, duplicate items count once, and ids may be null.
    Empty `docs` returns no rows, and an empty benchmark produces no matches. Other columns pass
    through, except that an existing `matches` column is replaced.
    """
    matched = _match_documents(
        docs, benchmark, shingle_words, min_containment, broadcast_bytes
    )
    return unpack_document(matched, {"matches": F.col("matches")})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, unchanged."""
    matched = _match_documents(
        docs, benchmark, shingle_words, min_containment, broadcast_bytes
    )
    return unpack_document(matched.filter(F.size("matches") == 0))


def _match_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: float,
    broadcast_bytes: int,
) -> DataFrame:
    """Match documents against the benchmark and return `document, matches`."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and min_containment in (0, 1]"
        )
    items = checkpoint_and_cleanup(_sketch_benchmark_items(benchmark, width, threshold))
    partitions = _partitions(items)
    widths = sorted({width}.union(*(partition.widths for partition in partitions)))
    candidates = checkpoint_and_cleanup(
        _find_candidates(docs, items, partitions, widths, broadcast_bytes)
    )
    item_shingles = items.select(
        "item", F.struct("item_id", "shingles").alias("wording")
    )
    if sum(partition.bytes for partition in partitions) <= broadcast_bytes:
        candidate_shingles = candidates.join(F.broadcast(item_shingles), "item")
    else:
        candidate_shingles = join_spread(
            candidates, item_shingles, ["item"], spread_by="key"
        )
    items_by_doc = candidate_shingles.groupBy("key").agg(
        F.collect_list("wording").alias("items")
    )
    candidate_docs, clean_docs = split_by_bloom_filter(
        docs.select(text_key(), pack_document()), F.col("key.doc_id"), candidates
    )
    matches = _verify_candidates(
        F.col("document.text"), F.col("items"), widths, threshold
    )
    return (
        candidate_docs.join(items_by_doc, "key", "left")
        .select("document", compute_once(matches).alias("matches"))
        .union(clean_docs.select("document", F.array()))
    )


def _find_candidates(
    docs: DataFrame,
    items: DataFrame,
    partitions: list[Row],
    widths: list[int],
    broadcast_bytes: int,
) -> DataFrame:
    """Return `key, item` pairs where the document has at least `min_hits` of the sketch hashes."""
    index = items.select("item", "min_hits", F.explode("sketch").alias("hash"))
    probes = _sketch_documents(docs, partitions, widths)
    if (
        sum(partition.hashes for partition in partitions) * _INDEX_ROW_BYTES
        <= broadcast_bytes
    ):
        hits = probes.join(F.broadcast(index), "hash")
    else:
        filtered_probes, _ = split_by_bloom_filter(probes, F.col("hash"), index)
        hits = join_spread(
            checkpoint_and_cleanup(filtered_probes), index, ["hash"], spread_by="key"
        )
    return (
        hits.groupBy("key", "item", "min_hits")
        .agg(F.count_distinct("hash").alias("hits"))
        .filter(F.col("hits") >= F.col("min_hits"))
        .select("key", "item")
    )


def _build_shingles(words: Column, widths: list[int], hashed: bool = False) -> Column:
    """Return the shingles of each width, or their hashes, including duplicates.

    Narrower shingles are padded with empty strings to the maximum width, as short items are.
    """

    def build_shingle(*window: Column) -> Column:
        padded = (*window, *[F.lit("")] * (max(widths) - len(window)))
        return F.xxhash64(*padded) if hashed else F.concat_ws(" ", *padded)

    return let(
        words,
        lambda tokens: F.concat(
            *(map_sliding_windows(tokens, width, build_shingle) for width in widths)
        ),
    )


def _min_required_shingles(shingle_count: Column, threshold: float) -> Column:
    """Return the shingle count needed to reach `threshold`, using decimals to avoid float error."""
    return F.ceil(shingle_count.cast("int") * F.lit(threshold).cast("decimal(10, 9)"))


def _sketch_benchmark_items(
    benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return each item's `shingles`, shingle `width`, `partition`, `sketch` and `min_hits`."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    shingle_count = F.size("shingles")
    partition = F.col("partition")
    sketch_length = (
        partition - _min_required_shingles(partition, threshold) + _SURE_HITS
    ).cast("int")
    words = split_normalized_words(F.col("text"))
    padded_words = F.concat(words, F.array_repeat(F.lit(""), width - F.col("width")))
    hashes = F.sort_array(
        F.array_distinct(_build_shingles(padded_words, [width], hashed=True))
    )
    return (
        items.withColumn("width", F.least(F.size(words), F.lit(width)))
        .filter(F.col("width") > 0)
        .withColumn(
            "shingles", F.array_distinct(_build_shingles(padded_words, [width]))
        )
        .withColumn("item", F.monotonically_increasing_id())
        .withColumn("partition", F.pow(2, F.ceil(F.log2(shingle_count))).cast("int"))
        .withColumn(
            "needed", _min_required_shingles(shingle_count, threshold).cast("int")
        )
        .withColumn("sketch", F.slice(hashes, 1, sketch_length))
        .withColumn("min_hits", F.size("sketch") - (shingle_count - F.col("needed")))
        .drop("text")
    )


def _partitions(items: DataFrame) -> list[Row]:
    """Collect statistics for each size partition to the driver (at most 31 rows)."""
    partition_stats = items.groupBy("partition").agg(
        F.min("needed").alias("fewest_shingles"),
        F.collect_set("width").alias("widths"),
        F.max(F.array_max("sketch")).alias("ceiling"),
        F.sum(F.size("sketch")).alias("hashes"),
        F.sum(F.octet_length(F.to_json(F.struct("item_id", "shingles")))).alias(
            "bytes"
        ),
    )
    return partition_stats.collect()


def _sketch_documents(
    docs: DataFrame, partitions: list[Row], widths: list[int]
) -> DataFrame:
    """Return `key, hash` for each document's low shingle hashes.

    The cutoff is the largest sketch hash of any partition the document is long enough to match.
    """
    partition_max_hashes = [
        F.when(F.size("hashes") >= partition.fewest_shingles, partition.ceiling)
        for partition in partitions
    ]
    max_hash = F.array_max(F.array(*partition_max_hashes).cast("array<long>")).alias(
        "ceiling"
    )
    hashes = _build_shingles(
        split_normalized_words(text_or_empty()), widths, hashed=True
    )
    return (
        docs.select(text_key(), compute_once(hashes).alias("hashes"))
        .select("key", "hashes", max_hash)
        .select("key", "ceiling", F.explode("hashes").alias("hash"))
        .filter(F.col("hash") <= F.col("ceiling"))
        .drop("ceiling")
    )


def _verify_candidates(
    text: Column, items: Column, widths: list[int], threshold: float
) -> Column:
    """Return the candidate items whose exact containment in the text is at least `threshold`.

    The text is scanned once for all candidates, since one document may contain a whole benchmark.
    """

    def find_matches(sorted_shingles: Column) -> Column:
        def score_item(item: Column) -> Column:
            overlap = F.size(
                F.filter(
                    item["shingles"],
                    lambda shingle: sorted_contains(sorted_shingles, shingle),
                )
            )
            containment = (overlap / F.size(item["shingles"])).alias("containment")
            return F.struct(item["item_id"].alias("item_id"), containment)

        scored_items = F.transform(items, score_item)
        return F.filter(scored_items, lambda match: match["containment"] >= threshold)

    shared_shingles = F.array_intersect(
        _build_shingles(split_normalized_words(text), widths),
        F.flatten(items["shingles"]),
    )
    matches = F.sort_array(let(F.sort_array(shared_shingles), find_matches))
    return F.when(items.isNotNull(), matches).otherwise(F.array())
