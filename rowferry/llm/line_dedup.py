"""Remove exact and near-duplicate lines across a corpus, based on edit distance.

Near duplicates are found with the partition-based join of Li et al., "Pass-Join" (2011). A line
that allows t edits is split into t + 1 segments, and any matching line must contain one of them
unchanged. Segments are indexed with the line's length, and each line probes the few substrings
where a segment of an equally long or slightly shorter line could occur.

The number of probes is cubic in t. Above two edits, `long_lines` therefore uses content-defined
segment boundaries, so a line probes about once per word regardless of its edit threshold.

Lines are joined on their segment hashes. A skewed segment shared by many short lines, such as a
boilerplate prefix, is split by a secondary key that matching lines are also guaranteed to share.
"""

from __future__ import annotations

import json
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.once import compute_once, let
from rowferry.llm.edit_distance import (
    character_signature,
    passes_signature_filter,
    subsequence_hashes,
    is_within_edit_distance,
)
from rowferry.llm.expressions import integer_divide
from rowferry.llm.frames import (
    pack_document,
    checkpoint_and_cleanup,
    stored,
    text_key,
    unpack_document,
)
from rowferry.llm.long_lines import link_long_lines
from rowferry.llm.segment_visits import WIDE_BYTES, segment_width, segmentation
from rowferry.llm.sieve import split_by_bloom_filter
from rowferry.operators.linking import connected_components
from rowferry.operators.skew import join_group_summary
from rowferry.session import get_shuffle_partitions

# Lines that allow at most this many edits count as short: their segments are indexed by position.
_MAX_TYPOS = 2
_LINE_FEATURE_COLUMNS = ("length", "edits", "tally")
# `monotonically_increasing_id` puts the row number in this many low bits, below the partition id.
_ROW_BITS = 33


@dataclass(frozen=True)
class EditTolerance:
    """Edit threshold for two lines of any length: one edit per `chars_per_edit` of the shorter.

    Short lines may also have up to two typos, one per `chars_per_typo`. Very short lines therefore
    require an exact match, since they are all within a few edits of each other. `max_edits`, if
    set, caps both limits.
    """

    max_edits: int | None = None
    chars_per_edit: int = 20
    chars_per_typo: int = 10

    def __post_init__(self) -> None:
        if any(value is not None and value < 1 for value in astuple(self)):
            raise ValueError(
                "need 1 or more edits, and at least one character for each"
            )

    def edits(self, length: Column) -> Column:
        """Return the number of edits allowed when the shorter line has this length."""
        typos = F.least(integer_divide(length, self.chars_per_typo), F.lit(_MAX_TYPOS))
        edits = F.greatest(integer_divide(length, self.chars_per_edit), typos).cast(
            "int"
        )
        return (
            edits if self.max_edits is None else F.least(edits, F.lit(self.max_edits))
        )


def dedup_lines(
    docs: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    block_lines: int = 256,
    turn_chars: int = 2**26,
) -> DataFrame:
    """Return every row of `docs` with exact and near-duplicate lines removed from `text`.

    Lines within the tolerance are linked, and each connected component forms a cluster. Only the
    cluster's first occurrence is kept: the earliest line of the document with the smallest id.

    Adds `n_lines`, the removal counts `n_exact_repeats` and `n_near_repeats`, and two columns about
    the lines whose exact text first occurs in this document: `n_links` counts their links, and
    `near_repeats` lists each removed line's zero-based `line_no` with the `first_doc_id` and
    `first_line_no` of its cluster.

    Groups of more than `block_lines` lines sharing a segment are split before comparison. Once long
    lines total `turn_chars` characters, they are joined in batches to save disk space. Neither
    setting affects the result.

    Blank lines are kept and not counted. A null text stays null, and long texts and lines are not
    truncated. Rows with the same id and text count as one document, and each receives its result.
    Null ids sort first, and ties on id are broken by a hash of the text. Empty input returns no
    rows. Other columns pass through unless replaced by an added column of the same name.
    """
    with stored(_get_distinct_lines(docs, tolerance)) as distinct_lines:
        lines = _compact_line_ids(distinct_lines)
        first_occurrences = checkpoint_and_cleanup(
            _aggregate_first_occurrences(
                lines, _link_similar_lines(lines, tolerance, block_lines, turn_chars)
            )
        )
    rows = docs.select(text_key(), pack_document()).join(
        first_occurrences, "key", "left"
    )
    rows = rows.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("staying", "near")}
    )
    rows = rows.withColumn("lines", F.split("document.text", "\n"))
    n_lines = F.zeroifnull(F.array_size(F.filter("lines", _has_words))).cast("long")
    deduped_text = let(
        F.col("lines"),
        lambda doc_lines: _join_retained_lines(doc_lines, F.col("staying")),
    )
    extra_columns = {
        "n_lines": n_lines,
        "n_exact_repeats": n_lines - F.size("staying") - F.size("near"),
        "n_near_repeats": F.size("near").cast("long"),
        "n_links": F.zeroifnull("n_links"),
        "near_repeats": F.col("near"),
    }
    return unpack_document(
        rows.withColumn("document", F.col("document").withField("text", deduped_text)),
        extra_columns,
    )


def _aggregate_first_occurrences(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate lines into `staying, near, n_links` by the document `key` they first occur in."""
    line_no = F.col("first.line_no")
    is_retained = F.isnull("follows")
    near_duplicate = F.struct(
        line_no,
        F.col("follows.key.doc_id").alias("first_doc_id"),
        F.col("follows.line_no").alias("first_line_no"),
    )
    return (
        lines.join(_resolve_line_clusters(lines, links), "line", "left")
        .groupBy(F.col("first.key").alias("key"))
        .agg(
            F.collect_list(F.when(is_retained, line_no)).alias("staying"),
            F.sort_array(F.collect_list(F.when(~is_retained, near_duplicate))).alias(
                "near"
            ),
            F.sum("n_links").alias("n_links"),
        )
    )


def _has_words(line: Column) -> Column:
    return line.rlike(r"\S")


def _join_retained_lines(lines: Column, retained_indices: Column) -> Column:
    """Rebuild the text from the blank lines and the lines at `retained_indices`."""
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(~_has_words(line), i))
    )
    indices = F.sort_array(F.concat(retained_indices, blank_indices))
    return F.array_join(F.transform(indices, lambda i: lines[i]), "\n")


def _hash_segments(
    lines: DataFrame, tolerance: EditTolerance, index_side: bool
) -> DataFrame:
    """Return `segment, line`: hashes of a short line's segments if `index_side`, else its probes.

    Probes are the other positions where a matching line's segment could occur. A matching line is
    `gap` characters shorter and allows t `edits`. Among its segments that appear unchanged, some
    segment i has at most i edits before it and t - i after it, so only a few shifts are possible.
    """
    positions = [
        {"edits": edits, "gap": gap, "i": i, "shift": shift}
        for edits in range(1, _MAX_TYPOS + 1)
        for gap in range(edits + 1)
        for i in range(edits + 1)
        for shift in range(max(-i, gap - (edits - i)), min(i, gap + (edits - i)) + 1)
        if index_side == (gap == shift == 0)
    ]
    position_array = F.from_json(
        F.lit(json.dumps(positions)),
        "array<struct<edits: long, gap: long, i: long, shift: long>>",
    )

    def is_applicable(position: Column) -> Column:
        return tolerance.edits(F.col("length") - position["gap"]) == position["edits"]

    def hash_segment(encoded: Column, position: Column) -> Column:
        length = F.col("length") - position["gap"]
        i = position["i"]
        start, end = (
            integer_divide(length * boundary, position["edits"] + 1)
            for boundary in (i, i + 1)
        )
        offset = (start + position["shift"]) * WIDE_BYTES
        size = (end - start) * WIDE_BYTES
        return F.xxhash64(length, i, F.substring(encoded, offset + 1, size))

    hashes = let(
        F.encode("content", "UTF-32"),
        lambda encoded: F.transform(
            F.filter(position_array, is_applicable),
            lambda position: hash_segment(encoded, position),
        ),
    )
    return lines.select(F.explode(hashes).alias("segment"), "line")


def _get_distinct_lines(docs: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return each distinct `content` with its `line` id, `first` occurrence, `length` and `edits`.

    `edits` is the line's edit threshold, and long lines also get a `segmentation`. Partitions are
    sorted by length so that reads of a length range can skip the other rows.
    """
    segments = segmentation(segment_width(tolerance.chars_per_edit))
    return (
        # Select the key first; in the same select as the explode it would be recomputed per line.
        docs.select(text_key(), "text")
        .select("key", F.posexplode(F.split("text", "\n")).alias("line_no", "content"))
        .filter(_has_words(F.col("content")))
        .groupBy("content")
        .agg(F.min(F.struct("key", "line_no")).alias("first"))
        .withColumns(
            {"line": F.monotonically_increasing_id(), "length": F.length("content")}
        )
        .withColumn("edits", tolerance.edits(F.col("length")))
        .sortWithinPartitions("length")
        .withColumn("segmentation", F.when(F.col("edits") > _MAX_TYPOS, segments))
    )


def _compact_line_ids(lines: DataFrame) -> DataFrame:
    """Interleave the per-partition row numbers so that `line` ids need fewer bits."""
    partition_id = F.shiftright("line", _ROW_BITS)
    row_number = F.col("line").bitwiseAND(2**_ROW_BITS - 1)
    num_partitions = lines.agg(F.zeroifnull(F.max(partition_id))).first()[0] + 1
    return lines.withColumn("line", row_number * num_partitions + partition_id)


def _link_similar_lines(
    lines: DataFrame, tolerance: EditTolerance, block_lines: int, turn_chars: int
) -> DataFrame:
    """Link distinct lines within the tolerance, using the output schema of `link_long_lines`."""
    columns = ("line", "content", "length", "edits")
    short_lines = lines.filter(
        tolerance.edits(F.col("length") - _MAX_TYPOS) <= _MAX_TYPOS
    ).select(*columns)
    long_lines = lines.filter(F.col("edits") > _MAX_TYPOS).select(
        *columns, "segmentation.*"
    )
    return checkpoint_and_cleanup(
        _link_short_lines(checkpoint_and_cleanup(short_lines), tolerance, block_lines)
    ).union(
        link_long_lines(long_lines, tolerance.chars_per_edit, block_lines, turn_chars)
    )


def _link_short_lines(
    lines: DataFrame, tolerance: EditTolerance, block_lines: int
) -> DataFrame:
    """Return the links in which at least one line is short."""
    collisions = checkpoint_and_cleanup(
        _find_segment_collisions(_build_segment_postings(lines, tolerance), block_lines)
    )
    candidate_lines = lines.join(collisions, "line", "left_semi")
    line_features = checkpoint_and_cleanup(
        candidate_lines.withColumn("tally", character_signature(F.col("content")))
    )
    pairs = _find_candidate_pairs(
        checkpoint_and_cleanup(_split_skewed_segments(collisions, line_features)),
        block_lines,
    )
    for endpoint in ("node", "parent"):
        texts = line_features.select(
            F.col("line").alias(endpoint), F.col("content").alias(f"{endpoint}_text")
        )
        pairs = pairs.join(texts, endpoint)
    left = F.col("node_text")
    right = F.col("parent_text")
    max_edits = tolerance.edits(F.least(F.length(left), F.length(right)))
    is_match = compute_once(is_within_edit_distance(left, right, max_edits))
    return (
        pairs.select(F.array("node", "parent").alias("joins"), is_match.alias("close"))
        .filter("close")
        .select(F.explode("joins").alias("line"), F.lit(1).alias("n_links"), "joins")
    )


def _build_segment_postings(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return `segment, line, owns` for each indexed segment (`owns` is true) and each probe."""
    index_postings, probe_postings = (
        _hash_segments(lines, tolerance, index_side).withColumn(
            "owns", F.lit(index_side)
        )
        for index_side in (True, False)
    )
    return index_postings.union(probe_postings)


def _find_segment_collisions(postings: DataFrame, block_lines: int) -> DataFrame:
    """Return `segment, line, owns, crowded` for indexed segments shared by multiple lines."""
    shared_segments = checkpoint_and_cleanup(
        postings.groupBy("segment")
        .agg(
            F.count("*").alias("count"),
            (F.bool_or("owns") & (F.min("line") < F.max("line"))).alias("shared"),
        )
        .filter("shared")
        .drop("shared")
    )
    filtered_postings, _ = split_by_bloom_filter(
        postings, F.col("segment"), shared_segments
    )
    is_skewed = (F.col("count") > block_lines).alias("crowded")
    return (
        filtered_postings.join(shared_segments, "segment")
        .select("segment", "line", "owns", is_skewed)
        .distinct()
    )


def _split_skewed_segments(
    collisions: DataFrame, line_features: DataFrame
) -> DataFrame:
    """Split skewed segments by subsequence hash; return `segment, line, owns` and line features."""
    skewed_lines = line_features.join(
        collisions.filter("crowded").select("line").distinct(), "line"
    )
    secondary_keys = subsequence_hashes(F.col("content"), _MAX_TYPOS).alias("strands")
    return (
        collisions.join(line_features.select("line", *_LINE_FEATURE_COLUMNS), "line")
        .join(skewed_lines.select("line", secondary_keys), "line", "left")
        .withColumn(
            "strand", F.explode_outer(F.when(F.col("crowded"), F.col("strands")))
        )
        .select(
            F.xxhash64("segment", "strand").alias("segment"),
            "line",
            "owns",
            *_LINE_FEATURE_COLUMNS,
        )
    )


def _find_candidate_pairs(collisions: DataFrame, block_lines: int) -> DataFrame:
    """Return the pairs that share a segment and pass the length and character signature filters.

    A segment that is still skewed is split into blocks, which are compared pairwise across many
    tasks. Pairs are exploded into rows only after passing the signature filter.
    """
    group_size = F.col("size")
    line_struct = F.struct("line", *_LINE_FEATURE_COLUMNS)
    aggregations = [F.count("*").alias("size")]
    with_group_size = join_group_summary(
        collisions, ["segment"], aggregations, spread_by="line", having=group_size > 1
    )
    block = F.pmod(F.xxhash64("line"), F.ceil(group_size / block_lines)).alias("block")
    blocks = checkpoint_and_cleanup(
        with_group_size.groupBy("segment", block).agg(
            F.collect_list(line_struct).alias("visitors"),
            F.collect_list(F.when(F.col("owns"), line_struct)).alias("owners"),
        )
    )
    block_pairs = blocks.drop("owners").join(
        blocks.select("segment", F.col("block").alias("owner_block"), "owners"),
        "segment",
    )
    candidates = F.filter(
        "owners",
        lambda indexed: (indexed["line"] != F.col("line"))
        & (F.col("length") - indexed["length"]).between(0, indexed["edits"])
        & passes_signature_filter(indexed["tally"], F.col("tally"), indexed["edits"]),
    )
    endpoints = ("line", "partner")
    return (
        block_pairs.repartition(
            get_shuffle_partitions(block_pairs.sparkSession),
            "segment",
            "block",
            "owner_block",
        )
        .select("owners", F.inline("visitors"))
        .select("line", F.explode(candidates["line"]).alias("partner"))
        .select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
        )
        .distinct()
    )


def _resolve_line_clusters(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Cluster the linked lines and return `line, n_links, follows`.

    `follows` is the cluster's first occurrence, or null for that line itself.
    """
    edges = links.select(
        F.col("line").alias("node"), F.explode("joins").alias("parent")
    )
    clustered_lines = (
        links.groupBy("line")
        .agg(F.sum("n_links").alias("n_links"))
        .join(lines, "line")
        .join(
            connected_components(edges).withColumnRenamed("node", "line"),
            "line",
            "left",
        )
        .select("line", "n_links", "first", F.coalesce("parent", "line").alias("kind"))
    )
    aggregations = [F.min("first").alias("earliest")]
    return join_group_summary(
        checkpoint_and_cleanup(clustered_lines),
        ["kind"],
        aggregations,
        spread_by="line",
    ).select("line", "n_links", F.nullif("earliest", "first").alias("follows"))
