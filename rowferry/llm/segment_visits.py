"""Split long lines into segments, and keep only the postings that may match a near duplicate.

A line emits a posting (a `visit`) for each segment it indexes (`owns`), and probes for other lines'
segments at each of its anchors. That is about one posting per word, and almost none share a segment
with a similar line. One row per posting would be far larger than the text, so each posting is
packed into an integer and shuffled in arrays, one per bucket of segments. Once a bucket is sorted,
unmatched postings can be detected from their neighbours.

Positions and lengths are quantized on a log scale, where near duplicates differ by at most a
constant. Like hash collisions, quantization can only cause false positives.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.arrays import index_range
from rowferry.functions.once import let
from rowferry.llm.expressions import integer_divide
from rowferry.llm.frames import checkpoint_and_cleanup
from rowferry.session import forced_settings, get_shuffle_partitions

# Segments are sliced from UTF-32, whose fixed width allows indexing without scanning the line.
WIDE_BYTES = 4

_LAST_CODE_POINT = 0x10FFFF
# Fallback anchors are chosen from this many leading characters of a line.
_ANCHOR_CHOICE = 40
# Lines allowing at least this many edits get an extra segment, so that a single chance match does
# not produce a candidate pair.
_SPARE_FROM_EDITS = 8
_STEPS_PER_DOUBLING = 63
# Lines are compared only within a length band.
_STEPS_PER_BAND = 21
_PLACE_BITS = 11
_GRADE_BITS = 5
# A task holds its postings in memory, so the task and bucket counts scale with the input size.
_TASK_CHARS = 2**23
_BUCKET_CHARS = 2**18
# Segments with more postings than this are salted to avoid skew. They are found by sampling one
# line in `_SAMPLED_ONE_IN`.
_FREQUENT_VISITS = 2**17
_SAMPLED_ONE_IN = 128


@dataclass(frozen=True)
class PostingCodec:
    """Packs a posting into an integer that sorts by segment, then by position in the line (`place`).

    The other fields are the line's quantized length within the band (`grade`), whether it `probes`
    for the segment or `owns` it, whether its anchor is above U+0020 (`raised`), and its `line` id.
    """

    chars_per_edit: int
    line_bits: int

    @property
    def place_reach(self) -> int:
        """Return the maximum position shift to allow between matching segments, in log steps.

        The bound holds because enough matching segments are preceded by no more edits than segments.
        """
        width = segment_width(self.chars_per_edit)
        return (
            _max_step_difference(width / (width - 1)) if width > 1 else 2**_PLACE_BITS
        )

    @property
    def grade_reach(self) -> int:
        """Return the maximum difference in `grade` between two near-duplicate lines."""
        return _max_step_difference(1 + 1 / self.chars_per_edit)

    @property
    def _bits(self) -> dict[str, int]:
        flags = dict.fromkeys(("probes", "owns", "raised"), 1)
        return {
            "place": _PLACE_BITS,
            "grade": _GRADE_BITS,
            **flags,
            "line": self.line_bits,
        }

    def written(self) -> Column:
        """Pack the field columns into a long, filling the remaining bits from the `segment` hash."""
        posting = F.col("segment")
        for name, bits in self._bits.items():
            posting = F.shiftleft(posting, bits).bitwiseOR(F.col(name).cast("long"))
        return posting

    def read(self, posting: Column) -> dict[str, Column]:
        """Unpack a posting into its fields and its truncated `segment` hash."""
        fields, shift = {}, 0
        for name, bits in reversed(self._bits.items()):
            fields[name] = F.shiftright(posting, shift).bitwiseAND(2**bits - 1)
            shift += bits
        flags = {name: fields[name] == 1 for name in ("probes", "owns", "raised")}
        return {**fields, **flags, "segment": F.shiftright(posting, shift)}

    def are_near(self, left: Column, right: Column) -> Column:
        """Check whether two postings may refer to the same segment at nearby positions."""
        shift = sum(self._bits.values()) - _PLACE_BITS
        return (
            F.abs(F.shiftright(left, shift) - F.shiftright(right, shift))
            <= self.place_reach
        )

    def may_link(self, left: Column, right: Column) -> Column:
        """Check whether the lengths and roles of two nearby postings allow a candidate pair."""

        def is_probe_match(
            probe: dict[str, Column], indexed: dict[str, Column]
        ) -> Column:
            is_valid_order = probe["raised"] | (
                ~indexed["raised"] & (probe["line"] > indexed["line"])
            )
            return probe["probes"] & indexed["owns"] & is_valid_order

        a, b = self.read(left), self.read(right)
        has_similar_length = F.abs(a["grade"] - b["grade"]) <= self.grade_reach
        return (
            has_similar_length
            & (a["line"] != b["line"])
            & (is_probe_match(a, b) | is_probe_match(b, a))
        )


def segment_width(chars_per_edit: int) -> int:
    """Return a width at which t + 1 segments, plus gaps, fit in a line that allows t > 2 edits."""
    return max(chars_per_edit * 7 // 10, 1)


def segmentation(width: int) -> Column:
    """Choose a low anchor code point that splits `content` into more segments than `edits`.

    Return a struct of the `anchor` and the number of `segments`.
    """
    min_segments = (
        F.col("edits") + 1 + (F.col("edits") >= _SPARE_FROM_EDITS).cast("int")
    )

    def split_at(anchor: Column) -> Column:
        n_segments = F.regexp_count(
            _prepend_anchor(), _next_segment_pattern(anchor, width)
        )
        return F.struct(anchor.alias("anchor"), n_segments.alias("segments"))

    def choose_split(split: Column, fallback: Column) -> Column:
        return F.when(split["segments"] >= min_segments, split).otherwise(fallback)

    prefix_chars = F.array_distinct(
        F.split(F.left("content", F.lit(_ANCHOR_CHOICE)), "")
    )
    candidate_anchors = F.filter(
        F.transform(prefix_chars, F.ascii), lambda code: code > ord(" ")
    )
    anchors = F.array_append(F.sort_array(candidate_anchors), _LAST_CODE_POINT)

    def try_higher_anchors(split: Column) -> Column:
        return F.aggregate(
            anchors, split, lambda acc, anchor: choose_split(acc, split_at(anchor))
        )

    return let(
        split_at(F.lit(ord(" "))),
        lambda split: choose_split(split, try_higher_anchors(split)),
    )


def length_band(length: Column) -> Column:
    """Return the index of the band that contains `length`."""
    return integer_divide(_log_length_step(length), _STEPS_PER_BAND)


def filter_by_bands(
    lines: DataFrame, bands: Collection[int], chars_per_edit: int
) -> DataFrame:
    """Keep the lines that may have a near duplicate in a contiguous range of `bands`.

    The added `bands` column lists the bands in that range that apply to each line.
    """
    length = F.col("length")
    edits = F.col("edits")
    ratio = 1 + 1 / chars_per_edit
    min_length, max_length = (
        2 ** (band * _STEPS_PER_BAND / _STEPS_PER_DOUBLING)
        for band in (min(bands), max(bands) + 1)
    )
    first = F.greatest(length_band(length - edits), F.lit(min(bands)))
    last = F.least(length_band(length + edits), F.lit(max(bands)))
    # A simple range filter on length enables Parquet predicate pushdown.
    in_range = length.between(
        math.floor(min_length / ratio) - 2, math.ceil(max_length * ratio)
    )
    return lines.filter(in_range).withColumn(
        "bands", F.when(first <= last, F.sequence(first, last))
    )


def estimate_frequent_segments(lines: DataFrame, code: PostingCodec) -> DataFrame:
    """Estimate which `segment` keys would overload a bucket; errors do not affect the matches."""
    sample = lines.filter(F.pmod(F.xxhash64("line"), F.lit(_SAMPLED_ONE_IN)) == 0)
    segment_counts = _build_segment_postings(sample, code).groupBy("segment").count()
    return checkpoint_and_cleanup(
        segment_counts.filter(F.col("count") * _SAMPLED_ONE_IN > _FREQUENT_VISITS)
    )


@contextmanager
def shared_visits(
    lines: DataFrame, code: PostingCodec, frequent: DataFrame, chars: int
) -> Iterator[DataFrame]:
    """Yield `segment` and the fields of `code` for every posting that may match a near duplicate.

    `lines` has about `chars` characters in total and lists the bands to search in `bands`. Postings
    for `frequent` segments are salted across many arrays and bypass the match filter. The DataFrame
    must be consumed inside the `with` block.
    """
    spark = lines.sparkSession
    n_tasks = max(chars // _TASK_CHARS + 1, get_shuffle_partitions(spark))
    n_buckets = max(chars // _BUCKET_CHARS + 1, 8 * n_tasks)
    bucket = F.pmod(F.shiftright("segment", 32), F.lit(n_buckets)).alias("bucket")
    salt = F.when(F.isnotnull("count"), F.pmod(F.hash("line"), F.lit(n_tasks))).alias(
        "spread"
    )
    posting = F.col("visit")
    postings = F.col("visits")

    def shift_postings(offset: int) -> Column:
        if offset > 0:
            return F.slice(postings, offset + 1, F.size(postings))
        return F.concat(F.array_repeat(F.lit(None).cast("long"), -offset), postings)

    def has_candidate(neighbour: Column, next_neighbour: Column) -> Column:
        may_match = code.may_link(posting, neighbour) | code.are_near(
            posting, next_neighbour
        )
        return code.are_near(posting, neighbour) & may_match

    offsets = {"before": -1, "far_before": -2, "after": 1, "far_after": 2}
    neighbours = (
        shift_postings(offset).alias(name) for name, offset in offsets.items()
    )
    match_before, match_after = (
        has_candidate(F.col(side), F.col(f"far_{side}")) for side in ("before", "after")
    )
    fields = code.read(posting)
    fields["segment"] = F.xxhash64("bucket", fields["segment"])
    # Deduplicate probes: a repetitive line emits many identical ones, which add no matches.
    is_new = F.isnotnull(posting) & (
        fields["owns"] | ~posting.eqNullSafe(F.col("before"))
    )
    settings = {
        "spark.sql.shuffle.partitions": str(n_tasks),
        # Avoid the fallback to sort-based aggregation, which would sort individual postings.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            2 * n_buckets + 1
        ),
    }
    with forced_settings(spark, settings):
        yield (
            _build_segment_postings(lines.repartition(n_tasks, "line"), code)
            .join(F.broadcast(frequent), "segment", "left")
            .select(bucket, salt, code.written().alias("visit"))
            .groupBy("bucket", "spread")
            .agg(F.sort_array(F.collect_list(posting)).alias("visits"))
            .select(
                "bucket",
                "spread",
                F.inline(F.arrays_zip(postings.alias("visit"), *neighbours)),
            )
            .filter((F.isnotnull("spread") | match_before | match_after) & is_new)
            .select(*(field.alias(name) for name, field in fields.items()))
        )


def _log_length_step(chars: Column) -> Column:
    return F.floor(F.log(chars + 1) * (_STEPS_PER_DOUBLING / math.log(2)))


def _max_step_difference(ratio: float) -> int:
    return math.floor(math.log2(ratio) * _STEPS_PER_DOUBLING) + 1


def _prepend_anchor() -> Column:
    """Prepend a space as an anchor, which does not affect edit distances."""
    return F.concat(F.lit(" "), F.col("content"))


def _next_segment_pattern(anchor: Column, width: int) -> Column:
    """Build a regex for the gap before the next anchor (group 1) and the segment starting there."""
    return F.concat(
        F.lit(r"(?s)\G([^\x00-\x{"), F.hex(anchor), F.lit(f"}}]*+).{{{width}}}")
    )


def _build_segment_postings(lines: DataFrame, code: PostingCodec) -> DataFrame:
    """Return a row with `segment` and the fields of `code` for each posting in a line's `bands`.

    A line probes in its own band, and is indexed in every band where a near duplicate may probe.
    """
    width = segment_width(code.chars_per_edit)
    length, band, offset = map(F.col, ("length", "band", "at"))

    def slice_utf32(col_name: str, chars: int) -> Column:
        return F.substring(col_name, offset * WIDE_BYTES + 1, chars * WIDE_BYTES)

    # Code point zero marks the start of a segment. It is always an anchor, so no gap contains one.
    segment_markers = F.regexp_replace(
        _prepend_anchor(),
        _next_segment_pattern(F.col("anchor"), width),
        F.lit("$1" + "\0".ljust(width)),
    )
    line_columns = {
        "wide": F.encode(_prepend_anchor(), "UTF-32"),
        "marks": F.encode(segment_markers, "UTF-32"),
        "highest": F.unhex(F.lpad(F.hex("anchor"), 2 * WIDE_BYTES, "0")),
        "raised": F.col("anchor") > ord(" "),
        "steps": _log_length_step(length),
        "home": length_band(length),
    }
    anchor_columns = {
        "owns": slice_utf32("marks", 1) == F.lit(bytes(WIDE_BYTES)),
        "stretch": F.xxhash64(slice_utf32("wide", width)),
        "place": _log_length_step(offset),
    }
    # Lengths far outside the band are clamped to the lowest or highest grade.
    grade = (
        F.col("steps")
        - band * _STEPS_PER_BAND
        + (2**_GRADE_BITS - _STEPS_PER_BAND) // 2
    )
    band_columns = {
        "segment": F.xxhash64("stretch", band),
        "probes": band == F.col("home"),
        "grade": F.greatest(F.least(grade, F.lit(2**_GRADE_BITS - 1)), F.lit(0)),
    }
    return (
        lines.withColumns(line_columns)
        .withColumn("at", F.explode(index_range(length + 2 - width)))
        .filter(slice_utf32("wide", 1) <= F.col("highest"))
        .withColumns(anchor_columns)
        .withColumn("band", F.explode("bands"))
        .withColumns(band_columns)
        .filter(F.col("probes") | F.col("owns"))
    )
