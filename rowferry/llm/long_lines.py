"""Find all pairs of long lines within a relative edit distance, without probing every offset.

Segments start at anchors: characters up to a line's `anchor` code point. This is the space, unless
the line needs more anchors to have more segments than allowed edits. In a matching pair, take the
line with the lower code point. Each edit changes at most one of its segments, and the rest occur in
the other line, at a nearby offset and also at an anchor. So probing only at anchors misses no pair.

Near-duplicates of one line would collide pairwise on every segment. They are indexed as clusters
(the `pack` column) instead, and a line that collides with a cluster is compared with its members
once, within a single row. Its links are aggregated there too, rather than exploded into rows.

The segments take more disk space than the text. However, each pair is found entirely within the
probing line's length band, so the bands are joined in separate passes that retain only the links.
"""

from __future__ import annotations

from collections import defaultdict
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.arrays import index_range
from rowferry.functions.once import let
from rowferry.llm.edit_distance import short_text_distance, is_within_edit_distance
from rowferry.llm.expressions import integer_divide
from rowferry.llm.frames import checkpoint_and_cleanup, stored
from rowferry.llm.segment_visits import (
    PostingCodec,
    length_band,
    estimate_frequent_segments,
    shared_visits,
    filter_by_bands,
)
from rowferry.llm.sieve import split_by_bloom_filter
from rowferry.session import get_shuffle_partitions

# Lines collide only within a position zone, whose width is this multiple of a segment's max shift.
_ZONE_WIDTH_FACTOR = 6
# Maximum number of passes over the length bands. Each pass frees its files before the next starts.
_N_PASSES = 3
# A segment with more postings than this is hot. Lines with mostly hot segments are clustered.
_HOT_SEGMENT_THRESHOLD = 16
# Salting factor: the comparisons against one cluster are spread over up to this many tasks.
_CLUSTER_COPIES = 16
# Minimum cluster size at which computing distances to the centre saves more than it costs.
_MIN_SIZE_FOR_CENTRE = 8


def link_long_lines(
    lines: DataFrame, chars_per_edit: int, block_size: int, chars_per_pass: int
) -> DataFrame:
    """Link pairs within the `edits` limit of both lines, and return `line, n_links, joins`.

    Summing `n_links` over a line's rows gives its link count. The edges in `joins` yield the same
    connected components as the full set of links.

    `lines` has a small non-negative ID `line`, `content`, `length`, `edits` and the two fields of
    `segmentation`. Clusters are capped at roughly `block_size` lines, and every `chars_per_pass`
    characters add a pass, up to three. Neither setting affects the result, which is checkpointed.
    """
    length = F.col("length")
    band_stats = (
        lines.groupBy(length_band(length)).agg(F.sum(length), F.max("line")).collect()
    )
    codec = PostingCodec(
        chars_per_edit,
        max((max_id for *_, max_id in band_stats), default=0).bit_length(),
    )
    band_chars = {band: chars for band, chars, _ in band_stats} or {0: 0}
    frequent = estimate_frequent_segments(
        filter_by_bands(lines, band_chars, chars_per_edit), codec
    )

    def run_pass(bands: dict[int, int]) -> DataFrame:
        pass_lines = filter_by_bands(lines, bands, chars_per_edit)
        with ExitStack() as stack:
            with shared_visits(
                pass_lines, codec, frequent, sum(bands.values())
            ) as postings:
                collisions = stack.enter_context(
                    stored(_find_segment_collisions(postings, codec))
                )
            return _link_colliding_lines(pass_lines, collisions, codec, block_size)

    return reduce(
        DataFrame.union, map(run_pass, _plan_passes(band_chars, chars_per_pass))
    )


def _plan_passes(
    band_chars: dict[int, int], chars_per_pass: int
) -> list[dict[int, int]]:
    """Split bands into passes of similar size, kept contiguous so few lines fall in two passes."""
    total = sum(band_chars.values())
    offset = 0
    passes = defaultdict(dict)
    n_passes = min(total // chars_per_pass + 1, _N_PASSES)
    for band, chars in sorted(band_chars.items()):
        passes[(offset + chars // 2) * n_passes // (total + 1)][band] = chars
        offset += chars
    return list(passes.values())


def _link_colliding_lines(
    lines: DataFrame, collisions: DataFrame, codec: PostingCodec, block_size: int
) -> DataFrame:
    """Return the links for which the probing line's own length band is in its `bands`."""
    line_stats = lines.select("line", "edits", "segments")
    indexed = collisions.filter(F.col("owned") > 0).join(line_stats, "line")
    with (
        stored(_cluster_indexed_lines(indexed, block_size)) as clustered,
        stored(
            _find_candidates(collisions.filter("probes"), clustered, codec, block_size)
        ) as candidates,
    ):
        cluster_id = F.col("pack")
        singletons = candidates.filter(cluster_id >= 0).select(
            cluster_id.alias("line"), cluster_id
        )
        cluster_members = clustered.filter(cluster_id < 0).select(
            "line", cluster_id, "typical"
        )
        members = singletons.unionByName(cluster_members, allowMissingColumns=True)
        required_ids = candidates.select("line").union(members.select("line"))
        line_details = lines.select("line", "anchor", "length", "edits", "content")
        with stored(
            split_by_bloom_filter(line_details, F.col("line"), required_ids)[0]
        ) as texts:
            return checkpoint_and_cleanup(
                _verify_candidates(candidates, members.distinct(), texts, block_size)
            )


def _find_segment_collisions(postings: DataFrame, codec: PostingCodec) -> DataFrame:
    """Aggregate each line's postings for the segments where it may collide with another line.

    `size` is the segment's posting count. A line probes only the zone containing the segment
    (`in_place`), but indexes the segment in every zone where a matching line may probe for it.
    """
    position = F.col("place")
    max_shift = F.when(F.col("owns"), codec.place_reach).otherwise(0)

    def get_zone(offset: Column) -> Column:
        return integer_divide(offset, _ZONE_WIDTH_FACTOR * codec.place_reach)

    zones = F.sequence(get_zone(position - max_shift), get_zone(position + max_shift))
    in_own_zone = F.col("zone") == get_zone(position)
    encoded = F.shiftleft(codec.written(), 1).bitwiseOR(in_own_zone.cast("long"))
    fields = codec.read(F.shiftright("visit", 1))
    fields |= {
        "segment": F.col("segment"),
        "in_place": F.getbit("visit", F.lit(0)) == 1,
    }
    # Both sides of the join reuse this shuffle.
    postings = (
        postings.withColumn("zone", F.explode(zones))
        .withColumn("probes", F.col("probes") & in_own_zone)
        .select(F.xxhash64("segment", "zone").alias("segment"), encoded.alias("visit"))
        .repartition("segment")
        .withColumns(fields)
    )
    has_collision = (
        F.bool_or("owns") & F.bool_or("probes") & (F.min("line") < F.max("line"))
    )
    shared_segments = (
        postings.groupBy("segment")
        .agg(F.count("*").alias("size"), has_collision.alias("meets"))
        .filter("meets")
        .drop("meets")
    )
    return (
        postings.join(shared_segments.hint("shuffle_hash"), "segment")
        .groupBy("segment", "size", "line", "grade", "raised")
        .agg(
            F.min(position).alias("first_place"),
            F.max(position).alias("last_place"),
            F.count_if("owns").alias("owned"),
            F.bool_or("probes").alias("probes"),
            F.bool_or("in_place").alias("in_place"),
        )
    )


def _cluster_indexed_lines(indexed: DataFrame, block_size: int) -> DataFrame:
    """Keep the lines that can reach the `needed` segment matches, and assign cluster IDs (`pack`).

    A line is a singleton cluster with its own line ID, unless most of its segments are hot. Such
    lines are clustered by their hottest segment, under a negative ID. The `typical` score increases
    with the number of lines that share a line's segments.
    """
    by_line = Window.partitionBy("line")
    n_indexed = F.col("owned")
    is_hot = F.col("in_place") & (
        F.col("size") > min(_HOT_SEGMENT_THRESHOLD, block_size)
    )
    is_mostly_hot = 2 * F.sum(F.when(is_hot, n_indexed)).over(by_line) >= F.col(
        "segments"
    )
    hottest = F.max(F.when(is_hot, F.struct("size", "segment"))).over(by_line)
    salt = F.pmod(F.xxhash64("line"), F.ceil(F.col("crowd.size") / block_size))
    hot_cluster_id = -1 - F.shiftrightunsigned(F.xxhash64("crowd.segment", salt), 1)
    cluster_id = F.when(F.col("in_crowd"), hot_cluster_id).otherwise(F.col("line"))
    overlap = F.sum(F.when(F.col("probes"), n_indexed * F.log("size"))).over(by_line)
    temp_cols = {
        "crowd": hottest,
        "in_crowd": is_mostly_hot,
        "met": F.sum(n_indexed).over(by_line),
    }
    output_cols = {
        "needed": F.col("segments") - F.col("edits"),
        "typical": overlap / F.col("segments"),
    }
    return (
        indexed.withColumns({**temp_cols, **output_cols})
        .filter(F.col("met") >= F.col("needed"))
        .withColumn("pack", cluster_id)
        .drop("segments", "edits", "probes", "in_place", *temp_cols)
    )


def _find_candidates(
    probes: DataFrame, clustered: DataFrame, codec: PostingCodec, block_size: int
) -> DataFrame:
    """Return the `line, pack` pairs that share enough segments at nearby positions.

    The clusters of a very hot segment are hashed into blocks to spread the skewed key across tasks.
    """
    line, grade = F.col("line"), F.col("grade")
    first_position = F.col("first_place")
    last_position = F.col("last_place")
    n_blocks = F.ceil(F.col("size") / (_HOT_SEGMENT_THRESHOLD * block_size)).cast("int")
    index = (
        clustered.withColumn("block", F.pmod(F.hash("pack"), n_blocks))
        .repartition("segment", "block")
        .groupBy("segment", "block", "pack")
        .agg(
            F.max("owned").alias("matches"),
            F.min("needed").alias("needed"),
            (F.min(grade) - codec.grade_reach).alias("shortest"),
            (F.max(grade) + codec.grade_reach).alias("longest"),
            (F.min(first_position) - codec.place_reach).alias("earliest"),
            (F.max(last_position) + codec.place_reach).alias("latest"),
            F.min(F.when(~F.col("raised"), line)).alias("least_line"),
        )
    )
    return (
        probes.withColumn("block", F.explode(index_range(n_blocks)))
        .join(index, ["segment", "block"])
        .filter(grade.between(F.col("shortest"), F.col("longest")))
        .filter(
            (last_position >= F.col("earliest")) & (first_position <= F.col("latest"))
        )
        .filter(
            (F.col("raised") | (line > F.col("least_line"))) & (line != F.col("pack"))
        )
        .groupBy("line", "pack")
        .agg((F.sum("matches") >= F.min("needed")).alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, texts: DataFrame, block_size: int
) -> DataFrame:
    """Compare each cluster's candidates with its `members`, in blocks of `block_size` lines."""
    n_copies = F.when(F.col("pack") < 0, _CLUSTER_COPIES).otherwise(1)
    line_struct = F.struct(*texts.columns)
    centre = F.col("centre")
    # These rows are small but expensive to process, so Spark must not coalesce partitions by size.
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    join_keys = ["pack", "copy"]
    rank = F.row_number().over(Window.partitionBy(join_keys).orderBy("line"))

    def with_centre_distance(line: Column) -> Column:
        max_edits = F.least(centre["edits"], line["edits"])
        distance = short_text_distance(centre["content"], line["content"], max_edits)
        return line.withField("off_centre", distance)

    probe_blocks = (
        candidates.join(texts, "line")
        .withColumn("copy", F.pmod(F.hash("line"), n_copies))
        .repartition(n_partitions, *join_keys)
        .withColumn("block", integer_divide(rank - 1, block_size))
        .groupBy(*join_keys, "block")
        .agg(F.collect_list(line_struct).alias("visitors"))
    )
    clusters = (
        members.join(texts, "line")
        .groupBy("pack")
        .agg(
            F.collect_list(line_struct).alias("members"),
            F.when(
                F.count("*") >= _MIN_SIZE_FOR_CENTRE, F.max_by(line_struct, "typical")
            ).alias("centre"),
        )
        .withColumn("members", F.transform("members", with_centre_distance))
        .withColumn("copy", F.explode(index_range(n_copies)))
        .repartition(n_partitions, *join_keys)
    )
    links = let(
        F.transform("visitors", with_centre_distance),
        lambda block: _aggregate_links(block, F.col("members"), centre),
    )
    return probe_blocks.join(clusters, join_keys).select(F.inline(links))


def _aggregate_links(probes: Column, members: Column, centre: Column) -> Column:
    """Return `line, n_links, joins` for each probe or member with at least one link.

    The centre represents all members linked to it, which keeps each line's `joins` small.
    """

    def summarise(line: Column, neighbours: Column) -> Column:
        n_links = F.size(neighbours)
        joins = F.array_distinct(neighbours)
        return F.struct(
            line["line"].alias("line"), n_links.alias("n_links"), joins.alias("joins")
        )

    def get_representative(member: Column) -> Column:
        return F.when(F.isnull(member["off_centre"]), member["line"]).otherwise(
            centre["line"]
        )

    def summarise_matches(matrix: Column) -> Column:
        def summarise_probe(probe: Column, row: Column) -> Column:
            return summarise(
                probe,
                F.transform(F.filter(members, lambda _, i: row[i]), get_representative),
            )

        def summarise_member(member: Column, i: Column) -> Column:
            n_links = F.size(F.filter(matrix, lambda row: row[i]))
            return summarise(
                member, F.array_repeat(get_representative(member), n_links)
            )

        return F.concat(
            F.zip_with(probes, matrix, summarise_probe),
            F.transform(members, summarise_member),
        )

    matrix = F.transform(
        probes,
        lambda probe: F.transform(
            members, lambda member: _is_probe_match(probe, member)
        ),
    )
    return F.filter(let(matrix, summarise_matches), lambda line: line["n_links"] > 0)


def _is_probe_match(probe: Column, member: Column) -> Column:
    """Return whether two lines are within the edit limit and `probe` is the pair's probing side.

    By the triangle inequality, their distance is at most the sum of their distances to the cluster
    centre. This confirms many links between near-duplicates without a direct comparison.
    """
    wins_tiebreak = (probe["anchor"] == member["anchor"]) & (
        probe["line"] > member["line"]
    )
    max_edits = F.least(probe["edits"], member["edits"])
    matches_via_centre = probe["off_centre"] + member["off_centre"] <= max_edits
    return (
        ((probe["anchor"] > member["anchor"]) | wins_tiebreak)
        & (F.abs(probe["length"] - member["length"]) <= max_edits)
        & (
            matches_via_centre
            | is_within_edit_distance(member["content"], probe["content"], max_edits)
        )
    )
