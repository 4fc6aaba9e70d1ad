"""Column expressions for bounded edit distance, and cheap prefilters that reject non-matches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.arrays import index_range
from rowferry.functions.once import let

MAX_EDITS = 14

_CHARACTER_CLASSES = 32
# Above roughly this length, a wide band is expensive enough that fast paths are tried first.
_LONG_TEXT_CHARS = 4096
# Bundled with Spark. Its distance counts UTF-16 code units and treats all invalid bytes as equal.
_STRING_UTILS = "org.apache.commons.lang3.StringUtils"
_NON_BMP_OR_SPECIAL_CHAR = r"[\x{FFFD}-\x{10FFFF}]"


def is_within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether the Levenshtein distance in code points is at most `max_edits`.

    `max_edits` may be arbitrarily large. For long texts, the common prefix and suffix are stripped,
    which preserves the distance. If the remainder is still long, the linear-time narrow band is
    tried first.
    """

    def check_distance(trimmed: Column) -> Column:
        trimmed_left = trimmed[0]
        trimmed_right = trimmed[1]
        in_narrow_band = banded_distance(
            trimmed_left, trimmed_right, MAX_EDITS
        ) <= F.least(max_edits, F.lit(MAX_EDITS))
        in_wide_band = (
            _thresholded_distance(trimmed_left, trimmed_right, max_edits) >= 0
        )
        return F.when(
            (F.length(trimmed_left) > _LONG_TEXT_CHARS) & in_narrow_band, True
        ).otherwise(in_wide_band)

    trim_passes = F.sequence(F.lit(1), F.lit(2))
    long_match = F.aggregate(
        trim_passes,
        F.array(left, right),
        lambda pair, _: _strip_prefix_and_reverse(pair),
        check_distance,
    )
    short_match = _thresholded_distance(left, right, max_edits) >= 0
    return F.when(F.octet_length(left) > _LONG_TEXT_CHARS, long_match).otherwise(
        short_match
    )


def short_text_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Return the Levenshtein distance, or null if above `max_edits` or `left` is null or long."""
    distance = F.when(
        F.octet_length(left) <= _LONG_TEXT_CHARS,
        _thresholded_distance(left, right, max_edits),
    )
    return let(distance, lambda value: F.when(value >= 0, value))


def _thresholded_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Return the distance, or -1 if above `max_edits`, using 2 * `max_edits` + 1 central diagonals.

    Spark's built-in `levenshtein` scans each row from the start, so it takes quadratic time however
    narrow the band is. It is the fallback for texts whose UTF-16 units differ from their code
    points.
    """
    args = (left, right, max_edits.cast("int"))
    utf16_distance = F.java_method(
        F.lit(_STRING_UTILS), F.lit("getLevenshteinDistance"), *args
    )
    code_point_distance = F.call_function("levenshtein", *args)
    can_use_utf16 = (
        (max_edits >= 0)
        & ~left.rlike(_NON_BMP_OR_SPECIAL_CHAR)
        & ~right.rlike(_NON_BMP_OR_SPECIAL_CHAR)
    )
    return F.when(can_use_utf16, utf16_distance.cast("int")).otherwise(
        code_point_distance
    )


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix of two texts, found by binary search, and reverse the remainders."""

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        next_length = prefix_length + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            pair[1].startswith(F.substring(pair[0], 1, next_length)), next_length
        ).otherwise(prefix_length)

    def reverse_suffixes(prefix_length: Column) -> Column:
        return F.transform(
            pair, lambda text: F.reverse(F.substr(text, prefix_length + 1))
        )

    length = F.length(pair[0])
    exponents = F.sequence(F.length(F.bin(length)) - 1, F.lit(0))
    return let(
        F.least(F.aggregate(exponents, F.lit(0), extend_prefix), length),
        reverse_suffixes,
    )


def banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at `max_edits` + 1.

    Only the 2 * `max_edits` + 1 central diagonals of the distance matrix matter. They are stored
    as a bit vector that slides down the matrix, as in Hyyrö, "A Bit-Vector Algorithm for
    Computing Levenshtein and Damerau Edit Distances" (2003). The state fields `rises` and `falls`
    are the vertical deltas (VP and VN): they mark the cells of a column that are one more, or one
    less, than the cell above. HP and HN are the horizontal deltas, and D0 marks a zero diagonal
    delta.
    """
    if not 1 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 1 to {MAX_EDITS}, not {max_edits}")
    band_mask = 2 ** (2 * max_edits + 1) - 1

    def bitwise_or(*bits: Column) -> Column:
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    def bitwise_nor(a: Column, b: Column) -> Column:
        return bitwise_or(a, b).bitwiseXOR(band_mask)

    def build_state(vp: Column, vn: Column, distance: Column) -> Column:
        return F.struct(
            vp.alias("rises"), vn.alias("falls"), distance.alias("distance")
        )

    def compute_distance(left_codes: Column, right_codes: Column) -> Column:
        length_diff = F.size(left_codes) - F.size(right_codes)

        def process_column(state: Column, index: Column) -> Column:
            vp, vn = state["rises"], state["falls"]
            offsets = range(-max_edits, max_edits + 1)
            char_matches = [
                F.get(left_codes, index + offset) == right_codes[index]
                for offset in offsets
            ]
            match_mask = bitwise_or(
                *(
                    F.when(match, 2**bit).otherwise(0)
                    for bit, match in enumerate(char_matches)
                )
            )

            def compute_d0(matches: Column) -> Column:
                carry_bits = (matches.bitwiseAND(vp) + vp).bitwiseXOR(vp)
                return bitwise_or(carry_bits, matches, vn).bitwiseAND(band_mask)

            def update_state(d0: Column) -> Column:
                hp = bitwise_or(vn, bitwise_nor(d0, vp))
                hn = d0.bitwiseAND(vp)
                shifted_d0 = F.shiftright(d0, 1)
                final_diagonal_bit = F.getbit(d0, length_diff + max_edits)
                return build_state(
                    bitwise_or(hn, bitwise_nor(shifted_d0, hp)),
                    shifted_d0.bitwiseAND(hp),
                    state["distance"] + 1 - final_diagonal_bit,
                )

            next_state = let(let(match_mask, compute_d0), update_state)
            return F.when(state["distance"] > max_edits, state).otherwise(next_state)

        above_matrix_mask = 2**max_edits - 1
        initial_state = build_state(
            F.lit(band_mask - above_matrix_mask),
            F.lit(above_matrix_mask),
            F.abs(length_diff),
        )
        return F.aggregate(
            index_range(F.size(right_codes)), initial_state, process_column
        )["distance"]

    distance = let(
        _code_points(left),
        lambda left_codes: let(
            _code_points(right),
            lambda right_codes: compute_distance(left_codes, right_codes),
        ),
    )
    return F.least(distance, F.lit(max_edits + 1))


def character_signature(text: Column) -> Column:
    """Return a 64-bit signature in which a single edit flips at most two bits.

    It holds the counts of 32 character classes modulo four, in Gray code.
    """

    def increment_counter(counters: Column, code: Column) -> Column:
        low_bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), code % _CHARACTER_CLASSES
        )
        carry = F.shiftleft(counters.bitwiseAND(low_bit), _CHARACTER_CLASSES)
        return counters.bitwiseXOR(low_bit).bitwiseXOR(carry)

    def to_gray_code(counters: Column) -> Column:
        return counters.bitwiseXOR(F.shiftrightunsigned(counters, _CHARACTER_CLASSES))

    return F.aggregate(
        _code_points(text), F.lit(0).cast("long"), increment_counter, to_gray_code
    )


def passes_signature_filter(
    left_signature: Column, right_signature: Column, max_edits: Column | int
) -> Column:
    """Check whether two character signatures allow a distance of at most `max_edits`."""
    return F.bit_count(left_signature.bitwiseXOR(right_signature)) <= 2 * max_edits


def subsequence_hashes(text: Column, max_edits: int) -> Column:
    """Return hashes such that any two texts within `max_edits` share at least one.

    Characters are split into 2 * `max_edits` + 1 classes, and the subsequence of each class is
    hashed. A single edit changes at most two subsequences.
    """
    num_classes = 2 * max_edits + 1

    def hash_by_class(codes: Column) -> Column:
        return F.transform(
            index_range(F.lit(num_classes)),
            lambda class_id: F.xxhash64(
                class_id, F.filter(codes, lambda code: code % num_classes == class_id)
            ),
        )

    return let(_code_points(text), hash_by_class)


def _code_points(text: Column) -> Column:
    return F.when(text != "", F.transform(F.split(text, ""), F.ascii)).otherwise(
        F.array()
    )
