"""Regex patterns that generate candidate PII spans.

Strict patterns find spans that are always redacted. Loose patterns favour recall, may overlap and
leave the decision to a model. Lookbehinds and possessive quantifiers keep every pattern at linear
time and constant stack depth on long runs of letters or digits.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.arrays import accumulate
from rowferry.llm.expressions import array_sum

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")

_CONTEXT_CHARS = 32


class CandidatePattern(NamedTuple):
    """A `pattern` for one PII `kind`, run only on texts matching the cheaper `needs` prefilter."""

    kind: str
    pattern: str
    needs: str = "[0-9]"


STRICT_PATTERNS = (
    CandidatePattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    CandidatePattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CandidatePattern("card", r"[0-9](?:[ -]?[0-9])++"),
    CandidatePattern("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
)

_EMAIL_LOCAL_PART = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++"
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_DOMAIN_LABEL = r"[\p{L}0-9-]++"

LOOSE_PATTERNS = (
    CandidatePattern(
        "email",
        rf"{_EMAIL_LOCAL_PART}{_AT}{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL})++",
        needs=r"[@\[(]",
    ),
    CandidatePattern(
        "email",
        rf"{_EMAIL_LOCAL_PART} at {_DOMAIN_LABEL}(?: dot {_DOMAIN_LABEL})++",
        needs=" dot ",
    ),
    CandidatePattern(
        "ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"
    ),
    CandidatePattern(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
        needs=":",
    ),
    CandidatePattern("card", r"(?<![0-9])[0-9](?:[ .-]?[0-9]){11,18}(?![0-9])"),
    CandidatePattern("card", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])"),
    CandidatePattern(
        "phone", r"(?<![\w+])\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"
    ),
    CandidatePattern(
        "phone", r"(?<![\w+])(?:\+1[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![0-9])"
    ),
    CandidatePattern(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidatePattern(
        "national_id", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidatePattern(
        "secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{8,}+"
    ),
    CandidatePattern("secret", r"\b[A-Z]{20}\b", needs="[A-Z]{20}"),
)


def find_candidate_spans(text: Column, patterns: Sequence[CandidatePattern]) -> Column:
    """Return each pattern's leftmost matches as `kind, start, end, value, before, after`.

    Offsets are in code points, and `end` is exclusive. `before` and `after` hold the context around
    a match, truncated at the neighbouring matches of the same pattern.
    """

    def extract_matches(pattern: CandidatePattern) -> Column:
        matches = F.struct(
            F.lit(pattern.kind).alias("kind"),
            F.regexp_extract_all(text, F.lit(pattern.pattern), 0).alias("values"),
            F.split(text, pattern.pattern).alias("gaps"),
        )
        return F.when(text.rlike(pattern.needs), matches)

    def build_spans(matches: Column) -> Column:
        values, gaps = matches["values"], matches["gaps"]
        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            accumulate(offset_deltas, operator.add),
            lambda end, i: F.struct(
                matches["kind"].alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    return F.flatten(
        F.transform(
            F.filter(F.array(*map(extract_matches, patterns)), F.isnotnull), build_spans
        )
    )


def is_valid(match: Column) -> Column:
    """Return whether a strict-pattern match passes the numeric validation for its kind."""
    kind, value = match["kind"], match["value"]
    n_digits = F.regexp_count(value, F.lit("[0-9]"))
    return (
        F.when(kind == "ip", largest_number(value) <= 255)
        .when(kind == "card", n_digits.between(16, 19) & passes_luhn(value))
        .when(kind == "phone", n_digits.between(8, 15))
        .otherwise(True)
    )


def largest_number(value: Column) -> Column:
    """Return the largest numeric value of any run of digits, or null if there are no digits."""
    return F.array_max(
        F.regexp_extract_all(value, F.lit("[0-9]+"), 0).cast("array<double>")
    )


def passes_luhn(value: Column) -> Column:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )

    def apply_weight(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return array_sum(F.transform(digits, apply_weight)) % 10 == 0
