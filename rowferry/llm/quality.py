"""Clean documents line by line, and reject those that lose too much text or are too repetitive.

All metrics are computed per row, so no shuffle is needed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.once import compute_once, let
from rowferry.llm.expressions import (
    array_sum,
    text_or_empty,
    map_sliding_windows,
    split_words,
)
from rowferry.llm.frames import pack_document, unpack_document

LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Phrases that identify a short line as web page or source file boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "copyright (c)",
    "enable javascript",
    "general public license",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)

_SYMBOL = r"[#*$%&|<>]"
_NOISE = rf"{_SYMBOL}+|[!?]{{2,}}"
_MENU_SEPARATOR = r"[|•·]| [>»›/] "
_SENTENCE_END = r"""[.!?]["'”’»)\]]*+(?!\S)|[…。！？؟।]"""
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    A line fails `navigation` if separators split it into three or more items averaging at most
    `max_menu_item_words` words. It fails `boilerplate` if it contains one of the phrases and is at
    most `max_boilerplate_chars` long. It fails `punctuation` if no sentence ends in its second
    half, or if symbols and runs of ! and ? exceed `max_noise_share` of its length.
    """

    max_menu_item_words: int = 3
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 120
    max_noise_share: float = 0.1
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeated_percent: int = 20


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return every row of `docs` with its quality metrics, `clean_text` and a `kept` flag.

    Raw text metrics: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`
    (words covered by repeated 5-grams) and `base_failed` (too short or too repetitive).
    Cleaning metrics: `n_<rule>_lines` for each of `LINE_RULES`, and `lost_share`, the fraction of
    characters removed. A line counts toward the first rule it fails. Blank lines are always kept.

    Null or blank texts have zero metrics and are rejected; long texts are not truncated. Rows are
    evaluated independently, so null ids and duplicate rows have no effect, and empty input returns
    no rows. Other columns pass through unless overwritten by a metric of the same name.
    """
    assessed = _apply_quality_rules(docs, rules)
    return unpack_document(
        assessed, {name: F.col(name) for name in assessed.drop("document").columns}
    )


def keep_clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with cleaned text and no added columns."""
    cleaned = F.col("document").withField("text", F.col("clean_text")).alias("document")
    return unpack_document(
        _apply_quality_rules(docs, rules).filter("kept").select(cleaned)
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    report = F.struct(
        _compute_text_metrics(text_or_empty()).alias("measured"),
        _clean_text(text_or_empty(), rules).alias("cleaned"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col(
        "n_words"
    )
    return (
        docs.select(pack_document(), compute_once(report).alias("report"))
        .select("document", "report.measured.*", "report.cleaned.*")
        .withColumn("base_failed", (F.col("n_words") < rules.min_words) | is_repetitive)
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share),
        )
    )


def _compute_text_metrics(text: Column) -> Column:
    """Return a struct of metrics for the raw text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(
                map_sliding_windows(words, _REPEAT_WINDOW, F.xxhash64),
                _count_repeated_words,
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    return let(split_words(text), build_metrics)


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by n-grams whose hash occurs more than once."""

    def filter_repeated_ngrams(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, i: (F.get(sorted_ngrams, i - 1)["hash"] == ngram["hash"])
            | (F.get(sorted_ngrams, i + 1)["hash"] == ngram["hash"]),
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW))

        return array_sum(F.transform(starts, count_new_words))

    ngrams = F.transform(
        hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
    )
    starts = F.sort_array(let(F.sort_array(ngrams), filter_repeated_ngrams)["start"])
    return F.when(
        _count_duplicates(hashes) > 0, let(starts, count_covered_words)
    ).otherwise(0)


def _clean_text(text: Column, rules: QualityRules) -> Column:
    """Remove lines that fail a rule, and return the cleaned text with removal statistics."""

    def classify_line(line: Column) -> Column:
        return F.struct(
            line.alias("line"), _first_failed_rule(line, rules).alias("rule")
        )

    def summarize(classified_lines: Column) -> Column:
        def filter_by_rule(rule: str | None) -> Column:
            return F.filter(
                classified_lines, lambda entry: entry["rule"].eqNullSafe(rule)
            )["line"]

        total_chars = F.length(F.concat_ws("", classified_lines["line"]))
        removed_chars = total_chars - F.length(F.concat_ws("", filter_by_rule(None)))
        return F.struct(
            *(
                F.size(filter_by_rule(rule)).alias(f"n_{rule}_lines")
                for rule in LINE_RULES
            ),
            (removed_chars / F.greatest(total_chars, F.lit(1))).alias("lost_share"),
            F.concat_ws("\n", filter_by_rule(None)).alias("clean_text"),
        )

    return let(F.transform(F.split(text, "\n"), classify_line), summarize)


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first of `LINE_RULES` that the line fails, or null."""
    is_navigation = let(
        F.regexp_count(line, F.lit(_MENU_SEPARATOR)) + 1,
        lambda items: (items >= 3)
        & (
            F.regexp_count(line, F.lit(r"[\p{L}\p{N}]+"))
            <= items * rules.max_menu_item_words
        ),
    )
    phrase_pattern = "|".join(
        re.escape(phrase.lower()) for phrase in rules.boilerplate_phrases
    )
    is_boilerplate = (F.length(line) <= rules.max_boilerplate_chars) & (
        F.lower(line).rlike(phrase_pattern) if phrase_pattern else F.lit(False)
    )
    noise_chars = F.length(
        F.concat_ws("", F.regexp_extract_all(line, F.lit(_NOISE), 0))
    )
    second_half = let(
        F.trim(line), lambda trimmed: F.substr(trimmed, F.ceil(F.length(trimmed) / 2))
    )
    has_bad_punctuation = ~second_half.rlike(_SENTENCE_END) | (
        noise_chars > rules.max_noise_share * F.length(line)
    )
    failed_rule = F.when(~line.rlike(r"\S"), None)
    for rule, condition in zip(
        LINE_RULES, (is_navigation, is_boilerplate, has_bad_punctuation), strict=True
    ):
        failed_rule = failed_rule.when(condition, rule)
    return failed_rule
