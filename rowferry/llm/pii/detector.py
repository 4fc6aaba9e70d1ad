"""Train a PII detector and use it to redact a corpus.

Redaction runs row by row using only native Spark expressions, so it needs no shuffle and runs no
Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.arrays import accumulate, index_range
from rowferry.functions.once import compute_once, let
from rowferry.llm.calibration import Calibration
from rowferry.llm.expressions import text_or_empty
from rowferry.llm.frames import pack_document, unpack_document
from rowferry.llm.pii.boosting import BoostedTrees
from rowferry.llm.pii.candidates import (
    PII_KINDS,
    LOOSE_PATTERNS,
    STRICT_PATTERNS,
    is_valid,
    find_candidate_spans,
)
from rowferry.llm.pii.features import features

_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class PiiDetector:
    """A calibrated classifier for candidate spans, with a probability threshold per PII kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        min_precision: float = 0.98,
        max_candidates: int = 50_000,
    ) -> PiiDetector:
        """Train on `text, spans`, where `spans` lists the `kind, start, end` to redact.

        Uses a deterministic sample of at most `max_candidates` candidates. Those from three
        quarters of the texts train the trees. The rest are held out to calibrate the scores and to
        set each kind's threshold to the lowest probability >= 0.5 that achieves `min_precision`.
        """
        candidate = F.col("candidate")

        def matches_candidate(span: Column) -> Column:
            conditions = [
                span[field] == candidate[field] for field in ("kind", "start", "end")
            ]
            return conditions[0] & conditions[1] & conditions[2]

        sample = (
            annotated.select("text", "spans", F.xxhash64("text").alias("content"))
            .withColumn(
                "candidate",
                F.explode(find_candidate_spans(text_or_empty(), LOOSE_PATTERNS)),
            )
            .select(
                F.xxhash64("content", candidate).alias("draw"),
                features(candidate).alias("x"),
                F.coalesce(F.exists("spans", matches_candidate), F.lit(False)).alias(
                    "y"
                ),
                candidate["kind"].alias("kind"),
                (F.pmod("content", F.lit(_CALIBRATION_FOLDS)) == 0).alias("fresh"),
            )
            .orderBy("draw")
            .limit(max_candidates)
            .toArrow()
        )
        x, y, kinds, is_holdout = (
            sample[name].to_numpy() for name in ("x", "y", "kind", "fresh")
        )
        if any(len(np.unique(y[mask])) < 2 for mask in (is_holdout, ~is_holdout)):
            raise ValueError(
                "too few annotated texts: both right and wrong candidates are needed"
            )
        trees = BoostedTrees.fit(np.stack(x[~is_holdout]), y[~is_holdout])
        margins, y, kinds = (
            trees.of_array(np.stack(x[is_holdout])),
            y[is_holdout],
            kinds[is_holdout],
        )
        calibration = Calibration.fit(margins, y)
        probs = calibration.of_array(margins)
        thresholds = {
            kind: _select_threshold(
                probs[kinds == kind], y[kinds == kind], min_precision
            )
            for kind in PII_KINDS
        }
        return cls(trees, calibration, thresholds)

    def spans(self, text: Column) -> Column:
        """Return `start, end, kind, strict, score` for the spans to redact, sorted by start.

        Valid strict-pattern matches are always included, with a score of 1. A candidate that meets
        its threshold is included unless other spans already cover it.
        """
        thresholds = F.create_map(*map(F.lit, chain(*self.thresholds.items())))

        def build_span(match: Column, strict: bool, score: Column) -> Column:
            fields = (match[name].alias(name) for name in ("start", "end", "kind"))
            return F.struct(
                *fields, F.lit(strict).alias("strict"), score.alias("score")
            )

        def score_candidate(candidate: Column) -> Column:
            margin = self.trees.of_column(features(candidate))
            return build_span(candidate, False, self.calibration.of_column(margin))

        valid_matches = F.filter(find_candidate_spans(text, STRICT_PATTERNS), is_valid)
        strict_spans = F.transform(
            valid_matches, lambda match: build_span(match, True, F.lit(1.0))
        )
        predicted_spans = F.filter(
            F.transform(find_candidate_spans(text, LOOSE_PATTERNS), score_candidate),
            lambda span: span["score"] >= thresholds[span["kind"]],
        )
        return let(
            F.array_sort(F.concat(strict_spans, predicted_spans), _compare_spans),
            _drop_covered_spans,
        )


def redact_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return every row of `docs` with `spans` and `redacted_text` columns added.

    Each span is replaced by a tag for its kind, such as `[EMAIL]`. Where spans overlap, their whole
    union is redacted.

    Null or empty text has no spans and is left unchanged, and long texts are scanned in full. Rows
    are processed independently, so null IDs and duplicate rows have no effect, and empty input gives
    empty output. Other columns pass through, but existing `spans` and `redacted_text` are replaced.
    """
    detected = docs.select(
        pack_document(), compute_once(detector.spans(text_or_empty())).alias("spans")
    )
    text = F.col("document.text")
    spans = F.col("spans")
    redacted = F.when(F.size(spans) > 0, _redact_spans(text, spans)).otherwise(text)
    return unpack_document(detected, {"spans": spans, "redacted_text": redacted})


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that achieves `min_precision` or selects nothing."""
    for threshold in [0.5, *np.nextafter(np.sort(probs[~labels & (probs >= 0.5)]), 2)]:
        selected = labels[probs >= threshold]
        if selected.sum() >= min_precision * len(selected):
            break
    return float(threshold)


def _compare_spans(a: Column, b: Column) -> Column:
    """Order spans by start, breaking ties by longest, then strict, then highest score."""

    def sort_key(span: Column) -> Column:
        return F.struct(
            span["start"], -span["end"], ~span["strict"], -span["score"], span["kind"]
        )

    return (
        F.when(sort_key(a) < sort_key(b), -1)
        .when(sort_key(a) > sort_key(b), 1)
        .otherwise(0)
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum `end` of the spans before each span, followed by the overall maximum."""
    return accumulate(F.array_prepend(spans["end"], 0), F.greatest)


def _drop_covered_spans(spans: Column) -> Column:
    return let(
        _running_max_end(spans),
        lambda max_ends: F.filter(
            spans, lambda span, i: span["strict"] | (span["end"] > max_ends[i])
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags, using a character array because slicing a string needs a scan."""

    def build_text(chars: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            # `slice` would copy the whole array for each span.
            return F.concat_ws(
                "", F.transform(index_range(end - start), lambda i: chars[start + i])
            )

        def render_gap_and_tag(span: Column, i: Column) -> Column:
            tag = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["end"] > max_ends[i],
                F.concat(substring(max_ends[i], span["start"]), tag),
            )

        suffix = substring(F.array_max(max_ends), F.size(chars))
        return F.concat_ws("", F.transform(spans, render_gap_and_tag), suffix)

    return let(
        F.split(text, ""),
        lambda chars: let(
            _running_max_end(spans), lambda max_ends: build_text(chars, max_ends)
        ),
    )
