"""Tests for strict PII spans against Python's `re`, and for the model on held-out sentences.

All addresses, numbers and keys in this file are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowferry.llm.calibration import Calibration, sigmoid
from rowferry.llm.pii.boosting import BoostedTrees
from rowferry.llm.pii.detector import PiiDetector, redact_personal_data
from rowferry.llm.pii.examples import generate_examples
from rowferry.llm.queries import personal_data_spans
from tests.llm.corpus import (
    make_corpus,
    edge_case_docs,
    corpus_from_texts,
    with_colliding_columns,
)
from tests.support import (
    assert_rows,
    make_df,
    get_physical_plan,
    run_sql,
    collect_tuples,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_luhn_valid(value):
    reversed_digits = extract_digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def strict_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_examples(spark))


def detect_spans(docs, detector):
    return redact_personal_data(docs, detector).select("doc_id", F.inline("spans"))


def test_boosted_trees_learn_xor_and_spark_scores_match_numpy(spark):
    x = np.random.default_rng(0).integers(0, 9, (900, 3)).astype(float)
    y = (x[:, 0] > 3) ^ (x[:, 1] > 5)
    model = BoostedTrees.fit(x[:600], y[:600], n_trees=15, depth=3)
    assert ((model.of_array(x[600:]) > 0) == y[600:]).all()
    df = make_df(spark, [(row,) for row in x.tolist()], "x array<double>")
    margins = [
        margin for (margin,) in collect_tuples(df.select(model.of_column(F.col("x"))))
    ]
    assert margins == pytest.approx(model.of_array(x))


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(0.01, 0.02, 20_000)
    calibration = Calibration.fit(
        scores, rng.random(20_000) < sigmoid(150 * scores - 2)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (150, -2), rel=0.05
    )


def test_strict_spans_match_python_regex_on_random_text(spark, detector):
    rng = random.Random(0)
    fragments = [*"@.-+( 1é😀\n", "ab", "x@y.z", "10.0.0.255", "0256"]
    fragments += ["4111 1111 1111 1111", "+44 20 7946"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(400)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.1.1.1", "0000001.2.3.004"]
    actual = detect_spans(corpus_from_texts(spark, texts), detector).filter("strict")
    expected = [
        (n, *span) for n, text in enumerate(texts) for span in strict_spans(text)
    ]
    assert {row[1] for row in expected} == set(RULES)
    assert_rows(actual.select("doc_id", "kind", "start", "end"), expected)


def test_model_redacts_pii_missed_by_regex_and_ignores_hard_negatives(spark, detector):
    expected_redactions = {
        "😀 Write to ann@example.org or 192.0.2.7.": "😀 Write to [EMAIL] or [IP].",
        "Mail jo [at] example [dot] com today": "Mail [EMAIL] today",
        "Please call (212) 555-0147 after six": "Please call [PHONE] after six",
        "Her card 3782 822463 10005 expired": "Her card [CARD] expired",
        "with SSN 219-09-9999 on file": "with SSN [NATIONAL_ID] on file",
        "Pay to IBAN DE89 3704 0044 0532 0130 00 now": "Pay to IBAN [IBAN] now",
        "set password=k3x9Qw7LmZ2p first": "set password=[SECRET] first",
        "+1 212 555 0147@fax.example.org!": "[PHONE][EMAIL]!",
    }
    hard_negatives = [
        "It opened on 2021-03-14 at 10:45:12 and cost a total 4 250 000 USD.",
        "See order 4820175533, part 212-555-0147 and ISBN 9780306406157.",
        "Fixed in commit 3f2a9c1d7be04a6f8c15d2e9b7a04c6d1e8f3b52 since 1998-2004.",
    ]
    docs = corpus_from_texts(spark, [*expected_redactions, *hard_negatives])
    redacted = redact_personal_data(docs, detector).select("text", "redacted_text")
    assert_rows(
        redacted,
        [
            *expected_redactions.items(),
            *zip(hard_negatives, hard_negatives, strict=True),
        ],
    )


def test_precision_and_recall_on_held_out_sentences(spark, detector):
    sentences = collect_tuples(generate_examples(spark, 1500, seed=99))
    gold_spans = {
        (i, *span.values()) for i, (_, spans) in enumerate(sentences) for span in spans
    }
    predictions = detect_spans(
        corpus_from_texts(spark, (text for text, _ in sentences)), detector
    )
    predictions = collect_tuples(
        predictions.select("doc_id", "kind", "start", "end", "strict")
    )
    assert len({span[:4] for span in predictions} & gold_spans) >= 0.95 * len(
        gold_spans
    )
    # Exclude strict spans from precision: they are kept regardless of model score (e.g. logo@2x.png).
    model_spans = {span[:4] for span in predictions if not span[4]}
    assert len(model_spans & gold_spans) >= 0.95 * len(model_spans)


def test_handles_edge_case_rows_and_long_character_runs(spark, detector):
    long_runs = [
        "1 " * 50_000,
        "a" * 200_000 + " @",
        "7" * 200_000,
        "+1" + "." * 100_000,
    ]
    docs = edge_case_docs() + [
        (20 + n, text, "web") for n, text in enumerate(long_runs)
    ]
    many_emails_doc = (30, "é a@b.cd " * 3000, "web")
    redacted = redact_personal_data(
        with_colliding_columns(make_corpus(spark, [*docs, many_emails_doc])), detector
    )
    expected = [(doc_id, text, "key") for doc_id, text, _ in docs]
    expected.append((30, "é [EMAIL] " * 3000, "key"))
    assert_rows(redacted.select("doc_id", "redacted_text", "key"), expected)


def test_empty_input_returns_no_rows_and_empty_training_set_raises(spark, detector):
    assert_rows(redact_personal_data(make_corpus(spark, []), detector), [])
    with pytest.raises(ValueError, match="too few"):
        PiiDetector.fit(generate_examples(spark, 0))


def test_query_hashes_strict_spans_without_shuffle_or_python_udf(spark, sample_dir):
    report = personal_data_spans(spark, str(sample_dir))
    assert "Exchange" not in get_physical_plan(
        report
    ) and "Python" not in get_physical_plan(report)
    texts_by_id = dict(
        collect_tuples(run_sql("SELECT doc_id, text FROM documents", sample_dir))
    )
    for doc_id, *counts, digest, reported_spans, _ in collect_tuples(report):
        spans = strict_spans(texts_by_id.pop(doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [sum(span[0] == kind for span in spans) for kind in RULES]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in reported_spans.split(",") if span in serialized_spans
        ] == serialized_spans
    assert not texts_by_id
