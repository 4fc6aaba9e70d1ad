"""Tests for quality metrics against a Python reference, and for line rules on hand-written pages."""

import random
from collections import Counter

from rowferry.llm.quality import QualityRules, assess_quality, keep_clean_documents
from rowferry.llm.queries import line_quality
from tests.llm.corpus import (
    make_corpus,
    edge_case_docs,
    make_sentence,
    split_words,
    corpus_from_texts,
    with_colliding_columns,
)
from tests.support import assert_rows, get_physical_plan, run_sql, collect_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_python_reference_on_edge_case_and_random_rows(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "ab ", "a", "\n", "é😀 ", "#<", "\t", "\x0b", " ", "\x1f"]
    random_texts = [
        "".join(rng.choices(fragments[: 2 + n % 10], k=n)) for n in range(150)
    ]
    docs = edge_case_docs() + [
        (100 + n, text, "web") for n, text in enumerate(random_texts)
    ]
    result = assess_quality(with_colliding_columns(make_corpus(spark, docs)))
    assert_rows(
        result.select("doc_id", *METRIC_COLUMNS),
        ((i, *expected_metrics(t)) for i, t, _ in docs),
    )


def test_repetition_and_word_count_thresholds_are_inclusive(spark):
    phrase = "a b c d e"
    texts = [f"{phrase} x {phrase} {make_sentence(0, n)}" for n in (39, 38)] + [
        make_sentence(1, 10),
        make_sentence(1, 9),
    ]
    result = assess_quality(corpus_from_texts(spark, texts)).select("doc_id", "kept")
    assert_rows(result, enumerate([True, False, True, False]))


def test_failing_lines_are_removed_and_counted_per_rule(spark):
    valid_lines = [
        make_sentence(0, 60),
        "",
        'She said "it is 5% | 6% at most."',
        "これは文です。",
        "It ends here. oh",
    ]
    page = [
        "Home | About us | Contact",
        *valid_lines[:2],
        "News » World » Europe",
        "We use cookies. Read our Privacy Policy.",
        *valid_lines[2:],
        "a heading without an end",
        "BUY!! NOW!! CHEAP!!",
        "win$$$ big### today.",
    ]
    result = assess_quality(corpus_from_texts(spark, ["\n".join(page)]))
    count_columns = ("n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines")
    assert_rows(
        result.select(*count_columns, "clean_text", "kept"),
        [(2, 1, 3, "\n".join(valid_lines), True)],
    )


def test_rejects_document_exceeding_max_lost_share(spark):
    text = make_sentence(0, 20)
    docs = corpus_from_texts(
        spark, [f"{text}\n{'x' * (len(text) + extra)}" for extra in (0, 1)]
    )
    assert_rows(keep_clean_documents(docs), [(0, text, "web")])
    assert keep_clean_documents(docs, QualityRules(max_lost_share=0.6)).count() == 2


def test_filter_preserves_duplicates_null_ids_and_extra_columns(spark):
    docs = with_colliding_columns(make_corpus(spark, edge_case_docs()))
    clean_docs = keep_clean_documents(docs)
    assert clean_docs.columns == docs.columns
    expected = [(doc_id, "kept") for doc_id in (None, 4, 5, 6, 7, 7, 8, 9, 9)]
    assert_rows(clean_docs.select("doc_id", "kept"), expected)
    assert_rows(keep_clean_documents(make_corpus(spark, [])), [])


def test_query_matches_labels_without_shuffle_or_python_udf(spark, sample_dir):
    report = line_quality(spark, str(sample_dir))
    assert "Exchange" not in get_physical_plan(
        report
    ) and "Python" not in get_physical_plan(report)
    labels = dict(
        collect_tuples(run_sql("SELECT doc_id, quality FROM labels", sample_dir))
    )
    predictions = collect_tuples(
        report.filter("NOT base_failed").select("doc_id", "kept")
    )
    matches = [
        is_kept == labels[doc_id] for doc_id, is_kept in predictions if doc_id in labels
    ]
    assert sum(matches) >= 0.98 * len(matches) > 0
