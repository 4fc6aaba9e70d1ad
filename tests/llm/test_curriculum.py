"""Tests that the curriculum mix meets its targets with whole documents and follows the schedule."""

from collections import Counter

import pytest

from rowferry.llm.curriculum import (
    build_annealing_schedule,
    plan_curriculum,
    apply_training_order,
)
from rowferry.llm.queries import curriculum_mix
from tests.llm.corpus import (
    make_corpus,
    edge_case_docs,
    make_sentence,
    split_words,
    with_colliding_columns,
)
from tests.support import assert_rows, make_df, run_sql, collect_tuples


def make_schedule(spark, curves):
    return make_df(spark, curves, "source string, weights array<double>")


def make_source_docs(**doc_counts):
    """Return the given number of ten-word documents for each source."""
    return [
        (i, make_sentence(i, 10), source)
        for i, source in enumerate(Counter(doc_counts).elements())
    ]


def expected_capped_targets(source_sizes):
    """Compute the annealing schedule's expected targets by capping sources one at a time."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining = sum(source_sizes.values()) - sum(capped_targets.values())
        targets = {
            s: remaining * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        over_cap = [
            source for source in targets if targets[source] > 3 * source_sizes[source]
        ]
        if not over_cap:
            return capped_targets | targets
        capped_targets[over_cap[0]] = 3 * source_sizes[over_cap[0]]
        del weights[over_cap[0]]


def assert_meets_targets(plan_rows, docs):
    """Check plan rows `source, size, source_size, target, sampled_size` against the documents."""
    doc_sizes = [(source, len(split_words(text))) for _, text, source in docs]
    assert Counter(row[:2] for row in plan_rows) == Counter(doc_sizes)
    source_sizes = {
        s: sum(n for source, n in doc_sizes if source == s) for s, _ in doc_sizes
    }
    for source, target in expected_capped_targets(source_sizes).items():
        source_rows = [row for row in plan_rows if row[0] == source]
        assert all(
            row[2:4] == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            sampled_size in (0, size, 2 * size, 3 * size)
            for _, size, _, _, sampled_size in source_rows
        )
        assert (
            abs(sum(row[4] for row in source_rows) - target)
            <= max(row[1] for row in source_rows) / 2
        )


def test_redistributes_small_source_shortfall_to_other_sources(spark):
    docs_df = make_corpus(
        spark, make_source_docs(big=80, middle=16, tiny=2, unlisted=2)
    )
    curves = [("big", [1, 1]), ("middle", [1, 3]), ("tiny", [5, 5]), ("gone", [9, 9])]
    plan_df = plan_curriculum(docs_df, make_schedule(spark, curves))
    sampled_df = plan_df.selectExpr(
        "source", "round(target, 6) AS target", "size * size(positions) AS n"
    )
    expected = [
        ("big", 460, 460),
        ("middle", 480, 480),
        ("tiny", 60, 60),
        ("unlisted", 0, 0),
    ]
    assert_rows(sampled_df.groupBy("source", "target").sum("n"), expected)


def test_mix_follows_schedule_over_time(spark):
    docs_df = make_corpus(spark, make_source_docs(early=700, late=300))
    curves = [("early", [1.0, 0.5, 0.0]), ("late", [0.0, 0.5, 1.0])]
    ordered = collect_tuples(
        apply_training_order(
            docs_df, plan_curriculum(docs_df, make_schedule(spark, curves)), "at"
        )
    )
    assert len(ordered) == 1000
    assert all(abs(row[3] - (10 * i + 5)) <= 10 for i, row in enumerate(ordered))
    for decile in range(10):
        late_count = sum(
            row[2] == "late" for row in ordered[100 * decile : 100 * decile + 100]
        )
        assert abs(late_count - (10 * decile + 5)) <= 1
    late_ids = [row[0] for row in ordered if row[2] == "late"]
    assert len(set(late_ids[:300])) == 300


def test_source_is_not_sampled_while_weight_is_zero(spark):
    docs_df = make_corpus(spark, make_source_docs(steady=90, ends=30))
    curves = [("steady", [1.0] * 4), ("ends", [1.0, 0.0, 0.0, 1.0])]
    ordered = collect_tuples(
        apply_training_order(
            docs_df, plan_curriculum(docs_df, make_schedule(spark, curves))
        )
    )
    assert {source for _, _, source in ordered[45:75]} == {"steady"}
    assert Counter(source for _, _, source in ordered[:45])["ends"] == 15


def test_mixes_edge_case_rows_and_preserves_extra_columns(spark):
    docs_df = with_colliding_columns(make_corpus(spark, edge_case_docs()))
    plan_df = plan_curriculum(docs_df, build_annealing_schedule(docs_df))
    sampled_df = plan_df.selectExpr(
        "source", "size", "source_size", "target", "size * size(positions)"
    )
    assert_meets_targets(collect_tuples(sampled_df), edge_case_docs())
    mixed_df = apply_training_order(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    counts = Counter(doc_id for (doc_id,) in collect_tuples(mixed_df.select("doc_id")))
    assert (counts[1], counts[2], counts[3], counts[None], counts[7], counts[9]) == (
        0,
        0,
        0,
        3,
        6,
        6,
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "web"), (2, " ", None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs_df = make_corpus(spark, rows)
    plan_df = plan_curriculum(docs_df, build_annealing_schedule(docs_df))
    assert_rows(plan_df.select("size", "target"), [(0, 0.0)] * len(rows))
    assert_rows(apply_training_order(docs_df, plan_df), [])


@pytest.mark.parametrize(
    "curves",
    [
        [("a", [1.0])],
        [("a", [1.0, -1.0])],
        [("a", [1.0, None])],
        [("a", [1.0, 1.0]), ("a", [2.0, 2.0])],
        [("a", [1.0, 1.0]), ("b", [1.0, 1.0, 1.0])],
    ],
)
def test_rejects_invalid_schedule(spark, curves):
    with pytest.raises(ValueError, match="schedule"):
        plan_curriculum(
            make_corpus(spark, make_source_docs(a=1)), make_schedule(spark, curves)
        )


def test_query_meets_targets_and_is_deterministic(spark, sample_dir):
    mix_rows = collect_tuples(curriculum_mix(spark, str(sample_dir)))
    assert collect_tuples(curriculum_mix(spark, str(sample_dir))) == mix_rows
    docs = collect_tuples(
        run_sql("SELECT doc_id, text, source FROM documents", sample_dir)
    )
    assert_meets_targets([(row[5], *row[1:5]) for row in mix_rows], docs)
